"""Every analysis as a job: ``fn(spark, store_dir, ...) -> DataFrame``.

Each job opens the store at ``store_dir`` and returns a lazy DataFrame (or,
for jobs that write, the rows they wrote). Tenant-level jobs take
``business_id`` (default 1) and the optional filters of
:class:`storelens.operators.base.Filters` as keyword arguments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import (
    base, customers, datasets, inventory, ltv, recommendations, retention, sales, scenarios, similarity, tenants,
)
from storelens.operators import baskets as basket_ops
from storelens.plans import reports
from storelens.sources import csv_files, document_import, uploads
from storelens.sources import ingest as _ingest
from storelens.sources.store import Store
from storelens.streaming import jobs as _streaming


def _open(spark: SparkSession, store_dir: str) -> Store:
    return Store.open(spark, store_dir)


def _f(business_id: int, filters: dict) -> base.Filters:
    return base.Filters(business_id=business_id, **filters)


def _tenant_job(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``operator`` as a job over a store folder, with a tenant and the optional filters as arguments."""
    def job(spark: SparkSession, store_dir: str, business_id: int = 1, **params) -> DataFrame:
        filters = {k: params.pop(k) for k in list(params) if k in base.Filters.__dataclass_fields__}
        return operator(_open(spark, store_dir), _f(business_id, filters), **params)

    job.__name__, job.__doc__ = operator.__name__, operator.__doc__
    return job


filtered_order_lines = _tenant_job(base.filtered_order_lines)
order_details = _tenant_job(base.order_details)
kpis = _tenant_job(sales.kpis)
date_range = _tenant_job(sales.date_range)
monthly_trend = _tenant_job(sales.monthly_trend)
top_products = _tenant_job(sales.top_products)
category_sales = _tenant_job(sales.category_sales)
payment_mix = _tenant_job(sales.payment_mix)
country_sales = _tenant_job(sales.country_sales)
age_sales = _tenant_job(sales.age_sales)
age_top_products = _tenant_job(sales.age_top_products)
seasonal_top_products = _tenant_job(sales.seasonal_top_products)
segment_totals = _tenant_job(sales.segment_totals)
share_of_total = _tenant_job(sales.share_of_total)
key_insights = _tenant_job(sales.key_insights)
revenue_forecast = _tenant_job(sales.revenue_forecast)
stock_status = _tenant_job(inventory.stock_status)
low_stock = _tenant_job(inventory.low_stock)
product_profitability = _tenant_job(inventory.product_profitability)
restock_plan = _tenant_job(inventory.restock_plan)
growth_advice = _tenant_job(inventory.growth_advice)
rfm_scores = _tenant_job(customers.rfm_scores)
rfm_top_customers = _tenant_job(customers.rfm_top_customers)
churn_risk = _tenant_job(customers.churn_risk)
winback_offers = _tenant_job(customers.winback_offers)
baskets = _tenant_job(basket_ops.baskets)
frequent_itemsets = _tenant_job(basket_ops.frequent_itemsets)
association_rules = _tenant_job(basket_ops.association_rules)
top_rules = _tenant_job(basket_ops.top_rules)
bestseller_pairs = _tenant_job(basket_ops.bestseller_pairs)
rule_buyers = _tenant_job(basket_ops.rule_buyers)
user_item_matrix = _tenant_job(similarity.user_item_matrix)
customer_similarity = _tenant_job(similarity.customer_similarity)
similar_customer_pairs = _tenant_job(similarity.similar_customer_pairs)
similar_customer_pairs_approx = _tenant_job(similarity.similar_customer_pairs_approx)
svd_personas = _tenant_job(similarity.svd_personas)
ltv_features = _tenant_job(ltv.ltv_features)
ltv_heuristic = _tenant_job(ltv.ltv_heuristic)
ltv_metrics = _tenant_job(ltv.ltv_metrics)
ltv_distribution = _tenant_job(ltv.ltv_distribution)
scenario_projection = _tenant_job(scenarios.scenario_projection)
scenario_roi = _tenant_job(scenarios.scenario_roi)
scenario_advisories = _tenant_job(scenarios.scenario_advisories)


def resolved_users(spark: SparkSession, store_dir: str, business_id: int = 1) -> DataFrame:
    """See :func:`storelens.operators.base.resolved_users`."""
    return base.resolved_users(_open(spark, store_dir), business_id)


def resolved_products(spark: SparkSession, store_dir: str, business_id: int = 1) -> DataFrame:
    """See :func:`storelens.operators.base.resolved_products`."""
    return base.resolved_products(_open(spark, store_dir), business_id)


def campaign_audience(spark: SparkSession, store_dir: str, business_id: int = 1,
                      outbox_dir: str | None = None, **filters) -> DataFrame:
    """Win-back outbox rows; appended to ``outbox_dir`` for delivery when given."""
    rows = customers.campaign_audience(_open(spark, store_dir), _f(business_id, filters))
    return customers.write_outbox(rows, outbox_dir) if outbox_dir else rows


def ltv_predictions(spark: SparkSession, store_dir: str, business_id: int = 1,
                    model_dir: str | None = None, **filters) -> DataFrame:
    """See :func:`storelens.operators.ltv.ltv_predictions`; saves the model to ``model_dir``."""
    return ltv.ltv_predictions(_open(spark, store_dir), _f(business_id, filters), model_dir=model_dir)


def all_tenant_kpis(spark: SparkSession, store_dir: str) -> DataFrame:
    return tenants.all_tenant_kpis(_open(spark, store_dir))


def all_tenant_monthly_trend(spark: SparkSession, store_dir: str) -> DataFrame:
    return tenants.all_tenant_monthly_trend(_open(spark, store_dir))


def all_tenant_category_sales(spark: SparkSession, store_dir: str) -> DataFrame:
    return tenants.all_tenant_category_sales(_open(spark, store_dir))


def all_tenant_rfm_scores(spark: SparkSession, store_dir: str) -> DataFrame:
    return customers.all_tenant_rfm_scores(_open(spark, store_dir))


def all_tenant_association_rules(spark: SparkSession, store_dir: str, max_items: int | None = None) -> DataFrame:
    return basket_ops.all_tenant_association_rules(_open(spark, store_dir), max_items=max_items)


def all_tenant_ltv_predictions(spark: SparkSession, store_dir: str,
                               model_dir: str | None = None) -> DataFrame:
    """One model per tenant; models are saved under ``model_dir`` when given."""
    return ltv.all_tenant_ltv_predictions(_open(spark, store_dir), model_dir=model_dir)


def ltv_model_registry(spark: SparkSession, store_dir: str, model_dir: str) -> DataFrame:
    """Fit, measure and save one model per tenant under ``model_dir`` and list them."""
    return ltv.ltv_model_registry(_open(spark, store_dir), model_dir)


def approx_distinct_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    return tenants.approx_distinct_customers(_open(spark, store_dir))


def approx_rfm_quartiles(spark: SparkSession, store_dir: str) -> DataFrame:
    return tenants.approx_rfm_quartiles(_open(spark, store_dir))


def dataset_state(spark: SparkSession, store_dir: str, flags_dir: str | None = None) -> DataFrame:
    """Apply delete and restore requests, record the flags and return them.

    They are recorded in the store, where every later analysis obeys them, or
    in ``flags_dir`` if the store is read-only.
    """
    return datasets.record_dataset_state(_open(spark, store_dir), flags_dir)


def dataset_history(spark: SparkSession, store_dir: str, business_id: int = 1, **params) -> DataFrame:
    return datasets.dataset_history(_open(spark, store_dir), business_id, **params)


def dataset_preview(spark: SparkSession, store_dir: str, business_id: int = 1,
                    dataset_id: int | None = None) -> DataFrame:
    return datasets.dataset_preview(_open(spark, store_dir), business_id, dataset_id)


def dataset_status(spark: SparkSession, store_dir: str, business_id: int = 1) -> DataFrame:
    return datasets.dataset_status(_open(spark, store_dir), business_id)


def error_report(spark: SparkSession, store_dir: str, business_id: int = 1,
                 dataset_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Rejected lines of one upload; written as one headed CSV file when ``out_dir`` is given."""
    report = datasets.error_report(_open(spark, store_dir), business_id, dataset_id)
    return datasets.write_error_report(report, out_dir) if out_dir else report


def key_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    return datasets.key_audit(_open(spark, store_dir))


def dataset_overlap(spark: SparkSession, store_dir: str) -> DataFrame:
    return datasets.dataset_overlap(_open(spark, store_dir))


def product_recommendations(spark: SparkSession, store_dir: str) -> DataFrame:
    return recommendations.product_recommendations(_open(spark, store_dir))


def cohort_retention(spark: SparkSession, store_dir: str) -> DataFrame:
    return retention.cohort_retention(_open(spark, store_dir))


def churn_backtest(spark: SparkSession, store_dir: str) -> DataFrame:
    return retention.churn_backtest(_open(spark, store_dir))


def _upload_inputs(spark: SparkSession, store_dir: str):
    store = _open(spark, store_dir)
    return store.upload_lines, store.upload_requests


def header_match_check(spark: SparkSession, store_dir: str) -> DataFrame:
    return uploads.header_match_check(*_upload_inputs(spark, store_dir))


def header_match(spark: SparkSession, store_dir: str) -> DataFrame:
    return uploads.header_match(*_upload_inputs(spark, store_dir))


def clean_users(spark: SparkSession, store_dir: str) -> DataFrame:
    return uploads.clean_users(*_upload_inputs(spark, store_dir))


def clean_products(spark: SparkSession, store_dir: str) -> DataFrame:
    return uploads.clean_products(*_upload_inputs(spark, store_dir))


def clean_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    return uploads.clean_orders(*_upload_inputs(spark, store_dir))


def reject_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    return uploads.reject_rows(*_upload_inputs(spark, store_dir))


def upload_error_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    return uploads.upload_error_summary(*_upload_inputs(spark, store_dir))


def quarantine_rejects(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load waiting uploads into a writable store and list the lines that its ``upload_errors`` table holds."""
    _ingest.upload_ingest(spark, store_dir)
    return (_open(spark, store_dir).table("upload_errors")
            .select("upload_id", "line_no", "business_id", "table_name", "error_message", "raw_data")
            .orderBy("upload_id", "table_name", "line_no"))


def upload_ingest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load waiting uploads into a writable store (see :func:`storelens.sources.ingest.init_store`)."""
    return _ingest.upload_ingest(spark, store_dir)


def store_compaction(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load waiting uploads and rewrite a writable store without replaced rows."""
    return _ingest.store_compaction(spark, store_dir)


def load_csv_files(spark: SparkSession, store_dir: str, shops: Iterable[csv_files.ShopFiles]) -> DataFrame:
    """Load each business's three CSV files into a writable or new store (see :mod:`storelens.sources.csv_files`)."""
    return csv_files.load_csv_files(spark, store_dir, shops)


def import_documents(spark: SparkSession, store_dir: str, export: document_import.Export) -> DataFrame:
    """Fill a new store from the export of a document database (see :mod:`storelens.sources.document_import`)."""
    return document_import.import_documents(spark, store_dir, export)


def upload_stream_ingest(spark: SparkSession, arrivals_dir: str, store_dir: str,
                         state_dir: str) -> DataFrame:
    return _streaming.upload_stream_ingest(spark, arrivals_dir, store_dir, state_dir)


def streaming_tenant_kpis(spark: SparkSession, source_dir: str, store_dir: str,
                          state_dir: str) -> DataFrame:
    return _streaming.streaming_tenant_kpis(spark, source_dir, store_dir, state_dir)


def streaming_monthly_revenue(spark: SparkSession, source_dir: str, store_dir: str,
                              state_dir: str) -> DataFrame:
    return _streaming.streaming_monthly_revenue(spark, source_dir, store_dir, state_dir)


def report_tables(spark: SparkSession, store_dir: str, out_dir: str, business_id: int = 1,
                  **filters) -> DataFrame:
    return reports.report_tables(_open(spark, store_dir), _f(business_id, filters), out_dir)


def tenant_dashboard(spark: SparkSession, store_dir: str, out_dir: str, business_id: int = 1,
                     **filters) -> DataFrame:
    return reports.tenant_dashboard(_open(spark, store_dir), _f(business_id, filters), out_dir)


def nightly_refresh(spark: SparkSession, store_dir: str) -> DataFrame:
    """See :func:`storelens.plans.reports.nightly_refresh`; needs a writable store."""
    return reports.nightly_refresh(spark, store_dir)


def export_order_details(spark: SparkSession, store_dir: str, out_dir: str, business_id: int = 1,
                         **filters) -> DataFrame:
    return reports.export_order_details(_open(spark, store_dir), _f(business_id, filters), out_dir)
