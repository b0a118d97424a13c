"""Multi-table jobs: the tenant report, the dashboard, the nightly refresh and the CSV export.

Both the report and the dashboard first take a snapshot of the tenant's
stored rows (order lines, customers, products and the registry), write
it once as Parquet, and run every section against that snapshot. All four tables show the version of
the store that was current when it was opened, so all sections describe one consistent
state of the data, whatever is loaded meanwhile; each reads only the columns it needs.

The nightly refresh brings a whole store up to date before such jobs run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.lineage import cut, ensure_checkpoint_dir, stored
from storelens.operators import (
    baskets, customers, inventory, ltv, sales, similarity,
)
from storelens.operators.base import Filters, order_details
from storelens.operators.datasets import CSV_OPTIONS, CSV_READ_OPTIONS, record_dataset_state
from storelens.operators.tenants import all_tenant_kpis
from storelens.sources.ingest import upload_ingest
from storelens.sources.store import ORDER_DETAILS_COLUMNS, Store

PART_ROWS = 500_000  # order details in one part of an export


def snapshot(store: Store, business_id: int) -> Store:
    """A store view over written copies of one tenant's tables."""
    return store.with_tables(**{
        name: stored(store.table(name).where(F.col("business_id") == F.lit(business_id)))
        for name in ("order_lines", "users", "products", "datasets")})


Section = tuple[str, Callable[[], DataFrame]]


def _write_sections(spark: SparkSession, sections: list[Section], out_dir: str,
                    label: str, parallelism: int = 4) -> DataFrame:
    """Build and write every section as its own table; sections run as concurrent jobs."""
    def write(item: Section) -> tuple[str, int]:
        name, build = item
        path = f"{out_dir}/{name}"
        build().write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(write, sections))
    return spark.createDataFrame(rows, f"{label} string, rows long")


def report_tables(store: Store, filters: Filters, out_dir: str) -> DataFrame:
    """Write the tenant's report, one table per section, and return the manifest."""
    snap = snapshot(store, filters.business_id)
    f = filters
    rules = cut(baskets.top_rules(snap, f))
    sections: list[Section] = [
        ("kpis", lambda: sales.kpi_label(sales.kpis(snap, f))),
        ("monthly_trend", lambda: sales.monthly_trend(snap, f)),
        ("age_top_products", lambda: sales.age_top_products(snap, f, top=2)),
        ("category_sales", lambda: sales.category_sales(snap, f).limit(4)),
        ("payment_mix", lambda: sales.payment_mix(snap, f).limit(4)),
        ("rfm_top_customers", lambda: customers.rfm_top_customers(snap, f, limit=4)),
        ("winback_offers", lambda: customers.winback_offers(snap, f, rules=rules).limit(4)),
        ("top_rules", lambda: rules.where(F.col("rank") <= 4)),
        ("restock_plan", lambda: inventory.restock_plan(snap, f, limit=4)),
        ("ltv_predictions", lambda: ltv.ltv_predictions(snap, f).limit(4)),
        ("growth_advice", lambda: inventory.growth_advice(snap, f, limit=5)),
        ("seasonal_top_products", lambda: sales.seasonal_top_products(snap, f)),
        ("svd_personas", lambda: similarity.svd_personas(snap, f)),
        ("ltv_metrics", lambda: ltv.ltv_metrics(snap, f)),
        ("revenue_forecast", lambda: sales.revenue_forecast(snap, f)),
    ]
    return _write_sections(store.spark, sections, out_dir, "section")


def tenant_dashboard(store: Store, filters: Filters, out_dir: str) -> DataFrame:
    """Refresh every dashboard panel for the filters, one table per panel."""
    snap = snapshot(store, filters.business_id)
    f = filters
    rules = cut(baskets.top_rules(snap, f))
    panels: list[Section] = [
        ("kpis", lambda: sales.kpis(snap, f)),
        ("date_range", lambda: sales.date_range(snap, f)),
        ("monthly_trend", lambda: sales.monthly_trend(snap, f)),
        ("top_products", lambda: sales.top_products(snap, f)),
        ("category_sales", lambda: sales.category_sales(snap, f)),
        ("payment_mix", lambda: sales.payment_mix(snap, f)),
        ("country_sales", lambda: sales.country_sales(snap, f)),
        ("age_sales", lambda: sales.age_sales(snap, f)),
        ("age_top_products", lambda: sales.age_top_products(snap, f)),
        ("seasonal_top_products", lambda: sales.seasonal_top_products(snap, f)),
        ("segment_totals", lambda: sales.segment_totals(snap, f)),
        ("rfm_top_customers", lambda: customers.rfm_top_customers(snap, f)),
        ("churn_risk", lambda: customers.churn_risk(snap, f)),
        ("winback_offers", lambda: customers.winback_offers(snap, f, rules=rules)),
        ("top_rules", lambda: rules),
        ("rule_buyers", lambda: baskets.rule_buyers(snap, f, rules=rules)),
        ("customer_similarity", lambda: similarity.customer_similarity(snap, f)),
        ("svd_personas", lambda: similarity.svd_personas(snap, f)),
        ("stock_status", lambda: inventory.stock_status(snap, f)),
        ("restock_plan", lambda: inventory.restock_plan(snap, f)),
        ("growth_advice", lambda: inventory.growth_advice(snap, f)),
        ("ltv_predictions", lambda: ltv.ltv_predictions(snap, f)),
    ]
    return _write_sections(store.spark, panels, out_dir, "panel")


def nightly_refresh(spark: SparkSession, store_dir: str) -> DataFrame:
    """Apply delete and restore requests, load waiting uploads, and return every tenant's headline figures.

    Requests come first, so they never reach a dataset that this run registers; later
    runs can't take an old request for a new dataset either, because loading
    gives out no id that a request names. Running it again without new uploads or requests changes nothing.
    """
    record_dataset_state(Store.open(spark, store_dir))
    upload_ingest(spark, store_dir)
    return all_tenant_kpis(Store.open(spark, store_dir))


def export_order_details(store: Store, filters: Filters, out_dir: str) -> DataFrame:
    """Write the filtered order details as one headed CSV file, newest first.

    All tasks sort and write a part each. The parts are then copied one after another into the
    file for download, as bytes and through a small buffer, so nothing is sorted or held as a whole.
    The returned rows are read from the parts, since one task would have to read the whole file:
    line breaks inside quotes keep Spark from splitting it.
    """
    spark = store.spark
    hadoop = spark._jvm.org.apache.hadoop
    details = order_details(store, filters)
    parts = hadoop.fs.Path(f"{ensure_checkpoint_dir(spark)}/export-{uuid.uuid4().hex}")
    headless = {"header": False}
    details.write.options(**CSV_OPTIONS | headless, maxRecordsPerFile=PART_ROWS).csv(parts.toString())

    settings = spark._jsc.hadoopConfiguration()
    source, unfinished = parts.getFileSystem(settings), hadoop.fs.Path(f"{out_dir}/_order-details.csv")
    target = unfinished.getFileSystem(settings)
    if target.exists(hadoop.fs.Path(out_dir)):
        raise FileExistsError(out_dir)
    out = target.create(unfinished)
    out.write(bytearray(",".join(details.columns) + "\n", "utf-8"))
    for path in sorted(f.getPath().toString() for f in source.listStatus(parts)):
        if "/part-" in path:  # numbered in sort order
            part = source.open(hadoop.fs.Path(path))
            hadoop.io.IOUtils.copyBytes(part, out, settings, False)
            part.close()
    out.close()
    target.rename(unfinished, hadoop.fs.Path(f"{out_dir}/order-details.csv"))
    rows = spark.read.schema(ORDER_DETAILS_COLUMNS).options(**CSV_READ_OPTIONS | headless).csv(parts.toString())
    return rows.orderBy(F.col("Date").desc(), "user_id", "product_id")
