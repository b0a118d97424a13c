"""The two-customer shop worked out by hand (made-up names and values)."""

from __future__ import annotations

import pytest

from helpers import d, m, registry, write_store
from storelens.operators import customers, datasets, ltv, retention, sales, scenarios, tenants
from storelens.operators.base import Filters
from storelens.sources.store import Store


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    write_store(
        spark, root,
        datasets=registry((1, 1, False, "2024-01-03 00:00:00")),
        users=[("U1", 1, 1, "Ann", None, None, "USA", 25, "Female", None),
               ("U2", 1, 1, "Bob", None, None, "USA", 30, "Male", None)],
        products=[("P1", 1, 1, "Phone", "Tech", m(500), "Unknown", m(0), None, None),
                  ("P2", 1, 1, "Laptop", "Tech", m(1000), "Unknown", m(0), None, None)],
        order_lines=[("O1", 1, 1, "U1", "P1", 1, d("2024-01-01"), m(500), "Card", "Completed"),
                     ("O2", 1, 1, "U2", "P2", 2, d("2024-01-02"), m(1800), "Cash", "Completed")],
    )
    return Store.open(spark, root)


def test_kpis(shop):
    r = sales.kpis(shop).first()
    assert (float(r.revenue), r.orders, r.customers, r.avg_order, r.has_data) == (2300, 2, 2, 1150, True)


def test_trend_products_categories(shop):
    assert [(r.month, float(r.total_revenue)) for r in sales.monthly_trend(shop).collect()] == [("2024-01", 2300)]
    assert [(r.product_name, r.total_sold) for r in sales.top_products(shop).collect()] == [("Laptop", 2), ("Phone", 1)]
    assert [(r.category, r.items_sold, float(r.revenue)) for r in sales.category_sales(shop).collect()] == [("Tech", 3, 2300)]


def test_age_bands_and_seasons(shop):
    assert [(r.age_group, r.num_orders, float(r.total_revenue)) for r in sales.age_sales(shop).collect()] == \
        [("18-25", 1, 500), ("26-35", 1, 1800)]
    assert [(r.season, r.product_name) for r in sales.seasonal_top_products(shop).collect()] == \
        [("Winter", "Laptop"), ("Winter", "Phone")]


def test_rfm(shop):
    got = {r.user_id: (r.recency, r.frequency, float(r.monetary), r.rfm_score)
           for r in customers.rfm_scores(shop).collect()}
    assert got == {"U2": (0, 1, 1800.0, "444"), "U1": (1, 1, 500.0, "111")}


def test_no_churn(shop):
    assert customers.churn_risk(shop).count() == 0


def test_ltv_heuristic(shop):
    got = {r.user_id: (r.predicted_future_spent, r.predicted_total_ltv) for r in ltv.ltv_heuristic(shop).collect()}
    assert got == {"U2": (642.0, 2442.0), "U1": (187.0, 687.0)}


def test_forecast(shop):
    r = sales.revenue_forecast(shop).first()
    assert (r.months, r.growth_rate, r.month_1, r.month_2) == (1, 0.05, 2415.0, 2535.75)


def test_scenario_roi(spark, shop, tmp_path):
    root = str(tmp_path)
    write_store(spark, root,
                scenario_levers=[("S1", "marketing", "18-25", 1.0), ("S0", "price", "Tech", 0.0)])
    store = Store.open(spark, shop.root)
    store._cache["scenario_levers"] = Store.open(spark, root).scenario_levers
    rows = {r.scenario_id: r for r in scenarios.scenario_roi(store).collect()}
    s1 = rows["S1"]
    assert round(s1.revenue_delta, 2) == 183.02
    assert s1.extra_spend == pytest.approx(50.0)
    assert round(s1.roi, 2) == 3.66 and s1.label == "Highly Efficient"
    assert rows["S0"].revenue_delta == 0 and rows["S0"].label == "No Spend Change"
    assert scenarios.scenario_advisories(store).where("scenario_id = 'S0'").count() == 0


def test_filters(shop):
    assert sales.kpis(shop, Filters(gender="Male")).first().orders == 1
    assert sales.kpis(shop, Filters(start_date="2024-01-02", end_date="2024-01-02")).first().orders == 1
    assert sales.kpis(shop, Filters(start_date="2024-01-02")).first().orders == 2
    assert sales.kpis(shop, Filters(min_amount=0, max_amount=500)).first().orders == 1
    empty = sales.kpis(shop, Filters(payment_method="card")).first()
    assert (empty.orders, float(empty.revenue), empty.avg_order, empty.has_data) == (0, 0, 0.0, False)


def test_key_insights(shop):
    assert [tuple(r) for r in sales.key_insights(shop).collect()] == [
        (1, "Highest Revenue Category: 'Tech' generated $2,300.00."),
        (2, "Preferred Payment Method: Card (1 transactions)."),
        (3, "Customer Value: On average, a customer spends $1,150.00 per order.")]
    assert [tuple(r) for r in sales.key_insights(shop, Filters(9)).collect()] == [
        (1, "No specific insights available for the given dataset.")]


@pytest.mark.parametrize("filters,orders", [
    ({"country": "USA"}, 2), ({"country": "usa"}, 0), ({"category": "Tech", "gender": "Male"}, 1), ({"category": "Toys"}, 0)])
def test_country_and_category_filters(shop, filters, orders):
    assert sales.kpis(shop, Filters(**filters)).first().orders == orders


def test_dataset_preview(shop):
    rows = datasets.dataset_preview(shop, 1).collect()
    assert sorted(r.table_name for r in rows) == ["order_lines"] * 2 + ["products"] * 2 + ["users"] * 2
    assert datasets.dataset_preview(shop, 1, rows=1).count() == 3
    assert datasets.dataset_preview(shop, 2, 1).count() == 0


def test_all_tenants(shop):
    assert {(r.business_id, r.user_id, r.rfm_score) for r in customers.all_tenant_rfm_scores(shop).collect()} == {
        (1, "U1", "111"), (1, "U2", "444")}
    assert [r.customers_estimate for r in tenants.approx_distinct_customers(shop).collect()] == [2]
    quartiles = {r.measure: (r.n, r.q25, r.q75) for r in tenants.approx_rfm_quartiles(shop).collect()}
    assert quartiles == {"recency": (2, 0, 1), "frequency": (2, 1, 1), "monetary": (2, 500, 1800)}
    assert [(r.month_number, r.cohort_size, r.retention) for r in retention.cohort_retention(shop).collect()] == [(0, 2, 1.0)]
    assert retention.churn_backtest(shop).count() == 0  # no month end has 90 days of data after it
