"""Physical plans: tenant predicates reach the scan and no Python runs per row."""

from __future__ import annotations

import pytest

from storelens.operators import customers, inventory, sales, tenants
from storelens.sources.store import Store

TENANT_QUERIES = [sales.kpis, sales.category_sales, sales.country_sales, sales.segment_totals,
                  inventory.product_profitability, customers.rfm_scores, customers.churn_risk,
                  ]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", TENANT_QUERIES, ids=[f.__name__ for f in TENANT_QUERIES])
def test_tenant_filter_is_pushed_and_no_python(spark, sf001, fn):
    plan = _plan(fn(Store.open(spark, sf001)))
    assert "EqualTo(business_id,1)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(sales.payment_mix(Store.open(spark, sf001)))
    assert "order_status" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_all_tenant_aggregates_are_partial(spark, sf001):
    plan = _plan(tenants.all_tenant_kpis(Store.open(spark, sf001)))
    assert "partial_sum" in plan


@pytest.mark.parametrize("fn", [sales.age_top_products, sales.seasonal_top_products],
                         ids=["age_top_products", "seasonal_top_products"])
def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf001, fn):
    plan = _plan(fn(Store.open(spark, sf001)))
    assert "WindowGroupLimit" in plan and "Partial" in plan
