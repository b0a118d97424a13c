"""Properties of queries without reference SQL, on the copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from storelens.operators import customers, inventory, scenarios
from storelens.sources.store import Store


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return Store.open(spark, odd_dir)


def test_winback_branches_and_actions(odd):
    rows = customers.winback_offers(odd, limit=None).collect()
    assert rows
    for r in rows:
        assert r.source in {"rule", "category_unbought", "category", "catalogue", "default"}
        assert r.action == f"Offer {r.discount}% discount on {r.recommended_product} (Code: {r.coupon_code})"
        assert r.days_absent > 30 and r.coupon_code == f"COMEBACK{r.discount}"


def test_outbox_addresses(odd):
    for r in customers.campaign_audience(odd).collect():
        assert r.customer_name and r.recipient and not r.recipient.endswith("@example.com")
        assert r.subject == f"We miss you, {r.customer_name}! Claim your exclusive {r.discount}% discount"


def test_scenarios_valid_or_empty(odd):
    rows = scenarios.scenario_roi(odd).collect()
    ids = {r.scenario_id for r in odd.scenario_levers.select("scenario_id").distinct().collect()}
    assert {r.scenario_id for r in rows} == ids
    for r in rows:
        if not r.valid:
            assert r.revenue_delta is None and r.label is None
        elif r.extra_spend == 0:
            assert r.roi is None and r.label == "No Spend Change"
    valid = {r.scenario_id for r in rows if r.valid}
    proj = {r.scenario_id for r in scenarios.scenario_projection(odd).select("scenario_id").distinct().collect()}
    assert proj <= valid


def test_low_stock_flags(odd):
    rows = inventory.low_stock(odd).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all((r.flag == "LOW") == (r.stock < 25) for r in rows)
    assert [r.stock for r in rows] == sorted(r.stock for r in rows)
