"""Lifetime-value model quality and size branches."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from helpers import d, m, registry, write_store
from storelens.operators import ltv
from storelens.sources.store import Store


def test_model_beats_the_mean_on_returning_customers(spark, sf001, tmp_path):
    store = Store.open(spark, sf001)
    preds = ltv.ltv_predictions(store, model_dir=str(tmp_path / "model"))
    feats = ltv.ltv_features(store).select("user_id", "days_on_books")
    rows = (preds.join(feats, "user_id").where(F.col("days_on_books") > 30)
            .select(F.col("future_spent").cast("double").alias("y"), "predicted_future_spent", "method")
            .collect())
    assert {r.method for r in rows} == {"model"}
    mean = sum(r.y for r in rows) / len(rows)
    mae_model = sum(abs(r.y - r.predicted_future_spent) for r in rows) / len(rows)
    mae_mean = sum(abs(r.y - mean) for r in rows) / len(rows)
    assert mae_model < mae_mean
    assert min(r.predicted_future_spent for r in rows) >= 0
    saved = spark.read.json(str(tmp_path / "model" / "training")).first()
    assert saved.training_rows == len(rows)


def test_metrics_report_a_holdout(spark, sf001):
    m = ltv.ltv_metrics(Store.open(spark, sf001)).first()
    assert m.method == "holdout" and m.eligible >= 16
    assert m.n_eval == -(-m.eligible // 4) and m.mae is not None


@pytest.fixture(scope="module")
def shops(spark, tmp_path_factory):
    """Tenants 1 to 3 have 40, 10 and 3 customers who return after more than a month, and one who doesn't."""
    lines, users = [], []
    for tenant, returning in ((1, 40), (2, 10), (3, 3)):
        for i in range(returning + 1):
            users.append((f"U{i}", tenant, tenant, "Ann", None, None, "UK", 30, "F", None))
            days = ["2024-01-01", "2024-01-11"] + ["2024-04-01"] * (i < returning)
            lines += [(f"O{i}-{day}", tenant, tenant, f"U{i}", "P", 1 + i % 3, d(day), m(10 + i * tenant), "Card", "Completed")
                      for day in days]
    root = str(tmp_path_factory.mktemp("shops"))
    return Store.open(spark, write_store(
        spark, root, order_lines=lines, users=users,
        datasets=registry(*[(i, i, False, "2024-01-01 00:00:00") for i in (1, 2, 3)])))


def test_registry_lists_one_saved_model_per_tenant(spark, shops, tmp_path):
    rows = {r.business_id: r for r in ltv.ltv_model_registry(shops, str(tmp_path)).collect()}
    assert {b: tuple(r)[1:5] for b, r in rows.items()} == {
        1: ("holdout", 40, 40, 10), 2: ("training", 10, 10, 10), 3: ("heuristic", 3, 0, 0)}
    assert rows[3].mae is None and rows[3].r2 is None
    assert 0 <= rows[2].r2 <= 1 and rows[1].r2 <= 1 and rows[1].mae >= 0
    assert {r.business_id for r in spark.read.parquet(f"{tmp_path}/trees").collect()} == {1, 2}
    assert tuple(ltv.ltv_metrics(shops, ltv.Filters(1)).first()) == tuple(rows[1][c] for c in ("method", "eligible", "n_eval", "mae", "r2"))
    assert tuple(ltv.ltv_metrics(shops, ltv.Filters(9)).first()) == ("heuristic", 0, 0, None, None)


def test_leaves_predict_what_each_tenants_own_model_does(shops):
    got = {(r.business_id, r.user_id): r for r in ltv.all_tenant_ltv_predictions(shops).collect()}
    assert len(got) == 56
    for tenant in (1, 2, 3):
        for row in ltv.ltv_predictions(shops, ltv.Filters(tenant)).collect():
            mine = got[tenant, row.user_id]
            assert mine.method == row.method and mine.actual_total_spent == row.actual_total_spent
            assert mine.predicted_future_spent == pytest.approx(row.predicted_future_spent, abs=0.011)
            assert mine.predicted_total_ltv == pytest.approx(row.predicted_total_ltv, abs=0.011)


def test_all_tenants_are_fitted_by_the_same_few_jobs(spark, shops):
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = max(jobs(None), default=-1)
    ltv.fit_models(shops)
    assert max(jobs(None)) - before < 60  # the trees of one model alone have 150 levels


def test_trees_equal_those_of_mllib(spark):
    rng = np.random.default_rng(5)
    features = rng.integers(0, 8, (60, len(ltv.FEATURES))).astype(float)
    spent = features @ [40.0, 7.0, 3.0, 1.0] + rng.random(60) * 50
    rows = spark.createDataFrame([(Vectors.dense(x), float(y)) for x, y in zip(features, spent)], ["features", "label"])
    theirs = GBTRegressor(maxIter=6, maxDepth=3, stepSize=ltv.LEARNING_RATE).fit(rows)
    leaves = ltv.boosted_leaves(features, np.ones(60), spent, trees=6, depth=3)
    for x in features:
        mine = sum(value for _, _, low, high, value in leaves if all(a < v <= b for a, v, b in zip(low, x, high)))
        assert mine == pytest.approx(theirs.predict(Vectors.dense(x)))
