"""Soft deletes, tenant isolation and streaming restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import d, m, registry, ts, write_store
from storelens.operators import datasets, sales, tenants
from storelens.operators.base import Filters
from storelens.sources.store import Store
from storelens.streaming import jobs


def test_actions_apply_in_order(spark, tmp_path):
    root = str(tmp_path)
    write_store(
        spark, root,
        datasets=registry((1, 1, None, "2024-01-01 00:00:00"), (2, 1, True, "2024-01-02 00:00:00"),
                          (3, 2, False, "2024-01-03 00:00:00")),
        dataset_actions=[(1, 1, 1, " DELETE", ts("2024-02-01 00:00:00")),
                         (1, 1, 1, " DELETE", ts("2024-02-01 00:00:00")),   # replayed request
                         (2, 1, 1, "restore ", ts("2024-03-01 00:00:00")),
                         (3, 2, 1, "Restore", ts("2024-02-01 00:00:00")),
                         (4, 3, 1, "delete", ts("2024-02-01 00:00:00")),    # another tenant's upload
                         (5, 9, 1, "delete", ts("2024-02-01 00:00:00")),    # not registered
                         (6, 2, 1, "archive", ts("2024-04-01 00:00:00"))])  # unknown action
    got = {r.id: (r.is_deleted, r.applied_actions) for r in datasets.dataset_state(Store.open(spark, root)).collect()}
    assert got == {1: (False, 2), 2: (False, 1), 3: (False, 0)}


def test_delete_then_restore_changes_nothing(spark, sf001, tmp_path):
    store = Store.open(spark, sf001)
    before = sorted(tuple(r) for r in sales.category_sales(store).collect())
    ds = store.datasets
    deleted = ds.withColumn("is_deleted", F.when(F.col("id") == 2, True).otherwise(F.col("is_deleted")))
    changed = sorted(tuple(r) for r in sales.category_sales(store.with_datasets(deleted)).collect())
    assert changed != before
    restored = deleted.withColumn("is_deleted", F.when(F.col("id") == 2, False).otherwise(F.col("is_deleted")))
    assert sorted(tuple(r) for r in sales.category_sales(store.with_datasets(restored)).collect()) == before


def test_results_do_not_depend_on_partitioning(spark, sf001):
    store = Store.open(spark, sf001)
    a = sorted(tuple(r) for r in sales.country_sales(store).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in sales.country_sales(Store.open(spark, sf001)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_tenants_are_isolated(spark, sf001):
    store = Store.open(spark, sf001)
    per = {r.business_id: r.orders for r in tenants.all_tenant_kpis(store).collect()}
    for b, n in per.items():
        assert sales.kpis(store, Filters(business_id=b)).first().orders == n


def test_streaming_kpis_survive_restarts(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    part = F.pmod(F.xxhash64("order_id", "product_id", "user_id"), F.lit(3))
    src, state = str(tmp_path / "in"), str(tmp_path / "state")
    for p in range(3):
        lines.where(part == p).write.parquet(f"{src}/p{p}")
        got = jobs.streaming_tenant_kpis(spark, f"{src}/*", sf001, state, max_files=1)
    # Nothing new: a restart leaves the result unchanged.
    again = jobs.streaming_tenant_kpis(spark, f"{src}/*", sf001, state)
    want = tenants.all_tenant_kpis(Store.open(spark, sf001))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in want.collect())
