"""The order-detail export: one file, all rows, newest first."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storelens.operators import base
from storelens.operators.base import Filters
from storelens.plans import reports
from storelens.sources.store import SCHEMAS, Store


def test_export_is_one_sorted_file(spark, sf001, tmp_path):
    store, out = Store.open(spark, sf001), f"{tmp_path}/export"
    got = reports.export_order_details(store, Filters(), out)
    assert [f.name for f in Path(out).glob("*.csv")] == ["order-details.csv"]
    rows, want = got.collect(), base.order_details(store, Filters()).collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, want))
    days = [r.Date for r in rows]
    assert days == sorted(days, reverse=True)
    with pytest.raises(FileExistsError):
        reports.export_order_details(store, Filters(), out)


def _busy_day(spark, sf001, n=20_000):
    """A store in which all lines of tenant 1 were bought on one day; made up for the test."""
    day = date(2024, 11, 29)
    made = {"user_id": F.concat(F.lit("u"), F.col("id") % 500), "product_id": F.concat(F.lit("p"), F.col("id") % 7),
            "order_id": F.col("id"), "order_date": F.lit(day), "quantity": F.lit(1), "total_amount": F.lit(Decimal(5)),
            "business_id": F.lit(1), "dataset_id": F.lit(1), "payment_method": F.lit("Card"), "order_status": F.lit("Done")}
    rows = lambda table, n, **more: spark.range(n).select(*(
        (made | more).get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields))
    datasets = rows("datasets", 1, id=F.lit(1), created_at=F.lit(datetime(2024, 1, 1)), is_deleted=F.lit(False))
    return Store.open(spark, sf001).with_tables(order_lines=rows("order_lines", n), users=rows("users", 500),
                                                products=rows("products", 7), datasets=datasets)


def test_a_busy_day_is_sorted_by_several_tasks(spark, sf001):
    details = base.order_details(_busy_day(spark, sf001))
    joining = "spark.sql.adaptive.coalescePartitions.enabled"  # small partitions would become one again
    before = spark.conf.get(joining)
    spark.conf.set(joining, "false")
    try:
        shares = details.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.set(joining, before)
    assert sum(shares) == 20_000
    assert max(shares) < 10_000


def test_exported_rows_are_read_by_several_tasks(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "PART_ROWS", 1_000)
    got = reports.export_order_details(_busy_day(spark, sf001), Filters(), f"{tmp_path}/export")
    assert got.count() == 20_000
    assert len(got.inputFiles()) >= 20
    assert sum(1 for _ in open(f"{tmp_path}/export/order-details.csv")) == 20_001
