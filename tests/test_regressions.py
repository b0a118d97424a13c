"""Cases in which one odd row or setting once altered other results."""

from __future__ import annotations

import csv
import glob

import pytest
from pyspark.sql import functions as F

from storelens import jobs
from storelens.functions.ranking import positions
from storelens.operators.datasets import write_error_report


def _files(spark, products: str, orders: str, mapping: str | None = None):
    """One upload's three files; the rows are made up for the test."""
    texts = {"users": "user_id,name\nu1,Ann", "products": products, "orders": orders}
    lines = [(1, f, i, t) for f, text in texts.items() for i, t in enumerate(text.split("\n"))]
    return (spark.createDataFrame(lines, "upload_id long, file string, line_no int, text string"),
            spark.createDataFrame([(1, 1, None, False, mapping)], "upload_id long, business_id long, "
                                  "requested_at timestamp_ntz, clear_data boolean, column_mapping string"))


ORDERS = "order_id,user_id,product_id,quantity,order_date,total_amount\no1,u1,p1,1,2024-01-02,"


def test_positions_are_exact_with_further_columns(spark):
    rows = spark.range(100_000).select((F.rand(3) * 1000).cast("int").alias("v"), "id", F.rand(4).alias("w"))
    got = positions(rows, [], [F.col("v"), F.col("id")]).agg(
        F.count_distinct("pos"), F.min("pos"), F.max("pos"), F.count("w")).first()
    assert tuple(got) == (100_000, 1, 100_000, 100_000)


def test_csv_keeps_quotes_blanks_and_nulls(spark, workdir):
    rows = [('say "hi", please', ""), (" outer ", None), ("a,b", "line\nbreak")]
    back = write_error_report(spark.createDataFrame(rows, "a string, b string"), f"{workdir}/csv")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    with open(glob.glob(f"{workdir}/csv/part-*.csv")[0], newline="", encoding="utf-8") as f:
        assert sorted(map(tuple, list(csv.reader(f))[1:])) == sorted((a, b or "") for a, b in rows)


def test_missing_store_is_an_error(spark, workdir, sf0001):
    with pytest.raises(FileNotFoundError):
        jobs.kpis(spark, f"{workdir}/none")
    assert jobs.kpis(spark, f"file://{sf0001}").collect() == jobs.kpis(spark, sf0001).collect()
