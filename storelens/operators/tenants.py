"""Every tenant at once: headline figures, trends, categories, estimates.

These jobs group by ``business_id`` instead of filtering on it. Aggregates
with map-side partial steps keep the large tenant from holding back the
others; exact distinct counts are planned by Spark as a two-level aggregate
keyed by (tenant, customer), which spreads one tenant's customers over many
tasks. The approximate variants use HyperLogLog++ and quantile sketches whose
partial states merge across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import money_sum, month_text
from storelens.operators.base import active_lines, resolved_products, resolved_users
from storelens.sources.store import Store

DISTINCT_RSD = 0.01           # HyperLogLog++ relative standard deviation (1 %)
QUANTILE_ACCURACY = 10000     # rank error about n / 10000


def all_tenant_kpis(store: Store) -> DataFrame:
    """Revenue, lines, exact distinct customers and revenue per line for every tenant."""
    lines = active_lines(store, None)
    return (lines.groupBy("business_id").agg(
        money_sum(F.col("total_amount")).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("customers"))
        .withColumn("avg_order", F.col("revenue").cast("double") / F.col("orders"))
        .orderBy("business_id"))


def all_tenant_monthly_trend(store: Store) -> DataFrame:
    """Revenue per (tenant, month) over active lines."""
    lines = active_lines(store, None)
    return (lines.groupBy("business_id", month_text(F.col("order_date")).alias("month"))
            .agg(money_sum(F.col("total_amount")).alias("total_revenue"))
            .orderBy("business_id", "month"))


def all_tenant_category_sales(store: Store) -> DataFrame:
    """Units and revenue per (tenant, category), each tenant with its own catalogue."""
    per_id = active_lines(store, None).groupBy("business_id", "product_id").agg(
        F.sum("quantity").alias("_q"), F.sum("total_amount").alias("_a"))
    cats = resolved_products(store, None).select("business_id", "product_id", "category")
    return (per_id.join(cats, ["business_id", "product_id"], "inner")
            .groupBy("business_id", "category")
            .agg(F.sum("_q").cast("long").alias("items_sold"), money_sum(F.col("_a")).alias("revenue"))
            .orderBy("business_id", F.col("revenue").desc(), "category"))


def approx_distinct_customers(store: Store, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per (tenant, month) from HyperLogLog++ sketches."""
    lines = active_lines(store, None)
    return (lines.groupBy("business_id", month_text(F.col("order_date")).alias("month"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("customers_estimate"))
            .orderBy("business_id", "month"))


def rfm_measures(store: Store) -> DataFrame:
    """Per known customer of every tenant: recency, frequency, monetary."""
    users = resolved_users(store, None).select("business_id", "user_id")
    per = (active_lines(store, None).groupBy("business_id", "user_id").agg(
        F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").alias("monetary"))
        .join(users, ["business_id", "user_id"], "inner"))
    today = per.groupBy("business_id").agg(F.max("_last").alias("_today"))
    return (per.join(today, "business_id", "inner")
            .select("business_id", "user_id",
                    F.datediff("_today", "_last").alias("recency"), "frequency", "monetary"))


def approx_rfm_quartiles(store: Store, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 25/50/75th percentiles of recency, frequency and monetary per tenant."""
    m = rfm_measures(store)
    long = m.select("business_id", F.explode(F.array(
        F.struct(F.lit("recency").alias("measure"), F.col("recency").cast("double").alias("v")),
        F.struct(F.lit("frequency").alias("measure"), F.col("frequency").cast("double").alias("v")),
        F.struct(F.lit("monetary").alias("measure"), F.col("monetary").cast("double").alias("v")),
    )).alias("_m")).select("business_id", "_m.measure", "_m.v")
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return (long.groupBy("business_id", "measure")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("business_id", "measure", "n", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
            .orderBy("business_id", "measure"))


# Reference SQL (DuckDB dialect) over every tenant.

_ACTIVE_ALL = """
WITH fl AS (
  SELECT o.* FROM order_lines o
  WHERE EXISTS (SELECT 1 FROM datasets d WHERE d.business_id = o.business_id AND d.id = o.dataset_id
                AND coalesce(d.is_deleted, false) = false))"""

ALL_TENANT_KPIS_SQL = _ACTIVE_ALL + """
SELECT business_id, CAST(sum(total_amount) AS DECIMAL(28,4)) AS revenue, count(*) AS orders,
       count(DISTINCT user_id) AS customers, CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_order
FROM fl GROUP BY 1 ORDER BY 1"""

ALL_TENANT_MONTHLY_TREND_SQL = _ACTIVE_ALL + """
SELECT business_id, strftime(order_date, '%Y-%m') AS month,
       CAST(sum(total_amount) AS DECIMAL(28,4)) AS total_revenue
FROM fl GROUP BY 1, 2 ORDER BY 1, 2"""

ALL_TENANT_CATEGORY_SALES_SQL = _ACTIVE_ALL + """,
rp AS (
  SELECT business_id, product_id, category FROM (
    SELECT p.*, row_number() OVER (
      PARTITION BY p.business_id, p.product_id
      ORDER BY coalesce(d.is_deleted, false) ASC, d.created_at DESC, p.dataset_id DESC,
               p.product_name DESC NULLS LAST, p.category DESC NULLS LAST,
               p.price DESC NULLS LAST, p.brand DESC NULLS LAST, p.discount DESC NULLS LAST,
               p.stock DESC NULLS LAST, p.cost_price DESC NULLS LAST) AS rn
    FROM products p JOIN datasets d ON d.id = p.dataset_id AND d.business_id = p.business_id)
  WHERE rn = 1)
SELECT fl.business_id, rp.category, CAST(sum(quantity) AS BIGINT) AS items_sold,
       CAST(sum(total_amount) AS DECIMAL(28,4)) AS revenue
FROM fl JOIN rp USING (business_id, product_id) GROUP BY 1, 2 ORDER BY 1, 4 DESC, 2"""
