"""Do customers come back: purchases after a first month, and a test of the churn classes on the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import money_sum
from storelens.operators.base import active_lines
from storelens.sources.store import Store

# Churn classes by whole days since the last purchase: (name, first day, last day).
CHURN_CLASSES = [("Active", 0, 30), ("At Risk", 31, 60), ("Dormant", 61, 90), ("Churned", 91, None)]
RETURN_DAYS = 90


def cohort_retention(store: Store) -> DataFrame:
    """Customers and revenue of each first-purchase month in every later month, per tenant."""
    monthly = (active_lines(store, None)
               .groupBy("business_id", "user_id", F.trunc("order_date", "month").alias("_month"))
               .agg(F.sum("total_amount").alias("_amount")))
    first = F.min("_month").over(Window.partitionBy("business_id", "user_id"))
    cells = (monthly.withColumn("cohort_month", first)
             .withColumn("month_number", F.months_between("_month", "cohort_month").cast("int"))
             .groupBy("business_id", "cohort_month", "month_number")
             .agg(F.count(F.lit(1)).alias("customers"), money_sum(F.col("_amount")).alias("revenue")))
    # Everybody of a cohort bought in its month 0.
    size = F.max("customers").over(Window.partitionBy("business_id", "cohort_month"))
    return (cells.withColumn("cohort_size", size)
            .select("business_id", "cohort_month", "month_number", "cohort_size", "customers",
                    (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")
            .orderBy("business_id", "cohort_month", "month_number"))


def churn_backtest(store: Store) -> DataFrame:
    """Customers per churn class at past month ends, and how many bought again within RETURN_DAYS.

    From one purchase day to the next, a customer is in each class for one stretch of days, and
    in a part of it the next purchase is near enough to count as a return. Only
    the ends of these stretches are kept, as +1 and -1 on a day; running sums per tenant
    and class then give the counts on every test day. So the work grows with purchases, not with customers times days.
    """
    lines = active_lines(store, None)
    later = F.lead("order_date").over(Window.partitionBy("business_id", "user_id").orderBy("order_date"))
    days = lines.select("business_id", "user_id", "order_date").distinct().withColumn("_next", later)
    steps = []
    for status, low, high in CHURN_CLASSES:
        start, end = F.date_add("order_date", low), F.col("_next")  # no end: still away today
        if high is not None:
            end = F.least(end, F.date_add("order_date", high + 1))
        near = F.when(F.col("_next").isNotNull(), F.greatest(start, F.date_sub("_next", RETURN_DAYS)))
        counted = end.isNull() | (start < end)
        steps += [F.when(when, F.struct(F.lit(status).alias("status"), day.alias("day"), F.lit(customers).alias("customers"),
                                        F.lit(returned).alias("returned")))
                  for when, day, customers, returned in (
                      (counted, start, 1, 0), (start < end, end, -1, 0), (near < end, near, 0, 1), (near < end, end, 0, -1))]
    changes = (days.select("business_id", F.explode(F.array_compact(F.array(*steps))).alias("_s"))
               .select("business_id", "_s.*").groupBy("business_id", "status", "day")
               .agg(F.sum("customers").alias("customers"), F.sum("returned").alias("returned")))

    latest = lines.groupBy("business_id").agg(F.max("order_date").alias("_latest"))
    tests = (lines.select("business_id", F.last_day("order_date").alias("day")).distinct().join(latest, "business_id")
             .where(F.date_add("day", RETURN_DAYS) <= F.col("_latest"))
             .select("business_id", F.explode(F.array(*[F.lit(c[0]) for c in CHURN_CLASSES])).alias("status"), "day",
                     F.lit(True).alias("_test")))
    so_far = Window.partitionBy("business_id", "status").orderBy("day")
    return (changes.join(tests, ["business_id", "status", "day"], "full")
            .withColumns({c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("customers", "returned")})
            .where(F.col("_test") & (F.col("customers") > 0))
            .select("business_id", F.col("day").alias("month_end"), "status", "customers", "returned",
                    (F.col("returned") / F.col("customers")).alias("return_rate"))
            .orderBy("business_id", "month_end", "status"))


# Reference SQL (DuckDB dialect) over every tenant.

_ACTIVE = """
WITH fl AS (
  SELECT o.* FROM order_lines o JOIN datasets d ON d.business_id = o.business_id AND d.id = o.dataset_id
  WHERE coalesce(d.is_deleted, false) = false)"""

COHORT_RETENTION_SQL = _ACTIVE + """,
c AS (SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY business_id, user_id)) AS cohort FROM fl),
s AS (SELECT business_id, cohort, count(DISTINCT user_id) AS size FROM c GROUP BY 1, 2)
SELECT c.business_id, CAST(c.cohort AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort, order_date) AS INTEGER) AS month_number, any_value(size) AS cohort_size,
       count(DISTINCT user_id) AS customers, count(DISTINCT user_id) / any_value(size) AS retention,
       CAST(sum(total_amount) AS DECIMAL(28,4)) AS revenue
FROM c JOIN s ON s.business_id = c.business_id AND s.cohort = c.cohort GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

CHURN_BACKTEST_SQL = _ACTIVE + """,
t AS (SELECT DISTINCT business_id, last_day(order_date) AS d FROM fl),
k AS (SELECT t.* FROM t JOIN (SELECT business_id, max(order_date) AS latest FROM fl GROUP BY 1) m USING (business_id)
      WHERE d + 90 <= latest),
c AS (SELECT k.business_id, k.d, user_id, k.d - max(order_date) FILTER (WHERE order_date <= k.d) AS away,
             coalesce(bool_or(order_date > k.d AND order_date <= k.d + 90), false) AS returned
      FROM k JOIN fl USING (business_id) GROUP BY 1, 2, 3)
SELECT business_id, d AS month_end, CASE WHEN away <= 30 THEN 'Active' WHEN away <= 60 THEN 'At Risk'
         WHEN away <= 90 THEN 'Dormant' ELSE 'Churned' END AS status,
       count(*) AS customers, count(*) FILTER (WHERE returned) AS returned, count(*) FILTER (WHERE returned) / count(*) AS return_rate
FROM c WHERE away IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""
