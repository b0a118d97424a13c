"""Sales aggregations over a tenant's filtered order lines.

An "order" is an order line throughout, as the dashboards count them.

Every breakdown that needs a dimension aggregates the facts by the join key
first (``user_id`` or ``product_id``) and joins the much smaller partial result
to the resolved dimension afterwards. The map-side partial aggregate absorbs a
hot product or customer, and the join never sees one row per order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.columns import (
    MONEY_2DP, MONEY_SUM, age_band, money_sum, month_text, season, season_order,
)
from storelens.operators.base import BASE_CTES as _CTES
from storelens.operators.base import (
    Filters, filtered_order_lines, resolved_products, resolved_users,
)
from storelens.sources.store import Store


def kpis(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Revenue, line count, exact distinct customers and revenue per line; one row."""
    lines = filtered_order_lines(store, filters)
    agg = lines.agg(
        money_sum(F.col("total_amount")).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("customers"))
    return agg.select(
        "revenue", "orders", "customers",
        F.when(F.col("orders") > 0, F.col("revenue").cast("double") / F.col("orders"))
        .otherwise(F.lit(0.0)).alias("avg_order"),
        (F.col("orders") > 0).alias("has_data"))


def date_range(store: Store, filters: Filters = Filters()) -> DataFrame:
    """First and last order date as yyyy-MM-dd text; nulls when empty."""
    lines = filtered_order_lines(store, filters)
    return lines.agg(
        F.date_format(F.min("order_date"), "yyyy-MM-dd").alias("min_date"),
        F.date_format(F.max("order_date"), "yyyy-MM-dd").alias("max_date"))


def monthly_trend(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Revenue per yyyy-MM month that has lines, ascending; no gap filling."""
    lines = filtered_order_lines(store, filters)
    return (lines.groupBy(month_text(F.col("order_date")).alias("month"))
            .agg(money_sum(F.col("total_amount")).alias("total_revenue"))
            .orderBy("month"))


def top_products(store: Store, filters: Filters = Filters(), limit: int | None = 10) -> DataFrame:
    """Top ``limit`` product ids by units, then named; unknown ids keep their slot."""
    lines = filtered_order_lines(store, filters)
    per_id = lines.groupBy("business_id", "product_id").agg(
        F.sum("quantity").cast("long").alias("total_sold"))
    ranked = per_id.orderBy(F.col("total_sold").desc(), F.col("product_id").asc())
    if limit is not None:
        ranked = ranked.limit(limit)
    names = resolved_products(store, filters.business_id).select(
        "business_id", "product_id", "product_name")
    return (ranked.join(names, ["business_id", "product_id"], "inner")
            .select("product_id", "product_name", "total_sold")
            .orderBy(F.col("total_sold").desc(), F.col("product_id").asc()))


def _per_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("business_id", "product_id").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("total_amount").alias("amount"),
        F.count(F.lit(1)).alias("lines"))


def _per_user(lines: DataFrame) -> DataFrame:
    return lines.groupBy("business_id", "user_id").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("total_amount").alias("amount"),
        F.count(F.lit(1)).alias("lines"))


def category_sales(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Units and revenue per category of known products, highest revenue first."""
    per_id = _per_product(filtered_order_lines(store, filters))
    cats = resolved_products(store, filters.business_id).select(
        "business_id", "product_id", "category")
    return (per_id.join(cats, ["business_id", "product_id"], "inner")
            .groupBy("category")
            .agg(F.sum("quantity").cast("long").alias("items_sold"),
                 money_sum(F.col("amount")).alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("category").asc()))


def payment_mix(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Lines and revenue per exact payment method text, most used first."""
    lines = filtered_order_lines(store, filters)
    return (lines.groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("num_transactions"),
                 money_sum(F.col("total_amount")).alias("total_revenue"))
            .orderBy(F.col("num_transactions").desc(), F.col("payment_method").asc()))


def country_sales(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Lines and revenue per customer country of known customers."""
    per_user = _per_user(filtered_order_lines(store, filters))
    users = resolved_users(store, filters.business_id).select("business_id", "user_id", "country")
    return (per_user.join(users, ["business_id", "user_id"], "inner")
            .groupBy("country")
            .agg(F.sum("lines").cast("long").alias("num_orders"),
                 money_sum(F.col("amount")).alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), F.col("country").asc()))


def age_sales(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Lines and revenue per customer age band of known customers."""
    per_user = _per_user(filtered_order_lines(store, filters))
    users = resolved_users(store, filters.business_id).select("business_id", "user_id", "age")
    return (per_user.join(users, ["business_id", "user_id"], "inner")
            .groupBy(age_band(F.col("age")).alias("age_group"))
            .agg(F.sum("lines").cast("long").alias("num_orders"),
                 money_sum(F.col("amount")).alias("total_revenue"))
            .orderBy("age_group"))


def _per_user_product(lines: DataFrame) -> DataFrame:
    """Lines pre-aggregated to one row per (customer, product)."""
    return lines.groupBy("business_id", "user_id", "product_id").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("total_amount").alias("amount"),
        F.count(F.lit(1)).alias("lines"))


def detailed_cells(store: Store, filters: Filters) -> DataFrame:
    """(customer, product) totals of lines with both a known customer and product.

    Carries the customer's age band and the product's name and category, which
    is all that band- and category-level breakdowns need.
    """
    b = filters.business_id
    cells = _per_user_product(filtered_order_lines(store, filters))
    users = resolved_users(store, b).select("business_id", "user_id", "age")
    products = resolved_products(store, b).select("business_id", "product_id",
                                                  "product_name", "category")
    return (cells.join(users, ["business_id", "user_id"], "inner")
            .join(products, ["business_id", "product_id"], "inner")
            .withColumn("age_group", age_band(F.col("age"))))


def age_top_products(store: Store, filters: Filters = Filters(), top: int = 3) -> DataFrame:
    """Top product names by units per age band, with their share of the band leader."""
    cells = detailed_cells(store, filters)
    per_name = cells.groupBy("age_group", "product_name").agg(
        F.sum("quantity").cast("long").alias("total_quantity"))
    w = Window.partitionBy("age_group").orderBy(F.col("total_quantity").desc(),
                                                F.col("product_name").asc())
    ranked = per_name.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    leader = F.max("total_quantity").over(Window.partitionBy("age_group"))
    pct = F.when(F.col("_leader") > 0,
                 F.round(F.col("total_quantity").cast(T.DecimalType(38, 0)) * 100
                         / F.col("_leader").cast(T.DecimalType(38, 0)), 0)).otherwise(F.lit(0))
    return (ranked.withColumn("_leader", leader)
            .select("age_group", F.col("rank").cast("int").alias("rank"), "product_name",
                    "total_quantity", pct.cast("int").alias("pct_of_leader"))
            .orderBy("age_group", "rank"))


def seasonal_top_products(store: Store, filters: Filters = Filters(), top: int = 3) -> DataFrame:
    """Top product ids by units per season (all years pooled), among known products."""
    lines = filtered_order_lines(store, filters)
    per = lines.groupBy("business_id", season(F.col("order_date")).alias("season"),
                        "product_id").agg(
        F.sum("quantity").cast("long").alias("total_sold"),
        money_sum(F.col("total_amount")).alias("revenue"))
    products = resolved_products(store, filters.business_id).select(
        "business_id", "product_id", "product_name", "category")
    named = per.join(products, ["business_id", "product_id"], "inner")
    w = Window.partitionBy("season").orderBy(F.col("total_sold").desc(), F.col("product_id").asc())
    return (named.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= top)
            .orderBy(season_order(F.col("season")), F.col("total_sold").desc(),
                     F.col("product_id").asc())
            .select("season", "product_id", "product_name", "category", "total_sold", "revenue"))


def segment_totals(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Revenue, units and lines by age band x category, by band and by category."""
    cells = detailed_cells(store, filters).withColumnRenamed("age_group", "Age_Group") \
        .withColumnRenamed("category", "Category")
    grouped = cells.groupingSets(
        [["Age_Group", "Category"], ["Age_Group"], ["Category"]], "Age_Group", "Category")
    return (grouped.agg(F.round(F.sum("amount"), 2).cast(MONEY_2DP).alias("revenue"),
                        F.sum("quantity").cast("long").alias("quantity"),
                        F.sum("lines").cast("long").alias("orders"))
            .orderBy(F.col("Age_Group").asc_nulls_last(), F.col("Category").asc_nulls_last()))


def share_of_total(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Percentage shares beside the dashboard charts, one dimension per source."""
    parts = [
        monthly_trend(store, filters).select(F.lit("month").alias("dimension"),
                                             F.col("month").alias("label"),
                                             F.col("total_revenue").cast("double").alias("value")),
        top_products(store, filters, 10).select(F.lit("product").alias("dimension"),
                                                F.col("product_id").alias("label"),
                                                F.col("total_sold").cast("double").alias("value")),
        category_sales(store, filters).select(F.lit("category").alias("dimension"),
                                              F.col("category").alias("label"),
                                              F.col("revenue").cast("double").alias("value")),
        payment_mix(store, filters).select(F.lit("payment").alias("dimension"),
                                           F.col("payment_method").alias("label"),
                                           F.col("num_transactions").cast("double").alias("value")),
    ]
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    # Each dimension holds only returned chart rows (months, top 10, categories,
    # payment methods), so the window partitions are small.
    total = F.sum("value").over(Window.partitionBy("dimension"))
    return allrows.withColumn(
        "percent", F.when(total > 0, F.round(F.lit(100.0) * F.col("value") / total, 1))
        .otherwise(F.lit(0.0))).orderBy("dimension", "label")


def key_insights(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Up to three plain-language insights, or one 'no insights' sentence."""
    spark = store.spark
    cat = category_sales(store, filters).limit(1).select(
        F.lit(1).alias("position"),
        F.format_string("Highest Revenue Category: '%s' generated $%s.", F.col("category"),
                        F.format_number(F.round(F.col("revenue"), 2), 2)).alias("insight"))
    pay = payment_mix(store, filters).limit(1).select(
        F.lit(2).alias("position"),
        F.format_string("Preferred Payment Method: %s (%d transactions).",
                        F.col("payment_method"), F.col("num_transactions")).alias("insight"))
    k = kpis(store, filters).where(F.col("orders") > 0).select(
        F.lit(3).alias("position"),
        F.format_string("Customer Value: On average, a customer spends $%s per order.",
                        F.format_number(F.round(F.col("revenue").cast(T.DecimalType(38, 10))
                                                / F.col("orders"), 2), 2)).alias("insight"))
    found = cat.unionByName(pay).unionByName(k)
    fallback = spark.createDataFrame(
        [(1, "No specific insights available for the given dataset.")],
        "position int, insight string").join(found.select(F.lit(1).alias("_x")).limit(1),
                                             how="left_anti")
    w = Window.orderBy("position")
    # At most three rows reach this window.
    numbered = found.withColumn("position", F.row_number().over(w))
    return numbered.unionByName(fallback).select(
        F.col("position").cast("int").alias("position"), "insight").orderBy("position")


def revenue_forecast(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Two-month projection: clamped average monthly growth applied to mean revenue."""
    trend = monthly_trend(store, filters)
    stats = trend.agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("total_revenue", "month").alias("first"),
        F.max_by("total_revenue", "month").alias("last"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).alias("total"))
    first = F.col("first").cast("double")
    last = F.col("last").cast("double")
    g = (F.when(F.col("n") < 2, F.lit(0.05))
         .when(F.col("first") == 0, F.when(F.col("last") >= 0, F.lit(0.3)).otherwise(F.lit(-0.2)))
         .otherwise(F.least(F.lit(0.3), F.greatest(F.lit(-0.2), (last - first) / first / F.col("n")))))
    m1 = F.col("total").cast("double") * (1 + F.col("g")) / F.greatest(F.lit(1), F.col("n"))
    return (stats.withColumn("g", g)
            .withColumn("_m1", m1)
            .select(F.col("n").cast("int").alias("months"),
                    F.col("g").alias("growth_rate"),
                    F.round(F.col("_m1"), 2).alias("month_1"),
                    F.round(F.col("_m1") * (1 + F.col("g")), 2).alias("month_2")))


def kpi_label(kpi_df: DataFrame, threshold: float = 5000.0) -> DataFrame:
    """Add the report's business-stage label to a kpis row."""
    return kpi_df.withColumn(
        "label", F.when(F.col("revenue") > threshold, F.lit("stable")).otherwise(F.lit("emerging")))



# Reference SQL (DuckDB dialect) for tenant 1 without filters.

_BAND = """CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
     WHEN age BETWEEN 36 AND 50 THEN '36-50' ELSE '50+' END"""

KPIS_SQL = _CTES + """
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,4)) AS revenue,
       count(*) AS orders, count(DISTINCT user_id) AS customers,
       CASE WHEN count(*) > 0 THEN CAST(sum(total_amount) AS DOUBLE) / count(*) ELSE 0.0 END
         AS avg_order,
       count(*) > 0 AS has_data
FROM fl"""

DATE_RANGE_SQL = _CTES + """
SELECT strftime(min(order_date), '%Y-%m-%d') AS min_date,
       strftime(max(order_date), '%Y-%m-%d') AS max_date FROM fl"""

MONTHLY_TREND_SQL = _CTES + """
SELECT strftime(order_date, '%Y-%m') AS month,
       CAST(sum(total_amount) AS DECIMAL(28,4)) AS total_revenue
FROM fl GROUP BY 1 ORDER BY 1"""

TOP_PRODUCTS_SQL = _CTES + """,
top AS (SELECT product_id, sum(quantity) AS total_sold FROM fl GROUP BY product_id
        ORDER BY total_sold DESC, product_id LIMIT 10)
SELECT top.product_id, rp.product_name, CAST(top.total_sold AS BIGINT) AS total_sold
FROM top JOIN rp USING (product_id)
ORDER BY total_sold DESC, product_id"""

CATEGORY_SALES_SQL = _CTES + """
SELECT rp.category, CAST(sum(fl.quantity) AS BIGINT) AS items_sold,
       CAST(sum(fl.total_amount) AS DECIMAL(28,4)) AS revenue
FROM fl JOIN rp USING (business_id, product_id)
GROUP BY rp.category ORDER BY revenue DESC, category"""

PAYMENT_MIX_SQL = _CTES + """
SELECT payment_method, count(*) AS num_transactions,
       CAST(sum(total_amount) AS DECIMAL(28,4)) AS total_revenue
FROM fl GROUP BY payment_method ORDER BY num_transactions DESC, payment_method"""

COUNTRY_SALES_SQL = _CTES + """
SELECT ru.country, count(*) AS num_orders,
       CAST(sum(fl.total_amount) AS DECIMAL(28,4)) AS total_revenue
FROM fl JOIN ru USING (business_id, user_id)
GROUP BY ru.country ORDER BY total_revenue DESC, country"""

AGE_SALES_SQL = _CTES + """
SELECT """ + _BAND + """ AS age_group, count(*) AS num_orders,
       CAST(sum(fl.total_amount) AS DECIMAL(28,4)) AS total_revenue
FROM fl JOIN ru USING (business_id, user_id)
GROUP BY 1 ORDER BY 1"""

AGE_TOP_PRODUCTS_SQL = _CTES + """,
per AS (
  SELECT """ + _BAND + """ AS age_group, rp.product_name, sum(fl.quantity) AS total_quantity
  FROM fl JOIN ru USING (business_id, user_id) JOIN rp USING (business_id, product_id)
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY age_group
                               ORDER BY total_quantity DESC, product_name) AS rank,
         max(total_quantity) OVER (PARTITION BY age_group) AS leader
  FROM per)
SELECT age_group, CAST(rank AS INTEGER) AS rank, product_name,
       CAST(total_quantity AS BIGINT) AS total_quantity,
       CAST(CASE WHEN leader > 0
            THEN round(CAST(total_quantity AS DECIMAL(38,0)) * 100
                       / CAST(leader AS DECIMAL(38,0)), 0) ELSE 0 END AS INTEGER) AS pct_of_leader
FROM ranked WHERE rank <= 3 ORDER BY age_group, rank"""

SEASONAL_TOP_PRODUCTS_SQL = _CTES + """,
per AS (
  SELECT CASE WHEN month(order_date) IN (12, 1, 2) THEN 'Winter'
              WHEN month(order_date) IN (3, 4, 5) THEN 'Spring'
              WHEN month(order_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
         product_id, sum(quantity) AS total_sold,
         CAST(sum(total_amount) AS DECIMAL(28,4)) AS revenue
  FROM fl GROUP BY 1, 2),
named AS (
  SELECT per.*, rp.product_name, rp.category,
         row_number() OVER (PARTITION BY season ORDER BY total_sold DESC, product_id) AS rn
  FROM per JOIN rp USING (product_id))
SELECT season, product_id, product_name, category, CAST(total_sold AS BIGINT) AS total_sold, revenue
FROM named WHERE rn <= 3
ORDER BY CASE season WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3 ELSE 4 END,
         total_sold DESC, product_id"""

SEGMENT_TOTALS_SQL = _CTES + """,
d AS (
  SELECT """ + _BAND + """ AS age_group, rp.category, fl.total_amount, fl.quantity
  FROM fl JOIN ru USING (business_id, user_id) JOIN rp USING (business_id, product_id))
SELECT age_group AS "Age_Group", category AS "Category",
       CAST(round(sum(total_amount), 2) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS orders
FROM d GROUP BY GROUPING SETS ((age_group, category), (age_group), (category))
ORDER BY "Age_Group" NULLS LAST, "Category" NULLS LAST"""

SHARE_OF_TOTAL_SQL = _CTES + """,
m AS (SELECT 'month' AS dimension, strftime(order_date, '%Y-%m') AS label,
             CAST(sum(total_amount) AS DOUBLE) AS value FROM fl GROUP BY 2),
t AS (SELECT product_id, sum(quantity) AS total_sold FROM fl GROUP BY product_id
      ORDER BY total_sold DESC, product_id LIMIT 10),
p AS (SELECT 'product' AS dimension, t.product_id AS label, CAST(t.total_sold AS DOUBLE) AS value
      FROM t JOIN rp USING (product_id)),
c AS (SELECT 'category' AS dimension, rp.category AS label,
             CAST(sum(fl.total_amount) AS DOUBLE) AS value
      FROM fl JOIN rp USING (business_id, product_id) GROUP BY rp.category),
pay AS (SELECT 'payment' AS dimension, payment_method AS label, CAST(count(*) AS DOUBLE) AS value
        FROM fl GROUP BY payment_method),
u AS (SELECT * FROM m UNION ALL SELECT * FROM p UNION ALL SELECT * FROM c UNION ALL SELECT * FROM pay)
SELECT dimension, label, value,
       CASE WHEN sum(value) OVER (PARTITION BY dimension) > 0
            THEN round(100.0 * value / sum(value) OVER (PARTITION BY dimension), 1)
            ELSE 0.0 END AS percent
FROM u ORDER BY dimension, label"""

REVENUE_FORECAST_SQL = _CTES + """,
m AS (SELECT strftime(order_date, '%Y-%m') AS month, sum(total_amount) AS rev FROM fl GROUP BY 1),
s AS (SELECT count(*) AS n, arg_min(rev, month) AS first, arg_max(rev, month) AS last,
             coalesce(sum(rev), 0) AS total FROM m),
g AS (SELECT n, total, CASE WHEN n < 2 THEN 0.05
                  WHEN first = 0 THEN CASE WHEN last >= 0 THEN 0.3 ELSE -0.2 END
                  ELSE least(0.3, greatest(-0.2, (CAST(last AS DOUBLE) - CAST(first AS DOUBLE))
                                                 / CAST(first AS DOUBLE) / n)) END AS g FROM s)
SELECT CAST(n AS INTEGER) AS months, CAST(g AS DOUBLE) AS growth_rate,
       round(CAST(total AS DOUBLE) * (1 + g) / greatest(1, n), 2) AS month_1,
       round(CAST(total AS DOUBLE) * (1 + g) / greatest(1, n) * (1 + g), 2) AS month_2
FROM g"""
