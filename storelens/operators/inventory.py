"""Stock, profitability, restocking and growth advice per product.

Facts are aggregated per ``product_id`` before the catalogue join, so the hot
product costs one partial-aggregate row per task, not a skewed join partition.
The growth classes compare each product's units with the exact median over
the tenant's sold products, computed from range-partitioned positions rather
than one task holding every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.columns import MONEY_2DP, money_sum
from storelens.functions.ranking import exact_quantiles
from storelens.operators.base import BASE_CTES as _CTES
from storelens.operators.base import (
    Filters, active_datasets, filtered_order_lines, resolved_products,
)
from storelens.sources.store import Store

# Thresholds and defaults of the inventory rules.
LOW_STOCK_LIMIT = 25          # below this a catalogue row is flagged LOW
DEFAULT_STOCK = 100           # stock assumed for a sold product without a count
DEFAULT_COST_SHARE = 0.7      # cost assumed as this share of price when missing
RESTOCK_STOCK_BELOW = 35      # restock candidates: stock below this ...
RESTOCK_MIN_QTY = 50          # ... and never order fewer units than this
RESTOCK_COVER = 1.5           # target units = 1.5 x units sold
RICH_MARGIN = 25              # margin (%) above which a product is "rich"


def stock_status(store: Store, filters: Filters = Filters()) -> DataFrame:
    """The tenant's catalogue rows in active uploads, sold or not, as stored."""
    b = filters.business_id
    products = store.products.where(F.col("business_id") == F.lit(b))
    return (products.join(active_datasets(store, b), ["business_id", "dataset_id"], "left_semi")
            .select("product_id", "product_name", "category", "price", "stock", "cost_price"))


def low_stock(store: Store, filters: Filters = Filters(), limit: int = 12) -> DataFrame:
    """The ``limit`` rows with least stock (null as 0), flagged LOW below 25."""
    rows = stock_status(store, filters).withColumn("stock", F.coalesce(F.col("stock"), F.lit(0)))
    top = rows.orderBy(F.col("stock").asc(), F.col("product_id").asc(),
                       F.col("product_name").asc()).limit(limit)
    # At most ``limit`` rows remain, so numbering them needs no partitioning.
    return (top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("stock").asc(), F.col("product_id").asc(), F.col("product_name").asc())))
        .select(F.col("rank").cast("int"), "product_id", "product_name", "category",
                F.col("stock").cast("int"),
                F.when(F.col("stock") < LOW_STOCK_LIMIT, "LOW").otherwise("OK").alias("flag"))
        .orderBy("rank"))


def product_profitability(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Units, revenue, cost, profit and margin per sold, catalogued product."""
    lines = filtered_order_lines(store, filters)
    per_id = lines.groupBy("business_id", "product_id").agg(
        F.sum("quantity").cast("long").alias("quantity_sold"),
        money_sum(F.col("total_amount")).alias("_revenue"))
    cat = resolved_products(store, filters.business_id).select(
        "business_id", "product_id", "product_name", "category", "price", "stock", "cost_price")
    j = per_id.join(cat, ["business_id", "product_id"], "inner")
    price = F.coalesce(F.col("price"), F.lit(0).cast(T.DecimalType(18, 4)))
    cost = F.coalesce(F.col("cost_price").cast(T.DecimalType(20, 5)),
                      (price * F.lit(DEFAULT_COST_SHARE).cast(T.DecimalType(2, 1))).cast(T.DecimalType(20, 5)))
    j = (j.withColumn("_price", price)
         .withColumn("_cost", cost)
         .withColumn("stock", F.coalesce(F.col("stock"), F.lit(DEFAULT_STOCK)).cast("int"))
         .withColumn("total_cost", (F.col("_cost") * F.col("quantity_sold").cast(T.DecimalType(20, 0)))
                     .cast(T.DecimalType(38, 6))))
    profit = F.col("_revenue").cast(T.DecimalType(38, 6)) - F.col("total_cost")
    j = j.withColumn("_profit", profit)
    margin = F.when(F.col("_revenue") > 0,
                    F.round(F.lit(100.0) * F.col("_profit").cast("double")
                            / F.col("_revenue").cast("double"), 2)).otherwise(F.lit(0.0))
    return (j.select(
        "product_id", "product_name", "category", "quantity_sold",
        F.round(F.col("_revenue"), 2).cast(MONEY_2DP).alias("revenue"),
        F.round(F.col("_cost"), 2).cast(MONEY_2DP).alias("cost_price"),
        F.round(F.col("_price"), 2).cast(MONEY_2DP).alias("price"),
        "stock", "total_cost",
        F.round(F.col("_profit"), 2).cast(MONEY_2DP).alias("profit"),
        margin.alias("profit_margin"))
        .orderBy(F.col("profit").desc(), F.col("product_id").asc()))


def restock_plan(store: Store, filters: Filters = Filters(), limit: int | None = 8) -> DataFrame:
    """Most profitable restock orders for products that run low or outsell stock."""
    p = product_profitability(store, filters)
    cand = p.where((F.col("stock") < RESTOCK_STOCK_BELOW) | (F.col("quantity_sold") > F.col("stock")))
    target = (F.lit(RESTOCK_COVER).cast(T.DecimalType(2, 1))
              * F.col("quantity_sold").cast(T.DecimalType(20, 0))).cast("long")
    qty = F.greatest(F.lit(RESTOCK_MIN_QTY).cast("long"), target - F.col("stock").cast("long"))
    out = (cand.withColumn("suggested_restock_qty", qty)
           .withColumn("estimated_cost",
                       (F.col("suggested_restock_qty").cast(T.DecimalType(20, 0)) * F.col("cost_price"))
                       .cast(T.DecimalType(38, 2)))
           .withColumn("estimated_profit",
                       (F.col("suggested_restock_qty").cast(T.DecimalType(20, 0))
                        * (F.col("price") - F.col("cost_price"))).cast(T.DecimalType(38, 2)))
           .withColumn("priority", F.when(F.col("stock") <= 10, "CRITICAL")
                       .when(F.col("stock") < 25, "HIGH").otherwise("MEDIUM"))
           .orderBy(F.col("estimated_profit").desc(), F.col("profit").desc(), F.col("product_id").asc()))
    if limit is not None:
        out = out.limit(limit)
    return out.select("product_id", "product_name", "category",
                      F.col("stock").alias("current_stock"), "quantity_sold",
                      "suggested_restock_qty", "estimated_cost", "estimated_profit", "priority")


# (high demand, rich margin, short stock) -> (status, recommendation, reason)
GROWTH_CLASSES = [
    (True, True, True, "Critical Growth", "Increase Sales & Stock",
     "Sells above the median at a healthy margin but stock covers under half of sales."),
    (True, True, False, "Promote & Accelerate", "Promote Sales (Stock OK)",
     "Sells above the median at a healthy margin with enough stock to push harder."),
    (False, True, None, "High Margin / Low Vol", "Promote Sales (Low Vol)",
     "Earns a healthy margin but sells at or below the median; promotion can lift volume."),
    (True, False, True, "Restock Volume Driver", "Increase Stock (Low Margin)",
     "Drives volume at a thin margin and stock covers under half of sales."),
    (True, False, False, "Stable / Volume Driver", "Maintain (Low Margin)",
     "Drives volume at a thin margin with adequate stock."),
    (False, False, True, "Low Priority Restock", "Hold Promo / Refill Low",
     "Slow seller at a thin margin that is running short; refill modestly."),
    (False, False, False, "Hold / Slow Mover", "Do Not Increase (Hold)",
     "Slow seller at a thin margin with enough stock; hold."),
]


def growth_advice(store: Store, filters: Filters = Filters(), limit: int | None = 8) -> DataFrame:
    """Classify sold products by demand, margin and stock cover into growth actions."""
    p = product_profitability(store, filters)
    med = exact_quantiles(p.withColumn("_g", F.lit(1)), ["_g"], "quantity_sold", [0.5],
                          tie_col="product_id", value_type=T.DecimalType(38, 2)) \
        .select(F.col("q0"))
    j = p.withColumn("_median", med.scalar())
    high = F.col("quantity_sold") > F.col("_median")
    rich = F.col("profit_margin") > RICH_MARGIN
    short = F.col("stock").cast("double") < F.col("quantity_sold").cast("double") / 2
    status = recommendation = reason = None
    for h, r, s, st, rec, why in GROWTH_CLASSES:
        cond = (high if h else ~high) & (rich if r else ~rich)
        if s is not None:
            cond = cond & (short if s else ~short)
        status = (F.when(cond, st) if status is None else status.when(cond, st))
        recommendation = (F.when(cond, rec) if recommendation is None else recommendation.when(cond, rec))
        reason = (F.when(cond, why) if reason is None else reason.when(cond, why))
    out = (j.withColumn("status", status).withColumn("recommendation", recommendation)
           .withColumn("reason", reason)
           .orderBy((F.col("quantity_sold") * F.col("profit_margin")).desc(),
                    F.col("profit").desc(), F.col("product_id").asc()))
    if limit is not None:
        out = out.limit(limit)
    return out.select("product_id", "product_name", "category", "quantity_sold", "profit_margin",
                      F.col("stock").alias("current_stock"), "recommendation", "status", "reason")


# Reference SQL (DuckDB dialect) for tenant 1 without filters.

STOCK_STATUS_SQL = _CTES + """
SELECT p.product_id, p.product_name, p.category, p.price, p.stock, p.cost_price
FROM products p
WHERE p.business_id = 1
  AND EXISTS (SELECT 1 FROM active_ds a WHERE a.business_id = p.business_id
              AND a.dataset_id = p.dataset_id)"""

LOW_STOCK_SQL = STOCK_STATUS_SQL.replace(
    "SELECT p.product_id, p.product_name, p.category, p.price, p.stock, p.cost_price",
    "SELECT p.product_id, p.product_name, p.category, coalesce(p.stock, 0) AS stock") + """
ORDER BY stock, product_id, product_name LIMIT 12"""
LOW_STOCK_SQL = ("SELECT CAST(row_number() OVER (ORDER BY stock, product_id, product_name) AS INTEGER)"
                 " AS rank, product_id, product_name, category, CAST(stock AS INTEGER) AS stock,"
                 " CASE WHEN stock < 25 THEN 'LOW' ELSE 'OK' END AS flag FROM ("
                 + LOW_STOCK_SQL + ") ORDER BY rank")

PRODUCT_PROFITABILITY_SQL = _CTES + """,
per AS (SELECT business_id, product_id, sum(quantity) AS quantity_sold,
               CAST(sum(total_amount) AS DECIMAL(28,4)) AS revenue
        FROM fl GROUP BY 1, 2),
j AS (
  SELECT per.product_id, rp.product_name, rp.category, CAST(per.quantity_sold AS BIGINT) AS quantity_sold,
         per.revenue, coalesce(rp.price, 0) AS price,
         coalesce(CAST(rp.cost_price AS DECIMAL(20,5)), CAST(coalesce(rp.price, 0) * 0.7 AS DECIMAL(20,5))) AS cost,
         CAST(coalesce(rp.stock, 100) AS INTEGER) AS stock
  FROM per JOIN rp USING (business_id, product_id)),
k AS (SELECT *, CAST(cost * quantity_sold AS DECIMAL(38,6)) AS total_cost FROM j)
SELECT product_id, product_name, category, quantity_sold,
       CAST(round(revenue, 2) AS DECIMAL(28,2)) AS revenue,
       CAST(round(cost, 2) AS DECIMAL(28,2)) AS cost_price,
       CAST(round(price, 2) AS DECIMAL(28,2)) AS price, stock, total_cost,
       CAST(round(CAST(revenue AS DECIMAL(38,6)) - total_cost, 2) AS DECIMAL(28,2)) AS profit,
       CASE WHEN revenue > 0 THEN round(100.0 * CAST(CAST(revenue AS DECIMAL(38,6)) - total_cost AS DOUBLE)
                                        / CAST(revenue AS DOUBLE), 2) ELSE 0.0 END AS profit_margin
FROM k ORDER BY profit DESC, product_id"""

RESTOCK_PLAN_SQL = """
WITH pp AS (""" + PRODUCT_PROFITABILITY_SQL + """),
c AS (SELECT *, CAST(greatest(50, CAST(trunc(1.5 * quantity_sold) AS BIGINT) - stock) AS BIGINT) AS q
      FROM pp WHERE stock < 35 OR quantity_sold > stock)
SELECT product_id, product_name, category, stock AS current_stock, quantity_sold,
       q AS suggested_restock_qty,
       CAST(q * cost_price AS DECIMAL(38,2)) AS estimated_cost,
       CAST(q * (price - cost_price) AS DECIMAL(38,2)) AS estimated_profit,
       CASE WHEN stock <= 10 THEN 'CRITICAL' WHEN stock < 25 THEN 'HIGH' ELSE 'MEDIUM' END AS priority
FROM c ORDER BY estimated_profit DESC, profit DESC, product_id LIMIT 8"""

GROWTH_ADVICE_SQL = """
WITH pp AS (""" + PRODUCT_PROFITABILITY_SQL + """),
m AS (SELECT median(quantity_sold) AS med FROM pp),
c AS (SELECT pp.*, quantity_sold > med AS high, profit_margin > 25 AS rich,
             CAST(stock AS DOUBLE) < quantity_sold / 2.0 AS short FROM pp, m)
SELECT product_id, product_name, category, quantity_sold, profit_margin, stock AS current_stock,
       CASE WHEN high AND rich AND short THEN 'Increase Sales & Stock'
            WHEN high AND rich THEN 'Promote Sales (Stock OK)'
            WHEN rich THEN 'Promote Sales (Low Vol)'
            WHEN high AND short THEN 'Increase Stock (Low Margin)'
            WHEN high THEN 'Maintain (Low Margin)'
            WHEN short THEN 'Hold Promo / Refill Low'
            ELSE 'Do Not Increase (Hold)' END AS recommendation,
       CASE WHEN high AND rich AND short THEN 'Critical Growth'
            WHEN high AND rich THEN 'Promote & Accelerate'
            WHEN rich THEN 'High Margin / Low Vol'
            WHEN high AND short THEN 'Restock Volume Driver'
            WHEN high THEN 'Stable / Volume Driver'
            WHEN short THEN 'Low Priority Restock'
            ELSE 'Hold / Slow Mover' END AS status
FROM c ORDER BY quantity_sold * profit_margin DESC, profit DESC, product_id LIMIT 8"""
