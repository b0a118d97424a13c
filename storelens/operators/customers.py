"""Customer segmentation and retention: RFM, churn risk, win-back offers, outbox.

RFM quartiles are cut per tenant with exact interpolated percentiles and the
frequency score uses exact ranks. Both come from range-partitioned positions
(:mod:`storelens.functions.ranking`), so one very large tenant is spread over
many tasks instead of being held by one. Per-tenant edge rows are tiny and are
joined back by tenant, which makes the same code serve one tenant or all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.columns import MONEY_2DP, MONEY_SUM
from storelens.functions.lineage import stored
from storelens.functions.ranking import positions, quantiles_of_ranked
from storelens.operators.base import BASE_CTES as _CTES
from storelens.operators.base import (
    Filters, active_lines, filtered_order_lines, resolved_products, resolved_users,
)
from storelens.operators.baskets import top_rules
from storelens.sources.store import Store

QUARTILES = [0.0, 0.25, 0.5, 0.75, 1.0]
EDGE_TYPE = T.DecimalType(38, 10)

# Churn classes: (days absent up to, status, discount %); above the last bound: Churned, 40 %.
CHURN_MIN_DAYS = 30
CHURN_CLASSES = [(60, "At Risk", 15), (90, "Dormant", 20)]
CHURN_ELSE = ("Churned", 40)
COUPON_PREFIX = "COMEBACK"
FALLBACK_PRODUCT = "Featured Product"
EXCLUDED_EMAIL_SUFFIX = "@example.com"


def _bin(value: str, prefix: str) -> F.Column:
    """1 + number of the three inner edges strictly below the value."""
    v = F.col(value).cast(EDGE_TYPE)
    return (F.lit(1) + (v > F.col(f"{prefix}1")).cast("int") + (v > F.col(f"{prefix}2")).cast("int")
            + (v > F.col(f"{prefix}3")).cast("int"))


def rfm_from_customers(cust: DataFrame) -> DataFrame:
    """Score per-customer ``business_id, user_id, last, frequency, monetary`` by tenant quartiles.

    The three measures are stacked into one column and numbered in a single
    range-partitioned sort per (tenant, measure): recency and monetary
    positions give their quartile edges, and frequency positions (ties by
    user_id) are the frequency ranks themselves.
    """
    today = cust.groupBy("business_id").agg(F.max("last").alias("_today"))
    cust = cust.join(today, "business_id", "inner").withColumn(
        "recency", F.datediff(F.col("_today"), F.col("last")).cast("int")).drop("_today")
    stacked = cust.select("business_id", "user_id", F.explode(F.array(
        F.struct(F.lit("r").alias("measure"), F.col("recency").cast(EDGE_TYPE).alias("v")),
        F.struct(F.lit("f").alias("measure"), F.col("frequency").cast(EDGE_TYPE).alias("v")),
        F.struct(F.lit("m").alias("measure"), F.col("monetary").cast(EDGE_TYPE).alias("v")),
    )).alias("_s")).select("business_id", "user_id", "_s.measure", "_s.v")
    ranked = positions(stacked, ["business_id", "measure"], [F.col("v").asc(), F.col("user_id").asc()],
                       name="_pos")
    q = quantiles_of_ranked(ranked.where(F.col("measure") != "f"), ["business_id", "measure"], "v",
                            "_pos", QUARTILES, EDGE_TYPE)
    rec = q.where(F.col("measure") == "r")
    mon = q.where(F.col("measure") == "m")
    edges = (rec.select("business_id", "n", *[F.col(f"q{i}").alias(f"r{i}") for i in range(5)])
             .join(mon.select("business_id", *[F.col(f"q{i}").alias(f"m{i}") for i in range(5)]),
                   "business_id", "inner"))
    distinct = None
    for p in ("r", "m"):
        for i in range(4):
            ok = F.col(f"{p}{i}") < F.col(f"{p}{i + 1}")
            distinct = ok if distinct is None else distinct & ok
    edges = edges.withColumn("_valid", (F.col("n") >= 2) & distinct)
    franks = ranked.where(F.col("measure") == "f").select("business_id", "user_id",
                                                          F.col("_pos").alias("_frank"))
    # Inner edges of ranks 1..n: 1 + (n - 1) p.
    for i, p in ((1, 0.25), (2, 0.5), (3, 0.75)):
        edges = edges.withColumn(f"f{i}", (F.lit(1) + (F.col("n") - 1) * F.lit(p)).cast(EDGE_TYPE))
    j = cust.join(franks, ["business_id", "user_id"], "inner").join(edges, "business_id", "inner")
    r = F.when(F.col("_valid"), F.lit(5) - _bin("recency", "r"))
    fs = F.when(F.col("_valid"), _bin("_frank", "f"))
    ms = F.when(F.col("_valid"), _bin("monetary", "m"))
    return (j.withColumn("r_score", r.cast("int")).withColumn("f_score", fs.cast("int"))
            .withColumn("m_score", ms.cast("int"))
            .withColumn("rfm_score", F.concat(F.col("r_score").cast("string"),
                                              F.col("f_score").cast("string"),
                                              F.col("m_score").cast("string")))
            .select("business_id", "user_id", "recency", "frequency", "monetary",
                    "r_score", "f_score", "m_score", "rfm_score"))


def _customer_totals(lines: DataFrame, users: DataFrame) -> DataFrame:
    per = lines.groupBy("business_id", "user_id").agg(
        F.max("order_date").alias("last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_amount").cast(MONEY_SUM).alias("monetary"))
    return per.join(users, ["business_id", "user_id"], "inner")


def rfm_scores(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Recency, frequency and monetary value of each known customer, scored 1-4."""
    users = resolved_users(store, filters.business_id).select("business_id", "user_id", "name")
    cust = _customer_totals(filtered_order_lines(store, filters), users)
    scored = rfm_from_customers(cust.drop("name"))
    return (scored.join(users, ["business_id", "user_id"], "inner")
            .select("user_id", "name", "recency", "frequency", "monetary",
                    "r_score", "f_score", "m_score", "rfm_score"))


def rfm_top_customers(store: Store, filters: Filters = Filters(), limit: int = 5) -> DataFrame:
    """The best customers by RFM score, then spend, frequency and id."""
    order = [F.col("rfm_score").desc_nulls_last(), F.col("monetary").desc(),
             F.col("frequency").desc(), F.col("user_id").asc()]
    top = rfm_scores(store, filters).orderBy(*order).limit(limit)
    # At most ``limit`` rows are numbered.
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "user_id", "name", "recency", "frequency",
                    F.round("monetary", 2).cast(MONEY_2DP).alias("monetary"))
            .orderBy("rank"))


def all_tenant_rfm_scores(store: Store) -> DataFrame:
    """RFM scores of every known customer of every tenant, each tenant on its own quartiles."""
    users = resolved_users(store, None).select("business_id", "user_id")
    cust = _customer_totals(active_lines(store, None), users)
    return rfm_from_customers(cust)


def _detail_cells(store: Store, filters: Filters) -> DataFrame:
    """Lines with both a resolved customer and product, pre-aggregated per (customer, product)."""
    b = filters.business_id
    per = filtered_order_lines(store, filters).groupBy("business_id", "user_id", "product_id").agg(
        F.max("order_date").alias("last"), F.sum("total_amount").alias("amount"))
    users = resolved_users(store, b).select("business_id", "user_id", "name", "email")
    products = resolved_products(store, b).select("business_id", "product_id", "product_name",
                                                  "category")
    return (per.join(users, ["business_id", "user_id"], "inner")
            .join(products, ["business_id", "product_id"], "inner"))


def _churn_from_cells(cells: DataFrame, limit: int | None) -> DataFrame:
    today = cells.select(F.max("last")).scalar()
    per = cells.groupBy("business_id", "user_id").agg(
        F.first("name").alias("customer_name"),
        F.max("last").alias("_last"),
        F.sum("amount").cast(MONEY_SUM).alias("total_spent"))
    per = per.withColumn("days_absent", F.datediff(today, F.col("_last")).cast("int")) \
        .where(F.col("days_absent") > CHURN_MIN_DAYS)
    status = discount = None
    for bound, st, disc in CHURN_CLASSES:
        cond = F.col("days_absent") <= bound
        status = F.when(cond, st) if status is None else status.when(cond, st)
        discount = F.when(cond, disc) if discount is None else discount.when(cond, disc)
    status = status.otherwise(CHURN_ELSE[0])
    discount = discount.otherwise(CHURN_ELSE[1])
    out = (per.withColumn("status", status).withColumn("discount", discount.cast("int"))
           .withColumn("coupon_code", F.concat(F.lit(COUPON_PREFIX), F.col("discount").cast("string")))
           .orderBy(F.col("total_spent").desc(), F.col("user_id").asc()))
    if limit is not None:
        out = out.limit(limit)
    return out.select("business_id", "user_id", "customer_name", "days_absent", "total_spent",
                      "status", "discount", "coupon_code")


def churn_risk(store: Store, filters: Filters = Filters(), limit: int | None = 5) -> DataFrame:
    """Customers absent over 30 days before the latest purchase, biggest spenders first."""
    return _churn_from_cells(_detail_cells(store, filters), limit).drop("business_id") \
        .orderBy(F.col("total_spent").desc(), F.col("user_id").asc())


def winback_offers(store: Store, filters: Filters = Filters(), limit: int | None = 5,
                   rules: DataFrame | None = None) -> DataFrame:
    """For each churn-risk customer: last product of interest and one recommendation."""
    b = filters.business_id
    cells = stored(_detail_cells(store, filters))
    churn = _churn_from_cells(cells, limit)
    mine = cells.join(churn.select("business_id", "user_id"), ["business_id", "user_id"], "left_semi")
    # Latest line, ties by smallest name (then category): min over (-date, name, category).
    latest = mine.groupBy("business_id", "user_id").agg(F.min(F.struct(
        (-F.unix_date("last")).alias("_d"), F.col("product_name").alias("_name"),
        F.col("category").alias("_cat"))).alias("_l"))
    latest = latest.select("business_id", "user_id", F.col("_l._name").alias("interested_product"),
                           F.col("_l._cat").alias("_category"))
    bought = mine.select("business_id", "user_id", "product_name").distinct()
    n_bought = bought.groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("_nb"))

    # (a) the first top rule whose antecedents hold the product, ignoring case.
    rules = top_rules(store, filters) if rules is None else rules
    rule_hits = (rules.select("rank", F.explode("antecedents").alias("_a"),
                              F.col("consequents")[0].alias("_rec"))
                 .select("rank", F.lower("_a").alias("_key"), "_rec"))
    by_rule = (latest.join(F.broadcast(rule_hits), F.lower("interested_product") == F.col("_key"))
               .groupBy("business_id", "user_id")
               .agg(F.min_by("_rec", "rank").alias("_rule_rec")))
    # The top rules are at most 15 rows, so they are broadcast.

    # (b) smallest name of the category the customer never bought: among the
    # first (distinct names bought + 1) names of the category there is one.
    catalogue = resolved_products(store, b).select("business_id", "category", "product_name") \
        .distinct()
    ranked = positions(catalogue, ["business_id", "category"], [F.col("product_name").asc()],
                       name="_pos")
    probe = (latest.join(n_bought, ["business_id", "user_id"], "inner")
             .select("business_id", "user_id", F.col("_category").alias("category"),
                     F.explode(F.sequence(F.lit(1), F.col("_nb") + 1)).alias("_pos")))
    unbought = (probe.join(ranked, ["business_id", "category", "_pos"], "inner")
                .join(bought, ["business_id", "user_id", "product_name"], "left_anti")
                .groupBy("business_id", "user_id").agg(F.min("product_name").alias("_unbought")))
    first_in_cat = ranked.where(F.col("_pos") == 1).select(
        "business_id", F.col("category").alias("_category"), F.col("product_name").alias("_cat_first"))
    catalogue_first = catalogue.select(F.min("product_name")).scalar()

    j = (churn.join(latest, ["business_id", "user_id"], "left")
         .join(by_rule, ["business_id", "user_id"], "left")
         .join(unbought, ["business_id", "user_id"], "left")
         .join(first_in_cat, ["business_id", "_category"], "left")
         .withColumn("_catalogue_first", catalogue_first))
    source = (F.when(F.col("_rule_rec").isNotNull(), "rule")
              .when(F.col("_unbought").isNotNull(), "category_unbought")
              .when(F.col("_cat_first").isNotNull(), "category")
              .when(F.col("_catalogue_first").isNotNull(), "catalogue")
              .otherwise("default"))
    rec = F.coalesce("_rule_rec", "_unbought", "_cat_first", "_catalogue_first",
                     F.lit(FALLBACK_PRODUCT))
    return (j.withColumn("recommended_product", rec).withColumn("source", source)
            .withColumn("action", F.format_string("Offer %d%% discount on %s (Code: %s)",
                                                  F.col("discount"), F.col("recommended_product"),
                                                  F.col("coupon_code")))
            .select("user_id", "customer_name", "days_absent", "total_spent", "status", "discount",
                    "coupon_code", "interested_product", "recommended_product", "source", "action")
            .orderBy(F.col("total_spent").desc(), F.col("user_id").asc()))


def campaign_audience(store: Store, filters: Filters = Filters(), limit: int = 50) -> DataFrame:
    """Win-back mail outbox rows: top offers of customers with a name and usable address."""
    offers = winback_offers(store, filters, limit)
    emails = resolved_users(store, filters.business_id).select("user_id", F.col("email").alias("recipient"))
    return (offers.join(emails, "user_id", "left")
            .where(F.col("customer_name").isNotNull() & (F.col("customer_name") != "")
                   & F.col("recipient").isNotNull() & (F.col("recipient") != "")
                   & ~F.col("recipient").endswith(EXCLUDED_EMAIL_SUFFIX))
            .select("user_id", "customer_name", "recipient",
                    F.format_string("We miss you, %s! Claim your exclusive %d%% discount",
                                    F.col("customer_name"), F.col("discount")).alias("subject"),
                    "days_absent", "discount", "coupon_code", "interested_product",
                    "recommended_product")
            .orderBy("user_id"))


def write_outbox(audience: DataFrame, path: str) -> DataFrame:
    """Append outbox rows for delivery and return what was written."""
    audience.write.mode("append").parquet(path)
    return audience.sparkSession.read.parquet(path)


# Reference SQL (DuckDB dialect) for tenant 1 without filters.

RFM_SCORES_SQL = _CTES + """,
c AS (SELECT fl.user_id, ru.name, max(order_date) AS last, count(*) AS frequency,
             CAST(sum(total_amount) AS DECIMAL(28,4)) AS monetary
      FROM fl JOIN ru USING (business_id, user_id) GROUP BY fl.user_id, ru.name),
r AS (SELECT *, CAST(date_diff('day', last, max(last) OVER ()) AS INTEGER) AS recency,
             row_number() OVER (ORDER BY frequency, user_id) AS frank, count(*) OVER () AS n FROM c),
e AS (SELECT quantile_cont(recency, [0, 0.25, 0.5, 0.75, 1]) AS re,
             quantile_cont(CAST(monetary AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS me FROM r),
s AS (SELECT r.*, e.*,
             n >= 2 AND re[1] < re[2] AND re[2] < re[3] AND re[3] < re[4] AND re[4] < re[5]
             AND me[1] < me[2] AND me[2] < me[3] AND me[3] < me[4] AND me[4] < me[5] AS ok
      FROM r, e),
b AS (SELECT *,
        CASE WHEN ok THEN 5 - (1 + (recency > re[2])::INT + (recency > re[3])::INT + (recency > re[4])::INT) END AS r_score,
        CASE WHEN ok THEN 1 + (frank > 1 + (n - 1) * 0.25)::INT + (frank > 1 + (n - 1) * 0.5)::INT
                         + (frank > 1 + (n - 1) * 0.75)::INT END AS f_score,
        CASE WHEN ok THEN 1 + (monetary > me[2])::INT + (monetary > me[3])::INT + (monetary > me[4])::INT END AS m_score
      FROM s)
SELECT user_id, name, recency, frequency, monetary, CAST(r_score AS INTEGER) AS r_score,
       CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_score
FROM b"""

CHURN_RISK_SQL = _CTES + """,
d AS (SELECT fl.user_id, ru.name, fl.order_date, fl.total_amount
      FROM fl JOIN ru USING (business_id, user_id) JOIN rp USING (business_id, product_id)),
c AS (SELECT user_id, any_value(name) AS customer_name, max(order_date) AS last,
             CAST(sum(total_amount) AS DECIMAL(28,4)) AS total_spent FROM d GROUP BY user_id),
a AS (SELECT *, CAST(date_diff('day', last, (SELECT max(order_date) FROM d)) AS INTEGER) AS days_absent FROM c)
SELECT user_id, customer_name, days_absent, total_spent,
       CASE WHEN days_absent <= 60 THEN 'At Risk' WHEN days_absent <= 90 THEN 'Dormant' ELSE 'Churned' END AS status,
       CASE WHEN days_absent <= 60 THEN 15 WHEN days_absent <= 90 THEN 20 ELSE 40 END AS discount,
       'COMEBACK' || CAST(CASE WHEN days_absent <= 60 THEN 15 WHEN days_absent <= 90 THEN 20 ELSE 40 END AS VARCHAR) AS coupon_code
FROM a WHERE days_absent > 30 ORDER BY total_spent DESC, user_id LIMIT 5"""

RFM_TOP_CUSTOMERS_SQL = """
WITH s AS (""" + RFM_SCORES_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY rfm_score DESC NULLS LAST, monetary DESC, frequency DESC, user_id) AS INTEGER) AS rank,
       user_id, name, recency, frequency, CAST(round(monetary, 2) AS DECIMAL(28,2)) AS monetary
FROM s ORDER BY rank LIMIT 5"""
