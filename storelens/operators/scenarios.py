"""What-if scenarios: projected segment revenue, return on marketing, advisories.

Scenarios are rows of levers (``marketing`` per age band, ``price`` and
``discount`` per category). Baseline cells are the tenant's age band x category
totals, a table of at most (bands x categories) rows; it is attached to every
scenario as one small array, so the projection is a per-scenario map over a
bounded list and scales with the number of scenarios, not with order lines.

Elasticities: demand responds to marketing by ``(1 + m) ^ em`` per age band
and to the effective price ratio ``r = (1 + p)(1 - d)`` by ``r ^ ep`` per
category; revenue additionally scales by ``r``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.base import Filters
from storelens.operators.sales import segment_totals
from storelens.sources.store import Store

# Marketing elasticity per age band, youngest to oldest; 0.2 for any other band.
MARKETING_ELASTICITY = {"18-25": 0.45, "26-35": 0.35, "36-50": 0.25, "50+": 0.15}
MARKETING_DEFAULT = 0.2
# Price elasticity per category; -1.0 for any other category.
PRICE_ELASTICITY = {"Electronics": -1.6, "Clothing": -1.3, "Sports": -1.2,
                    "Home & Kitchen": -1.0, "Toys": -0.9, "Beauty": -0.7}
PRICE_DEFAULT = -1.0
SPEND_SHARE = 0.10            # marketing budget as a share of band revenue per unit of m
ROI_LABELS = [(2.0, "Highly Efficient"), (1.0, "Profitable")]


def _lookup(mapping: dict[str, float], key: F.Column, default: float) -> F.Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, key), F.lit(default))


def _levers(store: Store) -> DataFrame:
    """One value per (scenario, lever, segment); repeats count once, null is 0."""
    return (store.scenario_levers.distinct()
            .groupBy("scenario_id", "lever", "segment")
            .agg(F.coalesce(F.max("value"), F.lit(0.0)).alias("value")))


def _validity(levers: DataFrame) -> DataFrame:
    """Per scenario: valid unless some marketing m < -1 or some category has r <= 0."""
    scen = levers.select("scenario_id").distinct()
    m_bad = levers.where((F.col("lever") == "marketing") & (F.col("value") < -1)) \
        .select("scenario_id").distinct()
    pd = (levers.where(F.col("lever").isin("price", "discount"))
          .groupBy("scenario_id", "segment")
          .agg(F.sum(F.when(F.col("lever") == "price", F.col("value"))).alias("_p"),
               F.sum(F.when(F.col("lever") == "discount", F.col("value"))).alias("_d")))
    r_bad = pd.where((1 + F.coalesce("_p", F.lit(0.0))) * (1 - F.coalesce("_d", F.lit(0.0))) <= 0) \
        .select("scenario_id").distinct()
    bad = m_bad.unionByName(r_bad).distinct().withColumn("_bad", F.lit(True))
    return scen.join(bad, "scenario_id", "left").select(
        "scenario_id", F.col("_bad").isNull().alias("valid"))


def _cells(store: Store, filters: Filters) -> DataFrame:
    return (segment_totals(store, filters)
            .where(F.col("Age_Group").isNotNull() & F.col("Category").isNotNull())
            .select("Age_Group", "Category", F.col("revenue").cast("double").alias("revenue"),
                    F.col("quantity").cast("double").alias("quantity"),
                    F.col("orders").cast("double").alias("orders")))


def _projected_cells(store: Store, filters: Filters) -> DataFrame:
    levers = _levers(store)
    valid = _validity(levers).where("valid").select("scenario_id")
    cells = _cells(store, filters)
    # Bounded by age bands x categories; attached to each scenario as one array.
    cell_list = cells.select(F.collect_list(F.struct(*cells.columns))).scalar()
    grid = valid.select("scenario_id", F.explode(cell_list).alias("_c")).select("scenario_id", "_c.*")
    mk = levers.where(F.col("lever") == "marketing").select(
        "scenario_id", F.col("segment").alias("Age_Group"), F.col("value").alias("_m"))
    pr = levers.where(F.col("lever") == "price").select(
        "scenario_id", F.col("segment").alias("Category"), F.col("value").alias("_p"))
    dc = levers.where(F.col("lever") == "discount").select(
        "scenario_id", F.col("segment").alias("Category"), F.col("value").alias("_d"))
    j = (grid.join(mk, ["scenario_id", "Age_Group"], "left")
         .join(pr, ["scenario_id", "Category"], "left")
         .join(dc, ["scenario_id", "Category"], "left"))
    m = F.coalesce("_m", F.lit(0.0))
    r = (1 + F.coalesce("_p", F.lit(0.0))) * (1 - F.coalesce("_d", F.lit(0.0)))
    em = _lookup(MARKETING_ELASTICITY, F.col("Age_Group"), MARKETING_DEFAULT)
    ep = _lookup(PRICE_ELASTICITY, F.col("Category"), PRICE_DEFAULT)
    k = F.pow(1 + m, em) * F.pow(r, ep)
    return j.select(
        "scenario_id", "Age_Group", "Category", m.alias("_m"),
        F.col("revenue").alias("baseline_revenue"), (F.col("revenue") * k * r).alias("projected_revenue"),
        F.col("quantity").alias("baseline_quantity"), (F.col("quantity") * k).alias("projected_quantity"),
        F.col("orders").alias("baseline_orders"), (F.col("orders") * k).alias("projected_orders"))


_MEASURES = ["baseline_revenue", "projected_revenue", "baseline_quantity", "projected_quantity",
             "baseline_orders", "projected_orders"]


def scenario_projection(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Projected cells of every valid scenario, plus age-band and category totals."""
    cells = _projected_cells(store, filters).drop("_m")
    by_age = cells.groupBy("scenario_id", "Age_Group").agg(*[F.sum(c).alias(c) for c in _MEASURES]) \
        .select("scenario_id", F.lit("age").alias("grain"), "Age_Group",
                F.lit(None).cast("string").alias("Category"), *_MEASURES)
    by_cat = cells.groupBy("scenario_id", "Category").agg(*[F.sum(c).alias(c) for c in _MEASURES]) \
        .select("scenario_id", F.lit("category").alias("grain"),
                F.lit(None).cast("string").alias("Age_Group"), "Category", *_MEASURES)
    return (cells.select("scenario_id", F.lit("cell").alias("grain"), "Age_Group", "Category", *_MEASURES)
            .unionByName(by_age).unionByName(by_cat)
            .orderBy("scenario_id", "grain", F.col("Age_Group").asc_nulls_last(),
                     F.col("Category").asc_nulls_last()))


def _pct(delta: str, base: str) -> F.Column:
    return F.when(F.col(base) > 0, 100.0 * F.col(delta) / F.col(base)).otherwise(F.lit(0.0))


def scenario_roi(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Per scenario: revenue and line deltas, extra marketing spend and its return."""
    cells = _projected_cells(store, filters)
    per = cells.groupBy("scenario_id").agg(
        F.sum("baseline_revenue").alias("baseline_revenue"),
        F.sum(F.col("projected_revenue") - F.col("baseline_revenue")).alias("revenue_delta"),
        F.sum("baseline_orders").alias("_bo"),
        F.sum(F.col("projected_orders") - F.col("baseline_orders")).alias("orders_delta"),
        F.sum(F.lit(SPEND_SHARE) * F.col("baseline_revenue") * F.col("_m")).alias("extra_spend"))
    roi = F.when(F.col("extra_spend") != 0, F.col("revenue_delta") / F.col("extra_spend"))
    label = (F.when(F.col("extra_spend") == 0, "No Spend Change")
             .when(F.col("roi") >= ROI_LABELS[0][0], ROI_LABELS[0][1])
             .when(F.col("roi") >= ROI_LABELS[1][0], ROI_LABELS[1][1])
             .when(F.col("roi") > 0, "Diminishing Returns").otherwise("Net Loss"))
    scored = (per.withColumn("revenue_pct", _pct("revenue_delta", "baseline_revenue"))
              .withColumn("orders_pct", _pct("orders_delta", "_bo"))
              .withColumn("roi", roi).withColumn("label", label))
    valid = _validity(_levers(store))
    return (valid.join(scored, "scenario_id", "left")
            .select("scenario_id", "valid", *[F.when(F.col("valid"), F.col(c)).alias(c) for c in
                                              ["baseline_revenue", "revenue_delta", "revenue_pct",
                                               "orders_delta", "orders_pct", "extra_spend", "roi",
                                               "label"]])
            .orderBy("scenario_id"))


# (flag, lever, segment or None for every category, test on the lever value)
ADVISORY_RULES = [
    ("youth_marketing", "marketing", "18-25", lambda v: v > 0),
    ("senior_marketing", "marketing", "50+", lambda v: v > 0.30),
    ("electronics_price_up", "price", "Electronics", lambda v: v > 0.15),
    ("electronics_price_cut", "price", "Electronics", lambda v: v < -0.10),
    ("beauty_price_up", "price", "Beauty", lambda v: v > 0),
    ("deep_discount", "discount", None, lambda v: v > 0.25),
]


def scenario_advisories(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Flags on risky levers of each valid scenario that changes something."""
    roi = scenario_roi(store, filters)
    # Products and sums of doubles leave a tiny remainder where nothing changed.
    dust = F.abs(F.col("baseline_revenue")) * 1e-9
    live = roi.where(F.col("valid") & ((F.abs("revenue_delta") > dust) | (F.abs("extra_spend") > dust))) \
        .select("scenario_id")
    levers = _levers(store).join(live, "scenario_id", "left_semi")
    cats = _cells(store, filters).select(F.col("Category").alias("segment")).distinct()
    flags = None
    for flag, lever, segment, test in ADVISORY_RULES:
        cond = (F.col("lever") == lever) & test(F.col("value"))
        if segment is not None:
            cond = cond & (F.col("segment") == segment)
        part = levers.where(cond).select("scenario_id", F.lit(flag).alias("flag"), "segment", "value",
                                         F.lit(lever != "marketing").alias("_is_cat"))
        flags = part if flags is None else flags.unionByName(part)
    with_cat = flags.join(cats.withColumn("_has", F.lit(True)), "segment", "left")
    return (with_cat.where(~F.col("_is_cat") | F.col("_has").isNotNull())
            .select("scenario_id", "flag", "segment", "value")
            .orderBy("scenario_id", "flag", "segment"))
