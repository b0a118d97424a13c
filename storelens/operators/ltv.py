"""Lifetime value: first-30-day features, a rule of thumb, boosted trees, metrics.

Features come from one pass over a tenant's active lines, first reduced to one
row per (customer, day). A customer's window then holds at most one row per
calendar day, so the per-customer window that finds the first purchase is
bounded by the date span, not by how much a heavy buyer orders.

Each tenant has its own boosted regression trees. Trees split a feature at a few dozen places only,
so customers whose features lie between the same places are alike to them. Such groups are counted and summed up first;
one job then fits every tenant's trees on that summary, whose size does not follow the number of customers.
Small tenants (fewer than 8 returning customers) use the rule of thumb instead.

The fitted trees are a table of leaves: a leaf is the
range of each feature that leads to it, and what it adds to the prediction. Joined by
tenant, that table scores or measures everybody in one pass, however many tenants there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.columns import MONEY_SUM
from storelens.functions.lineage import stored
from storelens.functions.ranking import positions
from storelens.operators.base import BASE_CTES as _CTES
from storelens.operators.base import Filters, active_datasets, active_lines, resolved_users
from storelens.sources.store import Store

INITIAL_DAYS = 30                 # the initial window: first purchase + 30 days
HEURISTIC_SHARE = 0.35            # rule of thumb: share of initial spend ...
HEURISTIC_PER_LINE = 12           # ... plus this amount per initial line
MIN_TRAIN = 8                     # fewer eligible customers: rule of thumb
LARGE_TRAIN = 16                  # from here: bigger model and a hold-out
LARGE_MODEL = {"trees": 50, "depth": 3}
SMALL_MODEL = {"trees": 30, "depth": 2}
LEARNING_RATE = 0.1
BINS = 32                         # ranges into which a feature can be split
HOLDOUT_SHARE = 0.25
FEATURES = ["initial_spent", "initial_quantity", "initial_frequency", "initial_days"]
DEFAULT_EDGES = [100, 250, 500, 1000]


def _features(lines: DataFrame, users: DataFrame) -> DataFrame:
    daily = lines.groupBy("business_id", "user_id", "order_date").agg(
        F.sum("total_amount").alias("_amt"), F.sum("quantity").alias("_qty"),
        F.count(F.lit(1)).alias("_lines"))
    daily = daily.join(users.select("business_id", "user_id"), ["business_id", "user_id"], "left_semi")
    w = Window.partitionBy("business_id", "user_id")
    daily = daily.withColumn("_first", F.min("order_date").over(w))
    initial = F.col("order_date") <= F.date_add(F.col("_first"), INITIAL_DAYS)
    per = daily.groupBy("business_id", "user_id").agg(
        F.min("_first").alias("first_purchase_date"),
        F.coalesce(F.sum(F.when(initial, F.col("_amt"))), F.lit(0)).cast(MONEY_SUM).alias("initial_spent"),
        F.coalesce(F.sum(F.when(initial, F.col("_qty"))), F.lit(0)).cast("long").alias("initial_quantity"),
        F.coalesce(F.sum(F.when(initial, F.col("_lines"))), F.lit(0)).cast("long").alias("initial_frequency"),
        F.max(F.when(initial, F.col("order_date"))).alias("_last_initial"),
        F.coalesce(F.sum(F.when(~initial, F.col("_amt"))), F.lit(0)).cast(MONEY_SUM).alias("future_spent"),
        F.max("order_date").alias("_last"))
    per = (per.withColumn("initial_days", F.datediff("_last_initial", "first_purchase_date").cast("int"))
           .withColumn("days_on_books", F.datediff("_last", "first_purchase_date").cast("int")))
    return per.join(users, ["business_id", "user_id"], "inner").select(
        "business_id", "user_id", "name", "age", "gender", "country", "first_purchase_date",
        "initial_spent", "initial_quantity", "initial_frequency", "initial_days", "future_spent",
        "days_on_books")


def _customers(store: Store, business_id: int | None) -> DataFrame:
    """Resolved customers whose chosen row lies in an active upload."""
    users = resolved_users(store, business_id)
    return users.join(active_datasets(store, business_id), ["business_id", "dataset_id"],
                      "left_semi").select("business_id", "user_id", "name", "age", "gender", "country")


def features_all(store: Store, business_id: int | None) -> DataFrame:
    return _features(active_lines(store, business_id), _customers(store, business_id))


def ltv_features(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Per customer: first-30-day spend, units, lines and span; later spend; days on books."""
    return features_all(store, filters.business_id).drop("business_id")


def _heuristic_cols(df: DataFrame) -> DataFrame:
    pred = (F.lit(HEURISTIC_SHARE).cast(T.DecimalType(3, 2)) * F.col("initial_spent")
            + F.lit(HEURISTIC_PER_LINE) * F.col("initial_frequency"))
    return (df.withColumn("predicted_future_spent", F.round(pred, 2).cast("double"))
            .withColumn("predicted_total_ltv",
                        F.round(F.col("initial_spent") + F.round(pred, 2), 2).cast("double"))
            .withColumn("actual_total_spent",
                        F.round(F.col("initial_spent") + F.col("future_spent"), 2).cast("double")))


def ltv_heuristic(store: Store, filters: Filters = Filters()) -> DataFrame:
    """Rule of thumb: 0.35 x initial spend + 12 per initial line, not clipped."""
    f = ltv_features(store, filters)
    return _heuristic_cols(f).select("user_id", "initial_spent", "initial_frequency", "future_spent",
                                     "predicted_future_spent", "predicted_total_ltv",
                                     "actual_total_spent")


_PRED_COLS = ["user_id", "name", "age", "gender", "country", "first_purchase_date", "initial_spent",
              "initial_frequency", "future_spent", "predicted_future_spent", "predicted_total_ltv",
              "actual_total_spent", "method"]


def ltv_predictions(store: Store, filters: Filters = Filters(), model_dir: str | None = None) -> DataFrame:
    """Boosted-tree predictions of later spend for every customer, highest LTV first.

    ``model_dir/model`` gets the leaves of the fitted trees, ``model_dir/training`` one JSON row with the training-set size.
    """
    customers, leaves, _ = fit_models(store, filters.business_id, measure=False)
    if model_dir:
        leaves.drop("trial", "measured").coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/model")
        training = customers.agg(F.coalesce(F.max("eligible"), F.lit(0)).alias("training_rows"))
        (training.select(F.lit(filters.business_id).cast("long").alias("business_id"), "training_rows",
                         F.lit("heuristic" if leaves.isEmpty() else "model").alias("method"))
         .coalesce(1).write.mode("overwrite").json(f"{model_dir}/training"))
    return (_scored(customers, leaves).select(*_PRED_COLS)
            .orderBy(F.col("predicted_total_ltv").desc(), F.col("user_id").asc()))


LEAF_COLUMNS = ("business_id long, trial boolean, measured boolean, tree int, leaf int, low array<double>, high array<double>, "
                "value double")


def _with_ranges(customers: DataFrame) -> DataFrame:
    """Add ``_ranges``: for each feature, the upper end of the range that the customer lies in; null if no tenant's customer returned.

    Ranges end halfway between neighbouring values of the tenant's returning customers, or between quantiles of
    them if there are too many values. So a tenant has at most BINS ranges for each feature.
    """
    values = (customers.where(F.col("days_on_books") > INITIAL_DAYS)
              .select("business_id", F.posexplode(F.array(*[F.col(c).cast("double") for c in FEATURES])).alias("_feature", "_value")))
    marks = F.percentile_approx("_value", [i / (BINS - 1) for i in range(BINS)], 10000)
    spread = values.groupBy("business_id", "_feature").agg(marks.alias("_spread"))
    single = values.distinct().groupBy("business_id", "_feature").agg(F.count(F.lit(1)).alias("_values"), marks.alias("_single"))
    chosen = F.array_distinct(F.when(F.col("_values") < BINS, F.col("_single")).otherwise(F.col("_spread")))
    ends = F.transform(F.slice("_marks", 2, BINS), lambda x, i: (x + F.col("_marks")[i]) / 2)
    limits = stored(spread.join(single, ["business_id", "_feature"]).withColumn("_marks", chosen)
                    .groupBy("business_id").agg(F.array_sort(F.collect_list(F.struct("_feature", ends.alias("_ends")))).alias("_limits")))

    def upper(i: int, name: str):
        above = F.filter(F.col("_limits")[i]["_ends"], lambda end: end >= F.col(name).cast("double"))
        return F.coalesce(F.get(above, F.lit(0)), F.lit(math.inf))

    ranges = F.when(F.col("_limits").isNotNull(), F.array(*[upper(i, name) for i, name in enumerate(FEATURES)]))
    return customers.join(limits, "business_id", "left").withColumn("_ranges", ranges).drop("_limits")


def _best_split(uppers: np.ndarray, count: np.ndarray, wanted: np.ndarray) -> tuple[int, float] | None:
    """The feature and limit that lower the squared error most; None if no split does."""
    best, gain = None, 1e-9
    for feature, column in enumerate(uppers.T):
        limits, place = np.unique(column, return_inverse=True)
        n, s = (np.bincount(place, x).cumsum() for x in (count, wanted))
        gains = s[:-1] ** 2 / n[:-1] + (s[-1] - s[:-1]) ** 2 / (n[-1] - n[:-1]) - s[-1] ** 2 / n[-1]
        if len(gains) and gains.max() > gain:
            best, gain = (feature, limits[gains.argmax()]), gains.max()
    return best


def boosted_leaves(uppers: np.ndarray, count: np.ndarray, spent: np.ndarray, trees: int, depth: int) -> list[tuple]:
    """Boosted regression trees over groups of like customers, as rows (tree, leaf, low, high, value).

    ``uppers`` holds the upper ends of each group's features, ``count`` its customers and ``spent`` their later spending.
    """
    predicted, leaves = np.zeros(len(count)), []
    for tree in range(trees):
        # The first tree fits the spending itself, each later one the slope of the squared error: twice what is left.
        weight, wanted = (LEARNING_RATE, 2 * (spent - count * predicted)) if tree else (1.0, spent)
        nodes = [(np.arange(len(count)), [-math.inf] * len(FEATURES), [math.inf] * len(FEATURES), 0)]
        while nodes:
            rows, low, high, level = nodes.pop()
            split = _best_split(uppers[rows], count[rows], wanted[rows]) if level < depth else None
            if split is None:
                value = float(weight * wanted[rows].sum() / count[rows].sum())
                predicted[rows] += value
                leaves.append((tree, len(leaves), low, high, value))
                continue
            feature, limit = split
            below = uppers[rows, feature] <= limit
            nodes.append((rows[below], low, [float(limit) if i == feature else h for i, h in enumerate(high)], level + 1))
            nodes.append((rows[~below], [float(limit) if i == feature else v for i, v in enumerate(low)], high, level + 1))
    return leaves


def _fit(customers: DataFrame, measure: bool) -> DataFrame:
    """Rows of LEAF_COLUMNS for every tenant; ``measured`` marks the model whose errors are reported."""
    alike = (customers.where(F.col("days_on_books") > INITIAL_DAYS).groupBy("business_id", "_held", "_ranges")
             .agg(F.count(F.lit(1)).alias("_count"), F.sum("future_spent").cast("double").alias("_spent"))
             .select("business_id", "_held", "_count", "_spent", *[F.col("_ranges")[i].alias(c) for i, c in enumerate(FEATURES)]))

    def fit(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values([*FEATURES, "_held"])  # sums don't depend on the order of arrival
        large, rows = groups["_count"].sum() >= LARGE_TRAIN, []
        for trial in (True, False) if measure and large else (False,):
            used = groups[~groups["_held"]] if trial else groups
            n = used["_count"].sum()
            if n >= MIN_TRAIN:
                found = boosted_leaves(used[FEATURES].to_numpy(), used["_count"].to_numpy(float), used["_spent"].to_numpy(),
                                       **(LARGE_MODEL if n >= LARGE_TRAIN else SMALL_MODEL))
                rows += [(groups["business_id"].iloc[0], trial, trial or not large, *leaf) for leaf in found]
        return pd.DataFrame(rows, columns=["business_id", "trial", "measured", "tree", "leaf", "low", "high", "value"])

    # Tenants are few bytes each but take time to fit, so they are spread by number, not by size.
    tasks = int(alike.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return alike.repartition(tasks, "business_id").groupBy("business_id").applyInPandas(fit, LEAF_COLUMNS)


def _with_prediction(customers: DataFrame, leaves: DataFrame) -> DataFrame:
    """Add ``_pred``, the sum of the leaves that a customer falls into; null without a model."""
    def add_up(groups: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        groups = groups if len(trees) else groups[:0]
        ranges, predicted = np.array(groups["_ranges"].tolist()).reshape(-1, len(FEATURES)), np.zeros(len(groups))
        for leaf in trees.sort_values(["tree", "leaf"]).itertuples():
            predicted[((ranges > leaf.low) & (ranges <= leaf.high)).all(axis=1)] += leaf.value
        return groups.assign(_pred=predicted)

    # Customers in the same ranges reach the same leaves, so each such group is looked up once.
    groups = customers.select("business_id", "_ranges").distinct().groupBy("business_id")
    predicted = groups.cogroup(leaves.groupBy("business_id")).applyInPandas(
        add_up, "business_id long, _ranges array<double>, _pred double")
    return customers.join(predicted, ["business_id", "_ranges"], "left")


def _scored(customers: DataFrame, leaves: DataFrame) -> DataFrame:
    """Predicted later spend and lifetime value; by the rule of thumb where a tenant has no model."""
    known = F.col("_pred").isNotNull()
    later = F.when(known, F.round(F.greatest(F.lit(0.0), F.col("_pred")), 2)).otherwise(F.col("predicted_future_spent"))
    total = F.when(known, F.round(F.col("initial_spent").cast("double") + F.col("predicted_future_spent"), 2)) \
        .otherwise(F.col("predicted_total_ltv"))
    return (_heuristic_cols(_with_prediction(customers, leaves)).withColumn("predicted_future_spent", later)
            .withColumn("predicted_total_ltv", total).withColumn("method", F.when(known, "model").otherwise("heuristic")))


def fit_models(store: Store, business_id: int | None = None, measure: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit and measure one model per tenant: (customers' features, leaves, models).

    With LARGE_TRAIN eligible customers, a quarter is held out, chosen by a hash of the
    customer; a trial model fitted on the others is measured on it, and then the model
    itself is fitted on all. With fewer, the model is measured on its own
    training rows. One job fits all tenants.
    """
    feats = features_all(store, business_id)
    ranked = positions(feats.withColumns({"_open": F.col("days_on_books") > INITIAL_DAYS, "_h": F.xxhash64("user_id")}),
                       ["business_id", "_open"], [F.col("_h").asc(), F.col("user_id").asc()], name="_place")
    sizes = feats.groupBy("business_id").agg(F.count_if(F.col("days_on_books") > INITIAL_DAYS).alias("eligible"))
    held = F.when(F.col("eligible") >= LARGE_TRAIN, F.ceil(F.col("eligible") * HOLDOUT_SHARE)).otherwise(0)
    customers = stored(ranked.join(sizes, "business_id")
                       .withColumn("_held", F.col("_open") & (F.col("_place") <= held)).drop("_h", "_place", "_open"))
    customers = stored(_with_ranges(customers))
    leaves = stored(_fit(customers, measure))

    large = F.col("eligible") >= LARGE_TRAIN
    measured = customers.where(F.when(large, F.col("_held")).otherwise(F.col("days_on_books") > INITIAL_DAYS))
    measured = _with_prediction(measured, leaves.where("measured"))
    actual, error = F.col("future_spent").cast("double"), F.col("future_spent").cast("double") - F.col("_pred")
    quality = measured.where("_pred is not null").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_eval"), F.round(F.avg(F.abs(error)), 2).alias("mae"),
        F.round(1 - F.try_divide(F.avg(error * error), F.var_pop(actual)), 3).alias("r2"))
    fitted = leaves.where(~F.col("trial")).select("business_id", F.lit(True).alias("_fitted")).distinct()
    models = (customers.select("business_id", "eligible").distinct()
              .join(fitted, "business_id", "left").join(quality, "business_id", "left")
              .select("business_id", F.when(F.col("_fitted").isNull(), "heuristic").when(large, "holdout")
                      .otherwise("training").alias("method"), "eligible",
                      F.when(F.col("_fitted"), F.col("eligible")).otherwise(0).alias("training_size"),
                      F.coalesce("n_eval", F.lit(0)).alias("n_eval"), "mae", "r2"))
    return customers, leaves, models


def ltv_model_registry(store: Store, model_dir: str) -> DataFrame:
    """Fit, measure and save every tenant's model, and list what was saved.

    ``model_dir/trees`` holds the leaves of the models, ``model_dir/models`` one row per tenant: method,
    eligible customers, training size, and the error on ``n_eval`` customers.
    """
    _, leaves, models = fit_models(store)
    save_trees(leaves, model_dir)
    models.coalesce(1).write.parquet(f"{model_dir}/models")
    return store.spark.read.parquet(f"{model_dir}/models").orderBy("business_id")


def save_trees(leaves: DataFrame, model_dir: str) -> None:
    leaves.where(~F.col("trial")).drop("trial", "measured").coalesce(1).write.parquet(f"{model_dir}/trees")


def ltv_metrics(store: Store, filters: Filters = Filters()) -> DataFrame:
    """MAE and R squared of the tenant's model: on a hash hold-out (16+) or training rows (8-15)."""
    _, _, models = fit_models(store, filters.business_id)
    nobody = store.spark.range(1).select(F.lit("heuristic").alias("method"), F.lit(0).cast("long").alias("eligible"),
                                         F.lit(0).cast("long").alias("n_eval"))
    found = models.select("method", "eligible", "n_eval", "mae", "r2")
    return found.unionByName(nobody, allowMissingColumns=True).orderBy(F.desc("eligible"), F.desc("n_eval")).limit(1)


def ltv_distribution(store: Store, filters: Filters = Filters(),
                     edges: list[float] | None = None) -> DataFrame:
    """Customers per predicted-LTV bracket (rule of thumb), all five brackets shown."""
    e = list(DEFAULT_EDGES if edges is None else edges)
    labels = _bracket_labels(e)
    h = ltv_heuristic(store, filters)
    idx = F.lit(0)
    for cut in e:
        idx = idx + (F.col("predicted_total_ltv") >= cut).cast("int")
    counts = h.groupBy(idx.alias("_b")).agg(F.count(F.lit(1)).alias("customers"))
    brackets = store.spark.createDataFrame(list(enumerate(labels)), "_b int, bracket string")
    return (brackets.join(counts, "_b", "left")
            .select("bracket", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"), "_b")
            .orderBy("_b").drop("_b"))


def _money_label(v: float) -> str:
    return f"${v:,.0f}" if float(v).is_integer() else f"${v:,.2f}"


def _bracket_labels(edges: list[float]) -> list[str]:
    """'Under $100', '$100 - $250', ..., 'Over $1,000' for the given cut points."""
    labels = [f"Under {_money_label(edges[0])}"]
    for lo, hi in zip(edges, edges[1:]):
        labels.append(f"{_money_label(lo)} - {_money_label(hi)}")
    labels.append(f"Over {_money_label(edges[-1])}")
    return labels


def all_tenant_ltv_predictions(store: Store, model_dir: str | None = None) -> DataFrame:
    """One model per tenant, every tenant's customers scored in one pass over the table of leaves.

    Tenants without a model use the rule of thumb. The trees are saved in ``model_dir`` if given.
    """
    customers, leaves, _ = fit_models(store, measure=False)
    if model_dir:
        save_trees(leaves, model_dir)
    return _scored(customers, leaves).select(
        "business_id", "user_id", "initial_spent", "future_spent", "predicted_future_spent", "predicted_total_ltv",
        "actual_total_spent", "method")


# Reference SQL (DuckDB dialect) for tenant 1.

LTV_FEATURES_SQL = _CTES + """,
cu AS (SELECT ru.* FROM ru JOIN active_ds a ON a.business_id = ru.business_id AND a.dataset_id = ru.dataset_id),
l AS (SELECT fl.*, min(order_date) OVER (PARTITION BY fl.user_id) AS first
      FROM fl WHERE fl.user_id IN (SELECT user_id FROM cu))
SELECT l.user_id, cu.name, cu.age, cu.gender, cu.country, min(first) AS first_purchase_date,
       CAST(coalesce(sum(total_amount) FILTER (WHERE order_date <= first + 30), 0) AS DECIMAL(28,4)) AS initial_spent,
       CAST(coalesce(sum(quantity) FILTER (WHERE order_date <= first + 30), 0) AS BIGINT) AS initial_quantity,
       count(*) FILTER (WHERE order_date <= first + 30) AS initial_frequency,
       CAST(date_diff('day', min(first), max(order_date) FILTER (WHERE order_date <= first + 30)) AS INTEGER) AS initial_days,
       CAST(coalesce(sum(total_amount) FILTER (WHERE order_date > first + 30), 0) AS DECIMAL(28,4)) AS future_spent,
       CAST(date_diff('day', min(first), max(order_date)) AS INTEGER) AS days_on_books
FROM l JOIN cu USING (user_id)
GROUP BY l.user_id, cu.name, cu.age, cu.gender, cu.country"""

LTV_HEURISTIC_SQL = """
WITH f AS (""" + LTV_FEATURES_SQL + """)
SELECT user_id, initial_spent, initial_frequency, future_spent,
       CAST(round(0.35 * initial_spent + 12 * initial_frequency, 2) AS DOUBLE) AS predicted_future_spent,
       CAST(round(initial_spent + round(0.35 * initial_spent + 12 * initial_frequency, 2), 2) AS DOUBLE) AS predicted_total_ltv,
       CAST(round(initial_spent + future_spent, 2) AS DOUBLE) AS actual_total_spent
FROM f"""

LTV_DISTRIBUTION_SQL = """
WITH h AS (""" + LTV_HEURISTIC_SQL + """),
b AS (SELECT * FROM (VALUES (0, 'Under $100'), (1, '$100 - $250'), (2, '$250 - $500'),
                            (3, '$500 - $1,000'), (4, 'Over $1,000')) t(b, bracket)),
c AS (SELECT (predicted_total_ltv >= 100)::INT + (predicted_total_ltv >= 250)::INT
             + (predicted_total_ltv >= 500)::INT + (predicted_total_ltv >= 1000)::INT AS b,
             count(*) AS customers FROM h GROUP BY 1)
SELECT bracket, coalesce(customers, 0)::BIGINT AS customers FROM b LEFT JOIN c USING (b) ORDER BY b.b"""
