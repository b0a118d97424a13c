"""Exact ranks and quantiles without funnelling a group through one task.

``row_number().over(Window.partitionBy(g).orderBy(...))`` sends every row of a
group to a single task. When one tenant or one category holds a third of the
data, that task becomes the whole job. :func:`positions` computes the same
1-based position with a range-partitioned sort instead: rows are spread over
many tasks by the sort key, each task numbers its own rows, and a tiny table of
per-partition counts turns those local numbers into positions within the group.

:func:`exact_quantiles` builds on it to return interpolated percentiles (the
linear method used by pandas and NumPy) by looking up the two neighbouring
positions of every requested percentile, again without a single-task group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.lineage import cut

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
              name: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the exact 1-based position of each row within its group.

    ``order_cols`` must give a total order inside each group (end it with a
    unique key). The numbered rows are written once: Spark would otherwise
    draw the range limits anew for the counts, and the two would not agree.
    """
    n = num_partitions or _partitions(df)
    keys = [F.col(c) for c in group_cols] + list(order_cols)
    local = cut(df.repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)))
    counts = local.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    joined = local.join(offsets, on=["_pid", *group_cols], how="inner")
    return (joined.withColumn(name, (F.col("_before") + F.col("_local") - F.col("_first") + 1)
                              .cast("long"))
            .drop("_pid", "_local", "_first", "_before"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float], tie_col: str | None = None,
                    value_type: T.DataType | None = None) -> DataFrame:
    """Linear-interpolated percentiles of ``value_col`` per group.

    Returns one row per group with ``n`` and one column ``q<i>`` per entry of
    ``probs`` (in that order). ``tie_col`` breaks ties so the sort is total;
    it does not change the values. Decimal inputs keep exact arithmetic.
    """
    order = [F.col(value_col).asc()]
    if tie_col:
        order.append(F.col(tie_col).asc())
    ranked = positions(df.select(*group_cols, value_col, *([tie_col] if tie_col else [])),
                       group_cols, order, name="_pos")
    return quantiles_of_ranked(ranked, group_cols, value_col, "_pos", probs, value_type)


def quantiles_of_ranked(ranked: DataFrame, group_cols: Sequence[str], value_col: str,
                        pos_col: str, probs: Sequence[float],
                        value_type: T.DataType | None = None) -> DataFrame:
    """Interpolated percentiles from rows already numbered 1..n by value within each group."""
    counts = ranked.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    probs_df = counts.select(
        *group_cols, "n",
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"))
                            for i, p in enumerate(probs)])).alias("_q"))
    h = (F.col("n") - 1).cast("double") * F.col("_q.p")
    wanted = probs_df.select(
        *group_cols, "n", F.col("_q.i").alias("_i"),
        (F.floor(h) + 1).cast("long").alias("_lo"),
        (F.ceil(h) + 1).cast("long").alias("_hi"),
        (h - F.floor(h)).cast(T.DecimalType(20, 10)).alias("_frac"))
    vals = ranked.select(*group_cols, F.col(pos_col).alias("_pos"), F.col(value_col).alias("_v"))
    lo = vals.withColumnRenamed("_pos", "_lo").withColumnRenamed("_v", "_vlo")
    hi = vals.withColumnRenamed("_pos", "_hi").withColumnRenamed("_v", "_vhi")
    both = wanted.join(lo, [*group_cols, "_lo"], "left").join(hi, [*group_cols, "_hi"], "left")
    vt = value_type or T.DecimalType(38, 10)
    q = (F.col("_vlo").cast(vt) + F.col("_frac").cast(vt) * (F.col("_vhi").cast(vt) - F.col("_vlo").cast(vt)))
    pairs = both.select(*group_cols, "n", "_i", q.cast(vt).alias("_qv"))
    return pairs.groupBy(*group_cols, "n").agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_qv"))).alias(f"q{i}") for i in range(len(probs))])
