"""Exact search for the vectors with the largest inner products.

Vectors are grouped into buckets of similar length, because the inner product
of a query with a bucket is at most the query's length times the longest vector's.
A query starts with a lower bound of its k-th best product, taken from the longest
vectors of all, and visits only buckets that can beat it. In a bucket, that
bound becomes a local limit for the cosine: where it is high, only vectors whose
coordinates lie close enough to the query's largest ones are kept; where it is low,
only vectors that are long enough. Products of what remains are computed in full, and the
bound rises as better vectors are found.

The whole bucket lies in memory, with a bounded size; queries pass it as a stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.tables import stored

BUCKET_BYTES = 64 << 20       # of one bucket, as 64-bit numbers
LEADING_VECTORS = 2048        # the longest vectors, sent to all tasks to give every query its first bound
BLOCK_ROWS = 4096             # vectors of a bucket looked at together
QUERY_ROWS = 512              # queries looked at together
COORDINATES = 3               # coordinates compared where the cosine must be high ...
HIGH_COSINE = 0.9             # ... which is from here on
SLACK = 1e-9                  # rounding allowed in limits, never in products


def _matrix(column: pa.Array, scale: float) -> np.ndarray:
    """Scaled and floored vectors as rows; shorter ones are filled up with zeros."""
    size = np.diff(column.offsets.to_numpy())
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(size), int(size.max(initial=0))))
    out[np.arange(out.shape[1]) < size[:, None]] = values
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    width = min(queries.shape[1], vectors.shape[1])
    return queries[:, :width] @ vectors[:, :width].T


def _units(vectors: np.ndarray, length: np.ndarray) -> np.ndarray:
    return vectors / np.where(length > 0, length, 1)[:, None]


class _Bucket:
    """The vectors of one bucket, longest first."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        length = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        self.rows, self.ids, self.vectors, self.length = rows[order], ids[order], vectors[order], length[order]

    def search(self, rows: np.ndarray, queries: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query index, vector id, product) of at least the k best of every query that reach its bound."""
        length = np.sqrt((queries * queries).sum(axis=1))
        unit = _units(queries, length)
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for low in range(0, len(self.rows), BLOCK_ROWS):
            block = slice(low, low + BLOCK_ROWS)
            reach = length * self.length[low]
            with np.errstate(divide="ignore", invalid="ignore"):
                cosine = np.where(reach > 0, bound / reach, np.where(bound > 0, np.inf, -np.inf))
            near = np.flatnonzero((cosine >= HIGH_COSINE) & (cosine <= 1 + SLACK))
            hits = [best] + [self._close(i, block, rows, queries, unit, cosine[i], bound[i]) for i in near]
            wide = np.flatnonzero(cosine < HIGH_COSINE)
            if len(wide):
                hits.append(self._long(wide, block, rows, queries, length, bound))
            best = _best(*(np.concatenate(part) for part in zip(*hits)), k)
            owner, count = np.unique(best[0], return_counts=True)
            last = np.cumsum(count) - 1
            full = count == k
            bound = bound.copy()
            bound[owner[full]] = np.maximum(bound[owner[full]], best[2][last[full]])
        return best

    def _close(self, i, block, rows, queries, unit, cosine, bound):
        """Vectors at a small enough angle to one query, judged by its largest coordinates."""
        vectors, length = self.vectors[block], self.length[block]
        keep = rows[i] != self.rows[block]
        width = min(unit.shape[1], vectors.shape[1])
        angle = np.arccos(min(cosine, 1.0)) + np.sqrt(SLACK)
        for axis in np.argsort(-np.abs(unit[i, :width]))[:COORDINATES]:
            middle = np.arccos(np.clip(unit[i, axis], -1, 1))
            value = vectors[:, axis]
            keep &= (value >= np.cos(min(middle + angle, np.pi)) * length - SLACK) & \
                (value <= np.cos(max(middle - angle, 0.0)) * length + SLACK)
        found = np.flatnonzero(keep)
        score = _products(queries[i:i + 1], vectors[found])[0]
        good = score >= bound
        return np.full(good.sum(), i), self.ids[block][found[good]], score[good]

    def _long(self, which, block, rows, queries, length, bound):
        """Vectors long enough to reach the bound of each query."""
        with np.errstate(divide="ignore", invalid="ignore"):
            shortest = np.where(bound[which] > 0, bound[which] / length[which], 0).min()
        end = np.searchsorted(-self.length[block], -shortest * (1 - SLACK), side="right")
        block = slice(block.start, block.start + int(end))
        score = _products(queries[which], self.vectors[block])
        query, vector = np.nonzero((score >= bound[which, None]) & (rows[which, None] != self.rows[block]))
        return which[query], self.ids[block][vector], score[query, vector]


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of each query, ties to the smaller id, sorted by query and rank."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], ids[keep], score[keep]


def _first_bounds(leaders: list, scale: float, k: int):
    """Adds to each query the k-th best of its products with the leading vectors."""
    rows = np.array([r.row for r in leaders], np.int64)
    vectors = _matrix(pa.array([r.vector for r in leaders], pa.list_(pa.float64())), scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bound = []
            for low in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(low, QUERY_ROWS)
                score = _products(_matrix(part.column("vector"), scale), vectors)
                score[part.column("row").to_numpy()[:, None] == rows] = -np.inf
                if score.shape[1] < k:
                    bound.append(np.full(part.num_rows, -np.inf))
                else:
                    bound.append(np.partition(score, -k, axis=1)[:, -k])
            yield batch.append_column("bound", pa.array(np.concatenate(bound), pa.float64()))
    return run


def _searched(scale: float, k: int):
    names = ["query_row", "query_id", "vec_id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, bucket = None, [], None
        for batch in batches:
            numbers = batch.column("bucket").to_numpy()
            for low in [0, *(np.flatnonzero(np.diff(numbers)) + 1)]:
                part = batch.slice(low, np.searchsorted(numbers, numbers[low], side="right") - low)
                if numbers[low] != number:
                    number, parts, bucket = numbers[low], [], None
                is_vector = part.column("bound").is_null().to_numpy(zero_copy_only=False)
                vectors, queries = part.slice(0, is_vector.sum()), part.slice(is_vector.sum())
                if vectors.num_rows:  # the vectors of a bucket come before its queries
                    parts.append((vectors.column("row").to_numpy(), vectors.column("vec_id").to_numpy(),
                                  _matrix(vectors.column("vector"), scale)))
                if queries.num_rows and bucket is None:
                    width = max(p[2].shape[1] for p in parts)
                    bucket = _Bucket(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]),
                                     np.concatenate([np.pad(p[2], ((0, 0), (0, width - p[2].shape[1]))) for p in parts]))
                    parts = []
                for start in range(0, queries.num_rows, QUERY_ROWS):
                    some = queries.slice(start, QUERY_ROWS)
                    rows, ids = some.column("row").to_numpy(), some.column("vec_id").to_numpy()
                    query, found, score = bucket.search(rows, _matrix(some.column("vector"), scale),
                                                        some.column("bound").to_numpy(), k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[query]), pa.array(ids[query]), pa.array(found), pa.array(score.astype(np.int64))],
                        names=names)
    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: float = 1024) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query row.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers); the queries are
    its rows that meet ``is_query``. Components are multiplied by ``scale`` and rounded down, so
    products are whole numbers, exact up to 2^53. A query is compared with every row but itself;
    other rows with the same id or vector count as any other. Missing components of
    shorter vectors count as 0. Vectors that are null or hold null or non-finite
    components take no part, nor do rows without an id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores go by the smaller ``vec_id``.
    A query has fewer rows only if there are fewer vectors.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
                             F.col("embedding").cast("array<double>").alias("vector"))
              .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & sound))
    count, width = usable.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    buckets = 1 + count * (width or 1) * 8 // BUCKET_BYTES
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale), F.lit(2))))
    # Equal lengths are split by id, so that no bucket outgrows the others.
    base = stored(usable.withColumn("length", length).repartitionByRange(buckets, F.col("length").desc(), "vec_id")
                  .withColumns({"bucket": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "vectors")
    leaders = base.orderBy(F.desc("length"), "row").limit(LEADING_VECTORS).select("row", "vector").collect()

    queries = base.where("is_query").select("row", "vec_id", "vector", "length")
    bounded = queries.mapInArrow(_first_bounds(leaders, scale, k),
                                 "row long, vec_id long, vector array<double>, length double, bound double")
    longest = base.groupBy("bucket").agg(F.max("length").alias("_longest"))
    visits = (bounded.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
              .join(longest, "bucket").where(F.col("length") * F.col("_longest") * (1 + SLACK) >= F.col("bound")))
    columns = ["bucket", "row", "vec_id", "vector"]
    both = (base.select(*columns, F.lit(None).cast("double").alias("bound"))
            .unionByName(visits.select(*columns, "bound"))
            .repartition(buckets, "bucket").sortWithinPartitions("bucket", F.col("bound").isNotNull()))
    found = both.mapInArrow(_searched(scale, k), "query_row long, query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
