"""Near-duplicate documents by SimHash and a Gray-ordered hierarchical index.

A document's 64-bit fingerprint takes each bit from the majority of its word
shingles' hashes, so texts that share most shingles differ in few bits.
Fingerprints within ``max_bits`` of each other are linked, and linked documents
form a group.

Finding the links: two fingerprints that differ in at most three bits agree on
one of four 16-bit blocks, and on one of four quarters of the other 48 bits.
Every distinct fingerprint is therefore filed under 16 keys of 28 bits, and
no link can be missed. The fingerprints under one key are sorted by Gray rank,
which puts similar ones side by side, and searched through a tree whose nodes
hold the bits that all fingerprints below them share: a search adds up the
differences from the root down and drops a whole branch once they exceed the
limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.lineage import cut
from storelens.llm.components import connected_components
from storelens.llm.tables import row_key

FANOUT = 16
ROWS_AT_ONCE = 1 << 16


def _fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint; bytes.lower and bytes.split act on ASCII only, as wanted."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), ROWS_AT_ONCE):
        part = hashes[start:start + ROWS_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed long; 0 for null texts and texts without words."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return simhash(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Tree over fingerprints in Gray order; each node keeps the bits shared by all below it."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(gray_rank(values), kind="stable")
        shared, pattern = np.full(len(values), ~np.uint64(0)), values[self.order]
        levels = [(shared, pattern)]
        while len(pattern) > FANOUT:
            starts = np.arange(0, len(pattern), FANOUT)
            same = (np.bitwise_and.reduceat(pattern, starts)
                    | ~np.bitwise_or.reduceat(pattern, starts))
            shared = np.bitwise_and.reduceat(shared, starts) & same
            pattern = pattern[starts]
            levels.append((shared, pattern))
        # Below the top, a node only tests the bits its parent has not tested yet.
        self.levels = [
            (mask & ~np.repeat(levels[i + 1][0], FANOUT)[:len(mask)] if i + 1 < len(levels) else mask, bits)
            for i, (mask, bits) in enumerate(levels)][::-1]

    def search(self, queries: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query number, value number) that differ in at most ``max_bits`` bits."""
        top = len(self.levels[0][1])
        query = np.repeat(np.arange(len(queries)), top)
        node = np.tile(np.arange(top), len(queries))
        found = np.zeros(len(query), np.uint8)
        for depth, (mask, bits) in enumerate(self.levels):
            if depth:
                query = np.repeat(query, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                found = np.repeat(found, FANOUT)
                inside = node < len(bits)
                query, node, found = query[inside], node[inside], found[inside]
            found = found + np.bitwise_count((queries[query] ^ bits[node]) & mask[node])
            near = found <= max_bits
            query, node, found = query[near], node[near], found[near]
        return query, self.order[node]


def _forest(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all near pairs do, at most one per fingerprint."""
    index, root = GrayIndex(values), np.arange(len(values))
    for start in range(0, len(values), 1024):
        a, b = index.search(values[start:start + 1024], max_bits)
        a = a + start
        while True:
            ra, rb = root[a], root[b]
            if (ra == rb).all():
                break
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not (root[root] == root).all():
                root = root[root]
    child = np.flatnonzero(root != np.arange(len(values)))
    return values[child], values[root[child]]


def _links(max_bits: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Read rows sorted by key; the rows of one key may span several batches."""
        rest = None
        for batch in _with_end(batches):
            last = batch is None
            rows = rest if last else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rows is None or rows.empty:
                continue
            key, tile = rows["key"].to_numpy(), rows["tile"].to_numpy()
            value = rows["fp"].to_numpy().view(np.uint64)
            cuts = np.flatnonzero((key[1:] != key[:-1]) | (tile[1:] != tile[:-1])) + 1
            bounds = np.concatenate([[0], cuts, [len(key)]])
            if not last:
                rest, bounds = rows.iloc[bounds[-2]:], bounds[:-1]
            pairs = [_forest(value[s:e], max_bits)
                     for s, e in zip(bounds[:-1], bounds[1:]) if e - s > 1]
            if pairs:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
                yield pd.DataFrame({"a": a, "b": b})
    return find


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _keys(fp: Column) -> Column:
    """The 16 routing keys of a fingerprint: a 16-bit block, and 12 of the other 48 bits."""
    keys = []
    for block in range(4):
        turned = F.shiftleft(fp, 16 * block).bitwiseOR(F.shiftrightunsigned(fp, 64 - 16 * block)) \
            if block else fp
        head = F.shiftrightunsigned(turned, 48)
        for quarter in range(4):
            tail = F.shiftrightunsigned(turned, 12 * quarter).bitwiseAND(F.lit(0xFFF))
            keys.append(F.shiftleft(head, 12).bitwiseOR(tail) + F.lit((block * 4 + quarter) << 28))
    return F.array(*keys)


def near_links(fingerprints: DataFrame, max_bits: int = 3, tile_rows: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` of each other.

    A key with more than ``tile_rows`` fingerprints is dealt out: its
    fingerprints are split into tiles by hash, and each pair of tiles becomes a
    group of its own, so no task holds a whole hot key.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the routing keys cover up to 3 differing bits")
    filed = fingerprints.select("fp", F.explode(_keys(F.col("fp"))).alias("key"))
    large = (filed.groupBy("key").count().where(F.col("count") > tile_rows)
             .select("key", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles")))
    dealt = (filed.join(large, "key", "left")
             .withColumn("own", F.when(F.col("tiles").isNull(), 0)
                         .otherwise(F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")))
             .select("key", "fp", F.explode(
                 F.when(F.col("tiles").isNull(), F.array(F.lit(0)))
                 .otherwise(F.transform(
                     F.sequence(F.lit(0), F.col("tiles") - 1),
                     lambda t: F.least(t, F.col("own")) * F.col("tiles") + F.greatest(t, F.col("own"))))
             ).alias("tile")))
    return (dealt.repartition("key", "tile").sortWithinPartitions("key", "tile", "fp")
            .mapInPandas(_links(max_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id of the group; a document
    without partners is its own group. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Other columns are ignored.
    Rows with a null id take part and may get another row's id as their group.
    """
    prints = cut(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    distinct = cut(prints.groupBy("fp").agg(F.min("id").alias("first")))
    groups = connected_components(near_links(distinct, max_bits))
    labelled = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left") \
        .select("fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = labelled.join(smallest, "component").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, all columns as they are.

    Rows without an id come last; a group of such rows keeps one text of them.
    Rows that share both id and text stay or go together.
    """
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"))
    groups = near_duplicates(docs.select(row.alias("_row"), text_col), "_row", text_col, shingle_words, max_bits)
    keep = groups.where(F.col("_row.row") == F.col("component_id.row")).select(F.col("_row.row").alias("_row")).distinct()
    return docs.join(keep, row_key(id_col, text_col) == F.col("_row"), "left_semi")
