"""Remove every byte that lies in a long string occurring more than once.

A suffix array of the corpus would bring equal strings side by side, but has an
entry for every byte. Here only the suffixes that can matter are sorted:

1. Every string of ``LENGTH`` bytes holds an anchor, the least of the hashes in
   its first ``WINDOW`` places, so equal strings have it at the same place.
   An anchor stands for the few dozen strings that share it. Anchors whose
   following bytes occur once in the corpus are done: nothing repeats there.
2. Where all bytes around an anchor occur again, all its strings repeat.
3. What is left are the edges of repeated passages. Their strings are sorted
   as suffixes: sampled splitters deal them to buckets by their leading bytes,
   each bucket sorts by those first and by the rest on ties, and neighbours
   are compared, within a bucket and across the boundaries of buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import stored

LENGTH = 200
WINDOW = 128
SURE = LENGTH - WINDOW + 1  # bytes from the anchor on that all its strings share
PLACE_BITS = np.uint64(31)
GROUP_BYTES = 1 << 17  # short texts are hashed together, in arrays that fit a processor's cache


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * np.uint64(0x9E3779B97F4A7C15) ^ b * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _hashes(data: bytes) -> dict[int, np.ndarray]:
    """For 8, 16, 32, 64 and 128 bytes: a hash of the string of that length at every place; 0 holds the 8 bytes themselves."""
    word = np.zeros(len(data) + 2 * LENGTH, np.uint64)
    word[:len(data)] = np.frombuffer(data, np.uint8)
    for size in (1, 2, 4):
        word[:-size] |= word[size:] << np.uint64(8 * size)
    found = {0: word, 8: _mix(word, word >> np.uint64(32))}
    for size in (8, 16, 32, 64):
        found[2 * size] = _mix(found[size][:-size], found[size][size:])
    return found


def _anchors(hashes: dict[int, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor places, and the first and last start of the strings each stands for, in texts at ``starts`` to ``ends``."""
    n = int(ends[-1])
    # The place in the low bits makes the first of equal hashes the least.
    least = hashes[16][:n + WINDOW - 1]
    least = least >> PLACE_BITS << PLACE_BITS | np.arange(len(least), dtype=np.uint64)
    size = 1
    while size < WINDOW:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    # Strings end where their text does.
    places = _ranges(starts, ends - LENGTH)
    at = (least[places] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    return at[new], places[new], np.append(places[new[1:] - 1], places[-1:])


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` to its ``last``, one range after another."""
    sizes = np.maximum(last - first + 1, 0)
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _groups(texts: pd.Series) -> Iterator[tuple[np.ndarray, dict[int, np.ndarray], np.ndarray, np.ndarray]]:
    """Texts of a batch in groups: their rows, the hashes of the joined bytes, and where each text starts and ends."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        rows.append(row)
        parts.append(text.encode())
        size += len(parts[-1])
        if size >= GROUP_BYTES or row == len(texts) - 1:
            ends = np.cumsum([len(p) for p in parts])
            yield np.array(rows), _hashes(b"".join(parts)), np.append(0, ends[:-1]), ends
            rows, parts, size = [], [], 0


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rows, hashes, starts, ends in _groups(batch["text"]):
            at, first, last = _anchors(hashes, starts, ends)
            text = np.searchsorted(ends, first, "right")
            size, long = last - first + LENGTH, hashes[128]
            around = _mix(_mix(long[first], long[first + np.minimum(128, size - 128)]),
                          _mix(long[first + size - 128], size.astype(np.uint64)))
            yield pd.DataFrame({
                "id": batch["id"].take(rows[text]).array, "first": first - starts[text], "last": last - starts[text],
                "key": _mix(hashes[64][at], hashes[64][at + SURE - 64]).view(np.int64), "around": around.view(np.int64)})


def _suffix_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The strings at the edges: leading 8 bytes in sortable form, a digest of the whole, and the place."""
    for batch in batches:
        for rows, hashes, starts, _ in _groups(batch["text"]):
            edges = [np.asarray(batch["edges"].iat[row], np.int64) for row in rows]
            sizes = [len(e) for e in edges]
            packed, base = np.concatenate(edges), np.repeat(starts, sizes)
            first, last = packed >> 32, packed & 0xFFFFFFFF
            places = _ranges(first + base, last + base)
            yield pd.DataFrame({
                "id": batch["id"].take(np.repeat(np.repeat(rows, sizes), last - first + 1)).array,
                "first": _ranges(first, last), "lead": hashes[0][places].byteswap().view(np.int64),
                "rest": _mix(hashes[128][places], hashes[128][places + LENGTH - 128]).view(np.int64)})


def _mark_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep sorted strings that equal a neighbour, and the first and last one of the bucket."""
    part, held = TaskContext.get().partitionId(), None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        same = ((rows["lead"].diff() == 0) & (rows["rest"].diff() == 0)).to_numpy()
        again = same | np.append(same[1:], False)
        if held is not None:
            again[0] |= held_again
        ends = np.zeros(len(rows), bool)
        ends[0] = held is None
        keep = (again | ends)[:-1]
        yield rows[:-1][keep].assign(part=part, again=again[:-1][keep])
        held, held_again = rows[-1:], bool(again[-1])
    if held is not None:
        yield held.assign(part=part, again=held_again)


def _packed() -> Column:
    """A range of places as one number, which Python reads in arrays."""
    return F.shiftleft(F.col("first").cast("long"), 32) + F.col("last")


def repeated_starts(texts: DataFrame) -> DataFrame:
    """``(id, first, last)``: ranges of places in ``texts(id, text)`` where a repeated string starts."""
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInPandas(_anchor_rows, f"id {kind}, first int, last int, key long, around long")
    # Any row of a class stands for it; first() takes its columns from one row, without the sort that structs need.
    one = ["id", "first", "last"]
    alike = found.groupBy("key", "around").agg(F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in one))
    # Counting over all of these columns lets both uses of the classes read the same shuffle.
    several = alike.groupBy("key").agg(F.count_if(F.col("id").isNotNull() & F.col("first").isNotNull() & F.col("last").isNotNull())
                                       .alias("kinds"), F.sum("n").alias("n")) \
        .where("n > 1").select("key", (F.col("kinds") > 1).alias("mixed"))
    classes = stored(alike.join(several, "key").select("key", "around", "n", "mixed", *one), "classes")
    whole = found.join(classes.where("n > 1").select("key", "around"), ["key", "around"]).select("id", "first", "last")

    edges = stored(classes.where("mixed").groupBy("id")
                   .agg(F.collect_list(_packed()).alias("edges")), "edges")
    suffixes = (texts.dropDuplicates(["id"]).join(edges, "id")
                .mapInPandas(_suffix_rows, f"id {kind}, first int, lead long, rest long"))
    marked = stored(
        suffixes.repartitionByRange("lead", "rest", "id", "first").sortWithinPartitions("lead", "rest")
        .mapInPandas(_mark_neighbours, f"id {kind}, first int, lead long, rest long, part int, again boolean"), "suffixes")
    # Two rows per bucket: the same string on both sides of a boundary.
    ends = marked.groupBy("part").agg(F.min(F.struct("lead", "rest", "id", "first")).alias("a"),
                                      F.max(F.struct("lead", "rest", "id", "first")).alias("b"))
    across = (ends.select(F.explode(F.array("a", "b")).alias("e")).distinct()
              .groupBy("e.lead", "e.rest").count().where("count > 1").select("lead", "rest", F.lit(True).alias("across")))
    partly = marked.join(across, ["lead", "rest"], "left").where("again or across") \
        .select("id", "first", F.col("first").alias("last"))
    return whole.unionByName(partly)


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: what is left after removing all copies of repeated strings.

    Returns the id, ``n_bytes`` of the text in UTF-8, ``n_removed``, ``n_spans``
    (unbroken removed runs), ``kept`` (the remaining bytes) and ``kept_sha256``.
    Strings are judged on the input, within and across documents, never across
    two documents' ends. A null text counts as empty. Ids must be unique: rows sharing an
    id count as one document's copies of each other. Rows with a null id are
    returned whole.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = repeated_starts(texts.where("id is not null and text is not null")).groupBy("id") \
        .agg(F.collect_list(_packed()).alias("spans"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    def keep(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, own in zip(text, spans):
            data, parts, at = (t or "").encode(), [], 0
            ranges = np.sort(np.asarray(own if own is not None else (), np.int64))
            starts, ends = ranges >> 32, np.maximum.accumulate((ranges & 0xFFFFFFFF) + LENGTH)
            # A run ends before the first range that starts behind all earlier ones.
            new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])[:len(ranges)])
            for start, end in zip(starts[new].tolist(), np.append(ends[new[1:] - 1], ends[-1:]).tolist()):
                parts.append(data[at:start])
                at = end
            left = b"".join([*parts, data[at:]])
            rows.append((len(data), len(data) - len(left), len(parts), left, hashlib.sha256(left).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return texts.join(spans, "id", "left").select(F.col("id").alias(id_col), keep("text", "spans").alias("k")) \
        .select(id_col, "k.*")
