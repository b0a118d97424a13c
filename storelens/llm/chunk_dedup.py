"""Remove repeated passages by content-defined chunking.

A rolling gear hash over the last 32 bytes decides where a chunk ends, so equal
passages are cut into equal chunks wherever they stand, and an insertion only
changes the chunks it touches. Chunks are compared by digest. Where neighbouring
chunks that occur earlier in the corpus make up a passage, it goes; a single
repeated chunk is an everyday phrase and stays.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_BYTES, MAX_BYTES = 32, 256
MIN_PASSAGE = 128  # bytes, some twenty words
END_BITS = 5  # after MIN_BYTES, one place in 32 ends a chunk
SPACE = re.compile(rb"[ \t\n\r\v\f]")
GEAR = np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 32, 256, np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """End of every chunk; chunks never split a character."""
    if not data:
        return []
    octets = np.frombuffer(data, np.uint8)
    rolled = GEAR[octets]
    for span in (1, 2, 4, 8, 16):  # sums over 1, 2, 4, ... 32 bytes, older bytes shifted further out
        rolled[span:] += rolled[:-span] << np.uint32(span)
    starts = np.append((octets[1:] & 0xC0) != 0x80, True)  # a character may start after this byte
    ends = (np.flatnonzero((rolled >> np.uint32(32 - END_BITS) == 0) & starts) + 1).tolist()
    out, at, k, n = [], 0, 0, len(data)
    while at < n:
        while k < len(ends) and ends[k] < at + MIN_BYTES:
            k += 1
        end = min(ends[k] if k < len(ends) else n, at + MAX_BYTES, n)
        while end < n and not starts[end - 1]:
            end += 1
        out.append(end)
        at = end
    return out


def chunks(texts: DataFrame) -> DataFrame:
    """``(id, start, end, digest)`` for every chunk of ``texts(id, text)``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, starts, ends, digests = [], [], [], []
            for i, text in zip(batch["id"], batch["text"]):
                data = text.encode() if text else b""
                own = chunk_ends(data)
                begin = [0, *own[:-1]] if own else []
                ids += [i] * len(own)
                starts += begin
                ends += own
                digests += [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(begin, own)]
            yield pd.DataFrame({"id": pd.Series(ids, dtype=batch["id"].dtype), "start": starts, "end": ends,
                                "digest": digests})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(cut, f"id {kind}, start int, end int, digest binary")


def passages(data: bytes, spans: list[tuple[int, int]], min_bytes: int) -> list[tuple[int, int]]:
    """Runs of adjacent ``spans`` with at least ``min_bytes``, without the parts of words at either end."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and runs[-1][1] == start:
            start = runs.pop()[0]
        runs.append((start, end))
    found = []
    for start, end in runs:
        if end - start < min_bytes:
            continue
        spaces = [m.end() for m in SPACE.finditer(data, start, end)]
        if spaces and start and not SPACE.match(data, start - 1):
            start = spaces[0]
        if spaces and end < len(data):
            end = spaces[-1]
        found.append((start, end))
    return found


def drop_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_bytes: int = MIN_PASSAGE) -> DataFrame:
    """``docs`` without the passages whose chunks all occur earlier, by id and place, in the corpus.

    A passage has ``min_bytes`` bytes or more. It is cut between words, or
    between characters where it holds no white space.

    Adds ``n_bytes``, the size of the input text in UTF-8, and ``n_removed``,
    the bytes cut. All other columns stay. A null text stays null, with zero
    bytes. Rows sharing an id are treated as one document and lose the same
    places, as far as whole characters stand there; rows with a null id are left as they are.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    table = chunks(texts)
    place = F.struct("id", "start")
    repeated = (table.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first <> last").select("digest", "first"))
    gone = (table.join(repeated, "digest").where(place != F.col("first"))
            .groupBy(F.col("id").alias("_id")).agg(F.collect_set(F.struct("start", "end")).alias("_gone")))

    @F.pandas_udf("text string, n_bytes long, n_removed long")
    def keep(text: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = []
        for t, spans in zip(text, gone):
            data, parts, at = (t or "").encode(), [], 0
            repeats = [(s["start"], s["end"]) for s in (spans if spans is not None else ())]
            for start, end in passages(data, repeats, min_bytes):
                parts.append(data[at:start])
                at = end
            left = b"".join([*parts, data[at:]]).decode(errors="ignore")
            rows.append((None if t is None else left, len(data), len(data) - len(left.encode())))
        return pd.DataFrame(rows, columns=["text", "n_bytes", "n_removed"])

    return (docs.join(gone, docs[id_col] == gone["_id"], "left")
            .withColumn("_kept", keep(text_col, "_gone"))
            .withColumns({text_col: F.col("_kept.text"), "n_bytes": F.col("_kept.n_bytes"),
                          "n_removed": F.col("_kept.n_removed")}).drop("_id", "_gone", "_kept"))
