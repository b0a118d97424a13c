"""Compact files of token ids, in document order.

Ids are written with a canonical Huffman code made from their counts over the
whole corpus; no code is longer than ``MAX_BITS``, so a table of that many
bits decodes an id in one look-up. A file set is a folder with two tables:

* ``codebook``: ``id, bits``, the code length of every id that occurs. Codes
  follow from the lengths: shorter ones first, then by id.
* ``blocks``: each row holds consecutive documents and can be decoded alone.
  ``part, before`` place it (tokens of the same part that come earlier),
  ``docs`` and ``tokens`` list its documents, ``payload`` has their codes,
  most significant bit first, each document starting at a full byte, and
  ``marks`` has the bit offset of every ``STRIDE``-th id of each document.

Parts follow one another in ascending order of document id.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import new_folder

MAX_BITS = 18
STRIDE = 256
BLOCK_TOKENS = 1 << 18
CACHED_WORDS = 1 << 18  # in each half of the cache
#: White space and the letters and digits after it, or whatever else follows up to the next white space. No token
#: reaches across the start of such a run; "'s" and the like stay whole.
RUN = re.compile(r"[^\S\x1c-\x1f]*+(?:[^\W_]++|[\S\x1c-\x1f]++)|\s+")


@lru_cache(maxsize=1)
def _tokenizer(model: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_str(model), [{}, {}]


def _encode(model: str, texts: list[str | None]) -> list[bytes]:
    """Ids of each text as 32-bit little-endian integers; words seen before are not encoded again."""
    tokenizer, cache = _tokenizer(model)
    if len(cache[0]) > CACHED_WORDS:
        cache[:] = {}, cache[0]  # words met again move back from the older half, so frequent ones stay
    known, older = cache
    runs = [RUN.findall(t) if t else [] for t in texts]
    missing = set().union(*runs).difference(known)
    new = list(missing.difference(older))
    known.update((word, older[word]) for word in missing.difference(new))
    for start in range(0, len(new), 10_000):
        some = new[start:start + 10_000]
        for word, coded in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
            known[word] = pack(f"<{len(coded)}I", *coded.ids)
    return [b"".join(map(known.__getitem__, words)) for words in runs]


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths for positive counts, none above ``max_bits`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols do not fit codes of {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    coins = counts[order].astype(np.float64)
    level, is_coin = coins, [np.ones(n, bool)]
    for _ in range(max_bits - 1):
        even = len(level) // 2 * 2
        both = np.concatenate([coins, level[0:even:2] + level[1:even:2]])
        place = np.argsort(both, kind="stable")
        level = both[place]
        is_coin.append(place < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for coin in reversed(is_coin):
        own = int(coin[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Codes for encoding and the look-up table for decoding."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        ids, bits = ids[order], bits[order]
        starts = np.cumsum(1 << (MAX_BITS - bits)) - (1 << (MAX_BITS - bits))
        self.code = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.bits = np.zeros(len(self.code), np.int64)
        self.code[ids], self.bits[ids] = starts >> (MAX_BITS - bits), bits
        self.symbol = np.zeros(1 << MAX_BITS, np.uint32)
        self.length = np.ones(1 << MAX_BITS, np.int64)
        used = np.repeat(np.arange(len(ids)), 1 << (MAX_BITS - bits))
        self.symbol[:len(used)], self.length[:len(used)] = ids[used], bits[used]

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes of ``ids`` one after another, and the bit offset of every STRIDE-th."""
        bits = self.bits[ids]
        ends = np.cumsum(bits)
        # Each code lies in one 32-bit word or reaches into the next; no two overlap, so sums join them.
        word, shift = (ends - bits) >> 5, (64 - ((ends - bits) & 31) - bits).astype(np.uint64)
        pair = self.code[ids] << shift
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(word[-1]) + 2, np.uint64)
        joined = np.add.reduceat(pair, first)
        out[word[first]] += joined >> np.uint64(32)
        out[word[first] + 1] += joined & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes()[:(int(ends[-1]) + 7) // 8], (ends - bits)[::STRIDE]

    def unpack(self, payload: bytes, marks: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Ids of all documents of a block; all marked stretches advance side by side."""
        data = np.frombuffer(payload + b"\0" * 8, np.uint8).astype(np.uint32)
        stretches = -(-tokens // STRIDE)
        sizes = np.full(len(marks), STRIDE)
        sizes[np.cumsum(stretches) - 1] = tokens - (stretches - 1) * STRIDE
        out = np.zeros((len(marks), STRIDE), np.uint32)
        at, last = marks.astype(np.int64), (len(data) - 4) * 8
        for k in range(int(sizes.max())):
            byte = np.minimum(at, last - 8) >> 3
            window = data[byte] << 24 | data[byte + 1] << 16 | data[byte + 2] << 8 | data[byte + 3]
            code = (window >> (32 - MAX_BITS - (at & 7)).astype(np.uint32)) & ((1 << MAX_BITS) - 1)
            out[:, k] = self.symbol[code]
            at = at + self.length[code]
        return out[np.arange(STRIDE) < sizes[:, None]]


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every text, append ``end_id``, and write the file set to a new ``folder``.

    A null text has the end id alone. Rows with a null id come first, and rows
    sharing an id are written one after the other. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            coded = _encode(model.value, batch["text"].tolist())
            for start in range(0, len(coded), 200):
                some = coded[start:start + 200]
                own = np.bincount(np.frombuffer(b"".join([*some, end * len(some)]), "<u4"), minlength=len(total))
                own[:len(total)] += total
                total = own
            # Two bytes hold most vocabularies' ids; a document with larger ones keeps four.
            ids = [np.frombuffer(c + end, "<u4") for c in coded]
            wide = [bool(x.max() > 0xFFFF) for x in ids]
            yield pd.DataFrame({"doc": batch["doc"], "wide": wide, "counts": None,
                                "ids": [x.astype("<u4" if w else "<u2").tobytes() for w, x in zip(wide, ids)]})
        some = np.flatnonzero(total)
        yield pd.DataFrame({"doc": pd.array([None], "Int64"), "wide": [None], "ids": [None],
                            "counts": [[{"id": i, "n": n} for i, n in zip(some.tolist(), total[some].tolist())]]})

    # Each task adds a last row without ids: how often it met each id.
    plain = new_folder(spark, "token-ids")
    rows.mapInPandas(encode, "doc long, wide boolean, ids binary, counts array<struct<id: long, n: long>>") \
        .write.option("compression", "zstd").parquet(plain)
    written = spark.read.parquet(plain)
    coded = written.where("ids is not null").select("doc", "wide", "ids")

    # One row per id of the vocabulary, whatever the corpus.
    counts = written.select(F.inline("counts")).groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    ids = counts["id"].to_numpy(np.int64)
    bits = code_lengths(counts["n"].to_numpy(np.int64))
    spark.createDataFrame(pd.DataFrame({"id": ids, "bits": bits}), "id long, bits long").coalesce(1) \
        .write.parquet(f"{folder}/codebook")
    book = spark.sparkContext.broadcast((ids, bits))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codebook(*book.value)
        for batch in batches:
            ids = [np.frombuffer(x, "<u4" if wide else "<u2") for wide, x in zip(batch["wide"], batch["ids"])]
            packed = [codes.pack(x) for x in ids]
            yield pd.DataFrame({"doc": batch["doc"], "n": [len(x) for x in ids],
                                "payload": [p for p, _ in packed], "marks": [m for _, m in packed]})

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            block = (batch["n"].cumsum() - batch["n"]) // BLOCK_TOKENS
            for _, some in batch.groupby(block):
                starts = np.cumsum([0, *map(len, some["payload"])])[:-1] * 8
                yield pd.DataFrame({
                    "part": [part], "before": [before], "docs": [some["doc"].astype("Int64").tolist()],
                    "tokens": [some["n"].tolist()], "payload": [b"".join(some["payload"])],
                    "marks": [np.concatenate([m + s for m, s in zip(some["marks"], starts)])]})
                before += int(some["n"].sum())

    (coded.mapInPandas(pack, "doc long, n long, payload binary, marks array<long>")
     .repartitionByRange("doc").sortWithinPartitions("doc", "n", "payload")
     .mapInPandas(gather, "part int, before long, docs array<long>, tokens array<long>, payload binary, marks array<long>")
     .write.option("compression", "zstd").parquet(f"{folder}/blocks"))


def read_tokens(spark: SparkSession, folder: str, digest: bool = False) -> DataFrame:
    """Decode a file set: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` or, with ``digest``, ``ids_crc32``.

    ``start`` counts the ids of all documents before this one.
    """
    codebook = spark.read.parquet(f"{folder}/codebook").toPandas()
    book = spark.sparkContext.broadcast((codebook["id"].to_numpy(np.int64), codebook["bits"].to_numpy(np.int64)))
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per part, that is per task that wrote the files.
    sizes = (blocks.groupBy("part").agg(F.sum(F.aggregate("tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
             .orderBy("part").toPandas())
    offset = spark.sparkContext.broadcast(dict(zip(sizes["part"], sizes["n"].cumsum() - sizes["n"])))
    kind, name = ("long", "ids_crc32") if digest else ("array<long>", "ids")

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codebook(*book.value)
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = codes.unpack(row.payload, np.asarray(row.marks), np.asarray(row.tokens))
                ends = np.cumsum(row.tokens)
                each = np.split(ids.astype("<u4"), ends[:-1])
                yield pd.DataFrame({
                    "doc_id": pd.array(list(row.docs), dtype="Int64"),
                    "start": offset.value[row.part] + row.before + ends - row.tokens, "n_tokens": row.tokens,
                    name: [zlib.crc32(x.tobytes()) for x in each] if digest else each})

    return blocks.mapInPandas(unpack, f"doc_id long, start long, n_tokens long, {name} {kind}")
