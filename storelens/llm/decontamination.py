"""Find benchmark passages, edited ones included, in training documents.

Seeds are word pairs of the benchmark items. Every edit costs a point and parts
one run of equal words in two, so an alignment with a score of ``s`` holds at
least ``s - 1`` neighbouring pairs of the item. An item can therefore spare its
``s - 2`` most common pairs: any copy that scores enough still holds one of the
others, which are its seeds. Where a document holds a seed and enough other
pairs of the item, the surrounding words are aligned with the item by
Smith-Waterman, which scores copies with words changed, added or left out.

The benchmark goes to the executors in blocks of a fixed number of words, one
pass over the documents per block, so its size is not limited by memory.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import row_key

WORD = re.compile(r"\w+")
SEED_WORDS = 2
MIN_POINTS = 8  # fewer words in common can be chance, unless they are the whole item
BLOCK_WORDS = 2_000_000


class Items:
    """One block of benchmark items: their words as numbers, and where each sequence occurs."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.numbers: dict[str, int] = {}
        self.words = {i: np.array([self.numbers.setdefault(w, len(self.numbers) + 1)
                                   for w in WORD.findall(text.lower())], np.int64) for i, text in rows}
        self.pairs = {i: self.sequences(words).tolist() for i, words in self.words.items()}
        self.codes = np.array(sorted({code for codes in self.pairs.values() for code in codes}), np.int64)

    def sequences(self, words: np.ndarray) -> np.ndarray:
        """A number for every run of SEED_WORDS words; 0 where a word is in no item."""
        n = len(words) - SEED_WORDS + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        code, known = np.zeros(n, np.uint64), np.ones(n, bool)
        for k in range(SEED_WORDS):
            part = words[k:k + n]
            code = (code ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
            known &= part > 0
        return np.where(known, code.view(np.int64) | 1, 0)

    def read(self, text: str | None) -> np.ndarray:
        number = self.numbers.get
        return np.array([number(w, 0) for w in WORD.findall(text.lower())] if text else [], np.int64)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` whose sequence is in an item, and the number of that sequence."""
        own = self.sequences(words)
        if not len(self.codes) or not len(own):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        hit = np.flatnonzero(self.codes[at] == own)
        return hit, own[hit]

    def seeds(self, often: dict[int, int], min_score: float) -> dict[int, list[tuple[int, int]]]:
        """Sequences to search for, with the items and places they stand for; ``often`` counts them in the corpus."""
        found = defaultdict(list)
        for item, codes in self.pairs.items():
            spared = max(0, _least_pairs(len(codes) + 1, min_score) - 1)
            for at in sorted(range(len(codes)), key=lambda i: (often.get(codes[i], 0), codes[i]))[:len(codes) - spared]:
                if codes[at] in often:
                    found[codes[at]].append((item, at))
        return dict(found)


def _least_pairs(size: int, min_score: float) -> int:
    """Fewest neighbouring pairs of an item of ``size`` words in an alignment that scores enough."""
    return _least_points(size, min_score) - 1


def _least_points(size: int, min_score: float) -> int:
    """Alignment score that an item of ``size`` words needs."""
    return max(math.ceil(min_score * size - 1e-9), min(size, MIN_POINTS))


def align(item: np.ndarray, passage: np.ndarray) -> int:
    """Smith-Waterman score: +1 for an equal word, -1 for a changed, added or missing one."""
    best, above = 0, np.zeros(len(passage) + 1, np.int64)
    steps = np.arange(len(passage) + 1)
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(np.maximum(above[:-1] + np.where(passage == word, 1, -1), above[1:] - 1), 0)
        above = np.maximum(np.maximum.accumulate(row + steps) - steps, 0)  # words added in the passage
        best = max(best, int(above.max()))
    return best


def _matches(items: Items, seeds: dict[int, list[tuple[int, int]]], words: np.ndarray,
             min_score: float) -> dict[int, float]:
    """Best score per item found in one document."""
    found: dict[int, float] = {}
    places, codes = (x.tolist() for x in items.find(words))
    held, starts = set(codes), defaultdict(set)
    for at, code in zip(places, codes):
        for item, place in seeds.get(code, ()):
            starts[item].add(at - place)
    spots = set()
    for item, diagonals in starts.items():
        size = len(items.words[item])
        if sum(map(held.__contains__, items.pairs[item])) >= _least_pairs(size, min_score):
            margin = max(8, math.ceil((1 - min_score) * size))  # no copy that scores enough has more words added
            spots |= {(item, d // margin * margin, margin) for d in diagonals}
    for item, start, margin in sorted(spots):
        own = items.words[item]
        size = len(own)
        passage = words[max(0, start - margin):max(0, start + size + 2 * margin)]
        # No alignment scores more than the passage has words of the item.
        if found.get(item, 0) < 1 and np.isin(passage, own).sum() >= _least_points(size, min_score):
            points = align(own, passage)
            if points >= _least_points(size, min_score):
                found[item] = max(found.get(item, 0.0), points / size)
    return found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks of about BLOCK_WORDS words, fetched one partition at a time."""
    block, size = [], 0
    rows = benchmark.where(F.col(text_col).isNotNull()) \
        .select(item_col, text_col).distinct()
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text) // 5 + 1
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", min_score: float = 0.5) -> DataFrame:
    """Pairs ``(id, item, score)``: documents that hold a benchmark item, and how much of it.

    ``score`` is the alignment score divided by the item's number of words: 1
    for a full copy. At least ``min_score`` of an item must be found, and no
    fewer than ``MIN_POINTS`` words of it; shorter items must be there in full.
    Words are compared in lower case without punctuation. Null and empty texts
    match nothing, nor do items of a single word. Texts that share an item id,
    or have none, count as one item with the best score. If both tables name
    their id alike, the item's column is called ``benchmark_`` and that name.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_type = benchmark.schema[item_col].dataType.simpleString()
    id_type = docs.schema[id_col].dataType.simpleString()
    blocks = _blocks(benchmark, item_col, "text")
    if item_col == id_col:
        item_col = f"benchmark_{item_col}"
    schema = f"`{id_col}` {id_type}, `{item_col}` {item_type}, score double"
    result = spark.createDataFrame([], schema)
    for rows in blocks:
        # Texts are searched by number, since ids can repeat or be null.
        names = spark.sparkContext.broadcast([item for item, _ in rows])
        shared = spark.sparkContext.broadcast(Items([(i, text) for i, (_, text) in enumerate(rows)]))

        def count(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            items = shared.value
            total = np.zeros(len(items.codes), np.int64)
            for batch in batches:
                for text in batch["text"]:
                    _, codes = items.find(items.read(text))
                    np.add.at(total, np.searchsorted(items.codes, codes), 1)
            some = np.flatnonzero(total)
            yield pd.DataFrame({"code": items.codes[some], "n": total[some]})

        counted = texts.select("text").mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n"))
        # At most one row per sequence of the block.
        often = {code: n for code, n in counted.collect()}
        chosen = spark.sparkContext.broadcast(shared.value.seeds(often, min_score))

        def search(batches: Iterator[pd.DataFrame], shared=shared, chosen=chosen, names=names) -> Iterator[pd.DataFrame]:
            items = shared.value
            for batch in batches:
                hits = [(i, names.value[n], score) for i, text in zip(batch["id"], batch["text"])
                        for n, score in _matches(items, chosen.value, items.read(text), min_score).items()]
                # Without a type of their own, ids beside a null one would turn into floats.
                yield pd.DataFrame(hits, columns=[id_col, item_col, "score"], dtype=object)

        result = result.union(texts.where(F.col("id").isNotNull()).mapInPandas(search, schema))
    return result.groupBy(id_col, item_col).agg(F.max("score").alias("score"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """The documents in which :func:`contaminated` finds no item, all columns as they are.

    Each row is judged by its own text, also if its id is null or repeated.
    """
    key = row_key(id_col, text_col)
    leaks = contaminated(docs.select(key.alias("_row"), text_col), benchmark, "_row", text_col, **options)
    return docs.join(leaks.select("_row").distinct(), key == F.col("_row"), "left_anti")
