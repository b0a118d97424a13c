"""Find stretches of text that repeat themselves back to back, through a grammar of the word sequence.

Generated and badly extracted texts loop: the same words follow each other
again and again. A *run* is such a stretch, as long as it can be: words ``q``
apart are equal from its first to its last word, ``q`` is the smallest such
distance, and it holds at least two rounds of ``q`` words and ``MIN_RUN`` words.

The words of a few documents at a time are compressed as in Re-Pair: pairs of
neighbours that occur more than once become symbols, then pairs of symbols,
until nothing repeats; what is left of each document is paired up to one
symbol. Every run lies across the boundary between the two halves of exactly one
symbol that holds all of it. So the runs across the boundary are computed once
per symbol and copied to every place where the symbol stands; pieces that the
next word still continues belong to a longer run of a symbol further up and
merge into it.

Everything is NumPy over whole documents inside the tasks; no data is shuffled.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_RUN = 12                # words in the shortest run
GRAM = 3                    # a run has MIN_RUN / 2 equal pairs, so this many of them on one side of any boundary
CHUNK_WORDS = 250_000       # documents share a grammar up to this size; a longer document has its own
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_031_117_843, 1_597_463_007)

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


class _Text:
    """The word numbers of a chunk, and how far equal words follow two positions."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.size = len(words)
        key = np.zeros(self.size, np.int64)
        values = words - words.min()
        for i in range(GRAM):
            key *= values.max() + 1
            key[:self.size - i] += values[i:]
        order = np.argsort(key, kind="stable")
        changed = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        self.gram = np.empty(self.size, np.int64)
        self.gram[order] = changed
        self.places = changed * self.size + order  # sorted by gram, then position
        self.hashes = []

    def _hashed(self) -> None:
        values = (self.words - self.words.min() + 1).astype(np.uint64)
        for prime, base in zip(PRIMES, BASES):
            power = np.ones(1, np.uint64)
            while len(power) <= self.size:
                step = np.uint64(pow(base, len(power), prime))
                power = np.concatenate((power, power * step % np.uint64(prime)))
            sums = np.cumsum(values * power[:self.size] % np.uint64(prime)) % np.uint64(prime)
            self.hashes.append((np.uint64(prime), power, np.concatenate((np.zeros(1, np.uint64), sums))))

    def equal(self, at: np.ndarray, shift: np.ndarray, length: int) -> np.ndarray:
        """Whether ``length`` words at ``at`` equal those ``shift`` further on, by two 31-bit hashes."""
        if not self.hashes:
            self._hashed()
        same = np.ones(len(at), bool)
        for prime, power, sums in self.hashes:
            here = (sums[at + length] + prime - sums[at]) % prime * power[shift] % prime
            same &= here == (sums[at + shift + length] + prime - sums[at + shift]) % prime
        return same

    def extend(self, at: np.ndarray, shift: np.ndarray, room: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``at`` on (or before it) equal those ``shift`` further on, up to ``room``."""
        found = np.zeros(len(at), np.int64)
        step = 1 << int(room.max(initial=0)).bit_length()
        while step := step >> 1:
            fits = np.flatnonzero(found + step <= room)
            start = at[fits] - found[fits] - step if back else at[fits] + found[fits]
            found[fits[self.equal(start, shift[fits], step)]] += step
        return found

    def occurrences(self, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places between ``low`` and ``high`` with the same gram as ``at``: (index into ``at``, place)."""
        first = np.searchsorted(self.places, self.gram[at] * self.size + low)
        count = np.searchsorted(self.places, self.gram[at] * self.size + high) - first
        owner = np.repeat(np.arange(len(at)), count)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        return owner, self.places[first[owner] + within] % self.size


def _crossing(text: _Text, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs across ``middle`` within ``[low, high)`` of each symbol: (symbol index, start, end, period)."""
    owners, shifts = [], []
    for offset in (0, GRAM):
        fits = np.flatnonzero((middle - offset >= low) & (middle - offset + GRAM <= high))
        owner, place = text.occurrences(middle[fits] - offset, low[fits], high[fits] - GRAM + 1)
        owners.append(fits[owner])
        shifts.append(place - middle[fits[owner]] + offset)
    owner, shift = np.concatenate(owners), np.concatenate(shifts)
    period = np.abs(shift)
    keep = (period > 0) & (2 * period <= (high - low)[owner])
    owner, shift, period = owner[keep], shift[keep], period[keep]
    at = middle[owner] + np.minimum(shift, 0)
    end = at + period + text.extend(at, period, high[owner] - at - period, back=False)
    start = at - text.extend(at, period, at - low[owner], back=True)
    keep = (end - start >= np.maximum(2 * period, MIN_RUN)) & (start < middle[owner]) & (end > middle[owner])
    owner, start, end, period = (a[keep] for a in (owner, start, end, period))
    order = np.lexsort((period, end, start, owner))  # the smallest period of each stretch comes first
    owner, start, end, period = (a[order] for a in (owner, start, end, period))
    new = np.ones(len(owner), bool)
    new[1:] = (np.diff(owner) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)
    return owner[new], start[new], end[new], period[new]


def _choose(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-overlapping neighbours to join, as (indices of the left ones, number of each one's pair).

    A pair is joined where it is more frequent than the pairs that overlap it.
    Where no pair occurs twice, all neighbours are joined two by two.
    """
    key = symbols[:-1] << 31 | symbols[1:]
    inside = np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0))
    _, pair, count = np.unique(key[inside], return_inverse=True, return_counts=True)
    rank = np.zeros(len(key), np.int64)
    if count.max(initial=0) > 1:
        mixed = (np.arange(len(count)) * 2_654_435_761 & 0xFFFFFFFF) + 1
        rank[inside] = np.where(count > 1, count << 33 | mixed, 0)[pair]
    else:
        rank[inside] = 1
    start = np.concatenate(([0], np.flatnonzero(np.diff(rank)) + 1))  # a pair overlaps itself in "a a a"
    level = np.concatenate(([0], rank[start], [0]))
    top = (level[1:-1] > level[:-2]) & (level[1:-1] > level[2:])
    size = np.diff(np.concatenate((start, [len(rank)])))
    chosen = np.flatnonzero(np.repeat(top, size) & ((np.arange(len(rank)) - np.repeat(start, size)) % 2 == 0))
    return chosen, pair[np.searchsorted(inside, chosen)]


def find_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a sequence of word numbers as (start, end, period), in no order.

    Negative numbers separate documents: the sequence starts and ends with one
    and no two are equal.
    """
    found = [(np.empty(0, np.int64),) * 3]
    text = _Text(words)
    symbols, start = words.copy(), np.arange(len(words))
    size, fresh = np.ones(len(words), np.int64), int(words.max(initial=0)) + 1
    while ((symbols[:-1] >= 0) & (symbols[1:] >= 0)).any():
        left, pair = _choose(symbols)
        size[left] += size[left + 1]
        order = np.argsort(pair, kind="stable")
        order = order[size[left[order]] >= MIN_RUN]
        if len(order):
            kinds, first, count = np.unique(pair[order], return_index=True, return_counts=True)
            seen = left[order[first]]
            owner, low, high, period = _crossing(text, start[seen], start[seen + 1], start[seen] + size[seen])
            copies = count[owner]
            run = np.repeat(np.arange(len(owner)), copies)
            nth = np.arange(len(run)) - np.repeat(np.cumsum(copies) - copies, copies)
            moved = start[left[order[first[owner[run]] + nth]]] - start[seen[owner[run]]]
            low, high, period = low[run] + moved, high[run] + moved, period[run]
            whole = (words[low - 1] != words[low - 1 + period]) & (words[high] != words[high - period])
            found.append((low[whole], high[whole], period[whole]))
        symbols[left] = fresh + pair
        fresh += int(pair.max()) + 1
        keep = np.ones(len(symbols), bool)
        keep[left + 1] = False
        symbols, start, size = symbols[keep], start[keep], size[keep]
    return tuple(np.concatenate(part) for part in zip(*found))


def _chunks(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of consecutive documents, in lists of about CHUNK_WORDS words."""
    chunk, size = [], 0
    for text in texts:
        words = (text or b"").split()  # bytes split at the six ASCII white-space characters only
        if chunk and size + len(words) > CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
        chunk.append(words)
        size += len(words)
    if chunk:
        yield chunk


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for docs in _chunks(batch.column(1).cast(pa.binary()).to_pylist()):
            number = defaultdict(itertools.count().__next__)
            sequence = [-1]
            for i, words in enumerate(docs):
                sequence += [number[word] for word in words]
                sequence.append(-2 - i)
            words = np.array(sequence, np.int64)
            start, end, period = find_runs(words)
            order = np.lexsort((period, start))
            start, end, period = start[order], end[order], period[order]
            first = np.cumsum([1] + [len(d) + 1 for d in docs])  # where each document starts
            repeated = np.cumsum(np.bincount(start + period, minlength=len(words) + 1)
                                 - np.bincount(end, minlength=len(words) + 1)) > 0
            bounds = np.searchsorted(start, first)
            kept = [b" ".join(d) if bounds[i] == bounds[i + 1] else
                    b" ".join([w for w, out in zip(d, repeated[first[i]:first[i + 1]].tolist()) if not out])
                    for i, d in enumerate(docs)]
            runs = pa.StructArray.from_arrays(
                [pa.array(start - np.repeat(first[:-1], np.diff(bounds))), pa.array(end - start), pa.array(period)],
                names=RUN.names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(done, len(docs)), pa.array([len(d) for d in docs], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "text"])
            done += len(docs)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, and its text with each run cut to its first round.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are what
    ASCII white space separates. Returns one row per input row: ``doc_id``,
    ``n_words``, ``runs`` (``start`` as a word number from 0, ``length`` and ``period`` in
    words, by start and then period) and ``text``, the words that no run repeats,
    joined by one space. Null, empty and blank texts have no words and give an
    empty text. Repeated rows and null ids are kept as they are.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.ArrayType(RUN)), T.StructField("text", T.StringType())])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(_collapse, schema)
