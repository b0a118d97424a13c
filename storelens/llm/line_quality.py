"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own and its neighbours' features speak for one
or the other, and a bond between consecutive lines carries that evidence
along. A document's score is the mean probability of "good" over its lines,
weighted by their length.

With two labels the forward and backward messages are single log-odds, so one
NumPy step moves a whole batch of documents on by one line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
KINDS = np.full(256, 5, np.int64)  # other punctuation
KINDS[list(range(97, 123)) + list(range(128, 256))] = 0
KINDS[65:91] = 1
KINDS[48:58] = 2
KINDS[[9, 11, 12, 13, 32]] = 3
KINDS[list(SYMBOLS)] = 4
KINDS[ord("!")] = 6
OWN_FEATURES = 10


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and lengths of a text's lines; a null text is one empty line."""
    data = (text or "").encode()
    lines = (text or "").split("\n")
    octets = np.frombuffer(data, np.uint8)
    at = np.cumsum(octets == 10) - (octets == 10)
    counts = np.bincount(at * 7 + KINDS[octets], weights=octets != 10, minlength=7 * len(lines)).reshape(-1, 7)
    size = counts.sum(axis=1)
    words, seen = [line.split() for line in lines], set()
    n_words = np.array([len(w) for w in words], float)
    distinct = np.array([len(set(w)) for w in words], float)
    again = np.array([line in seen or bool(seen.add(line)) for line in lines], float)
    chars, some = np.maximum(size, 1), np.maximum(n_words, 1)
    own = np.column_stack([
        np.log1p(n_words) / 5, n_words == 0, np.sqrt(counts[:, 1] / chars), np.sqrt(counts[:, 2] / chars),
        np.sqrt(counts[:, 4] / chars), np.sqrt(counts[:, 5] / chars), np.sqrt(counts[:, 6] / chars),
        np.minimum((size - counts[:, 3]) / some / 10, 3), 1 - distinct / some, again])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    return np.column_stack([np.ones(len(own)), own, before, after]), size + 1


class Chains:
    """Lines of many documents, arranged so that the k-th lines of all documents form one array."""

    def __init__(self, texts: list[str | None]):
        rows = [line_features(t) for t in texts]
        sizes = np.array([len(s) for _, s in rows])
        self.order = np.argsort(-sizes, kind="stable")
        ends = np.cumsum(sizes)
        self.x = np.concatenate([x for x, _ in rows])
        self.weight = np.concatenate([s for _, s in rows])
        self.doc = np.repeat(np.arange(len(rows)), sizes)
        first = (ends - sizes)[self.order]
        sorted_sizes = sizes[self.order]
        self.steps = [first[:np.searchsorted(-sorted_sizes, -k)] + k for k in range(int(sizes.max()))]

    def marginals(self, weights: np.ndarray, bond: float) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of "good" per line, and the chance that a line agrees with the next (nan for last lines)."""
        def passed(odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(0, odds + bond) - np.logaddexp(bond, odds)

        own = self.x @ weights
        ahead, behind, agree = own.copy(), np.zeros_like(own), np.full_like(own, np.nan)
        for last, now in zip(self.steps, self.steps[1:]):
            ahead[now] += passed(ahead[last[:len(now)]])
        for last, now in zip(self.steps[-2::-1], self.steps[:0:-1]):
            last = last[:len(now)]
            onward = own[now] + behind[now]
            behind[last] = passed(onward)
            a = ahead[last]
            same = np.logaddexp(bond, bond + a + onward)
            agree[last] = 1 / (1 + np.exp(np.logaddexp(a, onward) - same))
        return ahead + behind, agree

    def scores(self, weights: np.ndarray, bond: float) -> np.ndarray:
        """Length-weighted mean probability of "good" per document."""
        good = 1 / (1 + np.exp(-np.clip(self.marginals(weights, bond)[0], -500, 500)))
        return np.bincount(self.doc, good * self.weight) / np.bincount(self.doc, self.weight)


def fit(texts: list[str | None], labels: list[int], steps: int = 300, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bond that make the labels likeliest; every line has its document's label."""
    chains = Chains(texts)
    label = np.asarray(labels, float)[chains.doc]
    # A document counts once, however many lines it has, and both labels count alike.
    balance = {y: 0.5 / max(1, labels.count(y)) for y in (0, 1)}
    share = np.array([balance[y] for y in labels])[chains.doc] / np.bincount(chains.doc)[chains.doc]
    value = np.zeros(chains.x.shape[1] + 1)
    slope, spread = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        odds, agree = chains.marginals(value[:-1], value[-1])
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        rise = np.append(chains.x.T @ ((label - good) * share), np.nansum((1 - agree) * share)) - penalty * value
        slope, spread = 0.9 * slope + 0.1 * rise, 0.99 * spread + 0.01 * rise ** 2
        value += 0.1 * (slope / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return value[:-1], float(value[-1])


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that never trains a model."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = 2000, least_score: float = 0.3) -> DataFrame:
    """Score every document: ``held_out``, ``score`` (1 is good) and ``predicted``.

    The model is fitted to at most ``sample`` labelled documents that are not
    held out, chosen by a hash of their id; it sees nothing but their text. A
    null text scores like an empty one. Rows without a label or with a null
    id do not train, and all rows are scored. Without any labelled document
    every score is 0.5. Other columns are ignored.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("y"))
             .where(F.col("id").isNotNull() & F.col("y").isNotNull() & ~held_out(F.col("id")))
             .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    train = rows.join(F.broadcast(known), "id").orderBy("id").toPandas()  # at most ``sample`` rows
    model = fit(train["text"].tolist(), train["y"].tolist()) if len(train) else (np.zeros(3 * OWN_FEATURES + 1), 0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [Chains(texts[i:i + 1000].tolist()).scores(*model) for i in range(0, len(texts), 1000)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return rows.select(F.col("id").alias(id_col), F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"),
                       score("text").alias("score")) \
        .withColumn("predicted", F.when(F.col("score") >= least_score, 1).otherwise(0))
