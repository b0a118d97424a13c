"""Encode and decode text with a SentencePiece model, over a relational lattice.

Text breaks into words that no piece crosses. The corpus' frequent words become
a lattice: every substring up to the longest piece is joined to the piece
table, which leaves the edges of all possible segmentations, and the edges of a
word are folded into its pieces with Spark's ``aggregate``. The fold follows
the kind of model:

* unigram: Viterbi, the path with the highest sum of scores;
* BPE: the best-scored merge first, again and again. The path with the highest
  sum is another one there, and a BPE model was not trained on such pieces.

The resulting lexicon holds at most ``lexicon_words`` words, so it is small enough to send
to every executor, where documents are encoded by looking their words up. The
rare other words are encoded in place by the SentencePiece library, with the
same result; sending them all to their documents would shuffle the corpus
several times over.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import stored

SPACE = "▁"
WORD = r" *[^ \n]+| +|\n"
ROWS_AT_ONCE = 128
CACHED_WORDS = 300_000


@lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def pieces(spark: SparkSession, model: bytes) -> DataFrame:
    """The model's ordinary pieces as ``(piece, id, score)``; one row per vocabulary entry."""
    sp = _processor(model)
    rows = [(sp.id_to_piece(i), i, float(sp.get_score(i))) for i in range(sp.vocab_size())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    return spark.createDataFrame(rows, "piece string, id int, score double")


def lattice(words: DataFrame, table: DataFrame, longest: int) -> DataFrame:
    """``(word, size, edges)`` for distinct words; an edge has its start, end, id and score."""
    spans = (words.select("word", F.length("word").alias("size"))
             .select("word", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("start"))
             .select("word", "size", "start", F.explode(F.sequence(
                 F.col("start") + 1, F.least(F.col("size"), F.col("start") + longest))).alias("end"))
             .withColumn("piece", F.substr("word", F.col("start") + 1, F.col("end") - F.col("start"))))
    # The piece table is as large as the model's vocabulary, whatever the corpus.
    return (spans.join(F.broadcast(table), "piece").groupBy("word", "size")
            .agg(F.collect_list(F.struct("start", "end", "id", "score")).alias("edges")))


def viterbi(size: Column, edges: Column) -> Column:
    """Piece ids on the path with the highest sum of scores; null if no path spans the word."""
    none = F.lit(None).cast("struct<score:double,ids:array<int>>")

    def reach(best: Column, end: Column) -> Column:
        ways = F.transform(
            F.filter(edges, lambda e: (e["end"] == end) & F.get(best, e["start"]).isNotNull()),
            lambda e: F.struct((F.get(best, e["start"])["score"] + e["score"]).alias("score"),
                               F.array_append(F.get(best, e["start"])["ids"], e["id"]).alias("ids")))
        return F.array_append(best, F.coalesce(F.array_max(ways), none))

    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids"))) \
        .cast("array<struct<score:double,ids:array<int>>>")
    return F.aggregate(F.sequence(F.lit(1), size), start, reach, lambda best: F.get(best, size)["ids"])


def merged(size: Column, edges: Column) -> Column:
    """Piece ids after merging characters, best score first and leftmost among equals.

    Null if a character of the word is no piece.
    """
    def merge(bounds: Column, _: Column) -> Column:
        place = lambda x: F.array_position(bounds, x)
        two = F.filter(edges, lambda e: (place(e["start"]) > 0) & (place(e["end"]) == place(e["start"]) + 2))
        best = F.array_min(F.transform(two, lambda e: F.struct(
            (-e["score"]).alias("cost"), e["start"].alias("start"), e["end"].alias("end"))))
        return F.get(F.transform(F.array(best), lambda b: F.filter(
            bounds, lambda x: b.isNull() | (x <= b["start"]) | (x >= b["end"]))), F.lit(0))

    bounds = F.aggregate(F.sequence(F.lit(1), size), F.sequence(F.lit(0), size), merge)
    parts = F.get(F.transform(F.array(bounds), lambda b: F.transform(
        F.filter(F.array_sort(edges), lambda e: (F.array_position(b, e["start"]) > 0)
                 & (F.array_position(b, e["end"]) == F.array_position(b, e["start"]) + 1)),
        lambda e: F.struct(e["id"].alias("id"), (e["end"] - e["start"]).alias("n")))), F.lit(0))
    return F.get(F.transform(F.array(parts), lambda p: F.when(
        F.aggregate(p, F.lit(0), lambda n, e: n + e["n"]) == size, F.transform(p, lambda e: e["id"]))), F.lit(0))


def frequent_words(texts: DataFrame, limit: int) -> DataFrame:
    """The most frequent words of ``texts(text)``, at most ``limit``; words of equal count go together."""
    counts = stored(
        texts.select(F.explode(F.regexp_extract_all(F.concat(F.lit(" "), "text"), F.lit(WORD), F.lit(0))).alias("word"))
        .groupBy("word").count(), "words")
    # One row per distinct count, of which there are far fewer than words.
    sizes = counts.groupBy("count").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("count"))
    total, least = 0, None
    for row in sizes.toLocalIterator():
        total += row["words"]
        if total > limit:
            break
        least = row["count"]
    return counts.where(F.col("count") >= least if least else F.lit(False)).select("word")


def lexicon(texts: DataFrame, model: bytes, kind: str = "bpe", lexicon_words: int = 1 << 16) -> DataFrame:
    """``(word, ids)`` for the frequent words of ``texts(text)``; words with unknown characters are left out."""
    table = pieces(texts.sparkSession, model)
    longest = table.agg(F.max(F.length("piece"))).first()[0]
    words = frequent_words(texts, lexicon_words).select(F.translate("word", " ", SPACE).alias("word")) \
        .where(F.length("word") <= 4 * longest)
    fold = {"bpe": merged, "unigram": viterbi}[kind]
    return (lattice(words, table, longest)
            .select(F.translate("word", SPACE, " ").alias("word"), fold(F.col("size"), F.col("edges")).alias("ids"))
            .where("ids is not null"))


def encode(docs: DataFrame, model_path: str, text_col: str = "text", kind: str = "bpe",
           lexicon_words: int = 1 << 16) -> DataFrame:
    """Add ``ids`` (array of int), ``n_tokens`` and ``decoded``, the text made from the ids again.

    A null text has no ids and decodes to null; an empty one has no ids and
    decodes to an empty text. Columns of ``docs`` with these names are
    replaced, all others stay. ``model_path`` is read once, by the calling process.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    texts = docs.select(F.col(text_col).alias("text")).where(
        F.col(text_col).isNotNull() & ~F.contains(F.col(text_col), F.lit(SPACE)))
    known = {r["word"]: np.array(r["ids"], np.int32).tobytes() for r in lexicon(texts, model, kind, lexicon_words).toLocalIterator()}
    shared = docs.sparkSession.sparkContext.broadcast((model, known))
    find = re.compile(WORD).findall

    @F.pandas_udf("ids array<int>, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, known = shared.value
        sp, extra = _processor(model), {}

        def ids_of(texts: list[str | None]) -> list[np.ndarray | None]:
            words = [find(" " + text) if text and SPACE not in text else [] for text in texts]
            rest = list({w for row in words for w in row if w not in known and w not in extra})
            # After a line break the library adds no space of its own; the break is then cut off.
            for w, ids in zip(rest, sp.encode(["\n" + w for w in rest], num_threads=1)):
                extra[w] = array("i", ids[2:]).tobytes()
            return [None if text is None else np.array(sp.encode(text), np.int32) if SPACE in text else
                    np.frombuffer(b"".join([known.get(w) or extra[w] for w in row]), np.int32)
                    for text, row in zip(texts, words)]

        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):  # ids take more room than the text
                if len(extra) > CACHED_WORDS:
                    extra.clear()
                ids = ids_of(batch[start:start + ROWS_AT_ONCE].tolist())
                yield pd.DataFrame({"ids": ids, "decoded": [None if i is None else decode(i.tolist(), sp) for i in ids]})

    return (docs.withColumn("_code", code(text_col))
            .withColumns({"ids": F.col("_code.ids"), "n_tokens": F.coalesce(F.size("_code.ids"), F.lit(0)),
                          "decoded": F.col("_code.decoded")}).drop("_code"))


def decode(ids: list[int], sp: sentencepiece.SentencePieceProcessor) -> str:
    """The text of a list of ids."""
    return sp.decode(ids)
