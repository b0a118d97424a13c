"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

A line goes when an earlier line (by document id, then line number) is within
a few character edits of it: one for short lines, and one more each time the
length doubles. Equal lines of any length are found by hash; blank ones stay,
since they only part paragraphs. For nearly equal ones, a line
with ``k`` allowed edits is cut into ``k + 1`` segments: whatever the edits,
one segment survives them. Segments are filed by a band of line lengths, and each line
looks up its own substrings at the few places where a surviving segment of an
equally long or slightly shorter line can stand. Lines that meet this way are
verified with an edit distance that follows only the diagonals within ``k`` of the main one.

Everything is a DataFrame expression; pairs of lines meet as hashes, not as text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import stored


def within_edits(a: Column, b: Column, limit: int | Column) -> Column:
    """True if two texts, each given as an array of its characters or longer pieces, are within ``limit`` edits."""
    limit = limit if isinstance(limit, Column) else F.lit(limit)
    return F.call_function("levenshtein", F.array_join(a, ""), F.array_join(b, ""), limit) >= 0


def _blank(line: Column) -> Column:
    return ~line.rlike(r"[^\s\p{Z}]")


def _allowed(max_edits: int | None, min_chars: int) -> Callable[[Column], Column]:
    """Edits allowed between two lines, by the length of the shorter one."""
    if max_edits is not None:
        return lambda length: F.lit(max_edits)
    return lambda length: F.length(F.bin(F.floor(length / min_chars)))  # binary digits count the doublings


def _band(length: Column, min_chars: int) -> Column:
    """The shortest length of the band that ``length`` is in: eight bands between a length and its double."""
    base = F.lit(min_chars) * F.pow(F.lit(2), F.length(F.bin(F.floor(length / min_chars))) - 1)
    return F.ceil(base * (1 + F.floor(8 * (length - base) / base) / 8)).cast("int")


def _word_bits(line: Column) -> Column:
    """64 bits, one set for each word. An edit changes, parts or joins words: three in all, so at most three bits."""
    return F.aggregate(F.split(line, " "), F.lit(0).cast("long"), lambda bits, word: bits.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(word), F.lit(64)).cast("int"))))


def _segment(i: Column, shift: Column) -> Column:
    """Hash of what stands where segment ``i`` of a line of ``band`` with ``edits`` allowed edits does, moved by ``shift``."""
    width = F.floor(F.col("band") / (F.col("edits") + 1)).cast("int")
    start = F.when(2 * i <= F.col("edits"), width * i).otherwise(F.col("size") - width * (F.col("edits") + 1 - i))
    return F.xxhash64(i, "band", F.substr("line", start + shift + 1, width)).alias("key")


def _filed(lines: DataFrame) -> DataFrame:
    """A key for each segment of every line.

    All lines of a band have segments of one width, the first half counted from
    the start of the line and the others from its end.
    """
    return (lines.withColumn("edits", F.col("limit")).withColumn("i", F.explode(F.sequence(F.lit(0), "edits")))
            .select("h", _segment(F.col("i"), F.lit(0))))


def _looked_up(lines: DataFrame, allowed: Callable[[Column], Column], min_chars: int) -> DataFrame:
    """A key for each place where a segment of an equally long or shorter near line can stand.

    Of ``k + 1`` segments, some number ``i`` survives with ``i`` edits before it and
    at most ``k - i`` behind it, which bounds how far it moved from either end.
    """
    less = F.col("less")
    shorter = (lines.drop("band").withColumn("less", F.explode(F.sequence(F.lit(0), "limit")))
               .withColumns({"band": _band(F.col("size") - less, min_chars), "last": _band(F.col("size") - less + 1, min_chars),
                             "edits": allowed(F.col("size") - less)})
               # Lines of nearly one length mostly share a band, which is looked up once.
               .where((less == 0) | (F.col("size") - less >= min_chars) & (F.col("band") != F.col("last"))))
    moved = F.least("i", F.col("edits") - F.col("i"))
    return (shorter.withColumn("i", F.explode(F.sequence(F.lit(0), "edits")))
            .withColumn("shift", F.explode(F.sequence(-moved, moved)))
            .select("h", _segment(F.col("i"), F.col("shift"))))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_edits: int | None = None, min_chars: int = 30) -> DataFrame:
    """First occurrences to keep, as ``(id, kept)`` with the sorted line numbers per document.

    Lines under ``min_chars`` characters go only if they equal an earlier one. Blank lines are left out.
    """
    allowed = _allowed(max_edits, min_chars)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("n", "line")).where(~_blank(F.col("line")))
    distinct = stored(
        lines.groupBy(F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"))
        .agg(F.min(F.struct("id", "n")).alias("x"), F.first(F.length("line") >= min_chars).alias("long"))
        .select("x.*", "h", "long"), "lines")
    # Copies of a line have one hash and the same keys, so keys are made where the texts lie.
    compared = lines.where(F.length("line") >= min_chars).select(F.xxhash64("line").alias("h"), "line") \
        .withColumn("size", F.length("line")) \
        .select("*", allowed(F.col("size")).alias("limit"), _band(F.col("size"), min_chars).alias("band"))
    filed, looked_up = _filed(compared), _looked_up(compared, allowed, min_chars)

    # Most keys lead a line to itself alone. The others are kept with their lines, never as pairs.
    used = filed.groupBy("key").agg(F.min("h").alias("low"), F.max("h").alias("high"))
    meets = stored(looked_up.join(used, "key").where("low <> h or high <> h").select("key", "h").distinct(), "meets")
    met = stored(filed.join(meets.select("key").distinct(), "key", "left_semi").distinct(), "met")
    # Only lines that meet others are fetched. Rows sharing an id can differ in a line; the hash tells which one is meant.
    places = (distinct.join(meets.select("h").union(met.select("h")).distinct(), "h", "left_semi")
              .groupBy("id").agg(F.collect_list(F.struct("n", "h")).alias("places")))
    details = stored(
        texts.join(places, "id").withColumn("lines", F.split("text", "\n"))
        .select("id", "lines", F.explode("places").alias("place"))
        .select(F.struct("id", "place.n").alias("x"), F.get("lines", F.col("place.n")).alias("line"), "place.h")
        .where(F.xxhash64("line") == F.col("h")).withColumn("size", F.length("line"))
        .select("x", "h", "line", "size", allowed(F.col("size")).alias("limit"), _band(F.col("size"), min_chars).alias("band"),
                _word_bits(F.col("line")).alias("words")), "details")

    def side(name: str, keys: DataFrame) -> DataFrame:
        rows = keys.groupBy("h").agg(F.collect_set("key").alias("keys")).join(details, "h").withColumn("key", F.explode("keys"))
        return rows.select(*(F.col(c).alias(f"{name}_{c}") for c in rows.columns))

    a, b = side("a", met), side("b", meets)
    # Lines that share several keys are compared at one of them. Lengths and word bits tell most
    # other lines apart before their texts are compared.
    once = ((F.col("a_key") == F.col("b_key"))
            & (F.abs(F.col("a_size") - F.col("b_size")) <= F.col("a_limit"))
            & (F.bit_count(F.col("a_words").bitwiseXOR(F.col("b_words"))) <= 3 * F.col("a_limit"))
            & (F.col("a_key") == F.array_min(F.array_intersect("a_keys", "b_keys"))))
    near = once & within_edits(F.array("a_line"), F.array("b_line"), F.col("a_limit"))
    later = b.join(a, (F.col("a_x") < F.col("b_x")) & near, "left_semi").select(F.col("b_x").alias("x"))
    # Lines of one band look each other up, so an earlier line needs to do so only if the other is in a lower band.
    lower = a.where(_band(F.col("a_size") + F.col("a_limit"), min_chars) > F.col("a_band"))
    higher = b.where(_band(F.greatest(F.col("b_size") - F.col("b_limit"), F.lit(min_chars)), min_chars) < F.col("b_band"))
    later = later.union(lower.join(higher, (F.col("b_x") < F.col("a_x")) & (F.col("a_band") < F.col("b_band")) & near, "left_semi")
                        .select("a_x"))
    near = later.distinct().select("x.id", "x.n")
    return (distinct.select("id", "n").join(near, ["id", "n"], "left_anti")
            .groupBy("id").agg(F.sort_array(F.collect_list("n")).alias("kept")))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        max_edits: int | None = None, min_chars: int = 30) -> DataFrame:
    """``docs`` with repeated lines cut from the text, and two more columns.

    ``n_lines`` counts the lines of the input text and ``n_removed`` those cut.
    Lines may differ in one edit from ``min_chars`` characters on, in two from
    twice that length, in three from four times, and so on; ``max_edits`` sets
    one limit for all lengths instead. The shorter of two lines decides.
    All other columns stay. Lines under ``min_chars`` characters go only if they
    equal an earlier one, since one edit makes too much of them; blank lines
    always stay. The first occurrence of a line is the one with the smallest id
    and line number. Null texts stay null with zero lines. Rows sharing an id
    are treated as one document, so they keep the same lines; rows with a null
    id keep all of theirs.
    """
    kept = repeated_lines(docs.where(F.col(id_col).isNotNull()), id_col, text_col, max_edits, min_chars) \
        .select(F.col("id").alias("_id"), F.col("kept").alias("_kept"))
    # Line numbers to one flag per line: a run of false before each true.
    flags = F.flatten(F.transform("_kept", lambda n, i: F.concat(
        F.array_repeat(F.lit(False), n - 1 - F.coalesce(F.get("_kept", i - 1), F.lit(-1))), F.array(F.lit(True)))))
    joined = (docs.join(kept, docs[id_col] == kept["_id"], "left")
              .withColumns({"_flags": F.coalesce(flags, F.array().cast("array<boolean>")),
                            "_lines": F.split(F.col(text_col), "\n")}))
    stays = F.filter("_lines", lambda x, i: _blank(x) | F.col(id_col).isNull()
                     | F.coalesce(F.get("_flags", i), F.lit(False)))
    return joined.withColumn("_stay", stays).withColumns({
        text_col: F.array_join("_stay", "\n"),
        "n_lines": F.coalesce(F.size("_lines"), F.lit(0)),
        "n_removed": F.coalesce(F.size("_lines") - F.size("_stay"), F.lit(0)),
    }).drop("_id", "_kept", "_flags", "_lines", "_stay")
