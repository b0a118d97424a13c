"""Quality rules for documents: fixed limits, then robust outliers per language and source.

Each text is described by five counts. Texts below the fixed limits fail at
once. The others are judged against their own language and source: the counts
become a vector of rates, the minimum covariance determinant (MCD) gives a
centre and a spread that junk in the group cannot pull, and documents too many
Mahalanobis units away are rejected.

The MCD is found by concentration steps, all of them DataFrame aggregates:
from each of three starts, again and again take the ``CORE`` share of the group
nearest to the centre and recompute mean and covariance from it, until the
determinant falls no more. The start that ends with the smallest one wins. A
group sends partial counts and sums through the shuffle, however large it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.lineage import cut
from storelens.llm.tables import row_key, stored

SPACES = " \t\n\x0b\x0c\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"
IN_WORD = r"[^\x20\x09-\x0D]"
NOT_SYMBOLS = r"[^#*$%&|<>]+"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CORE = 0.75  # share of a group that estimates its centre and spread
CORE_SCALE = 1.49  # the covariance of that core, for four normal rates, against the whole
MAX_STEPS = 20  # each step lowers the determinant or leaves it; few groups need ten
RINGS = 256  # distances are told apart by a 256th of a doubling where a core ends
MIN_GROUP = 40  # smaller groups are pooled with others of their language
MAX_DISTANCE = 36.0  # squared Mahalanobis distance; four well-behaved rates stay far below
FLOOR = 0.1  # least standard deviation of a rate, so that a nearly constant one rejects nobody
RATES = ("word_length", "symbols", "dup_lines", "repeats")


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A null text counts as empty. Words are runs of anything but ASCII white
    space. ``n_dup_lines`` counts lines holding a word that equal an earlier
    line. ``n_repeat_words`` counts the words covered by three-word windows
    that occur at least twice in the text, first occurrence included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(IN_WORD))
    counted = docs.withColumns({
        "_words": F.when(trimmed != "", F.split(trimmed, WORD_BREAK)).otherwise(F.array().cast("array<string>")),
        "_lines": lines,
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.size("_words") >= 3, F.transform(
            F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(1))),
            lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))))
        .otherwise(F.array().cast("array<bigint>")),
    }).drop("_lines", "_words")
    # Window numbers, packed below the leading bits of the hashes, sort as plain longs. Equal
    # windows become neighbours; the few neighbours are then compared by their full hashes.
    shift = lambda name, x, n: F.call_function(name, x, n)
    counted = counted.withColumn("_bits", F.length(F.bin(F.size("_windows")))).withColumn(
        "_ones", shift("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1)
    counted = counted.withColumn("_packed", F.sort_array(F.transform("_windows", lambda h, i: shift(
        "shiftleft", shift("shiftrightunsigned", h, F.col("_bits") + 1), F.col("_bits")).bitwiseOR(i.cast("long")))))
    counted = counted.withColumn("_packed", F.sort_array(F.array_union(
        F.filter("_packed", lambda p, j: F.get("_packed", j + 1) - p <= F.col("_ones")),
        F.filter("_packed", lambda p, j: p - F.get("_packed", j - 1) <= F.col("_ones")))))
    full = lambda p: F.get("_windows", p.bitwiseAND(F.col("_ones")).cast("int"))
    same = F.filter("_packed", lambda p, j: full(p).eqNullSafe(full(F.get("_packed", j + 1)))
                    | full(p).eqNullSafe(full(F.get("_packed", j - 1))))
    counted = counted.withColumn("_starts", F.sort_array(F.transform(
        same, lambda p: p.bitwiseAND(F.col("_ones")).cast("int")))).drop("_packed", "_windows", "_bits", "_ones")
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s["n"] + i + 3 - F.greatest(i, s["end"])).alias("n"), (i + 3).alias("end")),
        lambda s: s["n"].cast("long"))
    return counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_starts")


def _rates() -> dict[str, Column]:
    """The statistic vector of a text with words; roots and logs even out their long tails."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _factored(model: DataFrame) -> DataFrame:
    """Add the Cholesky factors of ``cov_*_*`` as ``low_*_*``, and ``spread``, the logarithm of the determinant."""
    for i, a in enumerate(RATES):
        for j, b in enumerate(RATES[:i + 1]):
            rest = F.col(f"cov_{b}_{a}")
            for k in range(j):
                rest = rest - F.col(f"low_{i}_{k}") * F.col(f"low_{j}_{k}")
            # Each variance is at least FLOOR squared by construction; the guard is for rounding.
            model = model.withColumn(f"low_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(FLOOR ** 2 / 4))) if i == j
                                     else rest / F.col(f"low_{j}_{j}"))
    return model.withColumn("spread", sum((2 * F.log(f"low_{i}_{i}") for i in range(len(RATES))), F.lit(0.0)))


def _distance() -> Column:
    """Squared Mahalanobis distance to the centre ``mean_*``."""
    solved: list[Column] = []
    for i, a in enumerate(RATES):
        rest = F.col(a) - F.col(f"mean_{a}")
        for k in range(i):
            rest = rest - F.col(f"low_{i}_{k}") * solved[k]
        solved.append(rest / F.col(f"low_{i}_{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def _covariance(scale: float = 1.0) -> list[Column]:
    columns = []
    for i, a in enumerate(RATES):
        columns.append(F.avg(a).alias(f"mean_{a}"))
        for b in RATES[:i + 1]:
            floor = FLOOR ** 2 if a == b else 0.0
            columns.append((F.covar_pop(a, b) * scale + floor).alias(f"cov_{b}_{a}"))
    return columns


def _starts(judged: DataFrame) -> DataFrame:
    """Three first centres and spreads per group: medians with quartile ranges or equal spreads, and all texts alike."""
    robust = judged.groupBy("grp").agg(*_medians())
    equal = robust.withColumns({f"cov_{a}_{a}": F.lit(1.0) for a in RATES})
    plain = judged.groupBy("grp").agg(*_covariance())
    return (robust.withColumn("start", F.lit(0)).unionByName(equal.withColumn("start", F.lit(1)))
            .unionByName(plain.withColumn("start", F.lit(2))))


def _medians() -> list[Column]:
    columns = []
    for i, a in enumerate(RATES):
        low, mid, high = (F.percentile_approx(a, p, 1000) for p in (0.25, 0.5, 0.75))
        columns.append(mid.alias(f"mean_{a}"))
        columns += [F.lit(0.0).alias(f"cov_{b}_{a}") for b in RATES[:i]]
        columns.append((F.pow((high - low) / 1.349, 2) + FLOOR ** 2).alias(f"cov_{a}_{a}"))
    return columns


def _edges(measured: DataFrame) -> DataFrame:
    """The ``ring`` that completes the nearest ``CORE`` share of each group, for each start.

    Counts decide it, so equal distances always give the same ring, however the rows are spread over tasks.
    """
    rings = measured.groupBy("grp", "start", "ring").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("grp", "start")  # as many rows as there are rings, not texts
    rings = rings.withColumns({"inside": F.sum("n").over(group.orderBy("ring")), "all": F.sum("n").over(group)})
    return rings.where(F.col("inside") >= CORE * F.col("all")).groupBy("grp", "start").agg(F.min("ring").alias("edge"))


def _estimate(judged: DataFrame) -> DataFrame:
    """Centre and covariance of the core with the smallest determinant, per group."""
    model = stored(_factored(_starts(judged)).withColumn("spread", F.lit(float("inf"))), "starts")
    settled = []
    for _ in range(MAX_STEPS):
        ring = F.floor(F.log2(F.greatest(_distance(), F.lit(1e-9))) * RINGS)
        measured = judged.join(model, "grp").select("grp", "start", "spread", *RATES, ring.alias("ring"))
        # Written first, so that Spark knows how few edges there are and need not bring each group's texts together.
        edges = stored(_edges(measured), "edges")
        core = measured.join(edges, ["grp", "start"]).where("ring <= edge")
        stepped = stored(_factored(core.groupBy("grp", "start").agg(F.max("spread").alias("last"), *_covariance(CORE_SCALE))),
                         "core")
        falling = F.col("spread") < F.col("last") - 1e-6
        settled.append(stepped.where(~falling).drop("last"))
        model = stepped.where(falling).drop("last")
        if model.isEmpty():
            break
    models = reduce(DataFrame.unionByName, settled, model)
    best = models.groupBy("grp").agg(F.min_by("start", F.struct("spread", "start")).alias("start"))
    return stored(models.join(best, ["grp", "start"]).drop("start", "spread"), "model")


def _grouped(rows: DataFrame, min_group: int) -> DataFrame:
    """Add ``grp``: language and source, or a pool for those with fewer than ``min_group`` texts."""
    lang, source = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source"))
    rows = rows.withColumns({"_lang": lang, "_source": source})
    per_source = rows.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("n"))
    small = F.col("n") < min_group
    per_source = per_source.withColumn("_own", ~small)
    per_lang = (per_source.where(small).groupBy("_lang").agg(F.sum("n").alias("pooled")))
    names = per_source.join(per_lang, "_lang", "left").select(
        "_lang", "_source",
        F.when(F.col("_own"), F.array("_lang", "_source"))
        .when(F.col("pooled") >= min_group, F.array("_lang"))
        .otherwise(F.array().cast("array<string>")).alias("grp"))
    return rows.join(names, ["_lang", "_source"]).drop("_lang", "_source")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", source_col: str = "source", min_group: int = MIN_GROUP) -> DataFrame:
    """Verdict on every document: the counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``MIN_WORDS`` words, or with
    more than ``MAX_REPEAT_PERCENT`` percent of their words in repeated
    windows; these are not kept and do not take part in the estimates. A null
    text is an empty one, a null language or source is a group like any other,
    and rows sharing an id are judged one by one. Columns other than the four
    named are ignored. An empty table gives an empty result. Sources with fewer
    than ``min_group`` texts to judge share one estimate for their language, and
    languages with fewer share one for all.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(lang_col).alias("lang"), F.col(source_col).alias("source"))
    counts = cut(text_counts(rows).drop("text").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))
    judged = stored(_grouped(counts.where("not base_failed").withColumns(_rates()), min_group), "rates")
    out = judged.join(_estimate(judged), "grp").withColumn("distance", _distance())
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    kept = out.select("id", *columns, "distance", (F.col("distance") <= MAX_DISTANCE).alias("kept"))
    failed = counts.where("base_failed").select(
        "id", *columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return kept.unionByName(failed).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns as they are.

    Each row goes by its own verdict, also if its id is null or repeated.
    """
    columns = (text_col, lang_col, source_col)
    key = row_key(id_col, *columns)
    good = judge(docs.select(key.alias("_row"), *columns), "_row", *columns).where("kept")
    return docs.join(good.select("_row").distinct(), key == F.col("_row"), "left_semi")
