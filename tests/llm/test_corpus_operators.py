"""The corpus operators against brute force and round trips, on small rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from storelens.llm import (
    chunk_dedup, decontamination, html_extraction, line_dedup, line_quality, quality_rules, sentencepiece_lattice,
    simhash, suffix_dedup, token_files,
)
from storelens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, id string, key long, n int"


def prose(seed: int, words: int = 120) -> str:
    """Invented words in lines of fifteen."""
    pick = random.Random(seed)
    made = ["".join(pick.choice("aeioulnrst") for _ in range(pick.randint(2, 8))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + 15]) for i in range(0, words, 15))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Prose, copies, edited copies, and texts that are null, empty, blank, accented or very long."""
    base = {i: prose(i) for i in range(12)}
    edited = base[3].split(" ")
    edited[40] = "changed"
    return base | {
        20: base[3], 21: " ".join(edited), 22: base[4] + "\n" + base[5], 23: None, 24: "", 25: " \t\n ",
        26: "é ü ß 漢字 🙂\n" * 30, 27: "x" * 5000, 28: prose(99, 20_000), 29: base[6][100:500], 30: "#$% | " * 60}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns clash with names that operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "s", "x", i, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows and a null id."""
    row = (1, prose(1), "en", "s", "x", 1, 1)
    return spark.createDataFrame([row, row, (None, prose(2), None, None, None, None, None),
                                  (2, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[:], i
        for j, y in enumerate(b, 1):
            row[j] = min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (x != y))
    return row[-1]


def test_components_follow_chains(spark):
    edges = [(5, 4), (4, 3), (3, 9), (20, 21), (7, 7), (None, 1)] + [(100, i) for i in range(101, 140)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {3: 3, 4: 3, 5: 3, 9: 3, 20: 20, 21: 20} | {i: 100 for i in range(100, 140)}


def test_html_keeps_the_article_only():
    html = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><a href=x>Home</a></nav><div class="cookie-notice">Cookies, yes?</div>
      <article><h1>Fish &amp; chips</h1><p>One,\n two  <b>three</b>.<br>Four.<p>Five
      <ul><li>six<li>seven</ul><form>Your name</form><div id="comments"><p>Nice, very nice, thanks.</p></div></article>
      <aside>More</aside><footer>&copy; us</footer></body></html>"""
    want = "Fish & chips\nOne, two three. Four.\nFive\nsix\nseven"
    assert html_extraction.main_text(html) == want
    assert html_extraction.main_text(html.replace("article>", "div>")) == want
    assert html_extraction.main_text(None) == html_extraction.main_text("") == ""
    assert html_extraction.main_text("<p>cut <b>off</b> here<a hre") == "cut off here"
    assert html_extraction.main_text("<div>" * 5000 + "deep") == "deep"


def test_html_class_names_do_not_delete_an_article():
    """Pages made up for the test."""
    words = "<p>" + "One, two, and three more words. " * 12 + "</p>"
    want = " ".join(("One, two, and three more words. " * 12).split())
    page = '<div class="cookies"><p>Cookies, yes?</p></div><div class="{}">{}</div>'
    for names in ("post tag-social category-advertising", "related-stories", "search_result"):
        assert html_extraction.main_text(page.format(names, 4 * words)) == "\n".join([want] * 4)
    comments = '<div id="comments">' + '<div class="comment"><p>Nice, very nice, thanks.</p></div>' * 50 + "</div>"
    assert html_extraction.main_text(f"<div>{words}{comments}</div>") == want
    assert html_extraction.main_text('<div class="cookies"><p>Cookies, yes?</p></div>') == ""


def test_html_keeps_text_between_the_kept_elements():
    words = "<p>" + "One, two, and three more words. " * 12 + "</p>"
    page = f"<body><div>{words}</div>And a <b>closing</b> sentence.<div class=menu>Menu</div><a href=x>Home</a></body>"
    assert html_extraction.main_text(page).split("\n")[1:] == ["And a closing sentence."]


def test_html_frame_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>é</p>", None)], "page_id long, html string, text string")
    assert {(r.page_id, r.text, r.n_chars) for r in html_extraction.extract_text(pages).collect()} == {(1, "", 0), (2, "é", 1)}


def test_chunks_keep_first_occurrence(docs, texts):
    out = {r.doc_id: r for r in chunk_dedup.drop_repeated_chunks(docs).collect()}
    assert out.keys() == texts.keys()
    assert out[3].text == texts[3] and out[20].text == "" and out[23].text is None
    assert out[21].n_removed > 0.6 * out[21].n_bytes  # the edit spoils only the chunks it touches
    assert out[29].n_removed > 200 and out[0].n_removed == 0
    for i, text in texts.items():
        assert out[i].n_bytes == len((text or "").encode())


def test_passages_go_between_words_and_phrases_stay(spark):
    """Chunks are looked up in a plain set of those seen before."""
    phrase = " which is what most people would have said about it anyway "
    rows = [prose(i, 60) + phrase + prose(i + 100, 60) for i in range(20)]
    shared = " ".join(prose(500, 90).split())
    rows += [f"{prose(i, 30)} {shared} {prose(i + 300, 30)}" for i in range(200, 206)]
    out = chunk_dedup.drop_repeated_chunks(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    found, seen = {r.doc_id: r for r in out.collect()}, set()
    for i, text in enumerate(rows):
        data, at, gone = text.encode(), 0, []
        for end in chunk_dedup.chunk_ends(data):
            gone += [data[at:end] in seen] * (end - at)
            seen.add(data[at:end])
            at = end
        runs = [len(list(run)) for repeated, run in itertools.groupby(gone) if repeated]
        most = sum(n for n in runs if n >= chunk_dedup.MIN_PASSAGE)
        assert most - 60 <= found[i].n_removed <= most and (i < 21) == (found[i].n_removed == 0)
        left = iter(text.split())
        assert all(word in left for word in found[i].text.split())  # whole words, in order


def test_fingerprints_and_groups_match_brute_force(docs, texts):
    def print_of(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: print_of(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    out = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in out} == {(i, f"{prints[i]:016x}", group[i]) for i in texts}


def test_tiles_of_a_hot_key_lose_no_link(spark):
    pick = np.random.default_rng(1)
    near = {0x1234 ^ (1 << int(a)) ^ (1 << int(b)) for a, b in pick.integers(0, 60, (150, 2))}
    rows = spark.createDataFrame([(v,) for v in near | {-1}], "fp long")
    found = connected_components(simhash.near_links(rows, 3, tile_rows=8)).collect()
    values, group = sorted(near), {v: v for v in near}
    for _ in range(8):
        for a, b in itertools.combinations(values, 2):
            if (a ^ b).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    assert {r.node: r.component for r in found} == {v: g for v, g in group.items() if list(group.values()).count(g) > 1}


def test_leaks_found_also_when_edited(spark, texts):
    passage = " ".join(texts[8].split()[20:60])
    edited = passage.split()
    edited[7] = edited[19] = edited[31] = "other"
    rows = [(1, texts[0] + "\n" + passage + " end"), (2, texts[1] + " " + " ".join(edited).upper() + "!"), (3, texts[2]),
            (4, None), (5, ""), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, prose(55, 30)), (9, None), (10, "too short")], "item_id long, text string")
    out = {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated(docs, items).collect()}
    assert out.keys() == {(1, 7), (2, 7)} and out[1, 7] == 1 and 0.8 <= out[2, 7] < 0.9
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_leaks_found_without_long_unchanged_runs(spark):
    """Edited copies made up for the test: every fifth word changed, or a word added after every second."""
    item = prose(71, 40).split()
    changed = [f"new{i}" if i % 5 == 4 else w for i, w in enumerate(item)]
    added = [x for i, w in enumerate(item) for x in ([w, f"new{i}"] if i % 2 and i < 39 else [w])]
    rows = [(i, " ".join([prose(80 + i), *copy, prose(90 + i)])) for i, copy in enumerate([changed, added, item[:15]])]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    out = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {r.doc_id: r.score for r in out} == {0: 25 / 40, 1: 21 / 40}


def test_short_items_must_be_there_in_full(spark):
    """Short items made up for the test."""
    items = spark.createDataFrame([(1, "name the capital city"), (2, "Why not?"), (3, "yes"),
                                   (4, "one two three four five six seven eight nine ten")], "doc_id long, text string")
    rows = ["We saw the capital yesterday in the rain.", "Please name the capital city now", "why, not", "yes",
            "one two three four five six", "so one two three four five six seven eight"]
    docs = spark.createDataFrame([*enumerate(rows), (None, rows[1]), (None, rows[0])], "doc_id long, text string")
    out = decontamination.contaminated(docs, items, item_col="doc_id")
    assert {tuple(r) for r in out.collect()} == {(1, 1, 1.0), (2, 2, 1.0), (5, 4, 0.8)}
    clean = decontamination.drop_contaminated(docs, items, item_col="doc_id").collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in clean) == [(-1, rows[0]), (0, rows[0]), (3, "yes"), (4, rows[4])]


def test_leaks_match_aligning_every_pair(spark):
    """Edited copies made up for the test, aligned with every item word by word."""
    pick = random.Random(4)
    vocabulary = prose(1, 60).split()
    items = [pick.choices(vocabulary, k=pick.randint(2, 24)) for _ in range(30)]
    rows = []
    for _ in range(120):
        copy = [w for w in pick.choice(items) for w in pick.choice([[w]] * 5 + [["new"], [], [w, "more"]])]
        rows.append(pick.choices(vocabulary, k=10) + copy + pick.choices(vocabulary, k=10))

    def score(item: list[str], words: list[str]) -> int:
        best, row = 0, [0] * (len(words) + 1)
        for a in item:
            above, row = row, [0]
            for j, b in enumerate(words):
                row.append(max(0, above[j] + (1 if a == b else -1), above[j + 1] - 1, row[j] - 1))
            best = max(best, *row)
        return best

    want = {(d, i): s / len(item) for d, words in enumerate(rows) for i, item in enumerate(items)
            if (s := score(item, words)) >= max(len(item) / 2, min(len(item), 8))}
    out = decontamination.contaminated(*(spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(t)], f"{c} long, text string")
                                         for t, c in ((rows, "doc_id"), (items, "item_id")))).collect()
    assert {(r.doc_id, r.item_id): r.score for r in out} == want


def test_leaks_of_items_with_shared_or_missing_ids(spark):
    big = 2 ** 60 + 1
    copies = [" ".join(prose(i, 30).split()) for i in (61, 62, 63)]
    items = spark.createDataFrame(list(zip([big, big, None], copies)), "item_id long, text string")
    docs = spark.createDataFrame([*enumerate(copies), (3, copies[0] + " " + copies[1])], "doc_id long, text string")
    out = [tuple(r) for r in decontamination.contaminated(docs.coalesce(1), items).collect()]
    assert sorted(out) == [(0, big, 1.0), (1, big, 1.0), (2, None, 1.0), (3, big, 1.0)]


def test_line_quality_marginals_match_enumeration():
    chains = line_quality.Chains(["a b\nC!! D\n||| x", "q", None])
    weights, bond = np.random.default_rng(0).normal(size=3 * line_quality.OWN_FEATURES + 1), 0.7
    odds, _ = chains.marginals(weights, bond)
    own, total, good = chains.x @ weights, 0.0, np.zeros(3)
    for labels in itertools.product((0, 1), repeat=3):
        p = np.exp(sum(own[i] * labels[i] for i in range(3)) + bond * sum(labels[i] == labels[i + 1] for i in range(2)))
        total, good = total + p, good + p * np.array(labels)
    assert np.allclose(1 / (1 + np.exp(-odds[:3])), good / total)


def test_line_quality_held_out_accuracy(spark):
    """Junk made up for the test: shouted, symbol-ridden lines."""
    rows = [(i, prose(i) if i % 2 else "\n".join(f"{w.upper()}!! ### {w}" for w in prose(i, 40).split()), i % 2)
            for i in range(300)] + [(900, None, None), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    out = line_quality.score_quality(table.drop("quality"), table).toPandas().set_index("doc_id")
    assert all(out.held_out[i] == (zlib.crc32(str(i).encode()) % 5 == 0) for i in out.index)
    tested = [i for i in range(300) if out.held_out[i]]
    assert np.mean([out.predicted[i] == i % 2 for i in tested]) > 0.95
    assert out.score.between(0, 1).all() and out.score[900] == out.score[901]


def test_repeated_strings_match_brute_force(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    size = suffix_dedup.LENGTH
    often = Counter(d[k:k + size] for d in data.values() for k in range(len(d) - size + 1))
    out = {r.doc_id: r for r in suffix_dedup.drop_repeated_strings(docs).collect()}
    assert out.keys() == data.keys()
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - size + 1):
            if often[d[k:k + size]] > 1:
                gone[k:k + size] = True
        left = bytes(b for b, g in zip(d, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (out[i].n_bytes, out[i].n_removed, out[i].n_spans) == (len(d), int(gone.sum()), runs)
        assert out[i].kept_sha256 == hashlib.sha256(left).hexdigest()


def test_text_counts_and_verdicts(spark, docs, texts):
    def words(text):
        return [w.decode() for w in (text or "").encode().split()]

    out = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text in texts.items():
        own, covered = words(text), set()
        windows = Counter(zip(own, own[1:], own[2:]))
        for k in range(len(own) - 2):
            if windows[tuple(own[k:k + 3])] > 1:
                covered |= {k, k + 1, k + 2}
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(own) < 50 or 100 * len(covered) > 50 * len(own)) and not (r.base_failed and r.kept)
    assert all(out[i].kept for i in range(12))


def test_outliers_are_rejected_per_group(spark):
    """Every tenth text is strewn with symbols for the test."""
    rows = [(i, prose(i) if i % 10 else prose(i).replace(" ", " %$# "), "en", f"s{i % 2}") for i in range(600)]
    out = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in out if not r.kept} == set(range(0, 600, 10))


def test_distances_match_the_best_core_of_all(spark):
    """The core with the smallest determinant, by trying all of them, for a small group with odd texts made up for the test."""
    rows = [(i, prose(i) if i % 6 else prose(i).replace(" ", " %$# ") + "\n$$" * i, "en", "s") for i in range(1, 13)]
    out = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), min_group=5).toPandas()
    words = out.n_words.to_numpy()
    rates = np.column_stack([np.log(out.word_chars / words), *(np.sqrt(out[c] / words) for c in ("n_symbols", "n_dup_lines", "n_repeat_words"))])

    def spread(core: np.ndarray) -> np.ndarray:
        return np.cov(core.T, bias=True) * quality_rules.CORE_SCALE + np.eye(4) * quality_rules.FLOOR ** 2

    core = min((rates[list(c)] for c in itertools.combinations(range(12), 9)), key=lambda c: np.linalg.det(spread(c)))
    away = rates - core.mean(axis=0)
    assert np.allclose(out.distance, np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread(core)), away))


def test_a_large_group_settles_in_few_steps(spark, monkeypatch):
    # Random rates made up for the test.
    rates = [(F.randn(i) * (i + 1) / 5).alias(c) for i, c in enumerate(quality_rules.RATES)]
    judged = quality_rules.stored(spark.range(40_000, numPartitions=40).select(F.array(F.lit("en")).alias("grp"), *rates))
    written, write = [], quality_rules.stored
    monkeypatch.setattr(quality_rules, "stored", lambda df, purpose: written.append(purpose) or write(df, purpose))
    assert quality_rules._estimate(judged.repartition(40)).count() == 1
    assert written.count("core") <= 8


def test_filters_judge_rows_without_an_id_by_their_text(spark):
    rows = [(None, prose(1), "en", "s"), (None, "too short", "en", "s"), (3, prose(3), "en", "s"), (None, prose(3), None, None),
            (None, prose(4), "en", "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.text for r in quality_rules.keep_good(table).collect()} == {prose(i) for i in (1, 3, 4)}
    kept = simhash.drop_near_duplicates(table).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, prose(1)), (0, "too short"), (3, prose(3)), (0, prose(4))])


def test_banded_edit_distance(spark):
    pick, pairs = random.Random(1), []
    for _ in range(400):
        a = [pick.choice("ab") for _ in range(pick.randint(0, 12))]
        b = a[:]
        for _ in range(pick.randint(0, 4)):
            at = pick.randint(0, len(b))
            b[at:at + pick.randint(0, 1)] = [pick.choice("abc")] * pick.randint(0, 1)
        pairs.append((a, b))
    table = spark.createDataFrame(pairs, "a array<string>, b array<string>")
    for limit in (1, 2, 3):
        for r in table.withColumn("near", line_dedup.within_edits(F.col("a"), F.col("b"), limit)).collect():
            assert r.near == (edits("".join(r.a), "".join(r.b)) <= limit), (r, limit)


@pytest.mark.parametrize("max_edits", [1, 2])
def test_line_dedup_matches_brute_force(spark, max_edits):
    pick, rows = random.Random(2), []
    lines = [" ".join(prose(i, 8).split()) + " and so on and so forth" for i in range(12)] + ["short", "", " "]
    for i in range(40):
        own = []
        for line in pick.choices(lines, k=4):
            chars = list(line)
            for _ in range(pick.choice([0, 0, 1, 1, 2, 3]) if len(line) > 20 else 0):
                at = pick.randrange(len(chars))
                chars[at:at + pick.randint(0, 1)] = pick.choice(["", "x", "é"])
            own.append("".join(chars))
        rows.append((i, "\n".join(own), i))
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n int"), max_edits=max_edits)
    earlier, want = [], {}
    for i, text, _ in rows:
        kept = []
        for line in text.split("\n"):
            near = max_edits if len(line) >= 30 else 0
            if not line.strip() or not any(edits(line, e) <= near for e in earlier if abs(len(e) - len(line)) <= near and len(e) >= 30 * (near > 0)):
                kept.append(line)
            earlier.append(line)
        want[i] = "\n".join(kept)
    assert {r.doc_id: r.text for r in out.collect()} == want


def test_longer_lines_may_differ_in_more_edits(spark):
    """Edited lines made up for the test, with lengths on both sides of each doubling."""
    pick, rows, want = random.Random(5), [], {}
    for group, size in enumerate([31, 58, 60, 62, 119, 121, 239, 242, 335] * 3):
        line, earlier = " ".join(prose(group, 400).split())[:size].replace(" ", "_", 1), []
        for n in range(8):
            chars = list(line)
            for _ in range(n):
                at = pick.randrange(len(chars))
                chars[at:at + pick.randint(0, 1)] = pick.choice(["", "X", "é", " "])
            own, key = "".join(chars), 100 * group + n
            near = len(own) < 30 or any(edits(own, e) <= (min(len(own), len(e)) // 30).bit_length() for e in earlier)
            earlier.append(own)
            rows.append((key, own))
            want[key] = near
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed == 1 for r in out} == want and 50 < sum(want.values()) < 180


def test_near_lines_meet_although_few_places_are_looked_up(spark):
    """Edited lines made up for the test; five edits are allowed from 480 characters on."""
    pick, rows = random.Random(6), []
    for group in range(40):
        line = prose(group, 400).replace("\n", " ")[:480 + 3 * group]
        for side in (0, 1):
            chars = list(line)
            for _ in range(5 * side):
                chars.insert(pick.randrange(len(chars)), pick.choice("XYZ "))
            rows.append((2 * group + side, "".join(chars)))
    lines = spark.createDataFrame(rows, "h long, line string").withColumn("size", F.length("line"))
    allowed = line_dedup._allowed(None, 30)
    lines = lines.select("*", allowed(F.col("size")).alias("limit"), line_dedup._band(F.col("size"), 30).alias("band"))
    looked_up = line_dedup._looked_up(lines, allowed, 30)
    met = line_dedup._filed(lines).select(F.col("h").alias("a"), "key").join(looked_up, "key").where("h = a + 1 and a % 2 = 0")
    assert met.select("h").distinct().count() == 40
    assert looked_up.count() < 25 * len(rows)


def test_sentencepiece_ids_equal_the_library(docs, texts, tokenizers):
    import sentencepiece
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in sentencepiece_lattice.encode(docs, path, lexicon_words=2000).collect():
        text = texts[r.doc_id]
        assert r.decoded == text and r.n_tokens == (len(r.ids) if text is not None else 0)
        assert text is None or r.ids == library.encode(text)


def test_viterbi_finds_the_best_path(spark):
    table = [("a", 1, -2.0), ("b", 2, -2.5), ("ab", 3, -3.0), ("ba", 4, -2.2), ("aba", 5, -6.0), ("bab", 6, -3.1)]
    score, rows = {p: (s, i) for p, i, s in table}, [("".join(w),) for n in range(1, 7) for w in itertools.product("ab", repeat=n)]

    def best(word: str) -> tuple[float, tuple[int, ...]]:
        if not word:
            return 0.0, ()
        ways = [(score[word[:k]][0] + best(word[k:])[0], (score[word[:k]][1], *best(word[k:])[1]))
                for k in range(1, 4) if word[:k] in score and k <= len(word)]
        return max(ways)

    edges = sentencepiece_lattice.lattice(spark.createDataFrame(rows, "word string"),
                                          spark.createDataFrame(table, "piece string, id int, score double"), 3)
    cost = {i: s for _, i, s in table}
    for r in edges.select("word", sentencepiece_lattice.viterbi(F.col("size"), F.col("edges")).alias("ids")).collect():
        assert sum(cost[i] for i in r.ids) == pytest.approx(best(r.word)[0])


def test_token_files_round_trip(spark, docs, texts, tokenizers, workdir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    token_files.write_tokens(docs, path, f"{workdir}/tokens")
    library, start = Tokenizer.from_file(path), 0
    out = {r.doc_id: r for r in token_files.read_tokens(spark, f"{workdir}/tokens").collect()}
    for i in sorted(texts):
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids + [0]
        assert (out[i].start, out[i].n_tokens, out[i].ids) == (start, len(ids), ids)
        start += len(ids)


def test_code_lengths_are_optimal_and_limited():
    import heapq
    counts = np.random.default_rng(3).integers(1, 1000, 200) ** 2
    heap, cost = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    assert (token_files.code_lengths(counts, 40) * counts).sum() == cost
    short = token_files.code_lengths(counts, 8)
    assert short.max() == 8 and (0.5 ** short).sum() <= 1


OPERATORS = {
    "chunks": chunk_dedup.drop_repeated_chunks, "simhash": simhash.near_duplicates,
    "simhash filter": simhash.drop_near_duplicates, "strings": suffix_dedup.drop_repeated_strings,
    "rules": quality_rules.judge, "rules filter": quality_rules.keep_good, "lines": line_dedup.drop_repeated_lines,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(name, odd):
    assert OPERATORS[name](odd.limit(0)).count() == 0
    out = OPERATORS[name](odd).count()
    assert out == 4 or "filter" in name and out in (2, 3)


def test_empty_tables_of_the_encoders(spark, odd, tokenizers, workdir):
    none = odd.limit(0)
    assert sentencepiece_lattice.encode(none, os.path.join(tokenizers, "piece_bpe_32k.model")).count() == 0
    for name, rows in (("none", none), ("odd", odd)):
        token_files.write_tokens(rows, os.path.join(tokenizers, "byte_bpe_50k.json"), f"{workdir}/{name}")
        assert token_files.read_tokens(spark, f"{workdir}/{name}").count() == rows.count()
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in line_quality.score_quality(odd, labels).collect()} == {0.5}
    assert line_quality.score_quality(none, labels).count() == 0
