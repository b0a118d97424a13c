"""Periodic runs, conversation repair and product search against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest

from storelens.llm import conversation_repair, jobs, periodic_runs, product_search


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing every pair of words."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def test_runs_equal_brute_force(spark):
    pick = random.Random(7)
    texts = [None, "", " \t\n", "a " * 5000, "a b " * 6, "x " + "l m n " * 5 + "l y", "é ü " * 12 + "\x1c"]
    for _ in range(200):
        words = [pick.choice("abcdefgh"[:pick.choice([1, 2, 3, 8])]) for _ in range(pick.randint(1, 90))]
        cut = pick.randrange(len(words))
        texts.append(pick.choice([" ", "\n", " \r\n "]).join(words[:cut] + words[cut:cut + 1 + len(words) // 5] * 4))
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "b " * 12, 1)] * 2
    got = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert len(got) == len(rows)
    for row in got:
        words = (texts[row.doc_id] if row.doc_id is not None else "b " * 12) or ""
        words = [w.decode() for w in words.encode().split()]
        runs = all_runs(words)
        again = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in row.runs] == runs
        assert (row.n_words, row.text) == (len(words), " ".join(w for i, w in enumerate(words) if i not in again))


def test_run_digests(spark):
    docs = spark.createDataFrame([(1, "go on " * 10), (2, "once only")], "doc_id long, text string")
    looped, plain = sorted(jobs.looping_texts(docs).collect())
    assert looped[:6] == (1, 1, 0, 20, 2, 10000)
    assert looped.runs_sha256 == hashlib.sha256(b"0,20,2\n").hexdigest()
    assert looped.collapsed_sha256 == hashlib.sha256(b"go on").hexdigest()
    assert plain[:6] == (2, 0, None, None, None, None)
    assert jobs.looping_texts(docs.limit(0)).count() == 0


def cheapest(marks: bytes) -> tuple[int, str]:
    """Uniform-cost search over all edits, ties by the letters so far."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, read, last = heapq.heappop(heap)
        if read == len(marks) and last in ("", "a"):
            return cost, audit
        if (read, last) in done:
            continue
        done.add((read, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", read, wanted))
        if read < len(marks):
            fault, role = divmod(marks[read], 4)
            heapq.heappush(heap, (cost + 3, audit + "D", read + 1, last))
            if fault in (0, 3):
                extra, role = int(fault == 3), "?sua"[role]
                if role == wanted or (role == "s" and not last):
                    heapq.heappush(heap, (cost + extra, audit + "K", read + 1, role))
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", read + 1, wanted))


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 9, 33, 150])
def test_cheapest_edits_equal_brute_force(size):
    pick = random.Random(size)
    for _ in range(30 if size > 30 else 300):
        marks = bytes(4 * pick.choice([0, 0, 0, 1, 2, 3]) + pick.randrange(4) for _ in range(size))
        assert conversation_repair.cheapest_edits(marks) == cheapest(marks)


def test_repaired_conversations(spark):
    turns = [  # chat turns made up for this test
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 8, "assistant", "So it is"),
        (3, None, None, None), (3, 1, "assistant", " \t"), (None, 0, "assistant", "Alone.")]
    df = spark.createDataFrame([t + ("x",) for t in turns], "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in jobs.repaired_conversations(df, ids).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (2, 0, 1, 1, 1, 4, "KDK", digest("user:Why?", "assistant:So it is")),
        3: (0, 2, 0, 0, 1, 6, "DD", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Alone."))}
    assert jobs.repaired_conversations(df.limit(0), ids.limit(0)).count() == 0


@pytest.mark.parametrize("shape", ["unit", "skewed"])
def test_products_equal_brute_force(spark, monkeypatch, shape):
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(900, 8)) + 3 * pick.normal(size=(5, 8))[np.arange(900) % 5]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if shape == "skewed":
        vectors *= pick.lognormal(0, 2, size=900)[:, None]
    vectors[100:140] = vectors[0]  # ties
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    rows += [(20, rows[20][1], 0), (20, [0.5], 0), (40, [], 0), (60, [float("nan")] * 8, 0), (80, None, 0), (0, [None, 1.0], 0)]
    monkeypatch.setattr(product_search, "BUCKET_BYTES", 10_000)
    monkeypatch.setattr(product_search, "LEADING_VECTORS", 50)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = product_search.top_products(df, df.vec_id % 20 == 0, k=5).collect()

    whole = [(i, np.floor(1024 * np.array(v + [0.0] * (8 - len(v))))) for i, v, _ in rows[:-3]]
    expected = []
    for q, (query_id, query) in enumerate(whole):
        if query_id % 20 == 0:
            best = sorted((-int(query @ v), i) for n, (i, v) in enumerate(whole) if n != q)[:5]
            expected += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == sorted(expected)
    few = product_search.top_products(df.where("vec_id between 1 and 3"), df.vec_id == 1).collect()
    assert [r["rank"] for r in sorted(few)] == [1, 2]
    assert product_search.top_products(df.limit(0), df.vec_id == 1).count() == 0
