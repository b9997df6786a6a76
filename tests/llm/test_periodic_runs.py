"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starweave.llm.periodic_runs import collapsed, find_runs, periodic_runs, run_digests

rng = random.Random(5)


def brute_force(words, min_length=6, min_repeats=4):
    found = {}
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(min_length, min_repeats * q):
                found.setdefault((start, length), q)  # the smallest period comes first
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_text():
    words = [rng.choice(b"ab cd e".split()) for _ in range(rng.randrange(40))]
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(words) + 1)
        words[at:at] = rng.choices(b"ab cd e f".split(), k=rng.randrange(1, 9)) * rng.randrange(2, 9)
    return words


def test_runs_equal_brute_force():
    texts = [[], [b"a"], [b"a"] * 5, [b"a"] * 6, [b"a"] * 500, *[made_up_text() for _ in range(1500)]]
    for limits in ((6, 4), (2, 2), (9, 3)):
        for words, runs in zip(texts, find_runs(texts, *limits), strict=True):
            assert runs == brute_force(words, *limits), words


def test_equal_words_of_different_texts_do_not_meet():
    assert find_runs([[b"x", b"y"]] * 9) == [[]] * 9


def test_only_the_first_period_stays():
    words = b"so they said no no no no no no no and left".split()
    assert collapsed(words, find_runs([words])[0]) == b"so they said no and left"


def test_odd_documents(spark):
    texts = [None, "", " \n", "one", "           ", "ha " * 7, "ha " * 7, "to be " * 3 + "to",
             "a b\tc\n" * 20_000]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert [[tuple(r) for r in got[i or None]["runs"]] for i in range(9)] == \
        [[], [], [], [], [(0, 6, 1)], [(0, 7, 1)], [(0, 7, 1)], [], [(0, 60_000, 3)]]
    assert [got[i or None]["text"] for i in (0, 3, 5, 7, 8)] == ["", "one", "ha", "to be to be to be to", "a b c"]
    assert periodic_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x " + "no " * 8 + "a b " * 4), (2, None)], "doc_id long, text string")
    one, two = run_digests(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 2, 1, 8, 1, 8000) and tuple(two)[:6] == (2, 0, None, None, None, None)
    listed = spark.range(1).select(F.sha2(F.lit("1,8,1\n9,8,2\n").cast("binary"), 256),
                                   F.sha2(F.lit("x no a b").cast("binary"), 256), F.sha2(F.lit(b""), 256)).first()
    assert (one["runs_sha256"], one["collapsed_sha256"]) == listed[:2]
    assert two["runs_sha256"] == two["collapsed_sha256"] == listed[2]
