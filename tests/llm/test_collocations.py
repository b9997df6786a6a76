"""Collocations against a count of every phrase, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from starweave.llm import collocations as module
from starweave.llm.collocations import collocations

rng = random.Random(11)
VOCABULARY = ["New", "york", "CITY", "the", "of", "É", "été", "x\x00y", "\xa0", "a-b", *"abcdefghij"]


def brute_force(docs, longest, min_count, percent, top):
    found = []
    by_lang = {}
    for _, text, lang, *_ in docs:
        by_lang.setdefault("und" if lang is None else lang, []).append(text or "")
    for lang, texts in by_lang.items():
        f, n = Counter(), 0
        for text in texts:
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
                words = re.findall("[^ \t]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            inside = (q for q in candidates if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if not any(100 * candidates[q] >= percent * a for q in inside):
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.fixture(scope="module")
def docs():
    rows = []
    for i in range(300):
        words = rng.choices(VOCABULARY, [1 / (k + 1) for k in range(len(VOCABULARY))], k=rng.randrange(60))
        for _ in range(rng.randrange(3)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["new york city", "Ice\tcream", "ha ha ha ha ha"]))
        text = "".join(w + rng.choice(["  ", " ", " ", " ", "\t", ". ", ",", "\n"]) for w in words)
        rows.append((i, text, rng.choice(["en", "en", "fr", "und", None]), 0, "x"))
    return [*rows, (300, None, "en", 0, "x"), (301, "", "nothing", 0, "x"), rows[0], rows[0]]


@pytest.mark.parametrize("limits", [(4, 30, 80, 2000), (4, 3, 80, 50), (3, 8, 100, 2000), (2, 2, 80, 7)])
def test_equals_brute_force(spark, docs, limits):
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string, n long, words string").repartition(3)
    longest, min_count, percent, top = limits
    got = collocations(rows, longest, min_count, percent, top).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, *limits)
    assert len(got) > 10


def test_full_bitmap_changes_nothing(spark, docs, monkeypatch):
    monkeypatch.setattr(module, "HASH_BITS", 64)
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string, n long, words string")
    assert sorted(map(tuple, collocations(rows, min_count=9).collect())) == brute_force(docs, 4, 9, 80, 2000)


def test_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(module, "WORDS_AT_ONCE", 5)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "text": ["a b", "b c. d", "", "x"]})
    parts = [[sorted(p.known), p.count] for p in module._in_parts([batch, batch])]
    assert [count for _, count in parts] == [8, 6, 5, 3] and parts[0][0] == [b"", b"a", b"b", b"c", b"d", b"\xff"]


def test_nothing_to_find(spark):
    schema = "doc_id long, text string, lang string"
    assert collocations(spark.createDataFrame([], schema)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None), (2, "one two", "en")], schema)).count() == 0
