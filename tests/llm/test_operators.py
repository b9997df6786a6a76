"""Training-data operators against brute force on small rows, odd ones included.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import textwrap
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import (exact_dedup, licences, line_dedup, mixing, nearest_vectors, packing,
                           repeated_passages, similar_documents, toxicity)
from starweave.llm.components import components
from starweave.llm.fm_index import FmIndex
from starweave.llm.html_text import PageText

DOCS = "doc_id long, text string, source string, key long, root string"  # the last two clash with inner names
rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]


def _text(n, words=WORDS):
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def rows():
    base, long = _text(120), _text(9000)
    edited = base.split()
    edited[60] = "other"
    copies = [base] * 30 + [base.replace(" ", "\n\t", 3), " ".join(edited), base + " " + _text(150)]
    texts = [None, "", " \n", "one", "one", "two words", long, long[:2000], *copies, *[_text(40) for _ in range(20)]]
    return [(3 * i + 1, t, None if i % 5 == 0 else f"s{i % 3}", 0, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def _words(text):
    return (text or "").encode().split()


def test_exact_copies(docs, rows, nothing):
    groups = {}
    for doc_id, text, *_ in rows:
        plain = (b" " if (text or "")[:1].isspace() else b"") + b" ".join(_words(text))
        groups.setdefault(hashlib.sha256(plain).hexdigest(), []).append(doc_id)
    got = {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {(i, min(ids), len(ids), i == min(ids), sha) for sha, ids in groups.items() for i in ids}
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_digests_can_be_withdrawn_and_filters_grow(spark):
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(5000)]
    shard = exact_dedup.DigestShard()
    for i, d in enumerate(digests):
        shard.add(d, i, 1)
    assert len(shard.stored) == 5000 and all(d in shard.filter for d in digests)
    for d in digests[:4000]:
        shard.withdraw(d)
    assert len(shard.stored) == 1000 and sum(d in shard.filter for d in digests[:4000]) < 40
    new = spark.createDataFrame([(i, bytearray(digests[i])) for i in range(9)], "doc_id long, digest binary")
    index = exact_dedup.update_index(None, new, 2)
    index = exact_dedup.update_index(index, new.where("doc_id < 2").withColumn("doc_id", F.lit(50).cast("long")), 2,
                                     withdrawn=new.where("doc_id < 4"))
    assert sorted(r["keep_id"] for r in index.where("digest IS NOT NULL").collect()) == [4, 5, 6, 7, 8, 50, 50]


def test_similar_documents(docs, rows, nothing):
    def shingles(text):
        w = _words(text)
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    sets = {r[0]: shingles(r[1]) for r in rows}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and both / len(sets[a] | sets[b]) >= 0.8 and root[a] != root[b]:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    got = {r["doc_id"]: r["class_id"] for r in similar_documents.similar_documents(docs).collect()}
    assert got == root
    assert similar_documents.similar_documents(nothing).count() == 0


def test_every_similar_document_is_counted(spark, monkeypatch):
    """Also where many different near copies share their buckets and lie in several blocks."""
    monkeypatch.setattr(similar_documents, "BLOCK", 25)
    base, texts = _text(150).split(), []
    for n in range(60):
        edited = list(base)
        for i in rng.sample(range(150), n % 5):
            edited[i] = f"edit{n}"
        texts.append(" ".join(edited))
    texts += [_text(150), "one two", None]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(_words, texts)]
    firsts = {frozenset(s): s for s in sets if s}.values()
    want = {i: sum(s != o and len(s & o) >= 0.8 * len(s | o) for o in firsts) if s else 0 for i, s in enumerate(sets)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["links"] for r in similar_documents.similar_documents(docs).collect()} == want
    assert max(want.values()) > 30


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    got = {r["id"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_repeated_passages(docs, rows, nothing):
    first, want = {}, {}
    for doc_id, text, *_ in sorted(rows):
        w = _words(text)
        keep = [True] * len(w)
        for i in range(len(w) - 12):
            if first.setdefault(tuple(w[i:i + 13]), doc_id) < doc_id:
                keep[i:i + 13] = [False] * 13
        kept = b" ".join(x for x, k in zip(w, keep) if k)
        want[doc_id] = len(w), keep.count(False), hashlib.sha256(kept).hexdigest()
    got = repeated_passages.without_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got} == want
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_index_counts_every_pattern():
    text = np.random.default_rng(1).integers(0, 5, 3000)
    low, high = FmIndex(text).repeats(np.arange(2990), 6)
    joined = "".join(map(str, text))
    counts = [sum(joined.startswith(joined[i:i + 6], j) for j in range(2995)) for i in range(0, 2990, 97)]
    assert [int(h - l) or 1 for l, h in zip(low[::97], high[::97])] == counts


def test_packing_loses_no_token(docs, rows, nothing):
    import os
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append((p["start"], bytes(p["token_bytes"])))
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(b for _, b in sorted(by_doc[doc_id])) == np.array(ids, "<u4").tobytes()
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
    assert packing.packed_pieces(nothing).count() == 0


def test_mix_meets_its_targets(docs, rows, nothing):
    got = mixing.mix(docs, mixing.stepped_schedules(docs)).collect()
    sources = {r[0]: r[2] for r in rows}
    sizes = {}
    for doc_id, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(_words(text))
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, free = dict.fromkeys(sizes, 0.0), set(sizes)
    while free:  # share by weight, cap, share the excess again
        left = sum(sizes.values()) - sum(target[s] for s in sizes if s not in free)
        shares = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if shares[s] > 3 * sizes[s]}
        target.update({s: 3.0 * sizes[s] for s in over} if over else shares)
        free = free - over if over else set()
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r["target"] == pytest.approx(target[sources[r["doc_id"]]]) and 0 <= r["taken"] <= 3 * r["size"]
        taken[sources[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes) and len(got) == len(rows)
    positions = [u["position"] for r in got for u in r["uses"][:1]]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    trained = mixing.training_documents(docs, mixing.stepped_schedules(docs))
    assert trained.columns == docs.columns
    assert sum(len(_words(r["text"])) for r in trained.collect()) == sum(taken.values())
    assert mixing.mix(nothing, mixing.stepped_schedules(nothing)).count() == 0


def test_nearest_vectors(spark):
    gen = np.random.default_rng(2)
    vectors = {i: gen.integers(-3, 4, 6) for i in range(300)}
    data = [(i, [x / 256 for x in v.tolist()]) for i, v in vectors.items()]
    data += [(900, None), (950, [None, 1.0]), (1000, [float("nan")] * 6), (1050, [float("inf")])]
    df = spark.createDataFrame(data, "id long, embedding array<float>").select(
        "id", nearest_vectors.whole_parts(F.col("embedding")).alias("vector"))
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
           for r in nearest_vectors.top_k(df.where("id % 50 = 0"), df, 5).collect()}
    want = {}
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    assert got == want
    assert nearest_vectors.top_k(df.limit(0), df.limit(0)).count() == 0


def test_copies_of_the_queries_are_not_broadcast(spark):
    """Each lane gets a copy of all queries; together they would fill the driver's memory."""
    rows = spark.range(500).select("id", F.array(F.col("id").cast("double")).alias("vector"))
    found = nearest_vectors.top_k(rows.where("id % 50 = 0"), rows)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 50
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_lines_alike_keep_the_first(spark, nothing):
    words = sorted(set(WORDS))[:40]
    line, changed = " ".join(words), " ".join([*words[:20], "changed", *words[21:]])
    docs = spark.createDataFrame([(2, f"{line}\n\nshort"), (1, f"  {changed}\r\nlonely line"), (5, "short"), (6, None)],
                                 "doc_id long, text string")
    got = {(r["doc_id"], r["line_no"]): (r["keep_doc_id"], r["keep_line_no"]) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == {(2, 1): (1, 1), (1, 1): (1, 1), (2, 3): (2, 3), (5, 1): (2, 3), (1, 2): (1, 2)}
    assert line_dedup.repeated_lines(nothing).count() == 0


def test_lines_that_only_begin_alike_stay(spark):
    texts = ["https://example.org/news/2024/harvest-festival", "https://example.org/shop/garden/watering-can-green",
             "今天早上我们一起去了市场买了很多新鲜的蔬菜和水果", "今天早上我们一起去了市场但是那里的店都已经关门了",
             "a" * 12 + "b" * 60, "a" * 12 + "c" * 60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).where("kept").count() == len(texts)


def test_few_pairs_at_the_threshold_share_no_band(spark):
    """Short lines included: sets of 8, 16 and 32 common hashes, a fifth of all hashes not common."""
    draw, sets = random.Random(8), []
    for n in range(6000):
        common = (8, 16, 32)[n % 3]
        hashes = [draw.randrange(-2**31, 2**31) for _ in range(common * 5 // 4)]
        own = hashes[common:]
        sets += [(2 * n, hashes[:common] + own[::2]), (2 * n + 1, hashes[:common] + own[1::2])]
    frame = spark.createDataFrame(sets, "line_id long, hashes array<int>")
    bands = line_dedup._bands(frame.select("line_id", F.explode("hashes").alias("hash")))
    met = bands.groupBy("key", F.floor(F.col("id") / 2).alias("pair")).count().where("count > 1").select("pair").distinct()
    assert 6000 - met.count() <= 15  # 5 are expected


def test_lines_left_apart_meet_by_their_rarest_shingles(spark):
    """No pair of lines that are alike is missed, however many edits the others have."""
    words = sorted(set(WORDS))[:30]
    sets = []
    for n in range(60):
        edited = {i: f"edit{rng.randrange(12)}" for i in rng.sample(range(30), n % 7)}
        sets.append(sorted({zlib.crc32(f"{i} {edited.get(i, w)}".encode()) % 2**31 for i, w in enumerate(words)}))
    members = spark.createDataFrame([(7, i, i, 0) for i in range(60)], "key long, id long, root long, main long")
    frame = spark.createDataFrame(list(enumerate(sets)), "line_id long, shingles array<int>")
    pairs = {tuple(r) for r in line_dedup._pairs_apart(members, frame, 0.8).collect()}
    alike = {(a, b) for a, b in combinations(range(60), 2)
             if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert alike and alike <= pairs and len(pairs) < 60 * 59 / 2


def test_licences_need_their_sentences_in_order(spark):
    bsd = [licences.SENTENCES[k].capitalize() + "." for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    texts = ["Some text.\nReleased under the MIT License.", " ".join(bsd), " ".join(bsd[:3]).replace(" the ", "\nthe ", 2),
             " ".join(reversed(bsd)), "A license to print.", None, ""]
    got = licences.licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["licence"]) for r in got} == {(0, "MIT"), (1, "BSD-3-Clause"), (2, "BSD-2-Clause")}
    assert all(any(t in s for t in licences.TRIGGERS) for s in licences.SENTENCES.values())


GPL = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU General Public "
       "License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any "
       "later version.\n\nThis program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
       "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list "
       "of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright "
       "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
       "with the distribution.")
NOTICES = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                  "compliance with the License. You may obtain a copy of the License at\n\nhttp://www.apache.org/licenses/LICENSE-2.0",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
           "permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above "
           "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + "\n\n3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                    "endorse or promote products derived from this software without specific prior written permission.",
    "GPL-3.0-or-later": GPL.format(":", ",", 3), "GPL-2.0-or-later": GPL.format(";", ";", 2),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
               "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under CC BY-NC 4.0. To view a copy of this license, visit its page.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "all-rights-reserved": "All rights reserved.",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "Zlib": "2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the "
            "original software.",
}


def test_every_licence_is_found_in_its_usual_notice(spark):
    assert set(NOTICES) == {licence for licence, _ in licences.RULES}
    texts = []
    for licence, notice in NOTICES.items():
        wrapped = "\n\n".join(textwrap.fill(p, 50) for p in notice.split("\n\n"))
        for text in (notice, wrapped, textwrap.indent(wrapped, " * ", lambda line: True)):
            texts += [(text, {licence}), ("Copyright (c) 2020 A. Name\n\n" + text, {licence}),
                      ("Copyright (c) 2020 A. Name\n" + text, {licence}),
                      ("Released under the MIT License\n" + text, {licence, "MIT"})]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    found = {i: set() for i in range(len(texts))}
    for r in licences.licence_notices(docs).collect():
        found[r["doc_id"]].add(r["licence"])
    assert found == {i: want for i, (_, want) in enumerate(texts)}


@pytest.mark.parametrize("html, text", [
    ("<p>One<p>Two <b>bo</b>ld<br>next", "One\n\nTwo bold\nnext"),
    ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>", "- a\n- b\n  1. x\n  2. y"),
    ("<table><tr><th>Name<th>No<tr><td>fig roll<td>3</table>after", "Name      No\nfig roll  3\n\nafter"),
    ("<head><title>t</title><style>p{}</style></head><div hidden>no</div><i style='display:none'>no</i>yes", "yes"),
    ("<pre>a\n  b</pre>&lt;c&gt;", "a\n  b\n\n<c>"), ("", ""), ("</td></p><td>x", "x"), ("<div>" * 3000 + "deep", "deep"),
    ("<html><head><title>T</title><h1>Hello</h1><p>Text", "Hello\n\nText"),
    ("<head><meta charset=utf-8>\n<title>T</title>\nBare text", "Bare text"), ("<title>T</title><p>No head", "No head"),
    ("<head><noscript><p>no</p></noscript><style>p{}</style><title>T</title></head>yes", "yes"),
    ("So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math>, see "
     "<svg><title>no</title><defs><text>no</text></defs><text>North</text><text>South</text></svg>.", "So x=2, see North South."),
])
def test_page_text(html, text):
    assert PageText().text(html) == text


def test_toxicity_on_held_out_documents(spark):
    bad = ["grubble", "snark", "vilesome"]
    texts = [(i, _text(60) + (" " + " ".join(rng.choices(bad, k=3)) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    texts += [(600, None, None), (601, "", None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, label int")
    learn = ~toxicity.held_out(F.col("doc_id"))
    examples = toxicity.fit(rows, rows.where(learn).select("doc_id", "label"))
    got = rows.where(~learn | F.col("label").isNull()).select("doc_id", "label", toxicity.score(F.col("text"), examples).alias("s")).collect()
    assert all(0 <= r["s"]["score"] <= 1 for r in got)
    assert all((r["s"]["score"] >= 0.5) == bool(r["label"]) for r in got)
    assert any(zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in got)
    none = toxicity.fit(rows.limit(0), rows.limit(0).select("doc_id", "label"))
    assert rows.limit(3).select(toxicity.score(F.col("text"), none).alias("s")).where("s.score = 0").count() == 3


def test_very_deep_pages_end_soon():
    text = PageText().text("<p>start" + "<div>" * 100_000 + "deep" + "<span><td>" * 50_000 + "end")
    assert text.split() == ["start", "deep", "end"]


def test_training_documents_keep_columns_of_any_name(spark):
    names = ["size", "uses", "place", "target", "taken", "source_size", "document", "key"]
    docs = spark.createDataFrame([(i, _text(9), f"s{i % 2}", 45, *names) for i in range(40)],
                                 ["doc_id", "text", "source", "n_chars", *names])
    got = mixing.training_documents(docs, mixing.stepped_schedules(docs))
    assert got.columns == docs.columns
    assert {tuple(r)[4:] for r in got.collect()} == {tuple(names)}


def test_large_vectors_get_exact_scores(spark):
    big = 2.0 ** 29 + 1
    vectors = {i: [big + i % 3, big - i % 2, 1.0 + i % 5] for i in range(60)}
    rows = spark.createDataFrame(list(vectors.items()), "id long, vector array<double>")
    got = nearest_vectors.top_k(rows.where("id < 3"), rows, k=4)
    want = []
    for q in range(3):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:4], 1)]
    assert sorted(map(tuple, got.collect())) == want


def test_nearest_examples_equal_brute_force_and_rare_insults_count(spark):
    """Each insult occurs in three examples only; the words around them are everyday ones."""
    insults = [f"insult{i}" for i in range(40)]
    texts = [(i, f"{_text(30)} {insults[i // 4 % 40] if i % 4 == 0 else _text(1)} {_text(30)}", int(i % 4 == 0))
             for i in range(640)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, label int")
    examples = toxicity.fit(rows, rows.where("doc_id < 480").select("doc_id", "label"), neighbours=3)
    assert len(examples.ids) == 480
    vectors = np.zeros((640, len(examples.places)))
    for i, text, _ in texts:
        places, counts = toxicity._counted(text, examples.places)
        vectors[i, places] = examples.vector(places, counts)
    got = rows.where("doc_id >= 480").select("doc_id", "label", toxicity.score(F.col("text"), examples).alias("s")).collect()
    for r in got:
        near = vectors[:480] @ vectors[r["doc_id"]]
        assert [e["similarity"] for e in r["s"]["evidence"]] == pytest.approx(sorted(near, reverse=True)[:3], abs=1e-5)
        assert [near[e["doc_id"]] for e in r["s"]["evidence"]] == pytest.approx(sorted(near, reverse=True)[:3], abs=1e-5)
    assert all((r["s"]["score"] >= 0.5) == bool(r["label"]) for r in got)


def test_everyday_licence_notices(spark):
    wants = {
        "This project is licensed under the MIT License.": {"MIT"},
        "This project is licensed under the MIT License - see the LICENSE.md file for details.": {"MIT"},
        "This file is released under the MIT license.": {"MIT"},
        "// SPDX-License-Identifier: MIT\nint main() {}": {"MIT"},
        "/* SPDX-License-Identifier: GPL-3.0-only */": {"GPL-3.0"},
        "# SPDX-License-Identifier: GPL-2.0-or-later": {"GPL-2.0-or-later"},
        "Copyright (c) 2020 A, all rights reserved.": {"all-rights-reserved"},
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright": {"GPL-3.0"},
        f"{NOTICES['BSD-3-Clause']}\n\nThe other part:\n\n{BSD}": {"BSD-3-Clause", "BSD-2-Clause"},
        "This project is not licensed under the MIT License.": set(),
        "We talked about whether the code is licensed under the MIT License or another one.": set(),
    }
    docs = spark.createDataFrame(list(enumerate(wants)), "doc_id long, text string")
    found = {i: set() for i in range(len(wants))}
    for r in licences.licence_notices(docs).collect():
        found[r["doc_id"]].add(r["licence"])
    assert found == dict(enumerate(wants.values()))
