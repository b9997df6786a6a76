"""Toxicity scores from the nearest labelled examples.

Documents are compared with a bounded set of labelled examples by the cosine
of their TF-IDF vectors over every word that the examples have. A word counts
the more, the further its share of examples with label 1 lies from chance, so
that everyday words don't decide who is near. Examples lie in an inverted index
whose blocks carry the largest weight of each word, and blocks that cannot hold
a nearer example are skipped; the result is exact. Words that many examples
share are columns of a matrix instead, multiplied for many documents at once.
The nearest examples vote with their similarity, each standing for as many
labelled documents as it was drawn from, which calibrates the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.tables import kept, table

EXAMPLES_PER_LABEL = 3000
NEIGHBOURS = 15
BLOCK = 512
SHARED = 1 / 32      # words in more than this part of the examples are matrix columns
EVEN_EXAMPLES = 2    # added to a word's examples, so that few of them prove little
TOGETHER = 256       # documents multiplied at once
EVIDENCE = pa.list_(pa.struct({"doc_id": pa.int64(), "similarity": pa.float64(), "label": pa.int32()}))
# What parts words: signs of other scripts and typographic ones, then all ASCII signs.
_SIGNS = re.compile("[\u0080-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u3004\u3008-\u3020\uff00-\uff0f]+")
_ASCII_SIGNS = bytes(c for c in range(128) if not (chr(c).isalnum() or chr(c) == "_"))
_TO_SPACES = bytes.maketrans(_ASCII_SIGNS, b" " * len(_ASCII_SIGNS))


def _words(text: str | None) -> list[bytes]:
    """Lower-case words in UTF-8."""
    text = (text or "").lower()
    if not text.isascii():
        text = _SIGNS.sub(" ", text)
    return text.encode().translate(_TO_SPACES).split()


def _places(text: str | None, places: dict[bytes, int]) -> np.ndarray:
    """The place of each word of a text; -1 for unknown words."""
    words = _words(text)
    return np.fromiter(map(places.get, words, repeat(-1)), np.int32, len(words))


def _counted(text: str | None, places: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the known words of a text, and how often each occurs."""
    found, counts = np.unique(_places(text, places), return_counts=True)
    known = int(len(found) > 0 and found[0] < 0)
    return found[known:], counts[known:].astype(np.int32)


def _within(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges, and how long each range is."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum()), sizes


@dataclass
class Examples:
    """Labelled examples in an inverted index of blocks with their largest weights."""

    places: dict[bytes, int]  # of each word
    weight: np.ndarray      # of each word
    labels: np.ndarray      # of each example, as all up to ``ids``
    stands_for: np.ndarray  # labelled documents that the example stands for
    ids: np.ndarray
    neighbours: int
    base: float             # score of texts that resemble no example

    def vector(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.weight[places]
        return weights / (np.sqrt(weights @ weights) or 1.0)

    def index(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Index the words (places and weights) of every example."""
        word = np.concatenate([places for places, _ in vectors])
        value = np.concatenate([weights for _, weights in vectors]).astype(np.float32)
        example = np.repeat(np.arange(len(vectors)), [len(places) for places, _ in vectors])
        shared = np.bincount(word, minlength=len(self.places)) > SHARED * len(vectors)
        self.column = np.where(shared, np.cumsum(shared) - 1, -1)
        self.blocks = -(-len(vectors) // BLOCK)
        self.matrix = np.zeros((int(shared.sum()), self.blocks * BLOCK), np.float32)
        dense = shared[word]
        self.matrix[self.column[word[dense]], example[dense]] = value[dense]
        word, value, example = word[~dense], value[~dense], example[~dense]
        order = np.lexsort((example, word))
        word, self.value, self.example = word[order], value[order], example[order].astype(np.int32)
        part = word.astype(np.int64) * self.blocks + self.example // BLOCK  # one word in one block
        first = np.flatnonzero(np.diff(part, prepend=-1))
        self.part_start = np.append(first, len(part))
        self.part_block = (part[first] % self.blocks).astype(np.int32)
        self.part_most = np.maximum.reduceat(self.value, first) if len(first) else self.value
        self.word_start = np.searchsorted(part[first] // self.blocks, np.arange(len(self.places) + 1))

    def nearest(self, places: np.ndarray, weights: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The nearest examples, nearest first; completes their similarities in ``near``,
        which holds the share of the matrix columns."""
        rare = self.column[places] < 0
        places, weights = places[rare], weights[rare]
        parts, sizes = _within(self.word_start[places], self.word_start[places + 1])
        weights = np.repeat(weights, sizes)
        blocks = self.part_block[parts]
        ceilings = near.reshape(-1, BLOCK).max(axis=1) + np.bincount(
            blocks, weights * self.part_most[parts], self.blocks)
        k = min(self.neighbours, len(near))
        able = ceilings >= np.partition(near, -k)[-k] - 1e-6
        parts, weights = parts[able[blocks]], weights[able[blocks]]
        entries, sizes = _within(self.part_start[parts], self.part_start[parts + 1])
        near += np.bincount(self.example[entries], np.repeat(weights, sizes) * self.value[entries], len(near))
        where = np.flatnonzero(np.repeat(able, BLOCK) & (near > 0))
        if len(where) > k:
            where = where[near[where] >= np.partition(near[where], -k)[-k]]
        return where[np.lexsort((where, -near[where]))][:k]

    def score(self, texts: list[str | None]) -> list[tuple[float, list[dict]]]:
        """Weighted vote of the nearest examples of each text, and the three nearest as evidence."""
        if not self.places:
            return [(self.base, [])] * len(texts)
        queries = []
        columns = np.zeros((len(texts), len(self.matrix)), np.float32)
        for row, text in enumerate(texts):
            places, counts = _counted(text, self.places)
            weights = self.vector(places, counts)
            queries.append((places, weights))
            shared = self.column[places] >= 0
            columns[row, self.column[places[shared]]] = weights[shared]
        return [self._vote(*query, near) for query, near in
                zip(queries, (columns @ self.matrix).astype(np.float64))]

    def _vote(self, places: np.ndarray, weights: np.ndarray, near: np.ndarray) -> tuple[float, list[dict]]:
        where = self.nearest(places, weights, near) if len(places) else []
        if not len(where):
            return self.base, []
        votes, labels = near[where] * self.stands_for[where], self.labels[where]
        evidence = [{"doc_id": int(self.ids[w]), "similarity": float(min(1.0, near[w])), "label": int(self.labels[w])}
                    for w in where[:3]]
        return float(min(1.0, (votes @ labels) / votes.sum())), evidence


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many examples of each label each word occurs."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[label].update(set(_words(text)))
    for label, words in counts.items():
        yield pd.DataFrame({"word": np.array(list(words), object), "label": label, "n": list(words.values())})


def _count_documents(places: dict[bytes, int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(places) + 1, np.int64)  # the last one for unknown words
        for batch in batches:
            for text in batch["text"]:
                counts[_places(text, places)] += 1  # once for each different word
        found = np.flatnonzero(counts[:-1])
        yield pd.DataFrame({"place": found, "n": counts[found]})
    return run


def _count_in_examples(places: dict[bytes, int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_counted(text, places) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "places": [p.tobytes() for p, _ in found], "counts": [n.tobytes() for _, n in found]})
    return run


def fit(docs: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL,
        neighbours: int = NEIGHBOURS) -> Examples:
    """Index up to ``per_label`` examples of each label (0 and 1), with all their words.

    ``labels`` has doc_id and label; other labels are left out. Examples are
    drawn by a hash of their id. In how many documents a word occurs is counted
    over all of ``docs``. With no example of one of the labels every score is
    the share of label 1 among the labelled (0 if there are none).
    """
    labels = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("int"))
    totals = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    total = {y: totals.get(y, 0) for y in (0, 1)}
    draws = [labels.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
             for y in (0, 1)]
    drawn = F.broadcast(draws[0].union(draws[1]))  # at most 2 x per_label ids
    examples = kept(docs.select("doc_id", "text").join(drawn, "doc_id"))
    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    share = total[1] / max(1, sum(total.values()))
    nothing = Examples({}, *[np.empty(0)] * 4, neighbours, share)
    if len(sizes) < 2:
        return nothing
    words = (examples.mapInPandas(_count_words, "word binary, label int, n long").groupBy("word")
             .agg(F.sum(F.col("n") * F.col("label")).alias("ones"), F.sum("n").alias("all"))
             .orderBy("word").toArrow())
    if not words.num_rows:
        return nothing
    places = {word: place for place, word in enumerate(words["word"].to_pylist())}
    counted = (docs.select("text").mapInPandas(_count_documents(places), "place int, n long")
               .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    documents = np.ones(len(places))
    documents[counted["place"].to_numpy()] = counted["n"].to_numpy()
    ones, every = words["ones"].to_numpy(), words["all"].to_numpy()
    chance = sizes[1] / (sizes[0] + sizes[1])
    off_chance = np.abs(ones - every * chance) / np.sqrt((every + EVEN_EXAMPLES) * chance * (1 - chance))
    weight = np.log1p(docs.count() / documents) * off_chance

    rows = (examples.mapInPandas(_count_in_examples(places), "doc_id long, label int, places binary, counts binary")
            .toArrow().to_pandas().sort_values(["doc_id", "label"]))
    stands_for = rows["label"].map({y: total[y] / sizes[y] for y in sizes})
    bare = rows["places"].map(len) == 0
    if bare.any():
        share = float((stands_for * rows["label"])[bare].sum() / stands_for[bare].sum())
    rows, stands_for = rows[~bare], stands_for[~bare]
    model = Examples(places, weight, rows["label"].to_numpy(), stands_for.to_numpy(), rows["doc_id"].to_numpy(),
                     neighbours, share)
    found = [(np.frombuffer(p, np.int32), np.frombuffer(n, np.int32)) for p, n in zip(rows["places"], rows["counts"])]
    model.index([(p, model.vector(p, n)) for p, n in found])
    return model


def score(text: Column, examples: Examples) -> Column:
    """Score of each text, 0 to 1, with the nearest examples as evidence.

    Texts without any word of the examples, null and empty ones included, get
    the share of label 1 among empty examples, or among all labelled documents
    if no example is empty.
    """
    # Each Python worker holds the examples once, for all its tasks.
    shared = SparkSession.active().sparkContext.broadcast(examples)

    @F.arrow_udf("score double, evidence array<struct<doc_id:long,similarity:double,label:int>>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [row for start in range(0, len(batch), TOGETHER)
                    for row in shared.value.score(batch.slice(start, TOGETHER).to_pylist())]
            yield pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.float64()),
                                              pa.array([r[1] for r in rows], EVIDENCE)], ["score", "evidence"])
    return scored(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _toxicity_examples(spark: SparkSession, docs: DataFrame, folder: str) -> Examples:
    labels = table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    return fit(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = table(spark, folder, "documents")
    scored = docs.select("doc_id", score(F.col("text"), _toxicity_examples(spark, docs, folder)).alias("s"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "s.score",
                         (F.col("s.score") >= 0.5).cast("int").alias("predicted"), "s.evidence")


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents scored 0.5 or more."""
    examples = _toxicity_examples(spark, docs, folder)
    name = "toxicity_" + "_".join(docs.columns)[:40]
    return docs.withColumn(name, score(docs["text"], examples)).where(F.col(f"{name}.score") < 0.5).drop(name)
