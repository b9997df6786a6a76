"""Stretches in which a text repeats itself, such as a phrase said over and over.

All positions of a text are sorted by the words that follow them. Neighbours in
that order are then united from the longest shared passage down to the shortest,
as in Kruskal's algorithm, and every class keeps its positions in text order. Two
positions that become neighbours in a class and lie no further apart than the
passage they share begin a run: the passage repeats with that distance.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 6
MIN_REPEATS = 4
# Texts are searched together until they have this many words; only memory depends on it.
WORDS_AT_ONCE = 250_000
RUNS = "runs array<struct<start:long,length:long,period:long>>, text string"


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of all texts, and where each text starts.

    Only equal words of one text have equal numbers; every text ends with a
    number that occurs nowhere else.
    """
    lengths = np.array([len(t) + 1 for t in texts])
    ends = lengths.cumsum() - 1
    words = [w for t in texts for w in t]
    known = {w: i for i, w in enumerate(set(words), 1)}
    numbers = np.zeros(lengths.sum(), np.int64)
    is_word = np.ones(len(numbers), bool)
    is_word[ends] = False
    numbers[is_word] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    numbers += np.repeat(np.arange(len(texts)), lengths) * (len(known) + 1)
    return numbers, ends + 1 - lengths


def _suffix_order(numbers: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by the words from there on, and how many words each shares with the next.

    Leaves out positions that surely share fewer than ``least`` words with all others.
    """
    places = np.arange(len(numbers))
    order = numbers.argsort()
    key = numbers[order]
    rank = np.zeros(len(numbers), np.int32)
    levels: list[np.ndarray] = []  # levels[k]: equal where 2**k words are equal
    shared = 1
    repeated = order
    base: np.ndarray | int = 0  # what turns a place in the order of open positions into a rank
    while True:
        first = np.r_[True, key[1:] != key[:-1]]
        head = np.maximum.accumulate(np.where(first, places[:len(order)], 0))
        rank[order] = base + head
        levels.append(rank.copy())
        alone = first & np.r_[first[1:], True]
        order = order[~alone]
        if shared <= least:
            repeated = order
        if not len(order):
            break
        # Sort each class by the class of what follows the words compared so far.
        own = rank[order].astype(np.int64)
        key = own * len(numbers) + rank[order + shared]
        by_key = key.argsort()
        order, key, own = order[by_key], key[by_key], own[by_key]
        starts = np.maximum.accumulate(np.where(np.r_[True, own[1:] != own[:-1]], places[:len(order)], 0))
        base = own - starts
        shared *= 2
    repeated = repeated[rank[repeated].argsort()]
    left, right = repeated[:-1], repeated[1:]
    common = np.zeros(len(left), np.int64)
    for k in reversed(range(len(levels))):
        common += (levels[k][left + common] == levels[k][right + common]).astype(np.int64) << k
    return repeated, common


def _seeds(order: np.ndarray, common: np.ndarray, least: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """(position, distance, shared words) of neighbours in a class that repeat often enough."""
    links = np.flatnonzero(common >= least)
    links = links[common[links].argsort(kind="stable")[::-1]]
    classes: dict[int, list[int]] = {}
    for a, b, words in zip(order[links].tolist(), order[links + 1].tolist(), common[links].tolist()):
        large = classes.get(a) or classes.setdefault(a, [a])
        small = classes.get(b) or classes.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        for place in small:
            insort(large, place)
        for place in small:
            at = bisect_left(large, place)
            before = large[at - 1] if at else None
            if before is not None and classes[before] is large and (place - before) * (repeats - 1) <= words:
                yield before, place - before, words
            after = large[at + 1] if at + 1 < len(large) else None
            if after is not None and classes[after] is large and (after - place) * (repeats - 1) <= words:
                yield place, after - place, words
        for place in small:
            classes[place] = large


def find_runs(texts: list[list[bytes]], min_length: int = MIN_LENGTH,
              min_repeats: int = MIN_REPEATS) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as (start, length, period) in words, by start, then period."""
    numbers, starts = _numbered(texts)
    # A run of period q shares its length less q with itself, q words on.
    least = min(max(min_length - q, (min_repeats - 1) * q) for q in range(1, min_length + 1))
    order, common = _suffix_order(numbers, least)
    found = np.array(list(_seeds(order, common, least, min_repeats)), np.int64).reshape(-1, 3)
    start, period, words = found.T
    whole = (numbers[start - 1] != numbers[start - 1 + period]) & (period + words >= min_length)
    start, period, length = start[whole], period[whole], (period + words)[whole]
    text = starts.searchsorted(start, "right") - 1
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for i in np.lexsort((period, start)).tolist():
        runs[text[i]].append((int(start[i] - starts[text[i]]), int(length[i]), int(period[i])))
    return runs


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with each run cut down to its first period, words joined by one space."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def _search(min_length: int, min_repeats: int) -> Callable:
    def rows(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = find_runs(texts, min_length, min_repeats)
        flat = [r for found in runs for r in found]
        fields = [pa.array([r[i] for r in flat], pa.int64()) for i in range(3)]
        ends = np.cumsum([0, *map(len, runs)])
        return pa.RecordBatch.from_arrays(
            [ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
             pa.array([collapsed(t, r) for t, r in zip(texts, runs)], pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "text"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column("doc_id"), batch.column("text").cast(pa.binary())
            texts, words, begin = [], 0, 0
            for at, text in enumerate(column, 1):
                texts.append((text.as_py() or b"").split())  # at ASCII white space only
                words += len(texts[-1])
                if words >= WORDS_AT_ONCE or at == len(column):
                    yield rows(ids[begin:at], texts)
                    texts, words, begin = [], 0, at
    return run


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Where each document repeats itself, and its text without the repeats.

    A run is a longest stretch of at least ``min_length`` consecutive words in
    which words one period apart are equal, at least ``min_repeats`` (2 or more)
    periods long. Returns doc_id, runs (start from 0, length and period in
    words, by start, then period) and text, in which only the first period of
    each run is left and words are joined by one space. Words are parted by
    ASCII white space and compared exactly.

    Each row is searched by itself and whole: a very long text takes some
    hundred bytes of memory a word. Null and empty texts give no runs and an
    empty text; rows that repeat give a row each; other columns are ignored; an
    empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_search(min_length, min_repeats), f"doc_id {kind}, {RUNS}")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the shortened text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"),
                                                                 (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
