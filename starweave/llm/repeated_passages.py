"""Removing passages that also stand in an earlier document.

A window is a run of words. It is repeated if a document with a smaller id has
the same words in a row somewhere. Each window belongs to the shard of its
anchor, the smallest hash among the short word sequences within it, so equal
windows meet in one shard. Anchors that occur in one document only cannot
belong to a repeated window; passages around all others are sent to their
shards, where an FM-index over the passages is searched for every window.

Documents travel in parcels of about a megabyte of text. Parcels and shards
exchange packed arrays, so the number of rows stays small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.fm_index import FmIndex
from starweave.llm.shingles import chunks, sequence_hashes, word_hashes
from starweave.llm.tables import kept, shards_for, table

WINDOW = 13       # words; up to 16
ANCHOR_WORDS = 6  # a window of 13 words holds 8 sequences of 6
_PARCEL = "parcel long, doc_ids binary, lengths binary, texts binary"
_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _parcels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    number = TaskContext.get().partitionId() << 32
    squeeze = zstandard.ZstdCompressor(3).compress
    for batch in batches:
        texts = [(t or "").encode() for t in batch["text"]]
        ids = batch["doc_id"].to_numpy(np.int64)
        for first, last in chunks(batch["text"].tolist()):
            part = texts[first:last]
            yield pd.DataFrame({"parcel": [number], "doc_ids": [ids[first:last].tobytes()],
                                "lengths": [np.array([len(t) for t in part], np.int64).tobytes()],
                                "texts": [squeeze(b"".join(part))]})
            number += 1


@dataclass
class Parcel:
    """Texts of one parcel with the anchor of every window."""

    doc_ids: np.ndarray
    texts: list[str]
    words: np.ndarray    # hashes of all words
    begins: np.ndarray   # of each text among the words
    windows: np.ndarray  # first word of each window
    docs: np.ndarray     # of each window, as a place in doc_ids
    anchors: np.ndarray
    runs: np.ndarray     # windows at which the anchor or the document changes

    @classmethod
    def open(cls, row, window: int) -> Parcel:
        data = zstandard.ZstdDecompressor().decompress(row.texts) if row.texts else b""
        ends = np.cumsum(np.frombuffer(row.lengths, np.int64))
        texts = [data[a:b].decode() for a, b in zip([0, *ends[:-1]], ends)]
        words, begins = word_hashes(texts)
        windows = np.concatenate([np.arange(a, max(a, b - window + 1)) for a, b in zip(begins, begins[1:])])
        docs = np.repeat(np.arange(len(texts)), np.maximum(0, np.diff(begins) - window + 1))
        grams = sequence_hashes(words, ANCHOR_WORDS)
        anchors = np.zeros(0, np.uint64)
        if len(windows):
            anchors = np.lib.stride_tricks.sliding_window_view(grams, window - ANCHOR_WORDS + 1)
            anchors = anchors.min(axis=1)[windows]
        changes = np.ones(len(windows), bool)
        changes[1:] = (anchors[1:] != anchors[:-1]) | (docs[1:] != docs[:-1])
        return cls(np.frombuffer(row.doc_ids, np.int64), texts, words, begins, windows, docs,
                   anchors, np.flatnonzero(changes))

    def passages(self, repeated: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
        """Runs of windows with a repeated anchor: first window, number of windows, and
        which different passage each is (in order of anchor and words)."""
        lengths = np.diff(np.append(self.runs, len(self.windows)))
        wanted = np.isin(self.anchors[self.runs], repeated)
        runs, lengths = self.runs[wanted], lengths[wanted]
        # Passages are equal if their windows are: compare sums over mixed window hashes.
        hashes = sequence_hashes(self.words, window)[self.windows]
        place = np.arange(1, len(hashes) + 1, dtype=np.uint64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes)])
        weighed = np.concatenate([[np.uint64(0)], np.cumsum(hashes * place)])
        ends = runs + lengths
        total = sums[ends] - sums[runs]
        shape = weighed[ends] - weighed[runs] - total * runs.astype(np.uint64)
        key = np.rec.fromarrays([self.anchors[runs], total, shape, lengths])
        _, first, which = np.unique(key, return_index=True, return_inverse=True)
        return runs, lengths, first, which


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places that belong to it, in order."""
    order = np.argsort(shard, kind="stable")
    shards, begins = np.unique(shard[order], return_index=True)
    yield from zip(shards.tolist(), np.split(order, begins[1:]))


def _anchors(window: int, shards: int):
    """Each parcel's different anchors by shard, marked if two of its documents have them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                p = Parcel.open(row, window)
                values, docs = p.anchors[p.runs], p.docs[p.runs]
                order = np.lexsort((docs, values))
                values, docs = values[order], docs[order]
                begins = np.flatnonzero(np.diff(values, prepend=~values[:1]) != 0)
                ends = np.append(begins[1:], len(values)) - 1
                shared = docs[begins] != docs[ends] if len(values) else begins.astype(bool)
                values = values[begins]
                shard = (values % np.uint64(shards)).astype(np.int64)
                rows = [(s, row.parcel, values[places].tobytes(), shared[places].tobytes())
                        for s, places in _by_shard(shard)]
                yield pd.DataFrame(rows, columns=["shard", "parcel", "anchors", "shared"])
    return run


def _repeated_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """For each parcel, those of its anchors that occur in several documents."""
    anchors = np.frombuffer(b"".join(rows["anchors"]), np.uint64)
    shared = np.frombuffer(b"".join(rows["shared"]), bool)
    values, which, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    several = counts > 1
    several[which[shared]] = True
    ends = np.cumsum([len(a) // 8 for a in rows["anchors"]])
    parts = np.split(np.arange(len(anchors)), ends[:-1])
    return pd.DataFrame({"parcel": rows["parcel"].to_numpy(),
                         "repeated": [anchors[p][several[which[p]]].tobytes() for p in parts]})


def _passages(window: int, shards: int):
    """Each parcel's different passages around repeated anchors, by shard."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                p = Parcel.open(row, window)
                runs, lengths, first, which = p.passages(np.frombuffer(b"".join(row.repeated), np.uint64), window)
                if not len(runs):
                    continue
                owner = np.full(len(first), np.iinfo(np.int64).max)
                np.minimum.at(owner, which, p.doc_ids[p.docs[runs]])
                shard = (p.anchors[runs[first]] % np.uint64(shards)).astype(np.int64)
                rows = []
                for s, places in _by_shard(shard):
                    chosen = first[places]
                    sizes = lengths[chosen] + window - 1
                    at = np.repeat(p.windows[runs[chosen]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    words = (p.words[at] >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5]
                    rows.append((s, row.parcel, sizes.tobytes(), owner[places].tobytes(), words.tobytes()))
                yield pd.DataFrame(rows, columns=["shard", "parcel", "sizes", "owners", "words"])
    return run


def _search(window: int):
    """Smallest document id that has each window of each passage of a shard."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = np.frombuffer(b"".join(rows["sizes"]), np.int64)
        owners = np.frombuffer(b"".join(rows["owners"]), np.int64)
        packed = np.frombuffer(b"".join(rows["words"]), np.uint8).reshape(-1, 5)
        words = np.zeros((len(packed), 8), np.uint8)
        words[:, :5] = packed
        words = words.view(np.uint64).ravel()
        # Equal passages of several parcels are indexed once, under the smallest id.
        ends = np.cumsum(sizes)
        texts = [words[e - s:e].tobytes() for s, e in zip(sizes, ends)]
        places: dict[bytes, int] = {}
        which = np.array([places.setdefault(t, len(places)) for t in texts])
        least = np.full(len(places), np.iinfo(np.int64).max)
        np.minimum.at(least, which, owners)
        _, symbols = np.unique(np.frombuffer(b"".join(places), np.uint64), return_inverse=True)
        lengths = np.array([len(t) // 8 for t in places])
        begins = np.cumsum(lengths + 1) - lengths - 1
        text = np.zeros(int((lengths + 1).sum()), np.int64)  # a 0 ends each passage
        inside = np.ones(len(text), bool)
        inside[begins + lengths] = False
        text[inside] = symbols + 1
        counts = lengths - window + 1
        starts = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        index = FmIndex(text)
        low, high = index.repeats(starts, window)
        found = np.repeat(least, counts)
        several = high > low
        by_suffix = np.append(np.repeat(least, lengths + 1)[index.suffixes], 0)
        lows, at = np.unique(low[several], return_index=True)
        if len(lows):
            bounds = np.column_stack([lows, high[several][at]]).ravel()
            least_of = np.minimum.reduceat(by_suffix, bounds)[::2]
            found[several] = least_of[np.searchsorted(lows, low[several])]
        window_ends = np.cumsum(counts)
        squeeze = zstandard.ZstdCompressor(3).compress
        first = np.cumsum([0, *[len(s) // 8 for s in rows["sizes"]]])
        answers = [squeeze(b"".join(found[window_ends[w] - counts[w]:window_ends[w]].tobytes()
                                    for w in which[a:b])) for a, b in zip(first, first[1:])]
        return pd.DataFrame({"parcel": rows["parcel"].to_numpy(), "shard": key[0], "first_ids": answers})
    return run


def _remove(window: int, shards: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _cleaned(row, window, shards)
    return run


def _cleaned(row, window: int, shards: int) -> pd.DataFrame:
    p = Parcel.open(row, window)
    covered = np.zeros(len(p.words) + 1, np.int64)
    if row.answers is not None and len(row.answers):
        runs, lengths, first, which = p.passages(np.frombuffer(b"".join(row.repeated), np.uint64), window)
        shard = (p.anchors[runs[first]] % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard, kind="stable")  # passages in the order of the answers
        answers = sorted((a["shard"], a["first_ids"]) for a in row.answers)
        first_ids = np.frombuffer(b"".join(zstandard.ZstdDecompressor().decompress(a) for _, a in answers), np.int64)
        counts = lengths[first]
        begins = np.empty(len(first), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        at = np.repeat(runs - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        answer = np.repeat(begins[which] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        repeated = p.windows[at[first_ids[answer] < p.doc_ids[p.docs[at]]]]
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + window, -1)
    keep = np.cumsum(covered[:-1]) == 0
    out = []
    for doc_id, text, a, b in zip(p.doc_ids, p.texts, p.begins, p.begins[1:]):
        words, stay = text.encode().split(), keep[a:b]
        kept_text = b" ".join(words if stay.all() else compress(words, stay.tolist()))
        out.append((doc_id, b - a, b - a - int(stay.sum()), hashlib.sha256(kept_text).hexdigest(), kept_text.decode()))
    return pd.DataFrame(out, columns=[c.split()[0] for c in _RESULT.split(", ")]).astype(
        {"kept_sha256": object, "kept_text": object})


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window that starts in a document with a smaller id.

    Windows are judged on the input, not on what is left. Returns one row per
    input row: doc_id, n_words, n_removed, kept_text (kept words joined by one
    space) and kept_sha256. Null, empty and short texts lose nothing. Rows that
    repeat a doc_id do not count as earlier than each other. An empty table
    gives an empty result; other columns are not read. Words are told apart by
    40 bits of a hash, windows by those of all their words.
    """
    shards = shards_for(docs.sparkSession, per_task=2)
    parcels = kept(docs.select("doc_id", "text").mapInPandas(_parcels, _PARCEL))
    repeated = kept(
        parcels.mapInPandas(_anchors(window, shards), "shard long, parcel long, anchors binary, shared binary")
        .groupBy("shard").applyInPandas(_repeated_anchors, "parcel long, repeated binary")
        .groupBy("parcel").agg(F.collect_list("repeated").alias("repeated")))
    asked = parcels.join(repeated, "parcel")
    answers = (asked.mapInPandas(_passages(window, shards),
                                 "shard long, parcel long, sizes binary, owners binary, words binary")
               .groupBy("shard").applyInPandas(_search(window), "parcel long, shard long, first_ids binary")
               .groupBy("parcel").agg(F.collect_list(F.struct("shard", "first_ids")).alias("answers")))
    return (parcels.join(repeated, "parcel", "left").join(answers, "parcel", "left")
            .mapInPandas(_remove(window, shards), _RESULT))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    return without_repeats(table(spark, folder, "documents")).drop("kept_text")
