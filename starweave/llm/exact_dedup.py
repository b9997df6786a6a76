"""Exact duplicate texts by a cuckoo-filter index over live digests.

The index is dealt into shards by digest. A shard holds the digests it has
seen, each with the smallest document id and the number of copies, and a
cuckoo filter over them. A new digest that misses the filter is certainly new;
a hit is verified against the stored digests. Digests can be withdrawn again,
and a filter that overflows is rebuilt twice as large from the stored digests.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.tables import kept, shards_for, table, text_digest

SLOTS = 4
MAX_MOVES = 200
_CHANGES = "shard int, digest binary, keep_id long, copies long"
INDEX_SCHEMA = "shard int, digest binary, keep_id long, copies long, filter binary"


class CuckooFilter:
    """Set of digests as 16-bit fingerprints in buckets of four; no false negatives."""

    def __init__(self, buckets: int = 256, cells: bytes | None = None):
        self.cells = array("H", cells or bytes(2 * SLOTS * buckets))
        self.mask = len(self.cells) // SLOTS - 1

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[10:18], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        """Put ``new`` where ``old`` is in the bucket, if it is there."""
        for i in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if self.cells[i] == old:
                self.cells[i] = new
                return True
        return False

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        return (mark in self.cells[first * SLOTS:first * SLOTS + SLOTS]
                or mark in self.cells[second * SLOTS:second * SLOTS + SLOTS])

    def add(self, digest: bytes) -> bool:
        """False if there was no room; the filter then misses a fingerprint and must be rebuilt."""
        mark, bucket, second = self._places(digest)
        if self._swap(bucket, 0, mark):
            return True
        bucket = second
        for move in range(MAX_MOVES):
            if self._swap(bucket, 0, mark):
                return True
            i = bucket * SLOTS + move % SLOTS
            self.cells[i], mark = mark, self.cells[i]
            bucket = self._other(bucket, mark)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove one digest that was added before."""
        mark, first, second = self._places(digest)
        if not self._swap(first, mark, 0):
            self._swap(second, mark, 0)


class DigestShard:
    """Live digests of one shard behind their filter."""

    def __init__(self, cells: bytes | None = None):
        self.filter = CuckooFilter(cells=cells)
        self.stored: dict[bytes, list[int]] = {}

    def add(self, digest: bytes, doc_id: int, copies: int) -> None:
        if digest in self.filter:
            entry = self.stored.get(digest)
            if entry:
                entry[0] = min(entry[0], doc_id)
                entry[1] += copies
                return
        self.stored[digest] = [doc_id, copies]
        if not self.filter.add(digest):
            self._grow()

    def withdraw(self, digest: bytes) -> None:
        if digest in self.filter and self.stored.pop(digest, None):
            self.filter.remove(digest)

    def _grow(self) -> None:
        buckets = self.filter.mask + 1
        while True:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            if all(map(self.filter.add, self.stored)):
                return


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per digest within a batch, so that a text with many copies stays small."""
    for batch in batches:
        yield (batch.groupby(["shard", "digest"], as_index=False)
               .agg(keep_id=("doc_id", "min"), copies=("doc_id", "size")))


def _update(key: tuple[int], index: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    filters = index["filter"].dropna()
    shard = DigestShard(filters.iloc[0] if len(filters) else None)
    live = index[index["digest"].notna()]
    shard.stored = {d: [int(i), int(n)] for d, i, n in
                    zip(live["digest"], live["keep_id"], live["copies"])}
    withdrawn = changes["copies"] == 0
    for digest in changes["digest"][withdrawn]:
        shard.withdraw(digest)
    new = changes[~withdrawn]
    for digest, doc_id, copies in zip(new["digest"], new["keep_id"], new["copies"]):
        shard.add(digest, int(doc_id), int(copies))
    rows = pd.DataFrame({"shard": key[0], "digest": list(shard.stored),
                         "keep_id": [e[0] for e in shard.stored.values()],
                         "copies": [e[1] for e in shard.stored.values()], "filter": None})
    rows.loc[len(rows)] = [key[0], None, None, None, shard.filter.cells.tobytes()]
    return rows.astype({"keep_id": "Int64", "copies": "Int64"})


def update_index(index: DataFrame | None, added: DataFrame, shards: int,
                 withdrawn: DataFrame | None = None) -> DataFrame:
    """The index after texts were withdrawn and then added.

    ``added`` has doc_id and digest (binary), ``withdrawn`` has digest: all
    copies of those texts leave the index. ``index`` is what an earlier call
    returned (with the same ``shards``), or None to begin. Returns one row per
    live digest (shard, digest, keep_id = smallest document id, copies) and
    one row per shard with its filter. Withdrawing an unknown digest does nothing.
    """
    spark = added.sparkSession
    changes = added.select("doc_id", "digest", _shard(shards)).mapInPandas(_combine, _CHANGES)
    if withdrawn is not None:
        none = F.lit(0).cast("long")
        changes = changes.unionByName(withdrawn.select(
            _shard(shards), "digest", none.alias("keep_id"), none.alias("copies")))
    if index is None:
        index = spark.createDataFrame([], INDEX_SCHEMA)
    return index.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(_update, INDEX_SCHEMA)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which documents have the same text, and which of each group stays.

    Texts are equal when identical after replacing each run of white space by
    one space; a null text counts as empty. Returns one row per input row:
    doc_id, keep_id (the group's smallest doc_id), group_size, kept and
    text_sha256 (of the normalised text). Rows that repeat a doc_id are copies
    of each other like any others. An empty table gives an empty result; other
    columns of ``docs`` are not read.
    """
    digests = kept(docs.select("doc_id", F.unhex(text_digest(F.col("text"))).alias("digest")))
    index = (update_index(None, digests, shards_for(docs.sparkSession))
             .where(F.col("digest").isNotNull()).select("digest", "keep_id", "copies"))
    return digests.join(index, "digest", "left").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(table(spark, folder, "documents"))
