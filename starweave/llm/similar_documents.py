"""Documents that share most of their word sequences: a Jaccard join with Bayesian pruning.

Texts with the same set of shingles form one class from the start. The classes'
MinHash values are cut into bands, and texts that agree in a band are
candidates. A candidate pair is compared a few values at a time and dropped as
soon as it is improbable that it reaches the threshold; what is left is
verified on the whole shingle sets.

Large groups are not compared pair by pair: texts of a large bucket meet a
leading text first, and each other only if they then still lie in different
classes. Those comparisons run block against block inside a task, so that even
a group with many texts just below the threshold never becomes a table of pairs.
How many texts each one is similar to is counted in the same way, class by class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.candidates import links_in_buckets
from starweave.llm.components import components
from starweave.llm.shingles import shingle_sets
from starweave.llm.tables import kept, table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_VALUES = 40, 6  # a pair at 0.8 is missed once in 200,000 times
LOOK = 24                   # values compared at a time
TOLERANCE = 1e-4            # drop a pair when it reaches the threshold less probably
SALTS = 16
COLUMNS = 4096              # shingles counted at a time
BLOCK, LONG = 400, 2000     # texts in a block; a text counts once more for each so many shingles

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 32, BANDS * BAND_VALUES, dtype=np.uint32)[:, None] | np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, BANDS * BAND_VALUES, dtype=np.uint32)[:, None]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 2048):
        values = (low[i:i + 2048] * _FACTORS) ^ (high[i:i + 2048] + _OFFSETS)
        np.minimum(out, (values * np.uint32(0x9E3779B1)).min(axis=1), out=out)
    return out


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, shingles in zip(batch["doc_id"], shingle_sets(batch["text"].tolist(), SHINGLE_WORDS)):
            if len(shingles):
                values = min_hashes(shingles)
                bands = [hashlib.blake2b(b.tobytes(), digest_size=8).digest()
                         for b in values.reshape(BANDS, BAND_VALUES)]
                rows.append((doc_id, hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                             np.frombuffer(b"".join(bands), np.int64), (values >> 24).astype(np.uint8).tobytes(),
                             len(shingles)))
        yield pd.DataFrame(rows, columns=["doc_id", "shingle_set", "bands", "values", "size"])


@cache
def _least_matches(compared: int, threshold: float) -> int:
    """Fewest equal values after which the threshold is still probable enough.

    The similarity is taken as evenly distributed before the comparison. Only
    eight bits of a value are compared, so different ones agree once in 256.
    """
    similarity = np.linspace(0, 1, 2001)
    p = similarity + (1 - similarity) / 256
    for matches in range(compared + 1):
        with np.errstate(divide="ignore"):
            log = matches * np.log(p) + (compared - matches) * np.log1p(-np.minimum(p, 1 - 1e-12))
        weight = np.exp(log - log.max())
        if weight[similarity >= threshold - 1e-9].sum() >= TOLERANCE * weight.sum():
            return matches
    return compared


def _probable(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Rows in which the values of ``a`` and ``b`` leave the threshold probable."""
    left, matches = np.arange(len(b)), np.zeros(len(b), np.int64)
    for start in range(0, b.shape[1], LOOK):
        part = slice(start, start + LOOK)
        matches[left] += (a[left, part] == b[left, part]).sum(axis=1)
        left = left[matches[left] >= _least_matches(start + LOOK, threshold)]
    return left


def _prune(threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            a, b = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(len(batch), -1)
                    for c in ("a_values", "b_values"))
            yield batch.iloc[_probable(a, b, threshold)][["a", "b"]]
    return run


def _verify(threshold: float):
    """Rows in order of (a, salt), the text of ``a`` first: pairs similar enough."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leader, of_leader = None, None
        for batch in batches:
            rows = []
            sets = shingle_sets(batch["text"].tolist(), SHINGLE_WORDS)
            for a, b, shingles in zip(batch["a"], batch["b"], sets):
                if a == b:
                    leader, of_leader = a, shingles
                    continue
                assert a == leader
                both = len(np.intersect1d(of_leader, shingles, assume_unique=True))
                similarity = both / (len(of_leader) + len(shingles) - both)
                if similarity >= threshold:
                    rows.append((a, b, similarity))
            yield pd.DataFrame(rows, columns=["a", "b", "similarity"]).astype(
                {"a": "int64", "b": "int64", "similarity": "float64"})
    return run


def _links(pairs: DataFrame, texts: DataFrame, values: DataFrame, threshold: float) -> DataFrame:
    """Those of the candidate pairs (a, b) that reach the threshold."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("doc_id").alias(side), F.col("values").alias(f"{side}_values")), side)
    # A text that leads many pairs is dealt out to several tasks, each with its own copy.
    salt = F.pmod(F.xxhash64("b"), F.lit(SALTS)).alias("salt")
    probable = kept(pairs.mapInPandas(_prune(threshold), "a long, b long").select("a", "b", salt))
    wanted = probable.union(probable.select("a", F.col("a").alias("b"), "salt").distinct())
    rows = (wanted.join(texts.withColumnRenamed("doc_id", "b"), "b").repartition("a", "salt")
            .sortWithinPartitions("a", "salt", F.col("a") != F.col("b")))
    return kept(rows.select("a", "b", "text").mapInPandas(_verify(threshold), "a long, b long, similarity double"))


def _similarities(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of a sorted set to each of ``others``; no set is empty."""
    sizes = np.array([len(o) for o in others])
    joined = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, joined), len(one) - 1)] == joined
    both = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
    return both / (len(one) + sizes - both)


def _compare(threshold: float):
    """A block of texts outside their bucket's main class against a block of the bucket's texts."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(rows["text"].tolist(), SHINGLE_WORDS))
        full = np.array([len(s) > 0 for s in sets])
        ids, roots, apart, seeks = (rows[c].to_numpy() for c in ("id", "root", "apart", "seeks"))
        values = np.frombuffer(b"".join(rows["values"]), np.uint8).reshape(len(rows), -1)
        earlier = np.array(rows["earlier"].tolist(), np.int64).reshape(len(rows), -1)
        others = np.flatnonzero(~seeks & full)
        links = []
        for x in np.flatnonzero(seeks & full):
            # Two texts outside the main class meet twice, and texts that share
            # an earlier band meet in its bucket.
            left = others[(roots[others] != roots[x]) & (~apart[others] | (ids[others] > ids[x]))]
            left = left[~(earlier[left] == earlier[x]).any(axis=1)]
            left = left[_probable(np.broadcast_to(values[x], (len(left), values.shape[1])), values[left], threshold)]
            if len(left):
                similarity = _similarities(sets[x], [sets[y] for y in left])
                links += [(min(ids[x], ids[y]), max(ids[x], ids[y]), s)
                          for y, s in zip(left, similarity) if s >= threshold]
        return pd.DataFrame(links, columns=["a", "b", "similarity"]).astype(
            {"a": "int64", "b": "int64", "similarity": "float64"})
    return run


def _links_apart(mixed: DataFrame, texts: DataFrame, leading: DataFrame, threshold: float) -> DataFrame:
    """Links between the classes that share a large bucket (key, band, id, root, main)."""
    apart = F.col("root") != F.col("main")
    weight = 1 + F.col("size") / LONG
    members = mixed.select("*", apart.alias("apart")).join(leading.withColumnRenamed("doc_id", "id"), "id")
    blocks = members.groupBy("key").agg(
        F.ceil(F.sum(weight) / BLOCK).alias("blocks"),
        F.ceil(F.sum(F.when(F.col("apart"), weight)) / BLOCK).alias("apart_blocks"))
    place = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    cells = lambda count, seeks, i, j: F.transform(F.sequence(F.lit(0).cast("long"), F.col(count) - 1), lambda n: F.struct(
        (i if i is not None else n).alias("i"), (j if j is not None else n).alias("j"), F.lit(seeks).alias("seeks")))
    meets = F.concat(cells("apart_blocks", False, None, place("blocks")),
                     F.when(F.col("apart"), cells("blocks", True, place("apart_blocks"), None)).otherwise(F.array()))
    dealt = (members.join(blocks, "key").join(texts.withColumnRenamed("doc_id", "id"), "id")
             .select("key", "id", "root", "apart", "values", F.slice("bands", F.lit(1), F.col("band")).alias("earlier"),
                     "text", F.explode(meets).alias("cell"))
             .select("*", "cell.*").drop("cell"))
    return kept(dealt.groupBy("key", "i", "j").applyInPandas(_compare(threshold), "a long, b long, similarity double"))


def _common(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many shingles each of the ``first`` sets shares with each of the ``second``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has[first] @ has[second].T
    return common.astype(np.int64)


def _count_links(threshold: float):
    """Links between two blocks of a class, or within one, as a number for each text."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(rows["text"].tolist(), SHINGLE_WORDS))
        full = np.array([len(s) > 0 for s in sets])
        rows, sets = rows[full], [s for s in sets if len(s)]
        ids, block = rows["id"].to_numpy(), rows["block"].to_numpy()
        first, second = (np.flatnonzero(block == rows[c].to_numpy()) for c in ("i", "j"))
        if not len(first) or not len(second):
            return pd.DataFrame({"id": ids[:0], "links": ids[:0]})
        sizes, common = np.array([len(s) for s in sets]), _common(sets, first, second)
        x, y = np.nonzero(common / (sizes[first][:, None] + sizes[second] - common) >= threshold)
        pairs = pd.DataFrame({"a": ids[first[x]], "b": ids[second[y]]}).query("a != b").drop_duplicates()
        # Within one block each pair is there in both orders.
        ends = pairs["a"] if rows["i"].iat[0] == rows["j"].iat[0] else pd.concat([pairs["a"], pairs["b"]])
        found, links = np.unique(ends.to_numpy(), return_counts=True)
        return pd.DataFrame({"id": found, "links": links})
    return run


def _degrees(links: DataFrame, roots: DataFrame, crowded: DataFrame, texts: DataFrame, leading: DataFrame,
             threshold: float) -> DataFrame:
    """To how many texts each linked text is similar (id, links).

    ``links`` has all links of a class, unless texts of it are ``crowded`` in
    large buckets; all pairs of such a class are compared, block against block.
    """
    known = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("known"))
    partly = roots.join(crowded, "id", "left_semi").select("root").distinct()
    members = roots.join(partly, "root").join(leading.select(F.col("doc_id").alias("id"), "size"), "id")
    blocks = (members.groupBy("root").agg(F.ceil(F.sum(1 + F.col("size") / LONG) / BLOCK).alias("blocks"),
                                          F.count("*").alias("texts")).where("texts > 2"))
    dealt = (members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
             .join(texts.withColumnRenamed("doc_id", "id"), "id")
             .select("root", "id", "block", "text", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
             .select("root", "id", "block", "text", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    counted = (dealt.groupBy("root", "i", "j").applyInPandas(_count_links(threshold), "id long, links long")
               .groupBy("id").agg(F.sum("links").alias("links")))
    return known.join(counted, "id", "left").select("id", F.coalesce("links", "known").alias("links"))


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``threshold``.

    Returns one row per document: doc_id, class_id (the smallest doc_id that
    chains of such similar documents lead to), same_text_id (smallest doc_id
    with the same set of shingles) and links (how many other sets of shingles
    are similar enough to its own, each counted once for all its documents). A text of
    fewer than five words has one shingle of all its words. Null and empty
    texts are alone in their class. Rows that repeat a doc_id with different
    texts are one document, similar to what any of them is similar to. An
    empty table gives an empty result; other columns are not read.
    """
    texts = docs.select("doc_id", "text")
    signed = kept(texts.mapInPandas(_sign, "doc_id long, shingle_set binary, bands array<long>, values binary, size int"))
    # Kept, so that the join below can split the rows of a set that many texts have.
    first = kept(signed.groupBy("shingle_set").agg(F.min("doc_id").alias("first")))
    same = kept(signed.select("doc_id", "shingle_set").join(first, "shingle_set").select("doc_id", "first"))
    ones = same.where("doc_id = first").select("doc_id").distinct()
    leading = kept(signed.join(ones, "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    buckets = leading.select(F.col("doc_id").alias("id"), F.posexplode("bands").alias("band", "key")).select(
        "id", "band", F.xxhash64("band", "key").alias("key"))
    values = leading.select("doc_id", "values")
    links, crowded = links_in_buckets(buckets, lambda ids: (
        lambda pairs: _links(pairs, texts, values, threshold),
        lambda mixed: _links_apart(mixed, texts, leading.drop("shingle_set"), threshold)))
    roots = components(links)
    degrees = _degrees(links, roots, crowded, texts, leading, threshold).withColumnRenamed("id", "first")
    found = (same.join(roots.withColumnRenamed("id", "first"), "first", "left").join(degrees, "first", "left")
             .groupBy("doc_id").agg(F.min("first").alias("first"), F.min("root").alias("root"),
                                    F.sum("links").alias("links")))
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("root", "first", "doc_id").alias("class_id"),
                    F.coalesce("first", "doc_id").alias("same_text_id"), F.coalesce("links", F.lit(0)).alias("links")))


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of similar documents among all documents."""
    return similar_documents(table(spark, folder, "documents"))
