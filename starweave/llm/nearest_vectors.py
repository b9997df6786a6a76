"""Exact top-k search by tiled matrix products.

Vectors are packed into shards and query blocks of bounded size. Each group
multiplies some query blocks with some shards, keeps the k best of every query,
and the lists of a query are merged in a tree of bounded fan-in.
Components are whole numbers, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.tables import table

SHARD_ROWS = 4096
BLOCK_ROWS = 1024
FAN_IN = 16
LANES_PER_CORE = 3
LANE_SHARDS = 16
ROW_BLOCKS = 64
COLUMN_BITS = 12  # a column's place within a shard
_BLOB = "part long, ids binary, vectors binary, width int"


def _pack(rows_each: int):
    """Rows of (id, whole-number vector) to one row per ``rows_each`` vectors.

    Shorter vectors are filled with zeros: a missing component adds nothing.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        count = 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            while count >= rows_each:
                rows = pd.concat(held)
                yield _blob(rows[:rows_each])
                held, count = [rows[rows_each:]], count - rows_each
        if count:
            yield _blob(pd.concat(held))
    return run


def _blob(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id")
    width = max(map(len, rows["vector"]))
    matrix = np.zeros((len(rows), width))
    for i, vector in enumerate(rows["vector"]):
        matrix[i, :len(vector)] = vector
    ids = rows["id"].to_numpy(np.int64)
    return pd.DataFrame({"part": [int(ids[0])], "ids": [ids.tobytes()],
                         "vectors": [matrix.tobytes()], "width": [width]})


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row, highest score first, ties to the earlier column."""
    n = scores.shape[1]
    if scores.size and max(scores.max(), -scores.min()) >= 1 << (62 - COLUMN_BITS):
        top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(scores, top, axis=1), ids[top]
    keys = (scores << COLUMN_BITS) | (n - 1 - np.arange(n))
    k = min(k, n)
    top = np.argpartition(keys, n - k, axis=1)[:, n - k:]
    order = np.argsort(-np.take_along_axis(keys, top, axis=1), axis=1)
    top = np.take_along_axis(top, order, axis=1)
    return np.take_along_axis(scores, top, axis=1), ids[top]


def _merge(k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        rows["rank"] = rows.groupby("query_id").cumcount() + 1
        return rows[rows["rank"] <= k]
    return run


def _tile(block, shard, k: int) -> pd.DataFrame:
    """The k best of each query among one shard, and one more, as a query may find itself."""
    query_ids, ids = np.frombuffer(block.ids, np.int64), np.frombuffer(shard.ids, np.int64)
    queries = np.frombuffer(block.vectors).reshape(len(query_ids), block.width)
    vectors = np.frombuffer(shard.vectors).reshape(len(ids), shard.width)
    width = min(block.width, shard.width)
    reach = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * width
    if reach >= 2 ** 63:
        raise ValueError("a score could pass the range of a long")
    if reach >= 2 ** 53:  # doubles would round
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    scores = (queries[:, :width] @ vectors[:, :width].T).astype(np.int64)
    best, found = _best(scores, ids, k + 1)
    return pd.DataFrame({"query_id": np.repeat(query_ids, best.shape[1]), "vec_id": found.ravel(),
                         "score": best.ravel()}).query("query_id != vec_id")


def _lane(k: int):
    """Compares every block of queries with every shard that met it."""
    merge = _merge(k)

    def run(key: tuple, shards: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        lists = [merge(pd.concat([_tile(block, shard, k) for shard in shards.itertuples()]))
                 for block in blocks.itertuples() if len(shards)]
        found = pd.concat(lists) if lists else pd.DataFrame(columns=["query_id", "vec_id", "score", "rank"])
        return found.assign(tile=key[0])
    return run


def _each(n: int) -> Column:
    """One copy of a row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` candidates of highest inner product.

    Both inputs have ``id`` (long, unique) and ``vector`` (array of doubles
    holding whole numbers); a row with the query's own id is no candidate.
    Returns query_id, rank (from 1), vec_id, score; equal scores go to the
    smaller id, and a query with fewer candidates gets them all. Rows whose
    vector is null take no part; empty inputs give an empty result. Raises if
    components are so large that a score could pass the range of a long.
    """
    keep = F.col("vector").isNotNull()
    n_shards = -(-candidates.count() // SHARD_ROWS)
    n_blocks = max(1, -(-queries.where(keep).count() // BLOCK_ROWS))
    shards = (candidates.select("id", "vector").where(keep)
              .mapInPandas(_pack(SHARD_ROWS), _BLOB))
    blocks = (queries.select("id", "vector").where(keep)
              .repartition(n_blocks, F.xxhash64("id"))
              .mapInPandas(_pack(BLOCK_ROWS), _BLOB))
    # Every shard meets every block: shards are dealt to lanes and blocks to
    # rows, and each crossing gets a copy of both. A few lanes for each core keep
    # the copies of the queries, the small side, in proportion to them; more
    # lanes and rows come only where a crossing would outgrow a task's memory.
    lanes = max(LANES_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism, -(-n_shards // LANE_SHARDS))
    rows = -(-n_blocks // ROW_BLOCKS)
    crossings = (shards.withColumn("lane", F.pmod(F.xxhash64("part"), F.lit(lanes))).withColumn("row", _each(rows))
                 .groupBy("lane", "row")
                 .cogroup(blocks.withColumn("row", F.pmod(F.xxhash64("part"), F.lit(rows)))
                          .withColumn("lane", _each(lanes)).groupBy("lane", "row")))
    schema = "query_id long, vec_id long, score long, tile long, rank int"
    lists = crossings.applyInPandas(_lane(k), schema)
    groups = lanes
    while True:
        groups = -(-groups // FAN_IN) if groups > FAN_IN else 1
        key = F.pmod(F.xxhash64("tile"), F.lit(groups)).alias("node")
        lists = (lists.groupBy((F.xxhash64("query_id") % 64).alias("some"), key)
                 .applyInPandas(_merge(k), schema))
        if groups == 1:
            break
    return lists.select("query_id", "rank", "vec_id", "score")


def whole_parts(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if any component is null or not finite."""
    as_double = vector.cast("array<double>")
    usable = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(as_double, lambda x: F.floor(x * scale).cast("double")))


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one by id, over all embeddings."""
    vectors = table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), whole_parts(F.col("embedding")).alias("vector"))
    return top_k(vectors.where(F.col("id") % 50 == 0), vectors, k=5)
