"""Reading the text tables and picking columns without name clashes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.session import job_dir, shared_dir

# What separates words everywhere in this package: space, tab, line feed,
# vertical tab, form feed and carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Removes a query's shuffle files when the query ends, not when the driver collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries run within leave no shuffle files: their rows are stored, so nothing reads these again."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def kept(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared checkpoint folder.

    The columns travel as one: a checkpoint remembers constraints between
    columns under names that a later union of its rows may not find.
    """
    shared_dir(rows.sparkSession)
    with _shuffles_removed(rows.sparkSession):
        stored = rows.select(F.struct(*rows.columns).alias("row")).checkpoint()
    return stored.select("row.*")


def written(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept as Parquet in the shared folder.

    For large tables of numbers and text: it takes a fraction of a checkpoint's disk.
    """
    path = job_dir(rows.sparkSession, "rows", uuid.uuid4().hex)
    with _shuffles_removed(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), WORD, "w")
    return F.length(F.regexp_replace(marked, SPACES, "")).cast("long")


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of ``text`` with each run of white space as one space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ").cast("binary"), 256)


def shards_for(spark: SparkSession, per_task: int = 4) -> int:
    """Groups to deal keyed work into: a few for each shuffle task, so that they even out."""
    return per_task * int(spark.conf.get("spark.sql.shuffle.partitions"))
