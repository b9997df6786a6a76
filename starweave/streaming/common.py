"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                files_per_batch: int = 1) -> DataFrame:
    """Stream the rows of files landing in ``folder``, oldest file first."""
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", files_per_batch).load(folder))


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has processed everything, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def null_safe_match(left: str, right: str, columns: Sequence[str]) -> Column:
    """Equality of two aliased rows over ``columns``, NULLs comparing equal."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`"))
    return cond
