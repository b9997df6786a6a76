"""Row-level cleaning operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.columns import is_missing


def conform(df: DataFrame, schema: T.StructType, by: str = "position",
            safe: bool = False) -> DataFrame:
    """Give rows the target's column names and types.

    ``by="position"`` renames column *i* to field *i* (how a warehouse
    ``INSERT ... SELECT`` lines up columns); ``by="name"`` picks the fields by
    name. Types are cast; ``safe=True`` turns bad values into NULL instead of
    failing the job.
    """
    if by == "position":
        if len(df.columns) != len(schema.fields):
            raise ValueError(
                f"{len(df.columns)} columns cannot fill {len(schema.fields)} target columns")
        cols = [F.col(f"`{c}`") for c in df.columns]
    elif by == "name":
        cols = [F.col(f"`{f.name}`") for f in schema.fields]
    else:
        raise ValueError(f"unknown conform mode {by!r}")
    out = []
    for c, f in zip(cols, schema.fields):
        out.append((c.try_cast(f.dataType) if safe else c.cast(f.dataType)).alias(f.name))
    return df.select(*out)


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is NULL, NaN or the text 'NaN'."""
    dtype = df.schema[column].dataType
    return df.where(~is_missing(column, dtype))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the smallest by ``order_by`` (NULL first), then
    by every remaining column, so the choice never depends on input order.

    Written as a ``min`` of a struct in a grouped aggregation rather than a
    window: the partial aggregate runs before the shuffle, so a key holding a
    large share of the rows never lands whole in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    ordered = list(order_by) + rest
    picked = (df.groupBy(*keys)
              .agg(F.min(F.struct(*[F.col(f"`{c}`") for c in ordered])).alias("_first")))
    return picked.select(*[F.col(f"_first.`{c}`").alias(c) if c not in keys else F.col(f"`{c}`")
                           for c in df.columns])


def add_row_id(df: DataFrame, name: str = "Id") -> DataFrame:
    """Add a unique, non-NULL 64-bit id (not consecutive; depends on partitioning)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def keep_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows whose column equals ``value`` exactly; NULLs are dropped."""
    return df.where(F.col(column) == F.lit(value))
