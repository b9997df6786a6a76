"""Profiling operators: counts, NULL profiles, distinct values and previews.

Each profile is a single aggregation, so one pass over the data answers all
of its columns at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def null_profile(df: DataFrame) -> DataFrame:
    """One wide row: for every column, the number of rows where it is NULL.

    NaN is a value, not NULL, and is not counted.
    """
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, NULL (and NaN) included."""
    return df.select(column).distinct()


def count_where(df: DataFrame, predicate: Column, name: str = "observed") -> DataFrame:
    """One row: the number of rows satisfying ``predicate`` (0 on empty input)."""
    return df.agg(F.count_if(predicate).alias(name))


def take_first(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, so a preview is repeatable.

    Planned as a top-k: each partition keeps its own first ``n`` rows before
    they are merged, so no full sort happens.
    """
    return df.orderBy(*order_by).limit(n)
