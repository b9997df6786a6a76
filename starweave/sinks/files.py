"""Parquet writers.

Writes state their overwrite mode on the writer itself (``static`` replaces the
whole output, ``dynamic`` only the partitions present in the new rows), so a
session-wide setting can never turn a full refresh into a partial one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; ``overwrite`` replaces earlier output, ``error`` refuses it."""
    df.write.mode(mode).option("partitionOverwriteMode", "static").parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write text columns as CSV with a header, replacing earlier output, so that
    ``read_csv`` gives the same values back: NULL, empty text, quotes, outer
    spaces and line breaks included."""
    (df.write.mode("overwrite").options(header=True, sep=sep, escape='"', ignoreLeadingWhiteSpace=False,
                                        ignoreTrailingWhiteSpace=False).csv(path))


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
                      replace: str = "static", spread: int | None = None) -> None:
    """Write ``df`` as Parquet in ``key=value`` folders of ``by``.

    By default rows are rebalanced on the partition columns: rows of one
    partition value meet in few tasks (few files per folder), while the
    adaptive planner splits a value holding a large share of the rows across
    several tasks. That suits few, large folders (a month of plays).

    For many small folders (one per artist and year) the cost is per folder,
    not per byte, so ``spread`` hash-distributes the folders over that many
    tasks instead; each folder is still written by exactly one task.
    ``replace="dynamic"`` replaces only the partitions present in ``df``.
    """
    if spread:
        df = df.repartition(spread, *by)
    else:
        df = df.hint("rebalance", *by)
    (df.write.mode(mode)
     .option("partitionOverwriteMode", replace)
     .partitionBy(*by).parquet(path))
