"""Approximate aggregates for large inputs.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  sketch per group, merged after a partial aggregation, so the shuffle carries
  sketches instead of values.
* Quantiles use Spark's mergeable quantile summaries (``percentile_approx``).
* Where small counts must be exact, a theta sketch counts them: it is exact
  until it is full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def approx_distinct_by(df: DataFrame, keys: Sequence[str], value: Column, name: str,
                       rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per group."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias(name))


def distinct_by_theta(df: DataFrame, keys: Sequence[str], value: str, name: str,
                      log_size: int = 16) -> DataFrame:
    """Distinct non-NULL ``value`` per group from one theta sketch each.

    A sketch keeps up to 2^``log_size`` hashes: below that the count is exact,
    above it the error is about one in the root of that number.
    """
    sketch = F.theta_sketch_agg(value, log_size)
    return df.groupBy(*keys).agg(F.theta_sketch_estimate(sketch).alias(name))


def quantiles_by(df: DataFrame, key: str, value: str, probs: Sequence[float],
                 names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per ``key``.

    With ``accuracy`` a, a returned value's rank is within n/a of the exact rank.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    return out.select(key, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with count and share.

    Counts per key are exact: they come from one partially aggregated group-by
    whose shuffle carries one row per key and partition. The total (NULL keys
    included) is a count of its own, which reads no column.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("est_rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    out = counts.withColumn("share", F.col("est_rows") / total).where(F.col(key).isNotNull())
    return out.where(F.col("share") >= F.lit(min_share))
