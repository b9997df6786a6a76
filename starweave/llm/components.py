"""Connected components of links, by joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """The component of every linked id.

    ``links`` has a and b. Returns id and root (the component's smallest id),
    one row per id that is linked to another. Union-find over all links at
    once: in turns, every id hands its larger and then its smaller neighbours
    the smallest id it knows of, until each id points to a root. The number of
    turns grows with the logarithm of a component's size.
    """
    edges = kept(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a != b").distinct())
    while True:
        both = _each(edges, ("a", "b"), ("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = kept(_each(large.join(least, "a"), ("a", "m"), ("b", "m")).where("a != b").distinct())
        pointed_at = edges.select(F.col("b").alias("a")).distinct()
        if (edges.join(pointed_at, "a", "left_semi").isEmpty()
                and edges.groupBy("a").count().where("count > 1").isEmpty()):
            return _each(edges, ("a", "b"), ("b", "b")).distinct().toDF("id", "root")


def _each(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """One row (a, b) for each pair of columns."""
    return rows.select(F.explode(F.array(*[
        F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs])).alias("e")).select("e.*")
