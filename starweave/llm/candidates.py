"""Links between similar items that share a bucket, without comparing all pairs of large buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.components import components
from starweave.llm.tables import kept, written

SMALL_BUCKET = 8  # up to here all pairs of a bucket are compared
Links = Callable[[DataFrame], DataFrame]


def pair(a: Column | str, b: Column | str) -> list[Column]:
    """The two ids in order, as columns a and b."""
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def links_in_buckets(buckets: DataFrame, compare_among: Callable[[DataFrame], tuple[Links, Links]]
                     ) -> tuple[DataFrame, DataFrame]:
    """Links that connect all similar items sharing a bucket, and the ids (column id) in large buckets.

    ``buckets`` has id (long) and key (long): an item's buckets.
    ``compare_among`` gets the ids (column id) of all items that share a bucket
    and returns two functions. The first turns distinct pairs (a, b) into those
    that are similar. In a small bucket all pairs are checked; in a large one
    every item is checked against the bucket's lead only, the member that meets
    most others over all its buckets.

    The second gets the members of the large buckets that then still hold
    several components: the columns of ``buckets``, root (an item's component)
    and main (the component most members are in). It returns the links between
    items of different components. So every two items of a bucket were either
    compared or are connected. Of items in large buckets some links are missing.
    """
    sizes = buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = written(buckets.join(sizes, "key"))
    similar, link_apart = compare_among(members.select("id").distinct())
    is_small = F.col("size") <= SMALL_BUCKET
    small = members.where(is_small).groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    each = small.select(F.explode(F.transform("ids", lambda x, i: F.struct(
        x.alias("a"), F.slice("ids", i + 2, F.lit(SMALL_BUCKET)).alias("more")))).alias("p"))
    large = members.where(~is_small)
    near = large.groupBy("id").agg(F.sum("size").alias("near"))
    leads = large.join(near, "id").groupBy("key").agg(F.max(F.struct("near", "id"))["id"].alias("lead"))
    pairs = kept(each.select("p.a", F.explode("p.more").alias("b"))
                 .union(large.join(leads, "key").where("id != lead").select(*pair("lead", "id"))).distinct())
    links = similar(pairs)

    roots = components(links)
    placed = large.select(*buckets.columns).join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    main = (placed.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key")
            .agg(F.max(F.struct("n", "root")).alias("m"), F.count("*").alias("roots"))
            .where("roots > 1").select("key", F.col("m.root").alias("main")))
    return links.unionByName(link_apart(kept(placed.join(main, "key")))), large.select("id").distinct()
