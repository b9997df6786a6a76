"""Mixing sources to target weights along a time-varying curriculum.

Training time runs from 0 to 1. Each source has a schedule of its weight over
that time, linear between knots. The integral of a schedule sets the source's
share of all words; inverting its running integral tells when the n-th word of
the source is due, which gives every document its training positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm.tables import SPACES, kept, table, word_count

MAX_PASSES = 3
KNOTS = "array<struct<time:double,weight:double>>"


def _source_key(source: Column) -> Column:
    """A key that is never null and differs for null and empty sources."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _segments(knots: Column) -> Column:
    """Pieces between knots: start time, length, first weight, slope and weight passed before."""
    pieces = F.transform(
        F.sequence(F.lit(0), F.size(knots) - 2),
        lambda i: F.struct(
            knots[i]["time"].alias("start"),
            (knots[i + 1]["time"] - knots[i]["time"]).alias("length"),
            knots[i]["weight"].alias("weight"),
            ((knots[i + 1]["weight"] - knots[i]["weight"])
             / (knots[i + 1]["time"] - knots[i]["time"])).alias("slope")))
    return F.transform(pieces, lambda s, i: s.withField(
        "before", F.aggregate(F.slice(pieces, F.lit(1), i), F.lit(0.0), lambda a, p: a + _area(p))))


def _area(piece: Column) -> Column:
    return piece["length"] * (piece["weight"] + piece["slope"] * piece["length"] / 2)


def _due(segments: Column, passed: Column) -> Column:
    """The time by which a schedule's running integral reaches ``passed``."""
    s = F.element_at(F.filter(segments, lambda p: p["before"] <= passed), -1)
    more = passed - s["before"]
    root = F.sqrt(F.greatest(F.lit(0.0), s["weight"] * s["weight"] + 2 * s["slope"] * more))
    return F.when(more <= 0, s["start"]).otherwise(
        F.least(s["start"] + s["length"], s["start"] + 2 * more / (s["weight"] + root)))


def _targets(sources: DataFrame, max_passes: int) -> DataFrame:
    """Adds each source's target: shares by weight, none above ``max_passes`` times its size.

    One factor f solves it: the targets ``min(cap, f * weight)`` must sum to
    all words. With sources in order of ``cap / weight``, f is the largest of
    (words not capped so far) / (weight not capped so far). The input has one
    row per source, so ordering it in one task is cheap.
    """
    cap = F.col("source_size") * max_passes
    everything = Window.partitionBy()
    before = Window.orderBy(cap / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    left = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
    weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sources.withColumn("factor", left / weight)
            .withColumn("target", F.least(cap.cast("double"),
                                          F.max("factor").over(everything) * F.col("weight")))
            .drop("factor"))


def mix(docs: DataFrame, schedules: DataFrame, max_passes: int = MAX_PASSES,
        seed: int = 7, carry: tuple[str, ...] = ()) -> DataFrame:
    """Assign training positions to ``docs`` so that sources meet their schedules.

    ``docs`` has doc_id, source and text; ``schedules`` has source and knots
    (times 0 to 1, weights over 0), one row per source. All targets together
    are as large as all documents together. A source's documents come in an
    order drawn from ``seed``, are repeated if its target exceeds its size, and
    the document at which the target is reached is taken in part.

    Returns one row per input row, in order of first use: doc_id, size (words),
    source_size, target, taken (words, repeats counted), and uses (array of
    position and words), then the columns named in ``carry``. Documents that
    are not used have taken 0 and come last. A null source is a source of its
    own; null and empty texts have size 0 and are never taken; an empty table
    gives an empty result; repeated rows count each on their own.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", _source_key(F.col("source")).alias("key"),
                       word_count(F.col("text")).alias("size"),
                       *[F.col(c).alias(f"carried_{c}") for c in carry])
    sizes = kept(rows.select("doc_id", "key", "size"))
    if not carry:
        rows = sizes
    # As many groups as rows in a group: a source of any size is spread over
    # all of them, and neither the groups nor their list gets long.
    groups = max(1, round(sizes.count() ** 0.5))
    place = F.xxhash64("doc_id", F.lit(seed))
    group = F.pmod(place, F.lit(groups)).alias("group")
    parts = sizes.groupBy("key", group).agg(F.sum("size").alias("part_size"))
    per_source = _targets(
        parts.groupBy("key").agg(F.sum("part_size").alias("source_size"))
        .join(schedules.select(_source_key(F.col("source")).alias("key"),
                               _segments(F.col("knots").cast(KNOTS)).alias("segments")), "key")
        .withColumn("weight", F.element_at("segments", -1)["before"] + _area(F.element_at("segments", -1))),
        max_passes)
    earlier = Window.partitionBy("key").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
             .join(per_source, "key").drop("part_size"))
    within = (Window.partitionBy("key", "group").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.select("*", group, place.alias("place"))
              .withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(parts, ["key", "group"])
              .withColumn("start", F.col("start") + F.col("part_start")))
    demand = F.round("target").cast("long")
    wanted = lambda i: F.greatest(F.lit(0), F.least(
        F.col("size"), F.col("demand") - i * F.col("source_size") - F.col("start")))
    uses = F.filter(F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(max_passes - 1).cast("long")),
        lambda i: F.struct(
            _due(F.col("segments"), F.col("weight") * (i * F.col("source_size") + F.col("start"))
                 / F.greatest(F.col("demand"), F.lit(1))).alias("position"),
            wanted(i).alias("words"))), lambda u: u["words"] > 0)
    return (placed.withColumn("demand", demand).withColumn("uses", uses)
            .select("doc_id", "size", "source_size", "target",
                    F.aggregate("uses", F.lit(0).cast("long"), lambda a, u: a + u["words"]).alias("taken"),
                    "uses", "place", *[F.col(f"carried_{c}").alias(c) for c in carry if c != "doc_id"])
            .orderBy(F.get("uses", F.lit(0))["position"].asc_nulls_last(), "place")
            .drop("place"))


def training_documents(docs: DataFrame, schedules: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """The documents to train on, in training order, with the columns of ``docs``.

    A document that is used several times comes several times; one that is
    used in part is cut after that many words. ``n_chars``, if there is such a
    column, follows the text.
    """
    # The columns travel as one, apart from those that mixing adds.
    rows = docs.select("doc_id", "text", "source", F.struct(*[f"`{c}`" for c in docs.columns]).alias("document"))
    used = (mix(rows, schedules, max_passes, carry=("document",))
            .withColumn("use", F.explode("uses")).orderBy("use.position", "doc_id"))
    whole = F.col("document")["text"]
    words = F.split(F.ltrim(F.regexp_replace(whole, SPACES, " ")), " ")
    text = F.when(F.col("use.words") == F.col("size"), whole).otherwise(
        F.array_join(F.slice(words, F.lit(1), F.col("use.words").cast("int")), " "))
    new = {"text": F.col("used_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("used_text").cast(docs.schema["n_chars"].dataType)
    return used.withColumn("used_text", text).select(
        *[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def stepped_schedules(docs: DataFrame) -> DataFrame:
    """Schedules for every source of ``docs``: total weights 1, 2, 3 and again, by name.

    Light sources gain weight over the training time, heavy ones lose it; a
    null source comes last.
    """
    weight = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1
    first, last = F.col("weight") * F.col("weight") / 2, F.col("weight") * (4 - F.col("weight")) / 2
    return (docs.select("source").distinct().withColumn("weight", weight.cast("double"))
            .select("source", F.array(
                F.struct(F.lit(0.0).alias("time"), first.alias("weight")),
                F.struct(F.lit(1.0).alias("time"), last.alias("weight"))).alias("knots")))


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by the stepped schedules."""
    docs = table(spark, folder, "documents")
    return mix(docs, stepped_schedules(docs)).drop("uses")
