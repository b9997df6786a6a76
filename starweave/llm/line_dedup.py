"""Fuzzy duplicate lines by MinHash over character shingles, with built-in functions only.

A line's shingles are the twelve characters from each of its characters on, so
that every part of it counts, with or without spaces. One aggregation keeps the
smallest value of each hash function. Lines that agree in a band of values are
candidates, verified on their whole shingle sets; union-find joins the verified
links, and of each component the first line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.candidates import Links, links_in_buckets, pair
from starweave.llm.components import components
from starweave.llm.tables import kept, table, written

SHINGLE = 12                # characters
THRESHOLD = 0.8
BANDS, BAND_VALUES = 10, 3  # misses one pair in 1,200 at 0.8, one in 450,000 at 0.9
PART = 4096                 # lines of one shingle that a task compares with others
ROUNDING = 1e-9


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that are not blank, without white space around them, numbered from 1."""
    line = F.btrim("line", F.lit(" \t\r\v\f"))
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .select("doc_id", (F.col("line_no") + 1).alias("line_no"), line.alias("line"))
            .where("line != ''").withColumn("line_id", F.xxhash64("line")))


def _shingles(line: str) -> Column:
    """The ``SHINGLE`` characters from each character on; a shorter line is its own shingle."""
    every = F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE}}}))."), F.lit(1))
    return F.when(F.char_length(line) < SHINGLE, F.array(line)).otherwise(every)


def _buckets(lines: DataFrame) -> DataFrame:
    """The bands of each different line: id and key."""
    return _bands(lines.select("line_id", F.explode(_shingles("line")).alias("shingle")).select(
        "line_id", F.hash("shingle").alias("hash")))


def _bands(hashes: DataFrame) -> DataFrame:
    """The bands of each set of hashes (line_id, hash): id and key."""
    # Hashed again with a seed of its own, each value sees the shingles in an order of its own.
    least = hashes.groupBy("line_id").agg(
        *[F.min(F.hash("hash", F.lit(seed))).alias(f"v{seed}") for seed in range(BANDS * BAND_VALUES)])
    keys = [F.xxhash64(F.lit(b), *[f"v{b * BAND_VALUES + i}" for i in range(BAND_VALUES)]) for b in range(BANDS)]
    return least.select(F.col("line_id").alias("id"), F.explode(F.array(*keys)).alias("key"))


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets reach the threshold."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("line_id").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    sizes = F.size("a_set") + F.size("b_set")
    both = F.size(F.array_intersect("a_set", "b_set"))
    return kept(pairs.where(both * (1 + threshold) >= threshold * sizes - ROUNDING).select("a", "b"))


def _pairs_apart(mixed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of lines in different components that can reach the threshold.

    Two sets that do share one of their rarest shingles: with all sets in the
    same order, rarest first, the first common shingle comes so early in both
    that enough others can follow. Only pairs of which this holds become rows.
    """
    apart = F.col("root") != F.col("main")
    lines = mixed.groupBy("id", "root").agg(F.max(apart).alias("apart"))
    shingles = kept(lines.join(sets.withColumnRenamed("line_id", "id"), "id")
                    .select("id", "root", "apart", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")))
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("lines")).where("lines > 1")
    in_order = F.sort_array(F.collect_list(F.struct(F.coalesce("lines", F.lit(1)).alias("lines"), "shingle")))
    early = F.col("size") - F.ceil(threshold * F.col("size") - ROUNDING) + 1
    rarest = kept(shingles.join(counts, "shingle", "left").groupBy("id", "root", "apart", "size").agg(in_order.alias("all"))
                  .select("id", "root", "apart", "size", F.posexplode(F.slice("all", F.lit(1), early.cast("int"))))
                  .select("id", "root", "apart", (F.col("size") - F.col("pos")).alias("left"), "size", "col.*")
                  .where("lines > 1"))
    # A shingle of many lines is dealt out to several tasks.
    parts = F.ceil(F.col("lines") / PART)
    others = rarest.select("shingle", F.pmod(F.xxhash64("id"), parts).alias("part"), F.col("id").alias("other"),
                           F.col("root").alias("other_root"), F.col("left").alias("other_left"),
                           F.col("size").alias("other_size"))
    seeking = rarest.where("apart").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    enough = (F.least("left", "other_left") * (1 + threshold)
              >= threshold * (F.col("size") + F.col("other_size")) - ROUNDING)
    return (seeking.join(others, ["shingle", "part"]).where((F.col("root") != F.col("other_root")) & enough)
            .select(*pair("id", "other")).distinct())


def _links(lines: DataFrame, threshold: float) -> DataFrame:
    """Links that connect all lines alike."""
    def compare_among(ids: DataFrame) -> tuple[Links, Links]:
        sets = written(lines.groupBy("line_id").agg(F.first("line").alias("line"))
                       .join(ids.toDF("line_id"), "line_id", "left_semi")
                       .select("line_id", F.array_distinct(F.transform(_shingles("line"), lambda s: F.hash(s))).alias("shingles")))
        return (lambda pairs: _similar(pairs, sets, threshold),
                lambda mixed: _similar(_pairs_apart(mixed, sets, threshold), sets, threshold))
    return links_in_buckets(_buckets(lines), compare_among)[0]


def repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Which lines repeat an earlier one, in the same words or nearly.

    Lines are alike if the Jaccard similarity of their sets of twelve-character
    shingles reaches ``threshold``, or if chains of such lines connect them. A
    shorter line is alike only to itself. Returns one row per line that is not
    blank: doc_id, line_no (from 1), keep_doc_id and keep_line_no (the first of
    all lines alike, by document and number) and kept. Null and empty texts
    have no lines; rows that repeat a doc_id repeat its lines, all with the
    same verdict. An empty table gives an empty result; other columns are not read.
    """
    lines = _lines(docs)
    places = written(lines.select("doc_id", "line_no", "line_id"))
    links = _links(lines, threshold)
    firsts = places.groupBy("line_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    roots = components(links).withColumnRenamed("id", "line_id")
    alike = roots.join(firsts, "line_id")
    keep = alike.select("line_id", "root").join(
        alike.groupBy("root").agg(F.min("first").alias("keep")), "root").drop("root")
    firsts = firsts.join(keep, "line_id", "left").select("line_id", F.coalesce("keep", "first").alias("keep"))
    return (places.join(firsts, "line_id").select(
        "doc_id", "line_no", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"))
        .withColumn("kept", (F.col("doc_id") == F.col("keep_doc_id")) & (F.col("line_no") == F.col("keep_line_no"))))


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines among all documents."""
    return repeated_lines(table(spark, folder, "documents"))
