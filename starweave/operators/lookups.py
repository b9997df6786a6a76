"""Joins against code lists: validity filters, label decoding and the
first-containing-label lookup.

Code lists are fixed text files (hundreds of entries), so they are broadcast,
but only after their size is checked; above the bound the join is left to the
adaptive planner, which can still broadcast or fall back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast without question. Code lists are far below it.
LOOKUP_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The check runs a small job (at most ``max_rows + 1`` rows are counted).
    Larger inputs are returned unmarked, so the planner picks the join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def keep_listed(df: DataFrame, column: str, codes: DataFrame, code_col: str = "code") -> DataFrame:
    """Keep rows whose ``column`` equals a listed code exactly (a semi-join).

    NULL codes never match. The list is de-duplicated first so a repeated code
    cannot multiply rows.
    """
    listed = bounded_broadcast(codes.select(F.col(code_col).alias("_code")).distinct())
    return df.join(listed, F.col(column) == F.col("_code"), "left_semi")


def unique_codes(codes: DataFrame) -> DataFrame:
    """One row per code: the first entry in list order wins."""
    return (codes.groupBy("code")
            .agg(F.min_by(F.struct("label", "is_valid"), "ordinal").alias("_e"))
            .select("code", "_e.label", "_e.is_valid"))


def decode(df: DataFrame, key: Column, codes: DataFrame, label_as: str,
           valid_as: str | None = None) -> DataFrame:
    """Left-join a code list on ``key`` and add its label (and validity flag).

    ``codes`` has columns ``code, label`` and optionally ``is_valid`` and
    ``ordinal``; repeated codes keep their first entry, so every input row
    stays exactly once. Unmatched keys give NULL.
    """
    if "is_valid" not in codes.columns:
        codes = codes.withColumn("is_valid", F.lit(None).cast("boolean"))
    if "ordinal" not in codes.columns:
        codes = codes.withColumn("ordinal", F.lit(0))
    lookup = unique_codes(codes).select(
        F.col("code").alias(f"_k_{label_as}"), F.col("label").alias(label_as),
        *([F.col("is_valid").alias(valid_as)] if valid_as else []))
    keyed = df.withColumn(f"_k_{label_as}_src", key)
    out = keyed.join(bounded_broadcast(lookup),
                     F.col(f"_k_{label_as}_src") == F.col(f"_k_{label_as}"), "left")
    return out.drop(f"_k_{label_as}_src", f"_k_{label_as}")


def keyed_lookup(codes: DataFrame) -> DataFrame:
    """All named code lists as one lookup keyed by (list, code), first entry
    winning, ready for broadcast.

    Decoding several code columns against this one table lets Spark broadcast
    it once and reuse the broadcast for every lookup join.
    """
    keyed = codes.select(F.concat_ws("\u0000", "format", "code").alias("_lk"), "ordinal",
                         "label", "is_valid")
    first = (keyed.groupBy("_lk")
             .agg(F.min_by(F.struct("label", "is_valid"), "ordinal").alias("_e"))
             .select("_lk", "_e.label", "_e.is_valid"))
    return bounded_broadcast(first)


def decode_in(df: DataFrame, lookup: DataFrame, list_name: str, key: Column, label_as: str,
              valid_as: str | None = None) -> DataFrame:
    """Add the label (and validity) of ``key`` in list ``list_name`` of a
    ``keyed_lookup``; unmatched or NULL keys give NULL."""
    probe = f"_probe_{label_as}"
    side = f"_lookup_{label_as}"
    out = df.withColumn(probe, F.concat(F.lit(list_name + "\u0000"), key))
    matched = out.join(lookup.alias(side), F.col(probe) == F.col(f"{side}._lk"), "left")
    keep = [F.col(f"`{c}`") for c in df.columns] + [F.col(f"{side}.label").alias(label_as)]
    if valid_as:
        keep.append(F.col(f"{side}.is_valid").alias(valid_as))
    return matched.select(*keep)


def label_parts(codes: DataFrame, out: str = "code") -> DataFrame:
    """Every part of every label in lower case, as ``part``, with the code of the
    first entry whose label has it.

    Turns a search for the first label that contains a text into a join by
    equality. The list grows with the labels alone: one of n characters has
    n * (n + 1) / 2 parts. Empty text is no part.
    """
    labels = codes.select("code", "ordinal", F.lower("label").alias("_label")).where("_label <> ''")
    starts = labels.withColumn("_from", F.explode(F.sequence(F.lit(1), F.length("_label"))))
    lengths = F.sequence(F.lit(1), F.length("_label") - F.col("_from") + 1)
    parts = F.explode(F.transform(lengths, lambda n: F.substr("_label", F.col("_from"), n)))
    return starts.select("code", "ordinal", parts.alias("part")).groupBy("part").agg(F.min_by("code", "ordinal").alias(out))


def first_containing(df: DataFrame, column: str, codes: DataFrame, out: str = "code") -> DataFrame:
    """For each distinct non-NULL value of ``column``, the code of the entry with
    the smallest ordinal whose label contains the value, ignoring case.

    Empty text and values contained in no label give NULL. Returns ``(column, out)``.
    """
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    return values.join(label_parts(codes, out), F.lower(column) == F.col("part"), "left").select(column, out)
