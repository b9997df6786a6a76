"""Cheap-at-scale estimates over the log and the arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.columns import epoch_ms_to_timestamp
from starweave.operators.sketches import (
    approx_distinct_by,
    distinct_by_theta,
    heavy_hitters,
    quantiles_by,
)
from starweave.plans import immigration as imm
from starweave.plans.music import play_events
from starweave.sources.tables import read_table


def daily_listeners(log: DataFrame) -> DataFrame:
    """Estimated distinct listeners (non-blank userId) per day; exact up to 65,536."""
    plays = play_events(log).where(~F.regexp_like("userId", F.lit(r"^\s*$")))\
        .select(F.to_date(epoch_ms_to_timestamp("ts")).alias("day"), "userId")
    return distinct_by_theta(plays, ["day"], "userId", "listeners")


def distinct_songs_monthly(log: DataFrame) -> DataFrame:
    """Estimated distinct (song, artist, length) played per month."""
    start = epoch_ms_to_timestamp("ts")
    plays = play_events(log).select(F.year(start).alias("year"), F.month(start).alias("month"),
                                    F.struct("song", "artist", "length").alias("_song"))
    return approx_distinct_by(plays, ["year", "month"], F.col("_song"), "songs")


def age_quantiles_by_port(clean: DataFrame) -> DataFrame:
    """Traveller count and approximate median and 90th-percentile age per port."""
    ages = clean.where(F.col("i94bir").isNotNull() & ~F.isnan("i94bir"))
    out = quantiles_by(ages, "i94port", "i94bir", [0.5, 0.9], ["p50", "p90"])
    return out.withColumnRenamed("_n", "travellers")


def top_ports(arrivals: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ports carrying at least ``min_share`` of all arrival records."""
    return heavy_hitters(arrivals, "i94port", min_share)


def approx_daily_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_listeners(read_table(spark, root, "listen_log"))


def approx_distinct_songs_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_songs_monthly(read_table(spark, root, "listen_log"))


def approx_age_quantiles_by_port_job(spark: SparkSession, root: str) -> DataFrame:
    return age_quantiles_by_port(imm._clean_arrivals(spark, root))


def approx_top_ports_job(spark: SparkSession, root: str) -> DataFrame:
    return top_ports(read_table(spark, root, "arrivals"))
