"""Estimates against exact answers: error bounds, and exactness where required."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from starweave.functions.columns import blank_to_null_int, epoch_ms_to_timestamp
from starweave.operators.sketches import distinct_by_theta
from starweave.plans import approximate
from starweave.plans import immigration as imm
from starweave.plans.music import play_events
from starweave.sources.tables import read_table


def test_daily_listeners_exact_on_small_days(spark, sf_mid):
    log = read_table(spark, sf_mid, "listen_log")
    got = {r["day"]: r["listeners"] for r in approximate.daily_listeners(log).collect()}
    plays = play_events(log).where(~F.regexp_like("userId", F.lit(r"^\s*$")))
    exact = {r["day"]: r["n"] for r in plays.groupBy(
        F.to_date(epoch_ms_to_timestamp("ts")).alias("day")).agg(
        F.count_distinct("userId").alias("n")).collect()}
    assert got == exact


def test_distinct_counts_exact_until_the_sketch_is_full(spark):
    # Made-up listener ids: days of 1,000 and of 200,000 listeners.
    rows = spark.range(0, 400_000).select(
        F.when(F.col("id") < 3_000, "small").otherwise("big").alias("day"),
        F.when(F.col("id") < 3_000, F.col("id") % 1_000).otherwise(F.col("id") % 200_000)
        .cast("string").alias("user"))
    got = {r["day"]: r["n"] for r in distinct_by_theta(rows, ["day"], "user", "n").collect()}
    assert got["small"] == 1_000
    assert abs(got["big"] - 200_000) <= 0.02 * 200_000


def test_distinct_songs_within_five_percent(spark, sf_mid):
    log = read_table(spark, sf_mid, "listen_log")
    got = {(r["year"], r["month"]): r["songs"]
           for r in approximate.distinct_songs_monthly(log).collect()}
    start = epoch_ms_to_timestamp("ts")
    exact = {(r["y"], r["m"]): r["n"] for r in play_events(log).groupBy(
        F.year(start).alias("y"), F.month(start).alias("m")).agg(
        F.count_distinct(F.struct("song", "artist", "length")).alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_age_quantile_ranks_within_one_percent(spark, sf_mid):
    clean = imm._clean_arrivals(spark, sf_mid)
    got = {r["i94port"]: r for r in approximate.age_quantiles_by_port(clean).collect()}
    ages: dict[str, list[float]] = {}
    for r in clean.where(F.col("i94bir").isNotNull() & ~F.isnan("i94bir"))\
            .select("i94port", "i94bir").collect():
        ages.setdefault(r["i94port"], []).append(r["i94bir"])
    assert got.keys() == ages.keys()
    for port, values in ages.items():
        values.sort()
        n = len(values)
        assert got[port]["travellers"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo, hi = bisect.bisect_left(values, got[port][col]), bisect.bisect_right(values, got[port][col])
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1, (port, col)


def test_user_ids_cast_like_the_fact(spark):
    df = spark.createDataFrame([(" 12 ",), ("",)], "u string")
    assert [r[0] for r in df.select(blank_to_null_int("u")).collect()] == [12, None]


def test_stay_length_by_port(spark, sf_mid):
    clean = imm._clean_arrivals(spark, sf_mid)
    got = {r["i94port"]: r for r in imm.stay_length_by_port(clean).collect()}
    valid = clean.where(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull()
                        & ~F.isnan("arrdate") & ~F.isnan("depdate")
                        & (F.col("depdate") >= F.col("arrdate")))
    stays: dict[str, list[float]] = {}
    for r in valid.select("i94port", (F.col("depdate") - F.col("arrdate")).alias("d")).collect():
        stays.setdefault(r["i94port"], []).append(r["d"])
    assert got.keys() == stays.keys()
    for port, values in stays.items():
        values.sort()
        n = len(values)
        row = got[port]
        assert (row["stays"], row["max_days"]) == (n, values[-1])
        assert abs(row["mean_days"] - sum(values) / n) < 1e-9
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            lo, hi = bisect.bisect_left(values, row[col]), bisect.bisect_right(values, row[col])
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1, (port, col)
