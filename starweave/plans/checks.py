"""Quality reports over the raw inputs and the built tables.

Each report is a union of one-row aggregations (one per table), so a table is
scanned once however many of its columns are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.quality import (
    report_rows,
    check_not_empty,
    check_not_missing,
    check_not_null,
    check_schema,
    check_unique_key,
    union_reports,
)
from starweave.plans import immigration as imm
from starweave.plans import music
from starweave.schemas import IMMIGRATION_STAR, SONGPLAYS, SONGS, TIME, USERS, ARTISTS
from starweave.sources.tables import read_as_found, read_table

RAW_INPUTS = ("listen_log", "song_files", "arrivals", "city_temps", "label_lines")

# Key columns checked for missing values in the raw tables.
RAW_KEY_COLUMNS = {
    "arrivals": ("cicid", "i94port", "arrdate"),
    "city_temps": ("City", "AverageTemperature"),
    "listen_log": ("ts", "sessionId"),
}


def not_empty_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each raw input table has at least one row."""
    return check_not_empty({name: read_table(spark, root, name) for name in RAW_INPUTS})


def not_missing_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (NULL, NaN, or the text 'NaN') in the raw tables' key columns."""
    return union_reports(check_not_missing(read_table(spark, root, t), t, cols)
                         for t, cols in RAW_KEY_COLUMNS.items())


def forbidden_ports_job(spark: SparkSession, root: str) -> DataFrame:
    """Arrival records per forbidden port code (exact, case-sensitive)."""
    arrivals = read_table(spark, root, "arrivals")
    agg = arrivals.agg(*[F.count_if(F.col("i94port") == F.lit(code)).alias(code)
                         for code in imm.FORBIDDEN_PORTS])
    rows = F.array(*[F.struct(F.lit(code).alias("code"), F.col(code).alias("observed"))
                     for code in imm.FORBIDDEN_PORTS])
    return agg.select(F.inline(rows)).withColumn("passed", F.col("observed") == 0)


def immigration_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three immigration star tables, built from the raw tables with the
    types that their files have."""
    ports = imm._ports(spark, root)
    clean = imm.clean_arrivals(read_as_found(spark, root, "arrivals"), ports)
    weather = imm.weather_dim(imm.clean_weather(read_as_found(spark, root, "city_temps")), ports)
    return {
        "fact": imm.arrival_weather_fact(clean, weather),
        "immigration": imm.immigration_dim(clean),
        "weather": weather,
    }


def schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Declared columns and types of the immigration star against the built tables."""
    return check_schema(spark, immigration_star(spark, root), IMMIGRATION_STAR)


def _retention(table: str, counts: DataFrame) -> DataFrame:
    return counts.select(
        F.lit(table).alias("table_name"), "before", "after",
        (F.col("before") - F.col("after")).alias("removed"),
        F.try_divide(F.col("after").cast("double"), F.col("before").cast("double"))
        .alias("kept_share"))


def row_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after cleaning arrivals and temperatures, one pass each."""
    kept_arrivals = imm.arrivals_kept(read_table(spark, root, "arrivals"), imm._ports(spark, root))
    kept_readings = imm.readings_kept(read_table(spark, root, "city_temps"))
    return _retention("arrivals", kept_arrivals).unionByName(
        _retention("city_temps", kept_readings))


def fact_constraints(fact: DataFrame) -> DataFrame:
    """Key and NOT NULL checks of ``songplays`` and of the ``time`` rows derived
    from it, in one pass over the fact.

    One aggregation with the grouping sets (playid) and (start_time) yields the
    rows per play id and per start time; every check is a sum over those
    groups. The fact is computed once, however many checks read it.
    """
    by_key = (fact.select("playid", "start_time", F.col("userid").isNull().alias("_no_user"))
              .groupingSets([["playid"], ["start_time"]], "playid", "start_time")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("_no_user").alias("no_user"),
                   F.grouping_id().alias("gid")))
    on_play, on_time = F.col("gid") == 1, F.col("gid") == 2
    zero = F.lit(0).cast("long")
    agg = by_key.agg(
        F.count_if(on_play & F.col("playid").isNotNull() & (F.col("n") > 1)).alias("playid_dup"),
        F.coalesce(F.sum(F.when(on_play & F.col("playid").isNull(), F.col("n"))), zero)
        .alias("playid_null"),
        F.coalesce(F.sum(F.when(on_play, F.col("no_user"))), zero).alias("userid_null"),
        F.count_if(on_time & F.col("start_time").isNotNull() & (F.col("n") > 1)).alias("time_dup"),
        F.coalesce(F.sum(F.when(on_time & F.col("start_time").isNull(), F.col("n"))), zero)
        .alias("time_null"))
    return report_rows(agg, [
        (SONGPLAYS.name, "unique_key", "playid", "playid_dup", "zero"),
        (TIME.name, "unique_key", "start_time", "time_dup", "zero"),
        (SONGPLAYS.name, "not_null", "playid", "playid_null", "zero"),
        (SONGPLAYS.name, "not_null", "start_time", "time_null", "zero"),
        (SONGPLAYS.name, "not_null", "userid", "userid_null", "zero"),
        (TIME.name, "not_null", "start_time", "time_null", "zero"),
    ])


def music_constraints(fact: DataFrame, users: DataFrame, songs: DataFrame,
                      artists: DataFrame) -> DataFrame:
    """Declared-key and NOT NULL violations in the five music star tables
    (``time`` is checked through the fact it is derived from)."""
    return union_reports([
        fact_constraints(fact),
        check_unique_key(users, USERS.name, "userid"),
        check_unique_key(songs, SONGS.name, "songid"),
        check_not_null(users, USERS.name, USERS.not_null),
        check_not_null(songs, SONGS.name, SONGS.not_null),
        check_not_null(artists, ARTISTS.name, ARTISTS.not_null),
    ])


def constraints_job(spark: SparkSession, root: str) -> DataFrame:
    """Key and NOT NULL violations in the music tables built from the raw tables."""
    log = read_table(spark, root, "listen_log")
    songs = read_table(spark, root, "song_files")
    fact = music.songplays(log, songs, whole_seconds=True)
    return music_constraints(fact, music.users_dim(log), music.songs_dim(songs),
                             music.artists_dim(songs))
