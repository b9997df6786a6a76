"""The music model: song plays from an app's event log against a song catalogue.

A play is a log row with ``page = 'NextSong'``. It names its song by title,
artist name and length, so the fact finds catalogue songs by an equi-join on
those three values. The lake version compares the doubles exactly; the
warehouse version compares them rounded to whole seconds, as its typed staging
tables store them. Dimensions and analyses build on the same few expressions.

Join and aggregation strategy: the catalogue join is a plain equi-join, left to
the adaptive planner, which broadcasts the catalogue when its measured size is
small and otherwise sort-merge joins, splitting skewed partitions of hit songs.
Aggregations are grouped aggregations with a partial step before the shuffle;
distinct counts are planned by Spark as two aggregation steps, so a heavy user
or a hit song never collects into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from starweave.functions.columns import (
    blank_to_null_int,
    calendar_parts,
    epoch_ms_to_timestamp,
    play_id,
    whole_units,
)
from starweave.operators.cleaning import keep_equal
from starweave.sources.tables import read_table

# The page value that marks a log row as a song play.
PLAY_PAGE = "NextSong"


# Builders -----------------------------------------------------------------------

def play_events(log: DataFrame) -> DataFrame:
    """Log rows that are song plays (page exactly 'NextSong'), all columns kept."""
    return keep_equal(log, "page", PLAY_PAGE)


def _plays(log: DataFrame) -> DataFrame:
    """Plays with the fact's derived columns and the three matching keys."""
    start = epoch_ms_to_timestamp("ts")
    return play_events(log).select(
        F.col("song").alias("_song"), F.col("artist").alias("_artist"),
        F.col("length").alias("_length"),
        start.alias("start_time"),
        blank_to_null_int("userId").alias("userid"),
        "level",
        F.col("sessionId").cast("int").alias("sessionid"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def match_catalogue(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left-join plays to catalogue rows with equal title, artist name and
    duration, and shape the fact's columns.

    ``plays`` carries ``_song``, ``_artist``, ``_length`` and the fact's play
    columns; ``catalogue`` carries ``_title``, ``_name``, ``_duration``,
    ``songid`` and ``artistid``. Unmatched plays keep NULL ids; a play matching
    several catalogue rows appears once per match.
    """
    cond = ((F.col("_song") == F.col("_title")) & (F.col("_artist") == F.col("_name"))
            & (F.col("_length") == F.col("_duration")))
    joined = plays.join(catalogue, cond, "left")
    return joined.select(
        play_id("sessionid", "start_time").alias("playid"), "start_time", "userid", "level",
        "songid", "artistid", "sessionid", "location", "user_agent")


def songplays(log: DataFrame, songs: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """The songplays fact: every play with its start time, play id and any
    matching catalogue song and artist.

    A play matches catalogue rows with equal title, artist name and duration.
    Unmatched plays keep NULL song and artist ids; a play matching several
    catalogue rows appears once per match; repeated log rows are kept. With
    ``whole_seconds`` the length and duration are first rounded half away from
    zero to whole seconds (decimal(18,0)).
    """
    plays = _plays(log)
    catalogue = songs.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_name"),
        F.col("duration").alias("_duration"),
        F.col("song_id").alias("songid"), F.col("artist_id").alias("artistid"))
    if whole_seconds:
        plays = plays.withColumn("_length", whole_units("_length"))
        catalogue = catalogue.withColumn("_duration", whole_units("_duration"))
    return match_catalogue(plays, catalogue)


def songplays_lake(log: DataFrame, songs: DataFrame) -> DataFrame:
    """The lake fact: exact matching, plus year and month for partitioning."""
    fact = songplays(log, songs)
    return fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))


def users_dim(log: DataFrame) -> DataFrame:
    """Distinct (userid, first_name, last_name, gender, level) seen on plays.

    A user who played at both levels keeps two rows, as the source defines it.
    """
    return play_events(log).select(
        blank_to_null_int("userId").alias("userid"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level").distinct()


def users_dim_latest(log: DataFrame) -> DataFrame:
    """One row per user with the attributes of the user's latest play.

    Ties on the timestamp go to the greatest level, then first name, last name
    and gender. A grouped ``max`` of a struct keeps this skew-proof: the partial
    aggregate shrinks a heavy user's rows before the shuffle.
    """
    plays = play_events(log).select(
        blank_to_null_int("userId").alias("userid"), "ts", "level",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender")
    latest = (plays.where(F.col("userid").isNotNull()).groupBy("userid")
              .agg(F.max(F.struct("ts", "level", "first_name", "last_name", "gender")).alias("_l")))
    return latest.select("userid", "_l.first_name", "_l.last_name", "_l.gender", "_l.level")


def songs_dim(songs: DataFrame) -> DataFrame:
    """Distinct (songid, title, artistid, year, duration) song tuples."""
    return songs.select(
        F.col("song_id").alias("songid"), "title", F.col("artist_id").alias("artistid"),
        F.col("year").cast("int").alias("year"), "duration").distinct()


def artists_dim(songs: DataFrame) -> DataFrame:
    """Distinct (artistid, name, location, latitude, longitude) tuples.

    An artist whose songs disagree on location or coordinates keeps one row per
    variant.
    """
    return songs.select(
        F.col("artist_id").alias("artistid"), F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude")).distinct()


def time_dim(fact: DataFrame) -> DataFrame:
    """Calendar parts of every fact row's start time (not de-duplicated)."""
    return fact.select("start_time", *calendar_parts("start_time"))


def songs_partition_listing(songs: DataFrame) -> DataFrame:
    """The (year, artistid) partitions a partitioned songs write produces."""
    return songs_dim(songs).groupBy("year", "artistid").agg(F.count(F.lit(1)).alias("songs"))


# Analyses ------------------------------------------------------------------------

def top_songs_monthly(log: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played catalogue songs of each month.

    Plays are counted per (year, month, songid) first; only those counts are
    ranked, and Spark limits each month's candidates to ``k`` per partition
    before the window's shuffle, so a month never moves whole.
    """
    counts = (songplays_lake(log, songs).where(F.col("songid").isNotNull())
              .groupBy("year", "month", "songid").agg(F.count(F.lit(1)).alias("plays")))
    w = Window.partitionBy("year", "month").orderBy(F.col("plays").desc(), F.col("songid").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "month", F.col("rank").cast("int").alias("rank"), "songid", "plays")


def plays_by_hour_weekday(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays of the warehouse time dimension by (weekday, hour), Sunday = 0."""
    times = time_dim(songplays(log, songs, whole_seconds=True))
    return times.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("plays"))


def user_level_changes(log: DataFrame) -> DataFrame:
    """Users who played both as free and as paid, with when each level was first seen."""
    plays = _plays(log).where(F.col("userid").isNotNull() & F.col("level").isin("free", "paid"))
    firsts = plays.groupBy("userid").agg(
        F.min(F.when(F.col("level") == "free", F.col("start_time"))).alias("first_free"),
        F.min(F.when(F.col("level") == "paid", F.col("start_time"))).alias("first_paid"))
    return (firsts.where(F.col("first_free").isNotNull() & F.col("first_paid").isNotNull())
            .withColumn("upgraded", F.col("first_free") < F.col("first_paid")))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Plays, distinct listeners and distinct paying listeners per day."""
    plays = _plays(log).withColumn("day", F.to_date("start_time"))
    paid = F.count_if(F.col("level") == "paid") > 0
    listeners = plays.groupBy("day", "userid").agg(F.count(F.lit(1)).alias("plays"), paid.alias("paid"))
    return listeners.groupBy("day").agg(
        F.sum("plays").alias("plays"), F.count("userid").alias("users"),
        F.count_if(F.col("paid") & F.col("userid").isNotNull()).alias("paid_users"))


def session_summary(log: DataFrame) -> DataFrame:
    """Per (sessionId, userId): events, plays, first and last ts, span in seconds.

    Exact re-delivered copies of a row count once.
    """
    rows = log.distinct()
    out = rows.groupBy("sessionId", "userId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == F.lit(PLAY_PAGE)).alias("plays"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return out.withColumn("seconds", F.expr("(last_ts - first_ts) div 1000"))


def unmatched_play_share_daily(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Per day: plays, plays matching no catalogue song, and their share.

    Each play counts once: it is joined to the distinct catalogue keys, so a
    song listed twice cannot double it.
    """
    keys = songs.select(F.col("title").alias("_title"), F.col("artist_name").alias("_name"),
                        F.col("duration").alias("_duration")).distinct()\
        .withColumn("_hit", F.lit(True))
    plays = _plays(log).join(
        keys,
        (F.col("_song") == F.col("_title")) & (F.col("_artist") == F.col("_name"))
        & (F.col("_length") == F.col("_duration")), "left")
    out = plays.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.col("_hit").isNull()).alias("unmatched"))
    return out.withColumn("share", F.col("unmatched") / F.col("plays"))


def late_log_rows(log: DataFrame) -> DataFrame:
    """Per log file: rows, and rows whose UTC day is before or after the file's day.

    The file's day is a function of its name, so grouping by both costs one
    aggregation. A name without a date gives a NULL day and no late or early rows.
    """
    file_day = F.try_to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})-events\.json$", 1))
    rows = log.select("file_name", file_day.alias("file_day"),
                      F.to_date(epoch_ms_to_timestamp("ts")).alias("_day"))
    return rows.groupBy("file_name", "file_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_day") < F.col("file_day")).alias("late"),
        F.count_if(F.col("_day") > F.col("file_day")).alias("early"))


def log_duplicate_rows(log: DataFrame) -> DataFrame:
    """Total rows, distinct rows over all columns, and the re-delivered copies."""
    groups = log.groupBy(*[F.col(f"`{c}`") for c in log.columns]).count()
    return (groups.agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.coalesce("total", F.lit(0)).cast("long").alias("total"), "distinct_rows")
            .withColumn("copies", F.col("total") - F.col("distinct_rows")))


def artist_play_counts(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays and distinct listeners per catalogue artist, from the lake fact."""
    fact = songplays(log, songs).where(F.col("artistid").isNotNull())
    return fact.groupBy("artistid").agg(F.count(F.lit(1)).alias("plays"),
                                        F.count_distinct("userid").alias("listeners"))


def listener_retention_weekly(log: DataFrame) -> DataFrame:
    """Weekly cohort retention: for listeners whose first play fell in a week,
    how many played again in each later week.

    Weeks start on Monday. Plays shrink to distinct (user, week) pairs first, so
    a heavy user contributes one row per week; the cohort size is the cohort's
    week-0 count, taken by a window over the small per-cohort result.
    """
    plays = _plays(log).where(F.col("userid").isNotNull())
    weeks = plays.select("userid", F.to_date(F.date_trunc("week", "start_time")).alias("week"))\
        .distinct()
    first = F.min("week").over(Window.partitionBy("userid"))
    active = (weeks.withColumn("cohort_week", first)
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int")
                       .alias("weeks_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users"))).over(cohort)
    return (active.withColumn("cohort_users", size)
            .withColumn("retention", F.col("active_users") / F.col("cohort_users")))


def level_change_funnel_daily(log: DataFrame) -> DataFrame:
    """Per day: listeners who played as free, as paid, and listeners whose
    level changed that day.

    A level changes on a day when the user played at both levels that day, or
    when the day's first play has another level than the last play of the
    user's previous active day. Plays with the same timestamp are ordered
    'free' before 'paid'. Plays first shrink to one row per user and day (a
    grouped aggregation, so a heavy user costs no more than others); the
    previous day then comes from a window over each user's days, at most one
    row per day.
    """
    plays = _plays(log).where(F.col("userid").isNotNull() & F.col("level").isin("free", "paid"))
    order = F.struct("start_time", "level")
    days = plays.groupBy("userid", F.to_date("start_time").alias("day")).agg(
        F.min_by("level", order).alias("first_level"),
        F.max_by("level", order).alias("last_level"),
        F.count_if(F.col("level") == "free").alias("_free"),
        F.count_if(F.col("level") == "paid").alias("_paid"))
    previous = F.lag("last_level").over(Window.partitionBy("userid").orderBy("day"))
    switched = ((F.col("_free") > 0) & (F.col("_paid") > 0)) | \
        (F.col("_previous").isNotNull() & (F.col("_previous") != F.col("first_level")))
    marked = days.withColumn("_previous", previous).withColumn("_switched", switched)
    return marked.groupBy("day").agg(
        F.count_if(F.col("_free") > 0).alias("free_users"),
        F.count_if(F.col("_paid") > 0).alias("paid_users"),
        F.count_if("_switched").alias("switched_users"))


SONG_TUPLE = ["title", "artist_id", "artist_name", "duration", "year", "artist_location",
              "artist_latitude", "artist_longitude"]


def song_file_duplicates(songs: DataFrame) -> DataFrame:
    """Song ids on more than one song file, and how many different tuples they carry."""
    out = songs.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct(F.struct(*SONG_TUPLE)).alias("variants"))
    return out.where(F.col("files") > 1)


def artist_location_variants(songs: DataFrame) -> DataFrame:
    """Artists whose songs disagree on name, location or coordinates."""
    out = songs.groupBy("artist_id").agg(
        F.count_distinct(F.struct("artist_name", "artist_location", "artist_latitude",
                                  "artist_longitude")).alias("variants"),
        F.count_distinct("song_id").alias("songs"))
    return out.where(F.col("variants") > 1)


# Jobs over the raw tables ---------------------------------------------------------

def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_log")


def _songs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_files")


def play_events_job(spark: SparkSession, root: str) -> DataFrame:
    return play_events(_log(spark, root))


def songplays_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return songplays_lake(_log(spark, root), _songs(spark, root))


def songplays_warehouse_job(spark: SparkSession, root: str) -> DataFrame:
    return songplays(_log(spark, root), _songs(spark, root), whole_seconds=True)


def users_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return users_dim(_log(spark, root))


def users_dim_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return users_dim_latest(_log(spark, root))


def songs_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return songs_dim(_songs(spark, root))


def artists_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return artists_dim(_songs(spark, root))


def time_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return time_dim(songplays(_log(spark, root), _songs(spark, root), whole_seconds=True))


def songs_partition_listing_job(spark: SparkSession, root: str) -> DataFrame:
    return songs_partition_listing(_songs(spark, root))


def top_songs_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return top_songs_monthly(_log(spark, root), _songs(spark, root))


def plays_by_hour_weekday_job(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_hour_weekday(_log(spark, root), _songs(spark, root))


def user_level_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return user_level_changes(_log(spark, root))


def daily_active_users_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(_log(spark, root))


def session_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return session_summary(_log(spark, root))


def unmatched_play_share_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_play_share_daily(_log(spark, root), _songs(spark, root))


def late_log_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return late_log_rows(_log(spark, root))


def log_duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return log_duplicate_rows(_log(spark, root))


def artist_play_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_play_counts(_log(spark, root), _songs(spark, root))


def song_file_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return song_file_duplicates(_songs(spark, root))


def listener_retention_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    return listener_retention_weekly(_log(spark, root))


def level_change_funnel_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return level_change_funnel_daily(_log(spark, root))


def artist_location_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return artist_location_variants(_songs(spark, root))
