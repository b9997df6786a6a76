"""Streaming jobs over the event log.

* ``songplays_stream``: the lake songplays fact, maintained as log files land.
  Plays join the static song catalogue as they stream in and are appended to a
  Parquet sink partitioned by year and month. The sink's commit log and the
  checkpoint make each play land exactly once across stops and restarts.
* ``dedup_stream``: each distinct log row exactly once, whatever the order in
  which copies arrive. The written output is the de-duplication state: every
  micro-batch is de-duplicated, then anti-joined (NULL-safe, all columns)
  against the written rows of files of the same dates, and only new rows are
  appended. Copies name the same log file, so a new daily file has nothing to
  be compared with. Replaying a batch after a failure appends nothing twice.
* ``active_users_stream``: distinct listeners and plays per hour. Distinct
  (hour, user) pairs are kept the same way as the de-duplicated rows; play
  counts are written per micro-batch into a partition a replay overwrites.
  The hourly result is an aggregate over those two tables, so late rows count
  in the hour of their timestamp however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.columns import blank_to_null_int, epoch_ms_to_timestamp
from starweave.plans.music import songplays_lake, play_events
from starweave.schemas import LISTEN_LOG
from starweave.sinks.files import write_partitioned
from starweave.sources.tables import read_parquet
from starweave.streaming.common import null_safe_match, path_exists

FACT_WITH_PARTS = ["playid", "start_time", "userid", "level", "songid", "artistid", "sessionid",
                   "location", "user_agent", "year", "month"]


def songplays_stream(log_stream: DataFrame, songs: DataFrame, target: str, checkpoint: str,
                     available_now: bool = True):
    """Start the streaming songplays fact; returns the running query."""
    fact = songplays_lake(log_stream, songs)
    writer = (fact.writeStream.format("parquet").outputMode("append")
              .partitionBy("year", "month").option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)


def read_songplays_sink(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of a streaming songplays sink, in fact column order."""
    return spark.read.parquet(target).select(*FACT_WITH_PARTS)


def _file_day(df: DataFrame) -> DataFrame:
    """Adds the date in the name of each row's log file."""
    date = F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1)
    return df.withColumn("_day", date.try_cast("date"))


def _day_folders(spark: SparkSession, target: str, days: list) -> list[str]:
    """The existing ``_day=`` folders of ``target`` for the given days."""
    folders = []
    for day in days:
        value = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        folder = f"{target}/_day={value}"
        if path_exists(spark, folder):
            folders.append(folder)
    return folders


def _append_new_rows(spark: SparkSession, rows: DataFrame, target: str, key_columns: list[str]) -> None:
    """Append the rows of ``rows`` (partitioned by ``_day``) not already in ``target``.

    Only the day folders the batch touches are read (by path, so the rest of
    the output is not even listed), and rows are compared NULL-safely on all
    key columns. New rows are rebalanced on the day, so each micro-batch adds
    few files per day folder.
    """
    rows = rows.distinct().persist()
    try:
        new = rows
        # The days of one micro-batch: a handful of partition values.
        days = [r["_day"] for r in rows.select("_day").distinct().collect()]
        folders = _day_folders(spark, target, days)
        if folders:
            existing = (spark.read.schema(rows.schema).option("basePath", target)
                        .parquet(*folders))
            new = rows.alias("n").join(existing.alias("o"),
                                       null_safe_match("n", "o", key_columns), "left_anti")
        write_partitioned(new, target, ["_day"], mode="append")
    finally:
        rows.unpersist()


def write_dedup_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Add a micro-batch's log rows not yet in ``target``; replaying a batch
    (after a failure between writing and committing) adds nothing."""
    columns = [f.name for f in LISTEN_LOG.fields] + ["_day"]
    _append_new_rows(batch.sparkSession, _file_day(batch), target, columns)


def dedup_stream(log_stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Start the de-duplicating log stream; returns the running query."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_dedup_batch(batch, batch_id, target)

    writer = (log_stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_dedup_sink(spark: SparkSession, target: str) -> DataFrame:
    """Each distinct log row once, in the log's column order."""
    return read_parquet(spark, target).select(*[f.name for f in LISTEN_LOG.fields])


def _hourly_plays(batch: DataFrame) -> DataFrame:
    plays = play_events(batch).select(
        epoch_ms_to_timestamp(F.col("ts") - F.pmod("ts", F.lit(3_600_000))).alias("hour_start"),
        blank_to_null_int("userId").alias("userid"))
    return plays.where(F.col("userid").isNotNull())


def write_active_users_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Record a micro-batch's plays per hour (replacing that batch's earlier
    counts) and its new (hour, user) pairs; replaying a batch changes nothing."""
    plays = _hourly_plays(batch).persist()
    try:
        counts = (plays.groupBy("hour_start").agg(F.count(F.lit(1)).alias("plays"))
                  .withColumn("batch_id", F.lit(batch_id)))
        write_partitioned(counts, f"{target}/plays", ["batch_id"], replace="dynamic")
        pairs = plays.select("hour_start", "userid").withColumn("_day", F.to_date("hour_start"))
        _append_new_rows(batch.sparkSession, pairs, f"{target}/pairs",
                         ["hour_start", "userid", "_day"])
    finally:
        plays.unpersist()


def active_users_stream(log_stream: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True):
    """Start the hourly active-listener stream; returns the running query."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_active_users_batch(batch, batch_id, target)

    writer = (log_stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_active_users(spark: SparkSession, target: str) -> DataFrame:
    """Per hour with plays: distinct listeners and plays, from the stream's tables."""
    users = (read_parquet(spark, f"{target}/pairs").groupBy("hour_start")
             .agg(F.count(F.lit(1)).alias("users")))
    plays = (read_parquet(spark, f"{target}/plays").groupBy("hour_start")
             .agg(F.sum("plays").alias("plays")))
    hour = F.col("hour_start").cast("timestamp_ntz")
    return (users.join(plays, "hour_start")
            .select(hour.alias("hour_start"), "users", F.col("plays").cast("long").alias("plays")))

