"""Streaming jobs: results equal the batch queries, copies arriving in any
order are kept once, restarts neither lose nor repeat rows, late records
update their day."""

from __future__ import annotations

from pyspark.sql import functions as F

from starweave.plans import music
from starweave.plans.immigration import clean_arrivals
from starweave.functions.columns import sas_days_to_date
from starweave.schemas import ARRIVALS, LISTEN_LOG
from starweave.sources.code_lists import port_code_list
from starweave.sources.tables import read_table
from starweave.streaming import arrivals as arrival_streams
from starweave.streaming import music as log_streams
from starweave.streaming.common import file_stream, run_to_end
from tests.compare import normalise


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_dedup_stream_keeps_each_row_once_across_batches_and_restarts(spark, sf_small, scratch):
    log = read_table(spark, sf_small, "listen_log")
    rows = log.orderBy("ts", "file_name", "itemInSession").collect()
    third = len(rows) // 3
    parts = [rows[:third], rows[third:2 * third], rows[2 * third:]]
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    # Copies of early rows arrive again in the second file.
    _land(spark.createDataFrame(parts[0], LISTEN_LOG), src, "f1")
    _land(spark.createDataFrame(parts[1] + parts[0][:50], LISTEN_LOG), src, "f2")
    run_to_end(log_streams.dedup_stream(file_stream(spark, f"{src}/*", LISTEN_LOG), sink, ckpt))
    # Restart with a new file that repeats rows of both earlier files.
    _land(spark.createDataFrame(parts[2] + parts[1][:20] + parts[0][-5:], LISTEN_LOG), src, "f3")
    run_to_end(log_streams.dedup_stream(file_stream(spark, f"{src}/*", LISTEN_LOG), sink, ckpt))
    got = log_streams.read_dedup_sink(spark, sink)
    assert normalise(got.collect()) == normalise(log.distinct().collect())


def test_songplays_stream_equals_batch_fact(spark, sf_small, scratch):
    log = read_table(spark, sf_small, "listen_log")
    songs = read_table(spark, sf_small, "song_files")
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    early = log.where(F.col("file_name") < "log_data/2025/11/")
    _land(early, src, "wave1")
    run_to_end(log_streams.songplays_stream(file_stream(spark, f"{src}/*", LISTEN_LOG), songs,
                                            sink, ckpt))
    first = log_streams.read_songplays_sink(spark, sink).count()
    assert first == music.songplays_lake(early, songs).count()
    _land(log.where(F.col("file_name") >= "log_data/2025/11/"), src, "wave2")
    run_to_end(log_streams.songplays_stream(file_stream(spark, f"{src}/*", LISTEN_LOG), songs,
                                            sink, ckpt))
    # A restart with nothing new adds nothing.
    run_to_end(log_streams.songplays_stream(file_stream(spark, f"{src}/*", LISTEN_LOG), songs,
                                            sink, ckpt))
    got = log_streams.read_songplays_sink(spark, sink)
    assert normalise(got.collect()) == normalise(music.songplays_lake(log, songs).collect())


def test_active_users_stream_equals_batch(spark, sf_small, scratch):
    log = read_table(spark, sf_small, "listen_log")
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    _land(log.where(F.col("file_name") < "log_data/2025/11/"), src, "a")
    _land(log.where(F.col("file_name") >= "log_data/2025/11/"), src, "b")
    run_to_end(log_streams.active_users_stream(
        file_stream(spark, f"{src}/*", LISTEN_LOG), sink, ckpt))
    got = log_streams.read_active_users(spark, sink)
    plays = log_streams._hourly_plays(log)
    want = plays.groupBy("hour_start").agg(F.count_distinct("userid").alias("users"),
                                           F.count(F.lit(1)).alias("plays"))
    assert normalise(got.collect()) == normalise(want.collect())


def test_arrival_counts_stream_updates_late_days(spark, sf_small, scratch):
    arrivals = read_table(spark, sf_small, "arrivals")
    ports = port_code_list(read_table(spark, sf_small, "label_lines"))
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    late = arrivals.where(F.col("i94mon") <= 3)
    _land(arrivals.where(F.col("i94mon") > 3), src, "recent")
    run_to_end(arrival_streams.arrivals_daily_counts_stream(
        file_stream(spark, f"{src}/*", ARRIVALS), ports, sink, ckpt))
    _land(late, src, "late")
    run_to_end(arrival_streams.arrivals_daily_counts_stream(
        file_stream(spark, f"{src}/*", ARRIVALS), ports, sink, ckpt))
    got = arrival_streams.read_daily_counts(spark, sink)
    want = (clean_arrivals(arrivals, ports)
            .groupBy("i94port", sas_days_to_date("arrdate").alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("arrivals")))
    assert normalise(got.collect()) == normalise(want.collect())


def test_replayed_batches_add_nothing(spark, sf_small, scratch):
    log = read_table(spark, sf_small, "listen_log")
    first = log.where(F.col("file_name") < "log_data/2025/11/")
    second = log.where(F.col("file_name") >= "log_data/2025/11/")
    # A batch written, then replayed after a failure before its commit.
    for batch_id, batch in ((0, first), (1, second), (1, second)):
        log_streams.write_dedup_batch(batch, batch_id, f"{scratch}/dedup")
        log_streams.write_active_users_batch(batch, batch_id, f"{scratch}/active")
    got = log_streams.read_dedup_sink(spark, f"{scratch}/dedup")
    assert normalise(got.collect()) == normalise(log.distinct().collect())
    hourly = log_streams.read_active_users(spark, f"{scratch}/active")
    plays = log_streams._hourly_plays(log)
    want = plays.groupBy("hour_start").agg(F.count_distinct("userid").alias("users"),
                                           F.count(F.lit(1)).alias("plays"))
    assert normalise(hourly.collect()) == normalise(want.collect())
