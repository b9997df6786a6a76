"""Running counts of cleaned arrivals per port and arrival day.

A stateful streaming aggregation without a watermark: the state holds one
count per (port, day), a number bounded by ports times days rather than by
records, so a record arriving late still updates its day. The static port list
filters the stream with a broadcast semi-join. Each micro-batch writes the full
current result (complete mode), which a replay simply rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.columns import sas_days_to_date
from starweave.plans.immigration import clean_arrivals
from starweave.sinks.files import write_parquet
from starweave.sources.tables import read_parquet


def arrivals_daily_counts_stream(arrival_stream: DataFrame, ports: DataFrame, target: str,
                                 checkpoint: str, available_now: bool = True):
    """Start the running-count stream; returns the running query."""
    counts = (clean_arrivals(arrival_stream, ports)
              .groupBy("i94port", sas_days_to_date("arrdate").alias("arrival_date"))
              .agg(F.count(F.lit(1)).alias("arrivals")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, target)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_counts(spark: SparkSession, target: str) -> DataFrame:
    return read_parquet(spark, target).select("i94port", "arrival_date", "arrivals")
