"""The immigration star, brought up to date with one week of filed arrivals at a time.

A batch holds the arrivals filed in one week. Its cleaned rows become the week's
own folder of the immigration table, and the fact gains only the combinations
that it doesn't hold yet, so rows keep their ids and a batch can be run again
without harm. The weather table doesn't depend on arrivals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.plans import immigration as imm
from starweave.schemas import ARRIVAL_FACT, IMMIGRATION_DIM, WEATHER_DIM
from starweave.session import input_tag, job_dir
from starweave.sinks.files import write_parquet
from starweave.sources.code_lists import port_code_list
from starweave.sources.tables import read_parquet, read_table

COMBINATION = ["i94port", "Arrival_Date", "Visa", "Mode", "AverageTemperature"]
STATS = "week_start date, arrivals bigint, cleaned bigint, fact_added bigint, fact_rows bigint"


def filing_week(filed: str = "dtadfile") -> Column:
    """The Monday of the week in which a record was filed; NULL without a real yyyyMMdd date."""
    day = F.when(F.col(filed).rlike(r"^\d{8}$"), F.try_to_date(filed, "yyyyMMdd"))
    return F.date_trunc("week", day).cast("date")


def _filed_in(week: dt.date | None) -> Column:
    """Rows of one batch. The plain comparison of a dated batch reaches the Parquet scan."""
    if week is None:
        return filing_week().isNull()
    text = [f"{day:%Y%m%d}" for day in (week, week + dt.timedelta(days=6))]
    return F.col("dtadfile").between(*text) & (filing_week() == F.lit(week))


class WeeklyStar:
    """The three tables of a star under ``target`` and the batches that fill them."""

    def __init__(self, spark: SparkSession, arrivals: DataFrame, readings: DataFrame, label_lines: DataFrame,
                 target: str):
        self.spark, self.arrivals, self.root = spark, arrivals, target.rstrip("/")
        ports = port_code_list(label_lines)
        self.clean = imm.clean_arrivals(arrivals, ports)
        self.all_weather = imm.weather_dim(imm.clean_weather(readings), ports)

    def fact(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.root}/fact", ARRIVAL_FACT)

    def immigration(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.root}/immigration").select(*IMMIGRATION_DIM.fieldNames())

    def weather(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.root}/weather", WEATHER_DIM)

    def start(self) -> None:
        """Write the weather table and empty the other two."""
        write_parquet(self.all_weather, f"{self.root}/weather")
        nothing = self.clean.limit(0)
        write_parquet(imm.immigration_dim(nothing), f"{self.root}/immigration")
        write_parquet(imm.arrival_weather_fact(nothing, self.weather()), f"{self.root}/fact")

    def add_week(self, week: dt.date | None) -> tuple[int, int, int, int]:
        """Add one batch; returns its rows, its cleaned rows, the fact rows it added and all fact rows."""
        folder = f"{self.root}/immigration/week_start={week or 'undated'}"
        write_parquet(imm.immigration_dim(self.clean.where(_filed_in(week))), folder)
        batch = read_parquet(self.spark, folder, IMMIGRATION_DIM)
        fact = self.fact()
        before = fact.agg(F.count(F.lit(1)).alias("rows"), F.max("Id").alias("last")).first()
        rows = imm.arrival_weather_fact(batch, self.weather())
        known = fact.select(*COMBINATION)
        new = rows.join(known, [rows[c].eqNullSafe(known[c]) for c in COMBINATION], "left_anti")
        first_id = 0 if before["last"] is None else before["last"] + 1
        write_parquet(new.withColumn("Id", F.monotonically_increasing_id() + first_id), f"{self.root}/fact", mode="append")
        after = self.fact().count()
        return (self.arrivals.where(_filed_in(week)).count(), batch.count(),
                after - before["rows"], after)

    def weeks(self) -> list[dt.date | None]:
        """All batches in the order they run in, the undated one first. One value per week reaches the driver."""
        found = self.arrivals.select(filing_week().alias("week")).distinct().orderBy(F.asc_nulls_first("week"))
        return [r["week"] for r in found.collect()]


def update_weekly(star: WeeklyStar, weeks: Sequence[dt.date | None] | None = None) -> DataFrame:
    """Run batches in order and report on each: by default all, from empty tables,
    else the given weeks (their Mondays) on top of what is there."""
    if weeks is None:
        star.start()
        weeks = star.weeks()
    return star.spark.createDataFrame([(week, *star.add_week(week)) for week in weeks], STATS)


def immigration_star_weekly_update_job(spark: SparkSession, root: str) -> DataFrame:
    tables = [read_table(spark, root, name) for name in ("arrivals", "city_temps", "label_lines")]
    return update_weekly(WeeklyStar(spark, *tables, job_dir(spark, "immigration", "weekly", input_tag(root))))
