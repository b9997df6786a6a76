"""Reports that set cleaned arrivals beside their permitted stay and the usual weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.columns import code_text, sas_days_to_date
from starweave.operators.lookups import decode, label_parts
from starweave.plans.immigration import clean_arrivals
from starweave.sources.code_lists import label_code_lists, port_code_list
from starweave.sources.tables import read_table

# A finite decimal number as text; casts alone would also take 'Infinity' or '1d'.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def overstays_by_citizenship(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Per country of citizenship: visits with a permitted last day, visitors who
    left after it, and those without a recorded departure.

    Leaving on the last day is in time. Visits without such a day ('D/S' or no
    real date) are left out.
    """
    until = F.when(F.col("dtaddto").rlike(r"^\d{8}$"), F.try_to_date("dtaddto", "MMddyyyy"))
    left = sas_days_to_date("depdate")
    visits = clean.select("i94cit", until.alias("until"), left.alias("left")).where("until IS NOT NULL")
    counts = visits.groupBy("i94cit").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("left") > F.col("until")).alias("overstayed"),
        F.count_if(F.col("left").isNull()).alias("no_departure"))
    countries = codes.where(F.col("format") == "i94cntyl").select("ordinal", "code", "label")
    share = F.try_divide(F.col("overstayed").cast("double"), (F.col("visits") - F.col("no_departure")).cast("double"))
    return decode(counts, code_text("i94cit"), countries, "country").select(
        "i94cit", "country", "visits", "overstayed", "no_departure", share.alias("share"))


def arrivals_temperature_by_month(clean: DataFrame, readings: DataFrame, ports: DataFrame) -> DataFrame:
    """Each port's arrivals per month beside the mean of all readings that its
    linked cities have for that calendar month, whatever the year.

    Repeated readings count once. Both sides shrink to a row per port and month
    before they meet.
    """
    usable = readings.where(F.col("AverageTemperature").rlike(NUMBER) & F.col("dt").rlike(r"^\d{4}-\d\d-\d\d$"))
    usable = usable.distinct().select(
        "City", F.month(F.try_to_date("dt", "yyyy-MM-dd")).cast("double").alias("i94mon"),
        F.col("AverageTemperature").try_cast("double").alias("degrees"))
    usable = usable.where(F.col("i94mon").isNotNull() & (F.abs("degrees") < float("inf")))
    usual = (usable.join(label_parts(ports, "i94port"), F.lower("City") == F.col("part")).groupBy("i94port", "i94mon")
             .agg(F.count(F.lit(1)).alias("readings"), F.avg("degrees").alias("temperature")))
    arrivals = clean.groupBy("i94port", "i94yr", "i94mon").agg(F.count(F.lit(1)).alias("arrivals"))
    return arrivals.join(usual, ["i94port", "i94mon"]).select(
        "i94port", "i94yr", "i94mon", "arrivals", "readings", "temperature")


# Jobs over the raw tables ---------------------------------------------------------

def _clean(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    ports = port_code_list(read_table(spark, root, "label_lines"))
    return clean_arrivals(read_table(spark, root, "arrivals"), ports), ports


def overstays_by_citizenship_job(spark: SparkSession, root: str) -> DataFrame:
    clean, _ = _clean(spark, root)
    return overstays_by_citizenship(clean, label_code_lists(read_table(spark, root, "label_lines")))


def arrivals_temperature_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    clean, ports = _clean(spark, root)
    return arrivals_temperature_by_month(clean, read_table(spark, root, "city_temps"), ports)
