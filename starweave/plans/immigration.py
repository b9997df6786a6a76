"""The immigration model: traveller arrivals joined to city temperatures.

Arrival records are kept when their port is in the curated port list. City
temperature readings lose rows without a temperature and keep one reading per
city and country. Each city is linked to the first port (in list order) whose
label contains the city's name, ignoring case; linked readings form the weather
dimension, and arrivals joined to it on the port form the fact.

Scale notes: code lists are fixed files, so they are broadcast behind a size
check. The port filter is a broadcast semi-join, the link a join by equality with
the parts of all port labels, and the fact joins two sides that are each narrowed
and de-duplicated first. One port may hold a large share
of the arrivals; every aggregation here is partial before its shuffle, and the
fact's join key side is de-duplicated, so no task receives that port's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.functions.columns import code_text, is_missing, sas_days_to_date
from starweave.operators.cleaning import add_row_id, drop_missing, first_per_key
from starweave.operators.lookups import (
    bounded_broadcast,
    decode,
    decode_in,
    first_containing,
    keep_listed,
    keyed_lookup,
    label_parts,
)
from starweave.operators.profile import distinct_values, null_profile, take_first
from starweave.sources.code_lists import label_code_lists, port_code_list
from starweave.sources.tables import read_table

# The visa categories appear only inside a comment of the label file, so they
# are a fixed lookup: 1 Business, 2 Pleasure, 3 Student.
VISA_LABELS = {1: "Business", 2: "Pleasure", 3: "Student"}

# Port codes that must never reach the star tables.
FORBIDDEN_PORTS = ("XXX", "UNK")

IMMIGRATION_COLUMNS = ["i94port", "i94cit", "i94mode", "i94visa", "i94bir", "arrdate",
                       "i94mon", "i94yr", "depdate"]
WEATHER_COLUMNS = ["i94port", "AverageTemperature", "City", "Country", "Latitude", "Longitude"]


# Builders -----------------------------------------------------------------------

def clean_arrivals(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """Arrivals whose ``i94port`` is a code of the port list (exact match).

    All columns and repeated records are kept.
    """
    return keep_listed(arrivals, "i94port", ports)


def clean_weather(readings: DataFrame) -> DataFrame:
    """Drop readings without a temperature (NULL or 'NaN'), then keep one per
    (City, Country): the earliest ``dt``, ties broken by temperature, its
    uncertainty, latitude and longitude as text, NULL first."""
    usable = drop_missing(readings, "AverageTemperature")
    return first_per_key(
        usable, ["City", "Country"],
        ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "Latitude", "Longitude"])


def city_port_link(readings: DataFrame, ports: DataFrame) -> DataFrame:
    """Each distinct non-NULL City with the first port whose label contains it.

    No word boundaries and no country check, so a short name can match inside
    a longer label; empty names and names in no label give NULL.
    """
    return first_containing(readings, "City", ports, out="i94port")


def weather_dim(clean_readings: DataFrame, ports: DataFrame) -> DataFrame:
    """Cleaned readings whose city links to a port, with that port."""
    links = label_parts(ports, "i94port")
    return clean_readings.join(links, F.lower("City") == F.col("part")).select(*WEATHER_COLUMNS)


def immigration_dim(clean: DataFrame) -> DataFrame:
    """Nine columns of every cleaned arrival, repeated records kept."""
    return clean.select(*IMMIGRATION_COLUMNS)


def arrival_weather_fact(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Distinct (port, arrival day, visa, mode, temperature) combinations of
    arrivals joined to their port's weather rows, with a unique id and the
    arrival date as ISO text.

    Both sides are narrowed to the output columns and de-duplicated before the
    join. Because the join key is one of the output columns, the joined rows are
    then already distinct, and the join never sees an arrival twice.
    """
    arrivals = clean.select("i94port", F.col("arrdate").alias("Arrival_Date"),
                            F.col("i94visa").alias("Visa"), F.col("i94mode").alias("Mode")).distinct()
    temps = weather.select("i94port", "AverageTemperature").distinct()
    fact = arrivals.join(temps, "i94port")
    fact = add_row_id(fact, "Id")
    return fact.withColumn(
        "Arrival_Date_dt", sas_days_to_date("Arrival_Date").cast("string"))


def decode_arrivals(arrivals: DataFrame, codes: DataFrame) -> DataFrame:
    """Readable labels for each arrival's port, citizenship, residence, mode,
    state and visa codes; one row per arrival.

    Numeric codes match as integer text. A state code that is NULL or not in the
    state list gets the catch-all label of code '99'. Labels are returned even
    for codes flagged not valid.
    """
    lookup = keyed_lookup(codes)
    out = arrivals.select("cicid", "i94port", "i94cit", "i94res", "i94mode", "i94addr", "i94visa")
    out = decode_in(out, lookup, "$i94prtl", F.col("i94port"), "port_label")
    out = decode_in(out, lookup, "i94cntyl", code_text("i94cit"), "citizenship_label")
    out = decode_in(out, lookup, "i94cntyl", code_text("i94res"), "residence_label")
    out = decode_in(out, lookup, "i94model", code_text("i94mode"), "mode_label")
    out = decode_in(out, lookup, "i94addrl", F.col("i94addr"), "_state")
    # Unknown states take the label of the catch-all code; the key is only set
    # where the first lookup missed, so this is an ordinary equi-join.
    out = decode_in(out, lookup, "i94addrl", F.when(F.col("_state").isNull(), F.lit("99")),
                    "_state_other")
    visa = F.lit(None).cast("string")
    for code, label in sorted(VISA_LABELS.items(), reverse=True):
        visa = F.when(F.col("i94visa") == float(code), F.lit(label)).otherwise(visa)
    return out.select(
        "cicid", "port_label", "citizenship_label", "residence_label", "mode_label",
        F.coalesce("_state", "_state_other").alias("state_label"), visa.alias("visa_label"))


# Analyses ------------------------------------------------------------------------

def mode_popularity(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Cleaned arrivals per transport mode (NULL its own row), with the mode's label."""
    counts = immigration_dim(clean).groupBy("i94mode").agg(F.count(F.lit(1)).alias("arrivals"))
    modes = codes.where(F.col("format") == "i94model").select("ordinal", "code", "label")
    out = decode(counts, code_text("i94mode"), modes, "mode_label")
    return out.select("i94mode", "mode_label", "arrivals")


def arrivals_by_port_month(clean: DataFrame, ports: DataFrame) -> DataFrame:
    """Cleaned arrivals per (port, year, month), with the port's label."""
    counts = clean.groupBy("i94port", "i94yr", "i94mon").agg(F.count(F.lit(1)).alias("arrivals"))
    out = decode(counts, F.col("i94port"), ports, "label")
    return out.select("i94port", "i94yr", "i94mon", "label", "arrivals")


def arrivals_by_citizenship(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Cleaned arrivals per citizenship code (NULL included), with label and validity."""
    counts = clean.groupBy("i94cit").agg(F.count(F.lit(1)).alias("arrivals"))
    countries = codes.where(F.col("format") == "i94cntyl").select("ordinal", "code", "label",
                                                                  "is_valid")
    out = decode(counts, code_text("i94cit"), countries, "country", valid_as="is_valid")
    return out.select("i94cit", "country", "is_valid", "arrivals")


def visa_mix_by_port(clean: DataFrame) -> DataFrame:
    """Per port: arrivals with visa 1, 2 and 3, all others, and the total."""
    v = F.col("i94visa")
    return clean.groupBy("i94port").agg(
        F.count_if(v == 1.0).alias("business"), F.count_if(v == 2.0).alias("pleasure"),
        F.count_if(v == 3.0).alias("student"),
        F.count_if(~v.isin(1.0, 2.0, 3.0) | v.isNull()).alias("other"),
        F.count(F.lit(1)).alias("total"))


def arrivals_by_state_month(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Cleaned arrivals per destination state code and arrival month, with the
    state's label; NULL or unlisted codes take the catch-all label of '99'."""
    counts = clean.groupBy("i94addr", "i94yr", "i94mon").agg(F.count(F.lit(1)).alias("arrivals"))
    lookup = keyed_lookup(codes)
    out = decode_in(counts, lookup, "i94addrl", F.col("i94addr"), "_state")
    out = decode_in(out, lookup, "i94addrl", F.when(F.col("_state").isNull(), F.lit("99")),
                    "_state_other")
    return out.select("i94addr", F.coalesce("_state", "_state_other").alias("state_label"),
                      "i94yr", "i94mon", "arrivals")


def port_weather_coverage(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """How much of the cleaned arrivals the arrival-weather fact can cover: ports
    and arrivals in total and at ports with at least one weather row."""
    counts = clean.groupBy("i94port").agg(F.count(F.lit(1)).alias("n"))
    covered = weather.select("i94port").distinct().withColumn("_covered", F.lit(True))
    joined = counts.join(covered, "i94port", "left")
    has = F.col("_covered").isNotNull()
    out = joined.agg(
        F.count(F.lit(1)).alias("ports"), F.count_if(has).alias("ports_with_weather"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("arrivals"),
        F.coalesce(F.sum(F.when(has, F.col("n"))), F.lit(0)).cast("long")
        .alias("arrivals_with_weather"))
    return out.withColumn("share", F.try_divide(F.col("arrivals_with_weather").cast("double"),
                                                F.col("arrivals").cast("double")))


def arrivals_kept(arrivals: DataFrame, ports: DataFrame) -> DataFrame:
    """One row: arrival rows before and after the port filter, in one pass.

    Arrivals are left-joined to the de-duplicated, broadcast port codes with a
    match flag, so one aggregation counts all rows and the rows kept.
    """
    codes = bounded_broadcast(ports.select(F.col("code").alias("_code")).distinct()
                              .withColumn("_listed", F.lit(True)))
    flagged = arrivals.select("i94port").join(codes, F.col("i94port") == F.col("_code"), "left")
    return flagged.agg(F.count(F.lit(1)).alias("before"),
                       F.count_if(F.col("_listed").isNotNull()).alias("after"))


def readings_kept(readings: DataFrame) -> DataFrame:
    """One row: readings before and after cleaning, in one pass.

    Cleaning keeps one row per (City, Country) with a usable reading, so the
    kept count is the number of such distinct pairs.
    """
    usable = ~is_missing("AverageTemperature", readings.schema["AverageTemperature"].dataType)
    return readings.agg(F.count(F.lit(1)).alias("before"),
                        F.count_distinct(F.when(usable, F.struct("City", "Country"))).alias("after"))


def port_airports(ports: DataFrame, airports: DataFrame) -> DataFrame:
    """Airfields in each curated port's city: one row per (port, airfield)
    whose municipality equals the port label's city (the text before its first
    comma), ignoring case and surrounding spaces, with the airfield's
    coordinates as numbers (``coordinates`` holds "longitude, latitude").
    Cities of the same name elsewhere match as well: port labels and airfields
    write regions differently, so the airfield's country and region are
    returned for the reader to choose by.

    An equi-join on the upper-cased city; the port list is a fixed file and is
    broadcast after its size check.
    """
    city = F.upper(F.trim(F.regexp_extract("label", r"^([^,]*)", 1)))
    listed = bounded_broadcast(ports.select("code", city.alias("_city")))
    fields = airports.select(
        F.upper(F.trim("municipality")).alias("_place"), "ident", "name", "type", "iata_code",
        "iso_country", "iso_region",
        F.trim(F.get(F.split("coordinates", ","), 0)).try_cast("double").alias("longitude"),
        F.trim(F.get(F.split("coordinates", ","), 1)).try_cast("double").alias("latitude"))
    return (listed.join(fields, F.col("_city") == F.col("_place"))
            .select(F.col("code").alias("i94port"), F.col("_city").alias("city"), "ident",
                    "name", "type", "iata_code", "iso_country", "iso_region", "longitude", "latitude"))


def _both_days(df: DataFrame) -> DataFrame:
    a, d = F.col("arrdate"), F.col("depdate")
    return df.where(a.isNotNull() & d.isNotNull() & ~F.isnan(a) & ~F.isnan(d))


def stay_length_by_visa(clean: DataFrame) -> DataFrame:
    """Per visa category: stays with a valid departure, mean and longest stay in days."""
    stays = _both_days(clean).where(F.col("depdate") >= F.col("arrdate"))\
        .withColumn("_days", F.col("depdate") - F.col("arrdate"))
    return stays.groupBy("i94visa").agg(F.count(F.lit(1)).alias("stays"),
                                        F.avg("_days").alias("mean_days"),
                                        F.max("_days").alias("max_days"))


def stay_length_by_port(clean: DataFrame) -> DataFrame:
    """Per port: stays with a valid departure, mean and longest stay in days,
    and the approximate median and 90th-percentile stay.

    Quantiles come from mergeable summaries (a returned value's rank is within
    1/10,000 of the port's stays of the exact rank), so a port holding a large
    share of arrivals never gathers its rows in one task.
    """
    stays = _both_days(clean).where(F.col("depdate") >= F.col("arrdate"))\
        .withColumn("_days", F.col("depdate") - F.col("arrdate"))
    q = F.percentile_approx("_days", [0.5, 0.9], 10_000)
    out = stays.groupBy("i94port").agg(
        F.count(F.lit(1)).alias("stays"), F.avg("_days").alias("mean_days"),
        F.max("_days").alias("max_days"), q.alias("_q"))
    return out.select("i94port", "stays", "mean_days", "max_days",
                      F.col("_q")[0].alias("p50_days"), F.col("_q")[1].alias("p90_days"))


def departure_before_arrival(arrivals: DataFrame) -> DataFrame:
    """One row: records departing before they arrived, and all records."""
    a, d = F.col("arrdate"), F.col("depdate")
    bad = a.isNotNull() & d.isNotNull() & ~F.isnan(a) & ~F.isnan(d) & (d < a)
    return arrivals.agg(F.count_if(bad).alias("violations"), F.count(F.lit(1)).alias("rows"))


def ports_without_weather(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Ports with cleaned arrivals but no weather row, and their arrival counts:
    the arrivals the fact loses."""
    counts = clean.groupBy("i94port").agg(F.count(F.lit(1)).alias("arrivals"))
    return counts.join(weather.select("i94port").distinct(), "i94port", "left_anti")


def arrival_temperature_correlation(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Pearson correlation, across ports, of arrivals and mean linked temperature.

    Only ports present in both tables count. r is NULL with fewer than two
    ports or a constant series, never an error. Temperatures are averaged as
    decimals, so equal means are equal.
    """
    counts = clean.groupBy("i94port").agg(F.count(F.lit(1)).cast("double").alias("arrivals"))
    temps = weather.groupBy("i94port").agg(
        F.avg(F.col("AverageTemperature").try_cast("decimal(20,10)")).cast("double").alias("temperature"))
    ports = counts.join(temps, "i94port")
    spread = F.stddev_samp("arrivals") * F.stddev_samp("temperature")
    return ports.agg(F.count(F.lit(1)).alias("ports"),
                     F.try_divide(F.covar_samp("arrivals", "temperature"), spread).alias("r"))\
        .select("ports", F.when(F.col("ports") >= 2, F.col("r")).alias("r"))


def arrivals_by_airline_month(clean: DataFrame) -> DataFrame:
    """Arrivals per airline and arrival month, and the share that came through
    the airline's busiest port of that month (ties to the first port code)."""
    by_port = clean.groupBy("airline", "i94yr", "i94mon", "i94port").agg(F.count(F.lit(1)).alias("n"))
    busiest = F.min(F.struct((-F.col("n")).alias("less"), "i94port"))
    return (by_port.groupBy("airline", "i94yr", "i94mon").agg(F.sum("n").alias("arrivals"), busiest.alias("b"))
            .select("airline", "i94yr", "i94mon", "arrivals", F.col("b.i94port").alias("busiest_port"),
                    (-F.col("b.less") / F.col("arrivals")).alias("share")))


def visitors_present_daily(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Arrivals, departures and visitors present per destination state, on each
    day on which someone bound for the state arrived or left.

    A visitor without a known departure stays. Records that leave before they
    arrive, or whose arrival day is unknown, are left out. States not in the
    code list count as '99'. Records first shrink to one row per state and day,
    so the running total is over days, not over visitors.
    """
    def day(column: str) -> Column:
        return F.when(~F.isnan(column) & (F.col(column) != 0), F.floor(column).cast("int"))
    states = (codes.where(F.col("format") == "i94addrl").select(F.col("code").alias("i94addr")).distinct()
              .withColumn("state", F.col("i94addr")))
    stays = (clean.select("i94addr", day("arrdate").alias("came"), day("depdate").alias("left"))
             .where(F.col("came").isNotNull() & (F.col("left").isNull() | (F.col("left") >= F.col("came"))))
             .join(states, "i94addr", "left").withColumn("state", F.coalesce("state", F.lit("99"))))
    moves = stays.select("state", F.explode(F.array(
        F.struct(F.col("came").alias("day"), F.lit(1).alias("came")),
        F.struct(F.col("left").alias("day"), F.lit(0).alias("came")))).alias("m")).where("m.day IS NOT NULL")
    days = moves.groupBy("state", "m.day").agg(
        F.sum("m.came").alias("arrived"), F.sum(1 - F.col("m.came")).alias("departed"))
    so_far = Window.partitionBy("state").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("state", F.date_add(F.lit("1960-01-01").cast("date"), F.col("day")).alias("day"),
                       "arrived", "departed",
                       F.sum(F.col("arrived") - F.col("departed")).over(so_far).alias("present"))


# Jobs over the raw tables ---------------------------------------------------------

def _ports(spark: SparkSession, root: str) -> DataFrame:
    return port_code_list(read_table(spark, root, "label_lines"))


def _codes(spark: SparkSession, root: str) -> DataFrame:
    return label_code_lists(read_table(spark, root, "label_lines"))


def _clean_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return clean_arrivals(read_table(spark, root, "arrivals"), _ports(spark, root))


def _weather(spark: SparkSession, root: str) -> DataFrame:
    return weather_dim(clean_weather(read_table(spark, root, "city_temps")), _ports(spark, root))


def port_code_list_job(spark: SparkSession, root: str) -> DataFrame:
    return _ports(spark, root)


def label_code_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return _codes(spark, root)


def clean_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return _clean_arrivals(spark, root)


def clean_weather_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_weather(read_table(spark, root, "city_temps"))


def city_port_link_job(spark: SparkSession, root: str) -> DataFrame:
    return city_port_link(read_table(spark, root, "city_temps"), _ports(spark, root))


def weather_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return _weather(spark, root)


def immigration_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return immigration_dim(_clean_arrivals(spark, root))


def arrival_weather_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return arrival_weather_fact(_clean_arrivals(spark, root), _weather(spark, root))


def arrival_code_decode_job(spark: SparkSession, root: str) -> DataFrame:
    return decode_arrivals(read_table(spark, root, "arrivals"), _codes(spark, root))


def mode_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    return mode_popularity(_clean_arrivals(spark, root), _codes(spark, root))


def arrivals_by_port_month_job(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_port_month(_clean_arrivals(spark, root), _ports(spark, root))


def arrivals_by_citizenship_job(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_citizenship(_clean_arrivals(spark, root), _codes(spark, root))


def visa_mix_by_port_job(spark: SparkSession, root: str) -> DataFrame:
    return visa_mix_by_port(_clean_arrivals(spark, root))


def stay_length_by_visa_job(spark: SparkSession, root: str) -> DataFrame:
    return stay_length_by_visa(_clean_arrivals(spark, root))


def arrivals_by_airline_month_job(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_airline_month(_clean_arrivals(spark, root))


def visitors_present_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return visitors_present_daily(_clean_arrivals(spark, root), _codes(spark, root))


def stay_length_by_port_job(spark: SparkSession, root: str) -> DataFrame:
    return stay_length_by_port(_clean_arrivals(spark, root))


def departure_before_arrival_count_job(spark: SparkSession, root: str) -> DataFrame:
    return departure_before_arrival(read_table(spark, root, "arrivals"))


def ports_without_weather_job(spark: SparkSession, root: str) -> DataFrame:
    return ports_without_weather(_clean_arrivals(spark, root), _weather(spark, root))


def arrival_temperature_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return arrival_temperature_correlation(_clean_arrivals(spark, root), _weather(spark, root))


def arrivals_by_state_month_job(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_state_month(_clean_arrivals(spark, root), _codes(spark, root))


def port_weather_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return port_weather_coverage(_clean_arrivals(spark, root), _weather(spark, root))


def arrivals_null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(read_table(spark, root, "arrivals"))


def mode_distinct_values_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_values(read_table(spark, root, "arrivals"), "i94mode")


def arrivals_preview_job(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    cols = ["cicid", "i94port", "arrdate", "i94mode", "i94visa"]
    return take_first(read_table(spark, root, "arrivals").select(*cols), n, cols)


def port_airports_job(spark: SparkSession, root: str) -> DataFrame:
    return port_airports(_ports(spark, root), read_table(spark, root, "airport_codes"))


def airport_codes_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airport_codes")
