"""Lossless JSON input, comments in code lists, month slices, schema changes and time zones.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from starweave.plans import checks
from starweave.plans.immigration import arrival_temperature_correlation, arrival_weather_fact
from starweave.sources.code_lists import label_code_lists, read_label_lines
from starweave.sources.tables import read_log_json, read_table
from starweave.streaming.music import _hourly_plays


def _log_file(scratch, lines):
    folder = os.path.join(scratch, "log_data", "2025", "11")
    os.makedirs(folder)
    with open(os.path.join(folder, "2025-11-01-events.json"), "w") as f:
        f.write("\n".join(lines))
    return os.path.join(scratch, "log_data")


def test_quoted_and_blank_numbers_keep_their_value(spark, scratch):
    path = _log_file(scratch, [json.dumps({"sessionId": "583", "ts": "1762000000000", "length": ""}),
                               json.dumps({"sessionId": 7, "ts": 5, "length": 1.5})])
    rows = {r["sessionId"]: (r["ts"], r["length"]) for r in read_log_json(spark, path).collect()}
    assert rows == {583: (1762000000000, None), 7: (5, 1.5)}


@pytest.mark.parametrize("line", ['{"sessionId": "many"}', '{"sessionId": 5'])
def test_unusable_json_raises(spark, scratch, line):
    with pytest.raises(Exception):
        read_log_json(spark, _log_file(scratch, [line])).collect()


def test_comments_do_not_nest(spark, scratch):
    path = os.path.join(scratch, "labels.sas")
    with open(path, "w") as f:
        f.write("/* lists /* old note */\r\nvalue abc\r\n 1 = 'ONE'\r\n*/ 2 = 'TWO'\r\n/* 3 = 'X'\r\n /* */ 4 = 'FOUR'\r\n")
    got = label_code_lists(read_label_lines(spark, path, "sas_labels")).collect()
    assert [(r["format"], r["code"]) for r in got if r["code"] != "2"] == [("abc", "1"), ("abc", "4")]


def test_schema_check_sees_changed_files(spark, sf_small, scratch):
    for name in ("arrivals", "city_temps", "label_lines"):
        rows = read_table(spark, sf_small, name)
        if name == "arrivals":
            rows = rows.drop("i94cit").withColumn("i94mode", F.col("i94mode").cast("string"))
        rows.write.parquet(f"{scratch}/{name}.parquet")
    failed = {(r["column_name"], r["actual_type"]) for r in checks.schema_job(spark, scratch).collect()
              if not r["passed"]}
    assert ("i94cit", None) in failed and any(t == "string" for _, t in failed)
    with pytest.raises(ValueError):
        read_table(spark, scratch, "arrivals")


def test_equal_mean_temperatures_are_a_constant_series(spark):
    clean = spark.createDataFrame([("A",), ("A",), ("B",)], "i94port string")
    weather = spark.createDataFrame([("A", "0.1")] * 3 + [("B", "0.1")], "i94port string, AverageTemperature string")
    assert arrival_temperature_correlation(clean, weather).collect()[0]["r"] is None


@pytest.mark.parametrize("zone", ["America/New_York", "Pacific/Apia"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        clean = spark.createDataFrame([("A", 18991.0, 1.0, 1.0)], "i94port string, arrdate double, i94visa double, i94mode double")
        weather = spark.createDataFrame([("A", "1")], "i94port string, AverageTemperature string")
        assert arrival_weather_fact(clean, weather).collect()[0]["Arrival_Date_dt"] == "2011-12-30"
        plays = spark.createDataFrame([("NextSong", 1741487400000, "5")], "page string, ts long, userId string")
        hour = _hourly_plays(plays).select(F.col("hour_start").cast("string").alias("h")).collect()[0]["h"]
        assert hour == "2025-03-09 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
