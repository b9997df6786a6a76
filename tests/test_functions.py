"""Edge cases of the column functions, cleaning operators and lookups, on
small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starweave.functions.columns import (
    blank_to_null_int,
    calendar_parts,
    code_text,
    epoch_ms_to_timestamp,
    is_missing,
    play_id,
    sas_days_to_date,
    whole_units,
)
from starweave.operators.cleaning import add_row_id
from starweave.operators.lookups import first_containing
from starweave.plans import immigration as imm
from starweave.plans import music
from starweave.schemas import LISTEN_LOG, SONG_FILES
from starweave.sources.code_lists import label_code_lists, port_code_list


def test_epoch_ms_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1542241826796,), (-1,), (None,)], "ts long")
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r[0] for r in df.select(epoch_ms_to_timestamp("ts")).collect()]
        assert got == [dt.datetime(2018, 11, 15, 0, 30, 26), dt.datetime(1969, 12, 31, 23, 59, 59), None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_parts_sunday_zero_and_iso_week(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 4, 5),), (dt.datetime(2018, 12, 31, 23),),
                                (dt.datetime(2025, 12, 29, 0),)], "t timestamp_ntz")
    rows = df.select(*calendar_parts("t")).collect()
    assert rows[0]["weekday"] == 0
    assert (rows[1]["weekday"], rows[1]["week"], rows[1]["year"]) == (1, 1, 2018)
    assert (rows[2]["week"], rows[2]["year"]) == (1, 2025)


def test_play_id_hash(spark):
    df = spark.createDataFrame([(583, dt.datetime(2018, 11, 15, 0, 30, 26)),
                                (None, dt.datetime(2018, 11, 15, 0, 30, 26))],
                               "s int, t timestamp_ntz")
    got = [r[0] for r in df.select(play_id("s", "t")).collect()]
    assert got == ["45e2cfb71b70ebd41a99a6d167525e00", None]


def test_sas_days(spark):
    df = spark.createDataFrame([(0.0,), (None,), (float("nan"),), (-1.0,), (20548.9,), (20548.0,)],
                               "d double")
    got = [r[0] for r in df.select(sas_days_to_date("d")).collect()]
    assert got == [None, None, None, dt.date(1959, 12, 31), dt.date(2016, 4, 4), dt.date(2016, 4, 4)]


def test_code_text(spark):
    df = spark.createDataFrame([(7.0,), (7.5,), (float("nan"),), (None,), (1e300,)], "c double")
    assert [r[0] for r in df.select(code_text("c")).collect()] == ["7", None, None, None, None]


def test_blank_ids(spark):
    df = spark.createDataFrame([("",), ("  ",), ("39",), (None,)], "u string")
    assert [r[0] for r in df.select(blank_to_null_int("u")).collect()] == [None, None, 39, None]
    bad = spark.createDataFrame([("x",)], "u string")
    with pytest.raises(Exception, match="not an integer id"):
        bad.select(blank_to_null_int("u")).collect()


def test_whole_units_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(218.6,), (219.4,), (2.5,), (-2.5,), (None,)], "x double")
    got = [None if r[0] is None else int(r[0]) for r in df.select(whole_units("x")).collect()]
    assert got == [219, 219, 3, -3, None]


def test_is_missing_by_type(spark):
    df = spark.createDataFrame([("ABC", 1.0), ("NaN", float("nan")), (None, None)], "s string, d double")
    row = df.agg(F.count_if(is_missing("s", df.schema["s"].dataType)).alias("s"),
                 F.count_if(is_missing("d", df.schema["d"].dataType)).alias("d")).first()
    assert (row["s"], row["d"]) == (2, 2)


def test_first_per_key_ignores_order_and_partitioning(spark):
    rows = [("2000-01-01", None, "C", "X"), ("2000-02-01", "NaN", "C", "X"),
            ("2000-03-01", "3.5", "C", "X"), ("2000-04-01", "9.5", "C", "X"),
            ("2000-03-01", "1.0", "D", None), ("2000-03-01", "0.5", "D", None)]
    schema = ("dt string, AverageTemperature string, City string, Country string")
    for parts in (1, 3):
        df = spark.createDataFrame(rows, schema).repartition(parts)
        df = df.withColumn("AverageTemperatureUncertainty", F.lit(None).cast("string"))\
            .withColumn("Latitude", F.lit("1N")).withColumn("Longitude", F.lit("1E"))
        got = {(r["City"], r["Country"]): r["AverageTemperature"]
               for r in imm.clean_weather(df).collect()}
        assert got == {("C", "X"): "3.5", ("D", None): "0.5"}


def test_first_containing_label_in_list_order(spark):
    codes = spark.createDataFrame([(1, "NAL", "NEW ALTON, ZZ"), (2, "ALT", "ALTON, ZZ"),
                                   (3, "OSK", "OSKVALE, QQ")], "ordinal int, code string, label string")
    cities = spark.createDataFrame([("Alton",), ("Zed",), (None,), ("",), ("oskvale",)], "City string")
    got = {r["City"]: r["code"] for r in first_containing(cities, "City", codes).collect()}
    assert got == {"Alton": "NAL", "Zed": None, "": None, "oskvale": "OSK"}


def _lines(spark, file, lines):
    return spark.createDataFrame([(file, i + 1, text) for i, text in enumerate(lines)],
                                 "file string, line_no int, line string")


def test_port_list_lines(spark):
    lines = _lines(spark, "port_list", ["'AAA'\t=\t'O''HARA, ZZ  '", "not a code line",
                                        "'BBB' = 'PLAIN, YY'", "'CCC'\t=\t'No PORT Code (CCC)'"])
    got = [tuple(r) for r in port_code_list(lines).orderBy("ordinal").collect()]
    assert got == [(1, "AAA", "O'HARA, ZZ"), (3, "BBB", "PLAIN, YY"), (4, "CCC", "No PORT Code (CCC)")]


def test_sas_label_file(spark):
    text = [
        "/* a comment */\r", "  value i94cntyl\r", "   100 =  'ONE'\r", "   120 =  'INVALID: TWO'\r",
        "   888 =  'EIGHTS' ;\r", "\r", "  value $i94prtl\r", "   'AAA'\t=\t'O''HARA, ZZ  '\r",
        "   'XXX'\t=\t'NOT REPORTED  ' \r", ";\r", "/* I94VISA - categories:\r", "   1 = 'X'\r",
        "*/\r", "value i94model\r", "\t1 = 'Air' /* inline */\r", "\t9 = 'Not reported' ;\r",
    ]
    got = [tuple(r) for r in label_code_lists(_lines(spark, "sas_labels", text))
           .orderBy("ordinal").collect()]
    assert got == [
        ("i94cntyl", 3, "100", "ONE", True),
        ("i94cntyl", 4, "120", "INVALID: TWO", False),
        ("i94cntyl", 5, "888", "EIGHTS", False),
        ("$i94prtl", 8, "AAA", "O'HARA, ZZ", True),
        ("$i94prtl", 9, "XXX", "NOT REPORTED", False),
        ("i94model", 15, "1", "Air", True),
        ("i94model", 16, "9", "Not reported", True),
    ]


def test_row_ids_unique_across_partitions(spark):
    df = add_row_id(spark.range(0, 1000, 1, 7).repartition(5))
    assert df.select("Id").distinct().count() == 1000
    assert df.where(F.col("Id").isNull()).count() == 0


def _log(spark, rows):
    """Log rows made up for a test; unnamed columns are NULL."""
    full = []
    for r in rows:
        base = dict.fromkeys(LISTEN_LOG.fieldNames())
        base.update(r)
        full.append(tuple(base[n] for n in LISTEN_LOG.fieldNames()))
    return spark.createDataFrame(full, LISTEN_LOG)


def _songs(spark, rows):
    """Song-file rows made up for a test; unnamed columns are NULL."""
    full = []
    for r in rows:
        base = dict.fromkeys(SONG_FILES.fieldNames())
        base.update(r)
        full.append(tuple(base[n] for n in SONG_FILES.fieldNames()))
    return spark.createDataFrame(full, SONG_FILES)


def test_songplays_keeps_every_play(spark):
    ts = 1542241826796
    log = _log(spark, [
        dict(page="NextSong", song="A", artist="X", length=218.6, ts=ts, userId="7", sessionId=1),
        dict(page="NextSong", song="B", artist="X", length=100.0, ts=ts, userId="", sessionId=2),
        dict(page="Home", song=None, artist=None, length=None, ts=ts, userId="7", sessionId=1),
        dict(page="nextsong", song="A", artist="X", length=218.6, ts=ts, userId="7", sessionId=1),
    ])
    songs = _songs(spark, [
        dict(song_id="S1", title="A", artist_id="R1", artist_name="X", duration=219.4),
        dict(song_id="S1", title="A", artist_id="R1", artist_name="X", duration=219.4),
        dict(song_id="S2", title="B", artist_id="R2", artist_name="x", duration=100.0),
    ])
    exact = music.songplays(log, songs).collect()
    assert sorted((r["songid"] or "", r["userid"] or 0) for r in exact) == [("", 0), ("", 7)]
    rounded = music.songplays(log, songs, whole_seconds=True).collect()
    assert sorted((r["songid"] or "", r["sessionid"]) for r in rounded) == [("", 2), ("S1", 1), ("S1", 1)]


def test_users_dim_latest_breaks_ties(spark):
    log = _log(spark, [
        dict(page="NextSong", userId="5", ts=10, level="free", firstName="Ann"),
        dict(page="NextSong", userId="5", ts=20, level="free", firstName="Ann"),
        dict(page="NextSong", userId="5", ts=20, level="paid", firstName="Ann"),
        dict(page="NextSong", userId="6", ts=1, level="free", firstName="Bo"),
    ])
    got = {r["userid"]: r["level"] for r in music.users_dim_latest(log).collect()}
    assert got == {5: "paid", 6: "free"}
    assert music.users_dim(log).count() == 3


def test_fact_counts_distinct_combinations_but_modes_count_rows(spark):
    # Made-up arrival records: two identical ones and one at another port.
    arrivals = spark.createDataFrame(
        [("P01", 20548.0, 1.0, 2.0)] * 2 + [("P02", 20549.0, 1.0, 2.0)],
        "i94port string, arrdate double, i94mode double, i94visa double")
    weather = spark.createDataFrame([("P01", "5.0"), ("P02", "5.0")],
                                    "i94port string, AverageTemperature string")
    fact = imm.arrival_weather_fact(arrivals, weather)
    assert fact.count() == 2
    assert {r["Arrival_Date_dt"] for r in fact.collect()} == {"2016-04-04", "2016-04-05"}
    corr = imm.arrival_temperature_correlation(arrivals, weather).first()
    assert (corr["ports"], corr["r"]) == (2, None)


def test_port_airports_tolerates_odd_coordinates(spark):
    # A made-up port and airfields, one with coordinates lacking a comma.
    ports = spark.createDataFrame([(1, "AAA", "ZEDTOWN, QQ")], "ordinal int, code string, label string")
    airports = spark.createDataFrame(
        [("X1", "small_airport", "One", "Zedtown ", None, "QX", "QX-QQ", "-1.5, 2.5"),
         ("X2", "heliport", "Two", "zedtown", "ZZT", "QY", None, "garbled"),
         ("X3", "closed", "Three", "Elsewhere", None, "QX", "QX-QQ", "0, 0")],
        "ident string, type string, name string, municipality string, iata_code string, "
        "iso_country string, iso_region string, coordinates string")
    got = sorted(tuple(r) for r in imm.port_airports(ports, airports).collect())
    assert got == [("AAA", "ZEDTOWN", "X1", "One", "small_airport", None, "QX", "QX-QQ", -1.5, 2.5),
                   ("AAA", "ZEDTOWN", "X2", "Two", "heliport", "ZZT", "QY", None, None, None)]
