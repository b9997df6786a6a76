"""Weekly updates, loads from raw files and loads that break off."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starweave.plans import immigration, reference_sql
from starweave.plans.weekly_star import COMBINATION, WeeklyStar, update_weekly
from starweave.sinks.files import write_csv
from starweave.sources.code_lists import port_code_list, read_label_lines
from starweave.sources.tables import read_csv, read_table
from tests.compare import assert_same_rows, normalise


def _same(a, b):
    assert normalise(a.collect()) == normalise(b.collect())


def test_weekly_updates_end_equal_to_a_full_build(spark, odd_dir, scratch):
    star = WeeklyStar(spark, *(read_table(spark, odd_dir, t) for t in ("arrivals", "city_temps", "label_lines")), scratch)
    assert_same_rows(update_weekly(star), odd_dir, reference_sql("immigration_star_weekly_update"))
    fact = star.fact()
    _same(fact.select(*COMBINATION, "Arrival_Date_dt"),
          immigration.arrival_weather_fact_job(spark, odd_dir).select(*COMBINATION, "Arrival_Date_dt"))
    _same(star.immigration(), immigration.immigration_dim_job(spark, odd_dir))
    assert fact.select("Id").distinct().count() == fact.count()
    before, weeks = fact.collect(), star.weeks()
    again = update_weekly(star, [weeks[0], weeks[2]]).collect()
    assert weeks[0] is None and [r["fact_added"] for r in again] == [0, 0]
    assert normalise(star.fact().collect()) == normalise(before)


def test_csv_keeps_every_text(spark, scratch):
    values = [None, "", " ", '"', 'say "hi", now', "a,b", "two\nlines", "two\r\nlines", "\\", '\\"', "null", "é"]
    rows = spark.createDataFrame([(a, b) for a in values for b in values], "a string, b string")
    write_csv(rows, f"{scratch}/csv")
    assert sorted(map(repr, read_csv(spark, f"{scratch}/csv").collect())) == sorted(map(repr, rows.collect()))


def test_port_list_with_spaces_after_the_quotes(spark, scratch):
    path = os.path.join(scratch, "ports.txt")
    with open(path, "w") as file:
        file.write("   'OAK'\t=\t'OAKLAND, CA'  \n'SFR'\t=\t'SAN FRANCISCO, CA  ' \r\n".lstrip())
    assert [r["label"] for r in port_code_list(read_label_lines(spark, path, "port_list")).orderBy("ordinal").collect()] \
        == ["OAKLAND, CA", "SAN FRANCISCO, CA"]


def _write_json(rows, path):
    rows.select(F.to_json(F.struct(*[c for c in rows.columns if c != "file_name"]))).write.text(path)
