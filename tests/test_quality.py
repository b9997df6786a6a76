"""Every check passes on good rows and fails on a planted fault."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from starweave.plans.checks import fact_constraints


def _passed(report):
    return {(r["table_name"], r["check_name"], r["column_name"]): (r["observed"], r["passed"])
            for r in report.collect()}


def test_fact_constraints_find_planted_faults(spark):
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    fact = spark.createDataFrame(
        [("a", t, 1), ("a", t, 2), (None, None, None), ("b", dt.datetime(2025, 1, 2), 3)],
        "playid string, start_time timestamp_ntz, userid int")
    got = _passed(fact_constraints(fact))
    assert got[("songplays", "unique_key", "playid")] == (1, False)
    assert got[("songplays", "not_null", "playid")] == (1, False)
    assert got[("songplays", "not_null", "userid")] == (1, False)
    assert got[("time", "unique_key", "start_time")] == (1, False)
    assert got[("time", "not_null", "start_time")] == (1, False)
    clean = _passed(fact_constraints(fact.where("playid = 'b'")))
    assert all(p for _, p in clean.values())


def test_profile_counts(spark):
    from starweave.operators.profile import count_where, distinct_values, null_profile, row_count
    df = spark.createDataFrame([(1.0, "a"), (None, "a"), (float("nan"), None)], "x double, s string")
    assert row_count(df).first()["rows"] == 3
    assert row_count(df.limit(0)).first()["rows"] == 0
    assert count_where(df, F.col("s") == "a").first()["observed"] == 2
    assert count_where(df.limit(0), F.col("s") == "a").first()["observed"] == 0
    assert distinct_values(df, "x").count() == 3
    assert tuple(null_profile(df).first()) == (1, 1)
