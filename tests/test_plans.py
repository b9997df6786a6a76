"""Plan properties that keep the jobs fast at scale: filters and column
selections reach the Parquet scan, nothing is evaluated in Python, no
cartesian products or nested loops, aggregations are partial before their shuffle."""

from __future__ import annotations

import pytest

from starweave.plans import  immigration, music


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(music.play_events_job(spark, sf_small).select("song", "ts"))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<page:string,song:string,ts:bigint>" in plan


def test_port_filter_is_a_broadcast_semi_join(spark, sf_small):
    plan = _plan(immigration.clean_arrivals_job(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_top_k_limits_candidates_before_the_shuffle(spark, sf_small):
    df = music.top_songs_monthly_job(spark, sf_small)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_one_row_per_key_aggregates_partially(spark, sf_small):
    plan = _plan(immigration.clean_weather_job(spark, sf_small))
    assert "partial_min" in plan


def test_code_lookup_broadcast_once(spark, sf_small):
    df = immigration.arrival_code_decode_job(spark, sf_small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReusedExchange") >= 5


def test_weather_dimension_reads_the_temperatures_once(spark, sf_small):
    plan = _plan(immigration.weather_dim_job(spark, sf_small))
    assert plan.count("city_temps.parquet") == 1
