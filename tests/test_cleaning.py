"""Conforming rows to a table's columns, and the shared work folder."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from starweave.operators.cleaning import conform, drop_missing
from starweave.session import job_dir, shared_dir

TARGET = T.StructType([T.StructField("userid", T.IntegerType()),
                       T.StructField("length", T.DecimalType(18, 0))])


def test_conform_by_position_renames_and_casts(spark):
    df = spark.createDataFrame([("39", 218.6), (None, None)], "userId string, len double")
    out = conform(df, TARGET)
    assert out.schema == TARGET
    assert [(r[0], None if r[1] is None else int(r[1])) for r in out.collect()] == \
        [(39, 219), (None, None)]
    with pytest.raises(ValueError):
        conform(df.select("userId"), TARGET)


def test_conform_by_name_and_safe_casts(spark):
    df = spark.createDataFrame([(1.5, "x")], "length double, userid string")
    with pytest.raises(Exception):
        conform(df, TARGET, by="name").collect()
    assert conform(df, TARGET, by="name", safe=True).first()["userid"] is None


def test_drop_missing_by_type(spark):
    df = spark.createDataFrame([("1.5", 1.0), ("NaN", float("nan")), (None, 2.0)],
                               "t string, d double")
    assert [r["t"] for r in drop_missing(df, "t").collect()] == ["1.5"]
    assert sorted(r["d"] for r in drop_missing(df, "d").collect()) == [1.0, 2.0]


def test_shared_folder_comes_from_the_session(spark):
    folder = shared_dir(spark)
    assert folder == (spark.conf.get("spark.checkpoint.dir", None)
                      or spark.sparkContext.getCheckpointDir()).rstrip("/")
    assert job_dir(spark, "lake", "songs") == f"{folder}/starweave/lake/songs"
    assert spark.sparkContext.getCheckpointDir() is not None
