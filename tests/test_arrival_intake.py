"""Refusing files with the wrong columns, and setting unusable records apart."""

from __future__ import annotations

from pyspark.sql import functions as F

from starweave.plans.arrival_intake import land_files, quarantine_arrivals, with_copies
from starweave.schemas import ARRIVALS
from starweave.sources.tables import read_parquet, read_table
from tests.compare import normalise


def test_only_faultless_files_are_landed(spark, sf_small, scratch):
    rows = read_table(spark, sf_small, "arrivals").limit(100).coalesce(1).cache()
    files = {"good": rows, "reordered": rows.select(*reversed(rows.columns)), "short": rows.drop("airline", "fltno"),
             "text": rows.withColumn("i94mode", F.col("i94mode").cast("string")), "empty": rows.limit(0)}
    for name, file in files.items():
        file.write.parquet(f"{scratch}/in/{name}")
    report = land_files(spark, f"{scratch}/in", f"{scratch}/out")
    got = {r["path"].split("/")[-2]: tuple(r)[1:] for r in report.collect()}
    assert got == {"good": (100, "", "", 100), "reordered": (100, "", "", 100), "short": (100, "airline,fltno", "", 0),
                   "text": (100, "", "i94mode", 0), "empty": (0, "", "", 0)}
    landed = read_parquet(spark, f"{scratch}/out/rows").select(*ARRIVALS.fieldNames())
    assert normalise(landed.collect()) == normalise(rows.union(rows).collect())


def test_every_record_goes_to_one_table(spark, odd_dir, scratch):
    arrivals = read_table(spark, odd_dir, "arrivals")
    held = quarantine_arrivals(spark, arrivals, read_table(spark, odd_dir, "label_lines"), scratch)
    accepted = read_parquet(spark, f"{scratch}/accepted")
    assert accepted.count() == accepted.distinct().count() > 0
    assert normalise(accepted.union(held.drop("reasons")).collect()) == normalise(arrivals.collect())
    assert {"port", "citizenship", "copy"} <= {r["reasons"] for r in held.select("reasons").distinct().collect()}


def test_copies_are_counted_without_moving_single_rows(spark, scratch):
    """Zeros of either sign and NaN are equal when grouped; NULLs in different columns aren't."""
    nan = float("nan")
    odd = [(0.0, "a"), (-0.0, "a"), (nan, None), (nan, None), (None, "b"), (None, None), (1.0, None)]
    text = [(float(i), f"{i:040d}") for i in range(2, 20000)]
    rows = spark.createDataFrame([*odd, *text, *text[:3]], "`a.b` double, text string").repartition(4)
    rows.write.parquet(f"{scratch}/rows")
    rows = read_parquet(spark, f"{scratch}/rows")
    got = with_copies(rows)
    shuffles = [line for line in got._jdf.queryExecution().executedPlan().toString().split("\n") if "hashpartitioning(" in line]
    assert sum("text" in line for line in shuffles) == 1 < len(shuffles)  # only rows that may have copies
    want = rows.groupBy("`a.b`", "text").agg(F.count(F.lit(1)).alias("_copies"))
    assert normalise(got.collect()) == normalise(want.collect())
