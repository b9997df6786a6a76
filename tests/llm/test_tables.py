"""What stored rows leave on disk."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from starweave.llm.tables import kept, written


def _shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


@pytest.mark.parametrize("store", [kept, written])
def test_stored_rows_leave_no_shuffle_files(spark, store):
    before = _shuffle_files(spark)
    rows = store(spark.range(5000).groupBy((F.col("id") % 900).alias("k")).count())
    for _ in range(50):  # they go in the background
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert rows.count() == 900 and rows.agg(F.sum("count")).first()[0] == 5000
