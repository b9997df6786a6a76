"""Readers and writers: round trips through real files keep values and types."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from starweave.schemas import CITY_TEMPS, LISTEN_LOG
from starweave.sinks.files import write_parquet, write_partitioned
from starweave.sources.tables import (
    read_csv,
    read_json,
    read_log_json,
    read_log_slice,
    read_parquet,
    read_path_list,
    read_song_json,
    read_table,
    render_slice,
)
from tests.compare import normalise


def test_log_json_round_trip(spark, sf_small, scratch):
    log = read_table(spark, sf_small, "listen_log")
    folder = f"{scratch}/log_data/2025/10"
    log.write.json(folder)
    back = read_json(spark, f"{scratch}/log_data", LISTEN_LOG)
    assert normalise(back.collect()) == normalise(log.collect())


def test_one_month_of_logs_through_a_path_list(spark, scratch):
    # Invented records whose keys differ from the log's; one value lies deeper.
    for month in ("10", "11"):
        os.makedirs(f"{scratch}/log_data/2025/{month}")
        with open(f"{scratch}/log_data/2025/{month}/2025-{month}-03-events.json", "w") as f:
            f.write(json.dumps({"who": {"id": "7"}, "song title": f"S{month}", "ts": 5}) + "\n")
    columns = LISTEN_LOG.fieldNames()[:-1]
    known = {"userId": "$.who.id", "song": "$['song title']", "ts": "$.ts"}
    with open(f"{scratch}/paths.json", "w") as f:
        json.dump({"jsonpaths": [known.get(c, f"$.{c}") for c in columns]}, f)
    rows = read_log_slice(spark, f"{scratch}/log_data", 2025, 11, read_path_list(spark, f"{scratch}/paths.json")).collect()
    assert [(r["userId"], r["song"], r["ts"], r["artist"], r["file_name"]) for r in rows] == [
        ("7", "S11", 5, None, "log_data/2025/11/2025-11-03-events.json")]


def test_csv_reads_text_or_infers(spark, sf_small, scratch):
    temps = read_table(spark, sf_small, "city_temps")
    temps.write.option("header", "true").csv(f"{scratch}/temps")
    as_text = read_csv(spark, f"{scratch}/temps", schema=CITY_TEMPS)
    assert normalise(as_text.collect()) == normalise(temps.collect())
    semi = f"{scratch}/semi"
    temps.select("City", "Latitude").write.option("header", "true").option("sep", ";").csv(semi)
    assert read_csv(spark, semi, sep=";").columns == ["City", "Latitude"]
    typed = read_csv(spark, f"{scratch}/temps", infer=True)
    assert dict(typed.dtypes)["AverageTemperatureUncertainty"] in ("double", "string")


def test_partitioned_write_round_trip_keeps_types(spark, scratch):
    df = spark.createDataFrame([(2025, "007", 1.5), (0, "A B", None), (2024, "x=y/z", 2.0)],
                               "year int, key string, v double")
    write_partitioned(df, f"{scratch}/p", ["year", "key"])
    # Partition columns come back last; their values and types are unchanged.
    back = read_parquet(spark, f"{scratch}/p", df.schema).select(*df.columns)
    assert back.schema == df.schema
    assert normalise(back.collect()) == normalise(df.collect())
    write_partitioned(df.limit(1), f"{scratch}/p", ["year", "key"], replace="dynamic")
    assert read_parquet(spark, f"{scratch}/p", df.schema).count() == 3
    write_parquet(df.limit(1), f"{scratch}/p")
    assert read_parquet(spark, f"{scratch}/p").count() == 1


def test_render_slice():
    assert render_slice("log_data/{year}/{month:02d}/", year=2025, month=3) == "log_data/2025/03/"


def _write_json_files(df, root, name_col):
    """Write each distinct file name's rows as one JSON-lines file under root."""
    by_file: dict[str, list[str]] = {}
    for row in df.collect():
        record = {k: v for k, v in row.asDict().items() if k != name_col}
        by_file.setdefault(row[name_col], []).append(json.dumps(record))
    for name, lines in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("\n".join(lines) + "\n")


def test_song_and_log_files_read_back_as_tables(spark, sf_small, scratch):
    songs = read_table(spark, sf_small, "song_files")
    log = read_table(spark, sf_small, "listen_log").where(F.col("file_name") < "log_data/2025/10/2025-10-08")
    _write_json_files(songs, scratch, "file_name")
    _write_json_files(log, scratch, "file_name")
    got_songs = read_song_json(spark, f"{scratch}/song_data")
    got_log = read_log_json(spark, f"{scratch}/log_data")
    assert normalise(got_songs.collect()) == normalise(songs.collect())
    assert normalise(got_log.collect()) == normalise(log.collect())
    october = read_log_slice(spark, f"{scratch}/log_data", 2025, 10)
    assert normalise(october.collect()) == normalise(
        log.where(F.col("file_name").startswith("log_data/2025/10/")).collect())
