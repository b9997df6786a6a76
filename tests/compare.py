"""Helpers to compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("listen_log", "song_files", "arrivals", "city_temps", "label_lines", "airport_codes")


def duckdb_rows(root: str, sql: str, tables: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with each raw table registered as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for t, path in (tables or {}).items():
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, float(f"{v:.9g}"))
    if isinstance(v, (int, decimal.Decimal)):
        return (3, float(f"{float(v):.9g}")) if isinstance(v, decimal.Decimal) else (3, v)
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    return (5, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, root: str, sql: str, tables: dict[str, str] | None = None) -> None:
    cols, expected = duckdb_rows(root, sql, tables)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = normalise(spark_df.collect())
    want = normalise(expected)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\nspark  {g}\nduckdb {w}"
