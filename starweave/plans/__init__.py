"""The music and immigration models, their analyses and their pipelines.

Builders take DataFrames and return DataFrames. The ``*_job`` functions take a
session and the folder holding the raw tables, read what they need with the
declared schemas, and call the builders.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating the result of query ``name`` over the raw tables.

    Used to test the Spark jobs: each ``<name>.sql`` beside the plans computes
    the same rows with tables registered as views under their own names.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
