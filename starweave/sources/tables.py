"""Readers for the raw inputs.

Every reader takes a declared schema, so Spark skips the inference scan and the
column types are fixed by this package, not by whichever file happens to be
read first. Parquet scans keep Spark's column pruning and filter pushdown.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.schemas import RAW_TABLES


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema; raises if
    its files lack a declared column."""
    rows = spark.read.parquet(table_path(root, name))
    missing = set(RAW_TABLES[name].fieldNames()) - set(rows.columns)
    if missing:
        raise ValueError(f"{name} has no columns {sorted(missing)}")
    if all(rows.schema[f.name].dataType == f.dataType for f in RAW_TABLES[name]):
        return rows.select(*RAW_TABLES[name].fieldNames())
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(root, name))


def read_as_found(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw table ``name`` with the types of its files; declared columns that the
    files lack are untyped NULLs."""
    rows = spark.read.parquet(table_path(root, name))
    missing = [c for c in RAW_TABLES[name].fieldNames() if c not in rows.columns]
    return rows.withColumns({c: F.lit(None) for c in missing})


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read landed Parquet, optionally pinning the schema (partition columns included)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              recursive: bool = True) -> DataFrame:
    """Read every JSON-lines file under ``path``.

    Song files sit several folders deep and log files under year/month
    folders, so nested folders are searched by default.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _typed(text: Column, kind: T.DataType) -> Column:
    """``text`` as ``kind``: blank is NULL unless text is asked for, anything
    else that does not fit raises."""
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    wrong = F.raise_error(F.concat(F.lit(f"not a {kind.simpleString()}: "), text)).cast(kind)
    return F.when(value.isNull() & (F.trim(text) != ""), wrong).otherwise(value)


def _read_json_fields(spark: SparkSession, path: str, fields: list[T.StructField]) -> DataFrame:
    """JSON lines whose values are read as text first, so that quoted numbers
    keep their value; a line that is no JSON object raises."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    rows = (spark.read.option("recursiveFileLookup", "true").option("mode", "FAILFAST")
            .schema(text).json(path))
    return rows.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in fields], "_metadata")


def _with_file_name(df: DataFrame, anchor: str) -> DataFrame:
    """Add ``file_name``: the file's path from the ``anchor`` folder name on."""
    path = F.col("_metadata.file_path")
    return df.withColumn("file_name", F.regexp_extract(path, f"({anchor}/.*)$", 1))


def read_song_json(spark: SparkSession, path: str) -> DataFrame:
    """Song metadata files (one JSON object per file, folders nested under
    ``song_data``) as the ``song_files`` table, with each row's file path
    from ``song_data/`` on as ``file_name``."""
    fields = [f for f in RAW_TABLES["song_files"].fields if f.name != "file_name"]
    df = _read_json_fields(spark, path, fields)
    return _with_file_name(df, "song_data").select(*RAW_TABLES["song_files"].fieldNames())


def read_log_json(spark: SparkSession, path: str, json_paths: list[str] | None = None) -> DataFrame:
    """Daily event-log files (JSON lines under ``log_data/<year>/<month>/``) as
    the ``listen_log`` table, with each row's file path from ``log_data/`` on as
    ``file_name``. Keys keep the log's camelCase names; files with other keys
    are read through ``json_paths``, one path per column in the table's order."""
    fields = [f for f in RAW_TABLES["listen_log"].fields if f.name != "file_name"]
    df = (_read_paths(spark, path, json_paths, fields) if json_paths
          else _read_json_fields(spark, path, fields))
    return _with_file_name(df, "log_data").select(*RAW_TABLES["listen_log"].fieldNames())


def read_log_slice(spark: SparkSession, log_root: str, year: int, month: int,
                   json_paths: list[str] | None = None) -> DataFrame:
    """The log files of one run month only: ``<log_root>/<year>/<month>/``.

    ``log_root`` is the ``log_data`` folder; other months' files are never
    listed. Late rows stay with the file they were delivered in.
    """
    folder = render_slice("{root}/{year:04d}/{month:02d}/", root=log_root.rstrip("/"),
                          year=year, month=month)
    return read_log_json(spark, folder, json_paths)


def read_path_list(spark: SparkSession, path: str) -> list[str]:
    """The paths in a JSONPaths file: ``{"jsonpaths": ["$.artist", "$['auth']", ...]}``."""
    return json.loads(spark.read.text(path, wholetext=True).first()["value"])["jsonpaths"]


def _read_paths(spark: SparkSession, path: str, json_paths: list[str],
                fields: list[T.StructField]) -> DataFrame:
    """One column per field and path, and the files' ``_metadata``. Each line is
    parsed once into its top-level values; only deeper paths look into those."""
    if len(json_paths) != len(fields):
        raise ValueError(f"{len(json_paths)} paths for {len(fields)} columns")

    def at(json_path: str) -> Column:
        step = re.fullmatch(r"\$(?:\.([^.\[]+)|\['([^']+)'\])(.*)", json_path)
        if not step:
            raise ValueError(f"not a path to a key: {json_path}")
        value = F.col("_record")[step[1] or step[2]]
        return F.get_json_object(value, "$" + step[3]) if step[3] else value

    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    records = lines.where(F.length(F.trim("value")) > 0).select(
        F.from_json("value", "map<string,string>", {"mode": "FAILFAST"}).alias("_record"), "_metadata")
    return records.select(*[_typed(at(p), f.dataType).alias(f.name)
                            for p, f in zip(json_paths, fields)], "_metadata")


def read_json_paths(spark: SparkSession, path: str, json_paths: list[str],
                    schema: T.StructType) -> DataFrame:
    """Read JSON-lines files through a list of JSON paths: path *i* fills
    column *i* of ``schema``.

    Keys are matched exactly as written in the paths (so a camelCase key can
    fill a lower-case column); a path absent from a record gives NULL. Values
    arrive as text: blank ones are NULL in columns of other types, and values
    that do not fit their column raise, as do lines that are no JSON object.
    """
    return _read_paths(spark, path, json_paths, schema.fields).select(*schema.fieldNames())


def render_slice(template: str, **context: object) -> str:
    """Fill a source path template from run parameters, so a scheduled run
    reads only its own slice: ``render_slice("log_data/{year}/{month:02d}/",
    year=2025, month=11)`` gives ``log_data/2025/11/``."""
    return template.format(**context)


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | None = None,
             infer: bool = False) -> DataFrame:
    """Read delimited text with a header.

    Without a schema and without ``infer`` every column is text, as the city
    temperature file is meant to be read; ``infer=True`` asks Spark to type
    the columns (one extra pass over the data).

    A field in double quotes may hold separators, line breaks and doubled
    quotes. Nothing between two separators is NULL, a pair of quotes is empty
    text. A file is read by one task, as a line break may lie within a field.
    """
    # The reader takes any text that equals nullValue for NULL, so it is one that no file holds.
    reader = spark.read.options(header=True, sep=sep, escape='"', multiLine=True, nullValue="\ufdd0")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def _sas_reader(schema: T.StructType, encoding: str, chunk_rows: int):
    names = [f.name for f in schema.fields]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            contents = batch["content"] if "content" in batch else [None] * len(batch)
            for path, content in zip(batch["path"], contents):
                if content is not None:
                    source = io.BytesIO(content)
                else:
                    source = path[len("file:"):] if path.startswith("file:") else path
                with pd.read_sas(source, format="sas7bdat", encoding=encoding,
                                 chunksize=chunk_rows) as chunks:
                    for chunk in chunks:
                        yield pd.DataFrame({n: chunk[n] if n in chunk else None for n in names})

    return read


def _is_local(path: str) -> bool:
    return path.startswith("file:") or "://" not in path


def read_sas(spark: SparkSession, paths: list[str] | str, schema: T.StructType,
             encoding: str = "ISO-8859-1", chunk_rows: int = 200_000,
             from_content: bool | None = None) -> DataFrame:
    """Read ``.sas7bdat`` files as a Spark job, about one task per file.

    The listed files are range-partitioned by path over as many tasks as there
    are files, and each task decodes its file in chunks with pandas on the
    executor, so no file passes through the driver. Local files are opened by
    path; files on other file systems (or with ``from_content=True``) are
    handed to the task as bytes by Spark's binary file source, which limits
    them to 2 GB each. Columns are selected by ``schema`` (missing ones come
    back NULL; SAS missing values and blank text become NULL). Decoding is
    Python, so land the result as Parquet once and point later jobs at it.
    """
    if isinstance(paths, str):
        paths = [paths]
    if from_content is None:
        from_content = not all(_is_local(p) for p in paths)
    listed = spark.read.format("binaryFile").load(paths)
    n_files = listed.select("path").count()
    files = listed.select("path", "content") if from_content else listed.select("path")
    files = files.repartitionByRange(max(1, n_files), "path")
    return files.mapInPandas(_sas_reader(schema, encoding, chunk_rows), schema)
