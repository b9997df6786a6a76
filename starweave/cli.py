"""Command line: run the pipelines with ``python -m starweave`` or ``spark-submit``.

Inputs come from a folder of raw tables (``<folder>/<table>.parquet``) or, for
the music model, from the raw JSON layouts (``song_data/...``, ``log_data/...``),
and for arrivals from SAS exports. The session is whatever ``spark-submit``
configured; run directly, PySpark starts a local session.

    python -m starweave song-lake --tables /data/raw --target /data/lake
    python -m starweave log-lake --log-json /data/log_data --song-json /data/song_data --target /data/lake
    python -m starweave warehouse --tables /data/raw --root /data/dw --database music_dw
    python -m starweave backfill --tables /data/raw --root /data/dw --months 2025-10,2025-11
    python -m starweave immigration-star --tables /data/raw --arrivals-sas a.sas7bdat b.sas7bdat --target /data/imm
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from starweave.plans.immigration_star import build_immigration_star
from starweave.plans.lake import build_log_lake, build_song_lake
from starweave.plans.warehouse import STEPS, backfill_by_month, run_music_warehouse
from starweave.schemas import ARRIVALS
from starweave.session import RECOMMENDED_CONF
from starweave.sources.code_lists import read_label_lines
from starweave.sources.tables import (
    read_csv,
    read_log_json,
    read_log_slice,
    read_path_list,
    read_sas,
    read_song_json,
    read_table,
)


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("starweave")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _songs(spark: SparkSession, args) -> DataFrame:
    if args.song_json:
        return read_song_json(spark, args.song_json)
    return read_table(spark, args.tables, "song_files")


def _log(spark: SparkSession, args) -> DataFrame:
    if args.log_json:
        paths = read_path_list(spark, args.log_json_paths) if args.log_json_paths else None
        if args.log_month:
            return read_log_slice(spark, args.log_json, *_months(args.log_month)[0], paths)
        return read_log_json(spark, args.log_json, paths)
    return read_table(spark, args.tables, "listen_log")


def _needs_tables(args) -> bool:
    """Whether some input of the command must come from the table folder."""
    if args.command == "immigration-star":
        return not (args.arrivals_sas and args.port_list and args.temps_csv)
    if args.command == "song-lake":
        return not args.song_json
    return not (args.song_json and args.log_json)


def _months(text: str | None) -> list[tuple[int, int]] | None:
    if not text:
        return None
    return [(int(m[:4]), int(m[5:7])) for m in text.split(",")]


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starweave", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    def inputs(cmd, music=True):
        cmd.add_argument("--tables", help="folder holding <table>.parquet raw tables")
        if music:
            cmd.add_argument("--song-json", help="song_data folder of song JSON files")
            cmd.add_argument("--log-json", help="log_data folder of daily log files")
            cmd.add_argument("--log-month", help="with --log-json: read this month's folder only (YYYY-MM)")
            cmd.add_argument("--log-json-paths", help="with --log-json: JSONPaths file, one path per log column")

    c = sub.add_parser("song-lake", help="songs (by year, artist) and artists as Parquet")
    inputs(c)
    c.add_argument("--target", required=True)
    c = sub.add_parser("log-lake", help="users, songplays and time as Parquet")
    inputs(c)
    c.add_argument("--target", required=True)
    for name, text in (("warehouse", "create, stage, load and check the warehouse"),
                       ("backfill", "load the warehouse one log month at a time")):
        c = sub.add_parser(name, help=text)
        inputs(c)
        c.add_argument("--root", required=True, help="folder for the warehouse tables")
        c.add_argument("--database", default="music_warehouse")
        if name == "warehouse":
            c.add_argument("--steps", help=f"comma-separated subset of {','.join(STEPS)}")
            c.add_argument("--unique-keys", action="store_true",
                           help="latest row per user and each start time once")
        else:
            c.add_argument("--months", help="comma-separated YYYY-MM list (default: all)")
    c = sub.add_parser("immigration-star", help="land, clean, link, write and check")
    inputs(c, music=False)
    c.add_argument("--arrivals-sas", nargs="*", help="SAS export files of arrival records")
    c.add_argument("--port-list", help="text file of port codes (instead of the label_lines table)")
    c.add_argument("--temps-csv", help="CSV of city temperatures (instead of the city_temps table)")
    c.add_argument("--target", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if _needs_tables(args) and not args.tables:
        parser().error("--tables is required for inputs not given as files")
    if getattr(args, "log_month", None) and not args.log_json:
        parser().error("--log-month needs --log-json")
    spark = _session()
    if args.command == "song-lake":
        result = build_song_lake(spark, _songs(spark, args), args.target)
    elif args.command == "log-lake":
        result = build_log_lake(spark, _log(spark, args), _songs(spark, args), args.target)
    elif args.command == "warehouse":
        steps = args.steps.split(",") if args.steps else STEPS
        result = run_music_warehouse(spark, _log(spark, args), _songs(spark, args), args.database,
                                     args.root, steps=steps, unique_keys=args.unique_keys)
    elif args.command == "backfill":
        result = backfill_by_month(spark, _log(spark, args), _songs(spark, args), args.database,
                                   args.root, months=_months(args.months))
    else:
        arrivals = (read_sas(spark, args.arrivals_sas, ARRIVALS) if args.arrivals_sas
                    else read_table(spark, args.tables, "arrivals"))
        readings = (read_csv(spark, args.temps_csv) if args.temps_csv
                    else read_table(spark, args.tables, "city_temps"))
        lines = (read_label_lines(spark, args.port_list, "port_list") if args.port_list
                 else read_table(spark, args.tables, "label_lines"))
        result = build_immigration_star(spark, arrivals, readings, lines, args.target)
    if result is not None:
        result.show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
