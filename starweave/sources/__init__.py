"""Typed readers for the raw tables and the code-list text files."""

from starweave.sources.tables import (
    read_csv,
    read_json,
    read_json_paths,
    read_log_json,
    read_log_slice,
    read_parquet,
    read_sas,
    read_song_json,
    read_table,
    render_slice,
    table_path,
)
