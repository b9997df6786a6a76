"""Column expressions shared by the models. All are built-in Spark functions."""

from starweave.functions.columns import (
    blank_to_null_int,
    calendar_parts,
    code_text,
    contains_ignore_case,
    epoch_ms_to_timestamp,
    is_missing,
    play_id,
    sas_days_to_date,
    whole_units,
)

__all__ = [
    "blank_to_null_int",
    "calendar_parts",
    "code_text",
    "contains_ignore_case",
    "epoch_ms_to_timestamp",
    "is_missing",
    "play_id",
    "sas_days_to_date",
    "whole_units",
]
