"""Column expressions shared by the jobs. All are Spark built-ins, so they stay
inside whole-stage code generation."""

from arenalake.functions.columns import (
    date_parts,
    epoch_seconds,
    floor_time,
    landing_date,
    normalize_action,
    normalize_level,
    normalize_mode,
    parse_lake_timestamp,
    table_from_path,
)

__all__ = [
    "date_parts",
    "epoch_seconds",
    "floor_time",
    "landing_date",
    "normalize_action",
    "normalize_level",
    "normalize_mode",
    "parse_lake_timestamp",
    "table_from_path",
]
