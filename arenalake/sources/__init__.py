"""Readers for the lake's zones and for the landed tables."""

from arenalake.sources.lake import (
    day_range,
    empty_frame,
    read_day_folders,
    read_landed_table,
    read_listed_days,
    read_optional,
    read_partition_range,
    read_raw_files,
    read_table,
    register_views,
)

__all__ = [
    "day_range",
    "empty_frame",
    "read_day_folders",
    "read_landed_table",
    "read_listed_days",
    "read_optional",
    "read_partition_range",
    "read_raw_files",
    "read_table",
    "register_views",
]
