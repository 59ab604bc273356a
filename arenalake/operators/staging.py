"""Staging: collapse exact duplicate landed rows and file each under the date
it first landed.

The loader can land the same message twice in one file, again the next day, or
again under a backfill run. Staging groups every contract column (``etl_id``
included, nulls equal), counts the copies and keeps the earliest landing date
as a whole date, so 2023-12-31 wins over 2024-01-01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake import contracts
from arenalake.functions import landing_date


def stage_rows(landed: DataFrame, table: str, path_col: str = contracts.PATH_COLUMN) -> DataFrame:
    """One row per distinct payload of a landed table, with ``distinct_count``
    and the parts of its earliest landing date.

    The aggregate is a hash aggregate with a map-side partial step, so copies
    collapse before the shuffle and a hot key never reaches one task whole.
    """
    cols = contracts.STAGED_ORDER[table]
    grouped = landed.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.min(landing_date(F.col(path_col))).alias("_landing"),
    )
    return grouped.select(
        *cols,
        "distinct_count",
        F.year("_landing").cast("int").alias("year"),
        F.month("_landing").cast("int").alias("month"),
        F.dayofmonth("_landing").cast("int").alias("day"),
    )


def distinct_payload(landed: DataFrame, table: str) -> DataFrame:
    """Staged rows without counts: distinct over every contract column.

    Already staged input (with ``distinct_count``) is passed through as its
    contract columns, since it holds one row per payload.
    """
    cols = contracts.TABLES[table].fieldNames()
    if "distinct_count" in landed.columns:
        return landed.select(*cols)
    return landed.select(*cols).distinct()
