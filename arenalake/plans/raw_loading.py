"""Loads raw JSON files into the typed standard tables, and sets aside what doesn't fit."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake import contracts, sinks
from arenalake.functions import landing_date
from arenalake.operators import quality

REJECTS = "rejected"


def load_raw_files(raw: DataFrame, standard: str, fmt: str = "parquet") -> DataFrame:
    """Turn raw files (``path, body``) into one standard table for each contract, under ``standard/<table>``,
    partitioned by landing day, and return ``table_name, path, row_index, day, accepted, etl_id`` for each element.

    An element that breaks no rule becomes a row of its table, with the raw file's path as ``source_file``, so that staging
    reads the table like any landed one. All others go to ``standard/rejected`` with their text and
    every reason (``column: rule``), as does a file that holds no JSON array. Equal elements all stay.
    Exactly the days of these files are replaced, in all six tables, so pass every file of a day: loading a
    day again leaves no trace of what it held before.
    """
    parts = contracts.PARTITION_COLUMNS
    elements = sinks.saved(quality.judged_elements(raw).withColumns({
        "accepted": F.size("faults") == 0, "year": F.year("day"), "month": F.month("day"), "day_": F.dayofmonth("day")}))
    days = raw.where(quality.table_from_path("path", "raw").isin(quality.RAW_TABLES)).select(landing_date("path").alias("day"))
    dates = [(r.day.year, r.day.month, r.day.day) for r in days.where("day is not null").distinct().collect()]
    placed = ["year", "month", F.col("day_").alias("day")]

    def table(name: str) -> DataFrame:
        return elements.where(F.col("accepted") & (F.col("table_name") == name)).select(
            *contracts.TABLES[name].fieldNames(), F.col("path").alias(contracts.PATH_COLUMN), *placed)

    reason = F.array_join(F.transform("faults", lambda f: F.concat_ws(": ", f["column"], f["rule"])), ", ")
    tables = {name: table(name) for name in contracts.TABLES}
    tables[REJECTS] = elements.where(~F.col("accepted")).select("table_name", "path", "row_index", "text", reason.alias("reason"), *placed)
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda t: sinks.replace_partitions(t[1], f"{standard.rstrip('/')}/{t[0]}", dates, fmt, parts), tables.items()))
    return elements.select("table_name", "path", "row_index", "day", "accepted", F.when(F.col("accepted"), F.col("etl_id")).alias("etl_id"))
