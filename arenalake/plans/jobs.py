"""End-to-end lake jobs: stage landed tables, build the output tables, publish
bronze catalog tables and keep file layouts compact.

A job reads its inputs as DataFrames (from lake folders or tables), runs the
operators, and writes partitioned tables. Zone roots are arguments; nothing is
implied from an environment.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake import contracts, sinks
from arenalake.operators import flow, metrics, staging
from arenalake.sources import day_range, read_day_folders, read_listed_days, read_optional

STAGED_TABLES = list(contracts.TABLES)

# The key each staged table is sorted by inside its files, the one later merges
# and joins look rows up by.
LOOKUP_KEY = {
    "lib_server_game": ["game_token"],
    "lib_server_lobby": ["game_token"],
    "log_meta": ["msg_id"],
    "buffer_meta": ["msg_id"],
    "etl_meta": ["etl_id"],
}


@dataclass(frozen=True)
class Lake:
    """Roots of the lake's zones and the table format of staged and output tables."""

    standard: str
    stage: str
    output: str
    fmt: str = "parquet"

    def staged(self, table: str) -> str:
        return f"{self.stage.rstrip('/')}/{table}"

    def out(self, table: str) -> str:
        return f"{self.output.rstrip('/')}/{table}"


def _date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _part_date() -> F.Column:
    return F.make_date(F.col("year"), F.col("month"), F.col("day"))


def stage_landed(
    landed: DataFrame, table: str, start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Staged rows of a landed table, limited to payloads whose first landing
    date lies in [start, end] when a window is given.

    ``landed`` should cover the window plus the look-back on both sides, so
    that copies landing next to the window are merged before the cut.
    """
    staged = staging.stage_rows(landed, table)
    if start is not None and end is not None:
        staged = staged.where(_part_date().between(F.lit(_date(start)), F.lit(_date(end))))
    return staged


def stage_table(
    spark: SparkSession, lake: Lake, table: str, start: dt.date | str, end: dt.date | str,
    lookback_days: int = 1,
) -> DataFrame:
    """Stage one table for landing dates [start, end] from the standard zone.

    Reads the window plus ``lookback_days`` on each side, so a copy that landed
    a day away is merged with its twin, and replaces exactly the window's dates: one
    whose rows all moved to an earlier date is emptied, others survive a rerun untouched.
    """
    s, e = _date(start), _date(end)
    day_range(s, e)
    margin = dt.timedelta(days=lookback_days)
    landed = read_day_folders(spark, lake.standard, table, s - margin, e + margin, lake.fmt)
    staged = stage_landed(landed, table, s, e)
    sinks.replace_partitions(staged, lake.staged(table), [(d.year, d.month, d.day) for d in day_range(s, e)], lake.fmt,
                             sort_within=LOOKUP_KEY[table])
    return read_staged(spark, lake, table, s, e)


def read_staged(
    spark: SparkSession, lake: Lake, table: str, start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """A staged table, optionally pruned to partition dates [start, end]."""
    df = read_optional(spark, lake.staged(table), contracts.staged_schema(table), lake.fmt)
    if start is not None and end is not None:
        df = df.where(_part_date().between(F.lit(_date(start)), F.lit(_date(end))))
    return df


def full_refresh(landed: DataFrame, table: str, path: str, fmt: str = "parquet") -> None:
    """Rebuild a whole staged table from all landed history: every existing
    partition is replaced, and partitions absent from the new rows disappear."""
    sinks.write_partitioned(staging.stage_rows(landed, table), path, fmt, replace="all",
                            sort_within=LOOKUP_KEY[table])


def build_outputs(
    spark: SparkSession, lake: Lake, start: dt.date | str | None = None,
    end: dt.date | str | None = None, only: list[str] | None = None,
) -> dict[str, DataFrame]:
    """Build game_metrics and message_flow from the staged tables.

    A window picks the games that start in it and the messages logged in it.
    All their staged rows are read, whenever they landed, so totals are always
    whole; exactly the window's dates are replaced. Without a window each output is
    built anew, and dates without rows disappear. ``only`` names the outputs to build (default: both).
    """
    from concurrent.futures import ThreadPoolExecutor

    window = start is not None and end is not None
    staged = {t: read_staged(spark, lake, t) for t in STAGED_TABLES}
    lobby, turns, logs = (staged[t] for t in ("lib_server_lobby", "lib_server_game", "log_meta"))
    dates: list[tuple] = []
    if window:
        s, e = _date(start), _date(end)
        dates = [(d.year, d.month, d.day) for d in day_range(s, e)]
        inside = F.to_date("timestamp").between(F.lit(s), F.lit(e))
        logs = logs.where(inside)
        games = lobby.groupBy("game_token").agg(F.min("timestamp").alias("timestamp")).where(inside).select("game_token")
        lobby, turns = (rows.join(games, "game_token", "left_semi") for rows in (lobby, turns))
    outputs = {
        "game_metrics": metrics.game_metrics(lobby, turns),
        "message_flow": flow.message_flow(logs, staged["buffer_meta"], staged["etl_meta"]),
    }
    if only is not None:
        outputs = {name: outputs[name] for name in only}
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [
            pool.submit(sinks.replace_partitions, df, lake.out(name), dates, lake.fmt) if window
            else pool.submit(sinks.write_partitioned, df, lake.out(name), lake.fmt, "all")
            for name, df in outputs.items()
        ]
    for fut in done:
        fut.result()
    return outputs


def publish_bronze(
    spark: SparkSession, lake: Lake, table: str, d0: dt.date | str, d1: dt.date | str,
    location_root: str, name: str | None = None,
) -> DataFrame:
    """Publish two named staged days of a table as a catalog table.

    The table is named after the staged table (``stage__<table>``), carries a
    comment and the property ``quality = bronze``, and is partitioned by
    ``year, month, day``. A named day with no staged rows is an error.
    """
    days = sorted({_date(d0), _date(d1)})
    rows = read_listed_days(spark, lake.staged(table), days, contracts.staged_schema(table), lake.fmt,
                            require_all=True)
    ordered = rows.select(*contracts.staged_schema(table).fieldNames())
    return sinks.publish_catalog_table(
        spark, ordered, name or f"stage__{table}", f"{location_root.rstrip('/')}/{table}",
        comment=f"Staged {table} rows of {', '.join(map(str, days))}: one row per distinct payload with its copy count.",
        properties={"quality": "bronze"},
    )


def compact_partitions(
    spark: SparkSession, path: str, schema, max_records_per_file: int = 1_000_000,
    fmt: str = "parquet",
) -> list[tuple[int, int, int]]:
    """Rewrite the partitions of a date-partitioned table whose files are less
    than half full on average into files of at most ``max_records_per_file`` rows.

    Partitions in one file are left untouched. The rows of each other one are
    dealt evenly to files that are to be four fifths full, whichever task writes
    them, so a second run finds nothing to do. The rows to rewrite are
    first saved by a reliable checkpoint, so the rewrite does not read the
    files it replaces; dynamic overwrite then swaps each partition as a whole.
    Returns the rewritten partitions.
    """
    parts = contracts.PARTITION_COLUMNS
    table = read_optional(spark, path, schema, fmt)
    layout = table.select(*parts, F.col("_metadata.file_path").alias("f")).groupBy(*parts).agg(
        F.count_distinct("f").alias("files"), F.count(F.lit(1)).alias("rows"))
    fragmented = layout.where(
        (F.col("files") > 1) & (F.col("files") > F.ceil(2 * F.col("rows") / F.lit(max_records_per_file)))
    ).select(*parts, F.ceil(1.25 * F.col("rows") / F.lit(max_records_per_file)).alias("_pieces")).collect()
    if not fragmented:
        return []
    keys = spark.createDataFrame(fragmented, "year int, month int, day int, _pieces long")
    rows = table.join(F.broadcast(keys), parts).checkpoint(eager=True)
    dealt = rows.withColumn("_piece", F.monotonically_increasing_id() % F.col("_pieces")).repartition(*parts, "_piece")
    (dealt.select(*table.columns).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", str(max_records_per_file))
     .partitionBy(*parts).save(path))
    return [(r.year, r.month, r.day) for r in fragmented]


def daily_refresh(
    spark: SparkSession, lake: Lake, landed: dict[str, DataFrame] | None = None,
    start: dt.date | str | None = None, end: dt.date | str | None = None,
    lookback_days: int = 1,
) -> DataFrame:
    """Stage all five tables, then build game_metrics and message_flow from the
    staged tables; return rows written per table and partition date.

    ``landed`` gives the landed rows of each table (with ``source_file``); when
    absent they are read from the standard zone for the window. A failing step
    does not undo earlier tables; outputs whose inputs failed are skipped and
    the failures are raised together at the end.
    """
    from concurrent.futures import ThreadPoolExecutor

    errors: dict[str, Exception] = {}
    window = start is not None and end is not None

    def stage_one(table: str) -> None:
        if landed is not None:
            staged = stage_landed(landed[table], table, start, end)
            dates = [(d.year, d.month, d.day) for d in day_range(start, end)] if window else []
            sinks.replace_partitions(staged, lake.staged(table), dates, lake.fmt, sort_within=LOOKUP_KEY[table])
        else:
            stage_table(spark, lake, table, start, end, lookback_days)

    # The five staging jobs are independent, so they run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(STAGED_TABLES)) as pool:
        futures = {table: pool.submit(stage_one, table) for table in STAGED_TABLES}
    for table, fut in futures.items():
        if fut.exception() is not None:
            errors[table] = fut.exception()
    needs = {"game_metrics": ["lib_server_lobby", "lib_server_game"],
             "message_flow": ["log_meta", "buffer_meta", "etl_meta"]}
    ready = [name for name, tables in needs.items() if not any(t in errors for t in tables)]
    if ready:
        try:
            build_outputs(spark, lake, start, end, ready)
        except Exception as err:
            errors["outputs"] = err
    written = []
    for table in STAGED_TABLES + list(needs):
        if table in errors or any(t in errors for t in needs.get(table, [])):
            continue
        path = lake.staged(table) if table in contracts.TABLES else lake.out(table)
        df = spark.read.format(lake.fmt).load(path)
        if window:
            df = df.where(_part_date().between(F.lit(_date(start)), F.lit(_date(end))) | F.col("year").isNull())
        written.append(
            df.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.col("year").cast("int"),
                    F.col("month").cast("int"), F.col("day").cast("int"), "rows"))
    if errors:
        raise RuntimeError("daily refresh failed at: " + ", ".join(f"{k} ({v})" for k, v in errors.items()))
    out = written[0]
    for df in written[1:]:
        out = out.unionByName(df)
    return out


def register_lake_views(spark: SparkSession, lake: Lake) -> list[str]:
    """Expose the staged tables as ``stage__<table>`` and the outputs as
    ``output__<table>`` temporary views, for analysts who query in SQL.
    Tables not written yet are skipped; returns the registered view names."""
    from arenalake.sources import register_views

    frames: dict[str, DataFrame] = {}
    for table in STAGED_TABLES:
        df = read_optional(spark, lake.staged(table), contracts.staged_schema(table), lake.fmt)
        frames[f"stage__{table}"] = df
    for name in ("game_metrics", "message_flow"):
        try:
            frames[f"output__{name}"] = spark.read.format(lake.fmt).load(lake.out(name))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
    register_views(frames)
    return sorted(frames)
