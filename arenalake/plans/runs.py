"""Jobs run over a folder of landed tables (one ``<name>.parquet`` per table),
writing their tables into a fresh folder inside the shared checkpoint folder.

Each function takes a SparkSession and the folder, runs the job eagerly and
returns the written result read back lazily.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake import contracts, sinks
from arenalake.plans import jobs
from arenalake.sources import day_range, read_table


def _lake(spark: SparkSession) -> jobs.Lake:
    root = sinks.scratch_root(spark)
    return jobs.Lake(standard=f"{root}/standard", stage=f"{root}/stage", output=f"{root}/output")


def _landed(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in contracts.TABLES}


def stage_full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the staged turn table from all landed turns, twice: the second
    run must leave exactly the same table."""
    lake = _lake(spark)
    path = lake.staged("lib_server_game")
    landed = read_table(spark, tables_dir, "lib_server_game")
    jobs.full_refresh(landed, "lib_server_game", path, lake.fmt)
    jobs.full_refresh(landed, "lib_server_game", path, lake.fmt)
    return jobs.read_staged(spark, lake, "lib_server_game")


def latest_staged_days(staged: DataFrame, n: int = 2) -> list:
    """The ``n`` most recent partition dates of a staged table."""
    days = (staged.select(F.make_date("year", "month", "day").alias("d")).where(F.col("d").isNotNull())
            .distinct().orderBy(F.col("d").desc()).limit(n).collect())
    return [r.d for r in days]


def _bronze(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    lake = _lake(spark)
    staged = jobs.stage_landed(read_table(spark, tables_dir, table), table)
    sinks.write_partitioned(staged, lake.staged(table), lake.fmt)
    days = latest_staged_days(jobs.read_staged(spark, lake, table))
    d0, d1 = days[0], days[-1]
    return jobs.publish_bronze(spark, lake, table, d0, d1, f"{lake.output}/bronze")


def bronze_buffer_meta_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the two latest staged days of buffer_meta as a bronze catalog table."""
    return _bronze(spark, tables_dir, "buffer_meta")


def bronze_etl_meta_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the two latest staged days of etl_meta as a bronze catalog table."""
    return _bronze(spark, tables_dir, "etl_meta")


def bronze_log_meta_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the two latest staged days of log_meta as a bronze catalog table."""
    return _bronze(spark, tables_dir, "log_meta")


def bronze_game_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the two latest staged days of lib_server_game as a bronze catalog table."""
    return _bronze(spark, tables_dir, "lib_server_game")


def bronze_lobby_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the two latest staged days of lib_server_lobby as a bronze catalog table."""
    return _bronze(spark, tables_dir, "lib_server_lobby")


def daily_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the five tables over all landing dates, build both outputs, and
    report rows written per table and partition date."""
    return jobs.daily_refresh(spark, _lake(spark), _landed(spark, tables_dir))


def validate_raw_zone_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the whole raw zone and write the violation list as a table for
    review; returns the written table."""
    from arenalake.plans import reports
    return reports.validate_raw_zone_report(spark, tables_dir, out_path=f"{sinks.scratch_root(spark)}/violations")


def raw_to_standard_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all raw files into typed standard tables and a table of rejects, and
    tell for each element whether its table took it."""
    from arenalake.plans.raw_loading import load_raw_files
    return load_raw_files(read_table(spark, tables_dir, "raw_files"), _lake(spark).standard)


def ingest_readiness_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ingest trigger decision per topic, append it with the time it
    was taken to a decision log, and return the decisions."""
    from arenalake.plans import reports
    return reports.ingest_readiness_report(spark, tables_dir, log_path=f"{sinks.scratch_root(spark)}/decisions")


def _stage_into(spark: SparkSession, tables_dir: str, lake: jobs.Lake, tables: list[str]) -> dict[str, DataFrame]:
    for t in tables:
        staged = jobs.stage_landed(read_table(spark, tables_dir, t), t)
        sinks.write_partitioned(staged, lake.staged(t), lake.fmt, sort_within=jobs.LOOKUP_KEY[t])
    return {t: jobs.read_staged(spark, lake, t) for t in tables}


def game_metrics_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The game metrics job: stage the lobby and turn tables, build game
    metrics from the staged tables, write them partitioned by the game's start
    date (replacing only the dates written) and return the written table."""
    from arenalake.operators import metrics
    from arenalake.streaming.merges import GAME_METRICS_SCHEMA

    lake = _lake(spark)
    staged = _stage_into(spark, tables_dir, lake, ["lib_server_lobby", "lib_server_game"])
    sinks.write_partitioned(metrics.game_metrics(staged["lib_server_lobby"], staged["lib_server_game"]),
                            lake.out("game_metrics"), lake.fmt)
    return spark.read.schema(GAME_METRICS_SCHEMA).parquet(lake.out("game_metrics")).select(
        *GAME_METRICS_SCHEMA.fieldNames())


def message_flow_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message trail job: stage the log, broker and run tables, build the
    trail from the staged tables, write it partitioned by the log date
    (replacing only the dates written) and return the written table."""
    from arenalake.operators import flow
    from arenalake.streaming.merges import MESSAGE_FLOW_SCHEMA

    lake = _lake(spark)
    staged = _stage_into(spark, tables_dir, lake, ["log_meta", "buffer_meta", "etl_meta"])
    sinks.write_partitioned(flow.message_flow(staged["log_meta"], staged["buffer_meta"], staged["etl_meta"]),
                            lake.out("message_flow"), lake.fmt)
    return spark.read.schema(MESSAGE_FLOW_SCHEMA).parquet(lake.out("message_flow")).select(
        *MESSAGE_FLOW_SCHEMA.fieldNames())


def _stage_run(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    lake = _lake(spark)
    _stage_into(spark, tables_dir, lake, [table])
    return jobs.read_staged(spark, lake, table).select(*contracts.staged_schema(table).fieldNames())


def stage_buffer_meta_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage broker records into a date-partitioned table and return it."""
    return _stage_run(spark, tables_dir, "buffer_meta")


def stage_etl_meta_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage loader runs into a date-partitioned table and return it."""
    return _stage_run(spark, tables_dir, "etl_meta")


def stage_log_meta_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage log lines into a date-partitioned table and return it."""
    return _stage_run(spark, tables_dir, "log_meta")


def stage_game_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage turns into a date-partitioned table and return it."""
    return _stage_run(spark, tables_dir, "lib_server_game")


def stage_lobby_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage lobby joins into a date-partitioned table and return it."""
    return _stage_run(spark, tables_dir, "lib_server_lobby")


def game_metrics_window_run(spark: SparkSession, tables_dir: str, start=None, end=None,
                            margin_days: int = 1) -> DataFrame:
    """Game metrics for the games starting in [start, end] (by default the
    first half of the lobby's landed range), written to the output table so
    that only those start dates are replaced; the rows of those games that
    landed outside the margin are written beside it as a rerun report."""
    from arenalake.functions import landing_date
    from arenalake.operators import metrics
    from arenalake.streaming.merges import GAME_METRICS_SCHEMA

    lobby = read_table(spark, tables_dir, "lib_server_lobby")
    turns = read_table(spark, tables_dir, "lib_server_game")
    if start is None or end is None:
        b = lobby.select(landing_date(contracts.PATH_COLUMN).alias("d")).agg(
            F.min("d").alias("lo"), F.max("d").alias("hi")).first()
        start, end = b.lo, b.lo + (b.hi - b.lo) / 2
    lake = _lake(spark)
    rows, late = metrics.game_metrics_window(lobby, turns, start, end, margin_days)
    dates = [(d.year, d.month, d.day) for d in day_range(start, end)]
    sinks.replace_partitions(rows, lake.out("game_metrics"), dates, lake.fmt)
    if late is not None:
        late.write.mode("overwrite").parquet(lake.out("game_metrics_rerun_dates"))
    return spark.read.schema(GAME_METRICS_SCHEMA).parquet(lake.out("game_metrics")).select(
        *GAME_METRICS_SCHEMA.fieldNames())


def erase_inactive_players_run(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2024, 1, 8)) -> DataFrame:
    """Write the tables without the players last seen before ``cutoff``, and count the changed rows."""
    from arenalake.plans.erasure import TEXTS, TOKENS, erase_inactive_players
    tables = {t: read_table(spark, tables_dir, t) for t in (*TOKENS, *TEXTS)}
    return erase_inactive_players(tables, cutoff, f"{sinks.scratch_root(spark)}/cleaned")


def traffic_forecast_run(spark: SparkSession, tables_dir: str, now: dt.datetime = dt.datetime(2024, 1, 28)) -> DataFrame:
    """Forecast the turns of every hour of the week from ``now``, and write the forecast
    and its error, beside that of the plain mean, as tables."""
    from arenalake.operators import forecast
    out = f"{sinks.scratch_root(spark)}/traffic"
    found = sinks.saved(forecast.traffic_forecast(read_table(spark, tables_dir, "lib_server_game"), now))
    forecast.forecast_errors(found).write.parquet(f"{out}_errors")
    return found.select("hour", "forecast", "actual")
