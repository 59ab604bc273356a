"""Reports about the lake itself: late landings, duplication, loader runs and
the dates a windowed staging run leaves for a rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake import contracts
from arenalake.functions import landing_date, normalize_mode

EVENT_TABLES = ["log_meta", "buffer_meta", "lib_server_game", "lib_server_lobby"]


def _tagged(landed: dict[str, DataFrame], tables: list[str], *cols: str) -> DataFrame:
    parts = [landed[t].select(F.lit(t).alias("table_name"), *cols) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(landed: dict[str, DataFrame]) -> DataFrame:
    """Per table, event date and days late (>= 1): rows that landed on a later
    day than their timestamp, repeats included."""
    rows = _tagged(landed, EVENT_TABLES, "timestamp", contracts.PATH_COLUMN).where(F.col("timestamp").isNotNull())
    dated = rows.select("table_name", F.to_date("timestamp").alias("event_date"),
                        landing_date(contracts.PATH_COLUMN).alias("landing_date"))
    late = dated.select("table_name", "event_date",
                        F.datediff("landing_date", "event_date").cast("int").alias("days_late"))
    return late.where(F.col("days_late") >= 1).groupBy("table_name", "event_date", "days_late").agg(
        F.count(F.lit(1)).alias("rows"))


def duplicate_report(landed: dict[str, DataFrame]) -> DataFrame:
    """Per table and landing date (each payload filed under its earliest
    landing date): rows, distinct payloads, redundant copies, and payloads
    whose message id is shared with another payload of the table."""
    out = None
    for table, df in landed.items():
        cols = contracts.TABLES[table].fieldNames()
        ident = "etl_id" if table == "etl_meta" else "msg_id"
        payloads = df.groupBy(*cols).agg(
            F.count(F.lit(1)).alias("n"), F.min(landing_date(contracts.PATH_COLUMN)).alias("landing_date"))
        shared = payloads.where(F.col(ident).isNotNull()).groupBy(ident).agg(
            F.count(F.lit(1)).alias("k")).where(F.col("k") > 1).select(ident, F.lit(True).alias("shared"))
        tagged = payloads.join(shared, ident, "left")
        per_day = tagged.groupBy("landing_date").agg(
            F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("payloads"),
            F.count_if(F.col("shared")).alias("same_message"),
        ).select(F.lit(table).alias("table_name"), "landing_date", "rows", "payloads",
                 (F.col("rows") - F.col("payloads")).alias("copies"), "same_message")
        out = per_day if out is None else out.unionByName(per_day)
    return out


def _runs(etl_meta: DataFrame) -> DataFrame:
    return etl_meta.select(*contracts.ETL_META.fieldNames()).distinct()


def etl_run_anomalies(landed: dict[str, DataFrame]) -> DataFrame:
    """Loader runs with broken metadata, one row per run and problem:
    'no_meta', 'no_end', 'end_before_start', 'conflicting_rows'."""
    runs = _runs(landed["etl_meta"])
    used = _tagged(landed, EVENT_TABLES, "etl_id").select("etl_id").where(F.col("etl_id").isNotNull()).distinct()
    known = runs.select("etl_id").distinct()
    no_meta = used.join(known, "etl_id", "left_anti").select("etl_id", F.lit("no_meta").alias("problem"))
    per_run = runs.groupBy("etl_id").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count_if(F.col("timestamp_end").isNull()).alias("open_rows"),
        F.count_if(F.col("timestamp_end") < F.col("timestamp_start")).alias("backwards"))
    no_end = per_run.where(F.col("open_rows") == F.col("payloads")).select(
        "etl_id", F.lit("no_end").alias("problem"))
    backwards = per_run.where(F.col("backwards") > 0).select("etl_id", F.lit("end_before_start").alias("problem"))
    # Two payloads are fine only as one open row plus one finished row.
    conflicting = per_run.where(
        (F.col("payloads") > 2) | ((F.col("payloads") == 2) & (F.col("open_rows") != 1))
    ).select("etl_id", F.lit("conflicting_rows").alias("problem"))
    return no_meta.unionByName(no_end).unionByName(backwards).unionByName(conflicting)


def loader_run_summary(landed: dict[str, DataFrame]) -> DataFrame:
    """Per run found in the four landed event tables: rows per table, files,
    first and last landing date, its metadata and duration."""
    short = {"log_meta": "log", "buffer_meta": "buffer", "lib_server_game": "game", "lib_server_lobby": "lobby"}
    rows = _tagged(landed, EVENT_TABLES, "etl_id", contracts.PATH_COLUMN).where(F.col("etl_id").isNotNull())
    per_file = rows.groupBy("etl_id", "table_name", contracts.PATH_COLUMN).agg(F.count(F.lit(1)).alias("n"))
    per_run = per_file.groupBy("etl_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("table_name") == t, F.col("n"))), F.lit(0)).cast("bigint").alias(f"rows_{s}")
          for t, s in short.items()],
        F.count_distinct(contracts.PATH_COLUMN).alias("files"),
        F.min(landing_date(contracts.PATH_COLUMN)).alias("first_landing"),
        F.max(landing_date(contracts.PATH_COLUMN)).alias("last_landing"))
    meta = _runs(landed["etl_meta"]).groupBy("etl_id").agg(
        F.min("service").alias("service"), F.min(normalize_mode("mode")).alias("mode"),
        F.min("timestamp_start").alias("started"), F.max("timestamp_end").alias("ended"))
    out = per_run.join(meta.withColumn("in_meta", F.lit(True)), "etl_id", "left")
    micros = F.timestamp_diff("MICROSECOND", F.col("started"), F.col("ended"))
    return out.select(
        "etl_id", "rows_log", "rows_buffer", "rows_game", "rows_lobby", "files", "first_landing", "last_landing",
        "service", "mode", "started", "ended",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("duration_seconds"),
        F.coalesce("in_meta", F.lit(False)).alias("in_meta"))


def rerun_dates_report(landed: DataFrame, table: str, start, end, lookback_days: int = 1) -> DataFrame:
    """After staging landing dates [start, end] with a look-back, the landing
    dates beyond the look-back that hold copies of the window's payloads, with
    how many such payloads and copies each holds."""
    cols = contracts.TABLES[table].fieldNames()
    ld = landing_date(contracts.PATH_COLUMN)
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    dated = landed.select(*cols, ld.alias("landing_date"))
    in_window = dated.where(F.col("landing_date").between(s, e)).select(*cols).distinct()
    lo, hi = F.date_sub(s, lookback_days), F.date_add(e, lookback_days)
    outside = dated.where(F.col("landing_date").isNotNull() & ~F.col("landing_date").between(lo, hi))
    cond = [outside[c].eqNullSafe(in_window[c]) for c in cols]
    hits = outside.join(in_window, cond, "left_semi")
    return hits.groupBy("landing_date").agg(
        F.count_distinct(F.struct(*cols)).alias("payloads"), F.count(F.lit(1)).alias("rows"))
