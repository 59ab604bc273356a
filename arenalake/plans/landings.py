"""Takes newly landed days into the output tables: every game and message that they touch is
worked out again, from the partitions that hold its rows, and only dates that change are written."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalake import contracts, sinks
from arenalake.functions import landing_date
from arenalake.operators import flow, metrics
from arenalake.operators.joins import left_join_keyed
from arenalake.plans.jobs import Lake, read_staged
from arenalake.plans.landing_index import PARTS, Restaged, distinct_dates, key_hash, on_dates, partitions, restage
from arenalake.sources import day_range, read_day_folders, read_optional
from arenalake.streaming.merges import GAME_METRICS_SCHEMA, MESSAGE_FLOW_SCHEMA


def rows_of(spark: SparkSession, lake: Lake, table: str, index: DataFrame, pick: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The staged rows that ``pick`` leaves of a table. Only the partitions are read in which the
    index, put through the same choice, knows any of them."""
    return pick(read_staged(spark, lake, table).where(on_dates(distinct_dates(pick(index).select("landed")))))


def having(keys: DataFrame, column: str) -> Callable[[DataFrame], DataFrame]:
    """Leaves the rows whose ``column`` is one of the keys."""
    wanted = keys.select(key_hash(keys, column).alias("wanted")).where("wanted is not null").distinct()
    return lambda rows: rows.join(wanted, key_hash(rows, column) == F.col("wanted"), "left_semi")


def apply_changes(spark: SparkSession, name: str, path: str, schema: T.StructType, old: DataFrame, fresh: DataFrame, fmt: str) -> DataFrame:
    """Replace the rows ``old`` of an output table by ``fresh``, equal rows counted, and report each
    date on which they differ: ``table_name, year, month, day, rows_before, rows_after, removed, added``.

    Only these dates are written. One that loses its last row is emptied.
    """
    columns = schema.fieldNames()
    signed = old.select(*columns, F.lit(-1).alias("n")).union(fresh.select(*columns, F.lit(1).alias("n")))
    changes = sinks.saved(signed.groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0"))
    dates = distinct_dates(changes.select(F.make_date(*PARTS)))
    current = read_optional(spark, path, schema, fmt).where(on_dates(dates)).select(*columns, F.lit(1).cast("long").alias("n"))
    counted = current.select(*PARTS, "n", F.lit(0).cast("long").alias("change")).union(
        changes.select(*PARTS, F.lit(0).cast("long"), "n")).groupBy(*PARTS)
    report = sinks.saved(counted.agg(
        F.sum("n").alias("rows_before"), F.sum(F.col("n") + F.col("change")).alias("rows_after"),
        F.sum(-F.least("change", F.lit(0))).alias("removed"), F.sum(F.greatest("change", F.lit(0))).alias("added"),
    ).select(F.lit(name).alias("table_name"), "*"))
    if dates:
        rows = current.union(changes).groupBy(*columns).agg(F.sum("n").alias("n")).where("n > 0")
        whole = rows.select(*columns, F.explode(F.sequence(F.lit(1), "n"))).select(*columns)
        sinks.replace_partitions(whole, path, partitions(dates), fmt)
    return report


def _game_changes(spark: SparkSession, lake: Lake, done: dict[str, Restaged]) -> DataFrame:
    lobby, turns = (done[t] for t in ("lib_server_lobby", "lib_server_game"))
    touched = having(sinks.saved(lobby.keys("game_token").union(turns.keys("game_token")).distinct()), "game_token")
    fresh = metrics.game_metrics(rows_of(spark, lake, "lib_server_lobby", lobby.index, touched),
                                 rows_of(spark, lake, "lib_server_game", turns.index, touched))
    path = lake.out("game_metrics")
    old = touched(read_optional(spark, path, GAME_METRICS_SCHEMA, lake.fmt))
    return apply_changes(spark, "game_metrics", path, GAME_METRICS_SCHEMA, old, fresh, lake.fmt)


def _message_changes(spark: SparkSession, lake: Lake, done: dict[str, Restaged]) -> DataFrame:
    log, buffer, runs = (done[t] for t in ("log_meta", "buffer_meta", "etl_meta"))

    def marked(keys: DataFrame, column: str, name: str, mark: str) -> DataFrame:
        return sinks.saved(keys.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct().withColumn(mark, F.lit(True)))

    messages = marked(log.keys("msg_id").union(buffer.keys("msg_id")), "msg_id", "message", "by_message")
    loads = marked(runs.keys("etl_id"), "etl_id", "run", "by_run")
    # Log rows without a message are known by their run alone.
    services = marked(log.touched.where("msg_id is null"), "etl_id", "run", "by_service")

    def touched(rows: DataFrame) -> DataFrame:
        names = rows.columns
        rows = rows.withColumns({"message": key_hash(rows, "msg_id"), "run": key_hash(rows, "etl_id")})
        for keys, column in ((messages, "message"), (loads, "run"), (services, "run")):
            rows = left_join_keyed(rows, keys, [column])
        return rows.where("by_message or by_run or (by_service and msg_id is null)").select(*names)

    logs = sinks.saved(rows_of(spark, lake, "log_meta", log.index, touched))
    fresh = flow.message_flow(logs, rows_of(spark, lake, "buffer_meta", buffer.index, having(logs, "msg_id")),
                              rows_of(spark, lake, "etl_meta", runs.index, having(logs, "etl_id")))
    path = lake.out("message_flow")
    old = touched(read_optional(spark, path, MESSAGE_FLOW_SCHEMA, lake.fmt))
    return apply_changes(spark, "message_flow", path, MESSAGE_FLOW_SCHEMA, old, fresh, lake.fmt)


def refresh_landing_range(
    spark: SparkSession, lake: Lake, start: dt.date | str, end: dt.date | str, landed: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Take the rows that landed from ``start`` to ``end`` into the staged tables and both outputs.

    Every game and message that a new row touches, or that a row touched which has since gone
    from these days, gets its full totals again, on whatever dates its rows landed and its results lie. Both
    outputs then equal a build over all that was ever taken in. ``landed`` gives each table's
    rows (with ``source_file``; those of other days are left out); by default they are read from the standard zone's day folders.
    Returns a row for each output and date that changed (see ``apply_changes``); repeating the run returns none.
    """
    days = day_range(start, end)

    def one(table: str) -> Restaged:
        rows = read_day_folders(spark, lake.standard, table, start, end, lake.fmt) if landed is None else landed[table].where(
            landing_date(contracts.PATH_COLUMN).between(F.lit(days[0]), F.lit(days[-1])))
        return restage(spark, lake.staged(table), table, rows, [str(d) for d in days], fmt=lake.fmt)

    with ThreadPoolExecutor(len(contracts.TABLES)) as pool:
        done = dict(zip(contracts.TABLES, pool.map(one, contracts.TABLES)))
        games, messages = pool.map(lambda job: job(spark, lake, done), (_game_changes, _message_changes))
        list(pool.map(Restaged.remember, done.values()))
    return games.union(messages)
