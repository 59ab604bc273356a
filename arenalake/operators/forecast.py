"""A forecast of hourly traffic from its daily and weekly rhythm."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.functions import floor_time
from arenalake.operators.staging import distinct_payload
from arenalake.sinks import saved

HISTORY, WEEK = 28, 7  # days


def hourly_turns(turns: DataFrame) -> DataFrame:
    """``hour, turns`` for every clock hour with turns, copies counted once."""
    return distinct_payload(turns, "lib_server_game").where("timestamp is not null").groupBy(
        floor_time("timestamp", "hour").alias("hour")).agg(F.count("*").alias("turns"))


def _rhythm(hourly: DataFrame, start: dt.datetime, origins: list[dt.datetime]) -> DataFrame:
    """For each hour of the week after each origin, the mean traffic of the weeks before it: ``plain`` over all
    hours, ``daily`` at this hour of the day, ``weekly`` at this hour of the week, ``latest`` over the last week.
    Means are taken over the part of these weeks that lies after ``start``."""
    at = F.array(*[F.struct(F.lit(o).cast("timestamp_ntz").alias("origin"), F.lit(float(min(HISTORY, max(WEEK, (o - start).days)))).alias("days"))
                   for o in origins])
    zones = hourly.sparkSession.range(1).select(F.inline(at))
    slots = zones.select("origin", "days", F.explode(F.sequence(F.lit(0), F.lit(24 * WEEK - 1))).alias("slot"))
    age = F.expr("timestampdiff(HOUR, hour, origin)")  # from 1, for the hour before the origin
    past = hourly.select("hour", "turns", F.inline(at)).withColumn("age", age).where(F.col("age").between(1, 24 * HISTORY)).select(
        "origin", "turns", "age", F.pmod(-F.col("age"), F.lit(24 * WEEK)).alias("slot"))

    def mean(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("turns").alias(name))

    clock = F.col("slot") % 24
    found = (slots.withColumn("clock", clock)
             .join(mean(past, ["origin"], "plain"), "origin", "left").join(mean(past.where(F.col("age") <= 24 * WEEK), ["origin"], "latest"), "origin", "left")
             .join(mean(past.withColumn("clock", clock), ["origin", "clock"], "daily"), ["origin", "clock"], "left")
             .join(mean(past, ["origin", "slot"], "weekly"), ["origin", "slot"], "left")
             .na.fill(0, ["plain", "latest", "daily", "weekly"]))
    return found.select(
        "origin", (F.col("origin") + F.make_dt_interval(hours=F.col("slot"))).alias("hour"), (F.col("plain") / (24 * F.col("days"))).alias("plain"),
        (F.col("latest") / (24 * WEEK)).alias("latest"), (F.col("daily") / F.col("days")).alias("daily"), (F.col("weekly") * WEEK / F.col("days")).alias("weekly"))


def _blend(by_day: Column, by_week: Column, by_level: Column) -> Column:
    shape = F.col("plain") + by_day * (F.col("daily") - F.col("plain")) + by_week * (F.col("weekly") - F.col("daily"))
    level = 1 + by_level * (F.coalesce(F.try_divide("latest", "plain"), F.lit(1.0)) - 1)
    return F.greatest(F.lit(0.0), shape * level)


def traffic_forecast(turns: DataFrame, now: dt.datetime) -> DataFrame:
    """The turns to expect in each hour of the week from ``now``, beside the ``actual`` ones: ``hour, forecast,
    plain, actual``, with the mean of the last four weeks as ``plain``.

    How much of the daily and weekly rhythm and of the latest change in level to carry on is
    what would have forecast the last three weeks best, each from what was known before it. Only turns before
    ``now`` matter to the forecast. Without any it is 0.
    """
    hourly = saved(hourly_turns(turns))
    known = hourly.where(F.col("hour") < F.lit(now).cast("timestamp_ntz"))
    start = known.agg(F.min("hour")).first()[0] or now
    tried = [now - dt.timedelta(WEEK * i) for i in (1, 2, 3)]
    tried = [o for o in tried if o - dt.timedelta(WEEK) >= start]
    best = (0.0, 0.0, 0.0)
    if tried:
        ways = F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip("dwl", way)]) for way in product((0.0, 0.5, 1.0), repeat=3)])
        errors = _rhythm(known, start, tried).join(known, "hour", "left").select("*", F.inline(ways)).groupBy("d", "w", "l").agg(
            F.avg(F.abs(_blend(F.col("d"), F.col("w"), F.col("l")) - F.coalesce("turns", F.lit(0)))).alias("error"))
        best = errors.orderBy("error", "d", "w", "l").select("d", "w", "l").first()
    return _rhythm(known, start, [now]).join(hourly, "hour", "left").select(
        "hour", _blend(*map(F.lit, best)).alias("forecast"), "plain", F.coalesce("turns", F.lit(0)).cast("long").alias("actual"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """The mean absolute error of a forecast, and that of the plain mean: one row."""
    return forecast.agg(*[F.avg(F.abs(F.col(c) - F.col("actual"))).alias(f"{c}_error") for c in ("forecast", "plain")])
