"""Delivery latency of messages from the application log to the broker and
from the broker to the end of the loader run that landed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SECONDS_PER_DAY = 86400


def _floor_ms(start: F.Column, end: F.Column) -> F.Column:
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(1000)).cast("bigint")


def delivery_latency(log: DataFrame, records: DataFrame, runs: DataFrame) -> DataFrame:
    """Per logged msg_id: first log time, first broker time, end of the run
    named by the earliest log row (its latest non-null end), and the two
    delays in whole milliseconds (negative values kept)."""
    first_log = log.where(F.col("msg_id").isNotNull()).groupBy("msg_id").agg(F.min(F.struct(
        F.col("timestamp").isNull().alias("n"), F.col("timestamp").alias("t"), F.col("etl_id").alias("e"))).alias("s"))
    first_log = first_log.select("msg_id", F.col("s.t").alias("log_time"), F.col("s.e").alias("etl_id"))
    queue = records.where(F.col("msg_id").isNotNull()).groupBy("msg_id").agg(F.min("timestamp").alias("queue_time"))
    ends = runs.groupBy("etl_id").agg(F.max("timestamp_end").alias("load_end"))
    out = first_log.join(queue, "msg_id", "left").join(ends, "etl_id", "left")
    return out.select(
        "msg_id", "log_time", "queue_time", "load_end",
        _floor_ms(F.col("log_time"), F.col("queue_time")).alias("queue_delay_ms"),
        _floor_ms(F.col("queue_time"), F.col("load_end")).alias("load_delay_ms"))


def exact_daily_quantiles(values: DataFrame, probs: dict[str, float]) -> DataFrame:
    """Nearest-rank quantiles per date of ``values(date, v)``: for each name,
    the smallest v with at least that fraction of the date's values <= v.

    Values are first counted per (date, value), so the ordering runs over
    distinct values, never over one row per message.
    """
    hist = values.groupBy("date", "v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("date").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("date", "v", F.sum("c").over(w).alias("cum"), F.sum("c").over(Window.partitionBy("date")).alias("n"))
    aggs = [F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(p)), F.col("v"))).alias(name)
            for name, p in probs.items()]
    return cum.groupBy("date").agg(*aggs)


def delivery_latency_daily(latency: DataFrame) -> DataFrame:
    """Per date of log time: messages with a queue delay, exact p50, p95 and
    p99 (nearest rank), the longest delay and messages per second."""
    vals = latency.where(F.col("queue_delay_ms").isNotNull()).select(
        F.to_date("log_time").alias("date"), F.col("queue_delay_ms").alias("v"))
    q = exact_daily_quantiles(vals, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})
    per = vals.groupBy("date").agg(F.count(F.lit(1)).alias("messages"), F.max("v").alias("max_delay_ms"))
    return per.join(q, "date").select(
        "date", "messages", "p50_ms", "p95_ms", "p99_ms", "max_delay_ms",
        (F.col("messages") / F.lit(SECONDS_PER_DAY)).cast("double").alias("per_second"))


def approx_latency_quantiles(latency: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per date: exact message count and approximate p50, p95 and p99 queue
    delays (rank error about 1/accuracy of the day's count)."""
    vals = latency.where(F.col("queue_delay_ms").isNotNull()).select(
        F.to_date("log_time").alias("date"), F.col("queue_delay_ms").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.95, 0.99], accuracy)
    return vals.groupBy("date").agg(F.count(F.lit(1)).alias("messages"), q.alias("q")).select(
        "date", "messages", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"))
