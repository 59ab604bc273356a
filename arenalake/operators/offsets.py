"""Ingest-trigger questions about the queue broker and the consumer's stored
offsets, asked of tables instead of live services.

``records`` are broker rows (``buffer_meta``): topic, partition, offset and
broker time. ``checkpoints`` are snapshots of the consumer's last processed
offset per topic partition. The ingest trigger waits until every partition has
state, until the backlog reaches the lowest stored offset plus a threshold in
every partition, and until the consumer is seen to move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.functions import floor_time
from pyspark.sql import Window

KEYS = ["topic", "partition"]


def partitions_without_checkpoint(records: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Topic partitions seen on the broker with no stored non-null offset."""
    seen = records.select(*KEYS).distinct()
    stored = checkpoints.where(F.col("last_offset").isNotNull()).select(*KEYS).distinct()
    return seen.join(stored, KEYS, "left_anti")


def latest_offsets(checkpoints: DataFrame) -> DataFrame:
    """Per topic partition, the last_offset of its latest snapshot with a
    non-null offset."""
    return (checkpoints.where(F.col("last_offset").isNotNull())
            .groupBy(*KEYS).agg(F.max(F.struct("taken_at", "last_offset")).alias("s"))
            .select(*KEYS, F.col("s.last_offset").alias("last_offset")))


def offset_target(checkpoints: DataFrame, threshold: int = 1000, mark: str = "min") -> DataFrame:
    """Per topic: partitions with a stored offset, and the offset the backlog
    must reach: the lowest (mark ``min``) or highest (``max``) latest stored
    partition offset plus ``threshold``."""
    agg = {"min": F.min, "max": F.max}[mark.lower()]
    return latest_offsets(checkpoints).groupBy("topic").agg(
        F.count(F.lit(1)).cast("int").alias("partitions"),
        (agg("last_offset") + F.lit(threshold)).cast("bigint").alias("target"),
    )


def backlog_ready(
    records: DataFrame, checkpoints: DataFrame, threshold: int = 1000, mark: str = "min",
    mode: str = "all",
) -> DataFrame:
    """Per topic with a target: broker partitions, how many reach the target
    with their highest offset, and whether the backlog is ready (mode ``all``:
    every partition; ``any``: at least one)."""
    high = records.groupBy(*KEYS).agg(F.max("offset").alias("high"))
    target = offset_target(checkpoints, threshold, mark).select("topic", "target")
    joined = high.join(target, "topic", "inner")
    per_topic = joined.groupBy("topic", "target").agg(
        F.count(F.lit(1)).cast("int").alias("partitions"),
        F.count_if(F.col("high") >= F.col("target")).cast("int").alias("partitions_ready"),
    )
    ready = (F.col("partitions_ready") == F.col("partitions")) if mode.lower() == "all" \
        else (F.col("partitions_ready") > 0)
    return per_topic.select("topic", "target", "partitions", "partitions_ready", ready.alias("ready"))


def state_at(checkpoints: DataFrame, t) -> DataFrame:
    """Per topic partition with a snapshot at or before ``t``: the last_offset
    of its latest such snapshot (which may be null)."""
    return (checkpoints.where(F.col("taken_at") <= F.lit(t).cast("timestamp_ntz"))
            .groupBy(*KEYS).agg(F.max(F.struct("taken_at", "last_offset")).alias("s"))
            .select(*KEYS, F.col("s.last_offset").alias("state")))


def offset_progress(checkpoints: DataFrame, before, after) -> DataFrame:
    """Per topic: partitions with a state at ``before``, how many hold a
    different state at ``after`` (null-safe), and whether any moved."""
    b = state_at(checkpoints, before).withColumnRenamed("state", "old")
    a = state_at(checkpoints, after).withColumnRenamed("state", "new")
    both = b.join(a, KEYS, "left")
    return both.groupBy("topic").agg(
        F.count(F.lit(1)).cast("int").alias("compared"),
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).cast("int").alias("changed"),
    ).select("topic", "compared", "changed", (F.col("changed") > 0).alias("progressed"))


def ingest_readiness(
    records: DataFrame, checkpoints: DataFrame, before, after, threshold: int = 1000,
) -> DataFrame:
    """The whole trigger check per broker topic: partitions, those without
    state, the offset target, whether the backlog is ready, whether the
    consumer progressed, and whether ingest may start."""
    parts = records.select(*KEYS).distinct().groupBy("topic").agg(
        F.count(F.lit(1)).cast("int").alias("partitions"))
    missing = partitions_without_checkpoint(records, checkpoints).groupBy("topic").agg(
        F.count(F.lit(1)).cast("int").alias("without_state"))
    ready = backlog_ready(records, checkpoints, threshold).select("topic", "target", "ready")
    moved = offset_progress(checkpoints, before, after).select("topic", "progressed")
    out = parts.join(missing, "topic", "left").join(ready, "topic", "left").join(moved, "topic", "left")
    without = F.coalesce("without_state", F.lit(0)).cast("int")
    ready_c = F.coalesce("ready", F.lit(False))
    return out.select(
        "topic", "partitions", without.alias("without_state"), "target", ready_c.alias("ready"),
        F.coalesce("progressed", F.lit(False)).alias("progressed"),
        ((without == 0) & ready_c).alias("may_start"),
    )


def broker_records(records: DataFrame) -> DataFrame:
    """Distinct broker records (topic, partition, offset). Copies that
    disagree keep the earliest time, the largest sizes and the smallest
    non-null msg_id."""
    return records.groupBy(*KEYS, "offset").agg(
        F.min("timestamp").alias("timestamp"),
        F.max("serialized_value_size").alias("serialized_value_size"),
        F.max("serialized_key_size").alias("serialized_key_size"),
        F.min("msg_id").alias("msg_id"),
    )


def consumer_lag(records: DataFrame, checkpoints: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Per snapshot with a stored offset: the highest broker offset seen by
    its time (``high``) and the number of distinct broker records of that
    partition with a higher offset than the stored one and a broker time at or
    before the snapshot (``lag``).

    Each record is first placed in its slab: the first snapshot of its
    partition taken at or after its broker time (an equi-join on hour buckets).
    The snapshots of a partition are cut into runs where the stored offset
    never decreases; within a run, the snapshots a record counts toward are one
    range, from its slab to the last snapshot whose stored offset is below the
    record's offset. That last snapshot is found by an as-of search ordered
    inside buckets of 2**bucket_bits offsets, carried over from earlier
    buckets, so no window holds more than one bucket. The ranges become +1/-1
    events, summed along the snapshots. Work grows with records times runs
    (one run unless the consumer moves backwards); no pairs are formed.
    """
    snaps = (checkpoints.where(F.col("last_offset").isNotNull())
             .select(*KEYS, "taken_at", "last_offset").distinct())
    by_time = Window.partitionBy(*KEYS).orderBy("taken_at")
    snaps = snaps.select(
        *KEYS, "taken_at", "last_offset",
        F.row_number().over(by_time).alias("slab"),
        F.lag("taken_at").over(by_time).alias("prev_taken_at"),
        F.lag("last_offset").over(by_time).alias("prev_offset"),
    )
    snaps = snaps.withColumn("run", F.sum(
        F.when(F.col("last_offset") < F.col("prev_offset"), 1).otherwise(0)).over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))).checkpoint(eager=True)
    recs = records.groupBy(*KEYS, "offset").agg(F.min("timestamp").alias("timestamp"))
    hour = floor_time("timestamp", "hour")
    first_hour = recs.agg(F.min(hour).alias("h")).first().h
    # Each slab (prev_taken_at, taken_at] listed under every hour it covers,
    # so records find their slab by an equi-join on (topic, partition, hour).
    # A snapshot older than every record covers its own hour only.
    start = F.least(F.coalesce(F.col("prev_taken_at"), F.lit(first_hour).cast("timestamp_ntz")), F.col("taken_at"))
    slab_hours = snaps.select(
        *KEYS, "slab", "prev_taken_at", "taken_at",
        F.explode(F.sequence(floor_time(start, "hour"), floor_time("taken_at", "hour"),
                             F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    ).where(F.col("hour").isNotNull())
    placed = recs.withColumn("hour", hour).join(slab_hours, [*KEYS, "hour"], "inner").where(
        (F.col("timestamp") <= F.col("taken_at"))
        & (F.col("prev_taken_at").isNull() | (F.col("timestamp") > F.col("prev_taken_at")))
    ).select(*KEYS, "slab", "offset")
    runs = snaps.groupBy(*KEYS, "run").agg(F.min("slab").alias("first"), F.max("slab").alias("last"))
    # One row per record and run that ends at or after the record's slab.
    per_run = placed.join(runs, KEYS).where(F.col("last") >= F.col("slab"))
    bucket = F.shiftright(F.col("offset"), bucket_bits).alias("bucket")
    marks = per_run.select(*KEYS, "run", "offset", bucket, F.lit(0).alias("kind"),
                           F.lit(None).cast("int").alias("i"), F.greatest("slab", "first").alias("lo"),
                           F.col("slab").cast("int").alias("slab")) \
        .unionByName(snaps.select(*KEYS, "run", F.col("last_offset").alias("offset"), bucket,
                                  F.lit(1).alias("kind"), F.col("slab").cast("int").alias("i"),
                                  F.lit(None).cast("int").alias("lo"), F.lit(None).cast("int").alias("slab")))
    # Materialized once: both the bucket carries and the in-bucket search read it.
    marks = marks.checkpoint(eager=True)
    # Highest snapshot index among thresholds in earlier buckets of the run.
    bucket_top = marks.groupBy(*KEYS, "run", "bucket").agg(F.max("i").alias("top"))
    carry = bucket_top.select(*KEYS, "run", "bucket", F.max("top").over(
        Window.partitionBy(*KEYS, "run").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("carry"))
    # Records sort before thresholds of equal offset, so only stored offsets below count.
    in_bucket = Window.partitionBy(*KEYS, "run", "bucket").orderBy("offset", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    spans = marks.join(carry, [*KEYS, "run", "bucket"]).withColumn(
        "hi", F.greatest(F.max("i").over(in_bucket), F.col("carry"))).where(
        (F.col("kind") == 0) & (F.col("hi") >= F.col("lo")))
    events = spans.select(*KEYS, F.col("lo").alias("slab"), F.lit(1).alias("d")).unionByName(
        spans.select(*KEYS, (F.col("hi") + 1).alias("slab"), F.lit(-1).alias("d")))
    deltas = events.groupBy(*KEYS, "slab").agg(F.sum("d").alias("d"))
    slab_high = marks.where(F.col("kind") == 0).groupBy(*KEYS, "slab").agg(F.max("offset").alias("slab_high"))
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = snaps.join(deltas, [*KEYS, "slab"], "left").join(slab_high, [*KEYS, "slab"], "left").select(
        *KEYS, "taken_at", "last_offset",
        F.max("slab_high").over(upto).alias("high"),
        F.sum(F.coalesce("d", F.lit(0))).over(upto).cast("bigint").alias("lag"))
    return out


def offset_gaps(records: DataFrame) -> DataFrame:
    """Maximal runs of offsets missing between the lowest and highest offset
    of each topic partition.

    Gap edges are found with equi-joins on the offsets themselves, which spread
    even a hot partition evenly; only the gaps, not the records, are then
    ordered to pair each gap's first missing offset with its last.
    """
    offs = records.select(*KEYS, "offset").distinct()
    nxt = offs.select(*KEYS, (F.col("offset") - 1).alias("offset"))
    prv = offs.select(*KEYS, (F.col("offset") + 1).alias("offset"))
    bounds = offs.groupBy(*KEYS).agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    starts = prv.join(offs, [*KEYS, "offset"], "left_anti").join(bounds, KEYS).where(
        F.col("offset") <= F.col("hi")).select(*KEYS, F.col("offset").alias("edge"), F.lit(0).alias("is_end"))
    ends = nxt.join(offs, [*KEYS, "offset"], "left_anti").join(bounds, KEYS).where(
        F.col("offset") >= F.col("lo")).select(*KEYS, F.col("offset").alias("edge"), F.lit(1).alias("is_end"))
    w = Window.partitionBy(*KEYS, "is_end").orderBy("edge")
    s = starts.withColumn("k", F.row_number().over(w)).select(*KEYS, "k", F.col("edge").alias("gap_start"))
    e = ends.withColumn("k", F.row_number().over(w)).select(*KEYS, "k", F.col("edge").alias("gap_end"))
    return s.join(e, [*KEYS, "k"]).select(
        *KEYS, "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"))


def retry_messages(records: DataFrame) -> DataFrame:
    """Messages the producer sent more than once: one msg_id on two or more
    distinct broker records, with the first and last broker time and the
    whole seconds between them."""
    recs = records.where(F.col("msg_id").isNotNull()).groupBy("msg_id", *KEYS, "offset").agg(
        F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    per_msg = recs.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("lo").alias("first_timestamp"),
        F.max("hi").alias("last_timestamp"))
    micros = F.timestamp_diff("MICROSECOND", F.col("first_timestamp"), F.col("last_timestamp"))
    return per_msg.where(F.col("records") >= 2).select(
        "msg_id", "records", "first_timestamp", "last_timestamp",
        F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("spread_seconds"))


def lost_messages(log: DataFrame, records: DataFrame) -> DataFrame:
    """Per day and logger: logged messages and those that never reached the
    broker. A message's day and logger come from its earliest log line."""
    first = log.where(F.col("msg_id").isNotNull()).groupBy("msg_id").agg(F.min(F.struct(
        F.col("timestamp").isNull().alias("no_ts"), F.col("timestamp").alias("ts"),
        F.col("name").isNull().alias("no_name"), F.col("name").alias("name"))).alias("s"))
    sent = records.where(F.col("msg_id").isNotNull()).select("msg_id").distinct().withColumn("sent", F.lit(True))
    msgs = first.join(sent, "msg_id", "left").select(
        F.to_date("s.ts").alias("date"), F.col("s.name").alias("logger"),
        F.col("sent").isNull().alias("lost"))
    return msgs.groupBy("date", "logger").agg(
        F.count(F.lit(1)).alias("logged"), F.count_if("lost").alias("lost"),
    ).select("date", "logger", "logged", "lost", (F.col("lost") / F.col("logged")).cast("double").alias("lost_ratio"))


def orphan_queue_records(log: DataFrame, records: DataFrame) -> DataFrame:
    """Broker records whose message the application never logged (or whose
    msg_id is null)."""
    recs = broker_records(records).select(*KEYS, "offset", "msg_id", "timestamp")
    logged = log.where(F.col("msg_id").isNotNull()).select("msg_id").distinct()
    keyed = recs.where(F.col("msg_id").isNotNull()).join(logged, "msg_id", "left_anti")
    return keyed.unionByName(recs.where(F.col("msg_id").isNull())).select(
        *KEYS, "offset", "msg_id", "timestamp")


def topic_throughput_minute(records: DataFrame) -> DataFrame:
    """Broker records and bytes per topic and minute of broker time."""
    recs = broker_records(records)
    return recs.groupBy("topic", floor_time("timestamp", "minute").alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("serialized_value_size"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.coalesce(F.sum(F.when(F.col("serialized_key_size") > 0, F.col("serialized_key_size"))), F.lit(0))
        .cast("bigint").alias("key_bytes"),
    ).where(F.col("minute").isNotNull())
