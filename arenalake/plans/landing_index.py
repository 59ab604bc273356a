"""Stages newly landed rows without reading the landed history again.

Beside each staged table lies an index of its landings: for every payload, how often it
landed on which date, with hashes of the keys that the output tables are looked up by. Landed rows come
in *sources*, a source being whatever is always staged as a whole: a landing day, or
one batch of a stream. Staging a source again replaces what the index knows of it, so
a repeated run changes nothing.

The index tells which payloads a source shares with others, and so which staged rows move
or change their count. It also tells on which dates the rows of a game, message or
loader run landed, and so which partitions an output has to read. It is written last: a run
that ends early finds the same work to do when it is started again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalake import contracts, sinks
from arenalake.functions import landing_date
from arenalake.plans.jobs import LOOKUP_KEY
from arenalake.sources import read_optional

PARTS = contracts.PARTITION_COLUMNS
KEYS = ["game_token", "msg_id", "etl_id"]
# The keys by which the outputs look for rows of each table.
SOUGHT = {
    "lib_server_game": ["game_token"], "lib_server_lobby": ["game_token"], "log_meta": ["msg_id", "etl_id"],
    "buffer_meta": ["msg_id"], "etl_meta": ["etl_id"],
}
PAYLOAD = ["payload_a", "payload_b"]
INDEX = T.StructType([
    *[T.StructField(c, T.LongType()) for c in PAYLOAD], T.StructField("copies", T.LongType()),
    *[T.StructField(c, T.LongType()) for c in KEYS], T.StructField("landed", T.DateType()),
    T.StructField("source", T.StringType()),
])


def payload_digest(columns: list[str]) -> list[Column]:
    """128 bits that tell rows apart; a null differs from every value and keeps its place."""
    told = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*told).alias(PAYLOAD[0]), F.xxhash64(F.lit(1), *told).alias(PAYLOAD[1])]


def key_hash(rows: DataFrame, column: str) -> Column:
    """The hash of a key, which the index has in the key's place; null for none. Where two keys share
    one, both are worked out again, with the same results."""
    return F.col(column) if rows.schema[column].dataType == T.LongType() else F.when(F.col(column).isNotNull(), F.xxhash64(column))


def on_dates(dates: list[dt.date | None]) -> Column:
    """Whether a row lies in the partitions of these dates (None: the one without a date)."""
    known = [d for d in dates if d is not None]
    there = F.make_date(*PARTS).isin(known) if known else F.lit(False)
    return F.coalesce(there, F.lit(False)) | (F.col("year").isNull() if None in dates else F.lit(False))


def _parts_of(date: Column) -> list[Column]:
    return [f(date).cast("int").alias(p) for f, p in zip((F.year, F.month, F.dayofmonth), PARTS)]


def partitions(dates: list[dt.date | None]) -> list[tuple]:
    return [(None,) * 3 if d is None else (d.year, d.month, d.day) for d in dates]


def distinct_dates(*columns: DataFrame) -> list[dt.date | None]:
    """The distinct dates of some one-column frames: as many as there are partitions, at most."""
    found = columns[0]
    for more in columns[1:]:
        found = found.union(more)
    return [r[0] for r in found.distinct().collect()]


@dataclass(frozen=True)
class Restaged:
    """What is known once some sources of a table are staged: all landings, and those of the
    sources before and after."""

    path: str
    index: DataFrame
    entries: DataFrame
    touched: DataFrame
    sources: list[str]

    def keys(self, *columns: str) -> DataFrame:
        return self.touched.select(*columns)

    def remember(self) -> None:
        """Write the sources' landings to the index."""
        sinks.replace_partitions(self.entries, self.path, [(s,) for s in self.sources], partition_columns=["source"],
                                 sort_within=["source", *KEYS])


def restage(
    spark: SparkSession, staged_path: str, table: str, landed: DataFrame, sources: list[str],
    source: Column | None = None, lookback_days: int | None = None, fmt: str = "parquet",
) -> Restaged:
    """Stage the landed rows of some sources so that every payload has one row in the whole table,
    with all its copies counted, under its earliest landing date.

    ``landed`` holds all rows of the ``sources``, which ``source`` names for each row (default: its
    landing date). With ``lookback_days``, copies that landed further from all dates of these rows
    aren't looked for, and stay rows of their own. Only the partitions that payloads enter, leave or
    change in are written. Rows without a landing date are staged without one.
    """
    columns, path = contracts.STAGED_ORDER[table], f"{staged_path.rstrip('/')}__landings"
    date = landing_date(contracts.PATH_COLUMN)
    fresh = landed.withColumns({
        "landed": date, "source": F.coalesce(date.cast("string") if source is None else source, F.lit("undated"))})
    keys = [(key_hash(fresh, k) if k in SOUGHT[table] else F.lit(None).cast("long")).alias(k) for k in KEYS]
    entries = sinks.saved(fresh.select(*payload_digest(columns), *keys, "landed", "source").groupBy(
        *PAYLOAD, *KEYS, "landed", "source").agg(F.count("*").alias("copies")).select(*INDEX.fieldNames()))
    index = read_optional(spark, path, INDEX)
    mine = F.col("source").isin(sources)
    before, others = index.where(mine), index.where(~mine)
    touched = before.union(entries)

    near = others
    if lookback_days is not None:
        ends = entries.agg(F.min("landed"), F.max("landed")).first()
        margin = dt.timedelta(lookback_days)
        inside = F.lit(False) if ends[0] is None else F.col("landed").between(F.lit(ends[0] - margin), F.lit(ends[1] + margin))
        near = others.where(inside | F.col("landed").isNull())
    around = sinks.saved(near.join(touched.select(*PAYLOAD).distinct(), PAYLOAD, "left_semi").select(*PAYLOAD, "copies", "landed"))

    def placed(own: DataFrame, name: str) -> DataFrame:
        both = around.union(own.select(*around.columns))
        return both.groupBy(*PAYLOAD).agg(F.struct(F.sum("copies").alias("n"), F.min("landed").alias("date")).alias(name))

    moved = sinks.saved(placed(before, "old").join(placed(entries, "new"), PAYLOAD, "full").where(~F.col("old").eqNullSafe(F.col("new"))))
    dates = distinct_dates(*[moved.where(F.col(s).isNotNull()).select(f"{s}.date") for s in ("old", "new")])
    if dates:
        # Every payload's values and its new count meet on its new date. Rows are dealt out by date
        # for that, so they can be written from where they meet. Values that find no count stay out.
        values, unknown = F.struct(*columns).alias("values"), F.lit(None).cast("long").alias("n")
        arrived = fresh.select(F.col("landed").alias("date"), *payload_digest(columns), values, unknown)
        held = read_optional(spark, staged_path, contracts.staged_schema(table), fmt).where(on_dates(dates)).select("*", *payload_digest(columns))
        stays = F.col("moves").isNull()
        held = held.join(moved.withColumn("moves", F.lit(True)), PAYLOAD, "left").where(stays | F.col("new").isNotNull()).select(
            F.when(stays, F.make_date(*PARTS)).otherwise(F.col("new.date")).alias("date"), *PAYLOAD, values,
            F.when(stays, F.col("distinct_count")).alias("n"))
        counts = moved.where("new is not null").select(
            "new.date", *PAYLOAD, F.lit(None).cast(arrived.schema["values"].dataType).alias("values"), "new.n")
        rows = arrived.union(held).union(counts).repartitionByRange("date", *PAYLOAD).groupBy("date", *PAYLOAD).agg(
            F.first("values", ignorenulls=True).alias("values"), F.max("n").alias("n")).where("values is not null and n is not null")
        sinks.replace_partitions(
            rows.select("values.*", F.col("n").alias("distinct_count"), *_parts_of(F.col("date"))), staged_path, partitions(dates), fmt,
            sort_within=[*PARTS, *LOOKUP_KEY[table]], gathered=True)
    return Restaged(path, others.union(entries), entries, touched.select(*KEYS), sources)
