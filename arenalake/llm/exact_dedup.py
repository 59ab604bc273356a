"""Exact de-duplication of texts against a persistent index of their digests.

The index is a table bucketed and sorted by digest, one row per distinct text
ever seen. A new batch is reduced to one row per digest, anti-joined with the
index by a sort-merge join that leaves the index where it lies, and what is new
is appended. Texts count as equal when they are identical after every run of
white space (space, tab, line ends) is replaced by one space; null is empty.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.llm.frames import free_name, saved
from arenalake.sinks import scratch_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256, in lowercase hex, of the text with white space made uniform."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


@dataclass(frozen=True)
class DigestIndex:
    """A catalog table of ``digest`` and ``keep_id``, bucketed and sorted by digest."""

    spark: SparkSession
    table: str

    @classmethod
    def open(cls, spark: SparkSession, table: str, location: str, buckets: int | None = None) -> DigestIndex:
        """Open the index stored at ``location``, or start an empty one there.

        ``buckets`` is fixed when the index is made; by default it equals the
        session's shuffle partitions, so that lookups need no shuffle of the index.
        """
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {n} BUCKETS LOCATION '{location}'"
        )
        return cls(spark, table)

    @classmethod
    def temporary(cls, spark: SparkSession) -> DigestIndex:
        """A fresh, empty index in the shared checkpoint folder."""
        return cls.open(spark, f"digest_index_{uuid.uuid4().hex}", scratch_root(spark))

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add_new(self, firsts: DataFrame) -> None:
        """Append those of ``firsts`` (one row per digest) that the index lacks."""
        new = firsts.join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        saved(new.select("digest", "keep_id")).write.insertInto(self.table)


def duplicate_groups(docs: DataFrame, index: DigestIndex, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row, the text group it belongs to; new texts enter the index.

    Returns ``key, keep_id, group_size, kept, text_sha256``: the key of the row
    that stays (from an earlier batch if the index knows the text, else the
    smallest of this batch, nulls last), the number of this batch's rows with
    the text, and whether this row carries the staying key. Rows that repeat
    both text and key are all marked kept; ``first_rows`` leaves one of them.
    An empty table gives an empty result. Other columns are ignored.
    """
    marked = saved(docs.select(F.col(key).alias("key"), text_digest(F.col(text)).alias("digest")))
    groups = marked.groupBy("digest").agg(F.min("key").alias("keep_id"), F.count("*").alias("group_size"))
    index.add_new(groups)
    # The decided groups are written out so that the last join reads both sides
    # afresh: a digest shared by a large part of all rows is then split over tasks.
    decided = saved(groups.drop("keep_id").join(index.rows().hint("merge"), "digest"))
    return marked.join(decided.hint("merge"), "digest").select(
        F.col("key").alias(key), "keep_id", "group_size",
        F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def first_rows(docs: DataFrame, index: DigestIndex, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay: one per text the index has not seen, with
    the smallest key (nulls last; among full ties any one), all columns kept.

    Copies are combined before the shuffle, so a text repeated by a large part
    of all rows costs one row per task. New texts enter the index.
    """
    row, digest = free_name(docs, "row"), free_name(docs, "digest")
    order = F.struct(F.col(key).isNull(), F.col(key))
    firsts = (
        docs.groupBy(text_digest(F.col(text)).alias(digest))
        .agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in docs.columns]), order).alias(row))
    )
    known = index.rows().select(F.col("digest").alias(digest)).hint("merge")
    # Written before the index grows, as the index is read where it lies.
    fresh = saved(firsts.join(known, digest, "left_anti"))
    fresh.select(F.col(digest).alias("digest"), F.col(f"{row}.{key}").alias("keep_id")).write.insertInto(index.table)
    return fresh.select(f"{row}.*")
