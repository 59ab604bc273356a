"""Join helpers that keep outer joins balanced under null and hot keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_keyed(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left outer equi-join on same-named ``keys``, strings or longs, where null keys
    never match.

    Rows with a null key cannot match, yet a plain shuffle join sends all of
    them to one task (they share one hash). Each null key is therefore salted
    with a hash of its row, which spreads those rows over all tasks; the join
    also requires the original key to be non-null, so a salt can never match.
    The salt is deterministic, so a retried task shuffles rows the same way.
    """
    digest = F.xxhash64(*[F.col(c) for c in left.columns])
    salt = {"bigint": digest, "string": F.concat(F.lit("\u0000"), digest.cast("string"))}
    spread_left = left.select("*", *[F.coalesce(F.col(k), salt[left.schema[k].dataType.simpleString()]).alias(f"__join_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [
        (spread_left[f"__join_{k}"] == right[k]) & spread_left[k].isNotNull() for k in keys])
    joined = spread_left.join(right, cond, "left")
    extra = [c for c in right.columns if c not in keys]
    return joined.select(*[spread_left[c] for c in left.columns], *[right[c] for c in extra])


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-spread rows over the cluster when they sit in fewer partitions than
    there are task slots, so per-row heavy work (parsing whole files) runs in
    parallel. Input that is already split wider is left alone."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *keys) if keys else df.repartition(slots)
