"""Small helpers shared by the corpus operations."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from arenalake.sinks import scratch_root


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read back.

    Cuts the lineage, survives lost executors, and lets Spark deal the rows out
    afresh (and split hot keys) in whatever join comes next.
    """
    path = scratch_root(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def light_batches(spark: SparkSession, most_bytes: int = 4 << 20) -> Iterator[None]:
    """Jobs run meanwhile send Python no more than about ``most_bytes`` at once.

    By default 10,000 texts travel together, and the executor and the worker each
    hold them all. A limit that the session sets itself stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    own = spark.conf.get(name, None) is None
    if own:
        spark.conf.set(name, str(most_bytes))
    try:
        yield
    finally:
        if own:
            spark.conf.unset(name)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts take about ``most_bytes``.

    Workers live on between tasks, so once a batch is done its freed memory goes back to the system.
    """
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    part = np.cumsum(sizes) // most_bytes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()
    _memory_trimmer()(0)


@lru_cache(maxsize=1)
def _memory_trimmer():
    """The C library's function that returns freed memory, if it has one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: 0)
