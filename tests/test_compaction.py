"""Compaction rewrites only fragmented partitions; republishing replaces a table."""

from __future__ import annotations

from pyspark.sql import functions as F

from arenalake import sinks
from arenalake.plans import jobs

SCHEMA = "v string, year int, month int, day int"


def _files(spark, path):
    df = spark.read.schema(SCHEMA).parquet(path).select("day", F.col("_metadata.file_path").alias("f")).distinct()
    out = {}
    for r in df.collect():
        out.setdefault(r.day, set()).add(r.f)
    return out


def test_only_fragmented_partitions_are_rewritten(spark, scratch):
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL(SCHEMA)
    path = f"{scratch}/t"
    one = spark.createDataFrame([(f"a{i}", 2024, 1, 1) for i in range(10)], SCHEMA)
    one.coalesce(1).write.partitionBy("year", "month", "day").parquet(path)
    many = spark.createDataFrame([(f"b{i}", 2024, 1, 2) for i in range(30)], SCHEMA)
    many.repartition(3).write.mode("append").partitionBy("year", "month", "day").parquet(path)
    before = _files(spark, path)
    rows_before = sorted(spark.read.schema(SCHEMA).parquet(path).collect())
    assert len(before[1]) == 1 and len(before[2]) == 3
    done = jobs.compact_partitions(spark, path, schema, max_records_per_file=100)
    assert done == [(2024, 1, 2)]
    after = _files(spark, path)
    assert after[1] == before[1] and len(after[2]) == 1
    assert sorted(spark.read.schema(SCHEMA).parquet(path).collect()) == rows_before
    assert jobs.compact_partitions(spark, path, schema, max_records_per_file=100) == []


def test_a_partition_of_many_files_settles_after_one_run(spark, scratch):
    from pyspark.sql import types as T
    schema, path = T.StructType.fromDDL(SCHEMA), f"{scratch}/t"
    rows = spark.createDataFrame([(f"v{i % 400}", 2024, 1, 1 + i % 2) for i in range(1000)], SCHEMA)
    rows.repartition(20).write.partitionBy("year", "month", "day").parquet(path)
    assert len(jobs.compact_partitions(spark, path, schema, max_records_per_file=100)) == 2
    after = _files(spark, path)
    assert all(5 <= len(files) <= 10 for files in after.values())
    assert jobs.compact_partitions(spark, path, schema, max_records_per_file=100) == []
    assert _files(spark, path) == after
    assert sorted(spark.read.schema(SCHEMA).parquet(path).collect()) == sorted(rows.collect())


def test_republishing_replaces_the_catalog_table(spark, scratch):
    df1 = spark.createDataFrame([("a", 2024, 1, 1)], SCHEMA)
    df2 = spark.createDataFrame([("b", 2024, 1, 2), ("c", 2024, 1, 2)], SCHEMA)
    sinks.publish_catalog_table(spark, df1, "published_test", f"{scratch}/pub", "first", {"quality": "bronze"})
    t = sinks.publish_catalog_table(spark, df2, "published_test", f"{scratch}/pub", "second", {"quality": "bronze"})
    assert sorted(r.v for r in t.collect()) == ["b", "c"]
    detail = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED published_test").collect()}
    assert detail.get("Comment") == "second"
