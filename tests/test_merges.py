"""Merges into output tables work out each row once."""

from pyspark.sql import functions as F

from arenalake import sinks


def _counted(spark, rows):
    """The rows, and how many of them were computed so far."""
    seen = spark.sparkContext.accumulator(0)

    def tell(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(tell, rows.schema), seen


def test_replacing_rows_works_the_fresh_ones_out_once(spark, scratch):
    rows = spark.range(10).select(F.col("id").alias("key"), (F.col("id") % 2).cast("int").alias("day"))
    fresh, seen = _counted(spark, rows)
    sinks.replace_matching(spark, f"{scratch}/out", rows.schema, fresh, [(rows, ["key"])], partition_columns=["day"])
    assert seen.value == 10
    assert spark.read.parquet(f"{scratch}/out").count() == 10
