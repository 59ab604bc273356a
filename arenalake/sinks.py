"""Writers for partitioned lake tables and catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from arenalake.contracts import PARTITION_COLUMNS


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder for one run's intermediate tables, inside the shared
    checkpoint folder that the cluster names in ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return f"{base.rstrip('/')}/arenalake-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to a fresh scratch folder and read back, so that
    what follows neither computes them again nor reads what it is about to replace."""
    path = scratch_root(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame, path: str, fmt: str = "parquet", replace: str = "dynamic",
    partition_columns: list[str] | None = None, max_records_per_file: int | None = None,
    sort_within: list[str] | None = None, gathered: bool = False,
) -> None:
    """Write a table partitioned by date parts.

    ``replace="dynamic"`` replaces only the partitions present in ``df`` and
    leaves every other partition as it was; ``"all"`` replaces the whole table.
    Rows are rebalanced on the partition columns first, so each partition gets
    few files while AQE still splits a hot partition over several tasks (``gathered``
    rows already lie like that, and stay where they are).
    ``sort_within`` orders each file by the columns later lookups filter on,
    which makes the Parquet row-group statistics selective for them.
    """
    parts = partition_columns or PARTITION_COLUMNS
    mode = {"dynamic": "dynamic", "all": "static"}[replace]
    df = df if gathered else df.hint("rebalance", *parts)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = (
        df.write.format(fmt).mode("overwrite")
        .option("partitionOverwriteMode", mode).partitionBy(*parts)
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.save(path)


def replace_partitions(
    df: DataFrame, path: str, dates: list[tuple], fmt: str = "parquet", partition_columns: list[str] | None = None,
    sort_within: list[str] | None = None, gathered: bool = False,
) -> None:
    """Replace the partitions ``dates`` of a table with the rows of ``df``.

    Dynamic overwrite leaves a partition as it was when no row belongs to it.
    Here such a partition is emptied, so no stale row outlives its replacement: it is one whose files
    are still those from before. The rows are worked out once, and may come from the table itself, whose
    partitions are only swapped once all rows are written.
    """
    parts = partition_columns or PARTITION_COLUMNS
    spark = df.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def files(folder: str) -> set[str]:
        there = hadoop(folder)
        system = there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return {f.getPath().getName() for f in system.listStatus(there)} if system.exists(there) else set()

    folders = ["/".join([path.rstrip("/"), *(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(parts, date))])
               for date in dates]
    before = {folder: files(folder) for folder in folders}
    write_partitioned(df, path, fmt, partition_columns=parts, sort_within=sort_within, gathered=gathered)
    none = spark.createDataFrame([], df.drop(*parts).schema)
    for folder, old in before.items():
        if old and files(folder) & old - {"_SUCCESS"}:
            none.write.format(fmt).mode("overwrite").save(folder)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_catalog_table(
    spark: SparkSession, df: DataFrame, name: str, location: str, comment: str,
    properties: dict[str, str], partition_columns: list[str] | None = None, fmt: str = "parquet",
) -> DataFrame:
    """Create or replace a named, partitioned catalog table from ``df``, with a
    comment and table properties, stored at ``location``.

    The rows are written first under a fresh folder of ``location``; the old
    table definition is only swapped for the new one once they are complete.
    """
    parts = partition_columns or PARTITION_COLUMNS
    others = [c for c in df.columns if c not in parts]
    view = f"_publish_{uuid.uuid4().hex}"
    df.select(*others, *parts).createOrReplaceTempView(view)
    staging_name = f"{name}__{uuid.uuid4().hex[:12]}"
    path = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
    spark.sql(
        f"CREATE TABLE {staging_name} USING {fmt} PARTITIONED BY ({', '.join(parts)}) "
        f"LOCATION {_quote(path)} AS SELECT * FROM {view}"
    )
    spark.sql(f"DROP TABLE IF EXISTS {staging_name}")
    schema_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*others, *parts).schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING {fmt} PARTITIONED BY ({', '.join(parts)}) "
        f"COMMENT {_quote(comment)} TBLPROPERTIES ({props}) LOCATION {_quote(path)}"
    )
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.dropTempView(view)
    return spark.table(name)


def replace_matching(
    spark: SparkSession, path: str, schema, fresh: DataFrame,
    matches: list[tuple[DataFrame, list[str]]], fmt: str = "parquet",
    partition_columns: list[str] | None = None,
) -> list[tuple]:
    """Replace, in a date-partitioned table, every row that matches any of the
    given key frames (``(keys, columns)``, equality on those columns) with the
    rows of ``fresh``; all other rows stay as they are.

    Only the partitions that hold a replaced row or a fresh row are rewritten.
    Returns them. The fresh rows are saved first, so they are worked out once.
    """
    from functools import reduce

    from pyspark.sql import functions as F

    from arenalake.sources import read_optional

    parts = partition_columns or PARTITION_COLUMNS
    fresh = saved(fresh)
    old = read_optional(spark, path, schema, fmt)
    stale = reduce(lambda a, b: a.unionByName(b),
                   [old.join(keys.select(*on).distinct(), on, "left_semi") for keys, on in matches])
    touched = stale.select(*parts).union(fresh.select(*parts)).distinct().collect()
    if not touched:
        return []
    marks = spark.createDataFrame([tuple(r) for r in touched], fresh.select(*parts).schema)
    kept = old.join(F.broadcast(marks), [old[p].eqNullSafe(marks[p]) for p in parts], "left_semi")
    for keys, on in matches:
        kept = kept.join(keys.select(*on).distinct(), on, "left_anti")
    replace_partitions(kept.select(*fresh.columns).unionByName(fresh), path, [tuple(r) for r in touched], fmt, parts)
    return [tuple(r) for r in touched]
