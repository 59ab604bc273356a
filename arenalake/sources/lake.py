"""Lake readers.

Paths are URIs handed in by the caller (local, HDFS or object store); nothing
here lists or opens files outside Spark, so every reader works on any file
system Spark can reach.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenalake import contracts
from arenalake.functions import landing_date

RAW_FILES = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
    T.StructField("body", T.StringType(), True),
])

# Old dates and times in Parquet files are read as written, without calendar rebasing.
PARQUET_OPTIONS = {"datetimeRebaseMode": "CORRECTED", "int96RebaseMode": "CORRECTED"}

# Declared schemas of the tables a job may read by name.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    **{name: contracts.landed_schema(name) for name in contracts.TABLES},
    "checkpoints": contracts.CHECKPOINTS,
    "raw_files": RAW_FILES,
}


def _as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def day_range(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    """Inclusive list of days; a start after the end is an error."""
    s, e = _as_date(start), _as_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A DataFrame with no rows and the given schema."""
    return spark.createDataFrame([], schema)


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    code = cond() if callable(cond) else None
    return code == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_optional(
    spark: SparkSession, path: str | list[str], schema: T.StructType, fmt: str = "parquet",
    with_path: bool = False, **options: str,
) -> DataFrame:
    """Read one path (or several) in any format with a declared schema.

    A path that does not exist gives an empty frame of that schema; any other
    error is raised. With ``with_path`` the file of each row is added as
    ``source_file``.
    """
    paths = [path] if isinstance(path, str) else list(path)
    out_schema = schema
    if with_path:
        out_schema = T.StructType(schema.fields + [T.StructField(contracts.PATH_COLUMN, T.StringType(), True)])
    if fmt == "parquet":
        options = {**PARQUET_OPTIONS, **options}
    try:
        df = spark.read.format(fmt).schema(schema).options(**options).load(paths)
        if with_path:
            df = df.select(*schema.fieldNames(), F.col("_metadata.file_path").alias(contracts.PATH_COLUMN))
        return df
    except AnalysisException as err:
        if _is_missing_path(err):
            return empty_frame(spark, out_schema)
        raise


def read_day_folders(
    spark: SparkSession, root: str, table: str, start: dt.date | str, end: dt.date | str,
    fmt: str = "parquet",
) -> DataFrame:
    """Landed rows of one table for an inclusive range of ``YYYY/MM/DD`` day
    folders under ``root/<table>/``, with each row's file as ``source_file``.

    One scan lists only the requested days through a brace glob; absent days
    are skipped, and no day at all gives an empty frame of the contract schema.
    """
    days = day_range(start, end)
    alternatives = ",".join(d.strftime("%Y/%m/%d") for d in days)
    pattern = f"{root.rstrip('/')}/{table}/{{{alternatives}}}/*"
    return read_optional(spark, pattern, contracts.TABLES[table], fmt, with_path=True)


def read_partition_range(
    spark: SparkSession, root: str, start: dt.date | str, end: dt.date | str,
    schema: T.StructType | None = None, fmt: str = "parquet",
) -> DataFrame:
    """Rows of a ``year=/month=/day=`` partitioned table whose partition date
    lies in [start, end]. The predicate is on partition columns only, so it
    prunes folders before any file is opened."""
    s, e = _as_date(start), _as_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(root)
    except AnalysisException as err:
        if _is_missing_path(err) and schema is not None:
            return empty_frame(spark, schema)
        raise
    part_date = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    return df.where(part_date.between(F.lit(s), F.lit(e)))


def read_listed_days(
    spark: SparkSession, root: str, days: list[dt.date | str], schema: T.StructType | None = None,
    fmt: str = "parquet", require_all: bool = False,
) -> DataFrame:
    """Rows of exactly the named days of a partitioned table (not the range
    between them), keeping the partition columns. Repeated days are read once.

    With ``require_all`` a named day with no rows is an error; the check reads
    only the distinct partition values of the named days."""
    wanted = sorted({_as_date(d) for d in days})
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(root)
    cond = F.lit(False)
    for d in wanted:
        cond = cond | ((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
    rows = df.where(cond)
    if require_all:
        present = {(r.year, r.month, r.day) for r in rows.select("year", "month", "day").distinct().collect()}
        missing = [d for d in wanted if (d.year, d.month, d.day) not in present]
        if missing:
            raise ValueError(f"no rows under {root} for {', '.join(map(str, missing))}")
    return rows


def read_raw_files(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Raw zone files as ``(path, body)`` rows, one per file, read whole.

    Gzip is decoded by file suffix. ``table`` limits the scan to one table's
    folder. Each file is one row, so a task holds one file at a time.
    """
    base = root.rstrip("/") + (f"/{table}" if table else "")
    try:
        df = spark.read.option("recursiveFileLookup", "true").text(base, wholetext=True)
    except AnalysisException as err:
        if _is_missing_path(err):
            return empty_frame(spark, T.StructType(RAW_FILES.fields[:1] + RAW_FILES.fields[2:]))
        raise
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of single-file tables, ``<tables_dir>/<name>.parquet``,
    read with its declared schema when it has one."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.options(**PARQUET_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader
    return reader.parquet(path)


def read_landed_table(
    spark: SparkSession, tables_dir: str, name: str,
    start: dt.date | str | None = None, end: dt.date | str | None = None,
) -> DataFrame:
    """Landed rows of one table with their ``source_file``, optionally limited
    to an inclusive range of landing dates."""
    df = read_table(spark, tables_dir, name)
    if start is None and end is None:
        return df
    ld = landing_date(contracts.PATH_COLUMN)
    if start is not None and end is not None:
        day_range(start, end)
    if start is not None:
        df = df.where(ld >= F.lit(_as_date(start)))
    if end is not None:
        df = df.where(ld <= F.lit(_as_date(end)))
    return df


def register_views(frames: dict[str, DataFrame], prefix: str = "") -> None:
    """Expose DataFrames to SQL under their names (optionally prefixed, such as
    ``stage__`` or ``output__``)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
