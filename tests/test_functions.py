"""Column functions: landing dates from paths, label clean-up, floored seconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from arenalake.functions import (
    epoch_seconds,
    landing_date,
    normalize_action,
    normalize_level,
    normalize_mode,
    table_from_path,
)


def test_landing_date_from_paths(spark):
    paths = [
        ("/lake/standard/log_meta/2024/01/05/run-1-0000.parquet", dt.date(2024, 1, 5)),
        ("s3://bucket/standard/log_meta/2023/12/31/f.parquet", dt.date(2023, 12, 31)),
        ("file:/tmp/x/log_meta/2024/02/30/f.parquet", None),
        ("/lake/standard/log_meta/f.parquet", None),
        (None, None),
    ]
    df = spark.createDataFrame(paths, "p string, want date")
    got = df.select(landing_date("p").alias("d"), "want").collect()
    assert all(r.d == r.want for r in got)


def test_table_from_path(spark):
    df = spark.createDataFrame([("/lake/raw/etl_meta/2024/01/01/a.json.gz",), ("/other/x",)], "p string")
    assert [r.t for r in df.select(table_from_path("p", "raw").alias("t")).collect()] == ["etl_meta", None]


def test_label_normalization(spark):
    df = spark.createDataFrame([("\t Attack\n", "Info ", " Stream "),("MISS", "WARN", "batch"), (None, None, None)],
                               "a string, l string, m string")
    got = df.select(normalize_action("a").alias("a"), normalize_level("l").alias("l"),
                    normalize_mode("m").alias("m")).collect()
    assert [(r.a, r.l, r.m) for r in got] == [("attack", "INFO", "stream"), ("miss", "WARNING", "batch"),
                                              ("unknown", "UNKNOWN", None)]


def test_floored_seconds_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000))],
                               "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert df.select((epoch_seconds("b") - epoch_seconds("a")).alias("d")).first().d == 1
            assert df.select(F.to_date("a").alias("d")).first().d == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
