"""Loading raw files: every element ends up in exactly one table."""

from __future__ import annotations

import json

import pytest

from arenalake import contracts
from arenalake.plans.raw_loading import load_raw_files


def test_tables_rejects_and_a_day_loaded_again(spark, scratch):
    # Made-up loader runs.
    run = {"etl_id": "r", "service": "s", "mode": "batch", "timestamp_start": "2024-01-05T01:02:03.5", "timestamp_end": None}
    first = "/lake/raw/etl_meta/2024/01/05/a.json.gz"
    files = [(first, json.dumps([run, run, dict(run, mode=3, service=4), 7, None])), ("/lake/raw/log_meta/2024/01/05/b.json.gz", "[{"),
             ("/lake/raw/etl_meta/2024/01/06/c.json.gz", json.dumps([dict(run, etl_id="kept", timestamp_end="", more=1)])),
             ("/lake/raw/etl_meta/2024/01/07/d.json.gz", "[]"), ("/lake/raw/other/2024/01/05/e.json.gz", "[1]")]

    def load(rows):
        return load_raw_files(spark.createDataFrame(rows, "path string, body string"), scratch).count()

    def table(name):
        return spark.read.parquet(f"{scratch}/{name}")

    assert load(files) == 7
    runs_ = table("etl_meta")
    assert sorted((r.etl_id, r.day, r.source_file[-9:]) for r in runs_.collect()) == [
        ("kept", 6, "c.json.gz"), ("r", 5, "a.json.gz"), ("r", 5, "a.json.gz")]
    assert [runs_.schema[f.name].dataType for f in contracts.ETL_META] == [f.dataType for f in contracts.ETL_META]
    assert {(r.table_name, r.row_index, r.text if r.row_index != 2 else "", r.reason) for r in table("rejected").collect()} == {
        ("etl_meta", 2, "", "service: wrong_type, mode: wrong_type"), ("etl_meta", 3, "7", "not_object"),
        ("etl_meta", 4, "null", "not_object"), ("log_meta", None, "[{", "not_array")}

    assert load([(first, "[]")]) == 0
    assert [r.etl_id for r in table("etl_meta").collect()] == ["kept"]
    assert table("rejected").count() == 0
