"""Readers, writers and jobs over a small lake built on disk by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arenalake import contracts, sinks
from arenalake.plans import jobs
from arenalake.sources import read_day_folders, read_partition_range

GAME = contracts.GAME


def _turn(msg: str, ts: str, damage: int | None = 5):
    return ("run-1", msg, dt.datetime.fromisoformat(ts), "g1", "u1", "attack", "u2", damage, 10, 5)


def _land(spark, root: str, day: str, rows) -> None:
    """Write rows as one more landed Parquet file in <root>/lib_server_game/YYYY/MM/DD/."""
    y, m, d = day.split("-")
    spark.createDataFrame(rows, GAME).coalesce(1).write.mode("append").parquet(
        f"{root}/lib_server_game/{y}/{m}/{d}")


@pytest.fixture()
def lake(spark, scratch):
    root = f"{scratch}/standard"
    a = _turn("m1", "2023-12-31T23:59:00")
    b = _turn("m2", "2024-01-01T10:00:00")
    c = _turn("m3", "2024-01-03T10:00:00", None)
    _land(spark, root, "2023-12-31", [a, a])
    _land(spark, root, "2024-01-01", [a, b])
    _land(spark, root, "2024-01-02", [b])
    _land(spark, root, "2024-01-03", [c])
    return jobs.Lake(standard=root, stage=f"{scratch}/stage", output=f"{scratch}/output")


def test_day_folders_skip_absent_days(spark, lake):
    df = read_day_folders(spark, lake.standard, "lib_server_game", "2023-12-31", "2024-01-03")
    assert df.columns == GAME.fieldNames() + ["source_file"]
    assert df.count() == 6
    days = {r.d for r in df.select(F.regexp_extract("source_file", r"(\d{4}/\d{2}/\d{2})", 1).alias("d")).collect()}
    assert days == {"2023/12/31", "2024/01/01", "2024/01/02", "2024/01/03"}


def test_day_folders_with_no_day_give_empty_typed_frame(spark, lake):
    df = read_day_folders(spark, lake.standard, "lib_server_game", "2025-01-01", "2025-01-02")
    assert df.count() == 0 and df.schema == contracts.landed_schema("lib_server_game")


def test_start_after_end_is_an_error(spark, lake):
    with pytest.raises(ValueError):
        read_day_folders(spark, lake.standard, "lib_server_game", "2024-01-02", "2024-01-01")


def test_stage_job_files_under_first_whole_landing_date(spark, lake):
    staged = jobs.stage_table(spark, lake, "lib_server_game", "2023-12-31", "2024-01-03").collect()
    by_msg = {r.msg_id: r for r in staged}
    assert (by_msg["m1"].distinct_count, by_msg["m1"].year, by_msg["m1"].month, by_msg["m1"].day) == (3, 2023, 12, 31)
    assert (by_msg["m2"].distinct_count, by_msg["m2"].day) == (2, 1)
    assert by_msg["m3"].enemy_damage is None and by_msg["m3"].day == 3
    assert sum(r.distinct_count for r in staged) == 6


def test_rerun_of_one_day_keeps_other_partitions(spark, lake):
    jobs.stage_table(spark, lake, "lib_server_game", "2023-12-31", "2024-01-03")
    before = sorted(jobs.read_staged(spark, lake, "lib_server_game").collect())
    jobs.stage_table(spark, lake, "lib_server_game", "2024-01-03", "2024-01-03")
    jobs.stage_table(spark, lake, "lib_server_game", "2024-01-03", "2024-01-03")
    after = sorted(jobs.read_staged(spark, lake, "lib_server_game").collect())
    assert before == after


def test_partition_range_prunes_folders(spark, lake):
    jobs.stage_table(spark, lake, "lib_server_game", "2023-12-31", "2024-01-03")
    df = read_partition_range(spark, lake.staged("lib_server_game"), "2024-01-01", "2024-01-03",
                              contracts.staged_schema("lib_server_game"))
    assert {r.msg_id for r in df.collect()} == {"m2", "m3"}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "make_date" in plan


def test_bronze_publishes_two_named_days(spark, lake, scratch):
    jobs.stage_table(spark, lake, "lib_server_game", "2023-12-31", "2024-01-03")
    table = jobs.publish_bronze(spark, lake, "lib_server_game", "2024-01-03", "2023-12-31",
                                f"{scratch}/bronze", name="stage__turns_test")
    assert {r.msg_id for r in table.collect()} == {"m1", "m3"}
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES stage__turns_test").collect()}
    assert props.get("quality") == "bronze"
    parts = {r.partition for r in spark.sql("SHOW PARTITIONS stage__turns_test").collect()}
    assert parts == {"year=2023/month=12/day=31", "year=2024/month=1/day=3"}
    with pytest.raises(ValueError):
        jobs.publish_bronze(spark, lake, "lib_server_game", "2024-01-02", "2024-01-03", f"{scratch}/bronze")


def test_dynamic_overwrite_replaces_only_written_dates(spark, scratch):
    path = f"{scratch}/t"
    schema = "v string, year int, month int, day int"
    sinks.write_partitioned(spark.createDataFrame([("a", 2024, 1, 1)], schema), path)
    sinks.write_partitioned(spark.createDataFrame([("b", 2024, 1, 2)], schema), path)
    sinks.write_partitioned(spark.createDataFrame([("c", 2024, 1, 2)], schema), path)
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == ["a", "c"]
    sinks.write_partitioned(spark.createDataFrame([("d", 2024, 1, 3)], schema), path, replace="all")
    assert [r.v for r in spark.read.parquet(path).collect()] == ["d"]


def test_build_outputs_from_staged_tables(spark, tiny, scratch):
    from arenalake.plans import reports
    from arenalake.sources import read_table
    from tests.compare import diff_rows
    lake = jobs.Lake(standard=f"{scratch}/none", stage=f"{scratch}/stage", output=f"{scratch}/output")
    landed = {t: read_table(spark, tiny, t) for t in contracts.TABLES}
    report = jobs.daily_refresh(spark, lake, landed).collect()
    sums = {}
    for r in report:
        sums[r.table_name] = sums.get(r.table_name, 0) + r.rows
    assert sums["message_flow"] == reports.message_flow_report(spark, tiny).count()
    assert sums["lib_server_game"] == reports.stage_game_report(spark, tiny).count()
    out = spark.read.parquet(lake.out("game_metrics")).select(*reports.metrics.GAME_METRICS_COLUMNS)
    assert diff_rows(out.collect(), reports.game_metrics_report(spark, tiny).collect()) == ""


def test_lake_views_serve_sql(spark, tiny, scratch):
    from arenalake.sources import read_table
    lake = jobs.Lake(standard=f"{scratch}/none", stage=f"{scratch}/stage", output=f"{scratch}/output")
    landed = {t: read_table(spark, tiny, t) for t in contracts.TABLES}
    jobs.daily_refresh(spark, lake, landed).collect()
    names = jobs.register_lake_views(spark, lake)
    assert "stage__log_meta" in names and "output__game_metrics" in names
    n = spark.sql("SELECT SUM(distinct_count) AS n FROM stage__log_meta").first().n
    assert n == read_table(spark, tiny, "log_meta").count()
