"""Reruns of single dates, partitions that lose their rows, and result types."""

import datetime as dt

from arenalake import contracts, sinks
from arenalake.operators import offsets
from arenalake.plans import jobs, reports

DAY = dt.datetime(2024, 1, 1)


def _staged(spark, lake, table, rows):
    # Rows given as dicts, all other columns null, staged under their landing date.
    schema = contracts.staged_schema(table)
    full = [tuple(r.get(f) for f in schema.fieldNames()) for r in rows]
    sinks.write_partitioned(spark.createDataFrame(full, schema), lake.staged(table))


def _landing(day):
    return {"year": 2024, "month": 1, "day": day}


def test_a_rerun_of_any_date_leaves_whole_totals(spark, scratch):
    lake = jobs.Lake(standard=f"{scratch}/none", stage=f"{scratch}/stage", output=f"{scratch}/output")
    _staged(spark, lake, "lib_server_lobby", [{"game_token": "g", "user_token": "u", "timestamp": DAY, **_landing(1)},
                                              {"game_token": "h", "user_token": "u", "timestamp": DAY + dt.timedelta(4), **_landing(5)}])
    _staged(spark, lake, "lib_server_game", [
        {"game_token": g, "user_token": "u", "enemy_token": "v", "enemy_damage": 1, "timestamp": DAY + dt.timedelta(i), **_landing(i + 1)}
        for i in range(10) for g in "gh"])
    _staged(spark, lake, "log_meta", [{"etl_id": "e", "msg_id": "m", "timestamp": DAY, **_landing(1)}])
    _staged(spark, lake, "buffer_meta", [{"etl_id": "e", "msg_id": "m", "timestamp": DAY, "serialized_value_size": 7, **_landing(4)}])
    _staged(spark, lake, "etl_meta", [{"etl_id": "e", "service": "s", **_landing(9)}])

    def outputs():
        return [sorted(map(str, spark.read.parquet(lake.out(n)).collect())) for n in ("game_metrics", "message_flow")]

    jobs.build_outputs(spark, lake)
    full = outputs()
    assert "turns=10" in full[0][0] and "buffer_content_size=7" in full[1][0]
    for day in ("2024-01-01", "2024-01-02", "2024-01-05"):
        jobs.build_outputs(spark, lake, day, day)
        assert outputs() == full


def test_partitions_without_rows_are_emptied(spark, scratch):
    schema = "v string, year int, month int, day int"
    rows = spark.createDataFrame([("old", 2024, 1, 5), ("other", 2024, 1, 9)], schema)
    sinks.write_partitioned(rows, f"{scratch}/t")
    sinks.replace_partitions(spark.createDataFrame([("new", 2024, 1, 4)], schema), f"{scratch}/t", [(2024, 1, 4), (2024, 1, 5), (2024, 1, 6)])
    assert sorted(r.v for r in spark.read.schema(schema).parquet(f"{scratch}/t").collect()) == ["new", "other"]


def test_snapshot_older_than_every_record(spark):
    records = spark.createDataFrame([("t", 0, 5, DAY, 1, 1, "m")], "topic string, partition long, offset long, timestamp timestamp_ntz, "
                                    "serialized_value_size long, serialized_key_size long, msg_id string")
    snaps = spark.createDataFrame([("t", 0, 3, DAY - dt.timedelta(2)), ("t", 0, 3, DAY + dt.timedelta(1))],
                                  "topic string, partition long, last_offset long, taken_at timestamp_ntz")
    got = sorted(offsets.consumer_lag(records, snaps).collect(), key=lambda r: r.taken_at)
    assert [(r.high, r.lag) for r in got] == [(None, 0), (5, 1)]


def test_times_cut_to_the_hour_or_minute_have_no_zone(spark, tiny):
    assert dict(reports.game_concurrency_report(spark, tiny).dtypes)["hour"] == "timestamp_ntz"
    assert dict(reports.topic_throughput_minute_report(spark, tiny).dtypes)["minute"] == "timestamp_ntz"
    assert reports.scan_raw_json_report(spark, tiny).columns[2:5] == ["etl_id", "msg_id", "timestamp"]
