"""Newly landed days taken into a lake: equal to a full build, whatever landed when."""

import datetime as dt
import os
from collections import Counter

import pytest

from arenalake import contracts, sinks
from arenalake.functions import landing_date
from arenalake.plans import jobs, landing_index, landings


def _lake(root):
    return jobs.Lake(standard=f"{root}/standard", stage=f"{root}/stage", output=f"{root}/output")


def _written(spark, lake):
    return {name: Counter(map(tuple, spark.read.schema(schema).parquet(lake.out(name)).select(*schema.fieldNames()).collect()))
            for name, schema in (("game_metrics", landings.GAME_METRICS_SCHEMA), ("message_flow", landings.MESSAGE_FLOW_SCHEMA))}


def _expected_report(before, after):
    out = {}
    for name, at in (("game_metrics", slice(0, 3)), ("message_flow", slice(9, 12))):
        for i, rows in enumerate((before[name], after[name], before[name] - after[name], after[name] - before[name])):
            for row, n in rows.items():
                out.setdefault((name, *row[at]), [0, 0, 0, 0])[i] += n
    return {(*k, *v) for k, v in out.items() if v[2] or v[3]}


def _land(spark, lake, table, day, rows):
    # Rows given as dicts, all other columns null.
    schema = contracts.TABLES[table]
    spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema).write.mode("overwrite").parquet(
        f"{lake.standard}/{table}/{day.replace('-', '/')}")


def test_a_game_moves_to_another_date_and_rows_can_go_again(spark, scratch):
    lake, noon = _lake(scratch), dt.datetime(2024, 1, 5, 12)
    turn = {"game_token": "g", "user_token": "u", "enemy_token": "v", "enemy_damage": 3, "timestamp": noon}
    _land(spark, lake, "lib_server_lobby", "2024-01-05", [{"game_token": "g", "user_token": "u", "timestamp": noon}])
    _land(spark, lake, "lib_server_game", "2024-01-05", [turn, turn])
    first = landings.refresh_landing_range(spark, lake, "2024-01-05", "2024-01-05")
    assert [tuple(r) for r in first.collect()] == [("game_metrics", 2024, 1, 5, 0, 1, 0, 1)]
    # A late join makes the game start a day earlier, so its old date is left without rows.
    _land(spark, lake, "lib_server_lobby", "2024-01-09", [{"game_token": "g", "user_token": "w", "timestamp": noon - dt.timedelta(1)}])
    _land(spark, lake, "lib_server_game", "2024-01-09", [turn, {**turn, "enemy_damage": 4}])
    moved = landings.refresh_landing_range(spark, lake, "2024-01-09", "2024-01-09")
    assert sorted(map(tuple, moved.collect())) == [("game_metrics", 2024, 1, 4, 0, 2, 0, 2), ("game_metrics", 2024, 1, 5, 1, 0, 1, 0)]
    staged = {r.enemy_damage: (r.distinct_count, r.day) for r in jobs.read_staged(spark, lake, "lib_server_game").collect()}
    assert staged == {3: (3, 5), 4: (1, 9)}
    # The day is landed again without its rows: all is as it was.
    for table in ("lib_server_lobby", "lib_server_game"):
        _land(spark, lake, table, "2024-01-09", [])
    back = landings.refresh_landing_range(spark, lake, "2024-01-09", "2024-01-09")
    assert sorted(map(tuple, back.collect())) == [("game_metrics", 2024, 1, 4, 2, 0, 2, 0), ("game_metrics", 2024, 1, 5, 0, 1, 0, 1)]
    assert [r.distinct_count for r in jobs.read_staged(spark, lake, "lib_server_game").collect()] == [2]


def test_only_the_partitions_of_touched_games_are_read(spark, scratch):
    lake, noon = _lake(scratch), dt.datetime(2024, 1, 1, 12)
    for i in range(6):
        _land(spark, lake, "lib_server_game", f"2024-01-0{i + 1}", [{"game_token": f"g{i % 3}", "timestamp": noon + dt.timedelta(i)}])
    landings.refresh_landing_range(spark, lake, "2024-01-01", "2024-01-06")
    index = spark.read.schema(landing_index.INDEX).parquet(f"{lake.stage}/lib_server_game__landings")
    wanted = spark.createDataFrame([("g1",), (None,)], "game_token string")
    rows = landings.rows_of(spark, lake, "lib_server_game", index, landings.having(wanted, "game_token"))
    assert sorted(r.day for r in rows.collect()) == [2, 5]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2024-01-02" in plan.split("PartitionFilters")[1] and "2024-01-03" not in plan


def test_payload_digests_keep_nulls_in_their_place(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", "a"), (None, None), ("", None)], "x string, y string")
    assert rows.select(*landing_index.payload_digest(["x", "y"])).distinct().count() == 5
    assert sinks.saved(rows).count() == 5


def test_a_copy_in_an_earlier_folder_is_staged_once(spark, scratch):
    lake, row = _lake(scratch), {"msg_id": "m"}
    for day in ("2024-01-05", "2024-01-04"):
        _land(spark, lake, "log_meta", day, [row])
        jobs.stage_table(spark, lake, "log_meta", "2024-01-04", "2024-01-05")
    assert [(r.distinct_count, r.day) for r in jobs.read_staged(spark, lake, "log_meta").collect()] == [(2, 4)]


def test_staging_writes_whole_rows_only_where_they_stay(spark, scratch, monkeypatch):
    saved, held = sinks.saved, []
    monkeypatch.setattr(sinks, "saved", lambda df: held.append(df.columns) or saved(df))
    schema = contracts.landed_schema("log_meta")
    rows = [{"msg_id": m, "log_message": "text", "source_file": f"/log_meta/2024/01/0{day}/a"} for m, day in (("m", 5), ("m", 4), ("n", 5))]
    landed = spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)
    landing_index.restage(spark, f"{scratch}/stage", "log_meta", landed, ["2024-01-04", "2024-01-05"]).remember()
    assert held and not any("log_message" in columns for columns in held)
    staged = spark.read.schema(contracts.staged_schema("log_meta")).parquet(f"{scratch}/stage").collect()
    assert sorted((r.msg_id, r.log_message, r.distinct_count, r.day) for r in staged) == [("m", "text", 2, 4), ("n", "text", 1, 5)]
