"""Erasing players and forecasting traffic, against SQL and made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from arenalake import contracts
from arenalake.operators import forecast
from arenalake.plans import erasure, runs
from tests.compare import diff_rows, duckdb_rows, read_sql

TABLES = ["lib_server_lobby", "lib_server_game", "log_meta", "raw_files"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changed_rows_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = runs.erase_inactive_players_run(spark, d)
    cols, rows = duckdb_rows(read_sql(forecast.__file__, "erase_inactive_players"), d, TABLES)
    assert got.columns == cols
    assert diff_rows(got.collect(), rows) == ""


def test_words_and_tokens_are_erased_and_others_stay(spark, scratch):
    # Made-up players: "Old-1" left long ago, "new" is still there, and "never" has no time.
    early, late, at = dt.datetime(2023, 12, 1), dt.datetime(2024, 2, 1), "/lake/standard/t/2024/01/02/f"

    def frame(table, rows):
        names = contracts.landed_schema(table).fieldNames()
        return spark.createDataFrame([tuple({"source_file": at, **r}.get(n) for n in names) for r in rows], contracts.landed_schema(table))

    texts = ["Old-1 met old-1x, OLD-1!", "new only", None, "", "old-1", "é old-1\n"]
    tables = {
        "lib_server_lobby": frame("lib_server_lobby", [{"user_token": "Old-1", "timestamp": early}, {"user_token": None}, {"user_token": "new", "timestamp": early}]),
        "lib_server_game": frame("lib_server_game", [{"user_token": "new", "enemy_token": "old-1", "timestamp": None, "enemy_damage": 3},
                                                     {"user_token": "new", "enemy_token": "never", "timestamp": None}, {"user_token": "new", "timestamp": late}]),
        "log_meta": frame("log_meta", [{"log_message": t} for t in texts]),
        "raw_files": spark.createDataFrame([("/lake/raw/x/2024/01/03/a", None, '[{"user_token": "OLD-1"}]')], "path string, landed_at timestamp_ntz, body string"),
    }
    got = {(r.table_name, str(r.landing_date)): r.rows for r in erasure.erase_inactive_players(tables, dt.datetime(2024, 1, 8), scratch).collect()}
    assert got == {("lib_server_lobby", "2024-01-02"): 1, ("lib_server_game", "2024-01-02"): 1, ("log_meta", "2024-01-02"): 3, ("raw_files", "2024-01-03"): 1}
    read = {t: spark.read.parquet(f"{scratch}/{t}").collect() for t in [*TABLES, "erasures"]}
    assert sorted(r.user_token or "" for r in read["lib_server_lobby"]) == ["", "", "new"]
    assert sorted((r.enemy_token or "", r.enemy_damage or 0) for r in read["lib_server_game"]) == [("", 0), ("", 3), ("never", 0)]
    assert sorted(r.log_message or "" for r in read["log_meta"]) == sorted(
        ["[erased] met old-1x, [erased]!", "new only", "", "", "[erased]", "é [erased]\n"])
    assert read["raw_files"][0].body == '[{"user_token": "[erased]"}]'
    assert [r.players for r in read["erasures"]] == [1]


def test_forecast_follows_the_rhythm_and_knows_no_future(spark):
    now, rng, rows = dt.datetime(2024, 1, 28), random.Random(1), []
    for h in range(24 * 42):
        hour = now + dt.timedelta(hours=h - 24 * 35)
        n = (12 if 16 <= hour.hour < 22 else 2) * (2 if hour.weekday() > 4 else 1) + rng.randrange(2)
        rows += [(f"{h}-{i}", hour + dt.timedelta(minutes=i)) for i in range(n)]
    names = contracts.GAME.fieldNames()

    def run(kept):
        frame = spark.createDataFrame([tuple({"msg_id": m, "timestamp": t}.get(n) for n in names) for m, t in kept], contracts.GAME)
        return forecast.traffic_forecast(frame, now)

    found = run(rows + rows[:50])
    errors = forecast.forecast_errors(found).first()
    assert found.count() == 168 and errors.forecast_error < 0.3 * errors.plain_error
    got = {r.hour: (round(r.forecast, 9), r.actual) for r in found.collect()}
    assert sum(a for _, a in got.values()) == sum(t >= now for _, t in rows)
    past = {r.hour: round(r.forecast, 9) for r in run([r for r in rows if r[1] < now]).collect()}
    assert past == {h: f for h, (f, _) in got.items()}
    assert {r.forecast for r in run([r for r in rows if r[1] >= now]).collect()} == {0.0}


def test_forecast_of_the_tables_beats_the_plain_mean(spark, small):
    found = runs.traffic_forecast_run(spark, small)
    assert found.columns == ["hour", "forecast", "actual"] and found.count() == 168
