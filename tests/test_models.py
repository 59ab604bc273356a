"""Learned reports: every row scored, held-out quality, planted anomalies."""

from __future__ import annotations

import datetime as dt

from arenalake.operators import models
from arenalake.plans import reports
from arenalake.sources import read_table


def test_win_probability_scores_every_game_row(spark, small):
    rows, auc = models.win_probability(read_table(spark, small, "lib_server_lobby"),
                                       read_table(spark, small, "lib_server_game"))
    out = rows.collect()
    assert len(out) == reports.game_metrics_report(spark, small).count()
    assert all(0.0 <= r.win_probability <= 1.0 for r in out)
    assert {r.split for r in out} == {"train", "test"}
    assert auc == auc  # the held-out evaluation ran on both classes


def test_churn_beats_chance_on_held_out_players(spark, small):
    rows, auc = models.churn(read_table(spark, small, "lib_server_lobby"),
                             read_table(spark, small, "lib_server_game"))
    assert auc > 0.6
    out = rows.collect()
    assert len({r.user_token for r in out}) == len(out)


def test_delay_anomalies_flag_a_planted_slow_run(spark):
    base = dt.datetime(2024, 1, 1, 10, 0)
    # Made-up runs: twenty ordinary runs at 10:00 on different days, one far slower.
    lat, runs = [], []
    for i in range(21):
        day = base + dt.timedelta(days=i)
        delay = 60_000 if i == 20 else 1_000 + 10 * i
        lat.append((f"m{i}", f"r{i}", day, delay))
        runs.append((f"r{i}", "loader", "stream", day, day + dt.timedelta(minutes=5)))
    latency = spark.createDataFrame(lat, "msg_id string, etl_id string, queue_time timestamp_ntz, load_delay_ms bigint")
    meta = spark.createDataFrame(runs, "etl_id string, service string, mode string, timestamp_start timestamp_ntz, timestamp_end timestamp_ntz")
    flagged = {r.unit for r in models.delay_anomalies(latency, meta).where("anomalous AND level = 'run'").collect()}
    assert flagged == {"r20"}
