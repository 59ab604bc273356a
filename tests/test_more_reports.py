"""Reports without expected-result SQL: checked against Python versions, their own
rules, or error bounds."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from arenalake import contracts
from arenalake.operators import games, offsets
from arenalake.operators.lake_reports import rerun_dates_report
from arenalake.plans import reports
from arenalake.sources import read_table


def test_sample_is_reproducible_and_follows_the_rule(spark, small):
    summary = reports.game_summary_report(spark, small)
    a = games.sample_games_by_day(summary, seed=3, fraction=0.2).collect()
    b = games.sample_games_by_day(summary, seed=3, fraction=0.2).collect()
    assert sorted(a) == sorted(b)
    per_day = Counter(r.date for r in summary.where("start_time IS NOT NULL").select(
        F.to_date("start_time").alias("date")).collect())
    got = Counter(r.date for r in a)
    for day, n in per_day.items():
        want = n if n <= 5 else max(5, math.floor(0.2 * n + 0.5))
        assert got[day] == want
    c = games.sample_games_by_day(summary, seed=4, fraction=0.2).collect()
    assert {r.game_token for r in a} != {r.game_token for r in c}


def test_approx_active_players_within_bounds(spark, small):
    exact = {r.date: r.players for r in reports.daily_active_players_report(spark, small).collect()}
    approx = {r.date: r.players_approx for r in reports.approx_daily_active_players_report(spark, small).collect()}
    assert set(exact) == set(approx)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= (5 if n < 100 else 0.05 * n)


def test_approx_quantiles_within_one_percent_rank(spark, small):
    lat = reports.delivery_latency_report(spark, small).where("queue_delay_ms IS NOT NULL").collect()
    by_day = defaultdict(list)
    for r in lat:
        by_day[r.log_time.date()].append(r.queue_delay_ms)
    for r in reports.approx_latency_quantiles_report(spark, small).collect():
        vals = sorted(by_day[r.date])
        n = len(vals)
        assert r.messages == n
        for p, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_keys_include_all_above_one_percent(spark, small):
    rows = read_table(spark, small, "buffer_meta").where("key IS NOT NULL").select("key", "partition").collect()
    total = len(rows)
    counts = Counter(r.key for r in rows)
    got = {r.key: r for r in reports.approx_heavy_games_report(spark, small).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total for k in got)
    for k, r in got.items():
        assert abs(r.records_approx - counts[k]) <= 0.005 * total
        parts = Counter(x.partition for x in rows if x.key == k)
        best = max(parts.values())
        assert r.partition == min(p for p, c in parts.items() if c == best)


def test_offset_gaps_hand_case(spark):
    t = dt.datetime(2024, 1, 1)
    offs = [10, 11, 12, 15, 16, 20, 20, 21]
    recs = spark.createDataFrame([("t", 0, o, t, "m") for o in offs] + [("t", 1, 5, t, "m")],
                                 "topic string, partition bigint, offset bigint, timestamp timestamp_ntz, msg_id string")
    got = sorted((r.partition, r.gap_start, r.gap_end, r.missing) for r in offsets.offset_gaps(recs).collect())
    assert got == [(0, 13, 14, 2), (0, 17, 19, 3)]


def test_ingest_readiness_agrees_with_its_parts(spark, small):
    ck = read_table(spark, small, "checkpoints")
    rec = read_table(spark, small, "buffer_meta")
    times = sorted({r.taken_at for r in ck.select("taken_at").collect()})
    before, after = times[len(times) // 2], times[-1]
    out = {r.topic: r for r in offsets.ingest_readiness(rec, ck, before, after).collect()}
    ready = {r.topic: r for r in offsets.backlog_ready(rec, ck).collect()}
    moved = {r.topic: r.progressed for r in offsets.offset_progress(ck, before, after).collect()}
    missing = Counter(r.topic for r in offsets.partitions_without_checkpoint(rec, ck).collect())
    for topic, r in out.items():
        assert r.without_state == missing.get(topic, 0)
        assert r.target == (ready[topic].target if topic in ready else None)
        assert r.ready == (ready[topic].ready if topic in ready else False)
        assert r.progressed == moved.get(topic, False)
        assert r.may_start == (r.without_state == 0 and r.ready)


def test_rerun_dates_hand_case(spark):
    def row(msg, day):
        return ("r", msg, dt.datetime(2024, 1, 1), "g", "u", "attack", "v", 1, 2, 1,
                f"/lake/standard/lib_server_game/{day}/f.parquet")
    landed = spark.createDataFrame(
        [row("a", "2024/01/05"), row("a", "2024/01/09"), row("a", "2024/01/09"), row("b", "2024/01/06"),
         row("b", "2024/01/07"), row("c", "2024/01/01"), row("d", "2024/01/05"), row("d", "2024/01/03")],
        contracts.landed_schema("lib_server_game"))
    got = {(r.landing_date, r.payloads, r.rows) for r in rerun_dates_report(
        landed, "lib_server_game", "2024-01-05", "2024-01-06", 1).collect()}
    assert got == {(dt.date(2024, 1, 9), 1, 2), (dt.date(2024, 1, 3), 1, 1)}
