"""Hand-made offset cases for the ingest trigger checks."""

from __future__ import annotations

import datetime as dt

from arenalake.operators import offsets

CK = "topic string, partition bigint, last_offset bigint, taken_at timestamp_ntz"
REC = "topic string, partition bigint, offset bigint, timestamp timestamp_ntz, msg_id string"


def test_target_and_backlog_in_mode_all(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    ck = spark.createDataFrame([("g", 0, 5, t0), ("g", 0, 10, t1), ("g", 1, 40, t1), ("g", 1, None, dt.datetime(2024, 1, 3))], CK)
    rec = spark.createDataFrame([("g", 0, 1010, t1, "a"), ("g", 1, 1009, t1, "b"), ("g", 1, 7, t0, "c")], REC)
    target = offsets.offset_target(ck, threshold=1000).collect()
    assert [(r.topic, r.partitions, r.target) for r in target] == [("g", 2, 1010)]
    ready = offsets.backlog_ready(rec, ck, threshold=1000).collect()[0]
    assert (ready.target, ready.partitions, ready.partitions_ready, ready.ready) == (1010, 2, 1, False)
    assert offsets.backlog_ready(rec, ck, threshold=1000, mode="any").collect()[0].ready is True
    assert offsets.offset_target(ck, threshold=1000, mark="max").collect()[0].target == 1040


def test_progress_when_one_of_three_partitions_moves(spark):
    before, after = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 2, 12)
    rows = [("g", p, 100 + p, dt.datetime(2024, 1, 1)) for p in range(3)]
    rows += [("g", 0, 100, dt.datetime(2024, 1, 2)), ("g", 1, 150, dt.datetime(2024, 1, 2))]
    rows += [("l", 0, None, dt.datetime(2024, 1, 1)), ("l", 0, None, dt.datetime(2024, 1, 2))]
    rows += [("n", 0, 5, dt.datetime(2024, 1, 2))]
    got = {r.topic: (r.compared, r.changed, r.progressed)
           for r in offsets.offset_progress(spark.createDataFrame(rows, CK), before, after).collect()}
    assert got == {"g": (3, 1, True), "l": (1, 0, False)}


def test_partitions_without_checkpoint(spark):
    t = dt.datetime(2024, 1, 1)
    ck = spark.createDataFrame([("g", 0, 5, t), ("g", 1, None, t)], CK)
    rec = spark.createDataFrame([("g", 0, 1, t, "a"), ("g", 1, 1, t, "b"), ("g", 2, 1, t, "c"), ("g", 2, 2, t, "d")], REC)
    got = sorted((r.topic, r.partition) for r in offsets.partitions_without_checkpoint(rec, ck).collect())
    assert got == [("g", 1), ("g", 2)]


def _lag_brute(recs, snaps):
    firsts = {}
    for topic, part, off, ts, _m in recs:
        key = (topic, part, off)
        firsts[key] = min(ts, firsts.get(key, ts))
    out = set()
    for topic, part, last, taken in snaps:
        if last is None:
            continue
        seen = [o for (t, p, o), ts in firsts.items() if t == topic and p == part and ts <= taken]
        out.add((topic, part, taken, last, max(seen) if seen else None, sum(1 for o in seen if o > last)))
    return out


def test_consumer_lag_matches_brute_force_with_backward_moves(spark):
    import random
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    recs, snaps = [], []
    for part in range(3):
        for k in range(300):
            # Made-up broker records: offsets not in time order, some copied with another time.
            ts = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 3))
            recs.append(("t", part, 1000 + rng.randrange(0, 400), ts, f"m{k}"))
        for h in range(0, 72, 5):
            # Made-up stored offsets that sometimes move backwards.
            snaps.append(("t", part, 1000 + rng.randrange(0, 400), base + dt.timedelta(hours=h, minutes=part)))
        snaps.append(("t", part, None, base + dt.timedelta(hours=80)))
    rec_df = spark.createDataFrame(recs, REC)
    ck_df = spark.createDataFrame(snaps, CK)
    expected = _lag_brute(recs, snaps)
    for bits in (2, 16):
        got = {(r.topic, r.partition, r.taken_at, r.last_offset, r.high, r.lag)
               for r in offsets.consumer_lag(rec_df, ck_df, bucket_bits=bits).collect()}
        assert got == expected
