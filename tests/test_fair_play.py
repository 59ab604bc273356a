"""Planted teams and automatic players among made-up ones."""

from __future__ import annotations

import datetime as dt
import random

from arenalake import contracts
from arenalake.operators import fair_play

START = dt.datetime(2024, 1, 5)


def _frame(spark, table, rows):
    names = contracts.TABLES[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], contracts.TABLES[table])


def test_automatic_players_rank_above_people(spark):
    rng, rows = random.Random(4), []
    for p in range(60):
        bot, now = p < 3, START + dt.timedelta(hours=rng.randrange(8))
        for i in range(200):
            now += dt.timedelta(seconds=(5 + rng.random() * 0.04) if bot else rng.expovariate(0.1) + 1)
            if i % 50 == 49:
                now += dt.timedelta(hours=3 if bot else 24)
            action = ("attack", "special")[i % 2] if bot else rng.choice(["attack", "Attack ", "special", "heal", "miss"])
            rows.append({"msg_id": f"{p}-{i}", "timestamp": now, "user_token": f"{'bot' if bot else 'person'}{p}", "action": action})
    rows += [{"msg_id": "x", "timestamp": START, "user_token": "new"}, {"msg_id": "y", "timestamp": None, "user_token": "new"}, {"user_token": None}]
    got = {r.user_token: r for r in fair_play.automation_scores(_frame(spark, "lib_server_game", rows)).collect()}
    assert got.pop("new").score is None and len(got) == 60
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {t for t in sorted(got, key=lambda t: -got[t].score)[:3]} == {"bot0", "bot1", "bot2"}
    assert fair_play.automation_scores(_frame(spark, "lib_server_game", [])).count() == 0


def test_a_game_that_everyone_joined_lists_no_pairs(spark):
    lobby = [{"game_token": g, "user_token": f"p{i}", "msg_id": f"{g}{i}"} for g in ("arena", "cup") for i in range(3000)]
    lobby += [{"game_token": f"g{g}", "user_token": p} for g in range(2) for p in ("p1", "p2", "p3")]
    lobby += [{"game_token": "g2", "user_token": p} for p in ("p1", "p2")]
    turns = [{"game_token": g, "user_token": "p1", "enemy_token": "p3", "enemy_damage": 5, "msg_id": g} for g in ("g0", "g1", "arena")]
    got = {(r.a, r.b): (r.games, r.hits, round(r.expected, 6)) for r in fair_play.secret_teams(
        _frame(spark, "lib_server_lobby", lobby), _frame(spark, "lib_server_game", turns)).collect()}
    even = round(0.5 + 0.5 + 1 / 2999, 6)
    assert got == {("p1", "p2"): (5, 0, even), ("p1", "p3"): (4, 3, even), ("p2", "p3"): (4, 0, 0)}
