"""Graph reports and windowed metrics against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from arenalake.operators import graph
from arenalake.sources import read_table
from tests.compare import diff_rows

GAME = "etl_id string, msg_id string, timestamp timestamp_ntz, game_token string, user_token string, action string, enemy_token string, enemy_damage bigint, enemy_health_prior bigint, enemy_health_post bigint"
LOBBY = "etl_id string, msg_id string, timestamp timestamp_ntz, game_token string, user_token string, superhero_id bigint, superhero_attack bigint, superhero_health bigint"


def _components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_game = defaultdict(list)
    for g, u in pairs:
        if u is not None:
            parent.setdefault(u, u)
            if g is not None:
                by_game[g].append(u)
    for users in by_game.values():
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for u in parent:
        groups[find(u)].append(u)
    return [(u, min(m), len(m)) for m in groups.values() for u in m]


def test_coplay_components_match_union_find(spark, small):
    lobby = read_table(spark, small, "lib_server_lobby")
    pairs = [(r.game_token, r.user_token) for r in lobby.select("game_token", "user_token").collect()]
    got = graph.coplay_components(lobby).collect()
    assert diff_rows(got, _components(pairs)) == ""


def test_coplay_components_hand_case(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("r", "m1", t, "g1", "b", 1, 1, 1), ("r", "m2", t, "g1", "c", 1, 1, 1),
            ("r", "m3", t, "g2", "c", 1, 1, 1), ("r", "m4", t, "g2", "a", 1, 1, 1),
            ("r", "m5", t, None, "z", 1, 1, 1), ("r", "m6", t, "g3", None, 1, 1, 1),
            ("r", "m7", t, "g4", "y", 1, 1, 1)]
    got = {(r.user_token, r.component, r.size) for r in graph.coplay_components(spark.createDataFrame(rows, LOBBY)).collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("z", "z", 1), ("y", "y", 1)}


def _pagerank(edges, d=0.85, rounds=400):
    nodes = sorted({s for s, _ in edges} | {t for _, t in edges})
    n = len(nodes)
    out = defaultdict(float)
    for (s, _t), w in edges.items():
        out[s] += w
    r = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(r[v] for v in nodes if out[v] == 0)
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for (s, t), w in edges.items():
            nxt[t] += d * r[s] * w / out[s]
        r = nxt
    return r


def test_attack_rank_matches_power_iteration(spark):
    t = dt.datetime(2024, 1, 1)
    turns = [("r", f"m{i}", t, "g", a, "attack", b, 1, 1, 1) for i, (a, b) in enumerate(
        [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("e", "e"), (None, "a"), ("d", "f")])]
    turns.append(turns[0])
    df = spark.createDataFrame(turns, GAME)
    edges = defaultdict(int)
    for _e, _m, _t, _g, a, _x, b, *_ in set(turns):
        if a and b and a != b:
            edges[(a, b)] += 1
    expected = _pagerank(edges)
    got = {r.user_token: r.rank for r in graph.attack_rank(df).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-8
