import math
import random

from pyspark.sql import functions as F

from arenalake.llm import topk_search

SCHEMA = "vec_id long, embedding array<float>, rank int, score string"


def _brute_force(rows, k):
    sound = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    asking = {}
    for i, v in sound:
        if i % 100 == 0:
            asking[i] = min(v, asking.get(i, v))
    out = []
    for q, vector in asking.items():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in sound if i != q)[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)]
    return sorted(out)


def test_equals_brute_force_over_several_blocks(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.0, rng.uniform(-1, 1)]) for _ in range(6)], i, "s") for i in range(330)]
    rows += [(1000 + i, rows[5][1], 0, None) for i in range(40)]  # ties
    rows += [(7, rows[7][1], 7, "s"), (200, rows[9][1], 1, "s"), (None, [1.0] * 6, 1, ""), (2000, None, 1, ""),
             (2001, [1.0, None], 1, ""), (2002, [float("nan")] * 6, 1, ""), (2003, [float("inf")] * 6, 1, ""),
             (2100, [0.5], 1, ""), (2200, [], 1, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = topk_search.top_matches(df, F.col("vec_id") % 100 == 0, k=10, block_rows=64, block_queries=2)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == _brute_force(rows, 10)


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(0, [1.0], 1, ""), (1, [2.0], 1, "")], SCHEMA)
    assert [tuple(r) for r in topk_search.top_matches(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2 * 1024**2)]
    assert topk_search.top_matches(df.limit(0), F.col("vec_id") == 0).count() == 0
