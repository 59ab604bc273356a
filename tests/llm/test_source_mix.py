import random

import numpy as np
from pyspark.sql import functions as F

from arenalake.llm import source_mix


def _slot(joins, block):
    for part, whole, rest, less, left in joins:
        n = block + 1
        block = n * whole + n // part * rest + less + (n % part * rest + left) // part
    return block


def test_turns_stay_within_two_blocks_of_every_exact_share():
    rng = random.Random(3)
    cases = [{"a": 5.0, "b": 2.5, "c": 1.1, "d": 0.02, None: 3.3}, {"a": 1}, {i: 1 for i in range(3000)}, {i: 1.7**-i for i in range(30)}]
    cases += [{i: rng.random() ** rng.choice([1, 4]) for i in range(rng.randrange(2, 40))} for _ in range(40)]
    for weights in cases:
        n, total, given = 5000, sum(weights.values()), []
        for source, joins in source_mix.turns(weights).items():
            slots, share = [], weights[source] / total
            while not slots or slots[-1] < n:
                slots.append(_slot(joins, len(slots)))
            given += [s for s in slots if s < n]
            counts = np.searchsorted(slots, np.arange(1, n + 1))
            assert np.abs(counts - np.arange(1, n + 1) * share).max() < 2
        assert sorted(given) == list(range(n))


def test_shares_hold_however_long_the_corpus(spark):
    sources = 20
    docs = spark.range(400_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % sources).cast("string").alias("source"))
    weights = source_mix.tempered_weights(docs)
    mixed = source_mix.interleave(docs, weights).select("source", "slot").toPandas()
    assert mixed["slot"].is_monotonic_increasing
    ends = mixed.groupby("source")["slot"].apply(lambda s: s.index[-1])
    hot, n = (mixed["source"] == "0").to_numpy()[: ends.min()], np.arange(1, ends.min() + 1)
    assert len(n) > 200_000
    assert np.abs(np.cumsum(hot) - n * weights["0"] / sum(weights.values())).max() < 64


def test_interleave_keeps_every_row_and_mixes_by_weight(spark):
    rows = [(i, "big", i, "t") for i in range(600)] + [(1000 + i, None, i, "t") for i in range(200)]
    rows += [(2000 + i, "small", i, None) for i in range(200)] + [(None, "small", 0, "t")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot int, bucket string")
    mixed = source_mix.interleave(docs, {"big": 1, None: 1, "small": 2}, block_rows=5, bucket_rows=50)
    got = mixed.collect()
    assert sorted((r.doc_id, r.source, r.bucket) for r in got if r.doc_id is not None) == sorted(
        ((r[0], r[1], r[3]) for r in rows if r[0] is not None))
    assert len(got) == len(rows)
    seen = {"big": 0, None: 0, "small": 0}
    for n, r in enumerate(got[:400]):
        assert r.source_rank == seen[r.source]
        seen[r.source] += 1
        share = {"big": 0.25, None: 0.25, "small": 0.5}[r.source]
        assert abs(seen[r.source] - (n + 1) * share) < 2 * 5
    assert source_mix.interleave(docs.limit(0), {}).count() == 0
