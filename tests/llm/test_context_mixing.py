import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from arenalake.llm import context_mixing


def test_base_score_equals_brute_force_and_contexts_help(spark):
    rng = random.Random(6)
    # Made-up texts in two vocabularies, so that words before a word tell about it.
    kinds = [[a + b for a in "bdfg" for b in "aeiou"], [a + b for a in "klmn" for b in "aeiou"]]
    rows = [(i, " ".join(rng.choice(kinds[i % 2]) for _ in range(100))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, "Unseen WORDS only"), (None, "ba be"), rows[0], (203, "ba " * 30_000)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, learn string, part int")
    got = context_mixing.score_texts(docs, F.col("doc_id") % 5 != 0, chunk_chars=5_000).collect()
    tokens = [[*(t or "").lower().split(), None] for _, t in rows]
    counts = Counter(w for (k, _), ws in zip(rows, tokens) if k is not None and k % 5 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((str(k), len(ws), sum(w in counts for w in ws), total,
                   round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws), 3)) for (k, _), ws in zip(rows, tokens))
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got) == want
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 200 and r.doc_id % 5 == 0]
    assert all(r.score > r.base_score for r in held_out)
    assert context_mixing.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_probabilities_of_the_next_word_sum_to_one():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 2**64, 40, dtype=np.uint64)
    counts = rng.integers(1, 9, 40)
    mass = np.bincount(context_mixing._classes(words), weights=counts + 0.5, minlength=1 << context_mixing.DEPTH)
    guesses = rng.normal(size=(1 + context_mixing.CONTEXTS, context_mixing.TABLE)).astype(np.float32)
    model = context_mixing.Model(counts.sum(), 40, 3, mass, guesses)
    before = words[:2]
    texts = [np.append(before, w) for w in [*words, np.uint64(5)]]
    seen = [np.append(counts[:2], c) for c in [*counts, 0]]
    each = model.score(np.concatenate(texts), np.arange(len(texts) + 1) * 3, np.concatenate(seen))[1]
    start = model.score(before, np.array([0, 2]), counts[:2])[1][0]
    classes = len(set(context_mixing._classes(words).tolist()))
    total = (10 ** (each - start)).sum()
    assert 0 < total <= 1 + 1e-6 and classes > 1
