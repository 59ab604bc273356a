import random

import pyarrow as pa

from arenalake.llm import quality_vote, words


def _text(rng, good):
    # Made-up prose against made-up junk.
    said = [rng.choice(["river", "stone", "light", "walk", "green", "open"]) for _ in range(rng.randrange(20, 60))]
    return " ".join(said) if good else "$$ ".join(said).upper()


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    good = {i: i % 3 > 0 for i in range(600)}
    docs = spark.createDataFrame(
        [(i, _text(rng, g), 0.5, "x") for i, g in good.items()] + [(None, None, None, None), (601, "", 0.1, ""), (5, "a" * 200_000, 0.1, "")],
        "doc_id long, text string, score double, label string")
    labels = spark.createDataFrame([(i, int(g)) for i, g in good.items() if i % 5] + [(None, 1), (2, None), (9999, 0)],
                                   "doc_id long, quality int")
    voters = quality_vote.fit(docs, labels, sample=300)
    assert len(voters.labels) <= 301
    got = quality_vote.score(docs, voters)
    assert got.columns == ["doc_id", "text", "label", "score"]
    rows = got.collect()
    assert len(rows) == 603 and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id in good and r.doc_id % 5 == 0 and len(r.text) < 1000]
    assert sum((r.score >= 0.5) == good[r.doc_id] for r in held_out) >= 0.95 * len(held_out)


def test_without_labels_every_text_scores_even(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    voters = quality_vote.fit(docs, labels)
    assert [r.score for r in quality_vote.score(docs, voters).collect()] == [0.5]
    assert quality_vote.score(docs.limit(0), voters).count() == 0


def test_word_hashes_tell_words_apart():
    rng = random.Random(1)
    texts = ["", None, " lead  and\ttrail \n", "One ONE one É é", "x" * (words.PIECE + 5) + " tail", "a b" * 900_000]
    texts += ["".join(rng.choice("ab \n") for _ in range(200)) for _ in range(50)]
    hashes, first = words.word_hashes(pa.array(texts))
    plain = [(t or "").encode().lower().split() for t in texts]
    assert [len(p) for p in plain] == [b - a for a, b in zip(first, first[1:])]
    known = {}
    for word, h in zip((w for p in plain for w in p), hashes.tolist()):
        assert known.setdefault(word, h) == h
    assert len(set(known.values())) == len(known)
