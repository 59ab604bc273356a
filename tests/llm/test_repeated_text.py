import random

import pyarrow as pa
import pytest

from arenalake.llm import repeated_text
from arenalake.llm.words import text_bytes


def _brute_force(rows, length):
    sets = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            w = data[i: i + length]
            sets[w] = min(sets.get(w, float("inf")), float("inf") if key is None else key)
    out = []
    for key, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if sets[data[i: i + length]] < (float("inf") if key is None else key):
                gone[i: i + length] = b"\1" * length
        spans = [i for i in range(len(data)) if gone[i] and (i == 0 or not gone[i - 1])]
        out.append((key, len(data), len(spans), bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("common", [1000, 20, 1])
def test_equals_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_text, "COMMON", common)
    rng = random.Random(9)

    def text(n, signs="abcdé "):
        return "".join(rng.choice(signs) for _ in range(n))

    shared = [text(rng.randrange(40, 200)) for _ in range(12)]
    rows = [(i * 31 % 211, text(rng.randrange(60)) + rng.choice(shared) + text(9) + rng.choice(shared)[rng.randrange(20):]) for i in range(150)]
    rows += [(500, None), (501, ""), (502, "a" * 49), (503, "a" * 50), (504, "a" * 3000), (505, "ab" * 400), (506, "ba" * 300), (None, shared[0] * 2),
             (None, text(80)), rows[0], (rows[1][0], shared[3]), (507, "long " * 50_000), (508, "long " * 100)]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in rows], "doc_id long, text string, own string, chunk int")
    got = repeated_text.remove_repeats(docs, chunk_chars=4_000).collect()
    assert sorted(((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in got), key=str) == _brute_force(rows, 50)
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_a_common_passage_costs_one_entry_for_each_chunk(spark, monkeypatch):
    rng = random.Random(2)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(400))
    rows = [(i, f"{rng.random()} {passage} {rng.random()}") for i in range(3000)]
    sizes = spark.sparkContext.accumulator(0)
    joined = repeated_text._joined

    def counted(column, kind):
        found = joined(column, kind)
        sizes.add(found.nbytes)
        return found

    monkeypatch.setattr(repeated_text, "_joined", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_text.remove_repeats(docs, chunk_chars=700_000).collect()}
    assert len(got[0].spans) == 0 and all(len(got[i].spans) == 1 and len(got[i].kept) < 60 for i in range(1, 3000))
    # Texts of 1.3 MB in 2 chunks; the passage is told once by each of them.
    assert 0 < sizes.value < 3_000_000


def test_the_texts_are_dealt_out_once(spark):
    docs = spark.createDataFrame([(i, f"{'a passage of many words ' * 5}{i}") for i in range(20)], "doc_id long, text string")
    cut = repeated_text.remove_repeats(docs)
    assert len(cut.collect()) == 20
    assert cut._jdf.queryExecution().executedPlan().toString().count("ReusedExchange") >= 2


def test_equal_windows_have_equal_anchors():
    rng = random.Random(4)
    shared = "".join(rng.choice("abc ") for _ in range(300)) + "ab" * 60 + "c" * 60
    texts = pa.array(["x" * 7 + shared, "", "a text between", shared + "y"])
    data, offsets = text_bytes(texts)
    places, hashes, begins, anchors = repeated_text._anchors(data, offsets, 50)
    assert len(places) == len(hashes) and set(anchors) == set(places)
    found = {}
    for begin, anchor in zip(begins.tolist(), anchors.tolist()):
        assert 0 <= anchor - begin <= 30
        assert found.setdefault(data[begin: begin + 50].tobytes(), anchor - begin) == anchor - begin
