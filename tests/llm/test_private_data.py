import re

import pytest
from pyspark.sql import functions as F

from arenalake.llm import private_data as private

# The same kinds written as plain patterns; all personal data here is made up for the test.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "write to ann.b+c@mail.example.com, or a@b.c@d.e_f@g.h now", "é 😀 10.0.0.255 300.1.1.1 1.2.3.4.5.6.7.8 0000001.2.3.4",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111111111111111", "+1 (555) 010-9999, +44 20 7946 0018. +1 2", None, "",
    "a" * 30_000 + "@", "1 " * 2_000, "12." * 2_000, "+1" * 500, "@@..@a.b 1.1.1.1@x.y", "+49(0)30-901820 7x7",
]


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _sound(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def _base(text):
    return sorted((m.start(), i, m.end()) for i, (kind, p) in enumerate(PATTERNS.items())
                  for m in re.finditer(p, text or "") if _sound(kind, m[0]))


def test_base_spans_equal_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], 0)], "doc_id long, text string, base int")
    got = private.find(docs)
    assert got.columns == ["doc_id", "base", "spans"]
    rows = got.collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        want = _base(TEXTS[r.doc_id or 0])
        assert [tuple(s) for s in r.base] == want
        assert set(want) <= {tuple(s) for s in r.spans}
    assert private.find(docs.limit(0)).count() == 0


@pytest.mark.parametrize("missed", [1, 20, 200])
def test_numbers_like_known_ones_are_added_however_many_and_others_left(spark, missed):
    rows = [(i, f"call +1 (555) 010-{1000 + i} or {2000 + i % 50} items in 2024-01-{10 + i % 20}") for i in range(400)]
    rows += [(1000 + i, f"call 1 (555) 010-{7000 + i} today, 2024-02-{10 + i % 20}") for i in range(missed)]
    got = {r.doc_id: r for r in private.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all([(s.start, s.end) for s in got[1000 + i].spans] == [(5, 21)] for i in range(missed))
    assert all(len(got[i].spans) == 1 for i in range(400))


def test_numbers_side_by_side_are_proposed_one_by_one(spark):
    text = "call 1-555-010-7777 1-555-010-8888 now"
    found = spark.createDataFrame([(text,)], "text string").select(private.proposals(F.col("text")).alias("p")).first().p
    assert [text[p.start: p.end] for p in found] == ["1-555-010-7777", "1-555-010-8888"]


def test_every_proposal_is_learned_from(spark):
    # Made-up proposals of two forms. The one with base spans comes only after some 26,000 others in the order of their hashes.
    place = [F.lit(0).alias("start"), F.lit(3).alias("kind"), F.lit(9).alias("end")]
    known = F.xxhash64("id", *place) > F.lit(0)
    features = [F.when(known, 10.0).otherwise(8.0).alias(f) if f == "digits" else F.lit(0.0).alias(f) for f in private.FEATURES]
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    spans = spark.range(52_000).select(
        F.col("id").alias("key"), F.when(known, F.array(F.struct(*place))).otherwise(none).alias("base"),
        F.array(F.struct(*place, *features)).alias("proposed"))
    model = private.learn(spans)
    assert model is not None
    judged = spans.select(F.col("proposed")[0].alias("p")).select("p.digits", model.accepts(F.col("p")).alias("yes")).distinct()
    assert sorted(map(tuple, judged.collect())) == [(8.0, False), (10.0, True)]
