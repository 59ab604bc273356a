import hashlib
import re

from arenalake.llm import exact_dedup as dedup

SCHEMA = "doc_id long, text string, row string, digest int"
# Made up for the test: null and empty texts, white-space variants, repeated rows and keys.
ROWS = [(5, "a  b\n", "x", 1), (3, "a b ", "y", 2), (9, "a b", "z", None), (7, None, None, 3), (2, "", "e", 4),
        (None, "", "n", 5), (4, "long " * 50_000, "l", 6), (6, "long " * 50_000, "l", 6), (8, "same", "s", 7),
        (8, "same", "s", 7), (8, "other", "o", 8), (None, "alone", None, None)]


def _uniform(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_equal_brute_force(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = dedup.duplicate_groups(docs, dedup.DigestIndex.temporary(spark)).collect()
    want = []
    for key, text, *_ in ROWS:
        group = [r[0] for r in ROWS if _uniform(r[1]) == _uniform(text)]
        keep = min((k for k in group if k is not None), default=None)
        want.append((key, keep, len(group), key == keep, hashlib.sha256(_uniform(text).encode()).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_first_rows_keep_every_text_once_with_its_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    index = dedup.DigestIndex.temporary(spark)
    got = dedup.first_rows(docs, index)
    assert got.schema.names == docs.schema.names
    rows = [tuple(r) for r in got.collect()]
    assert sorted(_uniform(r[1]) for r in rows) == sorted({_uniform(r[1]) for r in ROWS})
    assert set(rows) <= set(ROWS)
    assert (3, "a b ", "y", 2) in rows and (2, "", "e", 4) in rows


def test_later_batches_meet_the_index(spark):
    index = dedup.DigestIndex.temporary(spark)
    first = spark.createDataFrame([(10, "old"), (11, "older")], "doc_id long, text string")
    later = spark.createDataFrame([(1, "old"), (2, "new"), (3, "new")], "doc_id long, text string")
    assert dedup.first_rows(first, index).count() == 2
    assert {r.doc_id: r.keep_id for r in dedup.duplicate_groups(later, index).collect()} == {1: 10, 2: 2, 3: 2}
    assert dedup.first_rows(later, index).count() == 0
    assert index.rows().count() == 3


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    index = dedup.DigestIndex.temporary(spark)
    assert dedup.duplicate_groups(empty, index).count() == 0
    assert dedup.first_rows(empty, index).count() == 0
