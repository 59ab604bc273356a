import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from arenalake.llm import near_duplicates as near
from arenalake.llm.frames import light_batches


def _set(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i: i + width]) for i in range(len(words) - width + 1)}


def _brute_force(rows):
    sets = [_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows))), key=str)


def _rows(rng):
    # Made-up texts: a family of near copies, chains of edits, a shared passage, odd rows.
    def words(n):
        return [rng.choice("abcdefgh") + rng.choice("xyzuvw") for _ in range(n)]

    def edited(text, n):
        text = list(text)
        for _ in range(n):
            text[rng.randrange(len(text))] = "new" + str(rng.randrange(10**6))
        return text

    base, passage, texts = words(150), words(40), []
    texts += [edited(base, rng.randrange(0, 5)) for _ in range(60)]
    chain = words(100)
    for _ in range(25):
        chain = edited(chain, 2)
        texts.append(chain)
    texts += [words(60) + passage + words(60) for _ in range(40)]
    texts += [words(rng.randrange(1, 9)) for _ in range(60)]
    rows = [(i * 7 % 997, " ".join(t)) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [(2000, None), (2001, ""), (2002, " \n"), (None, " ".join(base)), (None, None), rows[0], (rows[1][0], "one two"),
                   (2003, "One  TWO"), (2004, "É one two three four five six"), (2005, "é one two three four five six"), (2006, "long " * 50_000)]


def test_groups_equal_brute_force(spark):
    rows = _rows(random.Random(11))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, set string, size int")
    got = near.near_duplicates(docs).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect()), key=str) == _brute_force(rows)


def test_empty_table(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_without_edges(spark):
    assert near.components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert near.components(spark.createDataFrame([(3, 3)], "a long, b long")).count() == 0


def test_components_of_long_chains(spark):
    rng = random.Random(5)
    names = rng.sample(range(10_000), 300)
    edges = [(a, b) for a, b in zip(names[:200], names[1:200])] + [(names[200], n) for n in names[201:]]
    rng.shuffle(edges)
    got = {r.node: r.component for r in near.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: min(names[:200]) if i < 200 else min(names[200:]) for i, n in enumerate(names)}


def test_rows_to_keep_are_found_with_one_pass_over_the_texts(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "A b c"), (3, " \n"), (4, None), (5, "d")], "doc_id long, text string")
    kept = near.first_of_groups(docs)
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]


def test_long_texts_travel_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])

    docs = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    with light_batches(spark):
        assert max(r.n for r in docs.mapInArrow(sizes, "n long").collect()) < 6_000_000
    assert spark.conf.get(name, None) == before
