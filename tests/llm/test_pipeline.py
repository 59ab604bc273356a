import random

import pytest

import corpus_pipeline as pipeline


@pytest.fixture()
def tables(spark, scratch):
    rng = random.Random(8)

    def prose(n):
        return [rng.choice(["river", "stone", "light", "walk", "green", "open", "sea", "hill", "road", "wind"]) for _ in range(n)]

    rows = [(i, " ".join(prose(80)), "en", f"s{i % 3}", i) for i in range(120)]
    rows += [(200 + i, rows[i][1].replace(" ", " \n", 3), "en", "s0", 1) for i in range(20)]  # exact copies
    rows += [(300 + i, rows[i][1] + " more words", None, None, 1) for i in range(20, 40)]  # near copies
    rows += [(400 + i, "$$ ".join(prose(40)).upper(), "en", "s1", 1) for i in range(60)]  # junk
    rows += [(None, None, None, None, None), (500, "", "en", "s1", 0), rows[3], rows[3], (4, " ".join(prose(80)), "en", "s1", 0)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, score string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 400), 0) for i in [*range(120), *range(400, 460)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages_take_effect_one_after_another(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    names, kept = docs.columns, {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.saved(stage(spark, docs, tables))
        assert docs.columns == names
        kept[name] = sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str)
    clean = [*range(120), 4, None, 500]
    assert kept["quality"] == sorted([*clean, 3, 3, *range(200, 220), *range(320, 340)], key=str)
    # The null text and the empty one are equal; the smaller key stays.
    assert kept["exact_copies"] == sorted([*range(120), 4, 500, *range(320, 340)], key=str)
    assert kept["near_copies"] == kept["source_mix"] == sorted([*range(120), 4, 500], key=str)
    coded = pipeline.run(spark, tables)
    assert coded.count() == 122 and coded.where("size(ids) = 0").count() == 1


def test_tokens_keep_the_order_of_the_mix(spark, scratch):
    # Later files are larger, so Spark reads them first.
    docs = spark.createDataFrame([(i, f"{i} " * (1 + i * i)) for i in range(60)], "doc_id long, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = pipeline.saved(docs.orderBy("doc_id"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(written.inputFiles()) > 1 and [r.doc_id for r in written.collect()] != list(range(60))
    coded = pipeline.encode(spark, written, scratch)
    assert [r.doc_id for r in coded.collect()] == list(range(60))
    again = pipeline.saved(coded).orderBy("position").collect()
    assert [r.doc_id for r in again] == list(range(60)) and len({r.position for r in again}) == 60


def test_stages_take_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    assert all(stage(spark, docs, tables).count() == 0 for _, stage in pipeline.STAGES)
