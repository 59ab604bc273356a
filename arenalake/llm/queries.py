"""The corpus operations applied to a folder of tables (one ``<name>.parquet`` each)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.llm import (
    bpe,
    context_mixing,
    exact_dedup,
    filter_audit,
    language_profiles,
    near_duplicates,
    page_text,
    private_data,
    quality_vote,
    repeated_text,
    source_mix,
    topk_search,
)
from arenalake.llm.frames import saved

QUALITY_BAR = 0.3  # documents that score less are of low quality


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar other vectors of every hundredth embedding."""
    return topk_search.top_matches(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every group of equal texts, from an empty index."""
    index = exact_dedup.DigestIndex.temporary(spark)
    return exact_dedup.duplicate_groups(_table(spark, tables_dir, "documents"), index)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place when sources are mixed by softened natural shares."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source")
    return source_mix.interleave(docs, source_mix.tempered_weights(docs))


def token_digests(coded: DataFrame) -> DataFrame:
    """Token counts and digests of ids (little-endian, 32 bits each) and decoded texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            values, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.diff(ends).astype(np.int64)),
                pa.array([hashlib.sha256(values[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in batch.column(2).to_pylist()], pa.string()),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return coded.select("doc_id", "ids", "decoded").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, with
    the vocabulary file in the folder that TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(bpe.encode_decode(_table(spark, tables_dir, "documents"), tokenizer))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in every document."""
    found = private_data.find(_table(spark, tables_dir, "documents"))

    def count(kind: str):
        index = private_data.KINDS.index(kind)
        return F.size(F.filter("base", lambda s: s["kind"] == index)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, private_data.KINDS),
        F.sha2(private_data.spelled(F.col("base")), 256).alias("base_sha256"),
        private_data.spelled(F.col("spans")).alias("spans"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return page_text.main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def training_part(key: str = "doc_id", left_out: int = 0):
    """Rows that a model may learn from: all but one fifth, chosen by the key's CRC-32."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 != left_out


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is held out."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    voters = quality_vote.fit(docs, labels.where(training_part()))
    scored = quality_vote.score(docs.select("doc_id", "text"), voters)
    return scored.select(
        "doc_id", (~F.coalesce(training_part(), F.lit(True))).alias("held_out"), "score",
        (F.col("score") >= QUALITY_BAR).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document when those that share 80 % of their five-word
    shingles are linked."""
    found = near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of every document by word frequency and by the context
    mixing model; a fifth of the documents is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    scored = context_mixing.score_texts(docs, training_part(left_out=1))
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), *scored.columns[2:])


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones have."""
    cut = repeated_text.remove_repeats(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    found = language_profiles.predict(docs, language_profiles.learn(docs.where(training_part())))
    return found.select(
        "doc_id", (~F.coalesce(training_part(), F.lit(True))).alias("held_out"), "lang_pred", "score")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove from each language, in every order of the filters: few
    words (A), repeated words (B), capitals (C), signs (D), and texts that an earlier document has (E)."""
    docs, labels = (_table(spark, tables_dir, t) for t in ("documents", "labels"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = saved(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), filter_audit.text_faults(text).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("digest")))
    losses = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good_lost"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic_lost"))
    tested = filter_audit.repeats_earlier(marked, "digest", "doc_id").join(losses, "doc_id", "left").select(
        "part", (F.col("mask") + F.when(F.col("again"), 16).otherwise(0)).alias("mask"), F.lit(1).alias("rows"), "good_lost", "toxic_lost")
    return filter_audit.interactions(tested, "ABCDE", losses=("good_lost", "toxic_lost"))
