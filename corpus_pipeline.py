"""From raw documents to training tokens, one written stage after another.

    python corpus_pipeline.py TABLES_DIR

The folder holds ``documents.parquet`` and ``labels.parquet``; TOKENIZER_DIR names
the folder of the vocabulary file. Every stage reads what the one before it
kept, and its rows are written to the shared checkpoint folder.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalake.llm import bpe, exact_dedup, near_duplicates, quality_vote, source_mix
from arenalake.llm.frames import free_name, saved
from arenalake.llm.queries import QUALITY_BAR, training_part


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the nearest labelled ones don't vote to be of low quality."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(training_part())
    score = free_name(docs, "score")
    scored = quality_vote.score(docs, quality_vote.fit(docs, labels), name=score)
    return scored.where(F.col(score) >= QUALITY_BAR).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for every text that is new to the digest index."""
    return exact_dedup.first_rows(docs, exact_dedup.DigestIndex.temporary(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.first_of_groups(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that holds every source in its target share."""
    return source_mix.interleave(docs, source_mix.tempered_weights(docs)).select(*docs.columns)


def place_in_table() -> Column:
    """Where a row stands in a written table: by file number, then by row. Spark
    itself reads large files first, whatever their numbers."""
    name = F.col("_metadata.file_name")
    part, piece = (F.regexp_extract(name, p, 1).try_cast("long") for p in (r"^part-(\d+)", r"-c(\d+)\."))
    return (F.shiftleft(F.coalesce(part, F.lit(0)), 42) + F.shiftleft(F.coalesce(piece, F.lit(0)), 32)
            + F.col("_metadata.row_index"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, and the text they decode to, in the order in which
    the documents were written; ``position`` grows in that order."""
    key = F.struct(place_in_table().alias("position"), "doc_id").alias("key")
    rows = docs.select(key, "text").orderBy("key.position")
    coded = bpe.encode_decode(rows, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), key="key")
    return coded.select("key.doc_id", "ids", "decoded", "key.position")


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    from arenalake.session import session

    run(session("corpus-pipeline"), sys.argv[1]).groupBy().agg(F.count("*").alias("documents"), F.sum(F.size("ids")).alias("tokens")).show()
