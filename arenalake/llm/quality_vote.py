"""A text-quality classifier that lets the nearest labelled texts vote.

A text becomes the counts of its three-byte strings, hashed into a fixed number
of features, and of its repeated words, damped and weighted by rarity. The main directions of a bounded
sample of labelled texts (latent semantic analysis) turn that into a short
vector. Every document is compared with all labelled vectors of the sample, in
blocks of exact cosine products, and its nearest ones vote on its label with
their similarity as weight. The model is as large as the sample, whatever the
size of the corpus, and is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.llm.frames import slices
from arenalake.llm.words import text_bytes, word_hashes

STRINGS = 2048
REPEATS = 32
FEATURES = STRINGS + REPEATS


def features(texts: pa.Array) -> np.ndarray:
    """One row for each text: hashed counts of its three-byte strings, then how
    often a word comes three times on end, which no short string shows. That count fills
    several columns so that it carries weight beside the many others."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    if len(data) < 3:
        return out
    code = data.astype(np.uint32)
    code = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761) >> np.uint32(21)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        out[i, :STRINGS] = np.bincount(code[a: max(a, b - 2)], minlength=STRINGS)
    words, first = word_hashes(texts)
    again = np.zeros(len(words) + 1, np.int64)
    again[3:] = np.cumsum((words[2:] == words[1:-1]) & (words[1:-1] == words[:-2]))
    begin, end = first[:-1], first[1:]
    out[:, STRINGS:] = np.where(end > begin + 2, again[end] - again[np.minimum(begin + 2, len(words))], 0)[:, None]
    return out


@dataclass(frozen=True)
class Voters:
    """The labelled sample: how to make a text's vector, the vectors, their labels."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, rank: int) -> Voters:
        n = len(labels)
        rarity = np.log((1 + n) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        weighted = _unit(np.log1p(counts) * rarity)
        # Randomised range finder: the leading right singular vectors after a few powers.
        basis = np.random.default_rng(7).standard_normal((counts.shape[1], min(rank, max(1, n)))).astype(np.float32)
        for _ in range(4):
            basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0]
        return cls(rarity, basis, _unit(weighted @ basis), labels.astype(np.float32), float(labels.mean()) if n else 0.5)

    def score(self, counts: np.ndarray, neighbours: int, block: int = 1024) -> np.ndarray:
        """The share of label 1 among the nearest voters, weighted by similarity."""
        out = np.full(len(counts), self.prior)
        k = min(neighbours, len(self.labels))
        for a in range(0, len(counts) if k else 0, block):
            vectors = _unit(_unit(np.log1p(counts[a: a + block]) * self.rarity) @ self.directions)
            likeness = vectors @ self.vectors.T
            near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
            # The eighth power lets close neighbours outvote many distant ones.
            weight = np.clip(np.take_along_axis(likeness, near, axis=1), 0, 1).astype(float) ** 8
            total = weight.sum(axis=1)
            voted = total > 1e-9
            out[a: a + block][voted] = (weight * self.labels[near]).sum(axis=1)[voted] / total[voted]
        return np.clip(out, 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def fit(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
    sample: int = 4000, rank: int = 64,
) -> Voters:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their key.

    Rows of ``labels`` without a key or label don't count; several labels of one
    document are averaged, and rows that share a key all vote. Without any
    labelled document every text scores 0.5.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("key")).agg(F.avg(F.col(label).cast("double")).alias("label"))
        .join(docs.select(F.col(key).alias("key")).distinct(), "key", "left_semi")
        .orderBy(F.xxhash64("key"), "key").limit(sample)
    )
    # The sample's keys are broadcast: their number is the parameter above.
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "key")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole.select(["text", "label"]), 0):
                rows = features(batch.column(0))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in rows], pa.binary()), batch.column(1)], names=["counts", "label"])

    found = rows.select("text", "label").mapInArrow(count, "counts binary, label double").toArrow()
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), np.float32).reshape(-1, FEATURES)
    return Voters.fit(counts, found["label"].to_numpy(), rank)


def score(docs: DataFrame, voters: Voters, text: str = "text", neighbours: int = 25, name: str = "score") -> DataFrame:
    """``docs`` with the likelihood of label 1 (0 to 1) as a last column ``name``.

    A null text counts as empty; a text too short to have features gets the
    share of label 1 in the sample. A column already called ``name`` is replaced.
    """
    docs = docs.drop(name)
    model = docs.sparkSession.sparkContext.broadcast(voters)

    # Only the text goes to Python; Spark keeps the other columns and adds the score.
    @F.arrow_udf("double")
    def vote(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], names=["text"]), 0)
        scores = [model.value.score(features(part.column(0)), neighbours) for part in parts]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return docs.withColumn(name, vote(F.col(text).cast("string")))
