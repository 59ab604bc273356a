"""A language model that mixes the guesses of several hashed contexts.

Texts are sequences of lower-cased words, each text with an end. Every word is
coded in binary decisions: first whether training knew it at all, then the bits
of its class (a hash of the word), then the word within its class by frequency.
Each class bit is guessed from several contexts: none, the word before, the one
before that, and a blend of both. The guesses are combined in the logistic
domain with weights that depend on the bit's place (the gate), and that every
document refines as it goes: a block of words is scored with the weights the
earlier blocks left. So each document's score depends on it and the training
texts only, not on how the corpus is dealt out.

Counts of all training words are summed by key in Spark and only brought to the
texts that use them, chunk by chunk; what is sent to every task has a fixed size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalake.llm.frames import saved
from arenalake.llm.words import word_hashes

DEPTH = 8  # bits of a word's class
CONTEXT = 10  # bits of a context's hash
CONTEXTS = 3
TABLE = 1 << (CONTEXT + DEPTH)
PAGE = 1 << 14
END = np.uint64(0x5851F42D4C957F2D)
BLOCK = 64  # words scored before a document's weights are refined
RATE = 0.002


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts with an end after each, and where each text begins."""
    words, first = word_hashes(texts.combine_chunks())
    begins = first + np.arange(len(first))
    out = np.full(begins[-1], END, np.uint64)
    inside = np.ones(len(out), bool)
    inside[begins[1:] - 1] = False
    out[inside] = words
    return out, begins


def _contexts(tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The hash of each context of every token, shifted to leave room for the class bits."""
    before = np.concatenate([np.zeros(2, np.uint64), tokens])
    one, two = before[1:-1], before[:-2].copy()
    one = one.copy()
    one[begins[:-1]] = two[begins[:-1]] = 0
    second = begins[:-1] + 1
    two[second[second < begins[1:]]] = 0
    high, half = np.uint64(64 - CONTEXT), np.uint64(64 - CONTEXT // 2)
    blend = (one >> half) << np.uint64(CONTEXT // 2) | two >> half
    return np.stack([one >> high, two >> high, blend]).astype(np.int64) << DEPTH


def _classes(tokens: np.ndarray) -> np.ndarray:
    # Other bits of the hash than the contexts use.
    return (tokens & np.uint64((1 << DEPTH) - 1)).astype(np.int64)


def _gather(parts: int):
    """What a chunk of texts adds: its words with their training counts, by part,
    and how often each class bit was 0 and 1 after each context."""

    def gather(chunk: pa.Table) -> pa.Table:
        tokens, begins = _tokens(chunk["text"])
        train = np.repeat(chunk["learn"].to_numpy(), np.diff(begins))
        words, place = np.unique(tokens, return_inverse=True)
        counts = np.bincount(place[train], minlength=len(words))
        part = (words % np.uint64(parts)).astype(np.int64)
        rows = []
        order = np.argsort(part, kind="stable")
        edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
        for a, b in zip(edges, edges[1:]):
            at = order[a:b]
            rows.append((int(part[at[0]]), words[at].tobytes(), counts[at].astype(np.int64).tobytes()))
        seen = np.zeros((CONTEXTS, TABLE, 2), np.int64)
        contexts, classes = _contexts(tokens, begins)[:, train], _classes(tokens)[train]
        for depth in range(DEPTH):
            node, bit = 1 << depth | classes >> (DEPTH - depth), classes >> (DEPTH - 1 - depth) & 1
            for table, context in zip(seen, contexts):
                table += np.bincount((context | node) << 1 | bit, minlength=2 * TABLE).reshape(-1, 2)
        for i, page in enumerate(seen.reshape(-1, PAGE)):
            if page.any():
                rows.append((-1 - i, b"", page.tobytes()))
        part_, words_, counts_ = zip(*rows)
        return pa.table({"chunk": pa.array([chunk["chunk"][0].as_py()] * len(rows), pa.int64()), "part": pa.array(part_, pa.int64()),
                         "words": pa.array(words_, pa.binary()), "counts": pa.array(counts_, pa.binary())})

    return gather


def _total(part: pa.Table) -> pa.Table:
    """Counts summed over all chunks, as one row for each chunk that asked (and one,
    with a null chunk, of what the whole model needs)."""
    counts = [np.frombuffer(c, np.int64) for c in part["counts"].to_pylist()]
    number = part["part"][0].as_py()
    if number < 0:
        return pa.table({"chunk": pa.array([None], pa.int64()), "part": [number], "words": pa.array([b""], pa.binary()),
                         "counts": pa.array([np.sum(counts, axis=0).tobytes()], pa.binary())})
    asked = [np.frombuffer(w, np.uint64) for w in part["words"].to_pylist()]
    words, place = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.zeros(len(words), np.int64)
    np.add.at(total, place, np.concatenate(counts))
    known = total > 0
    mass = np.bincount(_classes(words[known]), weights=total[known] + 0.5, minlength=1 << DEPTH)
    facts = np.array([total.sum(), known.sum(), (total == 1).sum(), *mass], np.float64)
    edges = np.cumsum([0, *map(len, asked)])
    return pa.table({
        "chunk": pa.array([*part["chunk"].to_pylist(), None], pa.int64()), "part": pa.array([number] * (len(asked) + 1), pa.int64()),
        "words": pa.array([*part["words"].to_pylist(), b""], pa.binary()),
        "counts": pa.array([*(total[place[a:b]].tobytes() for a, b in zip(edges, edges[1:])), facts.tobytes()], pa.binary())})


@dataclass(frozen=True)
class Model:
    """What every task needs: totals, class shares and each context's guess of each bit."""

    tokens: float
    distinct: float
    once: float
    mass: np.ndarray
    guesses: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, bytes]]) -> Model:
        facts, seen = np.zeros(3 + (1 << DEPTH)), np.zeros((CONTEXTS * TABLE * 2 // PAGE, PAGE), np.int64)
        for part, counts in rows:
            if part < 0:
                seen[-1 - part] = np.frombuffer(counts, np.int64)
            else:
                facts = facts + np.frombuffer(counts, np.float64)
        seen = seen.reshape(CONTEXTS, TABLE, 2)
        plain = np.zeros((1, TABLE, 2), np.int64)
        plain[0, : 1 << DEPTH] = seen[0].reshape(-1, 1 << DEPTH, 2).sum(axis=0)
        guesses = np.log((np.concatenate([plain, seen]) + 0.4))
        return cls(*facts[:3], facts[3:], (guesses[..., 1] - guesses[..., 0]).astype(np.float32))

    def score(self, tokens: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The base score and the mixed score (log10) of every text."""
        lengths = np.diff(begins)
        base = np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))
        known = counts > 0
        # A text's own share of unknown words, from the share of words that training met once.
        place = np.arange(len(tokens)) - np.repeat(begins[:-1], lengths)
        new = np.cumsum(~known) - ~known
        new = new - np.repeat(new[begins[:-1]], lengths)
        unknown = (new + 4 * (self.once + 0.5) / (self.tokens + 1)) / (place + 4)
        classes = _classes(tokens)
        out = np.log(np.where(known, 1 - unknown, unknown))
        out[known] += np.log((counts[known] + 0.5) / self.mass[classes[known]])
        contexts = np.concatenate([np.zeros((1, len(tokens)), np.int64), _contexts(tokens, begins)])
        weights = np.full((len(lengths), DEPTH, CONTEXTS + 1), 0.35, np.float32)
        texts = np.arange(len(lengths))
        for start in range(0, int(lengths.max(initial=0)), BLOCK):
            texts = texts[lengths[texts] > start]
            n = np.minimum(lengths[texts] - start, BLOCK)
            first = np.cumsum(n) - n
            at = np.arange(n.sum()) + np.repeat(begins[texts] + start - first, n)
            owner, counted = np.repeat(texts, n), known[at]
            for depth in range(DEPTH):
                node, bit = 1 << depth | classes[at] >> (DEPTH - depth), classes[at] >> (DEPTH - 1 - depth) & 1
                guess = np.stack([table[context[at] | node] for table, context in zip(self.guesses, contexts)], axis=1)
                mixed = np.clip((guess * weights[owner, depth]).sum(axis=1), -12, 12)
                out[at] -= np.where(counted, np.log1p(np.exp(np.where(bit, -mixed, mixed))), 0)
                error = np.where(counted, bit - 1 / (1 + np.exp(-mixed)), 0).astype(np.float32)
                weights[texts, depth] += RATE * np.add.reduceat(error[:, None] * guess, first)
        return (np.add.reduceat(base, begins[:-1]) if len(lengths) else base,
                np.add.reduceat(out, begins[:-1]) / math.log(10) if len(lengths) else out)


def score_texts(
    docs: DataFrame, learn: Column, text: str = "text", key: str = "doc_id", chunk_chars: int = 4_000_000,
) -> DataFrame:
    """Learn from the rows that ``learn`` selects and score every whole text.

    Returns ``key, learnt, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte``: the words and the end of the text, how many of them training
    knew, the log10 probability by smoothed word frequency, that by the mixed
    model, and the latter in bits for each byte of text. All unknown words are one
    symbol. A null text is empty and consists of its end; rows are scored one
    by one, repeated rows alike; where ``learn`` is null the row is not learnt
    from. Other columns are ignored, and an empty table stays empty.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[key].dataType.simpleString()
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    chunks = max(1, math.ceil(chars / chunk_chars))
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
        F.pmod(F.xxhash64(key, text), F.lit(chunks)).alias("chunk"))
    schema = "chunk long, part long, words binary, counts binary"
    totals = saved(rows.groupBy("chunk").applyInArrow(_gather(parts), schema).groupBy("part").applyInArrow(_total, schema))
    # A row for each part and page: their number is set by the session, not by the data.
    model = spark.sparkContext.broadcast(Model.of([tuple(r) for r in totals.where("chunk is null").select("part", "counts").toLocalIterator()]))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        own = model.value
        tokens, begins = _tokens(texts["text"])
        words = np.frombuffer(b"".join(known["words"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(known["counts"].to_pylist()), np.int64)
        order = np.argsort(words)
        counts = counts[order][np.searchsorted(words[order], tokens)]
        base, mixed = own.score(tokens, begins, counts)
        n = len(texts)
        size = np.array([len(t.encode()) for t in texts["text"].to_pylist()])
        return pa.table({
            "key": texts["key"], "learnt": texts["learn"], "n_tokens": np.diff(begins).astype(np.int64),
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), begins[:-1]), "train_tokens": np.full(n, int(own.tokens)),
            "base_score": base, "score": mixed, "bits_per_byte": -mixed * math.log2(10) / np.maximum(size, 1)})

    return rows.groupBy("chunk").cogroup(totals.where("chunk is not null").groupBy("chunk")).applyInArrow(
        score, f"key {kind}, learnt boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double, bits_per_byte double").withColumnRenamed("key", key)
