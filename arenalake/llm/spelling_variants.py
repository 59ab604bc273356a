"""Groups the spelling variants of a corpus: which far more frequent word each word may stand for.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Every word's edits are generated and looked up in Bloom filters of the
vocabulary, one for each word length. The filters are small enough to be sent to all
tasks, so edits that are no words, nearly all of them, are dropped where they arise. What is
left is joined with the vocabulary, which also removes what the filters let through by mistake.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.llm.frames import saved, slices
from arenalake.llm.words import mixed, powers

LETTERS = "a-zÀ-ÿ"  # A-Z are taken as a-z
_BITS = 5  # set for each word, all in one 64-bit block
_WORDS_A_BLOCK = 3
_MASKS = np.array([sum(1 << int(b) for b in np.random.default_rng(i).choice(64, _BITS, replace=False)) for i in range(1024)], np.uint64)
_SIGNS = np.random.default_rng(12).integers(1, 2**64, 256, dtype=np.uint64)


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """``word, n`` for every run of letters with at least ``shortest`` of them that occurs
    ``least`` times or more. Texts are read whole; null ones have no words."""
    run_of_letters = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 0, 16 << 20):
                found: Counter[str] = Counter()
                for value in batch.column(0).to_pylist():
                    # Lower-casing the bytes changes A-Z alone.
                    found.update(run_of_letters.findall(value.encode().lower().decode()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    rows = docs.select(F.col(text).cast("string").alias("text")).dropna().mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _sums(codes: np.ndarray) -> np.ndarray:
    """Running sums of the hash terms of words of one length, a row for each word."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    np.cumsum(_SIGNS[codes] * _powers(codes.shape[1]), axis=1, out=out[:, 1:])
    return out


def _powers(n: int) -> np.ndarray:
    return powers(1 << max(6, (n - 1).bit_length()))[:n]


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length: their places in the array, and their letters as a table."""
    plain = words.to_pylist()
    lengths = np.array([len(w) for w in plain])
    for n in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == n)
        joined = "".join(plain[i] for i in at).encode("latin-1")
        yield at, np.frombuffer(joined, np.uint8).reshape(len(at), n)


@dataclass(frozen=True)
class Filters:
    """Blocked Bloom filters for words of some lengths. Where the words of one length are too
    many for one filter, it holds those of them whose hash falls into its ``share``."""

    start: dict[int, tuple[int, int, int, int]]  # by length: first block, blocks, share, shares
    blocks: np.ndarray

    @staticmethod
    def places(hashes: np.ndarray, blocks: int, share: int, shares: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The block and the bits of each hash, and whether it belongs to the share."""
        high = hashes >> np.uint64(42)
        own = high % np.uint64(shares) == share if shares > 1 else np.ones(1, bool)
        return (hashes >> np.uint64(10) & np.uint64(0xFFFFFFFF)) * np.uint64(blocks) >> np.uint64(32), _MASKS[hashes & np.uint64(1023)], own

    def holds(self, length: int, sums: np.ndarray) -> np.ndarray:
        if length not in self.start:
            return np.zeros(sums.shape, bool)
        first, blocks, share, shares = self.start[length]
        block, bits, own = self.places(mixed(sums), blocks, share, shares)
        return (self.blocks[block + np.uint64(first)] & bits == bits) & own


def plan_filters(lengths: dict[int, int], most_words: int) -> list[dict[int, tuple[int, int, int, int]]]:
    """Deals the words, counted by length, out to rounds of at most about ``most_words`` each."""
    rounds: list[dict[int, tuple[int, int, int, int]]] = []
    room = 0
    for length, n in sorted(lengths.items()):
        shares = math.ceil(n / most_words)
        blocks = math.ceil(n / shares / _WORDS_A_BLOCK)
        for share in range(shares):
            if blocks > room or length in rounds[-1]:
                rounds.append({})
                room = math.ceil(most_words / _WORDS_A_BLOCK)
            first = sum(held[1] for held in rounds[-1].values())
            rounds[-1][length] = (first, blocks, share, shares)
            room -= blocks
    return rounds


def fill_filters(words: DataFrame, start: dict[int, tuple[int, int, int, int]]) -> Filters:
    """Build one round's filters: every task sets the bits of its words, Spark joins the blocks."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch.column(0)):
                if codes.shape[1] in start:
                    first, *shape = start[codes.shape[1]]
                    block, mask, own = Filters.places(mixed(_sums(codes)[:, -1]), *shape)
                    own = np.broadcast_to(own, block.shape)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((block + np.uint64(first))[own].view(np.int64)), pa.array(mask[own].view(np.int64))], names=["block", "bits"])

    found = words.select("word").mapInArrow(bits, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(sum(held[1] for held in start.values()), np.uint64)
    blocks[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return Filters(start, blocks)


def probable_edits(words: DataFrame, filters: Filters, alphabet: np.ndarray) -> DataFrame:
    """``word, n, edit``: the edits of every word that the filters may hold. Of two words that differ by
    a replaced letter only the one with the smaller letter names the other; of two that differ by
    an extra letter, the longer one."""
    shared = words.sparkSession.sparkContext.broadcast(filters)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            source, edits = [], []
            for at, codes in _by_length(batch.column(0)):
                n = codes.shape[1]
                if n not in known.start and n - 1 not in known.start:
                    continue
                sums, power, back = _sums(codes), _powers(n), powers(2, True)[1]
                for i in range(n):
                    # Leaving out either of two equal letters side by side gives the same edit.
                    shorter = sums[:, i] + (sums[:, -1] - sums[:, i + 1]) * back
                    hits = known.holds(n - 1, shorter) & ((codes[:, i] != codes[:, i - 1]) if i else True)
                    for row in np.flatnonzero(hits).tolist():
                        word = codes[row].tobytes()
                        source.append(at[row])
                        edits.append((word[:i] + word[i + 1:]).decode("latin-1"))
                    other = sums[:, -1:] + (_SIGNS[alphabet] - _SIGNS[codes[:, i]][:, None]) * power[i]
                    hits = known.holds(n, other) & (alphabet > codes[:, i][:, None])
                    for row, letter in zip(*(x.tolist() for x in np.nonzero(hits))):
                        word = codes[row].tobytes()
                        source.append(at[row])
                        edits.append((word[:i] + bytes([alphabet[letter]]) + word[i + 1:]).decode("latin-1"))
            chosen = pa.array(source, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(chosen), batch.column(1).take(chosen), pa.array(edits, pa.string())], names=["word", "n", "edit"])

    return words.select("word", "n").mapInArrow(probe, "word string, n long, edit string")


def near_words(words: DataFrame, most_words: int = 20_000_000) -> DataFrame:
    """``word, n, other, other_n`` for every two near words of ``words`` (``word, n``, one row for each
    word), in both directions.

    The filters take about 2.7 bytes a word and hold at most ``most_words`` at a time; a larger vocabulary
    takes several rounds, each for some lengths.
    """
    counts = {r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()}
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(r.c) for r in letters), np.uint8)
    edits = words.select("word", "n", F.lit(None).cast("string").alias("edit")).limit(0)
    for start in plan_filters(counts, most_words):
        edits = edits.unionByName(probable_edits(words, fill_filters(words, start), alphabet))
    pairs = edits.join(words.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    ways = F.array(*[F.struct(F.col(a).alias("word"), F.col(b).alias("n"), F.col(c).alias("other"), F.col(d).alias("other_n"))
                     for a, b, c, d in (("word", "n", "edit", "edit_n"), ("edit", "edit_n", "word", "n"))])
    return pairs.select(F.inline(ways))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """For every word of ``words`` (``word, n``, one row for each): ``word, form, root, n, n_near, form_n``.

    ``form`` is its most frequent near word (of equal ones the first in code-point order), if
    that occurs at least ``ratio`` times as often, else null; ``root`` is where following the
    forms ends, the word itself if it has none; ``n_near`` counts its near words. An empty table stays empty.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent as their variants")
    words = saved(words.select("word", "n"))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("best"))
    found = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.less") >= ratio * F.col("n"), F.struct(F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))).alias("to")))
    roots = saved(found.where(F.col("to").isNotNull()).select("word", F.col("to.form").alias("root")))
    # Every step multiplies the count, so even the longest way is short; each round doubles what is covered.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    steps = int(math.log(most / least, ratio) + 1e-9) if most else 0
    for _ in range(max(0, steps - 1).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "to.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "to.form_n")


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The words of all texts grouped by ``group_variants``. Repeated rows count as often as they
    occur; null texts, empty ones and other columns don't matter."""
    return group_variants(word_counts(docs, text, shortest, least), ratio)
