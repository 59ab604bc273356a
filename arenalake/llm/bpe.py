"""Byte-level BPE encoding and decoding with a public vocabulary file.

The encoding of a word ends in exactly one token, and what comes before that
token is the encoding of a shorter prefix of the word. So one *last token* per
prefix tells the whole encoding, and words that begin alike share those states.
The distinct words of a batch are walked as a trie, depth first (which is their
sorted order): the states of a shared prefix are worked out once, and only the
bytes below the branch are new. Texts are then put together from their words.

The tokenizer file is read where it is available (on Spark's driver) and sent to
the tasks whole; its size is that of the vocabulary, not of the data.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from arenalake.llm.frames import slices

NEVER = 1 << 60
# The pre-tokenizer's split pattern: contractions, letters, digits, other signs, white space.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes words by last-token states over the trie of distinct words."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        vocab, signs = model["model"]["vocab"], _byte_signs()
        spelled = {token: bytes(signs[c] for c in token) for token in vocab}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.ids = {spelled[token]: i for token, i in vocab.items()}
        self.longest = max(map(len, self.ids))
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.spelling = [b""] * size
        for word, i in self.ids.items():
            self.spelling[i] = word
        for word, i in self.special.items():
            self.spelling[i] = word.encode()
        self.rank = [-1] * size  # when a token is made; single bytes are there from the start
        self.parts: list[tuple[int, int] | None] = [None] * size
        self.merges: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            made = vocab[left + right]
            self.merges[vocab[left], vocab[right]] = rank
            if self.parts[made] is None:
                self.rank[made], self.parts[made] = rank, (vocab[left], vocab[right])
        self.joins: dict[tuple[int, int], bool] = {}

    def stand_together(self, left: int, right: int) -> bool:
        """Whether the two tokens stay side by side, that is, whether no merge
        across their border would have come before those that made them."""
        pair = left, right
        rank, stays = self.rank, True
        left_until = right_until = NEVER  # when the piece at the border is merged further
        while True:
            across = self.merges.get((left, right))
            # Of equal merges the leftmost comes first, hence the two comparisons.
            if across is not None and across < left_until and across <= right_until:
                stays = False
                break
            if rank[left] < 0 and rank[right] < 0:
                break
            if rank[left] > rank[right]:
                left_until, left = rank[left], self.parts[left][1]
            else:
                right_until, right = rank[right], self.parts[right][0]
        self.joins[pair] = stays
        return stays

    def encode_words(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """The tokens of each word, walking the trie of all words depth first."""
        out: dict[bytes, list[int]] = {}
        token_of, joins, longest = self.ids.get, self.joins, self.longest
        last: list[int] = [-1]  # the last token of the encoding of each prefix on the path
        begins: list[int] = [0]  # where that token begins
        above = b""
        for word in sorted(words):
            shared, most = 0, min(len(above), len(word))
            while shared < most and above[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], begins[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start = end - longest if end > longest else 0
                while True:
                    token = token_of(word[start:end])
                    if token is not None:
                        if not start:
                            break
                        stays = joins.get((last[start], token))
                        if stays or stays is None and self.stand_together(last[start], token):
                            break
                    start += 1
                last.append(token)
                begins.append(start)
            above, tokens, end = word, [], len(word)
            while end:
                tokens.append(last[end])
                end = begins[end]
            tokens.reverse()
            out[word] = tokens
        return out


class Codec:
    """Encodes and decodes batches of texts, keeping the words met so far."""

    def __init__(self, spec: str, keep_words: int = 200_000):
        self.words = WordEncoder(spec)
        self.keep_words = keep_words
        special = "|".join(map(regex.escape, sorted(self.words.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})") if special else None
        self.split = regex.compile(SPLIT)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {s: array("I", [i]).tobytes() for s, i in self.words.special.items()}

    def release(self) -> None:
        """Lets go of all that was learned from texts; the vocabulary stays."""
        self.words.joins.clear()
        self._forget()

    def _pieces(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return self.split.findall(text)
        out: list[str] = []
        for i, part in enumerate(self.special.split(text)):
            out.extend([part] if i % 2 else self.split.findall(part))
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; special tokens are recognised in it."""
        pieces = [self._pieces(t) for t in texts]
        if len(self.known) > self.keep_words:
            self._forget()
        if len(self.words.joins) > 2 * self.keep_words:
            self.words.joins.clear()
        new = {p for text in pieces for p in text}.difference(self.known)
        tokens = self.words.encode_words([p.encode() for p in new])
        self.known.update((w.decode(), array("I", t).tobytes()) for w, t in tokens.items())
        known = self.known.__getitem__
        return [np.frombuffer(b"".join(map(known, text)), np.uint32) for text in pieces]

    @cached_property
    def _letters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(s) for s in self.words.spelling], np.int64)
        return np.frombuffer(b"".join(self.words.spelling), np.uint8), np.cumsum(lengths) - lengths, lengths

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell, special tokens included."""
        letters, starts, lengths = self._letters
        n = lengths[ids]
        places = np.arange(n.sum()) + np.repeat(starts[ids] - (np.cumsum(n) - n), n)
        return letters[places].tobytes().decode("utf-8", errors="replace")


@lru_cache(maxsize=1)
def codec(spec: str) -> Codec:
    """One codec for each Python worker, so that later tasks find the vocabulary read."""
    return Codec(spec)


def encode_decode(docs: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every text as token ids, and the text that these ids decode to.

    Returns ``key, ids (array<int>), decoded``. A null text counts as empty
    and gives no ids. Rows are handled one by one: repeated rows give repeated
    results, other columns are ignored, and an empty table stays empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(spec.value)
        for whole in batches:
            for batch in slices(whole, 1, 1 << 20):
                ids = own.encode(batch.column(1).fill_null("").to_pylist())
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), lists, pa.array([own.decode(x) for x in ids], pa.string())],
                    names=["key", "ids", "decoded"])
        # The worker lives on, perhaps for other work that needs the memory.
        own.release()

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)
