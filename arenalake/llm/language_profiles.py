"""Language identification by rank-order profiles.

A language's profile lists its most frequent strings of one to three letters, in
order; a space stands for what separates words. A text gets the language in whose
profile its own most frequent strings are least out of place: their ranks there and
in the text are compared, and a string that a profile lacks is as far away as can be.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalake.llm.frames import saved, slices

UNKNOWN = "und"
SPACE = 0x20
_PIECE = 1 << 20
_BLOCK = 100  # languages whose profiles are sent to the tasks at once


def letters(text: str) -> tuple[np.ndarray, bool]:
    """The text's letters in lower case with one space for all between two words and
    at both ends, and whether there is any letter. Marks that belong to a letter stay."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    present = np.flatnonzero(np.bincount(codes)) if codes.size else codes
    lower = np.full(int(present[-1]) + 1 if present.size else 1, SPACE, np.int64)
    found = False
    for code in present.tolist():
        sign = chr(code)
        if sign.isalpha():
            found, lower[code] = True, ord(sign.lower()[0])
        elif unicodedata.category(sign)[0] == "M":
            lower[code] = code
    row = np.full(codes.size + 2, SPACE, np.int64)
    row[1:-1] = lower[codes]
    again = np.zeros(row.size, bool)
    again[1:] = (row[1:] == SPACE) & (row[:-1] == SPACE)
    return row[~again], found


def string_counts(row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All strings of one to three letters, packed into whole numbers, and their counts."""
    found = []
    for a in range(0, row.size, _PIECE):  # in pieces, so that memory doesn't grow with a long text
        part = row[a: a + _PIECE + 2]
        own = min(_PIECE, part.size)
        two = part[:-1] << 21 | part[1:]
        three = two[:-1] << 21 | part[2:]
        found.append(np.unique(np.concatenate([
            part[:own][part[:own] != SPACE], two[:own], three[:own][part[1:-1][:own] != SPACE]]), return_counts=True))
    if len(found) == 1:
        return found[0]
    strings, place = np.unique(np.concatenate([s for s, _ in found]), return_inverse=True)
    return strings, np.bincount(place, np.concatenate([n for _, n in found])).astype(np.int64)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = 300) -> DataFrame:
    """The profile of every language: ``lang, string, place`` (from 0), at most ``size`` rows each.

    All texts count in full. Rows without a text or language teach nothing; among
    equally frequent strings the one of smaller code points comes first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1, 16 << 20):
                texts: dict[str, list[str]] = {}
                for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    texts.setdefault(name, []).append(value)
                for name, values in texts.items():
                    strings, n = string_counts(letters(" ".join(values))[0])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(n), pa.string()), pa.array(strings), pa.array(n)], names=["lang", "string", "n"])

    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).dropna()
    total = rows.mapInArrow(count, "lang string, string long, n long").groupBy("lang", "string").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "string")) - 1
    return saved(total.withColumn("place", place).where(F.col("place") < size).select("lang", "string", "place"))


@dataclass(frozen=True)
class Profiles:
    """Some languages' profiles as one table: a row for each string, a column for each language."""

    languages: np.ndarray
    strings: np.ndarray
    places: np.ndarray
    size: int

    @classmethod
    def of(cls, rows: pa.Table, size: int) -> Profiles:
        languages, column = np.unique(np.array(rows["lang"].to_pylist(), object), return_inverse=True)
        strings, line = np.unique(rows["string"].to_numpy(), return_inverse=True)
        places = np.full((len(strings) + 1, len(languages)), size, np.int32)
        places[line, column] = rows["place"].to_numpy()
        return cls(languages, strings, places, size)

    def distances(self, row: np.ndarray) -> np.ndarray:
        """How far out of place the text's strings are in each language, from 0 to 1."""
        strings, n = string_counts(row)
        top = strings[np.argsort(-n, kind="stable")[: self.size]]
        line = np.searchsorted(self.strings, top)
        line[self.strings[np.minimum(line, len(self.strings) - 1)] != top] = len(self.strings)
        there = self.places[line]
        apart = np.where(there < self.size, np.abs(there - np.arange(len(top))[:, None]), self.size)
        return apart.sum(axis=0) / (self.size * len(top))


def predict(docs: DataFrame, profiles: DataFrame, text: str = "text", key: str = "doc_id", size: int = 300) -> DataFrame:
    """The language of every row: ``key, lang_pred, score``.

    ``profiles`` comes from ``learn`` with the same ``size``. The score tells how much
    nearer the best language is than the next (0: equally near, 1: exact). A
    text that is null or holds no letter gets ``und`` and 0, as all do when nothing was
    learnt. Of equally near languages the first by name is taken. Rows are judged one by one,
    so repeated rows and keys repeat their results; other columns are ignored, and
    an empty table stays empty. Long texts are read whole.
    """
    languages = profiles.select("lang").distinct().count()
    rows = docs.select(
        F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.lit(None).cast("string").alias("lang_pred"),
        F.lit(1.0).alias("best"), F.lit(1.0).alias("next"))
    # Usually one block; more languages take further rounds, so what is broadcast stays small.
    blocks = max(1, math.ceil(languages / _BLOCK))
    for i in range(blocks if languages else 0):
        table = profiles.where(F.pmod(F.xxhash64("lang"), F.lit(blocks)) == i).toArrow()
        if table.num_rows:
            rows = _compared(saved(rows) if i else rows, Profiles.of(table, size))
    sure = F.when(F.col("next") > 0, 1 - F.col("best") / F.col("next")).otherwise(0.0)
    return rows.select(
        F.col("key").alias(key), F.coalesce("lang_pred", F.lit(UNKNOWN)).alias("lang_pred"),
        F.when(F.col("lang_pred").isNull(), 0.0).otherwise(sure).alias("score"))


def _compared(rows: DataFrame, profiles: Profiles) -> DataFrame:
    """The rows with the nearest language so far, its distance and that of the next nearest."""
    model = rows.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for whole in batches:
            for batch in slices(whole, 1):
                out = []
                for value, *held in zip(*(c.to_pylist() for c in batch.columns[1:])):
                    row, any_letter = letters(value or "")
                    if any_letter:
                        far = known.distances(row)
                        near = sorted([*zip(far.tolist(), known.languages), (held[1], held[0] or "\U0010FFFF")])[:2]
                        held = [near[0][1], near[0][0], min(near[1][0], held[2])]
                    out.append(held)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], *(pa.array([r[i] for r in out], t) for i, t in enumerate((pa.string(), pa.float64(), pa.float64())))],
                    names=batch.schema.names)

    return rows.mapInArrow(run, rows.schema)
