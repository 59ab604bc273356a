"""How the filters of a pipeline act together: what each one removes in every order.

A row's failed filters form a mask, so all there is to know about a table is how many
rows of each part have each mask. What a mask means in every order of the filters and
at every step is laid down once, as one big whole number with a 64-bit field for each
order and step. Weighted by the rows of each mask and added up, these numbers
give all counts of a part at once; no field can overflow into the next, since no
table holds 2**63 rows.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 64


@lru_cache(maxsize=4)
def packed_outcomes(filters: int) -> tuple[list[int], list[int], list[int]]:
    """For every mask of failed filters three packed numbers: the steps that keep a row,
    the one that removes it, and the later ones whose filter it fails as well."""
    kept, removed, late = ([0] * (1 << filters) for _ in range(3))
    for mask in range(1 << filters):
        place = 0
        for order in permutations(range(filters)):
            inside = True
            for f in order:
                fails = mask >> f & 1
                target = late if fails and not inside else removed if fails else kept if inside else None
                if target is not None:
                    target[mask] |= 1 << place
                inside = inside and not fails
                place += WIDTH
    return kept, removed, late


def unpack(packed: int, fields: int) -> np.ndarray:
    return np.frombuffer(packed.to_bytes(fields * WIDTH // 8, "little"), "<i8")


def interactions(tested: DataFrame, filters: str, part: str = "part", mask: str = "mask", rows: str = "rows",
                 losses: tuple[str, ...] = ()) -> DataFrame:
    """What every step of every order of the filters does to each part.

    ``tested`` says how many ``rows`` of a part fail the filters of ``mask`` (bit i: the
    filter of the i-th letter of ``filters``), and how many of them would be a loss of each sort in
    ``losses``; lines of the same part and mask are added up. Returns a row for each part, ``filter_order``
    and ``step`` (from 1) with ``kept``, ``removed`` (here), ``redundant`` (fail here, removed
    before), ``unique_fails`` (fail this filter only), one count of removed rows for each
    loss, and ``shapley``, this filter's removed rows added up over all orders. A null part
    is one of its own, null counts are zero, and an empty table gives no row.
    """
    steps = [(order, i) for order in permutations(range(len(filters))) for i in range(len(filters))]
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    # At most one row for each mask and part, whatever the table.
    groups = tested.groupBy(F.col(part).alias("part"), F.col(mask).cast("int").alias("mask")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in (rows, *losses)])

    def add_up(table: pa.Table) -> pa.Table:
        kept, removed, late = packed_outcomes(len(filters))
        masks, (all_rows, *lost) = table["mask"].to_pylist(), (table[c].to_pylist() for c in (rows, *losses))

        def total(outcomes: list[int], weights: list[int]) -> np.ndarray:
            return unpack(sum(n * outcomes[m] for m, n in zip(masks, weights)), len(steps))

        at = np.array([order[i] for order, i in steps])
        gone = total(removed, all_rows)
        alone = np.array([sum(n for m, n in zip(masks, all_rows) if m == 1 << f) for f in range(len(filters))])
        shares = np.array([gone[at == f].sum() for f in range(len(filters))])
        columns = [
            pa.array(["".join(filters[f] for f in order) for order, _ in steps]), pa.array([i + 1 for _, i in steps], pa.int32()),
            *map(pa.array, (total(kept, all_rows), gone, total(late, all_rows), alone[at], *(total(removed, n) for n in lost), shares[at]))]
        return pa.table([pa.array([table["part"][0].as_py()] * len(steps), pa.string()), *columns], names=["part", *names])

    types = ["string", "int"] + ["long"] * (len(names) - 2)
    return groups.groupBy("part").applyInArrow(
        add_up, ", ".join(f"`{n}` {t}" for n, t in zip(["part", *names], ["string", *types])))


WORD = r"[^\x20\x09-\x0D]+"


def text_faults(text: Column) -> Column:
    """The mask of a text's own faults: under 200 words; less than half of its words distinct;
    more than 3 % capitals A-Z; any of ``#$%&*|``. A null text is empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    faults = (F.size(words) < 200, 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
              100 * capitals.cast("long") > 3 * F.length(text), text.rlike(r"[#$%&*|]"))
    mask = F.lit(0)
    for i, fault in enumerate(faults):
        mask = mask + F.when(fault, 1 << i).otherwise(0)
    return mask


def repeats_earlier(rows: DataFrame, digest: str, key: str) -> DataFrame:
    """``rows`` with ``again``: whether a row of a smaller key has the same digest. A null
    key is neither smaller nor larger than another.

    The join is on digest and key, so that copies of one text are spread over all tasks.
    """
    first = rows.groupBy(digest).agg(F.min(key).alias(key)).where(F.col(key).isNotNull()).withColumn("first", F.lit(True))
    return rows.join(first, [digest, key], "left").withColumn("again", F.col(key).isNotNull() & F.col("first").isNull()).drop("first")
