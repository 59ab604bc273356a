"""Interleaving the sources of a corpus so that every stretch of it holds them
in their target shares.

Each source is cut into blocks of equally many documents. The two sources of the
smallest weights are joined into one, again and again until one is left; each pair
shares the turns of what it became so that the count of either is its exact part,
rounded. A pair's part is at most half of the turns two joins further up, so these
roundings add up to less than two blocks, however long the corpus. Which turn a
block gets follows from its number by whole-number arithmetic, one join at a time,
so nothing has to be worked out for the corpus as a whole.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenalake.llm.frames import free_name


SCALE = 1 << 30  # what the weights, as whole numbers, add up to


def turns(weights: dict[str | None, float]) -> dict[str | None, list[tuple[int, int, int, int, int]]]:
    """For each source, the joins from itself up to the whole corpus.

    Of a pair with weights ``a + b = t``, the first has had ``(2 n a + t) // 2 t`` of
    the first ``n`` turns and the second the others. So turn ``i`` of either is turn
    ``(2 t (i + 1) - t - first) // 2 a`` of the pair, with ``first`` 1 or 0. A join is ``(2 a, quotient
    and remainder of 2 t by 2 a, quotient and remainder of -t - first by 2 a)``.
    """
    total = sum(weights.values())
    heap = [(max(1, round(SCALE * w / total)), i, [s]) for i, (s, w) in enumerate(weights.items())]
    heapq.heapify(heap)
    joins: dict[str | None, list[tuple[int, int, int, int, int]]] = {s: [] for s in weights}
    while len(heap) > 1:
        pair = heapq.heappop(heap), heapq.heappop(heap)
        both = pair[0][0] + pair[1][0]
        for first, (own, _, sources) in zip((1, 0), pair):
            join = (2 * own, *divmod(2 * both, 2 * own), *divmod(-both - first, 2 * own))
            for source in sources:
                joins[source].append(join)
        heapq.heappush(heap, (both, pair[0][1], pair[0][2] + pair[1][2]))
    return joins


def _slot(block: Column, joins: Column) -> Column:
    """The turn of the whole corpus that a source's block has."""

    def up(i: Column, join: Column) -> Column:
        part, whole, rest, less, left = (join[k] for k in range(5))
        n = i + 1
        # n * (2 t) / (2 a) in pieces, none of which outgrows 64 bits.
        over = F.call_function("div", (n % part) * rest + left, part)
        return n * whole + F.call_function("div", n, part) * rest + less + over

    return F.aggregate(joins, block.cast("long"), up)


def tempered_weights(docs: DataFrame, source: str = "source", exponent: float = 0.5) -> dict[str | None, float]:
    """Target weights that soften the natural shares: rows per source to a power below one."""
    return {r[0]: r[1] ** exponent for r in docs.groupBy(source).count().collect()}


def interleave(
    docs: DataFrame, weights: dict[str | None, float], source: str = "source", key: str = "doc_id",
    block_rows: int = 64, bucket_rows: int = 100_000,
) -> DataFrame:
    """``docs`` in mixed order, with ``source_rank``, ``block`` and ``slot`` added.

    Up to the first source's end, each is always less than ``block_rows`` rows off its
    exact share; for that, a block has half as many.
    Every row stays. Within a source the order is a fixed shuffle by the hash
    of the key. When a source runs out, the others go on in their proportions.
    A null source is a source of its own; sources without a weight are an error.
    Columns of ``docs`` called like the added ones are replaced. An empty table
    stays empty. Ranks are counted in buckets of about ``bucket_rows`` rows, so
    a source holding most of the corpus is spread over many tasks.
    """
    docs = docs.drop("source_rank", "block", "slot")
    label, hashed, bucket, before, joins = (free_name(docs, n) for n in ("label", "hashed", "bucket", "before", "joins"))
    counts = {r[0]: r[1] for r in docs.groupBy(source).count().collect()}
    if missing := set(counts) - set(weights):
        raise ValueError(f"no target weight for sources {sorted(map(str, missing))}")
    # One row per source, whatever the corpus.
    paths = docs.sparkSession.createDataFrame(
        [(_label(s), [list(j) for j in path]) for s, path in turns({s: weights[s] for s in counts}).items()],
        f"`{label}` string, `{joins}` array<array<bigint>>")

    buckets = max(1, math.ceil(sum(counts.values()) / bucket_rows))
    rows = (
        docs.withColumn(label, F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")))
        .withColumn(hashed, F.xxhash64(key)).withColumn(bucket, F.pmod(hashed, F.lit(buckets)))
    )
    earlier = Window.partitionBy(label).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(label, bucket).count().select(
        label, bucket, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    ranks = F.row_number().over(Window.partitionBy(label, bucket).orderBy(hashed, key))
    return (
        rows.withColumn("source_rank", ranks)
        .join(offsets, [label, bucket])
        .withColumn("source_rank", F.col("source_rank") + F.col(before) - 1)
        .withColumn("block", F.floor(F.col("source_rank") / max(1, block_rows // 2)))
        .join(F.broadcast(paths), label)
        .withColumn("slot", _slot(F.col("block"), F.col(joins)))
        .orderBy("slot", "source_rank")
        .select(*docs.columns, "source_rank", "block", "slot")
    )


def _label(source: str | None) -> str:
    return "" if source is None else f"={source}"
