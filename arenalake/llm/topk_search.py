"""Exact top-k search by inner product, one term at a time.

Rows and queries are sparse vectors of whole numbers. Both are dealt into
blocks of bounded size; each pair of blocks meets in one task, where every term
of the queries adds its weighted postings to a dense array of scores (queries
by rows). The best of each block are cut out by partial selection and merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024


def whole_components(vector: Column, scale: int = SCALE) -> Column:
    """Each component ``x`` as ``floor(scale * x)``; null unless all are finite."""
    # A number times zero is zero only if it is finite, and null if it is null.
    sound = F.forall(vector, lambda x: F.coalesce(x.cast("double") * 0 == 0, F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _postings(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(term, row, weight)`` of every component that is not zero, by term."""
    array = vectors.combine_chunks()
    lengths = array.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    weights = array.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.lexsort((rows, terms))
    order = order[weights[order] != 0]
    return terms[order], rows[order], weights[order]


def _best_of_block(k: int):
    def best(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        asked = queries["query_id"].to_numpy()
        scores = np.zeros((len(asked), len(ids)), dtype=np.int64)
        if len(ids) and len(asked):
            q_terms, q_rows, q_weights = _postings(queries["vector"])
            terms, where, weights = _postings(rows["vector"])
            for term in np.unique(q_terms):
                a, b = np.searchsorted(q_terms, [term, term + 1])
                c, d = np.searchsorted(terms, [term, term + 1])
                if d - c == len(ids):  # every row has the term
                    scores[q_rows[a:b]] += np.multiply.outer(q_weights[a:b], weights[c:d])
                elif d > c:
                    scores[np.ix_(q_rows[a:b], where[c:d])] += np.multiply.outer(q_weights[a:b], weights[c:d])
        found = []
        for i, query in enumerate(asked):
            others = np.flatnonzero(ids != query)
            mine = scores[i, others]
            if len(mine) > k:
                least = np.partition(mine, len(mine) - k)[len(mine) - k]
                above, level = np.flatnonzero(mine > least), np.flatnonzero(mine == least)
                chosen = np.concatenate([above, level[: k - len(above)]])  # ties: smaller ids come first
            else:
                chosen = np.arange(len(mine))
            found.append((np.full(len(chosen), query), ids[others[chosen]], mine[chosen]))
        columns = [np.concatenate(c) if found else np.empty(0, np.int64) for c in (zip(*found) if found else [()] * 3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)),
                        schema=pa.schema([(n, pa.int64()) for n in ("query_id", "vec_id", "score")]))

    return best


def top_matches(
    vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
    block_rows: int = 8192, block_queries: int = 512,
) -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the
    highest inner product: ``query_id, rank, vec_id, score``, ties to the smaller id.

    Rows with a null key, and vectors that are null or hold a null or infinite
    component or NaN, take no part; terms a shorter vector lacks count as zero.
    Rows sharing a query's key are never its matches; of several query rows
    with one key the smallest vector asks. Rows that repeat another row's key
    are matches of their own. Scores are 64-bit whole numbers. An empty table,
    or one without queries, gives an empty result. Memory of a task is bounded by
    ``block_rows * block_queries`` scores, whatever the number of rows.
    """
    whole = vectors.select(
        F.col(key).cast("long").alias("vec_id"), whole_components(F.col(vector)).alias("vector"), is_query.alias("asks"),
    ).where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    queries = (whole.where("asks").groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector")))
    n_rows, n_queries = whole.agg(F.count("*"), F.count_if("asks")).first()
    row_blocks, query_blocks = (max(1, math.ceil(n / size)) for n, size in ((n_rows, block_rows), (n_queries, block_queries)))

    def dealt(blocks: int) -> Column:
        return F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int")

    def copies(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    row_side = (whole.select("vec_id", "vector", dealt(row_blocks).alias("rows"))
                .withColumn("queries", copies(query_blocks)))
    query_side = (queries.select("query_id", "vector", dealt(query_blocks).alias("queries"))
                  .withColumn("rows", copies(row_blocks)))
    best = (
        query_side.groupBy("rows", "queries").cogroup(row_side.groupBy("rows", "queries"))
        .applyInArrow(_best_of_block(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
