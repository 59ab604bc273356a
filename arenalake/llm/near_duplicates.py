"""Exact similarity join of documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets form one class, and only classes are compared.
A common order puts rare shingles first; two sets that are similar enough must
then share one of the first few of each (the prefix), so an inverted list of
prefix shingles finds every candidate. Lists hold their entries by size and
position, and whole stretches whose sizes or positions rule out enough overlap
are skipped.

Similar sets have similar answers, so they are not worked out one by one. First
every set of a list is compared with a few pivots of that list only: sets with the
smallest hashes, so that lists of one group have the same pivots. The overlaps
found join many near copies into components. They also show which sets lie at the
heart of a group, being most like those they were compared with; these are the
next pivots, for the sets of other components. All overlaps found bound that of
any two sets that were compared with the same third. Only pairs from different
components that these bounds don't settle are then compared in full. Work thus
follows the number of documents, not the pairs within a group of near copies.

Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.llm.frames import free_name, light_batches, saved, slices
from arenalake.llm.words import mixed, word_hashes

SLOTS = 1 << 20  # counters of shingle frequency, whatever the number of shingles
PAGE = 1 << 8
PIVOTS = 8  # sets of each list that all others are compared with first, in each round
ROUNDS = 2
RUN = 1 << 20  # pairs looked at in one go
PIECE = 1 << 20  # bytes of text hashed in one go


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text; fewer words than ``width`` are one shingle."""
    words, first = word_hashes(texts)
    step = np.uint64(0x9E3779B97F4A7C15)
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width if len(joined) else 0):
        joined = joined * step + words[i: i + len(joined)]
    joined = mixed(joined)
    for a, b in zip(first, first[1:]):
        if b - a >= width:
            yield np.unique(joined[a: b - width + 1])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for i in range(a, b):
                whole = whole * step + words[i: i + 1]
            yield mixed(whole)
        else:
            yield np.empty(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set, as a signed 64-bit number."""
    return int(mixed(np.array([np.sum(mixed(shingles + np.uint64(len(shingles))))], np.uint64)).view(np.int64)[0])


def _overlap_needed(a, b, percent: int):
    """The least overlap of sets of these sizes with 100 * overlap >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - (SLOTS - 1).bit_length())).astype(np.int64)


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all documents fall to each slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for whole in batches:
            for batch in slices(whole, 0, PIECE):
                shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets(batch.column(0), width)])
                np.add.at(total, _slot(shingles), 1)
        pages = total.reshape(-1, PAGE)
        used = np.flatnonzero(pages.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([pages[i].tobytes() for i in used], pa.binary())], names=["page", "counts"])

    def add(pages: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(c, np.int64) for c in pages["counts"].to_pylist()], axis=0)
        return pa.table({"page": pages["page"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "page long, counts binary"
    found = docs.select("text").mapInArrow(count, schema).groupBy("page").applyInArrow(add, schema).toArrow()
    out = np.zeros((SLOTS // PAGE, PAGE), np.int64)
    for page, counts in zip(found["page"].to_pylist(), found["counts"].to_pylist()):
        out[page] = np.frombuffer(counts, np.int64)
    return out.ravel()


def _prefixes(docs: DataFrame, frequency: np.ndarray, width: int, percent: int, parts: int) -> DataFrame:
    """Each class's prefix shingles with their positions, packed by hash part."""
    order = docs.sparkSession.sparkContext.broadcast(frequency)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()  # copies within a task send their prefix once
        for whole in batches:
            for batch in slices(whole, 0, PIECE):
                rows: list[tuple] = []
                for shingles in shingle_sets(batch.column(0), width):
                    n, own = len(shingles), set_id(shingles)
                    if not n or own in met:
                        continue
                    met.add(own)
                    chosen = shingles[np.lexsort((shingles, order.value[_slot(shingles)]))[: n - _overlap_needed(n, n * percent // 100, percent) + 1]]
                    part = (chosen % np.uint64(parts)).astype(np.int64)
                    by_part = np.argsort(part, kind="stable")
                    edges = np.flatnonzero(np.diff(part[by_part], prepend=-1, append=parts))
                    for a, b in zip(edges, edges[1:]):
                        at = by_part[a:b]
                        rows.append((int(part[at[0]]), own, n, chosen[at].view(np.int64), at.astype(np.int32)))
                part_, own_, n_, shingle_, at_ = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part_, pa.int32()), pa.array(own_, pa.int64()), pa.array(n_, pa.int32()),
                     pa.array(shingle_, pa.list_(pa.int64())), pa.array(at_, pa.list_(pa.int32()))],
                    names=["part", "set", "size", "shingles", "places"])

    return docs.select("text").mapInArrow(pack, "part int, set long, size int, shingles array<long>, places array<int>")


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Runs of whole inverted lists from rows that come sorted by shingle."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        shingle = table["shingle"].to_numpy()
        cut = int(np.searchsorted(shingle, shingle[-1])) if len(shingle) else 0
        rest = table.slice(cut).combine_chunks()
        if cut:
            yield {c: table[c].to_numpy()[:cut] for c in table.column_names}
    if rest is not None and len(rest):
        yield {c: rest[c].to_numpy() for c in rest.column_names}


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of lists that hold more than one set, each set once."""
    names = ["shingle", "size", "set", "place"]
    for lists in _lists(batches):
        shingle, own = lists["shingle"], lists["set"]
        fresh = np.ones(len(own), bool)
        fresh[1:] = (shingle[1:] != shingle[:-1]) | (own[1:] != own[:-1])
        columns = {c: lists[c][fresh] for c in names}
        shingle = columns["shingle"]
        same = np.zeros(len(shingle) + 1, bool)
        same[1:-1] = shingle[1:] == shingle[:-1]
        keep = same[:-1] | same[1:]
        yield pa.RecordBatch.from_arrays([pa.array(columns[c][keep]) for c in names], names=names)


def _runs(shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each list begins, and its length."""
    start = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
    return start, np.diff(start, append=len(shingle))


def _pivot_pairs(lists: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every entry with the entries of highest rank in its list."""
    start, length = _runs(lists["shingle"])
    ranked = np.lexsort((-lists["rank"], np.repeat(start, length)))
    for step in range(PIVOTS):
        long = length > step
        if not long.any():
            break
        yield np.repeat(ranked[start[long] + step], length[long]), np.flatnonzero(np.repeat(long, length))


def _other_pairs(lists: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of a list, but for those within the list's largest component."""
    start, length = _runs(lists["shingle"])
    which = np.repeat(np.arange(len(start)), length)
    order = np.lexsort((lists["component"], which))
    first = np.flatnonzero(np.append(True, (np.diff(which[order]) != 0) | (np.diff(lists["component"][order]) != 0)))
    held = np.diff(first, append=len(order))
    by_size = np.lexsort((held, which[order[first]]))
    largest = by_size[np.flatnonzero(np.diff(which[order[first]][by_size], append=-1))]
    outside = np.flatnonzero(lists["component"] != lists["component"][order[first[largest]]][which])
    reach = np.cumsum(length[which[outside]])
    done = 0
    while done < len(outside):
        upto = max(done + 1, int(np.searchsorted(reach, (reach[done - 1] if done else 0) + RUN, "right")))
        some = outside[done:upto]
        n = length[which[some]]
        yield np.repeat(some, n), np.arange(n.sum()) + np.repeat(start[which[some]] - np.cumsum(n) + n, n)
        done = upto


def _pairs(percent: int, choose):
    """Those of the chosen pairs whose components differ and whose sizes and places allow a link."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "size_a", "size_b"]
        for lists in _lists(batches):
            size, own, place, component = (lists[c] for c in ("size", "set", "place", "component"))
            for a, b in choose(lists):
                apart = component[a] != component[b]
                a, b = a[apart], b[apart]
                needed = _overlap_needed(size[a].astype(np.int64), size[b], percent)
                # The smaller set must hold the whole overlap, so this also checks the sizes.
                enough = np.minimum(size[a] - place[a], size[b] - place[b]) >= needed
                a, b = a[enough], b[enough]
                swap = own[a] > own[b]
                a, b = np.where(swap, b, a), np.where(swap, a, b)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own[a], own[b], size[a], size[b])], names=names)

    return find


def _overlaps(pairs: DataFrame, bodies: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, b, overlap, likeness, linked`` for every pair, by comparing the two whole sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 2, PIECE):
                overlap, likeness, linked = [], [], []
                for x, y in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width)):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    overlap.append(common)
                    likeness.append(common / (len(x) + len(y) - common))
                    linked.append(100 * common >= percent * (len(x) + len(y) - common))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(overlap, pa.int32()), pa.array(likeness, pa.float64()),
                     pa.array(linked, pa.bool_())],
                    names=["a", "b", "overlap", "likeness", "linked"])

    both = (pairs.select("a", "b").join(bodies.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a")
            .join(bodies.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b"))
    return saved(both.select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long, overlap int, likeness double, linked boolean"))


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the edges with the smallest node that they lead it to, if that is another one."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while (apart := root[one] != root[other]).any():
        one, other = root[one[apart]], root[other[apart]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _tied(edges: DataFrame) -> DataFrame:
    """Edges ``a, b`` that link the same nodes, a > b, with each task's edges made into stars."""

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if held and (batch is None or sum(map(len, held)) >= RUN):
                table = pa.Table.from_batches(held)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in _stars(table["a"].to_numpy(), table["b"].to_numpy())], names=["a", "b"])
                held = []
            held.append(batch)

    return edges.select("a", "b").mapInArrow(tie, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) of every node of the edges ``a, b``.

    Each step ties both ends of every edge to the smallest node next to one of
    them, first the larger end and then the smaller, so the number of steps follows
    the logarithm of the longest chain. Steps go on until each node has one node to
    follow, which follows none.
    """
    now = saved(_tied(edges))
    for end in cycle("ab"):
        least = saved(now.union(now.select("b", "b")).toDF("node", "next").groupBy("node")
                      .agg(F.min("next").alias("component"), F.max("next").alias("most")))
        if not least.where("component != most").agg(F.count("*")).first()[0]:
            return least.drop("most")
        near = now.join(least.withColumnRenamed("node", end), end)
        now = saved(_tied(near.select(F.explode(F.array("a", "b")).alias("a"), F.col("component").alias("b"))))


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, percent: int = 80,
) -> DataFrame:
    """``key, n_shingles, set, component, component_id`` of every row.

    Two rows link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` / 100. ``component_id`` is the smallest key
    that links lead to, the row's own included; ``set`` tells rows with
    equal sets apart from others, and ``component`` names the linked sets.
    A text of fewer words is one shingle; a null, empty or blank text has none
    and is linked with nothing. Repeated rows repeat their result, null keys are
    never the smallest, other columns are ignored, an empty table stays empty.
    """
    with light_batches(docs.sparkSession):
        return _linked(docs, text, key, width, percent)


def _linked(docs: DataFrame, text: str, key: str, width: int, percent: int) -> DataFrame:
    spark = docs.sparkSession
    parts = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(text).cast("string").alias("text"), F.col(key).alias("key"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 0, PIECE):
                sets = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch.column(0), width)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1), pa.array([n for n, _ in sets], pa.int64()), pa.array([s for _, s in sets], pa.int64())],
                    names=["key", "n_shingles", "set"])

    measured = saved(rows.mapInArrow(measure, f"key {kind}, n_shingles long, set long"))
    entries = (
        _prefixes(rows, _frequencies(rows, width), width, percent, parts)
        .repartition("part").select("set", "size", F.inline(F.arrays_zip(F.col("shingles").alias("shingle"), F.col("places").alias("place"))))
        .select("shingle", "size", "set", "place").sortWithinPartitions("shingle", "size", "set")
    )
    schema = "shingle long, size int, set long, place int"
    shared = saved(entries.mapInArrow(_shared, schema))

    bodies = _bodies(rows, shared.select("set").distinct(), width)

    def compared(pairs: DataFrame) -> DataFrame:
        return _overlaps(saved(pairs.distinct()), bodies, width, percent)

    def candidates(places: DataFrame, choose) -> DataFrame:
        return (places.repartition("shingle").sortWithinPartitions("shingle", "size", "set")
                .mapInArrow(_pairs(percent, choose), "a long, b long, size_a int, size_b int"))

    places = shared.withColumns({"component": F.col("set"), "rank": F.col("set").cast("double")})
    near = joined = None
    for _ in range(ROUNDS):
        pairs = candidates(places, _pivot_pairs)
        fresh = compared(pairs if near is None else pairs.join(near.select("a", "b"), ["a", "b"], "left_anti"))
        near = fresh if near is None else near.union(fresh)
        ranks = near.select(F.explode(F.array("a", "b")).alias("set"), "likeness").groupBy("set").agg(F.avg("likeness").alias("rank"))
        # Components known already stand for the links that made them.
        links = fresh.where("linked").select("a", "b")
        joined = components(links if joined is None else links.union(joined))
        places = (shared.join(saved(ranks.join(joined.withColumnRenamed("node", "set"), "set", "left")), "set", "left")
                  .withColumns({"component": F.coalesce("component", "set"), "rank": F.coalesce("rank", F.lit(0.0))}))
    far = compared(_unsettled(saved(candidates(places, _other_pairs).distinct()), near, percent))
    linked = components(far.where("linked").select("a", "b").union(joined)).withColumnRenamed("node", "set")

    classes = measured.where("set is not null").groupBy("set").agg(F.min("key").alias("least"))
    named = saved(classes.join(linked, "set", "left").withColumn("component", F.coalesce("component", "set")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    # Written out, so that a set held by a large part of all rows is split over tasks.
    answers = saved(named.drop("least").join(saved(least), "component"))
    found = measured.where("set is not null").join(answers, "set")
    alone = measured.where("set is null").select(
        "*", F.lit(None).cast("long").alias("component"), F.col("key").alias("component_id"))
    return found.select(*alone.columns).union(alone).select(
        F.col("key").alias(key), "n_shingles", "set", "component", "component_id")


def _bodies(rows: DataFrame, involved: DataFrame, width: int) -> DataFrame:
    """One text for each of the sets involved."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for whole in batches:
            for batch in slices(whole, 0, PIECE):
                own = [set_id(s) if len(s) else None for s in shingle_sets(batch.column(0), width)]
                fresh = []
                for i, o in enumerate(own):
                    if o is not None and o not in met:
                        met.add(o)
                        fresh.append(i)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own[i] for i in fresh], pa.int64()), batch.column(0).take(pa.array(fresh, pa.int64()))],
                    names=["set", "text"])

    texts = rows.select("text").mapInArrow(name, "set long, text string")
    return saved(texts.join(involved, "set", "left_semi").groupBy("set").agg(F.first("text").alias("text")))


def _unsettled(pairs: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """The pairs that the overlaps found so far don't rule out.

    What both sets share with a third set bounds what they share with each other:
    no more than the smaller of both shares of it, and of both rests beside it.
    """
    both = near.select(F.col("a").alias("set"), F.col("b").alias("pivot"), "overlap").union(near.select("b", "a", "overlap"))
    closest = saved(both.groupBy("set").agg(F.max(F.struct("overlap", "pivot")).alias("near")))

    def of(side: str) -> DataFrame:
        return closest.select(F.col("set").alias(side), F.col("near.pivot").alias(f"pivot_{side}"), F.col("near.overlap").alias(f"overlap_{side}"))

    most = (F.least("overlap_a", "overlap_b")
            + F.least(F.col("size_a") - F.col("overlap_a"), F.col("size_b") - F.col("overlap_b")))
    ruled_out = (F.col("pivot_a") == F.col("pivot_b")) & (
        (100 + percent) * most.cast("long") < percent * (F.col("size_a").cast("long") + F.col("size_b")))
    return (pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").where(~F.coalesce(ruled_out, F.lit(False)))
            .join(near.select("a", "b"), ["a", "b"], "left_anti").select("a", "b"))


def first_of_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when each group of linked texts keeps one: the
    row with the smallest key (nulls last; among full ties any one). Texts
    without words are linked with nothing and all stay. All columns are kept.
    """
    own = free_name(docs, "set")

    # Only the text goes to Python; Spark keeps the other columns.
    @F.arrow_udf("long")
    def name(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], names=["text"]), 0, PIECE)
        return pa.array([set_id(s) if len(s) else None for part in parts for s in shingle_sets(part.column(0), width)], pa.int64())

    # Spark would work out a deterministic function once more for each filter on its result.
    named = docs.withColumn(own, name.asNondeterministic()(F.col(text).cast("string")))
    groups = near_duplicates(docs, text, key, width, percent).where("set is not null")
    first = saved(groups.groupBy("component").agg(F.min(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), "set")).alias("first"))
                  .select("first.set", "first.key"))
    kept = named.join(first, (named[own] == first["set"]) & named[key].eqNullSafe(first["key"]), "left_semi").dropDuplicates([own, key])
    wordless = ~F.coalesce(F.col(text).cast("string"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return kept.drop(own).unionByName(docs.where(wordless))
