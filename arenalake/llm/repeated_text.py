"""Removal of long strings that an earlier document already has.

Every byte covered by a ``length``-byte string that also starts in a document
with a smaller key goes. Strings are found by anchors: of the short strings
inside a ``length``-byte window, the one with the smallest hash is its anchor, so
equal windows have equal anchors wherever they stand. Anchors met in one
place only can't hold a repeat and go no further; the others are gathered by
hash with the bytes around them, where every window over the anchor is compared
with those of all other documents. Anchors met very often would make such a
gathering too large: their windows are dealt out by their own hashes instead, and
each chunk of texts tells a window once, with the smallest key that has it.
Windows are compared by 64-bit hashes. All steps are one job, so that Spark deals the
texts out once for all of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.llm.words import mixed, powers, text_bytes

ANCHOR = 20
COMMON = 1000  # an anchor met more often has its windows told one by one
LAST = np.iinfo(np.int64).max  # stands for a null key, which is smaller than none
_SIGNS = np.random.default_rng(50).integers(1, 2**64, 256, dtype=np.uint64)


def _hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of every string of ``width`` bytes."""
    n, size = max(0, len(data) - width + 1), 1 << len(data).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SIGNS[data] * powers(size)[: len(data)], out=sums[1:])
    return mixed((sums[width:][:n] - sums[:n]) * powers(size, True)[:n])


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The places of all anchors in the texts' bytes and the hashes of the strings
    there; where each window within a text begins, and its anchor's place."""
    n = len(data) - ANCHOR + 1
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = _hashes(data, ANCHOR)
    # The first smallest hash of each window, from windows half as wide. The upper half
    # of a hash stands before its place, so the smallest number tells the place too.
    least, width, wanted = hashes >> np.uint64(32) << np.uint64(32) | np.arange(n, dtype=np.uint64), 1, length - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    least = (least & np.uint64(2**32 - 1)).astype(np.int64)
    inside = np.ones(len(least), bool)
    for end in offsets[1:-1]:
        inside[max(0, end - length + 1): end] = False
    marked = np.zeros(n, bool)
    marked[least[inside]] = True
    places, begins = np.flatnonzero(marked), np.flatnonzero(inside)
    return places, hashes[places], begins, least[begins]


def _packed(chunk: int, part: np.ndarray, columns: dict[str, np.ndarray], names: list[str]) -> pa.Table:
    """One row for each part, its share of every column as bytes."""
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-2)) if len(part) else np.empty(0, np.int64)
    runs = [order[a:b] for a, b in zip(edges, edges[1:])]
    table = {"chunk": pa.array([chunk] * len(runs), pa.int64()), "part": pa.array([int(part[r[0]]) for r in runs], pa.int64())}
    return pa.table(table | {c: pa.array([columns[c][r].tobytes() for r in runs], pa.binary()) for c in names})


def _known(table: pa.Table, column: str) -> np.ndarray:
    """The codes of anchors, each sent as its lower half beside the part that is its upper half."""
    return np.concatenate([np.frombuffer(c, np.uint32) | np.uint64(p << 32) for p, c in zip(table["part"].to_pylist(), table[column].to_pylist())])


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _keys(texts: pa.Table) -> np.ndarray:
    return texts["key"].cast(pa.int64()).fill_null(LAST).to_numpy()


def remove_repeats(
    docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 50, chunk_chars: int = 2_500_000,
) -> DataFrame:
    """``key, n_bytes, spans, kept`` of every row: the size of the text in UTF-8, the
    runs removed (``array<struct<start, end>>``, in bytes) and the bytes left.

    Repeats are judged on the texts as given, may overlap, and never cross texts.
    A null text counts as empty; texts shorter than ``length`` stay whole. Rows
    with one key never count as earlier than each other, so repeated rows all
    stay; a null key comes after all others. Other columns are ignored, and an
    empty table stays empty.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    chunks = max(1, math.ceil(chars / chunk_chars))
    # As many as chunks at least, so that a part doesn't grow with the corpus.
    parts = max(chunks, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), body.alias("text"), F.xxhash64(key, body).alias("own"))
    rows = rows.withColumn("chunk", F.pmod("own", F.lit(chunks)))
    around = length - ANCHOR

    def coded(hashes: np.ndarray) -> np.ndarray:
        # The part and 32 more bits: anchors that look alike are only compared in vain.
        return hashes % np.uint64(parts) << np.uint64(32) | hashes // np.uint64(parts) & np.uint64(2**32 - 1)

    def find(chunk: pa.Table) -> pa.Table:
        data, offsets = text_bytes(chunk["text"].combine_chunks())
        hashes = _anchors(data, offsets, length)[1]
        found, times = np.unique(coded(hashes), return_counts=True)
        part = (found >> np.uint64(32)).astype(np.int64)
        return _packed(chunk["chunk"][0].as_py(), part, {"hashes": found.astype(np.uint32), "often": times.astype(np.int32)}, ["hashes", "often"])

    def repeated(part: pa.Table) -> pa.Table:
        each = [np.frombuffer(h, np.uint32) for h in part["hashes"].to_pylist()]
        place = np.unique(np.concatenate(each), return_inverse=True)[1]
        times = np.bincount(place, weights=_joined(part["often"], np.int32))[place]
        edges = np.cumsum([0, *map(len, each)])
        rare, common = (times > 1) & (times <= COMMON), times > COMMON
        return pa.table({"chunk": part["chunk"], "part": part["part"]} | {
            name: pa.array([hashes[chosen[a:b]].tobytes() for a, b, hashes in zip(edges, edges[1:], each)], pa.binary())
            for name, chosen in (("hashes", rare), ("common", common))})

    def surround(texts: pa.Table, known: pa.Table) -> pa.Table:
        names, told = ["around", "room", "own", "key", "place"], ["windows", "least", "several"]
        if not len(texts) or not len(known):
            return _packed(0, np.empty(0, np.int64), {}, [*names, *told])
        data, offsets = text_bytes(texts["text"].combine_chunks())
        places, hashes, begins, anchors = _anchors(data, offsets, length)
        hashes = coded(hashes)
        often = np.zeros(len(data), bool)
        often[places[np.isin(hashes, _known(known, "common"))]] = True
        begins = begins[often[anchors]]
        chosen = np.isin(hashes, _known(known, "hashes"))
        places, hashes = places[chosen], hashes[chosen]
        row = np.searchsorted(offsets, places, "right") - 1
        before = np.minimum(places - offsets[row], around)
        after = np.minimum(offsets[row + 1] - places - ANCHOR, around)
        padded = np.concatenate([np.zeros(around, np.uint8), data, np.zeros(length, np.uint8)])
        bytes_around = np.lib.stride_tricks.sliding_window_view(padded, around + length)[places]
        keys, number = _keys(texts), texts["chunk"][0].as_py()
        near = _packed(number, (hashes >> np.uint64(32)).astype(np.int64), {
            "around": bytes_around, "room": np.stack([before, after], axis=1).astype(np.uint8), "own": texts["own"].to_numpy()[row],
            "key": keys[row], "place": places - offsets[row]}, names)
        pressed = pa.array([pa.compress(a, "zstd", asbytes=True) for a in near["around"].to_pylist()], pa.binary())
        near = near.set_column(near.column_names.index("around"), "around", pressed)
        windows = _hashes(data, length)[begins] if len(begins) else np.empty(0, np.uint64)
        keys = keys[np.searchsorted(offsets, begins, "right") - 1]
        order = np.lexsort((keys, windows))
        windows, keys = windows[order], keys[order]
        first = np.flatnonzero(windows[1:] != windows[:-1]) + 1
        first = np.append(0, first) if len(windows) else first
        last = np.append(first[1:], len(windows))[: len(first)] - 1
        windows = windows[first]
        far = _packed(number, (windows % np.uint64(parts)).astype(np.int64) + parts, {
            "windows": windows, "least": keys[first], "several": keys[last] > keys[first]}, told)
        return pa.concat_tables([near, far], promote_options="default").select(["chunk", "part", *names, *told])

    def first_keys(part: pa.Table) -> pa.Table:
        each = [np.frombuffer(w, np.uint64) for w in part["windows"].to_pylist()]
        windows, place = np.unique(np.concatenate(each), return_inverse=True)
        own, first = _joined(part["least"], np.int64), np.full(len(windows), LAST)
        np.minimum.at(first, place, own)
        first = first[place]
        needed = (first < own) | _joined(part["several"], bool)
        edges = np.cumsum([0, *map(len, each)])
        runs = [(w[needed[a:b]].tobytes(), first[a:b][needed[a:b]].tobytes()) for a, b, w in zip(edges, edges[1:], each)]
        none = pa.array([b""] * len(runs), pa.binary())
        return pa.table({"part": part["chunk"], "own": none, "place": none, "covered": none,
                         "windows": pa.array([r[0] for r in runs], pa.binary()), "least": pa.array([r[1] for r in runs], pa.binary())})

    def compare(part: pa.Table) -> pa.Table:
        if part["part"][0].as_py() >= parts:
            return first_keys(part)
        near = np.frombuffer(b"".join(
            pa.decompress(a, len(r) // 2 * (around + length), "zstd", asbytes=True)
            for a, r in zip(part["around"].to_pylist(), part["room"].to_pylist())), np.uint8).reshape(-1, around + length)
        before, after = _joined(part["room"], np.uint8).reshape(-1, 2).T
        own, keys, place = (_joined(part[c], np.int64) for c in ("own", "key", "place"))
        sums = np.zeros((len(near), around + length + 1), np.uint64)
        np.cumsum(_SIGNS[near] * powers(128)[: around + length], axis=1, out=sums[:, 1:])
        inverse, covered = powers(128, True), np.zeros(len(near), np.int64)
        for back in range(around + 1):  # windows that begin so many bytes before the anchor
            fits = np.flatnonzero((before >= back) & (after >= around - back))
            start = around - back
            window = (sums[fits, start + length] - sums[fits, start]) * inverse[start]
            order = np.lexsort((keys[fits], window))
            window, at = window[order], fits[order]
            first = np.flatnonzero(np.append(True, window[1:] != window[:-1])) if len(at) else at
            earliest = np.repeat(keys[at[first]], np.diff(first, append=len(at)))
            covered[at[keys[at] > earliest]] |= 1 << back
        some = np.flatnonzero(covered)
        found = _packed(0, own[some] % chunks, {"own": own[some], "place": place[some], "covered": covered[some]}, ["own", "place", "covered"])
        none = pa.array([b""] * len(found), pa.binary())
        return found.drop_columns("chunk").append_column("windows", none).append_column("least", none)

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        data, offsets = text_bytes(texts["text"].combine_chunks())
        own, first, same = np.unique(texts["own"].to_numpy(), return_index=True, return_inverse=True)
        begins = np.zeros(len(data), bool)  # where a string to remove begins
        owns, places, covered = (_joined(repeats[c], np.int64) for c in ("own", "place", "covered"))
        places = places + offsets[first[np.searchsorted(own, owns)]] if len(owns) else places
        for back in range(around + 1):
            begins[places[covered >> back & 1 == 1] - back] = True
        for row in np.flatnonzero(first[same] != np.arange(len(texts))):  # a repeated row loses what the first one does
            begins[offsets[row]: offsets[row + 1]] = begins[offsets[first[same[row]]]:][: offsets[row + 1] - offsets[row]]
        windows, least = _joined(repeats["windows"], np.uint64), _joined(repeats["least"], np.int64)
        if len(windows):
            order, hashes = np.argsort(windows), _hashes(data, length)
            windows, least = windows[order], least[order]
            common = np.flatnonzero(np.isin(hashes, windows))
            row = np.searchsorted(offsets, common, "right") - 1
            earlier = least[np.searchsorted(windows, hashes[common])] < _keys(texts)[row]
            begins[common[earlier & (common + length <= offsets[row + 1])]] = True
        at = np.flatnonzero(begins)
        row = np.searchsorted(offsets, at, "right") - 1
        new = np.append(True, (np.diff(at) > length) | (np.diff(row) > 0))[: len(at)]
        starts, ends, row = at[new], at[np.append(new[1:], True)[: len(at)]] + length, row[new]
        change = np.zeros(len(data) + 1, np.int8)
        change[starts] += 1
        change[ends] -= 1
        kept = data[np.cumsum(change[:-1], dtype=np.int8) == 0]
        sizes = np.diff(offsets)
        left = sizes - np.bincount(row, weights=ends - starts, minlength=len(sizes)).astype(np.int64)
        runs = pa.StructArray.from_arrays([pa.array(x - offsets[row], pa.int32()) for x in (starts, ends)], names=["start", "end"])
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(sizes) + 1)), pa.int32()), runs)
        edges = np.cumsum(np.append(0, left)).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(edges), pa.py_buffer(kept)])
        return pa.table({"key": texts["key"], "n_bytes": pa.array(sizes, pa.int64()), "spans": spans, "kept": kept})

    again = (
        rows.groupBy("chunk").applyInArrow(find, "chunk long, part long, hashes binary, often binary")
        .groupBy("part").applyInArrow(repeated, "chunk long, part long, hashes binary, common binary"))
    repeats = (
        rows.groupBy("chunk").cogroup(again.groupBy("chunk"))
        .applyInArrow(surround, "chunk long, part long, around binary, room binary, own binary, key binary, place binary, "
                             "windows binary, least binary, several binary")
        .groupBy("part").applyInArrow(compare, "part long, own binary, place binary, covered binary, windows binary, least binary")
        .withColumnRenamed("part", "chunk"))
    return rows.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(
        cut, f"key {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary").withColumnRenamed("key", key)
