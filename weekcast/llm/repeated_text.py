"""Removal of long repeated strings by a distributed merge sort of suffixes.

A byte goes when it lies in a ``length``-byte string that also starts anywhere else.
Every such string holds an anchor: the position in it whose ``GRAM`` bytes have the least
hash.  Equal strings have their anchor in the same place, so it is enough to sort the
suffixes that start at anchors, one in about a hundred, and of those only the ones whose
``GRAM`` bytes occur twice at all.

Tasks sort their suffixes into runs and send them front-coded: each as the length of the
prefix it shares with the one before, and the rest.  A suffix's first ``GRAM`` bytes go as
their 64-bit hash, and each run is compressed.  The receiving task merges the runs
with a loser tree that knows these lengths and never compares a known prefix again.  The
merged order says which anchors agree in how many bytes to the right; the sorted texts to
their left say the same for that side.  A string is repeated when two anchors agree far
enough on both.

Lengths and positions are UTF-8 bytes, and strings never span two texts.  Null texts are
empty, and texts shorter than ``length`` keep everything.  Repeated rows lose all their
bytes if they are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.frames import map_batches
from weekcast.llm.words import ByteSums, signed, text_blocks
from weekcast.session import shared_root

LENGTH = 400
GRAM = 200
RUN_BYTES = 64 << 20
PART_ANCHORS = 40_000
FILTER_BITS = 26
HASH_BYTES = 8


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, from the least values of blocks' beginnings and ends."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(down[:n], up[width - 1:width - 1 + n])


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(anchor, first start, last start, text, hash) for all anchors of a block of texts."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none.astype(np.uint64)
    hashes = ByteSums(data).hashes(np.arange(len(data) - gram + 1), gram)
    at = np.arange(len(hashes), dtype=np.uint64)
    least = _least_ahead(hashes >> np.uint64(32) << np.uint64(32) | at, length - gram + 1)
    room = np.zeros(len(data) + 1, np.int64)
    fits = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(room, offsets[fits], 1)
    np.add.at(room, offsets[fits + 1] - length + 1, -1)
    start = np.flatnonzero(np.cumsum(room)[:len(least)])
    if not len(start):
        return none, none, none, none, none.astype(np.uint64)
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(offsets, start, "right") - 1
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(first[1:], len(start)) - 1
    return anchor[first], start[first], start[last], text[first], hashes[anchor[first]]


def agree(a: bytes, b: bytes, known: int = 0) -> int:
    """How many bytes ``a`` and ``b`` share from the start, ``known`` of them being known."""
    top = min(len(a), len(b))
    if a[known:top] == b[known:top]:
        return top
    while top - known > 1:
        middle = (known + top) // 2
        if a[known:middle] == b[known:middle]:
            known = middle
        else:
            top = middle
    return known


class LoserTree:
    """Merges sorted runs of (shared prefix with the one before, string, tag).

    ``next`` gives the least string left with its run's tag and the prefix it shares with
    the string given before.  Every waiting string knows the prefix it shares with the
    last one that beat it, so of two strings the one that shares more comes first, and only
    equal lengths need a comparison, from there on.
    """

    def __init__(self, runs: list[Iterator[tuple[int, bytes, int]]]):
        self.runs = runs
        self.size = 1 << max(len(runs) - 1, 0).bit_length()
        self.heads: list[tuple[bytes, int] | None] = [None] * self.size
        self.shared = [0] * self.size
        for i, run in enumerate(runs):
            if head := next(run, None):
                self.heads[i] = head[1:]
        self.losers = [0] * self.size
        self.winner = self._play(1)

    def _play(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        winner, self.losers[node] = self._match(self._play(2 * node), self._play(2 * node + 1))
        return winner

    def _match(self, i: int, j: int) -> tuple[int, int]:
        """(winner, loser); the loser remembers what it shares with the winner."""
        a, b = self.heads[i], self.heads[j]
        if a is None or b is None:
            return (j, i) if a is None else (i, j)
        if self.shared[i] != self.shared[j]:
            return (i, j) if self.shared[i] > self.shared[j] else (j, i)
        n = agree(a[0], b[0], self.shared[i])
        winner, loser = (i, j) if a[0][n:n + 1] <= b[0][n:n + 1] else (j, i)
        self.shared[loser] = n
        return winner, loser

    def __iter__(self) -> Iterator[tuple[int, bytes, int]]:
        while head := self.heads[self.winner]:
            i = self.winner
            yield self.shared[i], *head
            following = next(self.runs[i], None)
            self.heads[i] = following and following[1:]
            self.shared[i] = following[0] if following else 0
            node = (i + self.size) // 2
            while node:
                i, self.losers[node] = self._match(i, self.losers[node])
                node //= 2
            self.winner = i


RUN = ("part int, shared array<int>, tail_sizes array<int>, left_sizes array<int>, packed binary, key array<long>, anchor array<long>, "
       "done array<struct<key: long, start: long, after: long>>")


def _packed(run: dict) -> dict:
    """``run`` with its strings in one compressed piece."""
    tails, lefts = run.pop("tails"), run.pop("lefts")
    return run | {"tail_sizes": [len(t) for t in tails], "left_sizes": [len(t) for t in lefts],
                  "packed": pa.compress(b"".join(tails + lefts), "zstd", asbytes=True)}


def front_coded_runs(entries: list[tuple], parts: int, gram: int) -> Iterator[dict]:
    """Sorted, front-coded runs, one for each part, of (hash, right, left, key, anchor) entries.

    ``right`` is the hash and what follows the ``gram`` bytes that it stands for.
    Entries that agree on everything are repeated for certain: one of them goes along for
    comparison, without a key, and the places of all are listed as ``done``.
    """
    entries.sort(key=lambda e: (e[0] % parts, e[1], e[2]))
    run: dict = {}
    k = 0
    while k < len(entries):
        name, right, left, key, anchor = entries[k]
        same = k + 1
        while same < len(entries) and entries[same][:3] == (name, right, left):
            same += 1
        if run.get("part") != name % parts:
            if run:
                yield _packed(run)
            run, before = {"part": name % parts} | {c: [] for c in ("shared", "tails", "lefts", "key", "anchor", "done")}, b""
        if same - k > 1:
            run["done"] += [{"key": e[3], "start": e[4] - len(left), "after": e[4] + gram + len(right) - HASH_BYTES} for e in entries[k:same]]
            key = None
        n = agree(before, right)
        for column, value in (("shared", n), ("tails", right[n:]), ("lefts", left), ("key", key), ("anchor", anchor)):
            run[column].append(value)
        before, k = right, same
    if run:
        yield _packed(run)


def _decode(run: dict) -> Iterator[tuple[int, bytes, tuple]]:
    before, tail_at, left_at = b"", 0, sum(run["tail_sizes"])
    strings = pa.decompress(run["packed"], left_at + sum(run["left_sizes"]), "zstd", asbytes=True)
    for n, tail, left, key, anchor in zip(*(run[c] for c in ("shared", "tail_sizes", "left_sizes", "key", "anchor")), strict=True):
        before = before[:n] + strings[tail_at:tail_at + tail]
        yield n, before, (strings[left_at:left_at + left], key, anchor)
        tail_at, left_at = tail_at + tail, left_at + left


def repeated_in_runs(runs: list[dict], length: int, gram: int) -> list[tuple[int, int, int]]:
    """(key, start, after) of the stretches covered by repeated strings, from the runs of one part."""
    found = [(d["key"], d["start"], d["after"]) for run in runs for d in run["done"]]
    hidden = gram - HASH_BYTES  # what a hash is shorter than its bytes
    merged = [(shared + hidden if shared >= HASH_BYTES else 0, len(right) + hidden, *tag) for shared, right, tag in LoserTree([_decode(r) for r in runs])]
    if len(merged) < 2:
        return found
    right_shared = np.array([m[0] for m in merged])
    # An entry's strings start up to len(left) before the anchor, and end within its right side.
    most, least = np.array([len(m[2]) for m in merged]), length - np.array([m[1] for m in merged])
    reverse = [m[2][::-1] for m in merged]
    order = np.array(sorted(range(len(merged)), key=reverse.__getitem__))
    left_shared = np.array([0, *(agree(reverse[a], reverse[b]) for a, b in zip(order[:-1], order[1:], strict=True))])
    repeated = np.zeros((len(merged), length - gram + 3), bool)
    left_class = np.empty(len(merged), np.int64)
    for before in range(length - gram + 1):
        some = np.flatnonzero((before <= most) & (before >= least))
        if len(some) < 2:
            continue
        left_class[order] = np.cumsum(left_shared < before)
        cell = (np.cumsum(right_shared < length - before) * (len(merged) + 1) + left_class)[some]
        _, inverse, times = np.unique(cell, return_inverse=True, return_counts=True)
        repeated[some[times[inverse] > 1], before + 1] = True
    edges = np.diff(repeated.astype(np.int8), axis=1)
    for (i, a), (_, b) in zip(np.argwhere(edges == 1), np.argwhere(edges == -1), strict=True):
        if (key := merged[i][3]) is not None:
            found.append((key, merged[i][4] - int(b) + 1, merged[i][4] - int(a) + length))
    return found


def repeated_stretches(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(key, start, after): the repeated stretches of (key, text) rows; ``key`` names the text."""
    spark = docs.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                hashes, n = np.unique(find_anchors(data, offsets, length, gram)[4], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(signed(hashes)), pa.array(n, pa.int64())], names=["gram", "n"])

    grams = map_batches(docs.select("text"), count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1").select(
        F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("bit"), "n")
    words = grams.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"), F.sum("n").alias("n")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words["at"].to_numpy()] = words["bits"].to_numpy()
    wanted = spark.sparkContext.broadcast(bits.view(np.uint64))
    parts = int(words["n"].to_numpy().sum()) // PART_ANCHORS + 1

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries: list[tuple] = []
        size = 0

        def runs() -> Iterator[pa.RecordBatch]:
            for run in front_coded_runs(entries, parts, gram):
                yield pa.RecordBatch.from_pylist([run], schema)

        for batch in batches:
            keys = batch.column("key").to_numpy()
            for row, data, offsets in text_blocks(batch.column("text")):
                anchor, first, last, text, hashes = find_anchors(data, offsets, length, gram)
                bit = hashes >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero(wanted.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
                whole = data.tobytes()
                places = (hashes[hit], anchor[hit], first[hit], last[hit] + length, keys[row + text[hit]], anchor[hit] - offsets[text[hit]])
                for h, p, a, b, key, at in zip(*(x.tolist() for x in places), strict=True):
                    entries.append((h, h.to_bytes(HASH_BYTES) + whole[p + gram:b], whole[a:p], key, at))
                    size += b - a
                if size > RUN_BYTES:
                    yield from runs()
                    entries, size = [], 0
        yield from runs()

    def merge(part: pa.Table) -> pa.Table:
        found = repeated_in_runs(part.to_pylist(), length, gram)
        return pa.table({n: pa.array([f[i] for f in found], pa.int64()) for i, n in enumerate(("key", "start", "after"))})

    ints = pa.list_(pa.int32())
    place = pa.struct([("key", pa.int64()), ("start", pa.int64()), ("after", pa.int64())])
    schema = pa.schema([("part", pa.int32()), ("shared", ints), ("tail_sizes", ints), ("left_sizes", ints), ("packed", pa.binary()),
                        ("key", pa.list_(pa.int64())), ("anchor", pa.list_(pa.int64())), ("done", pa.list_(place))])
    return map_batches(docs, sort, RUN).groupBy("part").applyInArrow(merge, "key long, start long, after long").distinct()


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, keep: list[str] | None = None) -> DataFrame:
    """``keep`` of ``docs`` (by default all but the text) with ``n_bytes``, ``spans`` (removed runs) and ``kept_text`` (binary).

    What is left need not be valid UTF-8, as a repeated string may end inside a character.
    """
    shared_root(docs.sparkSession)
    keep = [c for c in docs.columns if c != text] if keep is None else keep
    value = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(*keep, value.alias("whole_text"), F.xxhash64(value, F.length(value)).alias("text_key"))
    found = repeated_stretches(keyed.select(F.col("text_key").alias("key"), F.col("whole_text").alias("text")), length)
    spans = found.groupBy(F.col("key").alias("text_key")).agg(F.sort_array(F.collect_list(F.struct("start", "after"))).alias("stretches"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode() for t in batch.column("whole_text").to_pylist()]
            spans, kept = [], []
            for data, stretches in zip(texts, batch.column("stretches").to_pylist(), strict=True):
                runs: list[dict] = []
                for s in stretches or ():
                    if runs and s["start"] <= runs[-1]["after"]:
                        runs[-1]["after"] = max(runs[-1]["after"], s["after"])
                    else:
                        runs.append(dict(s))
                edges = [0, *(x for r in runs for x in (r["start"], r["after"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans.append(runs)
            pair = pa.list_(pa.struct([("start", pa.int64()), ("after", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(map(len, texts), pa.int64()), pa.array(spans, pair), pa.array(kept, pa.binary())],
                                             names=[*keep, "n_bytes", "spans", "kept_text"])

    columns = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return map_batches(keyed.join(spans, "text_key", "left"), cut, f"{columns}, n_bytes long, spans array<struct<start: long, after: long>>, kept_text binary")
