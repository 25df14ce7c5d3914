"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern (an
item of fewer words is one shorter pattern).  A search step looks at the last two
words under the current window: a shift table says how far the window can move
without passing an occurrence, and where it can't move, the patterns that end in
those two words are compared with the text itself.  Patterns of one length are
searched together.

All texts of a block advance in step, so the search is numpy work over thousands
of cursors.  Texts are cut into stretches that overlap by one window, which keeps
a very long text from holding up the rest.

Words are runs of digits, letters and characters outside ASCII, with A-Z
lower-cased.  Null and empty texts have no words and are clean; items without
words have no patterns; repeated rows are judged alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.frames import add_columns, free_prefix
from weekcast.llm.words import ALPHANUMERIC, Words, mix, text_blocks

WINDOW = 10
ITEM_BLOCK_BYTES = 32 << 20
STRETCH = 512


def _block_keys(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` (1 or 2) words that end at each position."""
    last = hashes[at]
    return mix(hashes[at - 1] * np.uint64(3) + last) if size == 2 else mix(last)


class WuManber:
    """Patterns of one length in words, with their shift table and suffix buckets."""

    def __init__(self, length: int, patterns: dict[bytes, set[str]]):
        self.length, self.block = length, min(2, length)
        self.patterns = patterns
        self.drop = np.uint64(64 - max(16, (8 * len(patterns)).bit_length()))
        self.shift = np.full(1 << (64 - int(self.drop)), length - self.block + 1, np.int64)
        buckets = defaultdict(list)
        for pattern in patterns:
            words = Words(np.frombuffer(pattern, np.uint8), np.array([0, len(pattern)]), ALPHANUMERIC)
            ends = np.arange(self.block - 1, length)
            keys = _block_keys(words.hashes(), ends, self.block)
            np.minimum.at(self.shift, (keys >> self.drop).astype(np.int64), length - 1 - ends)
            buckets[int(keys[-1])].append(pattern)
        self.buckets = dict(buckets)
        self.suffixes = np.array(sorted(buckets), np.uint64)

    def search(self, words: Words, hashes: np.ndarray, plain: bytes, start: np.ndarray, end: np.ndarray) -> list[tuple[int, bytes]]:
        """(first word, pattern) of every occurrence.

        ``plain`` holds the text's words with one space between them, and ``start``
        and ``end`` where each word lies in it.
        """
        first = [np.arange(a, b - self.length + 1, STRETCH) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        last = [np.minimum(f + STRETCH, b - self.length + 1) for f, b in zip(first, words.first[1:], strict=True)]
        at = np.concatenate(first) + self.length - 1 if first else np.zeros(0, np.int64)
        stop = np.concatenate(last) + self.length - 1 if last else at
        found = []
        while len(at):
            keys = _block_keys(hashes, at, self.block)
            shift = self.shift[(keys >> self.drop).astype(np.int64)]
            still = np.flatnonzero(shift == 0)
            near = np.searchsorted(self.suffixes, keys[still]).clip(max=len(self.suffixes) - 1)
            for i in still[self.suffixes[near] == keys[still]]:
                begin = int(at[i]) - self.length + 1
                window = plain[start[begin]:end[at[i]]]
                found += [(begin, p) for p in self.buckets[int(keys[i])] if p == window]
            at = at + np.maximum(shift, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        return found


def build_searchers(items: list[tuple[str, str]], window: int = WINDOW) -> list[WuManber]:
    """Search tables over (item id, text) pairs, one per pattern length."""
    patterns: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        data = np.frombuffer((text or "").encode(), np.uint8)
        words = Words(data, np.array([0, len(data)]), ALPHANUMERIC, lower=True)
        n = min(window, len(words))
        listed = [words.word(i) for i in range(len(words))]
        for i in range(len(words) - n + 1 if n else 0):
            patterns[n][b" ".join(listed[i:i + n])].add(item)
    return [WuManber(n, dict(p)) for n, p in sorted(patterns.items())]


def _plain(words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The block's words with one space after each, and their starts and ends there."""
    sizes = words.end - words.start
    end = np.cumsum(sizes + 1) - 1
    out = np.full(int(end[-1]) + 1 if len(end) else 0, 32, np.uint8)
    room = np.ones(len(out), bool)
    room[end] = False
    out[room] = words.data[words.inside]
    return out.tobytes(), end - sizes, end


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    return [{"first": int(a), "after": int(b)} for a, b in edges.reshape(-1, 2)]


def find_in_texts(searchers: list[WuManber], column: pa.Array) -> tuple[list[int], list[list[dict]], list[list[str]]]:
    """Per text: its number of words, the runs of words inside occurrences, the ids of the items that occur."""
    n_words, spans, items = [], [], []
    for _, data, offsets in text_blocks(column):
        words = Words(data, offsets, ALPHANUMERIC, lower=True)
        hashes, (plain, start, end) = words.hashes(), _plain(words)
        hit = np.zeros(len(words), bool)
        found: dict[int, set[str]] = defaultdict(set)
        for searcher in searchers:
            for begin, pattern in searcher.search(words, hashes, plain, start, end):
                hit[begin:begin + searcher.length] = True
                found[int(np.searchsorted(words.first, begin, "right")) - 1] |= searcher.patterns[pattern]
        n_words += np.diff(words.first).tolist()
        spans += [_spans(hit[words.first[i]:words.first[i + 1]]) if i in found else [] for i in range(words.n_texts)]
        items += [sorted(found.get(i, ())) for i in range(words.n_texts)]
    return n_words, spans, items


def _item_blocks(benchmark: DataFrame, item_id: str, item_text: str, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size; one block at least."""
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.coalesce(item_text, F.lit("")))
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                   window: int = WINDOW, block_bytes: int = ITEM_BLOCK_BYTES, prefix: str = "", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``hit_items``, each name led by ``prefix``.

    ``hit_spans`` are the runs of words inside any occurrence (``after`` is the first
    word behind a run), ``hit_items`` the sorted ids of the items that occur.  Items
    travel to the tasks in blocks of at most ``block_bytes`` characters (or one
    item); each further block is one more pass over the rows inside the same task,
    without a shuffle.  An item without an id counts under an empty one.  ``keep``
    names the columns of ``docs`` to return; by default all.
    """
    names = [prefix + n for n in ("n_words", "hit_spans", "hit_items")]
    columns = "`{}` long, `{}` array<struct<first: int, after: int>>, `{}` array<string>".format(*names)
    span_type = pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))
    blocks = [docs.sparkSession.sparkContext.broadcast(build_searchers(block, window))
              for block in _item_blocks(benchmark, item_id, item_text, block_bytes)]
    for k, tables in enumerate(blocks):

        def compute(batch: pa.RecordBatch, tables=tables, again=k > 0) -> dict[str, pa.Array]:
            n_words, spans, items = find_in_texts(tables.value, batch.column(text))
            if again:
                before = zip(batch.column(names[1]).to_pylist(), batch.column(names[2]).to_pylist(), strict=True)
                for i, (old_spans, old_items) in enumerate(before):
                    if old_items:
                        hit = np.zeros(n_words[i], bool)
                        for span in old_spans + spans[i]:
                            hit[span["first"]:span["after"]] = True
                        spans[i], items[i] = _spans(hit), sorted({*old_items, *items[i]})
            return dict(zip(names, (pa.array(n_words, pa.int64()), pa.array(spans, span_type), pa.array(items, pa.list_(pa.string()))), strict=True))

        docs = add_columns(docs, compute, columns, keep if k == len(blocks) - 1 else None)
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns."""
    prefix = free_prefix(docs)
    return benchmark_hits(docs, benchmark, prefix=prefix, **options).where(F.size(prefix + "hit_items") == 0).select(*docs.columns)
