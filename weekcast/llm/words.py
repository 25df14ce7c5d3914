"""Words of many texts at once, as numpy arrays.

Tasks that read text take it from Arrow batches.  ``text_blocks`` cuts a string
column into blocks of whole texts of bounded size, and ``Words`` finds the word
boundaries and a 64-bit hash of every word in a block without a Python loop over
words.  A block never splits a text, so very long texts make one large block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
WHITE = b" \t\n\v\f\r"
_UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Characters that belong to words: everything but ASCII white space, or only
# digits, small letters and everything outside ASCII.
NOT_WHITE = np.array([b not in WHITE for b in range(256)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isdigit() or "a" <= chr(b) <= "z" for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def lower_ascii(text: str) -> str:
    """``text`` with A-Z, and nothing else, in lower case."""
    return text.encode().translate(_UPPER_TO_LOWER).decode()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                values = np.full(size, base, np.uint64)
                values[0] = 1
                setattr(cls, name, np.multiply.accumulate(values))


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: (first row, bytes, offsets of its texts in them); a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class ByteSums:
    """Running sums from which the hash of any stretch of bytes follows at once."""

    def __init__(self, data: np.ndarray):
        _Powers.reach(len(data) + 1)
        terms = _BYTE_VALUES[data]
        terms *= _Powers.up[:len(terms)]
        self.sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])

    def hashes(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """A 64-bit hash of the ``size`` bytes from each start on, the same wherever they stand."""
        value = (self.sums[start + size] - self.sums[start]) * _Powers.down[start]
        return mix(value + np.asarray(size).astype(np.uint64))


class Words:
    """The words of a block of texts.

    ``start`` and ``end`` are byte offsets of each word, ``text`` the index of its
    text in the block, and words ``first[i]:first[i + 1]`` belong to text ``i``.
    ``inside`` marks the bytes that belong to words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_WHITE, lower: bool = False):
        if lower:
            data = np.frombuffer(data.tobytes().translate(_UPPER_TO_LOWER), np.uint8)
        self.data, self.offsets = data, offsets
        word = np.zeros(len(data) + 1, bool)
        word[:-1] = inside[data]
        begins = word[:-1].copy()
        begins[1:] &= ~word[:-2]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[edges] |= word[edges]
        ends = word[:-1] & ~word[1:]
        inner = edges[edges > 0] - 1
        ends[inner] |= word[inner]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.inside = word[:-1]

    def __len__(self) -> int:
        return len(self.start)

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), np.diff(self.first))

    @cached_property
    def _sums(self) -> ByteSums:
        return ByteSums(self.data)

    def hashes(self, most: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes, or of its first ``most``; the same wherever the word stands."""
        size = self.end - self.start
        return self._sums.hashes(self.start, size if most is None else np.minimum(size, most))

    def word(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()


def per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sums of word values over each text."""
    if values.dtype.kind == "f":  # added text by text, so that neighbours don't change the rounding
        return np.bincount(words.text, values, words.n_texts)
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[words.first[1:]] - sums[words.first[:-1]]


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts (word indexes) and hashes of all runs of ``size`` words that lie inside one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = words.text
    at = np.flatnonzero(text[:n] == text[size - 1:])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + hashes[at + k])
    return at, out


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as a Spark long."""
    return x.view(np.int64)
