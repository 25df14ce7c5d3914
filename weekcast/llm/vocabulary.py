"""Corpus-wide word counts, and sums of word values over documents.

The number of different words grows with the corpus, so no task ever holds them
all.  Tasks count words in numpy and send each different word once; the frequent
words (a bounded number) are sent to every task, and only the remaining, rare
occurrences are joined to the word table.  As a frequent word never takes part in
that join, no join key is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.frames import map_batches
from weekcast.llm.words import Words, signed, text_blocks

FREQUENT_WORDS = 1 << 18
TASK_WORDS = 1 << 20


class WordTotals:
    """Counts of different words of one task, with one attribute that every word carries along."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, hashes: np.ndarray, counts: np.ndarray, attribute: np.ndarray) -> None:
        self.parts.append((hashes, counts, attribute))
        self.size += len(hashes)
        if self.size > 2 * TASK_WORDS:
            self.merge()

    def merge(self) -> None:
        hashes, counts, attribute = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        hashes, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        self.parts = [(hashes, np.bincount(inverse, counts).astype(np.int64), attribute[first])]
        self.size = len(hashes)

    def take(self) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Everything counted so far; counting starts anew."""
        if not self.parts:
            return None
        self.merge()
        (out,), self.parts, self.size = self.parts, [], 0
        return out


def count_words(docs: DataFrame, text: str, attribute: Callable[[Words, np.ndarray], np.ndarray], attribute_type: pa.DataType,
                lower: bool, spelled: bool = False) -> DataFrame:
    """(word, n, attribute): every different word of the texts by its hash.

    With ``spelled`` the attribute is the word itself; only that is sent and returned: (attribute, n).

    ``attribute(words, at)`` gives the attribute of the words at the indexes ``at``;
    it must depend on the word alone.
    """
    ddl = {"binary": "binary", "int32": "int"}[str(attribute_type)]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = WordTotals()

        def rows() -> Iterator[pa.RecordBatch]:
            if taken := totals.take():
                yield pa.RecordBatch.from_arrays([pa.array(signed(taken[0])), pa.array(taken[1]), pa.array(taken[2], attribute_type)], names=["word", "n", "attribute"])

        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(text)):
                words = Words(data, offsets, lower=lower)
                hashes, at, counts = np.unique(words.hashes(), return_index=True, return_counts=True)
                totals.add(hashes, counts, attribute(words, at))
                if totals.size > TASK_WORDS:
                    totals.merge()
                    if totals.size > TASK_WORDS:
                        yield from rows()
        yield from rows()

    counted = map_batches(docs.select(text), step, f"word long, n long, attribute {ddl}")
    if spelled:
        return counted.groupBy("attribute").agg(F.sum("n").alias("n"))
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.first("attribute").alias("attribute"))


class Frequent(NamedTuple):
    """The most frequent words, sorted by hash, with their values."""

    words: np.ndarray
    values: dict[str, np.ndarray]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each hash in the table, and whether it is there at all."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.searchsorted(self.words, hashes).clip(max=len(self.words) - 1)
        return at, self.words[at] == hashes


def frequent_from(table: DataFrame, limit: int = FREQUENT_WORDS) -> int:
    """The least count from which a word is frequent: at most ``limit`` words reach it.

    Read off a histogram of counts with eight steps per doubling, so no sort is needed.
    """
    step = F.floor(F.log2("n") * 8)
    steps = table.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least")).orderBy(F.desc("step")).collect()
    least, total = 1, 0
    for k, row in enumerate(steps):
        total += row.words
        if total > limit:
            return steps[k - 1].least if k else row.least + 2**62
        least = row.least
    return least


def frequent_words(table: DataFrame, least: int, *values: str) -> Frequent:
    """The words with a count of at least ``least``, to be broadcast."""
    found = table.where(F.col("n") >= least).select("word", *values).toArrow()
    words = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return Frequent(words[order], {v: found[v].to_numpy()[order] for v in values})


def rare_in_texts(words: Words, hashes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, n) of the words that aren't frequent, each once per text."""
    at = np.flatnonzero(~frequent)
    text, word = words.text[at], hashes[at]
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    new = np.ones(len(at), bool)
    new[1:] = (text[1:] != text[:-1]) | (word[1:] != word[:-1])
    first = np.flatnonzero(new)
    return text[first], word[first], np.diff(np.append(first, len(at)))


def add_rare_words(parts: DataFrame, table: DataFrame, sums: dict[str, Column], keep: list[str]) -> DataFrame:
    """Complete per-document sums with the values of the documents' rare words.

    ``parts`` holds for each document (``row``) one row with its columns ``keep`` and
    its sums over frequent words, and one row for each rare word: ``word``, ``n``
    times.  ``sums`` maps a column of ``parts`` to the value that a rare word adds
    each time, an expression over ``table``'s columns (null where the table lacks
    the word).  The documents' own rows carry a random ``word`` and 0 for ``n``,
    which spreads them over the join.
    """
    joined = parts.join(table, "word", "left")
    return joined.groupBy("row").agg(
        *(F.max(c).alias(c) for c in keep),
        *(F.sum(F.coalesce(F.col(c), F.lit(0)) + F.when(F.col("n") > 0, F.col("n") * value).otherwise(0)).alias(c) for c, value in sums.items())).drop("row")
