"""Document quality by a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed byte 4-grams are counted: one over documents that
people have marked as good (the trusted target), one over the whole raw corpus.  A
document's score is the mean over its 4-grams of log(target / raw), so long and
short documents compare.  One threshold, read off trusted documents that the target
wasn't counted on, decides every document; nothing is drawn at random.

Null and empty texts score 0, as do all texts when no document is trusted.  Rows
are scored one by one, so repeated rows get the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.frames import add_columns, map_batches
from weekcast.llm.words import WHITE, Words, mix, per_text, text_blocks, windows
from weekcast.session import shared_root

BUCKET_BITS = 16
BLOCKS = 16  # buckets are added up in this many blocks, each a row per task
TRUSTED_LOSS = 0.001
SIGNALS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


class RatioModel(NamedTuple):
    """log(target / raw) of each bucket, and the least score of a good document."""

    weights: np.ndarray
    threshold: float


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every byte 4-gram that lies inside one text."""
    sizes = np.maximum(np.diff(offsets) - 3, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(text)) + (offsets[:-1] - np.concatenate([[0], np.cumsum(sizes)[:-1]]))[text]
    x = data.astype(np.uint32)
    gram = x[at] | x[at + 1] << 8 | x[at + 2] << 16 | x[at + 3] << 24
    gram = (gram ^ (gram >> 15)) * np.uint32(2246822519)
    return text, (gram ^ (gram >> 13)) * np.uint32(3266489917) >> np.uint32(32 - BUCKET_BITS)


def count_grams(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts; a fixed number of buckets comes back."""
    schema = "block int, counts array<long>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(text)):
                totals += np.bincount(gram_buckets(data, offsets)[1], minlength=len(totals))
        if totals.any():
            blocks = totals.reshape(BLOCKS, -1)
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(list(blocks), pa.list_(pa.int64()))], names=["block", "counts"])

    def add_up(part: pa.Table) -> pa.Table:
        counts = part["counts"].combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1).sum(axis=0)
        return pa.table({"block": part["block"][:1], "counts": pa.array([counts], pa.list_(pa.int64()))})

    rows = map_batches(docs.select(text), count, schema).groupBy("block").applyInArrow(add_up, schema).toArrow()
    out = np.zeros((BLOCKS, (1 << BUCKET_BITS) // BLOCKS), np.int64)
    for block, counts in zip(rows["block"].to_pylist(), rows["counts"].to_pylist(), strict=True):
        out[block] = counts
    return out.ravel()


def score_texts(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Mean bucket weight of each text, 0 for texts under four bytes."""
    scores = [np.zeros(0)]
    for _, data, offsets in text_blocks(column):
        text, bucket = gram_buckets(data, offsets)
        n = len(offsets) - 1
        scores.append(np.bincount(text, weights[bucket], n) / np.maximum(np.bincount(text, minlength=n), 1))
    return np.concatenate(scores)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", loss: float = TRUSTED_LOSS, eligible: Column | None = None) -> RatioModel:
    """Count both multinomials and set the threshold.

    The raw side covers every document.  The target side is counted on half of all
    documents with ``quality`` 1; the threshold is the score that a share ``loss`` of the
    other half stays below.  Only texts whose signals are ``eligible`` set it: the score
    of a very short text says little.
    """
    trusted = labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("id")).distinct()
    half = F.abs(F.hash("id")) % 2
    texts = docs.select(F.col("doc_id").alias("id"), F.col(text).alias("text"))
    # There may be as many labels as documents, too many to broadcast.
    raw, target = count_grams(docs, text), count_grams(texts.where(half == 0).join(trusted.hint("merge"), "id"))
    if not target.sum():
        return RatioModel(np.zeros(len(raw)), 0.0)
    share = [(x + 1) / (x.sum() + len(x)) for x in (target, raw)]
    weights = np.log(share[0]) - np.log(share[1])

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return text_signals(batch.column("text")) | {"score": pa.array(score_texts(batch.column("text"), weights))}

    # Texts are scored before they meet their labels, so that only scores are shuffled.
    scored = add_columns(texts.where(half == 1), compute, SIGNALS + ", score double", keep=["id"])
    shared_root(docs.sparkSession)
    scores = scored.where(F.lit(True) if eligible is None else eligible).select("id", "score").join(trusted, "id").select("score").checkpoint()
    least = scores.orderBy("score").offset(int(loss * max(scores.count() - 1, 0))).first()
    return RatioModel(weights, least["score"] if least else 0.0)


def text_signals(column: pa.Array) -> dict[str, pa.Array]:
    """Counts of words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    counts: dict[str, list[np.ndarray]] = {n: [np.zeros(0, np.int64)] for n in names}
    for _, data, offsets in text_blocks(column):
        words = Words(data, offsets)
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(words.inside & ((data & 0xC0) != 0x80), out=sums[1:])
        symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
        at, window = windows(words, words.hashes(), 3)
        keys = mix(window ^ mix(words.text[at].astype(np.uint64)))
        _, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = np.zeros(len(words), np.int64)
        twice = at[times[inverse] > 1]
        for k in range(3):
            repeated[twice + k] = 1
        lines = [_repeated_lines(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        for name, values in zip(names, (np.diff(words.first), np.diff(sums[offsets]), np.diff(symbols[offsets]), np.array(lines), per_text(words, repeated)), strict=True):
            counts[name].append(values)
    return {name: pa.array(np.concatenate(values), pa.int64()) for name, values in counts.items()}


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def score_quality(docs: DataFrame, model: RatioModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the text signals, ``quality_score`` and whether it reaches the threshold (``good``)."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        scores = score_texts(batch.column(text), shipped.value.weights)
        return text_signals(batch.column(text)) | {"quality_score": pa.array(scores), "good": pa.array(scores >= shipped.value.threshold)}

    return add_columns(docs, compute, SIGNALS + ", quality_score double, good boolean", keep)
