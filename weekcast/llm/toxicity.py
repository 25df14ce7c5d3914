"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all their words.  Words, and beginnings of words, that
tell toxic text from other text count once more, with a weight of their own; the
vector of all words is damped to the logarithm of the text's length, so that a telling
word isn't lost in a long text.  Tasks build an inverted index of the examples, whose
entries stand in blocks with the largest weight per word and block.  A search first adds up
the words that many examples have, for many texts at once; the other words' postings are
read only in blocks that can still hold one of the nearest examples by their upper
bound, so these are found exactly.  Their labels vote, nearer ones with more weight,
and the votes are tempered with the base rate.

Examples as near as the last one that counts (to six decimals) all vote, so ties don't
depend on order.  A text that shares no word with any example, also a null or empty one, scores
the toxic share of all examples; without labels every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from weekcast.llm.frames import add_columns, free_prefix, map_batches
from weekcast.llm.labelled import SAMPLE_ROWS, labelled_sample
from weekcast.llm.words import ALPHANUMERIC, Words, mix, signed, text_blocks
from weekcast.session import fresh_path
from weekcast.sources.stored import Paths, write_table

MAX_TERMS = 1024
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
LEAST_G2 = 24.0  # chance gives a word this much about once in a million
NEIGHBOURS = 25
BLOCK = 128
ALIKE = 16  # common words by which examples are put in order
COMMON = 1 / 25  # share of the examples from which on a dimension is kept as a full row
TEXTS = 128  # searched at once
TIED = 1e-6
PRIOR_VOTES = 0.5


class Terms(NamedTuple):
    """The telling words and beginnings of words by ascending hash, with their text and weight.

    The weight is the inverse document frequency times the square of how far the term
    raises the toxic share, from 0 at the base rate to 1 where all texts with it are toxic.
    """

    hashes: np.ndarray
    names: list[str]
    weight: np.ndarray


class Counts(NamedTuple):
    """What the texts of a block hold: (text, telling term, times) and (text, word hash, times), both ascending."""

    n_texts: int
    telling: tuple[np.ndarray, np.ndarray, np.ndarray]
    words: tuple[np.ndarray, np.ndarray, np.ndarray]


class Vectors(NamedTuple):
    """Sparse rows of unit length: dimensions ``term[first[i]:first[i + 1]]`` of text ``i`` and their weights.

    Words that no example has are left out, but count for the length.
    """

    first: np.ndarray
    term: np.ndarray
    weight: np.ndarray


def features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(index, hash) of all words, then of the beginnings of longer words."""
    yield np.arange(len(words)), words.hashes()
    for most in BEGINNINGS:
        longer = np.flatnonzero(words.end - words.start > most)
        yield longer, words.hashes(most)[longer]


def counts(column: pa.Array, terms: Terms) -> Iterator[Counts]:
    """The telling terms and all words of a column's texts, block by block."""
    for _, data, offsets in text_blocks(column):
        words = Words(data, offsets, ALPHANUMERIC, lower=True)
        text, cells = words.text, [np.zeros(0, np.int64)]
        for word, hashes in features(words) if len(terms.hashes) else ():
            at = np.searchsorted(terms.hashes, hashes).clip(max=len(terms.hashes) - 1)
            hit = np.flatnonzero(terms.hashes[at] == hashes)
            cells.append(text[word[hit]] * MAX_TERMS + at[hit])
        cell, times = np.unique(np.concatenate(cells), return_counts=True)
        hashes = words.hashes()
        order = np.lexsort((hashes, text))
        hashes = hashes[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])  # ordered by text already
        at = np.flatnonzero(new)
        yield Counts(words.n_texts, (*np.divmod(cell, MAX_TERMS), times), (text[at], hashes[at], np.diff(np.append(at, len(order)))))


class Space(NamedTuple):
    """The dimensions of the vectors: the telling terms, then every word of the examples by ascending hash."""

    terms: Terms
    words: np.ndarray
    idf: np.ndarray
    unseen: float  # inverse document frequency of a word that no example has

    def vectors(self, found: Counts) -> Vectors:
        row, term, times = found.telling
        telling = (1 + np.log(times)) * self.terms.weight[term]
        text, hashes, times = found.words
        at = np.searchsorted(self.words, hashes).clip(max=max(len(self.words) - 1, 0))
        known = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        weight = (1 + np.log(times)) * np.where(known, self.idf[at] if len(self.words) else 0, self.unseen)
        damped = np.log1p(np.bincount(text, times, found.n_texts))
        weight *= (damped / np.sqrt(np.maximum(np.bincount(text, weight**2, found.n_texts), 1e-9)))[text]
        length = np.sqrt(np.bincount(row, telling**2, found.n_texts) + damped**2)
        rows = np.concatenate([row, text[known]])
        order = np.argsort(rows, kind="stable")
        return Vectors(np.searchsorted(rows[order], np.arange(found.n_texts + 1)), np.concatenate([term, len(self.terms.names) + at[known]])[order],
                       (np.concatenate([telling, weight[known]]) / length[rows])[order])


def telling_terms(examples: DataFrame) -> Terms:
    """The terms most over-represented in toxic examples, by log-likelihood ratio."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for first, data, offsets in text_blocks(batch.column("text")):
                words = Words(data, offsets, ALPHANUMERIC, lower=True)
                found = list(features(words))
                hashes, text = np.concatenate([h for _, h in found]), words.text[np.concatenate([w for w, _ in found])]
                order = np.lexsort((text, hashes))
                hashes, text = hashes[order], text[order]
                once = np.ones(len(hashes), bool)
                once[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
                term, inverse = np.unique(hashes[once], return_inverse=True)
                toxic = np.bincount(inverse, labels[first + text[once]], len(term)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signed(term)), pa.array(np.bincount(inverse, minlength=len(term)), pa.int64()), pa.array(toxic)], names=["term", "n", "toxic"])

    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not toxic or toxic == n:
        return Terms(np.zeros(0, np.uint64), [], np.zeros(0))
    counts = map_batches(examples.select("text", "label"), count, "term long, n long, toxic long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    # Log-likelihood ratio of the 2 x 2 table of term and label.
    share, hits, others = F.col("n") / n, F.col("toxic"), F.col("n") - F.col("toxic")
    cells = [(hits, toxic * share), (others, (n - toxic) * share), (toxic - hits, toxic * (1 - share)), (n - toxic - others, (n - toxic) * (1 - share))]
    g2 = sum((F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))
    best = counts.where(hits > toxic * share).withColumn("g2", g2).where(F.col("g2") >= LEAST_G2).orderBy(F.desc("g2"), "term").limit(2 * MAX_TERMS).collect()
    seen = _contexts(examples, {r.term for r in best})
    best = sorted([r for r in best if 2 * seen[r.term].contexts > r.n][:MAX_TERMS], key=lambda r: r.term % 2**64)
    raised = [(r.toxic / r.n - toxic / n) / (1 - toxic / n) for r in best]
    return Terms(np.array([r.term % 2**64 for r in best], np.uint64), [seen[r.term].name for r in best],
                 np.array([(np.log((1 + n) / (1 + r.n)) + 1) * up**2 for r, up in zip(best, raised, strict=True)]))


def _contexts(examples: DataFrame, terms: set[int]) -> dict[int, Row]:
    """The text of each term, and in how many different pairs of neighbouring words it occurs.

    Copies of one toxic document repeat all of its words between the same
    neighbours; a word that is toxic itself turns up between ever new ones.
    """
    wanted = np.array(sorted(terms), np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                words = Words(data, offsets, ALPHANUMERIC, lower=True)
                whole = words.hashes()
                around = np.concatenate([whole[-1:], whole, whole[:1]])
                for most, (word, hashes) in zip((None, *BEGINNINGS), features(words), strict=True):
                    hit = np.flatnonzero(np.isin(signed(hashes), wanted))
                    at = word[hit]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(signed(hashes[hit])), pa.array(signed(mix(around[at] + around[at + 2]))),
                        pa.array([words.word(i)[:most].decode(errors="ignore") for i in at], pa.string())], names=["term", "context", "name"])

    if not terms:
        return {}
    pairs = map_batches(examples.select("text"), find, "term long, context long, name string").groupBy("term", "context").agg(F.first("name").alias("name"))
    return {r.term: r for r in pairs.groupBy("term").agg(F.count("*").alias("contexts"), F.first("name").alias("name")).collect()}


def _spans(first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to its ``after``, one stretch behind the other."""
    size = after - first
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class BlockMaxIndex:
    """Labelled examples by dimension, in blocks of ``BLOCK``.

    ``entry`` and ``weight`` are the postings by dimension and entry; dimension ``t`` has
    ``first[t]:first[t + 1]``.  What else a search needs is worked out from them where it runs.
    """

    def __init__(self, space: Space, first: np.ndarray, entry: np.ndarray, weight: np.ndarray, ids: list, labels: np.ndarray):
        self.space, self.first, self.entry, self.weight = space, first, entry, weight
        self.ids, self.toxic = ids, labels.astype(float)
        self.base = float(np.mean(labels)) if len(labels) else 0.0
        self.blocks = -(-len(ids) // BLOCK)

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of the common dimensions (-1 for others), and their weights for every entry."""
        n = np.diff(self.first)
        chosen = np.flatnonzero(n > COMMON * len(self.ids))
        row = np.full(len(n), -1)
        row[chosen] = np.arange(len(chosen))
        full = np.zeros((len(chosen), self.blocks * BLOCK), np.float32)
        for values, t in zip(full, chosen, strict=True):
            mine = slice(self.first[t], self.first[t + 1])
            values[self.entry[mine]] = self.weight[mine]
        return row, full

    @cached_property
    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The postings of one dimension in one block are a cell: first cell of each dimension; start, block and largest weight of each cell."""
        block = self.entry // BLOCK
        new = np.ones(len(block), bool)
        new[1:] = block[1:] != block[:-1]
        new[self.first[:-1][self.first[:-1] < len(new)]] = True
        begin = np.flatnonzero(new)
        largest = np.maximum.reduceat(self.weight, begin) if len(begin) else self.weight
        return np.searchsorted(begin, self.first), np.append(begin, len(block)), block[begin], largest

    def nearest(self, rows: Vectors) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every text the nearest ``NEIGHBOURS`` entries that share a dimension, and their ties, with their cosines."""
        row, full = self.common
        for start in range(0, len(rows.first) - 1, TEXTS):
            first = rows.first[start:start + TEXTS + 1]
            term, weight = rows.term[first[0]:first[-1]], rows.weight[first[0]:first[-1]]
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            often = row[term] >= 0
            asked = np.zeros((len(first) - 1, len(full)), np.float32)
            asked[text[often], row[term[often]]] = weight[often]
            known = (asked @ full).reshape(len(asked), self.blocks, BLOCK)
            tops = known.max(2)
            first = np.searchsorted(text[~often], np.arange(len(asked) + 1))
            term, weight = term[~often], weight[~often]
            for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                yield self._nearest(known[i], tops[i], term[a:b], weight[a:b])

    def _nearest(self, known: np.ndarray, tops: np.ndarray, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, begin, block, largest = self.cells
        cell, by = _spans(first[term], first[term + 1]), np.repeat(weight, first[term + 1] - first[term])
        bounds = tops + np.bincount(block[cell], by * largest[cell], self.blocks)
        # As many blocks as neighbours are wanted hold an entry this near.
        least = np.partition(tops, -NEIGHBOURS)[-NEIGHBOURS] if self.blocks >= NEIGHBOURS else 0.0
        opened = np.flatnonzero((bounds >= least - TIED) & (bounds > 0))
        if 4 * len(opened) > self.blocks:  # whole dimensions are read faster than many single cells
            opened, begins, ends, by = np.arange(self.blocks), self.first[term], self.first[term + 1], weight
        else:
            wanted = np.zeros(self.blocks, bool)
            wanted[opened] = True
            hit = np.flatnonzero(wanted[block[cell]])
            begins, ends, by = begin[cell[hit]], begin[cell[hit] + 1], by[hit]
        at = _spans(begins, ends)
        rest = np.bincount(self.entry[at], np.repeat(by, ends - begins) * self.weight[at], known.size).reshape(known.shape)
        cosine = (known + rest if len(opened) == self.blocks else known[opened] + rest[opened]).ravel()
        if len(cosine) > NEIGHBOURS:
            least = np.partition(cosine, -NEIGHBOURS)[-NEIGHBOURS]
        near = np.flatnonzero((cosine >= least - TIED) & (cosine > 0))
        near = near[np.lexsort((near, -cosine[near]))]
        return opened[near // BLOCK] * BLOCK + near % BLOCK, cosine[near]

    def scores(self, rows: Vectors) -> Iterator[tuple[float, list]]:
        """Toxicity of every text from 0 to 1, and the ids of up to three of its nearest toxic examples."""
        if not self.ids:
            yield from ((0.0, []) for _ in rows.first[1:])
            return
        for entry, cosine in self.nearest(rows):
            if not len(entry):
                yield self.base, []
                continue
            votes = 1 / (1.01 - np.minimum(cosine, 1))
            prior = PRIOR_VOTES * votes.mean()
            yield (float((votes @ self.toxic[entry] + prior * self.base) / (votes.sum() + prior)),
                   [self.ids[e] for e in entry[self.toxic[entry] > 0][:3]])


def build_index(docs: DataFrame, labels: DataFrame, usable: Column, sample_rows: int = SAMPLE_ROWS, text: str = "text") -> BlockMaxIndex:
    """Index at most ``sample_rows`` labelled documents for which ``usable`` holds.

    Tasks count, weigh and sort; the driver only receives finished postings.
    """
    spark = docs.sparkSession
    examples = labelled_sample(docs, labels, "toxic", usable, sample_rows, text=text)
    terms = telling_terms(examples)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        blocks = list(counts(batch.column("text"), terms))
        return {name: pa.chunked_array([_lists(getattr(block, part), block.n_texts, value) for block in blocks], pa.list_(kind)).combine_chunks()
                for name, part, value, kind in COUNTED}

    counted = add_columns(examples.withColumn("row", F.monotonically_increasing_id()), compute,
                          "term array<long>, term_n array<int>, word array<long>, word_n array<int>", keep=["row", "id", "label"])
    path = fresh_path(spark, "toxicity_index")
    counted = write_table(counted, f"{path}/examples")
    found = counted.select(F.explode("word").alias("word")).groupBy("word").agg(F.count("*").cast("int").alias("n")).toArrow()
    hashes, seen = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(hashes)
    hashes, seen = hashes[order], seen[order]
    n = counted.count()
    space = Space(terms, hashes, np.log((1 + n) / (1 + seen)) + 1, float(np.log(1 + n)) + 1)
    frequent = len(terms.names) + np.argsort(-seen, kind="stable")[:ALIKE]
    shared = spark.sparkContext.broadcast((space, frequent))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, frequent = shared.value
        for batch in batches:
            flat = {name: batch[name].flatten().to_numpy() for name, *_ in COUNTED}
            text_of = {name: np.repeat(np.arange(batch.num_rows), batch[name].value_lengths().to_numpy()) for name, *_ in COUNTED}
            rows = space.vectors(Counts(batch.num_rows, (text_of["term"], flat["term"], flat["term_n"]),
                                        (text_of["word"], flat["word"].view(np.uint64), flat["word_n"])))
            ends = pa.array(rows.first, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch["row"], pa.array(_alike(rows, len(space.terms.names), frequent)), pa.ListArray.from_arrays(ends, pa.array(rows.term, pa.int32())),
                pa.ListArray.from_arrays(ends, pa.array(rows.weight, pa.float32()))], names=["row", "alike", "dimension", "weight"])

    vectors = write_table(map_batches(counted.drop("id", "label"), weigh, "row long, alike long, dimension array<int>, weight array<float>"),
                          f"{path}/vectors")
    shared.destroy()
    entries = vectors.select("row", "alike").join(counted.select("row", "id", "label"), "row").orderBy("alike", "id", "row").select("row", "id", "label").toArrow()
    numbers = spark.createDataFrame(pa.table({"row": entries["row"], "entry": pa.array(np.arange(n), pa.int32())}))
    postings = vectors.join(F.broadcast(numbers), "row").select("entry", F.explode(F.arrays_zip("dimension", "weight")).alias("p")).select(
        "p.dimension", "entry", "p.weight").orderBy("dimension", "entry").toArrow()
    Paths(spark).delete(path)  # made above, and all in the index now
    first = np.searchsorted(postings["dimension"].to_numpy(), np.arange(len(terms.names) + len(hashes) + 1))
    return BlockMaxIndex(space, first, postings["entry"].to_numpy(), postings["weight"].to_numpy(), entries["id"].to_pylist(), entries["label"].to_numpy())


def _alike(rows: Vectors, telling: int, frequent: np.ndarray) -> np.ndarray:
    """A number by which like texts sort together, which keeps the bounds of blocks low: by telling terms, then by common words."""
    n = len(rows.first) - 1
    row = np.repeat(np.arange(n), np.diff(rows.first))
    first = np.full(n, telling)
    np.minimum.at(first, row, np.minimum(rows.term, telling))
    for term in frequent:
        has = np.zeros(n, np.int64)
        has[row[rows.term == term]] = 1
        first = 2 * first + has
    return first


# Columns that carry counts to the index: name, field of Counts, its part, and type.
COUNTED = [("term", "telling", 1, pa.int64()), ("term_n", "telling", 2, pa.int32()), ("word", "words", 1, pa.int64()), ("word_n", "words", 2, pa.int32())]


def _lists(found: tuple[np.ndarray, ...], n_texts: int, part: int) -> pa.Array:
    """One part of the counts as a list for each text."""
    values = signed(found[part]) if found[part].dtype == np.uint64 else found[part]
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(found[0], np.arange(n_texts + 1)), pa.int32()), pa.array(values, pa.int64() if part == 1 else pa.int32()))


def score_toxicity(docs: DataFrame, index: BlockMaxIndex, text: str = "text", prefix: str = "", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity``, the telling terms in the text and the ids of near toxic examples, names led by ``prefix``."""
    shipped = docs.sparkSession.sparkContext.broadcast(index)
    names = [prefix + n for n in ("toxicity", "toxic_terms", "toxic_examples")]

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        index = shipped.value
        terms, scores, telling, near = index.space.terms, [], [], []
        for found in counts(batch.column(text), terms):
            rows = index.space.vectors(found)
            for a, b, (score, examples) in zip(rows.first[:-1], rows.first[1:], index.scores(rows), strict=True):
                scores.append(score)
                near.append([str(e) for e in examples])
                telling.append([terms.names[t] for t in rows.term[a:b][rows.term[a:b] < len(terms.names)]])
        return dict(zip(names, (pa.array(scores, pa.float64()), pa.array(telling, pa.list_(pa.string())), pa.array(near, pa.list_(pa.string()))), strict=True))

    return add_columns(docs, compute, "`{}` double, `{}` array<string>, `{}` array<string>".format(*names), keep)


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with their own columns; all usable labels are learned from."""
    prefix = free_prefix(docs)
    scored = score_toxicity(docs, build_index(docs, labels, F.lit(True), text=text), text, prefix)
    return scored.where(F.col(prefix + "toxicity") < threshold).select(*docs.columns)
