"""A class-based bigram language model over the whole corpus.

Every word belongs to a class; a text's probability is the product of class
transitions and of each word's share of its class.  Classes come from exchange
clustering: a word moves to the class that raises the likelihood of the corpus' bigrams
most.  The most frequent words are clustered first, one after the other, together with
groups of words that end alike.  From these classes, rounds over the whole corpus then
place every word by its own neighbours, until a round gains little.  The number
of classes grows with the cube root of the vocabulary.

As the word before another one, a word counts by the class it had when the last round
began; a rare word, which no task can look up, by the class of its ending.  This is also
the class of words that the model never saw.

Counts cover every training text.  Probabilities are smoothed by adding one to each
count, with one count set aside for unknown words in each class.  Texts are words
between ASCII white space, A-Z lower-cased, and an end that counts as a token.  A null or
empty text is its end alone.  Rows are scored one by one.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.frames import map_batches
from weekcast.llm.vocabulary import TASK_WORDS, Frequent, WordTotals, add_rare_words, count_words, frequent_from, frequent_words
from weekcast.llm.words import Words, mix, per_text, signed, text_blocks
from weekcast.session import shared_root

LEAST_CLASSES = 64
ENDINGS = 256
SEEDS = 767  # words clustered one by one, or twice the number of classes
SWEEPS = 12  # at most, over the seeds
LEAST_GAIN = 0.02  # of log likelihood for each token; a round that gains less is the last
BACKOFF = 10.0
CELLS = 1 << 21  # numbers worked on at once when words are placed


class Classes(NamedTuple):
    """The class of every frequent word (``class`` in its values) and of every ending."""

    frequent: Frequent
    of_ending: np.ndarray

    def stream(self, words: Words, at: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes of all tokens, each text closed by its end (class 0), and where each word stands in them."""
        own = self.of_ending[endings(words)]
        own[found] = self.frequent.values["class"][at[found]]
        return with_ends(words, own)


class ClassModel(NamedTuple):
    """A trained model; ``words`` are all its words (word, seen, class), ``steps`` log10 probabilities by class before and class."""

    before: Classes
    frequent: Frequent
    words: DataFrame
    steps: np.ndarray
    tokens: int
    types: int
    texts: int


def with_ends(words: Words, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' values with a 0 for the end of each text, and where each word stands in them."""
    place = np.arange(len(words)) + words.text
    stream = np.zeros(len(words) + words.n_texts, values.dtype)
    stream[place] = values
    return stream, place


def endings(words: Words, at: np.ndarray | slice = slice(None)) -> np.ndarray:
    """The group of each word's last three bytes."""
    start, end = words.start[at], words.end[at]
    out = np.zeros(len(end), np.uint64)
    for k in range(1, 4):
        out = out * np.uint64(256) + np.where(end - k >= start, words.data[np.maximum(end - k, 0)], 0).astype(np.uint64)
    return (mix(out) % np.uint64(ENDINGS)).astype(np.int32)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def exchange_clusters(pairs: np.ndarray, classes: int = LEAST_CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of every unit, from how often unit j follows unit i; unit 0 keeps class 0 for itself."""
    pairs = pairs.astype(float)
    n = pairs.sum(axis=1)
    class_of = np.zeros(len(pairs), np.int64)
    order = np.argsort(-n, kind="stable")
    order = order[order > 0]
    class_of[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.zeros((len(pairs), classes))
    member[np.arange(len(pairs)), class_of] = 1
    joint, size = member.T @ pairs @ member, member.T @ n
    for _ in range(sweeps):
        moved = 0
        for u in order[n[order] > 0]:
            old, itself = class_of[u], pairs[u, u]
            after = np.bincount(class_of, pairs[u], classes)
            before = np.bincount(class_of, pairs[:, u], classes)
            after[old] -= itself
            before[old] -= itself
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= itself
            size[old] -= n[u]
            now, alone = _xlogx(joint), np.diag(joint)
            gain = (_xlogx(joint + after) - now).sum(axis=1) + (_xlogx(joint + before[:, None]) - now).sum(axis=0)
            gain += _xlogx(alone + after + before + itself) - _xlogx(alone + after) - _xlogx(alone + before) + _xlogx(alone)
            gain -= 2 * (_xlogx(size + n[u]) - _xlogx(size))
            gain[0] = -np.inf
            new = int(np.argmax(gain)) if gain.max() > gain[old] + 1e-6 else old
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += itself
            size[new] += n[u]
            class_of[u] = new
            moved += new != old
        if not moved:
            break
    return class_of


def count_pairs(docs: DataFrame, frequent: Frequent, units: int) -> np.ndarray:
    """How often each unit (the end, a seed, an ending) follows each other one; a fixed number of cells comes back."""
    shipped = docs.sparkSession.sparkContext.broadcast(frequent)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(units * units, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                words = Words(data, offsets, lower=True)
                at, found = shipped.value.find(words.hashes())
                own = units - ENDINGS + endings(words).astype(np.int64)
                seeds = np.flatnonzero(found)
                seeds = seeds[shipped.value.values["unit"][at[seeds]] > 0]
                own[seeds] = shipped.value.values["unit"][at[seeds]]
                stream, _ = with_ends(words, own)
                at, n = np.unique(np.concatenate([[0], stream[:-1]]) * units + stream, return_counts=True)
                cells[at] += n
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(cells[used])], names=["cell", "n"])

    return _grid(map_batches(docs.select("text"), step, "cell int, n long"), units)


def _grid(cells: DataFrame, size: int) -> np.ndarray:
    """Sums of (cell, n) rows as a square table."""
    rows = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    grid = np.zeros(size * size, np.int64)
    grid[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return grid.reshape(size, size)


def count_neighbours(docs: DataFrame, classes: Classes, k: int) -> DataFrame:
    """(word, cells, counts): the classes beside every word of (text) rows; the end of a text is word 0.

    A cell is (own class * 2 + side) * k + neighbour's class, with side 0 before the word and 1
    after it.  Rare words only have side 0, as they don't act as neighbours themselves.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(classes)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = WordTotals()

        def rows() -> Iterator[pa.RecordBatch]:
            if taken := totals.take():
                order = np.argsort(taken[2][:, 0])  # rows of one word stand together, which compresses well
                word, cell = taken[2][order].T
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(cell, pa.int32()), pa.array(taken[1][order])], names=["word", "cell", "n"])

        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                words = Words(data, offsets, lower=True)
                hashes = words.hashes()
                at, found = shipped.value.frequent.find(hashes)
                own, place = shipped.value.stream(words, at, found)
                word, _ = with_ends(words, hashes)
                known = place[found]
                cell = np.concatenate([own * 2 * k + np.concatenate([[0], own[:-1]]), (own[known] * 2 + 1) * k + own[known + 1]])
                word = np.concatenate([word, word[known]])
                keys, first, n = np.unique(mix(word + mix(cell.astype(np.uint64))), return_index=True, return_counts=True)
                totals.add(keys, n, np.column_stack([signed(word[first]), cell[first]]))
                if totals.size > TASK_WORDS:
                    totals.merge()
                    if totals.size > TASK_WORDS:
                        yield from rows()
        yield from rows()

    counted = map_batches(docs.select("text"), step, "word long, cell int, n long").repartition("word")
    cells = counted.groupBy("word", "cell").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("cell", "n")).alias("cells"))
    return cells.select("word", F.col("cells.cell").alias("cells"), F.col("cells.n").alias("counts"))


def best_classes(first: np.ndarray, cells: np.ndarray, n: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """The class in which each word makes the corpus likeliest while all others stay where they are.

    The cells ``first[i]:first[i + 1]`` (see ``count_neighbours``) belong to word i, and
    ``joint`` counts how often each class follows each other one.
    """
    k = len(joint)
    own, side, other = cells // (2 * k), cells // k % 2, cells % k
    at, home = np.arange(len(first) - 1), own[first[:-1]]

    def gain(table: np.ndarray, row: np.ndarray, home: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What ``n`` more add to each cell of a row of ``table``, the word itself taken out of its own first."""
        _, some, same = np.unique(row * (n.max() + 1) + n, return_index=True, return_inverse=True)
        now = table[row[some]]
        out = (_xlogx(now + n[some, None]) - _xlogx(now))[same]
        left = np.maximum(table[row, home] - n, 0)
        out[np.arange(len(n)), home] = _xlogx(left + n) - _xlogx(left)
        return out

    gains = np.add.reduceat(gain(np.concatenate([joint, joint.T]), side * k + other, own, n), first[:-1])
    for s in (0, 1):
        gains -= gain(joint.sum(axis=s)[None], np.zeros_like(at), home, np.add.reduceat(n * (side == s), first[:-1]))
    gains[:, 0] = -np.inf
    best = gains.argmax(axis=1)
    return np.where((home == 0) | (gains[at, best] <= gains[at, home] + 1e-6), home, best)


def place_words(neighbours: DataFrame, joint: np.ndarray) -> DataFrame:
    """Every word in its best class (word, n, class), and rows (cell, n) that add up to the new transitions."""
    k = len(joint)
    shipped = neighbours.sparkSession.sparkContext.broadcast(joint.astype(float))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after = np.zeros(k * k, np.int64)
        for batch in batches:
            first = np.concatenate([[0], np.cumsum(batch.column("cells").value_lengths().to_numpy())])
            cells, n = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("cells", "counts"))
            best, total, start = [], [], 0
            while start < batch.num_rows:
                end = max(start + 1, int(np.searchsorted(first, first[start] + CELLS // k, "right")) - 1)
                part = slice(first[start], first[end])
                own = first[start:end + 1] - first[start]
                found = best_classes(own, cells[part], n[part], shipped.value)
                preceded = n[part] * (cells[part] // k % 2 == 0)
                after += np.bincount(cells[part] % k * k + np.repeat(found, np.diff(own)), preceded, k * k).astype(np.int64)
                best.append(found)
                total.append(np.add.reduceat(preceded, own[:-1]))
                start = end
            if best:
                yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(np.concatenate(total)), pa.array(np.concatenate(best), pa.int32()),
                                                  pa.nulls(batch.num_rows, pa.int32())], names=names)
        used = np.flatnonzero(after)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(used), pa.int64()), pa.array(after[used]), pa.nulls(len(used), pa.int32()), pa.array(used, pa.int32())], names=names)

    names = ["word", "n", "class", "cell"]
    return map_batches(neighbours, step, "word long, n long, class int, cell int")


def likelihood(joint: np.ndarray) -> float:
    """The part of the corpus' log likelihood that depends on the classes, for each token."""
    return float(_xlogx(joint).sum() - _xlogx(joint.sum(axis=0)).sum() - _xlogx(joint.sum(axis=1)).sum()) / max(joint.sum(), 1)


def seed_classes(docs: DataFrame, frequent: Frequent, k: int) -> tuple[Classes, np.ndarray]:
    """First classes from the most frequent words and the endings of all others, and their transitions."""
    seeds = max(SEEDS, 2 * k)
    best = np.lexsort((frequent.words, -frequent.values["n"]))[:seeds]
    unit = np.zeros(len(frequent.words), np.int64)
    unit[best] = 1 + np.arange(len(best))
    pairs = count_pairs(docs, Frequent(frequent.words, {"unit": unit}), 1 + seeds + ENDINGS)
    class_of = exchange_clusters(pairs, k)
    joint = np.zeros((k, k), np.int64)
    np.add.at(joint, (class_of[:, None], class_of[None, :]), pairs)
    of_ending = np.maximum(class_of[1 + seeds:], 1)  # an ending that never occurs takes the first class
    own = np.where(unit > 0, class_of[unit], of_ending[frequent.values["attribute"]])
    return Classes(Frequent(frequent.words, {"class": own}), of_ending), joint


def fit(docs: DataFrame) -> ClassModel:
    """The model of (text) rows."""
    table = count_words(docs, "text", endings, pa.int32(), lower=True).checkpoint()
    least = frequent_from(table)
    k = max(LEAST_CLASSES, round(table.count() ** (1 / 3)))
    classes, joint = seed_classes(docs, frequent_words(table, least, "n", "attribute"), k)
    reached, gain = likelihood(joint), np.inf
    while gain > LEAST_GAIN:
        before = classes
        placed = place_words(count_neighbours(docs, before, k), joint).checkpoint()
        joint = _grid(placed.where("cell is not null"), k)
        words = placed.where("cell is null").select("word", F.col("n").alias("seen"), "class")
        frequent = frequent_words(words.where("word != 0").withColumnRenamed("seen", "n"), least, "n", "class")
        classes = Classes(Frequent(frequent.words, {"class": frequent.values["class"].astype(np.int64)}), before.of_ending)
        gain, reached = likelihood(joint) - reached, likelihood(joint)
    types = np.zeros(k, np.int64)
    for row in words.groupBy("class").count().collect():
        types[row["class"]] = row["count"]
    size = joint.sum(axis=0)
    share = (size + 1) / (size.sum() + k)
    transition = np.log10((joint + BACKOFF * share) / (joint.sum(axis=1, keepdims=True) + BACKOFF))
    return ClassModel(before, frequent, words.where(F.col("seen") < least), transition - np.log10(size + types + 1),
                      int(size.sum()), int(types.sum()), int(size[0]))


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts by a model of the rows for which ``training`` holds.

    One row (``doc_id``, training, n_tokens, n_known, train_tokens, base_score, score) for
    each row of ``docs``; ``base_score`` is that of single words without classes, smoothed
    alike.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"), training.alias("training"))
    model = fit(rows.where("training").select("text"))
    k = len(model.steps)
    shipped = docs.sparkSession.sparkContext.broadcast(model._replace(words=None))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shipped.value
        end = np.log10(m.texts + 1)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                words = Words(data, offsets, lower=True)
                hashes = words.hashes()
                at, found = m.frequent.find(hashes)
                logs = np.zeros(len(words))
                logs[found] = np.log10(m.frequent.values["n"][at[found]] + 1)
                stream, place = m.before.stream(words, at, found)
                before = np.concatenate([[0], stream[:-1]])
                own = np.zeros(len(stream), np.int64)
                own[place[found]] = m.frequent.values["class"][at[found]]
                steps = m.steps[before, own]
                rare = np.flatnonzero(~found)
                steps[place[rare]] = 0
                token_text = np.repeat(np.arange(words.n_texts), np.diff(words.first) + 1)
                # Rare words once for each text and class before them; their own class is joined later.
                cell = before[place[rare]] * k + stream[place[rare]]
                in_text = words.text[rare]
                _, each, n = np.unique(mix(hashes[rare] + mix((in_text * k * k + cell).astype(np.uint64))), return_index=True, return_counts=True)
                text = in_text[each]
                own_row = batch.slice(first, words.n_texts)
                ids = own_row.column("row").to_numpy()
                none = {t: pa.nulls(len(text), t) for t in (pa.int64(), pa.float64(), pa.bool_(), own_row.column("id").type)}
                columns = [
                    (ids, ids[text]), (own_row.column("id"), none[own_row.column("id").type]), (own_row.column("training"), none[pa.bool_()]),
                    (np.diff(words.first) + 1, none[pa.int64()]),
                    (per_text(words, found.astype(np.int64)) + (m.texts > 0), none[pa.int64()]),
                    (per_text(words, logs) + end, none[pa.float64()]),
                    (np.bincount(token_text, steps, words.n_texts), none[pa.float64()]),
                    (signed(mix(ids.astype(np.uint64))), signed(hashes[rare[each]])), (np.zeros(words.n_texts, np.int64), n),
                    (np.zeros(words.n_texts, np.int64), cell[each])]
                yield from pa.Table.from_arrays([pa.chunked_array(c) for c in columns], names=names).to_batches()

    names = ["row", "id", "training", "n_tokens", "n_known", "logs", "steps", "word", "n", "cell"]
    kind = docs.schema[doc_id].dataType.simpleString()
    parts = map_batches(rows, step, f"row long, id {kind}, training boolean, n_tokens long, n_known long, logs double, steps double, word long, n long, cell long")
    own_class = F.coalesce(F.col("class").cast("long"), F.col("cell") % k)
    known_steps = F.from_json(F.lit(json.dumps(model.steps.ravel().tolist())), "array<double>")
    sums = add_rare_words(parts, model.words, {
        "n_known": F.when(F.col("seen") > 0, 1).otherwise(0), "logs": F.log10(F.col("seen") + 1),
        "steps": F.get(known_steps, (F.col("cell") - F.col("cell") % k + own_class).cast("int"))}, ["id", "training", "n_tokens"])
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.types + 1)))
    return sums.select(F.col("id").alias(doc_id), "training", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                       base.alias("base_score"), (F.col("logs") + F.col("steps")).alias("score"))
