"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of ``SHINGLE``-word shingles; two documents are linked when the
Jaccard similarity of their sets reaches ``SIMILARITY`` percent.  Instead of hashing
every table's key afresh, two small collections of keys are built, and each pair of
one key from either side names a table: 2 x 8 keys from 32 minhashes give the 64 tables
that plain banding would need 256 minhashes for.  A pair at the threshold is missed by
all tables about once in 14,000 times.

Documents with equal sets are one class from the start, so copies never meet in a
table.  In every table the classes that share a key are compared with the smallest one
among them, on their full sets.  Where that leaves a table with several components, its
classes are joined once more on their rarest shingles, which finds every link that is
left.  So the cost of a large group of copies grows with its size, not its square, and
no link between different texts is skipped.

Null texts and texts without words have no shingles and stay alone.  A text of fewer
words than a shingle is one shingle.  Repeated rows fall into one class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.components import connected_components
from weekcast.llm.frames import free_prefix, map_batches
from weekcast.llm.words import Words, mix, signed, text_blocks, windows
from weekcast.session import shared_root

SHINGLE = 5
SIMILARITY = 80
SIDE_KEYS = 8
KEY_HASHES = 2
FILTER_BITS = 24
PARITY_WORDS = 8
_SEEDS = np.random.default_rng(17).integers(1, 2**63, (2, 2 * SIDE_KEYS * KEY_HASHES), dtype=np.uint64)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, and where each text's begin."""
    hashes = words.hashes()
    at, shingles = windows(words, hashes, size)
    first = np.searchsorted(at, words.first)
    sets = []
    for i in range(words.n_texts):
        a, b = words.first[i], words.first[i + 1]
        if 0 < b - a < size:
            whole = np.zeros(1, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole * np.uint64(5) + h)
            sets.append(whole)
        else:
            sets.append(np.unique(shingles[first[i]:first[i + 1]]))
    sizes = np.array([len(s) for s in sets])
    return np.concatenate(sets) if sets else shingles, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def set_names(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set, equal for equal sets; the sets must not be empty."""
    return mix(np.add.reduceat(mix(sets), first[:-1]) + np.diff(first).astype(np.uint64))


def side_keys(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The keys of both collections, one row per (non-empty) set."""
    keys = np.zeros((2 * SIDE_KEYS, len(first) - 1), np.uint64)
    for k, (flip, factor) in enumerate(_SEEDS.T):
        least = np.minimum.reduceat((sets ^ flip) * (factor | np.uint64(1)), first[:-1])
        keys[k // KEY_HASHES] = mix(keys[k // KEY_HASHES] * np.uint64(3) + least)
    return keys.T


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """(id, n, class, left, right) of (id, text) rows: set size, the set's name, and the keys of both collections."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                sets, first = shingle_sets(Words(data, offsets, lower=True), size)
                n = np.diff(first)
                some = np.flatnonzero(n)
                first = np.append(first[:-1][some], len(sets))
                names = np.zeros(len(n), np.int64)
                keys = np.zeros((len(n), 2 * SIDE_KEYS), np.int64)
                if len(some):
                    names[some], keys[some] = signed(set_names(sets, first)), signed(side_keys(sets, first))
                left, right = (pa.FixedSizeListArray.from_arrays(np.ascontiguousarray(k).ravel(), SIDE_KEYS).cast(pa.list_(pa.int64()))
                               for k in (keys[:, :SIDE_KEYS], keys[:, SIDE_KEYS:]))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(n)), pa.array(n), pa.array(names, mask=n == 0), left, right],
                                                 names=["id", "n", "class", "left", "right"])

    kind = docs.schema["id"].dataType.simpleString()
    return map_batches(docs, step, f"id {kind}, n long, class long, left array<long>, right array<long>")


def _filter_words(classes: DataFrame) -> np.ndarray:
    """A bit set of fixed size in which every class of ``classes`` has its bit."""
    bit = F.shiftrightunsigned("class", 64 - FILTER_BITS)
    words = classes.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(class, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[words["at"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def full_sets(docs: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """(class, set) of the documents of ``classes``, and of a few others that pass the bit set."""
    wanted = docs.sparkSession.sparkContext.broadcast(_filter_words(classes))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                sets, first = shingle_sets(Words(data, offsets, lower=True), size)
                some = np.flatnonzero(np.diff(first))
                if not len(some):
                    continue
                first = np.append(first[:-1][some], len(sets))
                names = set_names(sets, first)
                bit = names >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero(wanted.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
                _, once = np.unique(names[hit], return_index=True)
                hit = hit[np.sort(once)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(signed(names[hit])), pa.array([signed(sets[first[i]:first[i + 1]]) for i in hit], pa.list_(pa.int64()))], names=["class", "set"])

    return map_batches(docs.select("text"), step, "class long, set array<long>").groupBy("class").agg(F.first("set").alias("set"))


def _alike(n: Column | str, m: Column | str, similarity: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(n, m) >= similarity * F.greatest(n, m)


def _confirm(pairs: DataFrame, docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    sets = full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("class")), size).checkpoint()
    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return both.select("a", "b", shared.alias("shared"), (F.size("a_set") + F.size("b_set")).alias("sizes")).where(
        100 * F.col("shared") >= similarity * (F.col("sizes") - F.col("shared"))).select("a", "b")


def _prefix_pairs(sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of different groups in (class, set, group) rows that can be similar enough.

    With all shingles in one order, rarest first, two sets can only be similar if they
    share one of their first few: as many as they may differ in, and one more.  A copy
    with many edits of its own starts with shingles that nobody else has.

    Two sets differ at least in the shingles that nobody else has, and in one more for
    each bit that differs between the parities of their other shingles.  Pairs for which
    that is too much already are never made.
    """
    shingles = sets.select("class", "group", F.size("set").alias("n"), F.explode("set").alias("shingle")).checkpoint()
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("times")).where("times > 1")
    own = Window.partitionBy("class")
    alone = F.col("n") - F.count("*").over(own)
    place = alone + F.row_number().over(own.orderBy("times", "shingle"))
    word, bit = F.shiftright("shingle", 6).bitwiseAND(PARITY_WORDS - 1), F.expr("shiftleft(1L, cast(shingle & 63 as int))")
    parity = F.array(*(F.bit_xor(F.when(word == i, bit).otherwise(0)).over(own) for i in range(PARITY_WORDS)))
    prefix = shingles.join(shared, "shingle").withColumns({"place": place, "alone": alone, "parity": parity}).where(
        F.col("place") <= F.col("n") - F.ceil(similarity * F.col("n") / 100) + 1).select(
        "shingle", "class", "group", "n", "place", "alone", "parity").checkpoint()
    other = prefix.toDF("shingle", "b", "b_group", "b_n", "b_place", "b_alone", "b_parity")
    # From their first common shingle on, both must have enough left to share.
    most = 1 + F.least(F.col("n") - F.col("place"), F.col("b_n") - F.col("b_place"))
    enough = (100 + similarity) * most >= similarity * (F.col("n") + F.col("b_n"))
    differ = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("b_parity")[i])) for i in range(PARITY_WORDS)), F.col("alone") + F.col("b_alone"))
    close = (100 + similarity) * differ <= (100 - similarity) * (F.col("n") + F.col("b_n"))
    return prefix.join(other, "shingle").where((F.col("class") < F.col("b")) & (F.col("group") != F.col("b_group")) & enough & close).select(
        F.col("class").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """(id, n, component): set size and smallest id that links reach, for each row of ``docs``."""
    shared_root(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sketches = sketch(docs, shingle).checkpoint()
    classes = sketches.where("class is not null").groupBy("class").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("left").alias("left"), F.first("right").alias("right"))
    keys = classes.select("class", "n", "right", F.posexplode("left").alias("i", "l")).select("class", "n", "i", "l", F.posexplode("right").alias("j", "r")).select(
        F.xxhash64("i", "l", "j", "r").alias("key"), "class", "n")
    hubs = keys.groupBy("key").agg(F.min(F.struct("class", "n")).alias("hub"), F.count("*").alias("members")).where("members > 1").select("key", "hub")
    members = keys.join(hubs, "key").where(F.col("class") != F.col("hub.class")).select("key", "class", "n", F.col("hub.class").alias("hub"), F.col("hub.n").alias("hub_n")).checkpoint()
    pairs = members.where(_alike("n", "hub_n", similarity)).select(F.col("hub").alias("a"), F.col("class").alias("b")).distinct()
    links = _confirm(pairs.checkpoint(), docs, shingle, similarity).checkpoint()
    groups = connected_components(links).checkpoint()

    # Members outside their hub's component may still be linked to other members.
    of_class, of_hub = groups.toDF("class", "group"), groups.toDF("hub", "hub_group")
    placed = members.join(of_class, "class", "left").join(of_hub, "hub", "left").select(
        "key", "class", F.coalesce("group", "class").alias("group"), F.coalesce("hub_group", "hub").alias("hub_group"))
    open_tables = placed.where("group <> hub_group").select("key").distinct()
    involved = placed.join(open_tables, "key").select("class", "group").distinct().checkpoint()
    sets = full_sets(docs, involved.select("class"), shingle).join(involved, "class")
    more = _prefix_pairs(sets, similarity).checkpoint()
    if not more.isEmpty():
        links = links.union(_confirm(more, docs, shingle, similarity))
        groups = connected_components(links).checkpoint()

    named = classes.select("class", "id").join(groups.toDF("class", "group"), "class").checkpoint()
    least = named.groupBy("group").agg(F.min("id").alias("component"))
    alone = sketches.where("class is not null").groupBy("class").agg(F.min("id").alias("least"))
    found = alone.join(named.join(least, "group").select("class", "component"), "class", "left").select("class", F.coalesce("component", "least").alias("component"))
    return sketches.select("id", "n", "class").join(found, "class", "left").select("id", "n", F.coalesce("component", "id").alias("component"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that repeat both its id and its text are dropped as well.  Documents without
    an id give way to any with one, and stay where their group has none.
    """
    tmp = free_prefix(docs)
    kept = near_duplicates(docs, doc_id, text, **options).where(F.col("id").eqNullSafe(F.col("component"))).groupBy(
        F.col("id").alias(tmp + "id")).agg((F.count("*") > 1).alias(tmp + "again")).checkpoint()

    def rows(ids: DataFrame) -> DataFrame:
        return docs.join(ids, F.col(doc_id).eqNullSafe(F.col(tmp + "id")), "left_semi")

    once, again = kept.where(~F.col(tmp + "again")), kept.where(tmp + "again")
    return rows(once) if again.isEmpty() else rows(once).union(rows(again).dropDuplicates([doc_id, text]))
