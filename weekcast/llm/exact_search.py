"""Exact search for the vectors with the highest inner products, over a pivot-distance index.

One extra component gives all vectors the same length, after which the highest inner
product is the smallest distance.  The index keys every vector by its nearest pivot
and its distance from it and is stored in that order, so neighbouring rows form rings
(annuli) around a pivot.  A query first searches the rings around its own position,
which gives it a score to beat.  It then leaves out each ring that the triangle
inequality proves too far away and searches the others.  Pivots come from a bounded
sample; they change the work, never the result.

Vectors that are null, or hold a null or non-finite component, and rows without an id
take no part.  Missing components of shorter vectors count as zero.  Rows are known by
their id: a query is never its own partner, one query is made per id (from its
smallest vector), and an id that several rows carry can be found several times.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.frames import map_batches
from weekcast.llm.searching import NOBODY, Best, slices
from weekcast.session import fresh_path
from weekcast.sources.stored import write_table

PIVOTS = 64
SAMPLE_ROWS = 4096
RING_ROWS = 1024
QUERY_ROWS = 1024  # queries multiplied with a ring at a time
QUERY_BYTES = 16 << 20  # queries sent to all tasks at a time
SLACK = 1e-6  # more than rounding can change a distance, as a share of the longest one


@dataclass
class PivotIndex:
    """``rows`` (pivot, distance, id, vector), stored by pivot and distance."""

    rows: DataFrame
    pivots: np.ndarray
    width: int
    longest: float  # squared length of the longest vector


def whole_parts(vector: str, scale: int) -> Column:
    """A vector's components times ``scale``, rounded down; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the extra component that brings them all to the same length."""
    return np.column_stack([x, np.sqrt(np.maximum(longest - (x * x).sum(1), 0))])


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _choose_pivots(x: np.ndarray, n: int = PIVOTS, steps: int = 8) -> np.ndarray:
    """Centres of the sample, moved a few times to the middle of what is nearest to them."""
    if not len(x):
        return np.zeros((1, x.shape[1]))
    pivots = x[np.random.default_rng(7).permutation(len(x))[:n]]
    for _ in range(steps):
        nearest = _distances(x, pivots).argmin(1)
        pivots = np.array([x[nearest == i].mean(0) if (nearest == i).any() else p for i, p in enumerate(pivots)])
    return pivots


def build_index(vectors: DataFrame, id: str, vector: str) -> PivotIndex:
    """Index all rows of ``vectors``, whose column ``vector`` holds arrays of whole numbers."""
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    width, longest = width or 0, longest or 0.0
    sample = rows.orderBy(F.xxhash64("vector"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()
    pivots = _choose_pivots(_lifted(_matrix(sample["vector"], width), longest))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = _distances(_lifted(_matrix(batch["vector"], width), longest), pivots)
            nearest = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nearest, pa.int32()), pa.array(away[np.arange(len(nearest)), nearest]), batch["id"], batch["vector"]],
                names=["pivot", "distance", "id", "vector"])

    located = map_batches(rows, locate, "pivot int, distance double, id long, vector array<bigint>")
    keys = ["pivot", "distance", "id"]
    stored = write_table(located.repartitionByRange(*keys).sortWithinPartitions(*keys), fresh_path(vectors.sparkSession, "pivot_index"))
    return PivotIndex(stored, pivots, width, longest)


class _Queries:
    """Bounded many queries, with what the triangle inequality needs to know of them."""

    def __init__(self, index: PivotIndex, table: pa.Table, k: int):
        x = _matrix(table["vector"], index.width)
        self.k, self.width = k, index.width
        self.id = table["id"].to_numpy()
        self.square = (x * x).sum(1) + index.longest
        home = _distances(_lifted(x, index.longest), index.pivots)
        self.home = home.argmin(1)
        self.home_distance = home.min(1)
        self.away = _distances(np.column_stack([x, np.zeros(len(x))]), index.pivots)
        self.nearest = self.away.min(1)
        self.slack = SLACK * (1 + self.square.max(initial=0) ** 0.5)
        self.least = np.full(len(x), -NOBODY)  # scores to reach
        # The smallest kind of number that holds every sum of products exactly.
        largest = index.longest ** 0.5 * float((x * x).sum(1).max(initial=0)) ** 0.5
        self.kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        self.x = x.astype(self.kind)

    def at_home(self, pivot: int, near: float, far: float, best: Best) -> np.ndarray:
        """Queries that lie in a ring themselves."""
        return np.flatnonzero((self.home == pivot) & (self.home_distance >= near - self.slack) & (self.home_distance <= far + self.slack))

    def in_reach(self, pivot: int, near: float, far: float, best: Best) -> np.ndarray:
        """Queries for which a ring can hold a vector that scores high enough."""
        away = self.away[:, pivot]
        gap = np.maximum(np.maximum(near - away, away - far), (away - self.nearest) / 2)
        reach = np.sqrt(np.maximum(self.square - 2.0 * np.maximum(self.least, best.score[:, -1]), 0))
        return np.flatnonzero(gap <= reach + self.slack)

    def search(self, batches: Iterator[pa.RecordBatch], choose) -> Iterator[pa.RecordBatch]:
        """The best of a part of the index, ring by ring, for the queries that ``choose`` picks for each ring."""
        best = Best(len(self.id), self.k)
        for batch in batches:
            pivot, distance, ids = (batch[c].to_numpy() for c in ("pivot", "distance", "id"))
            x = _matrix(batch["vector"], self.width).astype(self.kind)
            cuts = np.flatnonzero(np.diff(pivot)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(pivot)]):
                for ring in (slice(i, min(i + RING_ROWS, stop)) for i in range(start, stop, RING_ROWS)):
                    chosen = choose(self, pivot[start], distance[ring].min(), distance[ring].max(), best)
                    for i in range(0, len(chosen), QUERY_ROWS):
                        self._compare(chosen[i:i + QUERY_ROWS], x[ring], ids[ring], best)
        query, score, id, _ = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(self.id[query]), pa.array(id), pa.array(score)], names=["query", "id", "score"])

    def _compare(self, chosen: np.ndarray, x: np.ndarray, ids: np.ndarray, best: Best) -> None:
        scores = self.x[chosen] @ x.T
        least = np.maximum(self.least[chosen], best.score[chosen, -1]).astype(self.kind)
        query, row = np.nonzero(scores >= least[:, None])
        score, id, query = scores[query, row].astype(np.int64), ids[row], chosen[query]
        new = (id != self.id[query]) & best.admits(query, score, id)
        best.add(query[new], score[new], id[new], id[new])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(index: PivotIndex, queries: DataFrame, k: int, id: str, vector: str) -> DataFrame:
    """The ``k`` rows of the index with the highest inner product for every query: (query, rank, id, score).

    Equal scores go to the smaller id.  Queries with fewer than ``k`` partners return all.
    """
    spark = queries.sparkSession
    wanted = queries.where(F.col(id).isNotNull() & F.col(vector).isNotNull()).groupBy(F.col(id).cast("long").alias("id")).agg(F.min(vector).alias("vector"))
    found, schema = None, "query long, id long, score long"
    for part in slices(wanted, F.size("vector") * 8, QUERY_BYTES, F.col("id")):
        batch = _Queries(index, part.toArrow(), k)
        shared = spark.sparkContext.broadcast(batch)
        near = map_batches(index.rows, lambda b: shared.value.search(b, _Queries.at_home), schema)
        least = _ranked(near, k).where(F.col("rank") == k).select("query", "score").toArrow()
        order = np.argsort(batch.id)
        batch.least[order[np.searchsorted(batch.id[order], least["query"].to_numpy())]] = least["score"].to_numpy()
        informed = spark.sparkContext.broadcast(batch)
        every = map_batches(index.rows, lambda b: informed.value.search(b, _Queries.in_reach), schema)
        ranked = write_table(_ranked(every, k), fresh_path(spark, "found_vectors"))
        found = ranked if found is None else found.unionByName(ranked)
        shared.unpersist(), informed.unpersist()
    found = spark.createDataFrame([], f"{schema}, rank int") if found is None else found
    return found.select("query", "rank", "id", "score")
