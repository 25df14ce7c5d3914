"""Mixing sources to target weights, and dealing the mix to output shards.

Every source's documents are permuted by a hash and cut into blocks; a source's
share of the mix is a number of block draws that walks round its blocks, once per
repetition, and ends inside one block where the target is reached.  A splitting tree
deals the draws to shards: each node splits the draws left to it, source by source,
between its two halves with a multivariate hypergeometric draw, so every shard holds
the same number of blocks and a random share of each source, and all quotas come out
exactly.  A shard's task walks down its own path with the nodes' seeds; no task and
not the driver ever holds the whole deal.

The same rows give the same mix.  Sizes are words between ASCII white space; a null
or empty text has size 0 and adds nothing.  Rows without a source form a source of
their own.  Rows with the same id and text are taken equally often.  The list of
sources, one row each, is held by the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.frames import free_prefix, map_batches
from weekcast.operators.sizing import broadcast_if_small

BLOCK_ROWS = 4096
SHARD_WORDS = 20_000_000
SEED = 20240229


class Share(NamedTuple):
    """What the mix takes of one source: all blocks ``rounds`` times, then those before ``edge`` (-1: none), and ``edge`` up to ``cut``."""

    source: str | None
    size: int
    target: float
    rounds: int
    edge: int
    cut: int


def targets(sizes: list[int], weights: list[float], share: float, repeats: float) -> list[float]:
    """``share`` of all sizes, split by weight; what exceeds ``repeats`` times a source goes to the others by weight."""
    left, out = share * sum(sizes), [0.0] * len(sizes)
    # The sources that fill up first are those with the least room for their weight.
    order = sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i])
    weight = sum(weights)
    for i in order:
        out[i] = min(repeats * sizes[i], left * weights[i] / weight)
        left, weight = left - out[i], max(weight - weights[i], 1e-300)
    return out


def size_in_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def plan_shares(rows: DataFrame, blocks: int, weigh: Callable[[list[str | None]], list[float]], share: float, repeats: float) -> list[Share]:
    """How much the mix takes of each source; ``rows`` has source, size, draw (the permuting hash) and block."""
    per_block = rows.groupBy("source", "block").agg(F.sum("size").alias("size")).checkpoint()
    totals = sorted(per_block.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r.source is None, r.source or ""))
    sources, sizes = [r.source for r in totals], [r["size"] for r in totals]
    wanted = targets(sizes, weigh(sources), share, repeats)
    rounds = [math.floor(t / s + 1e-9) if s else 0 for t, s in zip(wanted, sizes, strict=True)]
    rest = [max(0.0, t - r * s) for t, r, s in zip(wanted, rounds, sizes, strict=True)]
    spark = rows.sparkSession
    left = F.broadcast(spark.createDataFrame(list(zip(range(len(sources)), sources, rest, strict=True)), "number int, name string, rest double"))
    same = F.col("source").eqNullSafe(F.col("name"))
    # The first block that the rest doesn't cover as a whole, and the words before it.
    before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    edges = per_block.withColumn("before", before).join(left, same).where("rest > 0 and before + size > rest").groupBy("number", "name", "rest").agg(
        F.min(F.struct("block", "before")).alias("edge")).select("number", "name", "rest", "edge.*").collect()
    if not edges:
        return [Share(*x, -1, 0) for x in zip(sources, sizes, wanted, rounds, strict=True)]
    # In that block, hash by hash, as many documents as bring the sum nearest to the target.
    edge = F.broadcast(spark.createDataFrame([(r.number, r.name, r.block, r.rest - r.before) for r in edges], "number int, name string, edge int, rest double"))
    inside = rows.join(edge, same & (F.col("block") == F.col("edge"))).groupBy("number", "rest", "draw").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("number").orderBy("draw"))
    cuts = {r.number: r.cut for r in inside.withColumn("upto", upto).where("upto - size / 2 <= rest").groupBy("number").agg(F.max("draw").alias("cut")).collect()}
    at = {r.number: r.block for r in edges}
    return [Share(source, size, target, n, at.get(i, -1), cuts.get(i, -2**63)) for i, (source, size, target, n) in enumerate(
        zip(sources, sizes, wanted, rounds, strict=True))]


def shard_quotas(draws: np.ndarray, shards: int, shard: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """(first draw, number of draws) of every source for one shard."""
    first, low, high = np.zeros_like(draws), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        taken = int(draws.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(draws, taken, method="marginals")
        if shard < middle:
            draws, high = left, middle
        else:
            first, draws, low = first + left, draws - left, middle
    return first, draws


def _deal(rows: DataFrame, shares: list[Share], blocks: int, shards: int) -> DataFrame:
    """(number, block, shards): the shards that draw each source's blocks, in order of repetition."""
    draws = np.array([s.rounds * blocks + s.edge + 1 for s in shares], np.int64)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                first, n = shard_quotas(draws, shards, shard)
                some = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(first[some]), pa.array((first + n - 1)[some]), pa.array(np.full(len(some), shard), pa.int32())],
                                                 names=["number", "first", "last", "shard"])

    quotas = map_batches(rows.sparkSession.range(shards), walk, "number int, first long, last long, shard int")
    drawn = quotas.select("number", "shard", F.explode(F.sequence("first", "last")).alias("draw"))
    return drawn.groupBy("number", (F.col("draw") % blocks).cast("int").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("draw", "shard")))["shard"].alias("shards"))


def mix_sources(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], share: float = 1.5, repeats: float = 2.0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source", prefix: str = "") -> DataFrame:
    """``docs`` with what the mix takes of them, each new name led by ``prefix``.

    ``weigh`` gives a weight for each of the sources, which it gets by code point, null
    last.  The mix holds ``share`` times all words, and no document more than ``repeats``
    (rounded up) times.  New columns: ``size``, ``source_size``, ``target`` (both of the
    row's source, in words), ``shards`` (one entry for each time the document is taken)
    and ``draw``, a hash to order a shard by.
    """
    tmp = free_prefix(docs)
    blocks = max(1, -(-docs.count() // BLOCK_ROWS))
    draw = F.xxhash64(F.lit(SEED), doc_id, text)
    block = F.pmod(draw, F.lit(blocks)).cast("int")
    shares = plan_shares(docs.select(F.col(source).alias("source"), size_in_words(text).alias("size"), draw.alias("draw"), block.alias("block")), blocks, weigh, share, repeats)
    shards = max(1, math.ceil(sum(s.target for s in shares) / SHARD_WORDS))
    table = docs.sparkSession.createDataFrame([(i, *s) for i, s in enumerate(shares)], "number int, source string, size long, target double, rounds int, edge int, cut long")
    table = table.toDF(*(tmp + c for c in table.columns))
    dealt = broadcast_if_small(_deal(docs, shares, blocks, shards))
    dealt = dealt.toDF(tmp + "of", tmp + "block", tmp + "shards")
    marked = docs.withColumns({tmp + "draw": draw, tmp + "at": block, tmp + "words": size_in_words(text)})
    joined = marked.join(F.broadcast(table), F.col(source).eqNullSafe(F.col(tmp + "source")), "left").join(
        dealt, (F.col(tmp + "number") == F.col(tmp + "of")) & (F.col(tmp + "at") == F.col(tmp + "block")), "left")
    all_shards = F.coalesce(tmp + "shards", F.array().cast("array<int>"))
    beyond = (F.col(tmp + "at") == F.col(tmp + "edge")) & (F.col(tmp + "draw") > F.col(tmp + "cut"))
    new = {"size": F.col(tmp + "words"), "source_size": F.col(tmp + "size"), "target": F.col(tmp + "target"),
           "shards": F.when(beyond, F.slice(all_shards, F.lit(1), F.col(tmp + "rounds"))).otherwise(all_shards), "draw": F.col(tmp + "draw")}
    names = {(prefix + n).lower() for n in new}
    return joined.select(*(c for c in docs.columns if c.lower() not in names), *(c.alias(prefix + n) for n, c in new.items()))


def write_order(mixed: DataFrame, prefix: str = "") -> DataFrame:
    """One row for each time a document is taken, with its ``shard``, shuffled inside every shard."""
    shards, shard, draw = (F.col(prefix + n) for n in ("shards", "shard", "draw"))
    copies = mixed.select("*", F.posexplode(shards).alias(prefix + "copy", prefix + "shard"))
    return copies.repartition(shard).sortWithinPartitions(shard, F.xxhash64(draw, prefix + "copy")).drop(
        *(prefix + n for n in ("shards", "draw", "copy", "size", "source_size", "target")))
