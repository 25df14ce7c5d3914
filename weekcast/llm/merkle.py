"""A manifest of a dataset: hash trees over its rows, and a proof for every row.

The rows of each group, in order, are the leaves of a binary hash tree; the roots of
the groups are the leaves of one more tree, whose root stands for the whole dataset.
Every two neighbours become the hash of their joined digests; a last node without a
neighbour is hashed alone.  A row's proof lists what to join at each step, so that
whoever holds the root can check one row without the others (``fold_proof``).

Rows are numbered by sorted partitions, so a group may hold most of the table.  A leaf
partition is a block of 2**block_levels neighbouring rows, or the last few.  First every block is reduced to
its top node, and the tops level by level to the roots; these few upper nodes are stored.
Then each block asks once for the nodes that its rows miss together (for a whole
subtree, the siblings of the nodes above it), derives the nodes that its rows
share, and writes out the single proofs.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.sizing import broadcast_if_small
from weekcast.session import fresh_path, ship_packages, shared_root
from weekcast.sources.stored import write_table

BLOCK_LEVELS = 13
PROOF = "array<struct<before: string, after: string>>"
_ROW_BITS = 33  # of monotonically_increasing_id, which count the rows of a partition


def row_hash(*values: Column) -> Column:
    """SHA-256 over values as text, each led by its length in bytes; a null counts as ``-``."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def joined_proof(proof: str) -> Column:
    """All digests of a proof, in order, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(*(F.coalesce(step[s], F.lit("")) for s in ("before", "after")))), "")


def fold_proof(leaf: Column, proof: str) -> Column:
    """The root that follows from a leaf and its proof."""
    def join(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(F.coalesce(step["before"], F.lit("")), node, F.coalesce(step["after"], F.lit(""))), 256)

    return F.aggregate(proof, leaf, join)


def number_rows(df: DataFrame, order: Iterable[str], name: str) -> DataFrame:
    """Store ``df`` sorted by ``order``, with each row's position in a new column.

    Only the sizes of the sorted partitions meet in one place.
    """
    order = list(order)
    shared_root(df.sparkSession)
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    rows = rows.withColumn(name, F.monotonically_increasing_id())
    part = F.shiftright(name, _ROW_BITS)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("skipped"))
    at = F.col("skipped") + F.col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    return rows.join(F.broadcast(sizes), part == F.col("part")).withColumn(name, at).drop("part", "skipped")


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]


def _levels(nodes: list[str], width: int, most: int) -> list[list[str]]:
    """The levels of a block, from its own nodes up to its top; ``width`` counts the whole tree's nodes on the first."""
    levels = [nodes]
    while width > 1 and len(levels) <= most:
        levels.append(_parents(levels[-1]))
        width = (width + 1) // 2
    return levels


def _width(level: int | Column) -> Column:
    """How many nodes a tree of ``n`` leaves has on a level."""
    level = F.lit(level) if isinstance(level, int) else level
    return F.ceil(F.col("n") / F.pow(F.lit(2.0), level)).cast("long")


def grow(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The upper nodes of the trees whose leaves are given by ``tree``, ``at``, ``n`` (leaves in the tree) and ``node``.

    Returned are (tree, n, level, at, node) from the tops of the blocks up to the roots, stored.
    """
    spark = leaves.sparkSession
    ship_packages(spark, "weekcast")
    path = fresh_path(spark, "hash_trees")
    most = leaves.agg(F.max("n")).first()[0] or 0
    upper, base = None, 0
    while upper is None or most > 1 << base:
        def reduce_block(block: pa.Table) -> pa.Table:
            block = block.sort_by("at")
            tree, n, first = (block[c][0].as_py() for c in ("tree", "n", "at"))
            levels = _levels(block["node"].to_pylist(), -(-n >> base), block_levels)
            lowest = 1 if base else len(levels) - 1  # of leaf blocks only the top; later blocks begin with stored nodes
            rows = [(base + k, (first >> k) + i, node) for k in range(lowest, len(levels)) for i, node in enumerate(levels[k])]
            level, at, node = zip(*rows)
            return pa.table({"tree": pa.array([tree] * len(rows), pa.int64()), "n": pa.array([n] * len(rows), pa.int64()),
                             "level": pa.array(level, pa.int32()), "at": pa.array(at, pa.int64()), "node": pa.array(node, pa.string())})

        block = F.shiftright("at", block_levels).alias("block")
        found = leaves.select("tree", "n", "at", "node", block).groupBy("tree", "block").applyInArrow(
            reduce_block, "tree long, n long, level int, at long, node string")
        found = write_table(found, f"{path}/{base}")
        upper = found if upper is None else upper.unionByName(found)
        base += block_levels
        leaves = found.where((F.col("level") == base) & (_width(base) > 1))
    return upper


def roots(nodes: DataFrame) -> DataFrame:
    """(tree, root) of every tree."""
    return nodes.where(_width(F.col("level")) == 1).select("tree", F.col("node").alias("root"))


def prove(leaves: DataFrame, nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` (see ``grow``, with a column ``row`` to keep) as (row, tree, node, proof), given their trees' upper nodes."""
    blocks = leaves.select("*", F.shiftright("at", block_levels).alias("block"))
    tops = nodes.where((F.col("level") == block_levels) & (_width(block_levels) > 1)).select("tree", "n", F.col("at").alias("block"))
    steps = F.explode(F.sequence(F.lit(block_levels), F.ceil(F.log2("n")).cast("int"))).alias("level")
    sibling = F.expr(f"shiftright(block, level - {block_levels}) ^ 1")
    missed = tops.select("tree", "n", "block", steps).withColumn("at", sibling).where(F.col("at") < _width(F.col("level")))
    fetched = missed.join(nodes.drop("n"), ["tree", "level", "at"]).select("tree", "block", "level", "node")
    row_type = leaves.schema["row"].dataType.simpleString()

    def write_proofs(block: pa.Table, above: pa.Table) -> pa.Table:
        n, at = block["n"][0].as_py(), block["at"].to_numpy()
        order = np.argsort(at)
        levels = _levels(block["node"].take(pa.array(order)).to_pylist(), n, block_levels)
        height = (n - 1).bit_length()
        sibling_of = dict(zip(above["level"].to_pylist(), above["node"].to_pylist()))
        pool = [node for nodes in levels for node in nodes]
        pick = np.full((len(at), height), -1)
        offset = 0
        for k in range(height):
            if k < block_levels:
                other = ((at >> k) ^ 1) - (at.min() >> k)
                pick[:, k] = np.where(other < len(levels[k]), other + offset, -1)
                offset += len(levels[k])
            elif k in sibling_of:
                pick[:, k] = len(pool)
                pool.append(sibling_of[k])
        after = (at[:, None] >> np.arange(height)) & 1 == 0
        digests = pa.array(pool, pa.string())
        sides = [digests.take(pa.array(pick.ravel(), mask=((pick < 0) | side).ravel())) for side in (after, ~after)]
        proof = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * height, pa.int32()), pa.StructArray.from_arrays(sides, ["before", "after"]))
        return pa.table({"row": block["row"], "tree": block["tree"], "node": block["node"], "proof": proof})

    ship_packages(leaves.sparkSession, "weekcast")
    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        write_proofs, f"row {row_type}, tree long, node string, proof {PROOF}")


def build_manifest(rows: DataFrame, leaf: Column, group: str, order: str, keep: list[str],
                   block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The columns ``keep`` of every row with its leaf, its group's root, the dataset's root and its proof.

    Leaves ascend by ``order``, then by digest, nulls first; equal rows are leaves of
    their own.  Groups ascend bytewise, null first.  An empty table gives an empty
    manifest.  Kept columns named like one of the results are replaced by it.
    """
    keep = [c for c in keep if c.lower() not in ("leaf", "subroot", "root", "proof")]
    stored = write_table(rows.select(F.struct(*keep).alias("row"), F.col(group).alias("grp"), F.col(order).alias("ord"),
                                     leaf.alias("node")), fresh_path(rows.sparkSession, "leaves"))
    leaves = number_rows(stored, ["grp", "ord", "node"], "position")
    groups = number_rows(leaves.groupBy("grp").agg(F.min("position").alias("first"), F.count("*").alias("n")), ["grp"], "tree")
    named = groups.select(F.col("grp").alias("of"), "first", "n", "tree")
    leaves = leaves.join(broadcast_if_small(named), F.col("grp").eqNullSafe(F.col("of"))).select(
        "row", "tree", "n", (F.col("position") - F.col("first")).alias("at"), "node")
    nodes = grow(leaves, block_levels)

    n_groups = groups.count()
    subroots = roots(nodes).select(F.struct("tree").alias("row"), F.lit(0).cast("long").alias("tree"), F.lit(n_groups).cast("long").alias("n"),
                                   F.col("tree").alias("at"), F.col("root").alias("node"))
    top = grow(subroots, block_levels)
    above = prove(subroots, top, block_levels).join(F.broadcast(roots(top)), "tree").select(
        F.col("row.tree").alias("tree"), F.col("node").alias("subroot"), "root", F.col("proof").alias("rest"))
    above = write_table(above, fresh_path(rows.sparkSession, "group_proofs"))
    return prove(leaves, nodes, block_levels).join(broadcast_if_small(above), "tree").select(
        *(F.col("row")[c].alias(c) for c in keep), F.col("node").alias("leaf"), "subroot", "root", F.concat("proof", "rest").alias("proof"))
