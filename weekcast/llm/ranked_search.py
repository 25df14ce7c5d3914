"""Ranked lexical search: the best documents for every query text, by whole-number term weights.

Only words of the queries matter for a score, so each document is cut down to how often
it holds them.  Documents that are equal in this, and in their length measure, form a
class: the grouping hashes the classes and compares their whole content.  Each class is
scored once, with its smallest document id deciding ties, and only the members of the
best classes are looked up again, smallest ids first.

Queries are taken in slices of bounded text, whose words every task holds.  A word is
known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.llm.frames import add_columns, map_batches
from weekcast.llm.searching import NOBODY, Best, slices
from weekcast.llm.words import ALPHANUMERIC, Words, text_blocks
from weekcast.session import fresh_path
from weekcast.sources.stored import write_table

QUERY_BYTES = 4 << 20
SUMS = 1 << 21  # scores, and parts of scores, held at a time
BAG = ["measure", "terms", "times"]


@dataclass
class _QueryWords:
    """The words of some queries, ascending by hash, and which queries hold each how often."""

    hashes: np.ndarray
    first: np.ndarray  # where each word's queries start in the next two
    query: np.ndarray
    repeats: np.ndarray
    n_queries: int

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> "_QueryWords":
        hashes, query = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, data, offsets in text_blocks(texts):
            words = Words(data, offsets, ALPHANUMERIC, lower=True)
            hashes.append(words.hashes())
            query.append(words.text + first)
        distinct, term = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs, repeats = np.unique(term * len(texts) + np.concatenate(query), return_counts=True)
        first = np.searchsorted(pairs, np.arange(len(distinct) + 1) * len(texts))
        return cls(distinct, first, pairs % max(len(texts), 1), repeats, len(texts))

    def count(self, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        """Length of each document in words, and the query words in it with their numbers."""
        n_words, sizes, terms, times = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, data, offsets in text_blocks(batch["text"]):
            words = Words(data, offsets, ALPHANUMERIC, lower=True)
            hashes = words.hashes()
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[at] == hashes
            pairs, n = np.unique(words.text[known] * len(self.hashes) + at[known], return_counts=True)
            n_words.append(np.diff(words.first))
            sizes.append(np.bincount(pairs // len(self.hashes), minlength=words.n_texts))
            terms.append(pairs % len(self.hashes))
            times.append(n)
        ends = pa.array(np.concatenate([[0], *sizes]).cumsum(), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(v), pa.int32())) for v in (terms, times)]
        return {"n_words": pa.array(np.concatenate([np.zeros(0, np.int64), *n_words]), pa.int64()), "terms": lists[0], "times": lists[1]}

    def score(self, batches: Iterator[pa.RecordBatch], weights: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
        """The best classes of a part of all classes for every query."""
        best = Best(self.n_queries, k)
        for batch in batches:
            size = batch["terms"].value_lengths().to_numpy()
            row = np.repeat(np.arange(len(size)), size)
            term, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            measure, smallest, ref = (batch[c].to_numpy() for c in ("measure", "smallest", "class"))
            part = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * measure[row]))
            fan = self.first[term + 1] - self.first[term]
            work = np.concatenate([[0], np.cumsum(np.bincount(row, fan, len(size)) + self.n_queries)])
            start = 0
            while start < len(size):
                stop = max(start + 1, int(np.searchsorted(work, work[start] + SUMS, "right")) - 1)
                mine = slice(*np.searchsorted(row, [start, stop]))
                n = fan[mine]
                at = np.arange(n.sum()) - np.repeat(n.cumsum() - n, n) + np.repeat(self.first[term[mine]], n)
                scores = np.zeros((stop - start) * self.n_queries, np.int64)
                np.add.at(scores, np.repeat(row[mine] - start, n) * self.n_queries + self.query[at], np.repeat(part[mine], n) * self.repeats[at])
                scores = scores.reshape(stop - start, self.n_queries)
                found, query = np.nonzero(scores >= np.maximum(best.score[:, -1], 1))
                score, found = scores[found, query], found + start
                new = best.admits(query, score, smallest[found])
                best.add(query[new], score[new], smallest[found][new], ref[found][new])
                start = stop
        query, score, smallest, ref = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score), pa.array(smallest), pa.array(ref)], names=["query", "score", "smallest", "class"])


def _first(df: DataFrame, k: int, by: list[str], *order) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents with a score above 0 for every query: (query_id, rank, doc_id, score).

    Equal scores go to the smaller document id, documents without an id last.  Null and
    empty texts hold no words.  Equal query rows count as one; a query without words, or
    whose words no document holds, returns nothing.  A repeated document row is a
    document of its own.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    queries = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).alias("text")).where("text IS NOT NULL").distinct()
    out = []
    for part in slices(queries, F.octet_length("text"), QUERY_BYTES, F.struct("query_id", "text")):
        asked = part.toArrow()
        words = _QueryWords.of(asked["text"])
        if len(words.hashes):
            out.append(_rank_slice(docs, asked, words, k))
    if not out:
        out = [spark.createDataFrame([], T.StructType([queries.schema["query_id"], T.StructField("rank", T.IntegerType()), docs.schema["doc_id"],
                                                       T.StructField("score", T.LongType())]))]
    found = out[0]
    for part in out[1:]:
        found = found.unionByName(part)
    return found.withColumnsRenamed({"query_id": query_id, "doc_id": doc_id})


def _rank_slice(docs: DataFrame, asked: pa.Table, words: _QueryWords, k: int) -> DataFrame:
    spark = docs.sparkSession
    path = fresh_path(spark, "ranked_search")
    shared = spark.sparkContext.broadcast(words)
    bags = write_table(add_columns(docs, lambda batch: shared.value.count(batch), "n_words long, terms array<int>, times array<int>", keep=["doc_id"]),
                       f"{path}/bags")
    n_docs, n_words = bags.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = bags.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    spread = np.zeros(len(words.hashes), np.int64)
    spread[holding["term"].to_numpy()] = holding["count"].to_numpy()
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * spread + 1))).astype(np.int64)

    bags = bags.where(F.size("terms") > 0).withColumn("measure", F.expr(f"25 + (75 * n_words * {n_docs}L) div {n_words}L")).withColumn("bag", F.xxhash64(*BAG))
    smallest = F.coalesce(F.min("doc_id"), F.lit(NOBODY - 1)).alias("smallest")
    classes = write_table(bags.groupBy("bag", *BAG).agg(smallest).withColumn("class", F.monotonically_increasing_id()), f"{path}/classes")
    scored = map_batches(classes.drop("bag"), lambda batches: shared.value.score(batches, weights, k), "query long, score long, smallest long, class long")
    winners = write_table(_first(scored, k, ["query"], F.desc("score"), "smallest").drop("rank", "smallest"), f"{path}/winners")

    # At most k classes for each query, and k members of each class, are left from here on.
    chosen = classes.join(F.broadcast(winners.select("class").distinct()), "class")
    near = bags.join(F.broadcast(chosen.select("bag").distinct()), "bag", "left_semi")
    members = _first(near, k, ["bag", *BAG], F.asc_nulls_last("doc_id")).join(chosen, ["bag", *BAG]).select("class", "doc_id")
    ids = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(asked))), "query_id": asked["query_id"]}))
    ranked = _first(members.join(winners, "class"), k, ["query"], F.desc("score"), F.asc_nulls_last("doc_id"))
    return ranked.join(F.broadcast(ids), "query").select("query_id", "rank", "doc_id", "score")
