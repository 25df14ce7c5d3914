"""The manifest and the two searches against plain Python over small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from corpora import DOCS, odd_rows, prose
from weekcast.llm import exact_search, merkle, ranked_search


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def leaf_of(doc_id: int | None, text: str | None) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))


def manifest_of(spark, rows, block_levels=13):
    docs = spark.createDataFrame(rows, DOCS).withColumn("root", F.lit("clash"))
    return merkle.build_manifest(docs, merkle.row_hash(F.col("doc_id"), F.col("text")), "source", "doc_id", ["doc_id", "text", "root"], block_levels)


@pytest.mark.parametrize("block_levels", [1, 3, 13])
def test_manifest_of_many_blocks_and_odd_rows(spark, block_levels):
    rows = odd_rows() + [(100 + i, f"text {i}", "big") for i in range(77)] + [(300, "alone", "one")]
    groups = defaultdict(list)
    for doc_id, text, source in rows:
        groups[source].append((doc_id is not None, doc_id or 0, leaf_of(doc_id, text)))
    names = sorted(groups, key=lambda s: (s is not None, s or ""))
    subroots = {s: tree_root([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root = tree_root([subroots[s] for s in names])

    found = manifest_of(spark, rows, block_levels).withColumn("folded", merkle.fold_proof(F.col("leaf"), "proof")).withColumn(
        "forged", merkle.fold_proof(F.sha2(F.lit("forged"), 256), "proof")).collect()
    assert Counter(r["leaf"] for r in found) == Counter(leaf_of(d, t) for d, t, _ in rows)
    assert {r["subroot"] for r in found} == set(subroots.values())
    assert all(r["root"] == r["folded"] == root != r["forged"] for r in found)
    sides = [(step["before"], step["after"]) for r in found for step in r["proof"]]
    assert all(not (before and after) for before, after in sides)


def test_manifest_of_one_row_and_of_none(spark):
    only = manifest_of(spark, [(1, "a", None)]).collect()
    assert [(r["root"], r["proof"]) for r in only] == [(leaf_of(1, "a"), [])]
    assert manifest_of(spark, []).count() == 0


TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranking(docs, queries, k):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text, _ in docs]
    n_docs, n_words = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    out = []
    for query_id, text in set(queries):
        scores = []
        for doc_id, bag in bags:
            if bag:
                m = 25 + 75 * sum(bag.values()) * n_docs // n_words
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                            for t in terms(text) if t in bag)
                scores += [(-score, doc_id is None, doc_id or 0)] * (score > 0)
        out += [(query_id, rank, None if no_id else doc_id, -score) for rank, (score, no_id, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


@pytest.mark.parametrize("query_bytes", [4 << 20, 200])
def test_ranking_with_copies_ties_and_odd_texts(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    docs = odd_rows() + [(500 - i, "kalo copies of one text", "hot") for i in range(60)] + [(600 + i, prose(i, 40), "a") for i in range(30)]
    queries = [(1, "Kalo, kalo MERI of copies"), (2, prose(5, 30)), (2, prose(5, 30)), (3, None), (4, ""), (5, "nowhere"), (None, "東京 naïve 東京"), (6, "same twice")]
    found = ranked_search.rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == ranking(docs, queries, 7)


def test_ranking_of_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b", "s")], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.where("false"), queries).count() == 0
    assert ranked_search.rank_documents(docs, queries.where("false")).columns == ["item_id", "rank", "doc_id", "score"]


def vectors_of(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, pivot string")
    return table.select("vec_id", "pivot", exact_search.whole_parts("embedding", 256).alias("vector"))


def nearest(rows, k):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query_id in {i for i, _ in whole if i % 5 == 0}:
        query = min(v for i, v in whole if i == query_id)
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in whole if i != query_id)
        out += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return Counter(out)


@pytest.mark.parametrize("size", [1.0, 1e4, 3e5])
def test_vector_search_with_copies_and_odd_vectors(spark, monkeypatch, size):
    monkeypatch.setattr(exact_search, "QUERY_BYTES", 4000)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, size) for _ in range(8)], "x") for i in range(300)]
    rows += [(1000 + i, rows[7][1], "copy") for i in range(200)]  # a large group of equal vectors
    rows += [(2000 + i, [x + rng.random() / 50 for x in rows[9][1]], "near") for i in range(40)]
    rows += [(5, rows[6][1], "repeated id"), (3000, None, "x"), (3005, [], "x"), (3010, [1.0, None], "x"), (3015, [math.nan, 1.0], "x"),
             (3020, [math.inf], "x"), (None, [1.0] * 8, "x"), (3025, [0.5, -0.5], "short"), (3030, [0.0] * 8, "zero")]
    vectors = vectors_of(spark, rows)
    found = exact_search.search(exact_search.build_index(vectors, "vec_id", "vector"), vectors.where("vec_id % 5 = 0"), 4, "vec_id", "vector")
    assert Counter(map(tuple, found.collect())) == nearest(rows, 4)


def test_vector_search_of_few_and_no_rows(spark):
    few = vectors_of(spark, [(5, [1.0, 2.0], "x"), (6, [1.0], "x")])
    index = exact_search.build_index(few, "vec_id", "vector")
    assert [tuple(r) for r in exact_search.search(index, few.where("vec_id = 5"), 3, "vec_id", "vector").collect()] == [(5, 1, 6, 65536)]
    none = few.where("false")
    assert exact_search.search(exact_search.build_index(none, "vec_id", "vector"), none, 3, "vec_id", "vector").count() == 0
