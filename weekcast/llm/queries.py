"""The operators of this package over the tables of a folder, with their production settings.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds
``documents.parquet``, ``benchmark.parquet``, ``labels.parquet`` and
``pages.parquet``, reads whole tables and returns one row per document (or page).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm import (class_lm, decontamination, disclosure, exact_search, merkle, mixing, near_duplicates, quality_ratio, ranked_search,
                          repeated_text, token_counts, toxicity, url_filter)
from weekcast.llm.url_filter import Rule


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which benchmark items each document quotes, and how many of its words lie in quotes of ten words."""
    hits = decontamination.benchmark_hits(
        _read(spark, base_dir, "documents").select("doc_id", "text"), _read(spark, base_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.expr("aggregate(hit_spans, 0L, (n, s) -> n + s.after - s.first)")
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


# Address rules of the page crawl.
PAGE_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the words in it."""
    return url_filter.judge_urls(_read(spark, base_dir, "pages").select("page_id", "url"), PAGE_RULES).drop("url")


# Tokenizer of the token counts, looked up in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document, and whether they overflow a training context."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        counts = token_counts.count_tokens(_read(spark, base_dir, "documents"), f.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents to keep: long enough, not mostly repetition, and closer to trusted text than a threshold."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    model = quality_ratio.fit(docs, _read(spark, base_dir, "labels"), eligible=~failed)
    return quality_ratio.score_quality(docs, model, keep=["doc_id"]).withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("good")).alias("kept"), "quality_score")


TOXIC_FROM = 0.3


def held_out(parts: int, part: int = 2) -> Column:
    """Whether a document's labels or text are kept from training: one part in ``parts``, by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document by its nearest labelled examples; a quarter of the labels stays unused for testing."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    index = toxicity.build_index(docs, _read(spark, base_dir, "labels"), ~held_out(4))
    return toxicity.score_toxicity(docs, index, keep=["doc_id"]).select(
        "doc_id", held_out(4).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_terms", "toxic_examples")


SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def repeating_weights(sources: list[str | None]) -> list[float]:
    """The fixed weights in turn, one for each source."""
    return [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(sources))]


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs, repeating_weights).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, linked from a similarity of 85 percent."""
    found = near_duplicates.near_duplicates(_read(spark, base_dir, "documents"), shingle=3, similarity=85)
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data, and terms that give it away."""
    found = disclosure.find_personal_data(_read(spark, base_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *(count(kind) for kind in disclosure.PATTERNS), F.sha2(listed(F.col("personal")), 256).alias("base_sha256"),
                        listed(F.concat("personal", "revealing")).alias("spans"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of each document under a class-based model; a seventh of the documents isn't trained on."""
    scores = class_lm.score_texts(_read(spark, base_dir, "documents"), ~held_out(7))
    return scores.withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses when every 400-byte string that occurs elsewhere is removed."""
    cut = repeated_text.remove_repeats(_read(spark, base_dir, "documents").select("doc_id", "text"))
    removed = F.expr("aggregate(spans, 0L, (n, s) -> n + s.after - s.start)")
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept_text", 256).alias("kept_sha256"), "spans")


MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A proof for every document that it belongs to the dataset, tried out with a changed length in every seventh."""
    docs = _read(spark, base_dir, "documents").select(*MANIFEST_COLUMNS)
    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    altered = merkle.row_hash(*(F.col(c) + 1 if c == "n_chars" else F.col(c) for c in MANIFEST_COLUMNS))
    manifest = merkle.build_manifest(docs.withColumn("altered", F.when(changed, altered)), merkle.row_hash(*map(F.col, MANIFEST_COLUMNS)),
                                     group="lang", order="doc_id", keep=["doc_id", "altered"])
    folded = merkle.fold_proof(F.coalesce("altered", "leaf"), "proof")
    return manifest.withColumn("folded_root", folded).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.joined_proof("proof"), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item's words best."""
    return ranked_search.rank_documents(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"), k=10)


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = _read(spark, base_dir, "embeddings").select("vec_id", exact_search.whole_parts("embedding", 256).alias("vector"))
    found = exact_search.search(exact_search.build_index(vectors, "vec_id", "vector"), vectors.where("vec_id % 50 = 0"), 5, "vec_id", "vector")
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
