"""Decontamination, token counts, quality signals and language-model scores against plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from corpora import DOCS, odd_rows, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weekcast.llm import class_lm, decontamination, quality_ratio, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS)


def expected_hits(text, items, window=10):
    words, hit, found = PLAIN.findall((text or "").translate(LOWER)), set(), set()
    for item, item_text in items:
        pattern = PLAIN.findall((item_text or "").translate(LOWER))
        n = min(window, len(pattern))
        for i in range(len(pattern) - n + 1 if n else 0):
            for j in range(len(words) - n + 1):
                if words[j:j + n] == pattern[i:i + n]:
                    hit |= set(range(j, j + n))
                    found.add(item or "")
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_windows_are_found_wherever_they_stand(spark, docs, block_bytes):
    passage = " ".join(prose(2, 30_000).split(" ")[12_000:12_015])
    items = [("1", passage), ("2", "Two,   WORDS!"), ("3", None), ("4", "..."), (None, "SOLO"), ("2", "two words"), ("5", "Tokyo 東京 ünïcode")]
    rows = decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes).collect()
    assert len(rows) == len(odd_rows())
    for r in rows:
        assert (r.n_words, sum(s.after - s.first for s in r.hit_spans), r.hit_items) == expected_hits(r.text, items)


def test_clean_documents_stay_and_columns_with_taken_names_survive(spark, docs):
    clashing = docs.withColumn("hit_items", F.lit("mine")).withColumn("tmp_n_words", F.lit(1))
    bench = spark.createDataFrame([("1", "two words")], "item_id string, text string")
    left = decontamination.remove_contaminated(clashing, bench)
    assert left.columns == clashing.columns
    assert left.count() == len(odd_rows()) - 1 and {r.hit_items for r in left.collect()} == {"mine"}
    assert decontamination.remove_contaminated(docs, bench.limit(0)).count() == len(odd_rows())


def test_token_counts_equal_those_of_whole_texts(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    special = spark.createDataFrame([(20, "a<|endoftext|>b It's 12th, DON'T\u2003stop e\u0301", "a")], DOCS)
    with open(path, encoding="utf-8") as f:
        got = token_counts.count_tokens(docs.union(special), f.read()).collect()
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, _ in [*odd_rows(), *(tuple(r) for r in special.collect())]]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_rare_and_frequent_words_add_up_to_the_same_sums(spark, docs, monkeypatch):
    monkeypatch.setattr("weekcast.llm.vocabulary.frequent_from.__defaults__", (5,))
    test_token_counts_equal_those_of_whole_texts(spark, docs)


def test_quality_signals(docs):
    model = quality_ratio.RatioModel(quality_ratio.np.zeros(1 << quality_ratio.BUCKET_BITS), 0.0)
    for r in quality_ratio.score_quality(docs, model).collect():
        words = WORD.findall(r.text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")))
        assert (r.n_dup_lines, r.n_repeat_words, r.good) == (len(lines) - len(set(lines)), len(repeated), True)


def test_junk_scores_below_trusted_text(spark):
    good = [(i, prose(i, 120), 1) for i in range(60)]
    junk = [(100 + i, re.sub(r" ", "%%% ", prose(i, 120)), 0) for i in range(60)]
    docs = spark.createDataFrame(good + junk, "doc_id int, text string, quality int")
    labels = docs.select("doc_id", "quality").where("doc_id % 3 > 0")
    kept = quality_ratio.score_quality(docs, quality_ratio.fit(docs, labels)).where("good")
    assert kept.where("quality = 1").count() >= 57 and kept.where("quality = 0").count() == 0
    unlabelled = quality_ratio.fit(docs, labels.limit(0))
    assert unlabelled.threshold == 0 and quality_ratio.score_quality(docs, unlabelled).where("good").count() == 120


def test_short_trusted_texts_do_not_set_the_threshold(spark):
    rows = [(i, prose(i, 80) if i % 4 else "|| ## &&", 1) for i in range(80)] + [(100 + i, "$$ || ## && " * 20 + str(i), 0) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    loose = quality_ratio.fit(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    strict = quality_ratio.fit(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), eligible=F.col("n_words") >= 50)
    assert strict.threshold > loose.threshold


def test_every_trusted_text_counts(spark):
    """Both halves of 24,000 trusted texts, labelled once or twice, against a plain count of all of them."""
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    model = quality_ratio.fit(docs, docs.select("doc_id", F.lit(1).alias("quality")).union(docs.limit(50).select("doc_id", F.lit(1))), loss=0.2)
    rows = docs.select("text", (F.abs(F.hash("doc_id")) % 2).alias("half")).toPandas()

    def counts(texts):
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        return np.bincount(quality_ratio.gram_buckets(data, np.arange(len(texts) + 1) * 64)[1], minlength=1 << quality_ratio.BUCKET_BITS) + 1

    target, raw = counts(rows.text[rows.half == 0]), counts(rows.text)
    assert np.allclose(model.weights, np.log(target / target.sum()) - np.log(raw / raw.sum()))
    scores = quality_ratio.score_texts(quality_ratio.pa.array(rows.text[rows.half == 1]), model.weights)
    assert model.threshold == pytest.approx(np.quantile(scores, 0.2, method="lower"), abs=1e-12)


def test_class_model_scores(spark, docs):
    """Counts and single-word scores are exact; classes tell held-out text better than single words do."""
    two = [(200 + i, " ".join(w + "sk" * (i % 2) for w in prose(i, 150).split(" ")), "z") for i in range(80)]
    rows = odd_rows() + two
    got = class_lm.score_texts(spark.createDataFrame(rows, DOCS), F.coalesce(F.col("doc_id") % 5 > 0, F.lit(True))).collect()
    counts = Counter()
    tokens = [(i, [*WORD.findall((t or "").translate(LOWER)), None]) for i, t, _ in rows]
    for i, words in tokens:
        counts.update(words if i is None or i % 5 else ())
    n = sum(counts.values())
    want = [(i, len(w), sum(x in counts for x in w), n, round(sum(math.log10((counts[x] + 1) / (n + len(counts) + 1)) for x in w), 4)) for i, w in tokens]
    assert sorted([(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got], key=str) == sorted(want, key=str)
    held = [r for r in got if not r.training and (r.doc_id or 0) >= 200]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


@pytest.mark.parametrize("side", [0, 1])
def test_words_move_to_the_class_that_makes_the_corpus_likeliest(side):
    """Each word's choice equals trying every class and counting the transitions anew; neighbours keep their classes."""
    rng, k = np.random.default_rng(5), 5
    of_word = np.concatenate([[0], rng.integers(1, k, 30)])  # word 0 is the end of a text
    pairs = np.sort(rng.integers(0, 31, (2, 4000)), axis=0)
    word, beside = pairs if side else pairs[::-1]

    def transitions(classes):
        joint = np.zeros((k, k))
        np.add.at(joint, (classes[word], of_word[beside]), 1)
        return joint if side else joint.T

    cells = [Counter(((of_word[w] * 2 + side) * k + of_word[beside[word == w]]).tolist()) for w in range(31)]
    cells = {w: found for w, found in enumerate(cells) if found}
    first = np.concatenate([[0], np.cumsum([len(found) for found in cells.values()])])
    flat, n = (np.array([x for found in cells.values() for x in part(found)]) for part in (Counter.keys, Counter.values))
    got = dict(zip(cells, class_lm.best_classes(first, flat, n, transitions(of_word)), strict=True))
    assert got.pop(0, 0) == 0 and any(c != of_word[w] for w, c in got.items())
    for w, c in got.items():
        each = [class_lm.likelihood(transitions(np.where(np.arange(31) == w, x, of_word))) for x in range(1, k)]
        assert each[c - 1] >= max(each) - 1e-8


def test_every_word_has_a_class_by_its_neighbours(spark):
    """Words that stand alike share a class, however rare they are and however they end."""
    rng = np.random.default_rng(1)
    nouns, verbs = ([f"{stem}{i}{end}" for i, end in enumerate(rng.permutation(["a", "b", "c", "d"] * 300))] for stem in "xy")
    rows = [(" ".join(f"the {nouns[rng.integers(1200)]} will {verbs[rng.integers(1200)]}" for _ in range(40)),) for _ in range(200)]
    model = class_lm.fit(spark.createDataFrame(rows, "text string"))
    values = model.frequent.values["class"]
    assert len(model.frequent.words) + model.words.where("word != 0").count() == model.types - 1 == len({w for (t,) in rows for w in t.split()})
    assert (values > 0).all() and not model.words.where("word != 0 and class = 0").count()


def test_empty_corpus(spark, docs):
    none = docs.limit(0)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        assert token_counts.count_tokens(none, f.read()).count() == 0
    assert class_lm.score_texts(none, F.lit(True)).count() == 0
    assert quality_ratio.score_quality(none, quality_ratio.fit(none, none.select("doc_id", F.lit(1).alias("quality")))).count() == 0
