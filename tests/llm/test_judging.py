"""URL verdicts, toxicity and personal data; the terms, addresses and numbers here are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from corpora import DOCS, odd_rows, prose
from pyspark.sql import functions as F

from weekcast.llm import disclosure, queries, toxicity, url_filter
from weekcast.llm.url_filter import Rule

RULES = [Rule("org", "/", "allow"), Rule("a.org", "/x/", "block"), Rule("a.org", "/x/1", "allow")]


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("https://WWW.a.org/x/2?q#f", "www.a.org", "/x/2", "a.org/x/", "block"),
    ("http://a.org/x/12", "a.org", "/x/12", "a.org/x/1", "allow"),
    ("http://porn.ba.org/", "porn.ba.org", "/", "org/", "allow"),
    ("http://free-casino.com/", "free-casino.com", "/", None, "block"),
    ("http://cheap.com/about", "cheap.com", "/about", None, "allow"),
    ("http://cheap.com/pills?cheap", "cheap.com", "/pills", None, "block"),
    ("http://essex.com/cheapside/betting1", "essex.com", "/cheapside/betting1", None, "allow"),
    ("a.org/x/2", "", "", None, "allow"), (None, "", "", None, "allow"), ("http://", "", "", None, "allow"), ("x://h?a/b", "h", "", None, "allow"),
])
def test_url_verdicts(url, host, path, rule, verdict):
    got = url_filter.UrlJudge(RULES).judge(url)
    assert (got["host"], got["path"], got["rule"], got["verdict"]) == (host, path, rule, verdict)


@pytest.mark.parametrize(("url", "verdict"), [
    ("http://free-bets.com/", "block"), ("http://ads-track.net/", "block"), ("http://adult-x.com/", "block"), ("casino.com/xxx", "block"),
    ("http://a.de/kostenlos/wetten", "block"), ("http://bank.com/loans/car-loan", "allow"), ("b.com/about", "allow"),
])
def test_inflected_and_foreign_terms_count_once_each(url, verdict):
    assert url_filter.UrlJudge([]).judge(url)["verdict"] == verdict


def test_urls_of_a_table(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x/", "mine"), (1, None, None)], "page_id int, url string, html string")
    got = url_filter.judge_urls(pages, RULES).orderBy("url").collect()
    assert [(r.html, r.verdict) for r in got] == [(None, "allow"), ("mine", "block")]
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_rules_of_the_page_crawl(spark, tmp_path):
    want = {
        "http://a.org/": ("org/", "allow"), "http://example.org/es/2": ("example.org/es/", "block"), "http://www.example.org/en/12": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"), "http://a.com/fr/casino-bets": ("com/fr/", "allow"), "http://a.com/de/": ("com/de/", "block"),
    }
    spark.createDataFrame([(1, url) for url in want], "page_id int, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = queries.page_verdicts(spark, str(tmp_path)).collect()
    assert sorted((r.rule, r.verdict) for r in got) == sorted(want.values())


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, prose(i, 80) + (f" grumpf {prose(i + 500, 5)} snarlfen{i % 9}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id int, text string, toxic int")


def test_held_out_toxic_texts_are_told_apart(labelled):
    index = toxicity.build_index(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"), F.col("doc_id") % 4 > 0)
    got = toxicity.score_toxicity(labelled.where("doc_id % 4 = 0"), index).collect()
    assert all((r.toxicity >= 0.3) == bool(r.toxic) and 0 <= r.toxicity <= 1 for r in got)
    assert any("grumpf" in r.toxic_terms for r in got)


def test_nearest_examples_equal_a_full_search(labelled):
    index = toxicity.build_index(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"), F.lit(True))
    rng, n = np.random.default_rng(3), len(index.ids)
    dense = np.zeros((n, len(index.first) - 1))
    for t, (a, b) in enumerate(zip(index.first[:-1], index.first[1:], strict=True)):
        dense[index.entry[a:b], t] = index.weight[a:b]
    assert len(index.space.words) > 100 and np.allclose((dense**2).sum(1), 1, atol=1e-5)
    texts = [np.sort(rng.choice(dense.shape[1], size, replace=False)) for size in [3] * 150 + [40] * 150]
    weights = [rng.random(len(t)) / len(t) for t in texts]
    found = index.nearest(toxicity.Vectors(np.cumsum([0, *map(len, texts)]), np.concatenate(texts), np.concatenate(weights)))
    for term, weight, (entry, near) in zip(texts, weights, found, strict=True):
        cosine = dense[:, term] @ weight
        least = np.sort(cosine)[-min(toxicity.NEIGHBOURS, n)]
        assert set(np.flatnonzero((cosine > least + 1e-5) & (cosine > 0))) <= set(entry) <= set(np.flatnonzero((cosine >= least - 1e-5) & (cosine > 0)))
        assert np.allclose(near, cosine[entry], atol=1e-5)


def test_a_copy_of_a_toxic_example_is_found_without_telling_terms(spark):
    """Every toxic text here has words of its own, so no term tells toxic texts apart."""
    rows = [(i, " ".join(f"own{i}x{k}" for k in range(20)) + " " + prose(i, 20), int(i % 10 == 0)) for i in range(200)]
    examples = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    index = toxicity.build_index(examples.select("doc_id", "text"), examples.select("doc_id", "toxic"), F.lit(True))
    got = {r.doc_id: r for r in toxicity.score_toxicity(examples, index).collect()}
    assert not any(r.toxic_terms for r in got.values())
    assert all((r.toxicity >= 0.3) == bool(r.toxic) for r in got.values())
    assert got[10].toxic_examples[0] == "10"


def test_odd_texts_and_missing_labels(spark, labelled):
    docs = spark.createDataFrame(odd_rows(), DOCS).withColumn("toxicity", F.lit("mine"))
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0), (2, 1)], "doc_id int, toxic int")
    left = toxicity.remove_toxic(docs, labels.where("doc_id = 99"))
    assert left.columns == docs.columns and left.count() == len(odd_rows())
    assert toxicity.remove_toxic(docs, labels.where("toxic = 0")).count() == len(odd_rows())
    assert toxicity.remove_toxic(docs.limit(0), labels).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


PERSONAL = [
    "ann@x.example.com_b@y.example.org, a@b @c.de x@y.z..", "é 東 1.2.3.4.5.6.7.8 and 300.1.1.1 or 0001.2.3.255", "4111 1111 1111 1111 4111-1111-1111-1112",
    "+1 (386) 555-3733 +44 +49 30 123456 78. +(1)", "1" * 5000 + "@" * 3000, "a." * 3000 + "@" + "b." * 3000 + "c", "+1" + " " * 4000, "4111111111111111@mail.example.com",
]


def test_personal_data_equals_plain_patterns(spark):
    rows = [(i, t, "a") for i, t in enumerate(PERSONAL)] + odd_rows()
    docs = spark.createDataFrame(rows, DOCS).withColumn("personal", F.lit("mine"))
    got = disclosure.find_personal_data(docs, prefix="my_").collect()
    assert len(got) == len(rows) and {r.personal for r in got} == {"mine"}
    for r in got:
        want = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, r.text or "") if valid(k, m.group())]
        assert [(s.kind, s.start, s.end) for s in r.my_personal] == want


def test_terms_that_reveal_someone_are_masked_and_others_stay(spark):
    rows = [(i, f"w{i} Quibblethorne v{i} q.thorne@mail.example.com x{i} and the rest {i}") for i in range(6)]
    rows += [(50 + i, "Dunderly wrote to d@mail.example.com as always") for i in range(6)] + [(100 + i, f"plain words {i} and the rest") for i in range(200)]
    clean = {r.doc_id: r.text for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert clean[1] == "w1  v1 [EMAIL] x1 and the rest 1"
    assert clean[50] == "Dunderly wrote to [EMAIL] as always"  # copies of one text prove nothing
    assert all(clean[i] == t for i, t in rows if i >= 100)


def test_a_fixed_phrase_in_different_documents_is_evidence(spark):
    rows = [(i, f"{prose(i, 30)} Quibblethorne q.thorne@mail.example.com wrote {prose(i + 900, 30)}") for i in range(4)]
    rows += [(100 + i, f"{prose(i + 100, 60)} wrote") for i in range(200)]
    clean = {r.doc_id: r.text for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert all(clean[i] == t.replace("Quibblethorne", "").replace("q.thorne@mail.example.com", "[EMAIL]") for i, t in rows)


def test_a_revealing_term_is_masked_far_from_the_entity_and_without_it(spark):
    rows = [(i, f"Quibblethorne {prose(i, 60)} q.thorne@mail.example.com {prose(i + 900, 30)}") for i in range(6)]
    rows += [(50, f"{prose(50, 60)} Quibblethorne")] + [(100 + i, prose(i + 100, 60)) for i in range(200)]
    clean = {r.doc_id: r.text for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert not any("Quibblethorne" in t for t in clean.values())
    assert all(clean[i] == t for i, t in rows if i >= 100)


def test_masking_keeps_rows_columns_and_nulls(spark):
    docs = spark.createDataFrame(odd_rows(), DOCS)
    assert sorted(map(str, disclosure.sanitise(docs).collect())) == sorted(map(str, docs.collect()))
    assert disclosure.sanitise(docs.limit(0)).count() == 0
