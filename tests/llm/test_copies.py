"""Near duplicates, repeated strings and source mixing against brute force."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from corpora import DOCS, edited, odd_rows, prose
from pyspark.sql import functions as F

from weekcast.llm import mixing, near_duplicates, repeated_text
from weekcast.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def smallest_reachable(rows, size, similarity):
    sets, name = [shingles(t, size) for _, t in rows], list(range(len(rows)))
    for _ in rows:
        before = list(name)
        for a, b in itertools.combinations(range(len(rows)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                name[a] = name[b] = min(name[a], name[b])
        if name == before:
            break
    least = {n: min((i for (i, _), m in zip(rows, name, strict=True) if m == n and i is not None), default=None) for n in name}
    return [(i, len(s), least[n]) for (i, _), s, n in zip(rows, sets, name, strict=True)]


def test_near_duplicate_groups(spark):
    base = prose(5, 300)
    rows = [(i, t) for i, t, _ in odd_rows()]
    rows += [(100 - i, edited(base, i, 90)) for i in range(25)] + [(200 + i, edited(base, i, 12)) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for size, similarity in ((5, 80), (3, 85)):
        got = near_duplicates.near_duplicates(docs, shingle=size, similarity=similarity).collect()
        assert sorted(map(tuple, got), key=str) == sorted(smallest_reachable(rows, size, similarity), key=str)


def test_rare_shingles_bring_all_similar_sets_together(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-2**63, 2**63, 120)
    sets = [set(base.tolist()) for _ in range(40)]
    for i, s in enumerate(sets):
        for x in rng.choice(base, i % 14, replace=False).tolist():
            s.remove(x)
            s.add(x + i % 3)  # some changes are shared between sets
    rows = [(i, sorted(s), i % 5) for i, s in enumerate(sets)]
    pairs = near_duplicates._prefix_pairs(spark.createDataFrame(rows, "class long, set array<long>, group long"), 85).collect()
    similar = {(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
               if a % 5 != b % 5 and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert similar and similar <= set(map(tuple, pairs))
    assert len(pairs) < sum(a % 5 != b % 5 for a, b in itertools.combinations(range(len(sets)), 2))


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(odd_rows(), DOCS).withColumn("tmp_id", F.lit("mine"))
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 4, 5, 6, 7, 8, 9, 10, 11, 12]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5, 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(1, 61)} | {1000 + i: 1000 for i in range(300)}


def covered(texts, length):
    strings = {}
    for t, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            strings.setdefault(text[i:i + length], []).append((t, i))
    masks = [np.zeros(len(t), bool) for t in texts]
    for places in strings.values():
        for t, i in places if len(places) > 1 else ():
            masks[t][i:i + length] = True
    return masks


@pytest.mark.parametrize("length", [400, 260])
def test_repeated_strings_are_removed_exactly(spark, length):
    shared, other = prose(7, 120), prose(8, 90)
    texts = [t for _, t, _ in odd_rows() if len(t or "") < 10_000]
    texts += [f"{prose(20 + i, 40)} {shared[i * 13:]} {prose(40 + i, 30)}" for i in range(6)] + [shared[:length], other + other, "é" * 300, "ab" * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in repeated_text.remove_repeats(docs, length=length).collect()}
    data = [(t or "").encode() for t in texts]
    for i, mask in enumerate(covered(data, length)):
        assert got[i].n_bytes == len(data[i])
        assert bytes(got[i].kept_text) == bytes(b for b, gone in zip(data[i], mask, strict=True) if not gone), i
        assert sum(s.after - s.start for s in got[i].spans) == mask.sum()
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_loser_tree_merges_runs_and_knows_shared_prefixes():
    words = sorted({prose(i, 3).encode() for i in range(200)})
    runs = [words[i::7] for i in range(7)] + [[]]

    def coded(run):
        for before, word in zip([b"", *run], run):
            yield repeated_text.agree(before, word), word, word

    merged = list(repeated_text.LoserTree([coded(r) for r in runs]))
    assert [w for _, w, _ in merged] == words
    assert [n for n, _, _ in merged][1:] == [repeated_text.agree(a, b) for a, b in itertools.pairwise(words)]


def test_mix_reaches_its_targets(spark):
    rows = odd_rows() + [(100 + i, prose(i, 20 + i % 50), "abcd"[i % 4]) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("size", F.lit("mine"))
    mixed = mixing.mix_sources(docs, lambda sources: [1.0 + i for i in range(len(sources))], prefix="mix_")
    got = mixed.collect()
    assert len(got) == len(rows) and {r["size"] for r in got} == {"mine"}
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.mix_size for r in own) == own[0].mix_source_size
        largest = max(r.mix_size for r in own)
        assert abs(sum(r.mix_size * len(r.mix_shards) for r in own) - own[0].mix_target) <= largest / 2 + 1
        assert max(len(r.mix_shards) for r in own) <= 2
    again = mixing.mix_sources(docs, lambda sources: [1.0 + i for i in range(len(sources))], prefix="mix_").collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mixing.write_order(mixed, "mix_").count() == sum(len(r.mix_shards) for r in got)
    assert mixing.mix_sources(docs.limit(0), lambda sources: [1.0] * len(sources)).count() == 0


def test_targets_share_out_what_full_sources_leave():
    assert mixing.targets([100, 100, 100], [5.0, 2.0, 1.0], 1.5, 2.0) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.targets([0, 10], [1.0, 1.0], 1.5, 2.0) == pytest.approx([0, 15])


def test_every_block_draw_goes_to_exactly_one_shard():
    draws = np.array([17, 0, 230, 5])
    quotas = [mixing.shard_quotas(draws, 7, shard) for shard in range(7)]
    assert sum(n for _, n in quotas).tolist() == draws.tolist()
    assert max(n.sum() for _, n in quotas) - min(n.sum() for _, n in quotas) <= 1
    at = np.zeros_like(draws)
    for first, n in quotas:
        assert (first == at).all()
        at = at + n
