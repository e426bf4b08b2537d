"""Exact copies, linked documents and source mixing against plain Python."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from helpers import ODD_TEXTS, documents, words
from pyspark.sql import functions as F

from condmon.llm import components, exact_dedup, mixing, ngram_join


def test_hashes_of_parts_combine():
    data = np.frombuffer(random.Random(1).randbytes(20_000), np.uint8)
    whole = exact_dedup.hash_rows(data, np.array([0, len(data)]))[:, 0]
    parts = exact_dedup.hash_rows(data, np.array([0, 7_777, len(data)]))
    assert (exact_dedup.combine(parts[:, 0], parts[:, 1], len(data) - 7_777) == whole).all()


def _expected_copies(texts):
    last, size = {}, Counter(t or "" for t in texts)
    for i, t in enumerate(texts):
        last[t or ""] = i
    return {i: (last[t or ""], size[t or ""], last[t or ""] == i) for i, t in enumerate(texts)}


def test_copies(spark):
    texts = ODD_TEXTS + ODD_TEXTS[3:8] * 2
    found = exact_dedup.find_copies(documents(spark, texts))
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == _expected_copies(texts)
    assert exact_dedup.drop_copies(documents(spark, texts)).count() == len({t or "" for t in texts})


def test_different_texts_with_one_fingerprint_stay_apart(spark):
    def weak(text):
        same = F.lit(0).cast("long")
        return F.struct(same.alias("high"), same.alias("low"), F.length(F.coalesce(text, F.lit(""))).cast("long").alias("bytes"))

    texts = ["ab", "cd", "ab", "efg", "", None, "cd", "ab"]
    found = exact_dedup.find_copies(documents(spark, texts), fingerprint=weak)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == _expected_copies(texts)


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (70, 70), (61, 60)]
    found = components.components(spark.createDataFrame(edges, "a long, b long"))
    expected = {i: 0 for i in range(41)} | {50: 50, 60: 50, 61: 50, 70: 70}
    assert {r.node: r.component for r in found.collect()} == expected


def _linked(texts):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group, links = list(range(len(texts))), Counter()
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                links.update((a, b))
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i], links[i]) for i in range(len(texts))}


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 7)
    rng = random.Random(3)
    # Made up: families of near copies around a passage that all documents share.
    shared = [f"s{i}" for i in range(12)]
    texts = list(ODD_TEXTS)
    for family in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(20, 150))]
        for _ in range(8):
            text = base[: rng.randrange(len(base) // 2, len(base) + 1)]
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = "changed"
            texts.append(" ".join(text + shared))
    found = ngram_join.link_documents(documents(spark, texts))
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found.collect()} == _linked(texts)
    groups = {group for _, group, _ in _linked(texts).values()}
    assert ngram_join.one_of_each_group(documents(spark, texts)).count() == len(groups)


def test_rest_of_the_budget_is_filled_as_closely_as_possible():
    rng = np.random.default_rng(2)
    for _ in range(300):
        sizes = np.unique(rng.integers(0, 40, 6))
        counts = rng.integers(1, 4, len(sizes))
        budget = int(rng.integers(0, sum(sizes * counts) + 5))
        taken = mixing.fill_budget(sizes, counts, budget)
        share = np.minimum(counts, counts * budget // max(1, int((sizes * counts).sum())))
        assert (taken >= share).all() and (taken <= counts).all()
        reachable = {int((share * sizes).sum())}
        for size, n in zip(sizes.tolist(), (counts - share).tolist()):
            reachable = {r + k * size for r in reachable for k in range(n + 1)}
        assert (taken * sizes).sum() == max(r for r in reachable if r <= budget)


def test_columns_with_clashing_names_stay(spark):
    names = ["doc_id", "text", "source", "Kept", "_size", "_copies", "_copy", "_row", "_id", "_print"]
    rows = [(i, "same text" if i % 2 else f"text {i}", "s", *range(i, i + 7)) for i in range(6)]
    docs = spark.createDataFrame(rows, names)
    assert sorted(exact_dedup.drop_copies(docs).collect()) == sorted(r for r in rows if r[0] in (0, 2, 4, 5))
    found = exact_dedup.find_copies(docs)
    assert found.columns == ["doc_id", "source", *names[4:], "keep_id", "group_size", "kept"]
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found.collect()} == {
        (i, 5 if i % 2 else i, 3 if i % 2 else 1) for i in range(6)
    }
    assert set(map(tuple, mixing.mixed_documents(docs).collect())) == set(rows)


def test_mix_meets_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), "w " * rng.randrange(1, 60)) for i in range(900)] + [(900, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    first, again = mixing.mix(docs).collect(), mixing.mix(docs.repartition(5)).collect()
    assert sorted(first) == sorted(again) and len(first) == len(rows)
    source = {i: s for i, s, _ in rows}
    taken, target, size = Counter(), {}, Counter()
    for r in first:
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r.size
        target[source[r.doc_id]] = r.target
        assert r.taken <= 3 * r.size
    total = sum(size.values())
    assert abs(sum(target.values()) - total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 60 and target[s] <= 3 * size[s] + 1e-6 for s in target)


def test_empty_table(spark):
    empty = documents(spark, [])
    assert exact_dedup.find_copies(empty).count() == 0
    assert ngram_join.link_documents(empty).count() == 0
    assert mixing.mix(empty).count() == 0


def test_links_send_no_table_of_documents_whole(spark):
    docs = spark.createDataFrame([(i, f"one two three four five {i // 2}") for i in range(6)], "doc_id long, text string")
    found = ngram_join.link_documents(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(r.component_id for r in found.collect()) == [0, 0, 2, 2, 4, 4]
