"""Spelling variants against comparing all pairs of made-up words."""

from __future__ import annotations

import random

import numpy as np

from condmon.llm import spelling
from condmon.llm.kd_tree import KdTree


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], times: int) -> set[tuple]:
    near = {w: [x for x in counts if is_near(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= times * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_words(seed: int, n: int) -> dict[str, int]:
    rng = random.Random(seed)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 8))): rng.choice([1, 2, 30, 700]) for _ in range(n)}
    return words | {"x" * 3000: 5, "x" * 3001: 90, "x" * 1500 + "y" + "x" * 1500: 2000, "日本語": 1, "日本": 20}


def test_forms_equal_all_pairs(spark, monkeypatch):
    counts = made_words(1, 500)
    rows = [*counts.items(), (None, 3), ("", 4)]
    words = spark.createDataFrame(rows, "word string, n long")
    want = expected(counts, 10)
    assert {tuple(r) for r in spelling.group_variants(words).collect()} == want
    # Repeated words count together, and lists of one length are cut into cells.
    monkeypatch.setattr(spelling, "CELL_WORDS", 20)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 30)
    double = words.unionByName(words)
    doubled = {(w, f, r, 2 * n, near, m and 2 * m) for w, f, r, n, near, m in want}
    assert {tuple(r) for r in spelling.group_variants(double).collect()} == doubled


def test_tree_opens_every_box_in_reach():
    rng = np.random.default_rng(3)
    vectors = rng.integers(0, 4, (700, 6)).astype(np.int32)
    tree = KdTree(vectors, 6)
    leaf_of = np.empty(len(vectors), int)
    leaf_of[tree.order] = np.repeat(np.arange(64), np.diff(tree.edges))
    assert (leaf_of == tree.home(vectors)).all()
    for more, fewer in spelling.REACH.values():
        found = set(zip(*(x.tolist() for x in tree.search(vectors, more, fewer))))
        assert len(found) < len(vectors) * 64
        apart = vectors[None] - vectors[:, None]
        reached = (np.maximum(apart, 0).sum(axis=2) <= more) & (np.maximum(-apart, 0).sum(axis=2) <= fewer)
        assert all((i, leaf_of[j]) in found for i, j in zip(*np.nonzero(reached)))


def test_runs_and_empty_table(spark):
    texts = spark.createDataFrame([("Größere ABCDEFG-short, naïveté’s",), (None,)], "text string")
    found = [r[0] for r in texts.select(spelling.letter_runs(texts["text"])).collect()]
    assert found == [["größere", "abcdefg", "naïveté"], None]
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
