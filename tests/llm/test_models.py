"""Grades, languages and text probabilities on documents held out of learning."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from helpers import ODD_TEXTS, documents, words
from pyspark.sql import functions as F

from condmon.llm import attention_lm, grading, language_id
from condmon.llm.queries import ratings


def test_grades_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = grading.learn_grades(docs, ratings(labels.where("doc_id % 3 != 0")))
    assert (np.diff(model.thresholds) > 0).all()
    rest = grading.add_grades(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    good = [r.selected for r in rest if r.quality and not r.toxic]
    poor = [r.selected for r in rest if not r.quality]
    assert sum(good) / len(good) >= 0.95
    assert sum(poor) / len(poor) <= 0.1


def test_toxic_documents_are_not_selected(spark, sf001):
    data = Path(sf001).with_name("sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").join(labels, "doc_id")
    model = grading.learn_grades(docs, ratings(labels.where("doc_id % 3 != 0")))
    rows = [(r, set(words(r.text))) for r in grading.add_grades(docs, model).collect()]
    holders = {toxic: Counter(w for r, found in rows if r.toxic == toxic for w in found) for toxic in (0, 1)}
    # Only insults are in so many toxic documents and in no other.
    often = sum(r.toxic for r, _ in rows) / 10
    insults = {w for w, n in holders[1].items() if n >= often and not holders[0][w]}
    insulting = [r.selected for r, found in rows if r.doc_id % 3 == 0 and found & insults]
    clean = [r.selected for r, _ in rows if r.doc_id % 3 == 0 and r.quality and not r.toxic]
    assert len(insulting) > 50 and sum(insulting) / len(insulting) <= 0.1
    assert sum(clean) / len(clean) >= 0.95


def test_grades_of_odd_documents(spark):
    ratings = spark.createDataFrame([(5, 1), (6, 0), (0, 2), (99, 1), (3, None)], "doc_id long, grade int")
    docs = documents(spark, ODD_TEXTS)
    found = {r.doc_id: r for r in grading.add_grades(docs, grading.learn_grades(docs, ratings)).collect()}
    assert len(found) == len(ODD_TEXTS)
    assert all(found[i].expected_grade == 0 and not found[i].selected for i in (0, 1, 2))
    nothing = grading.learn_grades(docs, ratings.limit(0))
    assert grading.add_grades(docs, nothing).where("selected").count() == len(ODD_TEXTS) - 3


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.learn_languages(docs.where("doc_id % 4 != 2"))
    found = language_id.identify(docs.where("doc_id % 4 = 2"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) >= 0.97
    odd = {r.doc_id: r for r in language_id.identify(documents(spark, ODD_TEXTS + ["12 !?"]), model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, len(ODD_TEXTS))] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in odd.values()) and odd[3].lang_pred != "und"


#: More than there are symbols, so that some ids share one.
IDS = attention_lm.SYMBOLS + 88


def _small_model() -> attention_lm.AttentionModel:
    rng = np.random.default_rng(1)
    symbol = attention_lm.choose_symbols(rng.integers(0, 50, IDS))
    shape = (attention_lm.SYMBOLS + 1, attention_lm.SYMBOLS)
    model = attention_lm.AttentionModel.start(symbol, rng.integers(0, 50, IDS), rng.integers(0, 9, shape))
    attention_lm.train(model, [(rng.integers(0, IDS, 1000), np.full(5, 200))], batch=22)
    return model


def test_probabilities_sum_to_one():
    model = _small_model()
    start = np.array([3, 500, 17])
    ids = np.concatenate([np.append(start, last) for last in range(IDS)])
    prefix = model.score(start, np.array([3]))[0]
    logs = model.score(ids, np.full(IDS, 4)) - prefix
    assert math.isclose((10**logs).sum(), 1, rel_tol=1e-3)


def test_each_id_is_scored_once():
    """With attention switched off, windows don't matter and a sum over pairs is left."""
    model = _small_model()
    model.weights["class"][:] = 0
    model.weights["inner"][:] = 0
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, IDS, n) for n in (1, 15, 16, 17, 28, 29, 100)]
    found = model.score(np.concatenate(texts), np.array([len(t) for t in texts]))
    for text, score in zip(texts, found):
        expected, before = 0.0, attention_lm.START
        for i in text:
            k = model.symbol[i]
            logs = model.class_base[before, k // attention_lm.INNER] + model.inner_base[before].reshape(-1)[k]
            expected += logs / np.log(10) + model.inside[i]
            before = k
        assert math.isclose(score, expected, rel_tol=1e-3)


def test_attention_beats_frequencies_of_pairs():
    # Made up: the third symbol repeats the first, which pairs can't tell.
    rng = np.random.default_rng(4)
    texts = [np.stack([a := rng.integers(0, 8, 60), np.full(60, 9), a], axis=1).reshape(-1) for _ in range(40)]
    ids = np.bincount(np.concatenate(texts), minlength=20)
    pairs = np.zeros((attention_lm.SYMBOLS + 1, attention_lm.SYMBOLS))
    symbol = attention_lm.choose_symbols(ids)
    for t in texts:
        np.add.at(pairs, (symbol[t[:-1]], symbol[t[1:]]), 1)
    model = attention_lm.AttentionModel.start(symbol, ids, pairs)
    flat, counts = np.concatenate(texts[:5]), np.full(5, 180)
    before = model.score(flat, counts).sum()
    learned = (np.concatenate(texts[5:]), np.full(35, 180))
    assert attention_lm.train(model, [learned] * 48, batch=64) == 48 * 35 * 180
    assert model.score(flat, counts).sum() > 0.8 * before


def test_every_document_is_learned_from(spark):
    """Ids that only few of many documents hold get symbols and weights of their own."""
    numbers = [r.id for r in spark.range(4000).orderBy(F.xxhash64("id")).collect()]
    common, rare = (np.tile(np.array(pair, np.uint32), 20).tobytes() for pair in ([5, 6], [7, 8]))
    # The documents with rare ids come last by the hash of their number.
    rows = [(number, rare if place >= 3990 else common) for place, number in enumerate(numbers)]
    encoded = spark.createDataFrame(rows, "doc_id long, ids binary")
    model = attention_lm.learn(encoded).value
    counts = np.bincount([5, 6, 7, 8], [79800, 79800, 200, 200], len(model.symbol))
    own = model.symbol[[5, 6, 7, 8]]
    assert sorted(own) == [0, 1, 2, 3]
    assert (attention_lm.count_ids(encoded) == counts).all()
    untrained = attention_lm.AttentionModel.start(model.symbol, counts, np.zeros((attention_lm.SYMBOLS + 1, attention_lm.SYMBOLS)))
    moved = np.abs(model.weights["embed"] - untrained.weights["embed"]).max(axis=1)
    assert (moved[own] > 1e-3).all()


def test_unigram_scores(spark):
    texts = ODD_TEXTS + ["one two three", "three"]
    found = attention_lm.unigram_scores(documents(spark, texts), F.col("doc_id") % 4 == 1).collect()
    all_words = [words(t) + [""] for t in texts]
    counts = Counter(w for i, t in enumerate(all_words) if i % 4 != 1 for w in t)
    total = sum(counts.values())
    assert len(found) == len(texts)
    for r in found:
        own = all_words[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)


def test_common_words_keep_the_most_frequent_of_a_slot():
    first, second, other = (np.uint64(x) for x in (5 << 50, (5 << 50) + 1, 9 << 50))
    common = attention_lm.CommonWords(np.array([first, second]), np.array([-1.0, -2.0]))
    np.testing.assert_array_equal(common.find(np.array([second, first, other])), [np.nan, -1, np.nan])


def test_most_of_many_common_words_are_held():
    """Words that aren't held are joined with their counts, which costs far more."""
    hashes = np.random.default_rng(3).integers(1, 2**64, 400_000, dtype=np.uint64)
    assert len(hashes) <= attention_lm.COMMON_WORDS
    found = attention_lm.CommonWords(hashes, np.full(len(hashes), -5.0)).find(hashes)
    assert np.isfinite(found).mean() > 0.9


def test_words_of_one_count_travel_together(spark, monkeypatch):
    counts = spark.createDataFrame([(i, c) for i, c in enumerate([9, 5, 5, 2, 2, 2])], "word long, c long")
    for most, least in ((6, 0), (5, 3), (3, 3), (2, 6), (0, 10)):
        monkeypatch.setattr(attention_lm, "COMMON_WORDS", most)
        assert attention_lm._least_common(counts) == least


def test_unigram_scores_of_rare_words(spark, monkeypatch):
    """Scores don't depend on how many words travel to the tasks."""
    docs = documents(spark, ODD_TEXTS + ["one two three", "three"])

    def scores():
        found = attention_lm.unigram_scores(docs, F.col("doc_id") % 4 == 1).orderBy("doc_id").collect()
        return [tuple(r)[:-1] for r in found], [r.base_score for r in found]

    counts, logs = scores()
    monkeypatch.setattr(attention_lm, "COMMON_WORDS", 1)
    assert scores()[0] == counts
    np.testing.assert_allclose(scores()[1], logs, rtol=1e-9)


def test_fitted_grades_are_the_most_likely():
    # Made-up texts of three features each, graded by how many low features they hold.
    rng = np.random.default_rng(7)
    lists = [np.sort(rng.choice(12, 3, replace=False)) for _ in range(400)]
    grades = np.array([min(2, int((x < 5).sum() + rng.integers(0, 2))) for x in lists])
    at = np.arange(0, 1201, 3)
    model = grading.fit(np.concatenate(lists), at, grades, steps=1500)

    def likelihood(weights, thresholds):
        total = 0.0
        for x, grade in zip(lists, grades):
            above = [1.0, *(1 / (1 + math.exp(t - sum(weights[x]))) for t in thresholds), 0.0]
            total += math.log(above[grade] - above[grade + 1])
        return total / len(lists) - 1e-3 / 2 * sum(w * w for w in weights)

    weights, thresholds = np.array(model.weights[:12], float), np.array(model.thresholds, float)
    best = likelihood(weights, thresholds)
    for values in (weights, thresholds):
        for i in range(len(values)):
            for step in (-0.3, 0.3):
                values[i] += step
                assert likelihood(weights, thresholds) < best
                values[i] -= step


def test_nearest_codeword_is_chosen():
    rng = np.random.default_rng(8)
    code = language_id.codewords(5)
    model = language_id.LanguageModel(list("abcde"), code, rng.normal(size=(9, code.shape[1])), rng.normal(size=code.shape[1]))
    shares = rng.normal(size=(40, 9))
    best, chance, second = model.predict(shares)
    for row, found, p, q in zip(shares, best, chance, second):
        bits = [sum(row * model.weights[:, b]) + model.bias[b] for b in range(code.shape[1])]
        loss = [sum(math.log1p(math.exp(-c * bit)) for c, bit in zip(word, bits)) for word in code]
        likely = sorted((math.exp(-x) / sum(math.exp(-y) for y in loss) for x in loss), reverse=True)
        assert found == loss.index(min(loss))
        assert math.isclose(p, likely[0], rel_tol=1e-6) and math.isclose(q, likely[1], rel_tol=1e-6)


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ODD_TEXTS)
    nothing = language_id.learn_languages(docs.limit(0), lang_col="source")
    assert {tuple(r) for r in language_id.identify(docs, nothing).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert language_id.identify(docs.limit(0), nothing).count() == 0
    bad = spark.createDataFrame([(3, -1), (4, 1), (5, 0)], "doc_id long, grade int")
    model = grading.learn_grades(docs, bad)
    assert grading.add_grades(docs.limit(0), model).count() == 0
