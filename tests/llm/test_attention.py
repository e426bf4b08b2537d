"""The attention model against a version in plain loops, and its gradients
against differences of its loss."""

from __future__ import annotations

import math

import numpy as np
import pytest

from condmon.llm import attention_lm as L


@pytest.fixture(scope="module")
def model():
    """A model of made-up ids, with random weights everywhere."""
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 500, 3000) * (rng.random(3000) < 0.7)
    counts = np.bincount(ids, minlength=3000)
    symbol = L.choose_symbols(counts)
    pairs = np.zeros((L.SYMBOLS + 1, L.SYMBOLS), np.int64)
    np.add.at(pairs, (symbol[ids[:-1]], symbol[ids[1:]]), 1)
    model = L.AttentionModel.start(symbol, counts, pairs)
    model.weights = {k: (rng.normal(size=v.shape) * 0.3).astype(np.float32) for k, v in model.weights.items()}
    return model


def _softmax(logits):
    raised = [math.exp(x - max(logits)) for x in logits]
    return [x / sum(raised) for x in raised]


def _hidden(model, window):
    """The last place of a window, after attention to it and all before it."""
    w = {k: v.astype(np.float64) for k, v in model.weights.items()}
    x = [w["embed"][s] + w["place"][i] for i, s in enumerate(window)]
    query = x[-1] @ w["query"]
    links = _softmax([float(query @ (y @ w["key"])) / math.sqrt(L.WIDTH) for y in x])
    return x[-1] + sum(a * (y @ w["value"]) for a, y in zip(links, x))


def _log10(model, ids):
    """Log10 probability of one text, one id after the other."""
    symbols = [L.START, *model.symbol[ids]]
    total = 0.0
    for i, found in enumerate(ids):
        # Later windows begin every STRIDE places and score their last STRIDE.
        number = 0 if i < L.WINDOW else (i - L.WINDOW) // L.STRIDE + 1
        hidden = _hidden(model, symbols[number * L.STRIDE : i + 1])
        before, target = symbols[i], symbols[i + 1]
        of, place = divmod(int(target), L.INNER)
        classes = _softmax(list(hidden @ model.weights["class"] + model.class_base[before]))
        inner = _softmax(list(hidden @ model.weights["inner"][of] + model.inner_base[before, of]))
        total += math.log10(classes[of] * inner[place]) + model.inside[found]
    return total


def test_scores_equal_plain_loops(model):
    counts = np.array([1, L.WINDOW, L.WINDOW + 1, 3, 61])
    ids = np.random.default_rng(2).integers(0, 3000, counts.sum())
    want = [_log10(model, text) for text in np.split(ids, np.cumsum(counts)[:-1])]
    np.testing.assert_allclose(model.score(ids, counts), want, rtol=1e-4)


def test_gradients_equal_differences_of_the_loss(model):
    rng = np.random.default_rng(5)
    windows = rng.integers(0, 40, (6, L.WINDOW))
    there = np.arange(L.WINDOW) < rng.integers(1, L.WINDOW + 1, 6)[:, None]
    target = rng.integers(0, 200, there.sum())

    def loss():
        return -model.log_chances(model.forward(windows)["hidden"][there], windows[there], target).mean(dtype=float)

    for name, slopes in L._gradients(model, windows, there, target).items():
        weight = model.weights[name]
        direction = np.sign(slopes).astype(np.float32)  # all weights of a kind move uphill
        step = np.float32(1e-2 / max(np.abs(slopes).sum(), 1))
        weight += step * direction
        up = loss()
        weight -= 2 * step * direction
        down = loss()
        weight += step * direction
        assert (up - down) / (2 * step) == pytest.approx(np.abs(slopes).sum(), rel=0.02), name


def test_results_do_not_depend_on_the_size_of_blocks(model, monkeypatch):
    rng = np.random.default_rng(6)
    counts = np.array([0, 1, 200, 37])
    ids = rng.integers(0, 3000, counts.sum())
    windows = rng.integers(0, L.SYMBOLS, (9, L.WINDOW))
    there = np.arange(L.WINDOW) < rng.integers(1, L.WINDOW + 1, 9)[:, None]
    target = rng.integers(0, L.SYMBOLS, there.sum())

    def results():
        return model.score(ids, counts), L._gradients(model, windows, there, target)

    scores, slopes = results()
    monkeypatch.setattr(L, "BLOCK", 2 * L.WINDOW)
    np.testing.assert_allclose(results()[0], scores, rtol=1e-5)
    for name, found in results()[1].items():
        np.testing.assert_allclose(found, slopes[name], rtol=1e-3, atol=1e-6)


def test_large_weights_give_finite_scores(model):
    """Powers of large logits would exceed the largest number."""
    weights = {k: v * (300 if k in ("class", "inner") else 1) for k, v in model.weights.items()}
    ids = np.random.default_rng(7).integers(0, 3000, 50)
    found = L.replace(model, weights=weights).score(ids, np.array([50]))
    assert np.isfinite(found).all() and found[0] < 0
