"""Likelihoods: the gradient, the base score by hand, and that the model is a distribution."""

import math
from collections import Counter

import numpy as np

from probeflow.llm.recurrent import Windows, backward, log_likelihood, predict, run_states, start_weights, train
from probeflow.llm.scoring import log_likelihoods
from texts import ODD, none, odd


def test_gradient():
    random = np.random.default_rng(0)
    weights = start_weights(np.arange(16, 0, -1.0), 4, 5)
    weights = {k: v + random.standard_normal(v.shape) * 0.3 for k, v in weights.items()}
    previous, symbol = random.integers(0, 16, (2, 6, 3))
    first, state = random.random((6, 3)) < 0.2, random.standard_normal((3, 5)).astype(np.float32)
    loss = lambda: -predict(weights, run_states(weights, previous, first, state)[0][1:].reshape(-1, 5).astype(float), symbol.ravel())[0].sum()
    ran, gradient = run_states(weights, previous, first, state), {}
    _, back = predict(weights, ran[0][1:].reshape(-1, 5).astype(float), symbol.ravel(), gradient)
    backward(weights, previous, ran, back.reshape(6, 3, 5), gradient)
    for name, values in weights.items():
        at = np.unravel_index(np.argmax(np.abs(gradient[name])), values.shape)
        old, slope = values[at], []
        for step in (0.01, -0.01):
            values[at] = old + step
            slope.append(loss())
        values[at] = old
        assert math.isclose((slope[0] - slope[1]) / 0.02, gradient[name][at], rel_tol=0.02)


def test_windows_do_not_change_the_likelihood():
    random = np.random.default_rng(1)
    weights = start_weights(np.arange(16, 0, -1.0), 4, 5)
    weights = {k: (v + random.standard_normal(v.shape) * 0.3).astype(np.float32) for k, v in weights.items()}
    size = np.array([1, 40, 3, 17, 0, 8])
    symbol = random.integers(0, 16, size.sum())
    whole = log_likelihood(weights, Windows(symbol, size, 1, 1000, 0))
    parts = log_likelihood(weights, Windows(symbol, size, 3, 7, 0))
    assert np.allclose(whole, parts, atol=1e-4)
    every = [np.exp(log_likelihood(weights, Windows(np.array([3, s]), np.array([2]), 1, 9, 0))[1]) for s in range(16)]
    assert math.isclose(sum(every), 1, rel_tol=1e-4)


def test_every_part_of_a_text_is_learnt():
    weights = start_weights(np.arange(16, 0, -1.0), 4, 5)
    before, symbol = weights["input"].copy(), np.repeat(np.arange(16), 8)
    train(weights, Windows(symbol, np.array([128]), 1, 32, 0), {})
    # Weights of the output start at zero, so the first window, of symbols 0 to 3, moves only those.
    assert (weights["input"][4:] != before[4:]).any(1).all()


def test_base_score_and_odd_rows(spark):
    rows = log_likelihoods(odd(spark), odd(spark).where("row <= 5")).collect()
    lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text or "")
    count = Counter(w for r in ODD if r[4] <= 5 for w in [*lower(r[1]).split(), None])
    total, kinds = sum(count.values()), len(count)
    assert len(rows) == 8
    for row in rows:
        words = [*lower(row.text).split(), None]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in count for w in words), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0
    assert log_likelihoods(none(spark), none(spark)).count() == 0
    assert log_likelihoods(odd(spark), none(spark)).where("n_known = 0 and score < 0").count() == 8
