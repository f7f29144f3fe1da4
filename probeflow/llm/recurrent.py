"""A small gated recurrent language model in array operations.

The next symbol is predicted in two steps, its class and then the symbol within
the class, so that a prediction costs about the square root of the vocabulary.
"""

from __future__ import annotations

import heapq

import numpy as np

Weights = dict[str, np.ndarray]


def start_weights(counts: np.ndarray, classes: int, hidden: int, seed: int = 3) -> Weights:
    """Weights that predict each symbol by its count alone, whatever came before.

    Symbols are numbered by falling count; a class is a run of equal length.
    """
    random = np.random.default_rng(seed)
    size = len(counts) // classes
    share = (counts + 0.1).reshape(classes, size)
    draw = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
    return {
        "input": draw(len(counts), 3 * hidden),
        "state": draw(hidden, 3 * hidden),
        "class": np.zeros((classes, hidden), np.float32),
        "class_bias": np.log(share.sum(1)).astype(np.float32),
        "word": np.zeros((classes, size, hidden), np.float32),
        "word_bias": np.log(share).astype(np.float32),
    }


def lanes(size: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal texts to lanes of about equal length: texts in lane order, and each lane's length, longest first."""
    load = [(0, i) for i in range(min(number, len(size)))]
    lane = np.zeros(len(size), np.int64)
    for text in np.argsort(-size, kind="stable").tolist():
        total, i = heapq.heappop(load)
        lane[text] = i
        heapq.heappush(load, (total + int(size[text]), i))
    total = np.bincount(lane, size, len(load)).astype(np.int64)
    rank = np.empty(len(load), np.int64)
    rank[np.argsort(-total, kind="stable")] = np.arange(len(load))
    return np.argsort(rank[lane], kind="stable"), np.sort(total)[::-1]


class Windows:
    """Texts side by side in lanes, read a window of steps at a time.

    Gives ``(previous, symbol, first, place, live)`` per window, each with a row
    per step and a column per lane that is not over yet; ``place`` is the
    symbol's position in ``symbols``.
    """

    def __init__(self, symbols: np.ndarray, size: np.ndarray, number: int, steps: int, end: int):
        order, self.total = lanes(size, number)
        begin = np.cumsum(size) - size
        own = size[order]
        laid = np.cumsum(own) - own
        self.place = np.repeat(begin[order] - laid, own) + np.arange(len(symbols))
        self.first = np.zeros(len(symbols), bool)
        self.first[laid[own > 0]] = True
        self.symbol = symbols[self.place]
        self.previous = np.where(self.first, end, np.roll(self.symbol, 1))
        self.steps = steps

    def __iter__(self):
        lane = np.cumsum(self.total) - self.total
        for step in range(0, int(self.total.max(initial=0)), self.steps):
            open_ = int(np.count_nonzero(self.total > step))
            steps = min(self.steps, int(self.total[0]) - step)
            at = step + np.arange(steps)[:, None]
            live = at < self.total[None, :open_]
            at = np.where(live, at + lane[None, :open_], 0)
            yield self.previous[at], self.symbol[at], self.first[at], self.place[at], live


def run_states(w: Weights, previous: np.ndarray, first: np.ndarray, state: np.ndarray) -> tuple:
    """States after each step, and what the gradient needs; a text starts from zero."""
    hidden = state.shape[1]
    given = w["input"][previous]
    keep = ~first[:, :, None]
    out = np.empty((len(previous) + 1, *state.shape), np.float32)
    gates = np.empty((len(previous), len(state), 2 * hidden), np.float32)
    drives, news = np.empty_like(out[1:]), np.empty_like(out[1:])
    out[0] = state
    for t in range(len(previous)):
        old = out[t] * keep[t]
        pushed = old @ w["state"]
        gate = gates[t]
        np.add(given[t, :, : 2 * hidden], pushed[:, : 2 * hidden], out=gate)
        gate *= 0.5
        np.tanh(gate, out=gate)
        gate += 1
        gate *= 0.5
        drives[t] = pushed[:, 2 * hidden :]
        new = gate[:, hidden:] * drives[t]
        new += given[t, :, 2 * hidden :]
        np.tanh(new, out=news[t])
        np.subtract(old, news[t], out=old)
        old *= gate[:, :hidden]
        np.add(old, news[t], out=out[t + 1])
    return out, keep, gates, drives, news


def _softmax(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the chosen column of each row, and the probabilities of all."""
    logits -= logits.max(1, keepdims=True)
    picked = logits[np.arange(len(chosen)), chosen]
    np.exp(logits, out=logits)
    total = logits.sum(1)
    return picked - np.log(total), logits / total[:, None]


def predict(w: Weights, states: np.ndarray, symbols: np.ndarray, gradient: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log probability of each symbol; with ``gradient``, also that of the loss for the states."""
    classes, size = w["word_bias"].shape
    kind, word = symbols // size, symbols % size
    log, chance = _softmax(states @ w["class"].T + w["class_bias"], kind)
    back = None
    if gradient is not None:
        chance[np.arange(len(kind)), kind] -= 1
        gradient["class"] = chance.T @ states
        gradient["class_bias"] = chance.sum(0)
        back = chance @ w["class"]
        gradient["word"], gradient["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
    order = np.argsort(kind.astype(np.int16), kind="stable")
    edge = np.searchsorted(kind[order], np.arange(classes + 1))
    for c in range(classes):
        own = order[edge[c] : edge[c + 1]]
        if len(own):
            near = states[own]
            more, chance = _softmax(near @ w["word"][c].T + w["word_bias"][c], word[own])
            log[own] += more
            if gradient is not None:
                chance[np.arange(len(own)), word[own]] -= 1
                gradient["word"][c] = chance.T @ near
                gradient["word_bias"][c] = chance.sum(0)
                back[own] += chance @ w["word"][c]
    return log, back


def backward(w: Weights, previous: np.ndarray, ran: tuple, back: np.ndarray, gradient: Weights) -> None:
    """Gradient of the loss through the steps of one window; ``back`` is that for the states."""
    out, keep, gates, drives, news = ran
    hidden = back.shape[2]
    pushed = np.empty((*previous.shape, 3 * hidden), np.float32)
    given = np.empty_like(pushed)
    later = np.zeros_like(back[0])
    for t in range(len(previous) - 1, -1, -1):
        later += back[t]
        old = out[t] * keep[t]
        z, r, n = gates[t, :, :hidden], gates[t, :, hidden:], news[t]
        new = later * (1 - z) * (1 - n * n)
        given[t, :, :hidden] = later * (old - n) * z * (1 - z)
        given[t, :, hidden : 2 * hidden] = new * drives[t] * r * (1 - r)
        given[t, :, 2 * hidden :] = new
        pushed[t] = given[t]
        pushed[t, :, 2 * hidden :] *= r
        later = (later * z + pushed[t] @ w["state"].T) * keep[t]
    states = (out[:-1] * keep).reshape(-1, hidden)
    gradient["state"] = states.T @ pushed.reshape(-1, 3 * hidden)
    flat = previous.ravel()
    order = np.argsort(flat.astype(np.int16), kind="stable")
    begin = np.flatnonzero(np.diff(flat[order], prepend=-1))
    gradient["input"] = np.zeros_like(w["input"])
    gradient["input"][flat[order[begin]]] = np.add.reduceat(given.reshape(-1, 3 * hidden)[order], begin)


def train(w: Weights, windows: Windows, moments: dict, rate: float = 0.01) -> None:
    """One pass of truncated backpropagation with Adam steps, in place.

    Every window is learnt from; states carry on from one to the next.
    """
    state = np.zeros((len(windows.total), w["state"].shape[0]), np.float32)
    for previous, symbol, first, _, live in windows:
        ran = run_states(w, previous, first, state[: previous.shape[1]])
        state = ran[0][-1]
        gradient: Weights = {}
        _, back = predict(w, ran[0][1:][live], symbol[live], gradient)
        spread = np.zeros(ran[0][1:].shape, np.float32)
        spread[live] = back
        backward(w, previous, ran, spread, gradient)
        moments["step"] = moments.get("step", 0) + 1
        for name, g in gradient.items():
            g /= live.sum()
            m, v = moments.setdefault(name, (np.zeros_like(g), np.zeros_like(g)))
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            fixed = np.sqrt(v / (1 - 0.99 ** moments["step"])) + 1e-6
            w[name] -= rate * m / (1 - 0.9 ** moments["step"]) / fixed


def log_likelihood(w: Weights, windows: Windows) -> np.ndarray:
    """Natural log probability of each symbol, at its position."""
    out = np.zeros(len(windows.symbol), np.float32)
    state = np.zeros((len(windows.total), w["state"].shape[0]), np.float32)
    for previous, symbol, first, place, live in windows:
        states = run_states(w, previous, first, state[: previous.shape[1]])[0]
        state = states[-1]
        out[place[live]] = predict(w, states[1:][live], symbol[live])[0]
    return out
