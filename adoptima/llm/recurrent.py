"""A gated recurrent network over word numbers, with a class-factored softmax, in numpy.

Words are numbered by frequency and grouped into equal classes: the network
first predicts the class of the next word, then the word within its class, so
one step costs two small outputs instead of one as large as the vocabulary.
Number 0 ends a text and precedes the next one; it resets the state.

Texts are laid end to end in lanes that advance together. A window of steps is
processed at a time and hands its last state to the next window, so a text's
likelihood is that of the whole text, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

CLASSES, PER_CLASS = 32, 32
#: Numbers that the network tells apart: words, or groups of them.
VOCABULARY = CLASSES * PER_CLASS
HIDDEN = 16
#: Steps of a window: how far errors are carried back in training.
WINDOW = 32
#: Words that are laid into lanes together in training.
TOKENS_AT_ONCE = 1_000_000
#: With so many steps for each, training takes more lanes: wide steps cost less per word.
LANE_STEPS, MOST_LANES = 4096, 128
END = 0
NO_WORD = -1
SEED = 5

Weights = dict[str, np.ndarray]


def new_weights(counts: np.ndarray | None = None) -> Weights:
    """Random weights; with the words' ``counts``, the biases already give their frequencies."""
    rng = np.random.default_rng(SEED)
    shapes = {
        "inputs": (VOCABULARY, 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "classes": (HIDDEN, CLASSES),
        "class_bias": (CLASSES,), "words": (CLASSES, HIDDEN, PER_CLASS), "word_bias": (CLASSES, PER_CLASS),
    }
    weights = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
    if counts is not None:
        shares = ((counts + 1) / (counts + 1).sum()).reshape(CLASSES, PER_CLASS)
        weights["class_bias"] = np.log(shares.sum(1)).astype(np.float32)
        weights["word_bias"] = np.log(shares / shares.sum(1, keepdims=True)).astype(np.float32)
    return weights


def _to_sigmoid(x: np.ndarray) -> None:
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    np.reciprocal(x, out=x)


def _log_share(outputs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Logarithm of the softmax at the chosen place of each row.

    States lie between -1 and 1, so outputs stay small and need no shift
    before the exponential.
    """
    return outputs[np.arange(len(chosen)), chosen] - np.log(np.exp(outputs) @ np.ones(outputs.shape[1], np.float32))


def _softmax_error(outputs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Slope of the loss at the outputs: the softmax less one at the chosen place."""
    shares = np.exp(outputs)
    shares /= (shares @ np.ones(shares.shape[1], np.float32))[:, None]
    shares[np.arange(len(chosen)), chosen] -= 1
    return shares


@dataclass
class _Window:
    """What a forward pass leaves for the backward pass, one row per step."""

    states: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    new: np.ndarray
    inner: np.ndarray


def _advance(w: Weights, inputs: np.ndarray, state: np.ndarray) -> _Window:
    """Run the lanes over a window. ``inputs`` is steps by lanes, ``state`` lanes by units."""
    steps, lanes = inputs.shape
    seen = w["inputs"][inputs]
    keep = (inputs != END).astype(np.float32)[..., None]
    out = _Window(*(np.empty((steps, lanes, n), np.float32) for n in (HIDDEN, HIDDEN, 2 * HIDDEN, HIDDEN, HIDDEN)))
    mixed = np.empty((lanes, 3 * HIDDEN), np.float32)
    for t in range(steps):  # written in place: short steps would spend their time on making arrays
        before, gates, new, inner = out.before[t], out.gates[t], out.new[t], out.inner[t]
        np.multiply(state, keep[t], out=before)
        np.matmul(before, w["state"], out=mixed)
        np.add(seen[t, :, : 2 * HIDDEN], mixed[:, : 2 * HIDDEN], out=gates)
        _to_sigmoid(gates)
        inner[:] = mixed[:, 2 * HIDDEN :]
        np.multiply(gates[:, HIDDEN:], inner, out=new)
        new += seen[t, :, 2 * HIDDEN :]
        np.tanh(new, out=new)
        state = np.subtract(before, new, out=out.states[t])
        state *= gates[:, :HIDDEN]
        state += new
    return out


def _by_class(targets: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that puts targets of one class together, and where each class then stands."""
    kinds = (targets // PER_CLASS).astype(np.int16)  # short numbers sort faster
    order = np.argsort(kinds, kind="stable")
    ends = np.searchsorted(kinds[order], np.arange(CLASSES + 1, dtype=np.int16))
    return order, [(c, slice(ends[c], ends[c + 1])) for c in range(CLASSES) if ends[c] < ends[c + 1]]


def _word_outputs(w: Weights, states: np.ndarray, classes: list[tuple[int, slice]]) -> np.ndarray:
    """What the softmax within the class of each row's target is taken of."""
    outputs = np.empty((len(states), PER_CLASS), np.float32)
    for c, rows in classes:
        np.add(states[rows] @ w["words"][c], w["word_bias"][c], out=outputs[rows])
    return outputs


def _word_log_probabilities(w: Weights, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    order, classes = _by_class(targets)
    states, targets = states[order], targets[order]
    values = _log_share(states @ w["classes"] + w["class_bias"], targets // PER_CLASS)
    values += _log_share(_word_outputs(w, states, classes), targets % PER_CLASS)
    found = np.empty_like(values)
    found[order] = values
    return found


def _lanes(texts: list[np.ndarray], count: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Lay texts end to end in ``count`` lanes, each next one in the shortest lane.

    Returns steps by lanes, padded with ``NO_WORD``, and each text's lane and first step.
    """
    heights, places = np.zeros(count, np.int64), []
    for text in texts:
        lane = int(heights.argmin())
        places.append((lane, int(heights[lane])))
        heights[lane] += len(text)
    grid = np.full((int(heights.max(initial=0)), count), NO_WORD, np.int32)
    for text, (lane, start) in zip(texts, places):
        grid[start : start + len(text), lane] = text
    return grid, places


def log_likelihoods(w: Weights, texts: list[np.ndarray], lanes: int = 512) -> np.ndarray:
    """Natural logarithm of each text's probability. Texts are word numbers that end with ``END``."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    longest = max(map(len, texts), default=1)
    lanes = int(min(lanes, max(1, sum(map(len, texts)) // longest + 1)))
    grid, places = _lanes([texts[i] for i in order], lanes)
    found = np.zeros(grid.shape, np.float32)
    inputs = np.vstack([np.full((1, lanes), END, np.int32), grid[:-1]]) if len(grid) else grid
    state = np.zeros((lanes, HIDDEN), np.float32)
    for start in range(0, len(grid), WINDOW):
        targets = grid[start : start + WINDOW]
        window = _advance(w, np.maximum(inputs[start : start + WINDOW], END), state)
        state = window.states[-1]
        real = targets != NO_WORD
        found[start : start + WINDOW][real] = _word_log_probabilities(w, window.states[real], targets[real])
    totals = np.empty(len(texts))
    for i, (lane, start) in zip(order, places):
        totals[i] = found[start : start + len(texts[i]), lane].sum(dtype=np.float64)
    return totals


def _slopes(w: Weights, inputs: np.ndarray, targets: np.ndarray, window: _Window) -> Weights:
    """Gradient of the mean loss over a window, errors carried back to its first step."""
    real = np.flatnonzero(targets != NO_WORD)
    order, kinds = _by_class(targets.ravel()[real])
    real = real[order]
    states, wanted = window.states.reshape(-1, HIDDEN)[real], targets.ravel()[real]
    count = max(len(wanted), 1)
    slopes = {name: np.zeros_like(value) for name, value in w.items()}
    error = _softmax_error(states @ w["classes"] + w["class_bias"], wanted // PER_CLASS)
    slopes["classes"], slopes["class_bias"] = states.T @ error / count, error.sum(0) / count
    back = error @ w["classes"].T
    error = _softmax_error(_word_outputs(w, states, kinds), wanted % PER_CLASS)
    error /= count
    back /= count
    for c, rows in kinds:
        slopes["words"][c], slopes["word_bias"][c] = states[rows].T @ error[rows], error[rows].sum(0)
        back[rows] += error[rows] @ w["words"][c].T
    at_states = np.zeros_like(window.states)
    at_states.reshape(-1, HIDDEN)[real] = back
    update, reset = window.gates[..., :HIDDEN], window.gates[..., HIDDEN:]
    to_new = (1 - update) * (1 - window.new**2)
    to_state = np.concatenate([
        (window.before - window.new) * update * (1 - update), to_new * window.inner * reset * (1 - reset), to_new * reset
    ], -1)
    keep = (inputs != END).astype(np.float32)[..., None]
    back, later = np.ascontiguousarray(w["state"].T), np.zeros_like(window.states[0])
    by_part = to_state.reshape(*inputs.shape, 3, HIDDEN)
    for t in range(len(inputs) - 1, -1, -1):
        at_states[t] += later
        by_part[t] *= at_states[t][:, None]
        np.matmul(to_state[t], back, out=later)
        later += at_states[t] * update[t]
        later *= keep[t]
    slopes["state"] = window.before.reshape(-1, HIDDEN).T @ to_state.reshape(-1, 3 * HIDDEN)
    to_state[..., 2 * HIDDEN :] = at_states * to_new
    words = inputs.ravel().astype(np.int16)
    order = np.argsort(words, kind="stable")
    firsts = np.flatnonzero(np.diff(words[order], prepend=np.int16(NO_WORD)))
    slopes["inputs"][words[order[firsts]]] = np.add.reduceat(to_state.reshape(-1, 3 * HIDDEN)[order], firsts, axis=0)
    return slopes


def _windows(texts: Iterable[np.ndarray], lanes: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Previous and next words, steps by lanes, and whether the lanes begin anew.

    Texts are gathered up to ``TOKENS_AT_ONCE``, laid end to end and cut into
    lanes of equal length, so every word is predicted once, however many or
    long the texts are. More text makes more lanes than ``lanes``, up to ``MOST_LANES``.
    """

    def cut(held: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        words = np.concatenate(held)
        width = max(lanes, min(len(words) // LANE_STEPS, MOST_LANES))
        steps = -(-len(words) // width)
        after = np.full(steps * width, NO_WORD, np.int32)
        after[: len(words)] = words
        before = np.maximum(np.append(np.int32(END), after[:-1]), END)
        before, after = before.reshape(width, steps).T, after.reshape(width, steps).T
        for start in range(0, steps, WINDOW):
            yield before[start : start + WINDOW], after[start : start + WINDOW], start == 0

    held, tokens = [], 0
    for text in texts:
        held.append(text)
        tokens += len(text)
        if tokens >= TOKENS_AT_ONCE:
            yield from cut(held)
            held, tokens = [], 0
    if tokens:
        yield from cut(held)


def train(w: Weights, texts: Iterable[np.ndarray], lanes: int = 32, rate: float = 4e-3) -> Weights:
    """Truncated backpropagation through time with Adam over all of ``texts``; returns new weights."""
    w = {name: value.copy() for name, value in w.items()}
    first, second = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    step = 0
    for before, after, anew in _windows(texts, lanes):
        window = _advance(w, before, np.zeros((before.shape[1], HIDDEN), np.float32) if anew else state)
        state = window.states[-1]
        step += 1
        for name, slope in _slopes(w, before, after, window).items():
            slope = np.clip(slope, -1, 1)
            first[name] *= 0.9
            first[name] += 0.1 * slope
            second[name] *= 0.99
            second[name] += 0.01 * slope**2
            size = np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6
            w[name] = w[name] - rate * first[name] / (1 - 0.9**step) / size
    return w
