"""A small bidirectional LSTM that labels every item of a sequence, in numpy.

Sequences of any length run side by side without padding: sorted by length, the
first few of them are those that still have an item at a step.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def new_weights(rng: np.random.Generator, inputs: int, hidden: int) -> Weights:
    def draw(*shape):
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)

    weights = {"out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}
    for way in ("forward", "backward"):
        start = np.zeros(4 * hidden, np.float32)
        start[hidden:2 * hidden] = 1  # remember at first
        weights |= {f"{way}_in": draw(inputs, 4 * hidden), f"{way}_state": draw(hidden, 4 * hidden), f"{way}_start": start}
    return weights


def steps(lengths: np.ndarray, backward: bool) -> list[np.ndarray]:
    """Row numbers of the items at each step, the longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    if backward:
        return [first[:n] + sizes[:n] - 1 - t for t, n in enumerate(alive)]
    return [first[:n] + t for t, n in enumerate(alive)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def sweep(driven: np.ndarray, state: np.ndarray, rows: list[np.ndarray], trace: list | None = None) -> np.ndarray:
    """Hidden state at each item, from its driven gates and the states before it."""
    size = len(state)
    out = np.zeros((len(driven), size), np.float32)
    h = c = np.zeros((len(rows[0]) if rows else 0, size), np.float32)
    for at in rows:
        before, kept = h[:len(at)], c[:len(at)]
        gates = driven[at] + before @ state
        opened = sigmoid(gates[:, :3 * size])
        new = np.tanh(gates[:, 3 * size:])
        take, keep, show = opened[:, :size], opened[:, size:2 * size], opened[:, 2 * size:]
        c = keep * kept + take * new
        shown = np.tanh(c)
        h = out[at] = show * shown
        if trace is not None:
            trace.append((before, kept, take, keep, show, new, shown))
    return out


def sweep_gradient(slope: np.ndarray, state: np.ndarray, rows: list[np.ndarray], trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the driven gates and of the state weights, given that of the output."""
    size = len(state)
    driven, states = np.zeros((len(slope), 4 * size), np.float32), np.zeros_like(state)
    later_h, later_c = np.zeros((2, len(rows[0]) if rows else 0, size), np.float32)
    for at, (before, kept, take, keep, show, new, shown) in zip(reversed(rows), reversed(trace)):
        dh = later_h[:len(at)] + slope[at]
        dc = later_c[:len(at)] + dh * show * (1 - shown ** 2)
        gates = driven[at] = np.concatenate([dc * new * take * (1 - take), dc * kept * keep * (1 - keep),
                                             dh * shown * show * (1 - show), dc * take * (1 - new ** 2)], axis=1)
        states += before.T @ gates
        later_h[:len(at)], later_c[:len(at)] = gates @ state.T, dc * keep
    return driven, states


def chance(weights: Weights, driven: dict[str, np.ndarray], lengths: np.ndarray) -> np.ndarray:
    """Probability of the label for each item. ``driven`` has each direction's
    inputs times its input weights."""
    both = [sweep(driven[way] + weights[f"{way}_start"], weights[f"{way}_state"], steps(lengths, way == "backward"))
            for way in ("forward", "backward")]
    return sigmoid(np.concatenate(both, axis=1) @ weights["out"] + weights["bias"])


def gradient(weights: Weights, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradient of the mean log loss over all items."""
    done = {}
    for way in ("forward", "backward"):
        rows, trace = steps(lengths, way == "backward"), []
        h = sweep(x @ weights[f"{way}_in"] + weights[f"{way}_start"], weights[f"{way}_state"], rows, trace)
        done[way] = h, rows, trace
    both = np.concatenate([done["forward"][0], done["backward"][0]], axis=1)
    error = ((sigmoid(both @ weights["out"] + weights["bias"]) - labels) / len(labels)).astype(np.float32)
    slopes = {"out": both.T @ error, "bias": error.sum(keepdims=True)}
    size = len(weights["forward_state"])
    for way, part in (("forward", slice(0, size)), ("backward", slice(size, None))):
        _, rows, trace = done[way]
        driven, states = sweep_gradient(np.outer(error, weights["out"][part]), weights[f"{way}_state"], rows, trace)
        slopes |= {f"{way}_in": x.T @ driven, f"{way}_state": states, f"{way}_start": driven.sum(axis=0)}
    return slopes


def fit(sequences: list[np.ndarray], labels: list[np.ndarray], hidden: int, rounds: int, together: int = 32,
        rate: float = 0.01, seed: int = 0) -> Weights:
    """Train on labelled sequences with Adam, ``together`` of them a step, in
    steps that become smaller and smaller."""
    rng = np.random.default_rng(seed)
    weights = new_weights(rng, sequences[0].shape[1], hidden)
    mean, square = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    step, last = 0, rounds * -(-len(sequences) // together)
    for _ in range(rounds):
        order = rng.permutation(len(sequences))
        for i in range(0, len(order), together):
            chosen = order[i:i + together]
            found = gradient(weights, np.concatenate([sequences[j] for j in chosen]),
                             np.array([len(sequences[j]) for j in chosen]), np.concatenate([labels[j] for j in chosen]))
            step += 1
            for k, slope in found.items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope ** 2
                weights[k] = weights[k] - (rate * (1 - (step - 1) / last) * (mean[k] / (1 - 0.9 ** step))
                                           / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return weights
