"""A gated recurrent network over words in numpy, with a class-factored output.

The output first names a class and then the word within it.  Frequent words
form classes of equal size with a softmax of their own; every rarer word
belongs to one of the shape classes, inside which words follow their corpus
frequency.  Output weights start at zero and biases at the log frequencies, so
an untrained network is the unigram model.
"""

from __future__ import annotations

import numpy as np

HIDDEN, EMBEDDED = 24, 16
CLASS_WORDS = 32
WINDOW, STREAMS = 32, 64
# Longer training texts run in more streams side by side.
MOST_STREAMS = 256

Weights = dict[str, np.ndarray]


def new_weights(word_counts: np.ndarray, shape_counts: np.ndarray) -> Weights:
    """``word_counts`` of the frequent words, a multiple of 32 of them; ``shape_counts`` of the rest."""
    draw = np.random.default_rng(11)
    classes = word_counts.reshape(-1, CLASS_WORDS) + 0.1
    mass = np.concatenate([classes.sum(1), shape_counts + 0.1])
    inputs = word_counts.size + shape_counts.size
    weights = {
        "embed": draw.normal(0, 0.3, (inputs, EMBEDDED)),
        "into": draw.normal(0, EMBEDDED ** -0.5, (EMBEDDED, 3 * HIDDEN)),
        "again": draw.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN)),
        "bias": np.concatenate([np.full(HIDDEN, 1.0), np.zeros(2 * HIDDEN)]),
        "classes": np.zeros((HIDDEN, mass.size)), "class_bias": np.log(mass / mass.sum()),
        "words": np.zeros((len(classes), HIDDEN, CLASS_WORDS)),
        "word_bias": np.log(classes / classes.sum(1, keepdims=True)),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def class_of(tokens: np.ndarray, weights: Weights) -> np.ndarray:
    frequent = weights["word_bias"].size
    return np.where(tokens < frequent, tokens // CLASS_WORDS, len(weights["word_bias"]) + tokens - frequent)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def step(state: np.ndarray, entered: np.ndarray, again: np.ndarray) -> tuple[np.ndarray, ...]:
    """Next state, and the gates and parts that its gradient needs."""
    back = state @ again
    gates = _sigmoid(entered[:, :2 * HIDDEN] + back[:, :2 * HIDDEN])
    keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
    fresh = np.tanh(entered[:, 2 * HIDDEN:] + reset * back[:, 2 * HIDDEN:])
    return fresh + keep * (state - fresh), keep, reset, fresh, back[:, 2 * HIDDEN:]


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def log_probabilities(states: np.ndarray, targets: np.ndarray, weights: Weights) -> np.ndarray:
    """Natural log of each target's class, times that of a frequent word in its class."""
    group = class_of(targets, weights)
    rows = np.arange(len(targets))
    out = log_softmax(states @ weights["classes"] + weights["class_bias"])[rows, group]
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(len(weights["words"]) + 1))
    for number, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if a < b:
            at = order[a:b]
            inner = log_softmax(states[at] @ weights["words"][number] + weights["word_bias"][number])
            out[at] += inner[np.arange(b - a), targets[at] % CLASS_WORDS]
    return out


def score_texts(tokens: np.ndarray, offsets: np.ndarray, end: int, weights: Weights, window: int = 64) -> np.ndarray:
    """Natural log-likelihood of each text (``tokens`` between ``offsets``); ``end`` precedes the first token.

    Texts run side by side; the state is carried over from window to window to the text's end.
    """
    length = np.diff(offsets)
    order = np.argsort(-length, kind="stable")
    length, start = length[order], offsets[:-1][order]
    entered = weights["embed"] @ weights["into"] + weights["bias"]
    state = np.zeros((len(order), HIDDEN), np.float32)
    total = np.zeros(len(order))
    last = np.full(len(order), end)
    for begin in range(0, int(length.max(initial=0)), window):
        states, targets, owners = [], [], []
        for at in range(begin, min(begin + window, int(length[0]))):
            active = int(np.searchsorted(-length, -at, side="left"))
            state = step(state[:active], entered[last[:active]], weights["again"])[0]
            last = tokens[start[:active] + at]
            states.append(state)
            targets.append(last)
            owners.append(np.arange(active))
        found = log_probabilities(np.concatenate(states), np.concatenate(targets), weights)
        total += np.bincount(np.concatenate(owners), found, len(order))
    out = np.empty(len(order))
    out[order] = total
    return out


def _gradients(inputs: np.ndarray, targets: np.ndarray, state: np.ndarray, end: int,
               weights: Weights) -> tuple[Weights, np.ndarray]:
    """Gradients of the mean loss over one window (steps by streams), and the state after it."""
    steps, streams = inputs.shape
    entered = weights["embed"][inputs] @ weights["into"] + weights["bias"]
    kept, states = [], []
    for at in range(steps):
        state = np.where((inputs[at] == end)[:, None], np.float32(0), state)  # a new text begins
        before = state
        state, *parts = step(state, entered[at], weights["again"])
        kept.append((before, *parts))
        states.append(state)
    grads = {name: np.zeros_like(value) for name, value in weights.items()}
    flat, goal = np.concatenate(states), targets.ravel()
    group, scale = class_of(goal, weights), np.float32(1 / goal.size)
    delta = np.exp(log_softmax(flat @ weights["classes"] + weights["class_bias"]))
    delta[np.arange(len(goal)), group] -= 1
    delta *= scale
    grads["classes"], grads["class_bias"] = flat.T @ delta, delta.sum(0)
    into_state = delta @ weights["classes"].T
    for number in np.unique(group[group < len(weights["words"])]):
        at = np.flatnonzero(group == number)
        inner = np.exp(log_softmax(flat[at] @ weights["words"][number] + weights["word_bias"][number]))
        inner[np.arange(len(at)), goal[at] % CLASS_WORDS] -= 1
        inner *= scale
        grads["words"][number], grads["word_bias"][number] = flat[at].T @ inner, inner.sum(0)
        into_state[at] += inner @ weights["words"][number].T
    into_state = into_state.reshape(steps, streams, HIDDEN)
    later = np.zeros((streams, HIDDEN), np.float32)
    into_entered = np.empty_like(entered)
    for at in reversed(range(steps)):
        before, keep, reset, fresh, back = kept[at]
        grad = into_state[at] + later
        raw_fresh = grad * (1 - keep) * (1 - fresh ** 2)
        raw = np.concatenate([grad * (before - fresh) * keep * (1 - keep),
                              raw_fresh * back * reset * (1 - reset), raw_fresh], axis=1)
        into_entered[at] = raw
        raw = np.concatenate([raw[:, :2 * HIDDEN], raw_fresh * reset], axis=1)
        grads["again"] += before.T @ raw
        later = grad * keep + raw @ weights["again"].T
        later[inputs[at] == end] = 0
    flat_in = into_entered.reshape(-1, 3 * HIDDEN)
    grads["bias"] = flat_in.sum(0)
    grads["into"] = weights["embed"][inputs.ravel()].T @ flat_in
    np.add.at(grads["embed"], inputs.ravel(), flat_in @ weights["into"].T)
    return grads, state


def train(tokens: np.ndarray, end: int, weights: Weights, updates: int, rate: float = 0.01) -> Weights:
    """Truncated backpropagation through time over texts that each close with ``end``; returns new weights.

    All tokens are read at least once; few tokens are read again until ``updates`` are made.
    """
    weights = {name: value.copy() for name, value in weights.items()}
    streams = int(min(STREAMS, max(1, len(tokens) // (4 * WINDOW))))
    streams = max(streams, min(MOST_STREAMS, len(tokens) // (updates * WINDOW)))
    wide = -(-len(tokens) // streams)
    if wide < 2:
        return weights
    goal = np.resize(tokens, wide * streams).reshape(streams, wide).T  # the last stream is filled from the start
    given = np.concatenate([np.full((1, streams), end, goal.dtype), goal[:-1]])
    first = {name: np.zeros_like(value) for name, value in weights.items()}
    second = {name: np.zeros_like(value) for name, value in weights.items()}
    state, at = np.zeros((streams, HIDDEN), np.float32), 0
    for update in range(1, max(updates, -(-wide // WINDOW)) + 1):
        grads, state = _gradients(given[at:at + WINDOW].astype(np.int64), goal[at:at + WINDOW].astype(np.int64), state,
                                  end, weights)
        for name, grad in grads.items():
            first[name] = 0.9 * first[name] + 0.1 * grad
            second[name] = 0.99 * second[name] + 0.01 * grad ** 2
            weights[name] -= (rate * first[name] / (1 - 0.9 ** update)
                              / (np.sqrt(second[name] / (1 - 0.99 ** update)) + 1e-6)).astype(np.float32)
        at += WINDOW
        if at >= wide:
            at, state = 0, np.zeros_like(state)
    return weights
