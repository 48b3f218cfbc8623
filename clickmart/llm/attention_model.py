"""A small causal self-attention model over subwords, trained and applied in numpy.

Every subword has an embedding. Attention, with a learned bias by distance,
looks back over the window; what it finds and the latest subword together
predict the next one. The prediction takes two steps, first a class of subwords
and then one of its members, so that its cost grows with the square root of the
vocabulary.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW, OVERLAP = 32, 8
HEADS, KEY, HIDDEN, EMBEDDING = 1, 8, 32, 32
#: Windows in a batch of training: until ``EARLY`` symbols were learned from, and after.
SMALLEST, LARGEST, EARLY = 64, 512, 1 << 20
#: Symbols that are no subword of the training texts: a text's start, any unseen subword, a text's end.
START, UNSEEN, END = 0, 1, 2
#: Windows that attention handles at once, so that they stay in the processor's cache.
_PART = 32
#: Predictions made at once, for the same reason.
_ROWS = 1024
_GAP = np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None, :]


def windows(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs per window (the symbols before each place) and the number of the symbol each place predicts, or -1.

    Windows of a text overlap; a place that an earlier window has predicted gives context only.
    """
    sizes = np.diff(offsets)
    count = 1 + np.maximum(0, -(-(sizes - WINDOW) // (WINDOW - OVERLAP)))
    text = np.repeat(np.arange(len(sizes)), count)
    step = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    place = (step * (WINDOW - OVERLAP))[:, None] + np.arange(WINDOW)[None, :]
    target = offsets[:-1][text][:, None] + place
    inside = place < sizes[text][:, None]
    before = np.where(inside & (place > 0), ids[np.clip(target - 1, 0, len(ids) - 1)], START)
    return before, np.where(inside & ((np.arange(WINDOW) >= OVERLAP) | (step == 0)[:, None]), target, -1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Softmax in place; a ceiling is cheaper than finding each row's largest value."""
    np.minimum(logits, 60, out=logits)
    np.exp(logits, out=logits)
    logits *= 1 / ((logits @ np.ones(logits.shape[-1], logits.dtype))[..., None] + np.float32(1e-30))
    return logits


def _weights(p: dict[str, np.ndarray], k: int) -> np.ndarray:
    """Weights of all classes, then of the members of class ``k``, with their biases as the last column."""
    return np.concatenate((np.column_stack((p["classes"], p["class_bias"])), np.column_stack((p["members"][k], p["member_bias"][k]))))


def _exponentials(states: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unscaled chances; the states end in a 1 and have no component beyond it, which bounds the logits."""
    logits = states @ weights.T
    if np.abs(weights).sum(axis=1).max() > 60:
        np.minimum(logits, 60, out=logits)
    return np.exp(logits, out=logits)


@dataclass
class AttentionModel:
    """Parameters by name; subword numbers should run from frequent to rare, since neighbours share a class."""

    parts: dict[str, np.ndarray]

    @classmethod
    def new(cls, counts: np.ndarray) -> AttentionModel:
        """An untrained model that predicts every symbol by its count."""
        rng = np.random.default_rng(5)
        side = int(np.ceil(np.sqrt(len(counts))))
        share = np.full(side * side, 1e-9)
        share[:len(counts)] = np.maximum(counts, 0.1) / np.maximum(counts, 0.1).sum()
        share = share.reshape(side, side)
        distance = np.zeros((HEADS, WINDOW))
        distance -= np.arange(WINDOW) * np.linspace(0.2, 0, HEADS)[:, None]
        parts = {
            "embedding": rng.normal(0, 0.3, (len(counts), EMBEDDING)),
            "project": rng.normal(0, 0.2, (EMBEDDING, 2 * HEADS * KEY + 2 * HIDDEN)),
            "distance": distance,
            "classes": np.zeros((side, HIDDEN)), "class_bias": np.log(share.sum(axis=1)),
            "members": np.zeros((side, side, HIDDEN)), "member_bias": np.log(share / share.sum(axis=1, keepdims=True)),
        }
        return cls({name: part.astype(np.float32) for name, part in parts.items()})

    def mask(self) -> np.ndarray:
        return np.where(_GAP >= 0, self.parts["distance"][:, np.maximum(_GAP, 0)], np.float32(-1e9))

    def attend(self, inputs: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hidden state after each place of every window, from the projected embeddings; with what led to it."""
        count = len(inputs)
        query, key = (inputs[:, :, i * HEADS * KEY:(i + 1) * HEADS * KEY].reshape(count, WINDOW, HEADS, KEY).transpose(0, 2, 1, 3) for i in (0, 1))
        value = inputs[:, :, 2 * HEADS * KEY:-HIDDEN].reshape(count, WINDOW, HEADS, -1).transpose(0, 2, 1, 3)
        # Matrix products are several times faster on arrays in one piece.
        value = np.ascontiguousarray(value)
        weights = np.ascontiguousarray(query) @ np.ascontiguousarray(key.transpose(0, 1, 3, 2))
        weights += mask
        _softmax(weights)
        found = (weights @ value).transpose(0, 2, 1, 3).reshape(count, WINDOW, HIDDEN)
        return np.tanh(found + inputs[:, :, -HIDDEN:]), query, key, value, weights

    def log_chances(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of every symbol, given those before it in its text (from ``OVERLAP`` to ``WINDOW`` of them)."""
        p, mask, side = self.parts, self.mask(), len(self.parts["classes"])
        table = p["embedding"] @ p["project"]
        before, target = windows(ids, offsets)
        # Symbols in the order of their classes, so that the hidden states of a class lie together.
        order = np.argsort((ids // side).astype(np.int16), kind="stable")
        place, ordered = np.empty(len(ids), np.int64), ids[order]
        place[order] = np.arange(len(ids))
        hidden = np.ones((len(ids), HIDDEN + 1), np.float32)
        for start in range(0, len(before), _PART):
            part = target[start:start + _PART]
            scored = part >= 0
            hidden[place[part[scored]], :HIDDEN] = self.attend(table.take(before[start:start + _PART], axis=0), mask)[0][scored]
        found = np.empty(len(ids), np.float32)
        cuts = np.searchsorted(ordered // side, np.arange(side + 1))
        halves = np.repeat(np.eye(2, dtype=np.float32), side, axis=0)
        for k in range(side):
            weights = _weights(p, k)
            for start in range(cuts[k], cuts[k + 1], _ROWS):
                at = slice(start, min(start + _ROWS, cuts[k + 1]))
                chances = _exponentials(hidden[at], weights)
                found[at] = chances[:, k] * chances[np.arange(len(chances)), side + ordered[at] % side] / ((chances @ halves).prod(axis=1) + np.float32(1e-30))
        found = found[place]
        return np.log(np.maximum(found, 1e-30))

    def slopes(self, before: np.ndarray, target: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Gradient of the mean loss over some windows, and the loss; ``target`` has the symbol to predict, or -1."""
        p, mask, side = self.parts, self.mask(), len(self.parts["classes"])
        used = np.zeros(len(p["embedding"]), bool)
        used[before] = True
        symbols, row = np.flatnonzero(used), np.cumsum(used) - 1
        embedded, before = p["embedding"][symbols], row[before]
        table = embedded @ p["project"]
        parts = [slice(start, start + _PART) for start in range(0, len(before), _PART)]
        attended = [self.attend(table.take(before[part], axis=0), mask) for part in parts]

        # Predictions in the order of their classes: each class needs one product for all its places.
        places = np.flatnonzero(target >= 0)
        places = places[np.argsort((target.ravel()[places] // side).astype(np.int16), kind="stable")]
        wanted, count = target.ravel()[places], max(len(places), 1)
        hidden = np.concatenate([state.reshape(-1, HIDDEN) for state, *_ in attended]).take(places, axis=0)
        states = np.column_stack((hidden, np.ones(len(hidden), hidden.dtype)))
        slope = {name: np.zeros_like(part) for name, part in p.items()}
        back, loss = np.empty_like(hidden), 0.0
        cuts = np.searchsorted(wanted // side, np.arange(side + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            weights = _weights(p, k)
            for start in range(cuts[k], cuts[k + 1], _ROWS):
                at = slice(start, min(start + _ROWS, cuts[k + 1]))
                error, state = _exponentials(states[at], weights), states[at]
                rows = np.arange(len(error))
                for columns, symbol in ((error[:, :side], k), (error[:, side:], wanted[at] % side)):
                    columns *= (1 / (columns @ np.ones(side, error.dtype)))[:, None]
                    own = columns[rows, symbol]
                    loss -= np.log(own + 1e-30).sum()
                    columns[rows, symbol] = own - 1
                back[at] = error @ weights[:, :HIDDEN]
                change = error.T @ state / count
                slope["classes"] += change[:side, :HIDDEN]
                slope["class_bias"] += change[:side, HIDDEN]
                slope["members"][k] += change[side:, :HIDDEN]
                slope["member_bias"][k] += change[side:, HIDDEN]

        inner = np.zeros((before.size, HIDDEN), hidden.dtype)
        hidden *= hidden
        np.subtract(1, hidden, out=hidden)
        hidden *= back
        hidden *= hidden.dtype.type(1 / count)
        inner[places] = hidden
        inner = inner.reshape(*before.shape, HIDDEN)
        by_place, by_gap = np.empty((before.size, EMBEDDING), hidden.dtype), np.zeros_like(mask)
        for part, (_, query, key, value, weights) in zip(parts, attended, strict=True):
            found = inner[part].reshape(len(value), WINDOW, HEADS, -1).transpose(0, 2, 1, 3)
            pull = found @ value.transpose(0, 1, 3, 2)
            pull *= weights
            pull -= weights * (pull @ np.ones(WINDOW, pull.dtype))[..., None]
            by_gap += pull.sum(axis=0)
            blocks = pull @ np.ascontiguousarray(key), pull.transpose(0, 1, 3, 2) @ np.ascontiguousarray(query), weights.transpose(0, 1, 3, 2) @ found
            outer = np.concatenate([b.transpose(0, 2, 1, 3).reshape(len(value) * WINDOW, -1) for b in blocks] + [inner[part].reshape(-1, HIDDEN)], axis=1)
            slope["project"] += embedded.take(before[part].ravel(), axis=0).T @ outer
            by_place[part.start * WINDOW:part.stop * WINDOW] = outer @ p["project"].T
        for head in range(HEADS):
            slope["distance"][head] = np.bincount(np.maximum(_GAP, 0).ravel(), by_gap[head].ravel(), WINDOW)
        order = np.argsort(before.ravel().astype(np.int32), kind="stable")
        first = np.searchsorted(before.ravel()[order], np.arange(len(symbols)))
        slope["embedding"][symbols] = np.add.reduceat(by_place.take(order, axis=0), first, axis=0)
        return slope, float(loss) / count

    def train(self, ids: np.ndarray, offsets: np.ndarray, steps: int | None = None, pace: float = 0.05, seen: dict | None = None,
              done: int = 0) -> dict[str, np.ndarray]:
        """Adagrad over random windows: ``steps`` batches, or every window once. Returns the summed squared gradients, with which training can go on.

        ``done`` symbols were learned from before this call. Large batches are
        cheaper; small ones learn more from few texts, so training begins with them.
        """
        before, target = windows(ids, offsets)
        target = np.where(target >= 0, ids[np.maximum(target, 0)], -1)
        rng = np.random.default_rng(7)
        past = {name: np.zeros_like(part) + (seen or {}).get(name, 1e-6) for name, part in self.parts.items()}
        order, start = rng.permutation(len(before)), 0
        while steps if steps is not None else start < len(before):
            size = SMALLEST if steps or done + start * WINDOW < EARLY else LARGEST
            batch = rng.integers(0, len(before), size) if steps else order[start:start + size]
            steps, start = steps and steps - 1, start + size
            slope, _ = self.slopes(before[batch], target[batch])
            for name, part in self.parts.items():
                past[name] += slope[name] ** 2
                part -= pace * slope[name] / np.sqrt(past[name])
        return past

    def vector(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts.values()])

    def with_vector(self, values: np.ndarray) -> AttentionModel:
        """A model of this shape with other parameters, in the order of ``vector``."""
        cuts = np.cumsum([part.size for part in self.parts.values()])[:-1]
        return AttentionModel({name: new.reshape(part.shape).astype(np.float32)
                               for (name, part), new in zip(self.parts.items(), np.split(values, cuts), strict=True)})
