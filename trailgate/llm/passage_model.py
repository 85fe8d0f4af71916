"""Attention over passages: a document classifier trained from document labels alone.

A document is a bag of passages. Every passage is encoded, a gated attention network weighs the
passages, and the weighted sum of their codes is scored, so a few telling passages can decide about a
long document. Labels are needed for documents only; the attention learns which passages matter.

This module is plain NumPy and runs inside tasks; ``quality`` applies it to tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PASSAGE_BYTES = 512
_SLICE_BYTES = 2048 * PASSAGE_BYTES
SHORT = 64
PAIRS = 256
FEATURES = PAIRS + 2


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of the texts, and how many passages each text has (at least one).

    A passage is described by its profile of adjacent byte pairs, hashed to a fixed width, by how often
    two of its pairs are equal, which does not depend on its length, and by its length. Profiles of
    very short passages say little and are damped.
    """
    passages = np.array([max(1, round(len(t) / PASSAGE_BYTES)) for t in texts])
    data = np.frombuffer(b"".join(t + b"\n" for t in texts) + b"\n", np.uint8).astype(np.int64)
    sizes = np.array([len(t) + 1 for t in texts])
    within = np.arange(len(data) - 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first, last = np.cumsum(passages) - passages, np.repeat(passages, sizes) - 1
    passage = np.repeat(first, sizes) + np.minimum(within // PASSAGE_BYTES, last)
    pair = (data[:-1] * 37 + data[1:] * 101) % 1021 % PAIRS
    total = int(passages.sum())
    counts = np.bincount(passage * PAIRS + pair, minlength=total * PAIRS).reshape(total, PAIRS).astype(np.float32)
    size = counts.sum(1, keepdims=True)
    repeats = (counts * (counts - 1)).sum(1, keepdims=True) / np.maximum(size * (size - 1), 1)
    profile = counts / (size + SHORT)
    return np.hstack((np.sqrt(profile) * 4, np.sqrt(repeats) * 4, size / PASSAGE_BYTES)).astype(np.float32), passages


def slices(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Whole texts in groups of bounded size; longer texts are cut between passages."""
    owners, parts, size = [], [], 0
    for owner, text in enumerate(texts):
        for at in range(0, max(len(text), 1), _SLICE_BYTES):
            owners.append(owner)
            parts.append(text[at : at + _SLICE_BYTES])
            size += len(parts[-1])
            if size >= _SLICE_BYTES:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class PassageModel:
    """Weights: passage encoder, the two branches of the gated attention, and the document scorer."""

    encode: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    output: np.ndarray

    def _passages(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        code = np.tanh(features @ self.encode[:-1] + self.encode[-1])
        content = np.tanh(code @ self.content[:-1] + self.content[-1])
        gate = _sigmoid(code @ self.gate[:-1] + self.gate[-1])
        return code, content, gate, (content * gate) @ self.attend

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text, from all its passages."""
        weighted, weights = np.zeros((len(texts), self.encode.shape[1])), np.zeros(len(texts))
        for owners, parts in slices(texts):
            features, passages = passage_features(parts)
            code, _, _, attention = self._passages(features)
            owner = np.repeat(owners, passages)
            # Attention is bounded by the sum of |attend|, so the exponential needs no shift.
            weight = np.exp(attention.astype(np.float64))
            np.add.at(weighted, owner, code * weight[:, None])
            np.add.at(weights, owner, weight)
        return _sigmoid(weighted / weights[:, None] @ self.output[:-1] + self.output[-1])

    def gradients(self, features: np.ndarray, passages: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy of a batch of documents, in the order of the fields."""
        code, content, gate, attention = self._passages(features)
        starts = np.cumsum(passages) - passages
        spread = lambda per_document: np.repeat(per_document, passages, axis=0)
        weight = np.exp(attention)
        weight /= spread(np.add.reduceat(weight, starts))
        pooled = np.add.reduceat(code * weight[:, None], starts)
        error = (_sigmoid(pooled @ self.output[:-1] + self.output[-1]) - labels) / len(labels)
        d_pooled = spread(np.outer(error, self.output[:-1]))
        d_weight = (code * d_pooled).sum(1)
        d_attention = weight * (d_weight - spread(np.add.reduceat(weight * d_weight, starts)))
        d_both = np.outer(d_attention, self.attend)
        d_content, d_gate = d_both * gate * (1 - content**2), d_both * content * gate * (1 - gate)
        d_code = d_pooled * weight[:, None] + d_content @ self.content[:-1].T + d_gate @ self.gate[:-1].T
        d_code *= 1 - code**2
        with_bias = lambda below, above: np.vstack((below.T @ above, above.sum(0)))
        return [
            with_bias(features, d_code),
            with_bias(code, d_content),
            with_bias(code, d_gate),
            (content * gate).T @ d_attention,
            np.append(pooled.T @ error, error.sum()),
        ]


def train(
    bags: list[np.ndarray], labels: np.ndarray, hidden: int = 24, epochs: int = 30, batch: int = 64, seed: int = 7
) -> PassageModel:
    """Fit by Adam on bags of passage features with one label (0 or 1) each."""
    random = np.random.default_rng(seed)
    start = lambda *shape: (random.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    model = PassageModel(start(FEATURES + 1, hidden), start(hidden + 1, hidden), start(hidden + 1, hidden), start(hidden), start(hidden + 1))
    weights = list(vars(model).values())
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for epoch in range(epochs):
        rate = 0.003 * (1 - epoch / epochs)
        order = random.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen, step = order[at : at + batch], step + 1
            features = np.concatenate([bags[i] for i in chosen])
            gradients = model.gradients(features, np.array([len(bags[i]) for i in chosen]), labels[chosen])
            for w, g, m, s in zip(weights, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g**2 - s)
                w -= rate * ((m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8) + 1e-3 * w)
    return model
