"""Sparse multinomial logistic regression on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SLOTS = 1 << 15
Example = tuple[np.ndarray, np.ndarray]


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def grams(texts: list[str | None], fold: bool, orders: tuple[int, ...] = (1, 2, 3)) -> Iterator[Example]:
    """Each text's hashed n-gram slots and their counts.  With ``fold``, case is
    ignored and every character but letters is a blank."""
    for text in texts:
        text = (text or "").lower() if fold else text or ""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        if fold:
            codes = np.where(letters()[codes], codes, 32)
        counts, h = np.zeros(SLOTS, np.int64), np.zeros(len(codes), np.uint32)
        for n in range(1, max(orders) + 1):
            h = (h[:max(0, len(codes) - n + 1)] * np.uint32(0x01000193) + codes[n - 1:]) * np.uint32(0x9E3779B1)
            if n in orders:
                counts += np.bincount((h >> np.uint32(17)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(counts)
        yield slots.astype(np.int32), counts[slots].astype(np.int32)


def weighted(example: Example, idf: np.ndarray) -> Example:
    """TF-IDF values of unit length."""
    slots, counts = example
    x = (1 + np.log(np.maximum(counts, 1))) * idf[slots]
    return slots, x / max(np.sqrt(x @ x), 1e-12)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(examples: list[Example], targets: np.ndarray, size: int = SLOTS, epochs: int = 3, alpha: float = 1.0, beta: float = 1.0,
                      l1: float = 0.05, l2: float = 0.01, seed: int = 3) -> np.ndarray:
    """Weights ``(size, classes)`` by follow-the-regularised-leader with an
    elastic-net penalty.  ``targets`` holds each example's class probabilities."""
    classes = targets.shape[1]
    z, n = np.zeros((size, classes)), np.zeros((size, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            slots, x = examples[i]
            zi, ni = z[slots], n[slots]
            w = weights(zi, ni)
            g = x[:, None] * (softmax(x @ w) - targets[i])
            after = ni + g * g
            z[slots] = zi + g - (np.sqrt(after) - np.sqrt(ni)) / alpha * w
            n[slots] = after
    return weights(z, n)


def temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the logits that makes the probabilities fit held-back classes best."""
    if not len(logits):
        return 1.0
    tried = np.geomspace(0.02, 20, 80)
    loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(classes)), classes], 1e-12)).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])
