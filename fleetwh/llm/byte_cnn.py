"""A small convolutional network over the bytes of a text, in numpy.

Filters of several widths slide over windows of fixed length; each keeps its
strongest response in a window, and a softmax layer turns those into class
probabilities. On single bytes a filter is a table look-up per position, and
for applying the trained network two neighbouring bytes are looked up at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np

WINDOW = 512
WIDTHS = (2, 4)
FILTERS = 8
#: Windows worked on at once: their filter responses take about 4 MB.
AT_ONCE = 256


def text_windows(text: bytes) -> np.ndarray:
    """All of ``text`` in windows that overlap by the widest filter less one, the last one padded with zeros."""
    overlap = max(WIDTHS) - 1
    step = WINDOW - overlap
    count = max(1, -(-(len(text) - overlap) // step))
    padded = np.zeros(count * step + overlap, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


@dataclass
class ByteCnn:
    """``filters[w]`` has shape (w, 256, FILTERS); ``dense`` maps pooled responses (and a constant 1) to classes."""

    filters: dict[int, np.ndarray]
    dense: np.ndarray
    _pairs: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return {"filters": self.filters, "dense": self.dense, "_pairs": {}}

    def _pair_tables(self) -> dict[int, list[np.ndarray]]:
        if not self._pairs:
            for width, w in self.filters.items():
                self._pairs[width] = [
                    (w[i][:, None] + w[i + 1][None, :]).reshape(256 * 256, -1) for i in range(0, width, 2)
                ]
        return self._pairs

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Class scores of each window."""
        pairs = windows[:, :-1].astype(np.uint16) << 8 | windows[:, 1:]
        pooled = []
        for width, tables in self._pair_tables().items():
            span = WINDOW - width + 1
            response = tables[0].take(pairs[:, :span], axis=0)
            for i, table in enumerate(tables[1:], 1):
                response += table.take(pairs[:, 2 * i : 2 * i + span], axis=0)
            pooled.append(np.maximum(response.max(axis=1), 0))
        pooled.append(np.ones((len(windows), 1), np.float32))
        return np.concatenate(pooled, axis=1) @ self.dense

    def text_logits(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """For each text the class scores of all its windows, computed in batches across texts."""
        waiting: list[int] = []
        parts: list[np.ndarray] = []
        held = 0
        for text in texts:
            windows = text_windows(text)
            waiting.append(len(windows))
            parts.append(windows)
            held += len(windows)
            if held >= AT_ONCE:
                yield from self._split(parts, waiting)
                waiting, parts, held = [], [], 0
        if waiting:
            yield from self._split(parts, waiting)

    def _split(self, parts: list[np.ndarray], counts: list[int]) -> list[np.ndarray]:
        windows = np.concatenate(parts)
        scores = np.concatenate([self.logits(windows[i : i + AT_ONCE]) for i in range(0, len(windows), AT_ONCE)])
        return np.split(scores, np.cumsum(counts)[:-1])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    windows: np.ndarray, labels: np.ndarray, classes: int, weights: np.ndarray | None = None,
    steps: int = 1200, batch: int = 64, rate: float = 0.01, seed: int = 0,
) -> ByteCnn:
    """Fit a network to labelled windows with Adam; the same input and seed give the same network."""
    rng = np.random.default_rng(seed)
    filters = {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, classes)).astype(np.float32)
    values = [*filters.values(), dense]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    weights = np.ones(len(labels), np.float32) if weights is None else weights
    columns = np.arange(FILTERS)
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(labels), batch)
        x, y = windows[pick], labels[pick]
        pooled, best = [], []
        for width, w in filters.items():
            span = WINDOW - width + 1
            response = sum(w[i].take(x[:, i : i + span], axis=0) for i in range(width))
            at = response.argmax(axis=1)
            best.append(at)
            pooled.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
        hidden = np.concatenate([*(np.maximum(p, 0) for p in pooled), np.ones((batch, 1), np.float32)], axis=1)
        error = softmax(hidden @ dense)
        error[np.arange(batch), y] -= 1
        error *= weights[pick, None] / batch
        back = error @ dense.T
        slopes = []
        for k, (width, w) in enumerate(filters.items()):
            part = back[:, k * FILTERS : (k + 1) * FILTERS] * (pooled[k] > 0)
            slope = np.zeros_like(w)
            for i in range(width):
                np.add.at(slope[i], (np.take_along_axis(x, best[k] + i, axis=1), columns), part)
            slopes.append(slope)
        slopes.append(hidden.T @ error)
        for value, slope, (mean, square) in zip(values, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ByteCnn(filters, dense)
