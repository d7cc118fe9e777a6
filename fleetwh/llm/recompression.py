"""Locally consistent names for token sequences, by recompression.

Rounds replace neighbouring symbols by new ones: a pair whose first symbol is
of the left class and whose second is of the right class, and runs of one
symbol. A new name is a hash of what it replaces, so every task gives equal
sequences equal names without asking another. Only the ends of a repeated
passage depend on what surrounds it; its interior symbols are the same
wherever it occurs.
"""

from __future__ import annotations

import numpy as np

#: Three rounds give symbols of up to eight tokens. With fewer, unrelated windows share anchors; longer symbols fit
#: into fewer of the windows around them, so that neighbouring windows share theirs less often.
ROUNDS = 3
_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_NONE = np.uint64(2**64 - 1)
#: Tokens worked on at once, so that the arrays stay in the processor's cache.
PIECE = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finalizer of the SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def compress(names: np.ndarray, low: np.ndarray, high: np.ndarray, level: int):
    """One round over symbols that the tokens ``[low, high)`` determine.

    Returns the new ``names, low, high`` and which symbols are new. A pair is
    determined by its two parts; whatever else stands between symbols also by
    the neighbours that left it alone.
    """
    size = len(names)
    left = (names >> np.uint64(level)) & np.uint64(1) == 0
    pair = np.zeros(size + 1, bool)  # with the next symbol
    pair[: size - 1] = left[:-1] & ~left[1:]
    taken = pair[:size].copy()
    taken[1:] |= pair[: size - 1]
    joined = np.zeros(size, bool)  # to the symbol before
    joined[1:] = pair[: size - 1] | ((names[1:] == names[:-1]) & ~taken[1:] & ~taken[:-1])
    first = np.flatnonzero(~joined)
    after = np.append(first[1:], size)
    last, length, is_pair = after - 1, after - first, pair[first]
    new = length > 1
    merged = names[first].copy()
    other = np.where(is_pair, names[last], length.astype(np.uint64))
    merged[new] = mix(merged[new] * _ODD[0] + other[new] + np.uint64(level))
    # Two symbols beyond each end; what lies outside the array is unknown.
    low_at = np.concatenate([np.full(2, -(1 << 40)), low])
    high_at = np.concatenate([high, np.full(2, 1 << 40)])
    names_at = np.concatenate([names[:1], names, names[-1:]])
    same_before, same_after = names_at[first] == names[first], names_at[last + 2] == names[last]
    new_low = np.where(is_pair, low[first], np.where(same_before, low_at[first], low_at[first + 1]))
    new_high = np.where(is_pair, high[last], np.where(same_after, high_at[last + 2], high_at[last + 1]))
    return merged, new_low, new_high, new


def _anchors(names: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window of one piece."""
    size = len(names)
    rank = lambda level, x: (np.uint64(ROUNDS - level) << np.uint64(60)) | (x >> np.uint64(4))
    # best[k, i]: the least symbol that exactly the tokens [i, i + k + 1) determine
    best = np.full((window, size), _NONE)
    best[0] = rank(0, names)
    low = np.arange(size)
    high = low + 1
    for level in range(1, ROUNDS + 1):
        names, low, high, new = compress(names, low, high, level)
        use = new & (high - low <= window)
        np.minimum.at(best, (high[use] - low[use] - 1, low[use]), rank(level, names[use]))
        if len(names) < 2:
            break
    least = best[0]
    for k in range(1, window):
        least = np.minimum(best[k, : size - k], np.minimum(least[:-1], least[1:]))
    return least


def window_anchors(names: np.ndarray, window: int) -> np.ndarray:
    """For every run of ``window`` tokens, the highest symbol that it determines by itself.

    Of several such symbols the least name is taken, so equal windows have
    equal anchors whatever surrounds them, and neighbouring windows mostly
    share theirs. ``names`` are well-scattered 64-bit token names.
    """
    count = len(names) - window + 1
    if count < 1:
        return np.empty(0, np.uint64)
    return np.concatenate([_anchors(names[i : i + PIECE + window - 1], window) for i in range(0, count, PIECE)])


def window_names(names: np.ndarray, window: int) -> np.ndarray:
    """A 64-bit name for every run of ``window`` tokens; with the run's anchor it stands for the run's content."""
    count = max(0, len(names) - window + 1)
    name = np.zeros(count, np.uint64)
    for i in range(window):
        name = (name ^ names[i : i + count]) * _ODD[1]
        name ^= name >> np.uint64(32)
    return mix(name)
