"""Places in a sequence that are chosen by its content alone.

Of all short runs inside a window, the one with the smallest hash is the window's anchor.
Equal windows choose the same anchor at the same distance, so sequences that share a window
meet when they are grouped by anchors, while only a few places of each have to be shuffled.
"""

from __future__ import annotations

import numpy as np

from tickwright.llm.text import mixed


def doubled_hashes(symbols: np.ndarray, power: int) -> np.ndarray:
    """A hash for each run of ``2 ** power`` symbols."""
    h = mixed(symbols.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    for k in range(power):
        step = 1 << k
        if len(h) <= step:
            return np.empty(0, np.uint64)
        h = h[:-step] * np.uint64(0xC2B2AE3D27D4EB4F + 2 * k) + h[step:]
    return mixed(h)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[:-rest], values[rest:]) if rest else values


def window_runs(symbols: np.ndarray, window: int, power: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a sequence as runs of neighbours with one anchor: first start, last start + 1, anchor hash."""
    if len(symbols) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    h = doubled_hashes(symbols, power)
    lowest = _sliding(h, window - (1 << power) + 1, np.minimum)
    # The anchor is the first of equal smallest hashes; once a window has passed it, the next one begins a new run.
    passed = h[: len(lowest) - 1] == lowest[:-1]
    first = np.flatnonzero(np.concatenate([[True], passed | (lowest[1:] != lowest[:-1])]))
    return first, np.append(first[1:], len(lowest)), lowest[first]


def window_hashes(symbols: np.ndarray, window: int) -> np.ndarray:
    """A hash for each window."""
    power = window.bit_length() - 1
    h = doubled_hashes(symbols, power)
    count = len(symbols) - window + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    rest = window - (1 << power)
    return mixed(h[:count] * np.uint64(0x9E3779B97F4A7C15) + h[rest : rest + count])
