"""Word shingles of texts as 64-bit hashes, computed over whole buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORDS = 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.default_rng(20240229)
_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(1, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self) -> None:
        self._up = self._down = np.zeros(0, np.uint64)

    def _words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of texts that lie in ``data`` one after another, and each text's first word."""
        if len(data) >= len(self._up):
            self._up, self._down = _powers(_BASE, 2 * len(data) + 1), _powers(_BASE_INVERSE, 2 * len(data) + 1)
        word = ~_BLANK[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[bounds] = True
        starts = np.flatnonzero(word & (cut[:-1] | ~np.concatenate([[False], word[:-1]])))
        ends = np.flatnonzero(word & (cut[1:] | ~np.concatenate([word[1:], [False]]))) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[_LOWER[data]] * self._up[: len(data)], dtype=np.uint64)])
        return _mix((sums[ends] - sums[starts]) * self._down[starts]), np.searchsorted(starts, bounds)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """One array a text: the hashes of its five-word shingles, or of all its words if it has fewer."""
        raw = [(t or "").encode() for t in texts.to_pylist()]
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        words, first = self._words(data, np.cumsum([0, *map(len, raw)]))
        if len(words) >= WORDS:
            rows = len(words) - WORDS + 1
            hashes = _mix(sum((words[i : i + rows] * _PLACES[i] for i in range(WORDS)), np.zeros(rows, np.uint64)))
        out = []
        for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            n = high - low
            if n >= WORDS:
                out.append(np.unique(hashes[low : high - WORDS + 1]))
            else:
                whole = (words[low:high] * _PLACES[:n]).sum(dtype=np.uint64) + np.uint64(n)
                out.append(_mix(np.array([whole] if n else [], dtype=np.uint64)))
        return out
