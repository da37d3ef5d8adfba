"""64-bit hashes of the words of whole texts, by array arithmetic.

A running polynomial sum over the bytes of many texts gives the hash of any
stretch as a difference of two sums.  Words are runs of bytes other than ASCII
white space, with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]


class WordHasher:
    """Hashes of the words of texts, in order."""

    def __init__(self):
        self._grow(2 * _CHUNK)

    def _grow(self, n: int) -> None:
        self.up = _powers(_BASE, n)
        self.down = _powers(pow(_BASE, -1, 1 << 64), n)

    def _chunk(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and starts of the words of one chunk."""
        if len(data) > len(self.up):
            self._grow(len(data))
        codes = np.frombuffer(data, dtype=np.uint8)
        inside = np.zeros(len(codes) + 2, dtype=np.int8)
        inside[1:-1] = ~_SPACE[codes]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[codes] * self.up[: len(codes)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts]), starts

    def __call__(self, text: str | None) -> np.ndarray:
        """Word hashes of one text of any length; long texts go in chunks that end at white space."""
        data, parts, at = (text or "").encode(), [], 0
        while at < len(data):
            end = at + _CHUNK
            while end < len(data) and data[end] not in b" \t\n\x0b\x0c\r":
                end += 1
            parts.append(self._chunk(data[at:end])[0])
            at = end
        return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)
