"""Word hashes of whole Arrow batches of texts, computed over their bytes with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SLICE_BYTES = 2 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64, a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random 64-bit value per byte; A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    values[65:91] = values[97:123]
    return values


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table telling which bytes lie in the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


# Words end at white space only.
SPACED_WORDS = ~byte_set((9, 13), (32, 32))
# Words of letters and digits; punctuation ends them. Bytes from 128 belong to non-ASCII characters.
PLAIN_WORDS = byte_set((48, 57), (65, 90), (97, 122), (128, 255))


class WordHasher:
    """Hashes the words of texts, ignoring the case of A-Z; build one per task."""

    def __init__(self, word_bytes: np.ndarray) -> None:
        self._is_word = word_bytes
        self._values = _byte_values()
        self._up = self._down = np.ones(0, dtype=np.uint64)

    def _powers(self, n: int) -> None:
        if len(self._up) < n:
            size = max(n, _SLICE_BYTES + (_SLICE_BYTES >> 2))
            for name, base in (("_up", _MULTIPLIER), ("_down", _INVERSE)):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))

    def hash_batch(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per slice of the texts: its first row, bounds of each row's words, and the word hashes.

        Row ``first + i`` has the hashes from ``bounds[i]`` to ``bounds[i + 1]``.
        A null text has no words.
        """
        texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield first, *self._hash(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last

    def _hash(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = self._is_word[data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = bounds[:-1][bounds[:-1] < len(data)]
        before[edges] = False
        after[edges[edges > 0] - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
        self._powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._values[data] * self._up[: len(data)], out=sums[1:])
        hashes = mix((sums[ends + 1] - sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))
        return np.searchsorted(starts, bounds), hashes
