"""Hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_dice = np.random.Generator(np.random.PCG64(20_240_801))
#: A random 64-bit value for each byte: 0 for white space, one value for both cases of A-Z.
_BYTES = _dice.integers(1, 1 << 63, 256, dtype="uint64") | np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_BYTES[[32, 9, 10, 11, 12, 13]] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, number of words of each text).

    `texts` is binary without nulls. Words stand between ASCII white space;
    A-Z count as lower case. Two different words share a hash with a
    probability of about 2**-63."""
    wide = "int64" if pa.types.is_large_binary(texts.type) else "int32"
    bounds = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1].astype("int64")
    data = np.frombuffer(texts.buffers()[2] or b"", "uint8")[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    values = _BYTES[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, "uint64"), np.zeros(len(texts), "int64")
    lengths = np.diff(np.append(starts, len(data)))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _BASE))
    hashes = np.add.reduceat(values[starts[0] :] * powers[within], starts - starts[0])
    return mix(hashes), np.diff(np.searchsorted(starts, bounds))
