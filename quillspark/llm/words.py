"""Words of Arrow string columns as 64-bit hashes, computed with array operations.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Equal words have equal hashes on every executor; two different words share a
hash with a chance of about 2 ** -60.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Regular expression of one word, for Spark SQL and Python.
WORD = r"[^\x20\x09-\x0D]+"
#: Hash of the end of a text, where a text counts as a sequence of words and one end.
END = np.uint64(0x5851F42D4C957F2D)

_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUE = _VALUE.copy()
_LOWER_VALUE[65:91] = _VALUE[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Name of the pair (first, second); the order matters."""
    return mix(first * np.uint64(_BASE) + second)


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2 ** 64, and of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        powers = np.full(n, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array, and the offset where each text starts (one more at the end).
    Null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, and where each text's words start among them."""
    inside = ~_SPACE[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.concatenate(([False], inside[:-1]))
    before[bounds] = False
    after = np.concatenate((inside[1:], [False]))
    after[bounds - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = False) -> np.ndarray:
    """Hash of each span of bytes; ``lower`` reads A-Z as a-z. Spans are in order and disjoint."""
    values = _LOWER_VALUE if lower else _VALUE
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK, side="right")))
        low, high = starts[i], ends[j - 1]
        size = int(high - low)
        power, inverse = _powers(max(_BLOCK, 1 << (size - 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[low:high]] * power[:size], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * inverse[starts[i:j] - low]
        i = j
    return mix(out)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start among them."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends, lower), first
