"""Elias-Fano coding of rising numbers, and an n-gram trie whose levels are coded so."""

from __future__ import annotations

import tempfile

import numpy as np

SLICE = 1 << 17


def mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in a memory-mapped file without a name, which goes away with the array."""
    with tempfile.TemporaryFile() as f:
        held = np.memmap(f, values.dtype, "w+", shape=(max(1, len(values)),))
    held[:len(values)] = values
    return held


class EliasFano:
    """Rising 64-bit numbers in about 2 + log2(range / count) bits each.

    The low bits of the numbers lie one after the other. The high parts are a bit string: for each
    number a one, and a zero before the ones of each next higher part.
    """

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        span = int(values[-1]) + 1 if self.n else 1
        self.low_bits = min(56, max(0, (span // max(1, self.n)).bit_length() - 1))
        shift = np.uint64(self.low_bits)
        low = np.zeros(self.n * self.low_bits // 8 + 16, np.uint8)
        places = np.arange(self.low_bits, dtype=np.uint64)
        for i in range(0, self.n, SLICE):  # a whole number of bytes at a time
            bits = (values[i:i + SLICE, None] >> places) & np.uint64(1)
            packed = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
            low[i * self.low_bits // 8:][:len(packed)] = packed
        high = (values >> shift).astype(np.int64)
        ones = np.zeros((int(high[-1]) if self.n else 0) + self.n + 2, np.uint8)
        ones[high + np.arange(self.n)] = 1
        high_bits = np.packbits(np.append(ones, np.zeros(-len(ones) % 64, np.uint8)), bitorder="little")
        self.low, self.high = mapped(low), mapped(high_bits.view(np.uint64))
        self.ones = np.concatenate(([0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)))
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones

    def _select(self, i: np.ndarray, ones: bool) -> np.ndarray:
        """Where the i-th one, or zero, of the high parts is."""
        before = self.ones if ones else self.zeros
        word = np.searchsorted(before, i, side="right") - 1
        left = i - before[word]
        bits = self.high[word] if ones else ~self.high[word]
        place = np.zeros(len(i), np.int64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the word: is the bit among the lower ones?
            lower = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            up = left >= lower
            left -= np.where(up, lower, 0)
            place += width * up
            bits = np.where(up, bits >> np.uint64(width), bits)
        return word * 64 + place

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.low_bits
        words = np.ndarray((len(self.low) - 7,), "<u8", self.low, strides=(1,))
        return (words[at >> 3] >> (at & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """The i-th numbers."""
        high = (self._select(i, ones=True) - i).astype(np.uint64)
        return (high << np.uint64(self.low_bits)) | self._low(i)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first number not below each value, and whether it equals the value."""
        high = np.minimum(values >> np.uint64(self.low_bits), np.uint64(int(self.zeros[-1]) - 1)).astype(np.int64)
        low = values & np.uint64((1 << self.low_bits) - 1)
        after = self._select(high, ones=False) - high
        first = np.where(high > 0, self._select(np.maximum(high - 1, 0), ones=False) - high + 1, 0)
        end = np.minimum(after, self.n)
        while (open_ := np.flatnonzero(first < end)).size:  # halve what is left of equal high parts
            middle = (first[open_] + end[open_]) // 2
            below = self._low(middle) < low[open_]
            first[open_[below]] = middle[below] + 1
            end[open_[~below]] = middle[~below]
        inside = first < np.minimum(after, self.n)
        found = inside & (high.astype(np.uint64) == values >> np.uint64(self.low_bits))
        found[found] = self._low(first[found]) == low[found]
        return first, found


class Trie:
    """Words, the contexts before each, and a quantised number for each pair.

    ``pairs`` has for each word in turn its contexts in rising order; ``counts`` says how many. The
    contexts of a word are coded relative to the words before it, so that a whole level rises.
    """

    STEP = 1 / 4096

    def __init__(self, words: np.ndarray, counts: np.ndarray, contexts: np.ndarray, values: np.ndarray):
        self.words = EliasFano(words)
        self.pointers = EliasFano(np.concatenate(([0], np.cumsum(counts))).astype(np.uint64))
        word = np.repeat(np.arange(len(words), dtype=np.uint64), counts)
        self.contexts = EliasFano((word << np.uint64(32)) | contexts.astype(np.uint64))
        self.values = mapped(np.rint(np.minimum(values / self.STEP, 65535)).astype(np.uint16))

    def find(self, words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Value of each pair of a word and its context, its place, and whether the trie has it."""
        word, known = self.words.successor(words)
        place, found = self.contexts.successor((word.astype(np.uint64) << np.uint64(32))
                                               | contexts.astype(np.uint64))
        found &= known
        at, own = place[found], word[found]
        found[found] = (at >= self.pointers[own]) & (at < self.pointers[own + 1])
        return np.where(found, self.values[np.where(found, place, 0)] * self.STEP, 0.0), place, found
