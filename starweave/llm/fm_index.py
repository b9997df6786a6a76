"""A compressed full-text index over numbers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class FmIndex:
    """FM-index of ``text`` (whole numbers from 0) for patterns of up to 16 symbols.

    The Burrows-Wheeler transform lies in a wavelet matrix: one bit vector for
    each bit of a symbol, with counts of ones every 64 places.
    """

    def __init__(self, text: np.ndarray):
        size = len(text)
        self.text = text = text.astype(np.int64)
        rank, step = text, 1
        while step < 16:  # sort suffixes by their first 2, 4, 8, 16 symbols
            after = np.zeros(size, np.int64)
            after[:-step] = rank[step:] + 1
            key = rank * (int(after.max()) + 1) + after
            self.suffixes = np.argsort(key)
            in_order = key[self.suffixes]
            rank = np.empty(size, np.int64)
            rank[self.suffixes] = np.cumsum(np.diff(in_order, prepend=in_order[0]) != 0)
            step *= 2
        counts = np.bincount(text)
        self.first = np.cumsum(counts) - counts
        column = text[self.suffixes - 1]
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        starts = np.zeros(len(counts), np.int64)
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (column >> bit & 1).astype(bool)
            packed = np.zeros((size // 64 + 1) * 8, np.uint8)
            packed[:(size + 7) // 8] = np.packbits(ones, bitorder="little")
            words = packed.view(np.uint64)
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            level = bit, words, before, size - int(ones.sum())
            starts = self._down(level, np.arange(len(counts)), starts)
            self.levels.append(level)
            column = np.concatenate([column[~ones], column[ones]])
        self.starts = starts

    @staticmethod
    def _down(level: tuple, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where ``places`` lie one level further down, for each one's symbol."""
        bit, words, before, zeros = level
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        ones = before[word] + np.bitwise_count(words[word] & below)
        return np.where(symbols >> bit & 1, zeros + ones, places - ones)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of patterns after putting a symbol before each: one step of backward search."""
        both, places = np.concatenate([symbols, symbols]), np.concatenate([low, high])
        for level in self.levels:
            places = self._down(level, both, places)
        places += self.first[both] - self.starts[both]
        return places[:len(symbols)], places[len(symbols):]

    def repeats(self, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of the ``length`` symbols from each of ``begins``.

        A pattern is matched from its end; one that has a single place left
        is settled, as that is its own, and its range is given as empty.
        """
        low, high = np.zeros(len(begins), np.int64), np.zeros(len(begins), np.int64)
        left = np.arange(len(begins))
        a, b = low.copy(), np.full(len(begins), len(self.text))
        for i in reversed(range(length)):
            a, b = self.extend(self.text[begins[left] + i], a, b)
            more = b - a > 1
            left, a, b = left[more], a[more], b[more]
        low[left], high[left] = a, b
        return low, high
