"""Hashes of words and word sequences, computed for many texts at once.

A word is known by a 64-bit hash of its bytes. All words of a batch of texts
are hashed together from running sums, without a Python object for each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 2^bits of each."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``CHUNK_BYTES`` in all, at least one text each."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        length = len(text or "") + 1
        if size and size + length > CHUNK_BYTES:
            yield start, i
            start, size = i, 0
        size += length
    if size:
        yield start, len(texts)


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one more entry than texts)."""
    coded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\n".join([*coded, b""]), np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))  # starts and ends by turns
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    begins = np.cumsum([0, *[len(c) + 1 for c in coded]])
    return hashes, np.searchsorted(starts, begins)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on (shorter by length - 1)."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + words[i:i + count]
    return mixed(out)


def shingle_sets(texts: Sequence[str | None], length: int) -> Iterator[np.ndarray]:
    """Each text's set of shingles of ``length`` words, sorted.

    A shorter text has one shingle of all its words; an empty one has none.
    """
    for first, last in chunks(texts):
        words, begins = word_hashes(texts[first:last])
        shingles = sequence_hashes(words, length)
        for start, end in zip(begins[:-1], begins[1:]):
            if end - start >= length:
                yield np.unique(shingles[start:end - length + 1])
            else:
                yield sequence_hashes(words[start:end], end - start)[:end - start]
