"""Hashed sets of five-word shingles, computed over whole Arrow batches of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shoresh.llm.text_arrays import utf8

WORDS = 5
FACTOR = 0x9E3779B97F4A7C15
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number for each byte value, so that a word's hash depends on each of its bytes.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``FACTOR`` to the power 0 ... n - 1 modulo 2^64, and the inverses."""
    up, down = np.full(n, FACTOR, np.uint64), np.full(n, pow(FACTOR, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many each text has. Words end at ASCII white space.

    ``letters`` says as what each byte counts.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = inside[first]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[first[1:] - 1] = inside[first[1:] - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = powers(len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[letters[data]] * up, dtype=np.uint64)])
    return mix((total[end] - total[start]) * down[start]), np.diff(np.searchsorted(start, offsets))


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, one text after the other, and their numbers.

    Words are compared with A-Z in lower case. A text of fewer words is one shingle; one without
    words has none.
    """
    words, counts = word_hashes(*utf8(column))
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), counts)
    left = ends[text] - np.arange(len(words))
    hashes = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    for k in range(WORDS):
        hashes = hashes * np.uint64(FACTOR) + np.where(left > k, padded[k:k + len(words)], np.uint64(k))
    whole = (left >= WORDS) | (left == counts[text])
    hashes, text = mix(hashes[whole]), text[whole]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.bincount(text[new], minlength=len(counts))
