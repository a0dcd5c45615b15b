"""Words, shingles and their hashes, computed with NumPy over the UTF-8 bytes of one text.

Words are runs of bytes other than ASCII white space; case is folded for A-Z only,
so every step works on bytes and gives the same result on every machine.
"""

from __future__ import annotations

import numpy as np

MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles unsigned 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream(n: int, seed: int) -> np.ndarray:
    """The first n odd numbers of a fixed pseudo-random sequence."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False
BYTE_VALUES = stream(256, 1)
PLACES = stream(1 << 12, 2)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after its last."""
    inside = np.zeros(data.size + 2, np.int8)
    inside[1:-1] = IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word: the sum of its byte values, each times a number for its place."""
    if not starts.size:
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    longest = int(lengths.max())
    places = PLACES if longest <= PLACES.size else stream(longest, 2)
    return mix(np.add.reduceat(BYTE_VALUES[data[IN_WORD[data]]] * places[place], firsts))


def word_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words in order; a null text has none."""
    data = np.frombuffer((text or b"").lower(), np.uint8)
    return hash_words(data, *word_bounds(data))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words, repeats included.

    A shorter text is one shingle; a text without words has none.
    """
    size = min(size, words.size)
    if not size:
        return words
    n = words.size - size + 1
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(stream(size, 3)):
        total += words[i : i + n] * factor
    return mix(total + np.uint64(size))


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed longs."""
    return x.view(np.int64)
