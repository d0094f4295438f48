"""Hashes of words and of runs of words, for whole blocks of text at a time."""

from __future__ import annotations

import numpy as np

# Words in a shingle.
WIDTH = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
PLACES = np.random.default_rng(20).integers(0, 1 << 63, WIDTH, np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of UTF-8 text starts, and its hash.

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    Long texts are hashed a few thousand words at a time, which
    keeps the work in the processor's cache.
    """
    blank = np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13))])
    starts = np.flatnonzero(~blank[1:] & blank[:-1])
    hashes, step = np.empty(len(starts), np.uint64), 4_000
    for first in range(0, len(starts), step):
        own = starts[first : first + step]
        last = starts[first + step] if first + step < len(starts) else len(data)
        part = data[own[0] : last]
        letters = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint64) + np.uint64(1)
        letters[blank[own[0] + 1 : last + 1]] = 0
        sizes = np.diff([*own, last])
        place = np.arange(len(part)) - np.repeat(own - own[0], sizes)
        powers = np.cumprod(np.full(sizes.max(), BASE))
        hashes[first : first + step] = mix(np.add.reduceat(letters * powers[place], own - own[0]))
    return starts, hashes


def shingle_hashes(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The hash of every run of ``width`` words, in order."""
    count = max(len(words) - width + 1, 0)
    shingles = np.full(count, width, np.uint64)
    for i in range(width):
        shingles += words[i : i + count] * PLACES[i]
    return mix(shingles)
