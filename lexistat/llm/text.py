"""Words, word hashes and word windows, computed in the tasks that read the texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Odd multiplier of the rolling window hash (2**64 divided by the golden ratio).
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def ascii_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but space, tab, line and page breaks, with A-Z lower-cased."""
    return text.lower().split() if text else []


def word_hashes(words: Sequence[bytes | str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash (modulo 2**64) of every ``width`` neighbouring word hashes."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, width):
        out *= MULTIPLIER
        out += hashes[k : k + count]
    return out
