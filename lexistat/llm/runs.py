"""Find periodic runs of words: stretches that repeat a phrase at least four times in a row.

A run of period ``q`` is a stretch in which words ``q`` apart are equal, ``q`` is the smallest such
distance, and no neighbouring word continues it.  Runs are found in two ways:

* Periods up to ``SHORT`` are read off directly: each word is compared with the one ``q`` further on.
* Longer periods are searched at several scales.  At scale ``k``, every window of ``k / 2`` places marks the
  place whose next ``k`` words have the smallest hash, its *minimizer*.  Inside a run whose period lies between
  ``k / 2`` and ``k``, the same minimizers come back at the distance of the period.  So neighbouring places
  of equal minimizers at such a distance are seeds, which are extended word by word as far as the run goes.

A run holds at least four periods, which is enough for every run to have a seed at its scale.  The work
grows with the number of words times its logarithm, whatever the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lexistat.llm.text import MULTIPLIER, word_hashes

# Periods that are compared directly; a power of two.
SHORT = 8
# How often a run repeats its period, and its fewest words.
REPEATS, LEAST = 4, 6
# Bytes of text that are searched at a time.
CHUNK = 1_000_000

RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
RESULT = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items are equal, looking at ever longer pieces."""
    at, size, n = 0, 64, min(len(a), len(b))
    while at < n:
        unlike = a[at : min(at + size, n)] != b[at : min(at + size, n)]
        if unlike.any():
            return at + int(unlike.argmax())
        at, size = at + size, 2 * size
    return n


def _largest_parts(period: int) -> set[int]:
    """``period`` divided by each of its prime factors."""
    parts, rest, factor = set(), period, 2
    while factor * factor <= rest:
        if rest % factor:
            factor += 1
        else:
            parts.add(period // factor)
            rest //= factor
    if rest > 1:
        parts.add(period // rest)
    return parts


def _is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether no part of ``period`` is itself a period of the run that starts there."""
    block = words[start : start + period]
    return not any(np.array_equal(block, words[start + part : start + part + period]) for part in _largest_parts(period))


def _short_runs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs with periods up to ``SHORT``."""
    for period in range(1, min(SHORT, len(words) // REPEATS) + 1):
        same = np.r_[False, words[period:] == words[:-period], False]
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        enough = lengths >= max(LEAST, REPEATS * period)
        yield from ((s, n, period) for s, n in zip(starts[enough].tolist(), lengths[enough].tolist(), strict=True))


def _window(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The ``best`` of every ``size`` neighbouring values; ``size`` is a power of two."""
    step = 1
    while step < size:
        values = best(values[:-step], values[step:])
        step *= 2
    return values


def _seeds(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of minimizers that come back at a distance of more than half the scale, up to the scale; the distances."""
    width = scale // 2
    least = _window(hashes, width, np.minimum)
    # a place is a minimizer if the largest of the minima of all windows that hold it is its own hash
    lowest = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    chosen = np.flatnonzero(hashes == _window(lowest, width, np.maximum))
    chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
    distance = np.diff(chosen)
    back = (hashes[chosen[1:]] == hashes[chosen[:-1]]) & (distance > width) & (distance <= scale)
    return chosen[:-1][back], distance[back]


def _long_runs(words: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """Runs with periods above ``SHORT`` in texts of at most ``longest`` words."""
    hashes, size = words, 1
    while True:
        if len(hashes) <= size:
            return
        # hash of twice as many words from each place; the shift keeps repeated patterns from cancelling out
        mixed = (hashes[:-size] ^ (hashes[:-size] >> np.uint64(31))) * MULTIPLIER
        hashes, size = (mixed ^ (mixed >> np.uint64(29))) + hashes[size:], 2 * size
        if size <= SHORT:
            continue
        if REPEATS * (size // 2 + 1) > longest or len(hashes) < size:
            return
        places, periods = _seeds(hashes, size)
        order = np.lexsort((places, periods))
        last, end = 0, 0
        for place, period in zip(places[order].tolist(), periods[order].tolist(), strict=True):
            if period == last and place < end:
                continue
            start = place - _agreeing(words[:place][::-1], words[: place + period][::-1][: place])
            last, end = period, place + _agreeing(words[place:], words[place + period :])
            if end - start + period >= REPEATS * period:
                yield start, end - start + period, period


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of all runs of each text, given as hashes of its words, by start and period.

    Texts of similar length are searched as one sequence with a mark of its own after each of them.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    classes: dict[int, list[int]] = {}
    for number, text in enumerate(texts):
        if len(text) >= LEAST:
            classes.setdefault(len(text).bit_length(), []).append(number)
    for members in classes.values():
        marks = word_hashes([f"end {n}" for n in members])
        words = np.concatenate([part for n, mark in zip(members, marks, strict=True) for part in (texts[n], mark[None])])
        ends = np.cumsum([len(texts[n]) + 1 for n in members])
        for runs in (_short_runs(words), _long_runs(words, max(len(texts[n]) for n in members))):
            for start, length, period in runs:
                if _is_smallest(words, start, period):
                    at = int(np.searchsorted(ends, start, "right"))
                    found[members[at]].append((start - int(ends[at - 1] if at else 0), length, period))
    return [sorted(runs) for runs in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words that no run repeats, one blank apart."""
    if runs:
        changes = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            changes[start + period] += 1
            changes[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(changes[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def _pieces(batch: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a batch, about ``CHUNK`` bytes at a time."""
    piece, size = [], 0
    for text in batch:
        piece.append(text.as_py() or b"")
        size += len(piece[-1])
        if size >= CHUNK:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def _search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for piece in _pieces(batch):
            words = [text.split() for text in piece]
            runs = find_runs([word_hashes(w) for w in words])
            rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
            yield pa.StructArray.from_arrays(
                [pa.array(rows, pa.list_(RUN)), pa.array(map(_collapsed, words, runs), pa.string())], fields=list(RESULT)
            )


def periodic_runs(text: Column) -> Column:
    """``runs`` (``start``, ``length``, ``period``, in words) of a text and the text ``collapsed``.

    Words are whatever white space (blank, tab, line and page breaks) separates.  The collapsed text keeps
    the first period of every run and all words outside of runs, one blank apart.  Null and empty texts have no runs
    and collapse to an empty text.  Words are compared by 64-bit hashes.
    """
    search = F.arrow_udf(_search, "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    return search(text.cast("binary"))
