"""Find documents that hold passages of test items, even when their parts are reordered.

Test items and documents that share a seed (``least`` words in a row) are compared by
greedy string tiling: the longest run of words that both have and that is not yet used
becomes a tile, again and again, until no run of ``least`` words is left.  Seeds and runs
are found with Karp-Rabin hashes of word windows.  An item whose words are covered by
tiles to at least ``threshold`` counts as leaked.

Test items are sent to the tasks in blocks of a fixed size, so their number is not limited;
documents are read where they lie and never moved.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexistat.llm.text import window_hashes, word_hashes

# Test items per block; each block reads the documents once.
BLOCK = 20_000
# Scripts that put no blanks between words (Thai, Lao, Burmese, Khmer, kana, Han) count by character.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
FOUND = pa.list_(pa.struct([("item", pa.string()), *((n, pa.int64()) for n in ("n_words", "covered", "n_tiles"))]))


def words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text; case and punctuation do not count."""
    return word_hashes(WORD.findall(text.lower())) if text else np.empty(0, np.uint64)


def shared_runs(test: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Longest common runs of at least ``least`` words: ``(length, start in test, start in doc)``."""
    ours, theirs = window_hashes(test, least), window_hashes(doc, least)
    at = np.flatnonzero(np.isin(theirs, ours))
    order = np.argsort(ours, kind="stable")
    low, high = (np.searchsorted(ours[order], theirs[at], side) for side in ("left", "right"))
    counts = high - low
    first = np.repeat(np.cumsum(counts) - counts, counts)
    i = order[np.arange(counts.sum()) - first + np.repeat(low, counts)]
    j = np.repeat(at, counts)
    by = np.lexsort((i, j - i))
    i, j = i[by], j[by]
    if not len(i):
        return []
    starts = np.flatnonzero(np.r_[True, (np.diff(i) != 1) | (np.diff(j) != 1)])
    lengths = np.diff(np.r_[starts, len(i)]) + least - 1
    return list(zip(lengths.tolist(), i[starts].tolist(), j[starts].tolist(), strict=True))


def tiles(test: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of ``test`` with runs of ``doc``; ties go to the earliest run."""
    heap = [(-n, i, j) for n, i, j in shared_runs(test, doc, least)]
    heapq.heapify(heap)
    used_test, used_doc = np.zeros(len(test), bool), np.zeros(len(doc), bool)
    found = []
    while heap:
        n, i, j = heapq.heappop(heap)
        n = -n
        taken = used_test[i : i + n] | used_doc[j : j + n]
        if not taken.any():
            used_test[i : i + n] = used_doc[j : j + n] = True
            found.append((n, i, j))
            continue
        edges = np.flatnonzero(np.diff(np.r_[True, taken, True]))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if b - a >= least:
                heapq.heappush(heap, (a - b, i + a, j + a))
    return found


class Tests:
    """A block of test items with an index of their seeds; an item of fewer words than a seed is one seed."""

    def __init__(self, items: list[tuple[str, str | None]], least: int):
        self.ids = [i for i, _ in items]
        self.words = [words(text) for _, text in items]
        self.lengths = [min(least, len(w)) for w in self.words]
        self.seeds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in set(self.lengths) - {0}:
            chosen = [k for k, n in enumerate(self.lengths) if n == length]
            seeds = [window_hashes(self.words[k], length) for k in chosen]
            both = np.concatenate(seeds)
            order = np.argsort(both, kind="stable")
            self.seeds[length] = both[order], np.repeat(chosen, [len(s) for s in seeds])[order]

    def sharing(self, doc: np.ndarray) -> list[int]:
        """Items that have a seed in common with a document."""
        found = []
        for length, (seeds, items) in self.seeds.items():
            windows = window_hashes(doc, length)
            at = np.minimum(np.searchsorted(seeds, windows), len(seeds) - 1)
            hits = np.unique(windows[seeds[at] == windows])
            low, high = (np.searchsorted(seeds, hits, side) for side in ("left", "right"))
            found += [items[a:b] for a, b in zip(low, high, strict=True)]
        return np.unique(np.concatenate(found)).tolist() if found else []

    def found_in(self, passage: str | None, threshold: float) -> list[dict]:
        """The items whose words tile ``passage`` to at least ``threshold``."""
        doc = words(passage)
        found = []
        for k in self.sharing(doc):
            pieces = tiles(self.words[k], doc, self.lengths[k])
            n, covered = len(self.words[k]), sum(p[0] for p in pieces)
            if covered >= threshold * n:
                found.append({"item": self.ids[k], "n_words": n, "covered": covered, "n_tiles": len(pieces)})
        return found


def _search(shared: Broadcast, least: int, threshold: float) -> Callable[[Column], Column]:
    """A function that finds the items of one block in a text column."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Tests(shared.value, least)
        for batch in batches:
            yield pa.array([known.found_in(p.as_py(), threshold) for p in batch], FOUND)

    return F.arrow_udf(search, "array<struct<item: string, n_words: long, covered: long, n_tiles: long>>")


def _searches(tests: DataFrame, item: str, least: int, threshold: float) -> list[Callable[[Column], Column]]:
    """For each block of test items, a function that finds them in a text column."""
    blocks = max(1, -(-tests.count() // BLOCK))
    block = F.pmod(F.xxhash64(F.col(item), F.col("text")), F.lit(blocks))
    searches = []
    for b in range(blocks):
        part = tests.where(block == b).select(F.col(item).cast("string"), "text").collect()
        shared = tests.sparkSession.sparkContext.broadcast([tuple(r) for r in part])
        searches.append(_search(shared, least, threshold))
    return searches


def leaked_items(
    docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text: str = "text", item: str = "item_id",
    least: int = 5, threshold: float = 0.5,
) -> DataFrame:
    """``id, item, n_words, covered, coverage, n_tiles``: test items that a document holds.

    ``covered`` of the item's ``n_words`` words lie in tiles.  Items with fewer than ``least``
    words must stand in the document whole.  Items of equal text are each reported; those without words never are.
    """
    found = [
        docs.select(F.col(id_col).alias("_id"), F.explode(search(F.col(text))).alias("t"))
        for search in _searches(tests, item, least, threshold)
    ]
    coverage = (F.col("t.covered") / F.col("t.n_words")).alias("coverage")
    return reduce(DataFrame.unionAll, found).select(
        F.col("_id").alias(id_col), F.col("t.item").cast(tests.schema[item].dataType).alias(item), "t.n_words", "t.covered", coverage, "t.n_tiles"
    )


def without_leaks(
    docs: DataFrame, tests: DataFrame, text: str = "text", item: str = "item_id", least: int = 5, threshold: float = 0.5
) -> DataFrame:
    """The rows of ``docs`` that hold no test item."""
    for search in _searches(tests, item, least, threshold):
        docs = docs.where(F.size(search(F.col(text))) == 0)
    return docs
