"""Allow or block URLs by rules for hosts and paths.

A rule names a host and the beginning of a path.  It fits its host and all subdomains; of
several rules that fit, the longest wins, and a URL without a rule gets the default verdict.

The rules become a sorted array of 64-bit digests with the full rules beside it.  Each
Python worker maps the array into memory from an unnamed scratch file, so that the system
can drop and reload its pages.  Every host suffix and path beginning of a URL is looked up with
one binary search for a whole batch, and a hit counts only if the stored rule equals
the text that was looked up.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERDICT = "struct<rule: string, verdict: string>"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    whole = F.coalesce(F.col(url), F.lit(""))
    part = lambda n: F.regexp_extract(whole, r"(?s)^.*?://([^/?#]*)([^?#]*)", n)
    upper = "".join(map(chr, range(65, 91)))
    return pages.withColumns({"host": F.translate(part(1), upper, upper.lower()), "path": part(2)})


def digests(keys: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k.encode()) for k in keys), np.uint64, len(keys))


def _mapped(array: np.ndarray) -> np.ndarray:
    """A read-only copy of ``array`` that lies in a file without a name."""
    if not len(array):
        return array
    with tempfile.TemporaryFile() as file:
        file.write(array.tobytes())
        file.flush()
        return np.memmap(file, array.dtype, "r")


class RuleTable:
    """Rules ``(host + path, verdict)`` behind a sorted array of their digests.

    The last of several equal rules counts.
    """

    def __init__(self, rules: list[tuple[str, str]]):
        verdicts = dict(rules)
        names = list(verdicts)
        keys = digests(names)
        order = np.argsort(keys, kind="stable")
        self.keys = _mapped(keys[order])
        self.names = [names[k] for k in order]
        self.verdicts = [verdicts[n] for n in self.names]
        self.path_lengths = sorted({len(n) - n.index("/") for n in names}, reverse=True)

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule that could fit: the host and its parents, with each beginning of the path."""
        labels = host.split(".")
        hosts = [".".join(labels[k:]) for k in range(len(labels))]
        return [h + path[:n] for h in hosts for n in self.path_lengths if n <= len(path)]

    def find(self, keys: list[str]) -> list[int]:
        """Place of each key among the rules, or -1."""
        if not len(self.keys) or not keys:
            return [-1] * len(keys)
        wanted = digests(keys)
        at = np.searchsorted(self.keys, wanted)
        return [self._confirm(k, int(a), d) for k, a, d in zip(keys, at, wanted, strict=True)]

    def _confirm(self, key: str, at: int, digest: np.uint64) -> int:
        """Rules whose digests collide stand side by side; only an equal text is a hit."""
        while at < len(self.keys) and self.keys[at] == digest:
            if self.names[at] == key:
                return at
            at += 1
        return -1

    def judge(self, urls: list[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """Longest fitting rule and its verdict for each ``(host, path)``."""
        wanted = [self.candidates(*url) for url in urls]
        found = iter(self.find([key for keys in wanted for key in keys]))
        out: list[tuple[str, str] | None] = []
        for keys in wanted:
            hits = [h for h in (next(found) for _ in keys) if h >= 0]
            best = max(hits, key=lambda h: len(self.names[h]), default=-1)
            out.append((self.names[best], self.verdicts[best]) if best >= 0 else None)
        return out


def judged(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` are ``(verdict, host, path)``; a path begins with ``/``.  They are a list
    that people keep, small enough for the memory of one machine.
    """
    table = [(host.lower() + path, verdict) for verdict, host, path in rules]
    shared = pages.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf(VERDICT)
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = RuleTable(shared.value)
        for hosts, paths in batches:
            found = known.judge(list(zip(hosts.to_pylist(), paths.to_pylist(), strict=True)))
            rows = [{"rule": hit[0], "verdict": hit[1]} if hit else {"rule": None, "verdict": default} for hit in found]
            yield pa.array(rows, pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    verdict = judge("host", "path")
    parts = with_host_and_path(pages, url).withColumn("_judged", verdict)
    return parts.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
