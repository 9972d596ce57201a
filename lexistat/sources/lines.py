"""Corpus lines: each ``(file_id, line_no)`` once.

The reader delivers about one row in a hundred twice, as an exact copy.  Which lines those are is found
from the two keys alone, so the text of all other lines stays in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistat.operators.joins import BROADCAST_ROWS
from lexistat.operators.tokens import words
from lexistat.session import materialize

KEY = ["file_id", "line_no"]


def line_copies(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, copies``: how often each line was delivered.  Only the keys move between tasks."""
    return lines.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"))


@dataclass(frozen=True)
class Repeated:
    """Lines delivered more than once: ``keys`` (``file_id, line_no, copies``) and the numbers of copies that occur.

    Up to ``BROADCAST_ROWS`` keys are sent to the rows; beyond that, rows and keys meet in a shuffle.
    """

    keys: DataFrame
    numbers: tuple[int, ...]
    small: bool

    @classmethod
    def of(cls, lines: DataFrame) -> "Repeated":
        """The repeated lines of ``lines``, stored, because they are counted first and then joined."""
        return cls.among(line_copies(lines))

    @classmethod
    def among(cls, counted: DataFrame) -> "Repeated":
        """The same from a table of :func:`line_copies`."""
        keys = materialize(counted.where("copies > 1").select(*KEY, "copies"))
        found = keys.groupBy("copies").count().collect()  # one row for each number of copies
        small = sum(r["count"] for r in found) <= BROADCAST_ROWS
        return cls(F.broadcast(keys) if small else keys, tuple(sorted(r["copies"] for r in found)), small)


def distinct_lines(lines: DataFrame, columns: Sequence[str] = (), repeated: Repeated | None = None) -> DataFrame:
    """One row per ``(file_id, line_no)``: ``file_id, line_no, line`` and the file's ``columns``.

    With few ``repeated`` lines, only their text moves between tasks.
    """
    rows = lines.select(*KEY, "line", *columns)
    if repeated is None or not repeated.small:
        return rows.distinct()
    if not repeated.numbers:
        return rows
    return rows.join(repeated.keys, KEY, "left_anti").unionByName(rows.join(repeated.keys, KEY, "left_semi").distinct())


def line_word_counts(lines: DataFrame, by: Sequence[str], repeated: Repeated) -> DataFrame:
    """``by, word, n``: occurrences of each word, each ``(file_id, line_no)`` counted once.

    All rows are counted where they lie.  Occurrences in lines that came ``c`` times are counted apart and
    divided by ``c``, so no line has to meet its copies.
    """
    if not repeated.numbers:
        return words(lines, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))
    marked = words(lines.join(repeated.keys, KEY, "left"), keep=[*by, "copies"])
    n = F.count(F.when(F.col("copies").isNull(), 1))
    for copies in repeated.numbers:
        n += F.floor(F.count(F.when(F.col("copies") == copies, 1)) / copies)
    return marked.groupBy(*by, "word").agg(n.alias("n"))
