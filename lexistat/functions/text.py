"""Word and line expressions.

A word is a maximal run of characters of Unicode general category L.  Every
other character separates words: digits, ``_``, apostrophes, hyphens,
combining marks, white space, byte-order marks and U+FFFD.  Runs are found
first and lower-cased afterwards, one run at a time, so that context-dependent
mappings (a final capital sigma becomes ``ς``; ``İ`` becomes ``i`` plus U+0307)
see exactly the run and nothing around it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: one or more Unicode letters (general category L).
WORD_PATTERN = r"\p{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_runs(text: Column | str) -> Column:
    """Array of the letter runs of ``text`` in order, not yet lower-cased; null text gives null."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def is_one_word(text: Column | str) -> Column:
    """True when ``text`` is exactly one run of letters, so it can equal a word."""
    return F.coalesce(_col(text).rlike(r"^\p{L}+\z"), F.lit(False))


def frequency_line(word: Column | str = "word", n: Column | str = "n") -> Column:
    """A frequency report line: ``<word> : <n>``."""
    return F.concat(_col(word), F.lit(" : "), _col(n).cast("string"))


def ranking_line(rank: Column | str = "rank", word: Column | str = "word", n: Column | str = "n") -> Column:
    """A ranking report line: ``#<rank>: <word> (<n>)``."""
    return F.format_string("#%d: %s (%d)", _col(rank), _col(word), _col(n))


def path_parts(path: Column | str) -> Column:
    """Number of ``/``-separated parts of a path, empty parts included."""
    return F.size(F.split(_col(path), "/", -1))


def extension(name: Column | str) -> Column:
    """Text after the last ``.`` of a file name; null when the name has no dot."""
    c = _col(name)
    return F.when(F.instr(c, ".") > 0, F.substring_index(c, ".", -1))


def significant(x: Column | str, digits: int = 12) -> Column:
    """``x`` rounded to ``digits`` significant digits, for ordering computed scores.

    Scores that are equal in exact arithmetic, such as ``2 ln 27`` and
    ``6 ln 3``, can differ in the last bit of a double; rounding makes them tie,
    so the word order decides between them.
    """
    c = _col(x)
    scale = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(c))) - (digits - 1))
    return F.when(c == 0, F.lit(0.0)).otherwise(F.round(c / scale) * scale)
