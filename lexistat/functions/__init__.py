"""Column expressions shared by the operators (all built-in Spark functions)."""

from lexistat.functions.text import (
    WORD_PATTERN,
    extension,
    frequency_line,
    is_one_word,
    path_parts,
    ranking_line,
    word_runs,
)

__all__ = [
    "WORD_PATTERN",
    "extension",
    "frequency_line",
    "is_one_word",
    "path_parts",
    "ranking_line",
    "word_runs",
]
