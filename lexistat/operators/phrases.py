"""Two-word phrases and how much more often their words meet than by chance.

A phrase is a word and the next word of the same document, also across line ends.  Words are paired inside
their line first; then the last word of a line is paired with the first word of the next line that has one.
Only these two words of a line move between tasks.  Lines are looked at in blocks of ``BLOCK`` line numbers, and
then the blocks of a file are linked, so no task gets a whole document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexistat.functions.text import word_runs
from lexistat.session import materialize

# Line numbers that one window covers.
BLOCK = 10_000
# A phrase that occurs less often says little.
LEAST = 10


def neighbours(lines: DataFrame) -> DataFrame:
    """``lang, first_word, second_word`` for each word and the one after it, from ``file_id, line_no, line, lang``."""
    read = lines.select("lang", "file_id", "line_no", F.transform(word_runs("line"), F.lower).alias("w")).where(F.size("w") > 0)
    pair = lambda w, i: F.struct(w.alias("first_word"), F.get("w", i + 1).alias("second_word"))
    inside = read.select("lang", F.explode(F.slice(F.transform("w", pair), F.lit(1), F.size("w") - 1)).alias("p")).select("lang", "p.*")

    ends = read.select("lang", "file_id", "line_no", F.floor(F.col("line_no") / BLOCK).alias("block"), F.get("w", F.lit(0)).alias("first"), F.element_at("w", -1).alias("last"))
    next_line = F.lead("first").over(Window.partitionBy("file_id", "block").orderBy("line_no"))
    blocks = ends.groupBy("lang", "file_id", "block").agg(F.min_by("first", "line_no").alias("first"), F.max_by("last", "line_no").alias("last"))
    next_block = F.lead("first").over(Window.partitionBy("file_id").orderBy("block"))
    across = [t.select("lang", F.col("last").alias("first_word"), after.alias("second_word")) for t, after in ((ends, next_line), (blocks, next_block))]
    return inside.unionAll(across[0].unionAll(across[1]).where("second_word IS NOT NULL"))


def collocations(lines: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang, first_word, second_word, n, lift`` of the phrases that occur at least ``least`` times.

    ``lift`` is the number of occurrences divided by what chance would give if words followed each other
    independently: above 1, the two meet more often.
    """
    counts = materialize(neighbours(lines).groupBy("lang", "first_word", "second_word").agg(F.count(F.lit(1)).alias("n")))
    every, firsts, seconds = (
        counts.groupBy("lang", *by).agg(F.sum("n").cast("double").alias(name)) for name, by in (("_all", []), ("_a", ["first_word"]), ("_b", ["second_word"]))
    )
    known = counts.where(F.col("n") >= least).join(firsts, ["lang", "first_word"]).join(seconds, ["lang", "second_word"]).join(every, "lang")
    return known.select("lang", "first_word", "second_word", "n", (F.col("n") * F.col("_all") / (F.col("_a") * F.col("_b"))).alias("lift"))
