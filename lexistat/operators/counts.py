"""Word counts and stopword removal.

Counts are hash aggregates with a partial step in every scan task (map-side
combining), so a frequent word never sends more than one row per task across
the shuffle.  Stopword lists are small, human-made Parquet tables: the
planner broadcasts them on its size estimate (``autoBroadcastJoinThreshold``)
and removes them with a left anti join; a list beyond that bound is joined
with a shuffle instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def word_counts(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by`` keys, ``word`` and ``n`` = number of occurrences."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def merge_counts(*tables: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Bag union of frequency tables, summed per ``by`` keys and word."""
    if not tables:
        raise ValueError("merge_counts needs at least one table")
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return union.groupBy(*by, "word").agg(F.sum("n").cast("long").alias("n"))


def remove_stopwords(counts: DataFrame, stopwords: DataFrame, pooled: bool = False) -> DataFrame:
    """Drop stopwords from ``counts``.

    Per language (``pooled=False``) a row goes when ``(lang, word)`` is a row of
    ``stopwords``; a language without a list keeps everything.  Pooled, a row
    goes when its word is listed by any language.
    """
    if pooled:
        listed = stopwords.select("word").distinct()
        return counts.join(listed, "word", "left_anti")
    listed = stopwords.select("lang", "word").distinct()
    return counts.join(listed, ["lang", "word"], "left_anti")
