"""Stopword lists from their raw lines.

An entry is the whole line, lower-cased with the same mapping as words and
neither trimmed nor split, and it removes a word only by equality.  Entries
holding a space, apostrophe, hyphen, digit, carriage return or byte-order mark
therefore never match; they are kept, and can be reported for repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistat.functions.text import is_one_word


def stopwords_by_language(stop_entries: DataFrame) -> DataFrame:
    """Distinct ``(lang, word)``: ``lang`` is the list name, ``word`` the lower-cased entry."""
    return stop_entries.select(F.col("list_name").alias("lang"), F.lower("entry").alias("word")).distinct()


def stopwords_pooled(stop_entries: DataFrame) -> DataFrame:
    """Distinct ``word`` of every list together."""
    return stopwords_by_language(stop_entries).select("word").distinct()


def stopword_table(stop_entries: DataFrame) -> DataFrame:
    """``lang, word, can_match``: can_match is true when the word is a single run of letters."""
    return stopwords_by_language(stop_entries).withColumn("can_match", is_one_word("word"))


def unmatchable_stopwords(stop_entries: DataFrame) -> DataFrame:
    """Raw list lines that can never remove a word: ``list_name, entry_no, entry``.

    A line delivered twice (an exact copy) is listed once.
    """
    return (
        stop_entries
        .where(~is_one_word(F.lower("entry")))
        .select("list_name", F.col("entry_no").cast("long").alias("entry_no"), "entry")
        .distinct()
    )


def stopword_lists(stop_entries: DataFrame) -> DataFrame:
    """``word, lists``: for each lower-cased entry, the sorted names of the lists holding it."""
    return (
        stopwords_by_language(stop_entries)
        .groupBy("word")
        .agg(F.array_sort(F.collect_set("lang")).alias("lists"))
    )
