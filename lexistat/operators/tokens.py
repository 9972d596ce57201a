"""Tokenising lines into one row per word occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistat.functions.text import word_runs


def tokenize(lines: DataFrame, text: str = "line", keep: Sequence[str] = ("file_id", "line_no")) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` (0-based run index) and ``word``.

    Runs of letters are extracted, then each run is lower-cased on its own.
    Null or letterless text gives no rows.  The generator and the projection
    stay inside whole-stage code generation.
    """
    runs = lines.select(*keep, F.posexplode(word_runs(text)).alias("pos", "_run"))
    return runs.select(*keep, F.col("pos").cast("long").alias("pos"), F.lower("_run").alias("word"))


def words(lines: DataFrame, text: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence with ``keep`` columns and ``word`` (no position)."""
    runs = lines.select(*keep, F.explode(word_runs(text)).alias("_run"))
    return runs.select(*keep, F.lower("_run").alias("word"))
