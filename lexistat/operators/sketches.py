"""Approximate answers in bounded memory, with their error bounds.

* Vocabulary size: an HLL sketch per language (``lgConfigK=14``, relative
  standard error about 0.8%), built from the word occurrences in the scan
  tasks and merged per language; no word crosses the shuffle.
* Frequent words: a frequent-items sketch per language (``approx_top_k``,
  tracking up to ``MAX_TRACKED`` items, so counts are within about
  ``3.5 / MAX_TRACKED`` of the language total).  Words are reported when their
  estimate reaches ``REPORT_SHARE`` of the total: every word above 1% is
  reported and none below 0.5%.
* Length quantiles: ``percentile_approx`` per language with accuracy
  ``QUANTILE_ACCURACY`` (rank error at most ``1 / accuracy`` of the count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
MAX_TRACKED = 20_000
# Candidates kept per language: more than the number of words that can hold 0.5% each.
TOP_CANDIDATES = 250
REPORT_SHARE = 0.0075
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_vocabulary(tokens: DataFrame) -> DataFrame:
    """``lang, words, vocabulary_est`` from word occurrences ``lang, word``."""
    return tokens.groupBy("lang").agg(
        F.count(F.lit(1)).alias("words"),
        F.hll_sketch_estimate(F.hll_sketch_agg("word", HLL_LG_K)).alias("vocabulary_est"),
    )


def approx_frequent_words(tokens: DataFrame, share: float = REPORT_SHARE) -> DataFrame:
    """``lang, word, n_est`` for words whose estimated count is at least ``share`` of the language total."""
    top = F.expr(f"approx_top_k(word, {TOP_CANDIDATES}, {MAX_TRACKED})")
    per_lang = tokens.groupBy("lang").agg(F.count(F.lit(1)).alias("_total"), top.alias("_top"))
    items = per_lang.select("lang", "_total", F.explode("_top").alias("_item"))
    items = items.select("lang", "_total", F.col("_item.item").alias("word"), F.col("_item.count").alias("n_est"))
    return items.where(F.col("n_est") >= F.col("_total") * share).select("lang", "word", F.col("n_est").cast("long"))


def approx_quantiles(lengths: DataFrame, value: str = "words", quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """``lang, q, <value>``: estimated quantiles of ``value`` per language."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = lengths.groupBy("lang").agg(F.percentile_approx(value, qs, QUANTILE_ACCURACY).alias("_v"))
    pairs = est.select("lang", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("v"))).alias("_p"))
    return pairs.select("lang", F.col("_p.q").alias("q"), F.col("_p.v").cast("long").alias(value))
