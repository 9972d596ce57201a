"""How alike authors write, judged by their use of the most frequent words of their language.

Each author of a language is described by the rates of its most frequent words, stopwords included.  Rates are
standardised over the authors, so that every word weighs the same, and two authors differ by the mean absolute
difference of their standardised rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistat.operators.pairs import pairs_within
from lexistat.operators.ranking import top_words
from lexistat.session import materialize

# Words of a language that are compared.
WORDS = 150


def standardised_rates(counts: DataFrame, words: int = WORDS) -> DataFrame:
    """``lang, author, z`` from ``lang, author, word, n``: one standardised rate for each of the ``words`` most frequent words.

    Counts without an author help to choose the words and are otherwise left out.  A word that all authors use
    at the same rate gets 0.
    """
    totals = counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    chosen = top_words(totals, words, ["lang"]).select("lang", "word")
    used = counts.where("author IS NOT NULL")
    authors = used.groupBy("lang", "author").agg(F.sum("n").alias("_all"))
    every = authors.join(chosen, "lang").join(used, ["lang", "author", "word"], "left")
    rates = materialize(every.select("lang", "author", "word", (F.coalesce("n", F.lit(0)) / F.col("_all")).alias("rate")))
    spread = F.when(F.min("rate") < F.max("rate"), F.stddev_pop("rate"))
    scale = rates.groupBy("lang", "word").agg(F.mean("rate").alias("_mean"), spread.alias("_spread"))
    z = F.coalesce((F.col("rate") - F.col("_mean")) / F.col("_spread"), F.lit(0.0))
    scored = rates.join(scale, ["lang", "word"]).select("lang", "author", F.struct("word", z.alias("z")).alias("s"))
    return scored.groupBy("lang", "author").agg(F.sort_array(F.collect_list("s")).alias("s")).select("lang", "author", F.col("s.z").alias("z"))


def style_distances(counts: DataFrame, words: int = WORDS) -> DataFrame:
    """``lang, author_a, author_b, delta`` for each two authors of a language, the smaller name first."""
    known = materialize(standardised_rates(counts, words))
    pairs = pairs_within(known.select("lang", "author"), "lang", "author")
    for side in "ab":
        pairs = pairs.join(known.select("lang", F.col("author").alias(side), F.col("z").alias(f"z_{side}")), ["lang", side])
    apart = F.aggregate(F.zip_with("z_a", "z_b", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda total, x: total + x)
    return pairs.select("lang", F.col("a").alias("author_a"), F.col("b").alias("author_b"), (apart / F.size("z_a")).alias("delta"))
