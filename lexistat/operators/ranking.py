"""Rankings: 0-based positions by a value descending, then word ascending.

Ties are always broken by the word (code point order), never by chance.

* ``top_words`` keeps the first ``k`` rows of each group.  The filter is on the
  bare ``row_number()``, which lets Spark insert a partial ``WindowGroupLimit``
  before the shuffle, so a group never sends more than ``k`` rows per task.
* ``rank_words`` numbers every row of groups that may be very large, such as a
  language or the whole corpus.  Rows are split into ranges by group, value and
  word, numbered inside each range, and shifted by the sizes of the ranges before it.
  No task holds more than a range, however many words share a value.
* ``rank_documents`` numbers groups that are as small as one document, each in one
  window task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexistat.session import materialize


def top_words(
    counts: DataFrame, k: int = 10, by: Sequence[str] = (), value: str = "n", order_by: str | None = None
) -> DataFrame:
    """The ``k`` best rows of each group: ``by, rank, word, value``.

    Rows are ordered by ``order_by`` (default ``value``) descending, then word.
    """
    by = list(by)
    key = order_by or value
    if not by:
        best = counts.orderBy(F.desc(key), F.asc("word")).limit(k)
        numbered = best.withColumn("_rn", F.row_number().over(Window.orderBy(F.desc(key), F.asc("word"))))
        return numbered.select((F.col("_rn") - 1).cast("long").alias("rank"), "word", value)
    order = Window.partitionBy(*by).orderBy(F.desc(key), F.asc("word"))
    numbered = counts.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= k)
    return numbered.select(*by, (F.col("_rn") - 1).cast("long").alias("rank"), "word", value)


def rank_documents(counts: DataFrame, by: Sequence[str], value: str = "n", keep: Sequence[str] = ()) -> DataFrame:
    """Every row with its rank in its group, for groups of the size of a document: ``by, keep, rank, word, value``."""
    order = Window.partitionBy(*by).orderBy(F.desc(value), F.asc("word"))
    return counts.select(*by, *keep, (F.row_number().over(order) - 1).cast("long").alias("rank"), "word", value)


def rank_words(counts: DataFrame, by: Sequence[str] = (), value: str = "n") -> DataFrame:
    """Every row of ``counts`` with its exact rank in its group: ``by, rank, word, value``.

    The ranges are stored once, because their sizes and their rows are both needed.
    Null group keys form their own group.
    """
    by = list(by)
    ranges = counts.select(*by, "word", value).repartitionByRange(*by, F.desc(value), F.asc("word"))
    rows = materialize(ranges.withColumn("_range", F.spark_partition_id()))
    sizes = rows.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(by)]
    offsets = sizes.select(*keys, F.col("_range").alias("_r"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy(*by, "_range").orderBy(F.desc(value), F.asc("word")))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(by)], F.col("_range") == F.col("_r"))
    joined = rows.withColumn("_in", inside).join(offsets, same)
    return joined.select(*by, (F.col("_offset") + F.col("_in") - 1).cast("long").alias("rank"), "word", value)


def rare_words(counts: DataFrame, below: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Every word whose total is below ``below``, ranked after the filter: ``by, rank, word, n``."""
    return rank_words(counts.where(F.col("n") < below), by=by)
