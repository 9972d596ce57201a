"""Deal rows to shards so that every shard holds the same mixture of strata, such as sources.

1. Each stratum is shuffled: its rows are ordered by a seeded hash of their keys.
2. A row's place in its stratum, divided by the size of the stratum, is its *share*.  Strata are
   interleaved by ordering all rows by share.
3. That order is cut into shards whose numbers of rows differ by at most one.

A cut at any share takes the same part of every stratum, so each shard has the mixture of the whole.
Every stratum starts at a share of its own, which spreads strata of one or a few rows over all shards.

Places are counted in ranges of rows that are sorted in parallel, so a stratum with a third of all
rows is spread over many tasks.  Everything is a built-in Spark expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexistat.session import materialize

# Parts that the starting shares of strata are chosen from.
STARTS = 1 << 20


def with_places(rows: DataFrame, order: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``place``, from 0, in their ``group`` when ordered by ``order``, and ``size`` of the group.

    ``order`` must tell all rows of a group apart.  A null group is a group of its own.  The sorted rows
    are stored once, because their number in each range is needed before they are numbered.
    """
    keys = [*group, *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # the number of the range in the upper bits, the place in the range in the lower 33
    stored = materialize(ordered.withColumn("at", F.monotonically_increasing_id()))
    same = [F.col(c).alias(f"same_{c}") for c in group]
    ranges = stored.groupBy(*same, F.shiftright("at", 33).alias("range")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*(f"same_{c}" for c in group))
    before = F.sum("n").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select(*(f"same_{c}" for c in group), "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    match = F.shiftright("at", 33) == F.col("range")
    for c in group:
        match &= F.col(c).eqNullSafe(F.col(f"same_{c}"))
    return stored.join(starts, match).select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def interleaved(rows: DataFrame, shards: int, stratum: str = "source", keys: Sequence[str] = ("doc_id",), seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the gapless place in the shard.

    Numbers of rows per shard differ by at most one.  Of every stratum, a shard gets its even part but for a few
    rows at its cuts, which many strata of one row each can move a little.  The same rows, ``keys`` and ``seed`` give the same shards; rows of
    equal keys are dealt one by one.  Nulls are a stratum of their own.  Input columns named ``shard`` or
    ``slot`` are replaced.

    All columns travel with the rows: pass ids and small columns, and see :func:`write_shards` for texts.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    draw = F.xxhash64(F.lit(seed), *(F.col(k) for k in keys))
    dealt = rows.select(F.struct(*kept).alias("row"), F.col(stratum).alias("stratum"), draw.alias("draw"))
    dealt = materialize(dealt.withColumn("id", F.monotonically_increasing_id()))
    shuffled = with_places(dealt, ["draw", "id"], ["stratum"])
    start = F.pmod(F.xxhash64(F.lit(seed), F.lit("start"), "stratum"), F.lit(STARTS)) / STARTS
    shared = shuffled.select("row", "stratum", "id", ((F.col("place") + start) / F.col("size")).alias("share"))
    placed = with_places(shared, ["share", "stratum", "id"])
    numbered = placed.withColumn("shard", F.expr(f"cast(place * {shards} div size AS int)"))
    first = F.expr(f"(shard * size + {shards - 1}) div {shards}")
    return numbered.select("row.*", "shard", (F.col("place") - first).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, stratum: str = "source", keys: Sequence[str] = ("doc_id",), seed: int = 0) -> None:
    """Write ``docs`` to ``path``, one folder ``shard=…`` per shard, with the columns ``slot`` and ``shard``.

    Part files in order of their names hold a shard's rows in order of ``slot``.  Shards are found without the
    texts, which move once to meet their shard and once to be written in order.  An existing ``path`` is an error.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    stored = materialize(docs.select(F.struct(*kept).alias("doc"), F.monotonically_increasing_id().alias("member")))
    small = stored.select("member", F.col(f"doc.{stratum}").alias("stratum"), *(F.col(f"doc.{k}").alias(f"key_{i}") for i, k in enumerate(keys)))
    dealt = interleaved(small, shards, "stratum", [f"key_{i}" for i in range(len(keys))], seed).select("member", "shard", "slot")
    placed = stored.join(dealt, "member").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    placed.select("doc.*", "slot", "shard").write.partitionBy("shard").parquet(path)
