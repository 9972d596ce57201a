"""Score texts by how much better a target language model fits them than a background model.

Both models are character n-gram models over one vocabulary, which grows with the texts: the exact
count of every n-gram in the target texts and in all texts.  The loss of a byte under a model is
the negative logarithm (base 2) of its probability after the three bytes before it.  A document's
score is its mean loss under the target model minus that under the background model; the lower,
the more it reads like the target.

The counts and the losses that follow from them are tables.  The losses of the ``COMMON`` most frequent n-grams
are sent to the tasks that read the texts and summed there.  Only what is left of each document, its
distinct rare n-grams, meets the whole table in a shuffle; texts are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from lexistat.session import materialize

# Length of an n-gram in bytes; an n-gram is kept as one number.
ORDER = 4
# Weight of the uniform distribution over bytes, in occurrences of the context.
SMOOTHING = 2.0
# Bytes whose n-grams are sorted at a time.
CHUNK = 1_000_000
# N-grams whose losses are sent to every task, about; 24 bytes each.
COMMON = 1_000_000


def _grams(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte.

    ``starts`` marks the first byte of each text; bytes before it count as zero, so that
    texts do not run into each other.
    """
    age = np.arange(len(data)) - np.repeat(starts, np.diff(np.r_[starts, len(data)]))
    gram = np.zeros(len(data), np.int64)
    for back in range(ORDER - 1, -1, -1):
        byte = np.zeros(len(data), np.int64)
        byte[back:] = data[: len(data) - back]
        byte[age < back] = 0
        gram = (gram << 8) | byte
    return gram


def _texts(batch: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The bytes of the texts of a batch, whole texts at a time: bytes, starts and number of texts."""
    offsets = np.frombuffer(batch.buffers()[1], np.int32)[batch.offset : batch.offset + len(batch) + 1].astype(np.int64)
    data = np.frombuffer(batch.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first:last] - offsets[first], last - first
        first = last


def count_grams(texts: DataFrame, text: str = "text") -> DataFrame:
    """``gram, n``: how often each n-gram occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, starts, _ in _texts(batch.column(0)):
                grams, n = np.unique(_grams(data, starts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    read = texts.select(F.coalesce(F.col(text), F.lit("")).alias("_text"))
    return read.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def document_grams(docs: DataFrame, id_col: str, text: str, common: pa.Table) -> DataFrame:
    """``_id, _row, gram, n, target, background``: the distinct n-grams of each row that are not ``common``.

    One more row without an n-gram has the number and the summed losses of all others.  ``_row`` tells rows
    of equal ids apart.
    """
    known = common.sort_by("gram")
    shared = docs.sparkSession.sparkContext.broadcast([known.column(c).to_numpy() for c in ("gram", "target", "background")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, *losses = shared.value
        for batch in batches:
            first = 0
            for data, starts, size in _texts(batch.column(2)):
                lengths = np.diff(np.r_[starts, len(data)])
                both, n = np.unique((np.repeat(np.arange(size), lengths) << 8 * ORDER) | _grams(data, starts), return_counts=True)
                doc, gram = both >> 8 * ORDER, both & ((1 << 8 * ORDER) - 1)
                at = np.minimum(np.searchsorted(frequent, gram), max(len(frequent) - 1, 0))
                found = frequent[at] == gram if len(frequent) else np.zeros(len(gram), bool)
                sums = [np.bincount(doc[found], n[found] * loss[at[found]], size) for loss in losses]
                rare = ~found
                row = pa.array(np.r_[np.arange(size), doc[rare]] + first)
                whole = np.arange(len(row)) < size
                numbers = np.r_[np.bincount(doc[found], n[found], size).astype(np.int64), n[rare]]
                columns = [batch.column(0).take(row), batch.column(1).take(row), pa.array(np.r_[np.zeros(size, np.int64), gram[rare]], mask=whole), pa.array(numbers)]
                columns += [pa.array(np.r_[total, np.zeros(rare.sum())], mask=~whole) for total in sums]
                yield pa.RecordBatch.from_arrays(columns, ["_id", "_row", "gram", "n", "target", "background"])
                first += size

    read = docs.select(F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    numbers = [StructField(name, LongType()) for name in ("_row", "gram", "n")] + [StructField(name, DoubleType()) for name in ("target", "background")]
    return read.mapInArrow(count, StructType([StructField("_id", docs.schema[id_col].dataType), *numbers]))


def matched_models(target: DataFrame, background: DataFrame) -> DataFrame:
    """``gram, target, background, n``: the loss of every n-gram that either table counts, under both models, and its background count.

    The larger counts are scaled down to the total of the smaller table, so that smoothing weighs the
    same in each model.
    """
    zero = F.lit(0).cast("long")
    both = target.select("gram", F.col("n").alias("t"), zero.alias("b")).unionAll(background.select("gram", zero, "n"))
    counts = materialize(both.groupBy("gram").agg(F.sum("t").alias("t"), F.sum("b").alias("b")).withColumn("context", F.shiftright("gram", 8)))
    totals = counts.agg(F.sum("t").alias("t"), F.sum("b").alias("b")).first()
    total = {k: float(max(totals[k] or 0, 1)) for k in "tb"}
    contexts = counts.groupBy("context").agg(F.sum("t").alias("context_t"), F.sum("b").alias("context_b"))

    def loss(k: str):
        scale = min(total.values()) / total[k]
        return F.log2(F.col(f"context_{k}") * scale + SMOOTHING) - F.log2(F.col(k) * scale + SMOOTHING / 256)

    return materialize(counts.join(contexts, "context").select("gram", loss("t").alias("target"), loss("b").alias("background"), F.col("b").alias("n")))


def common_losses(models: DataFrame) -> pa.Table:
    """``gram, target, background`` of about the ``COMMON`` most frequent n-grams, never many more."""
    share = COMMON / max(models.count(), 1)
    if share < 1:
        models = models.where(F.col("n") > models.agg(F.percentile_approx("n", 1 - share, 100_000)).first()[0])
    return models.select("gram", "target", "background").toArrow()


def cross_entropy_difference(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, target_loss, background_loss`` (bits per byte) and their difference ``score`` for every row of ``docs``.

    The target model is fitted to the texts of ``target``, the background model to those of ``docs``.
    Empty and null texts have no loss and the score null.
    """
    models = matched_models(count_grams(target, text), count_grams(docs, text))
    parts = document_grams(docs, id_col, text, common_losses(models))
    rare = models.select("gram", F.col("target").alias("_target"), F.col("background").alias("_background"))
    sums = [F.coalesce(k, F.col("n") * F.col(f"_{k}")).alias(k) for k in ("target", "background")]
    # the rows that are already summed match nothing: their places spread them over the tasks
    met = parts.withColumn("_key", F.coalesce("gram", -1 - F.col("_row"))).join(rare, F.col("_key") == rare["gram"], "left").select("_id", "_row", "n", *sums)
    means = [(F.sum(k) / F.nullif(F.sum("n"), F.lit(0))).alias(f"{k}_loss") for k in ("target", "background")]
    losses = met.groupBy("_row", "_id").agg(*means)
    return losses.select(F.col("_id").alias(id_col), "target_loss", "background_loss", (F.col("target_loss") - F.col("background_loss")).alias("score"))
