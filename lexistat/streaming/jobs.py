"""Streaming jobs over arriving line rows.

Each job reads line rows (``file_id, line_no, line``, a fixed schema) as a
stream and hands each micro-batch to :class:`CorpusState`, which counts rows
delivered again only once and whose writes are keyed by batch id.
After a stop, the query restarts from its checkpoint: committed batches are
not read again, and a batch that was cut short is replayed and overwrites
its own partitions, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexistat.operators.counts import remove_stopwords
from lexistat.operators.ranking import rank_documents, rare_words, top_words
from lexistat.operators.reports import frequency_lines
from lexistat.operators.stopwords import stopwords_by_language
from lexistat.session import materialize
from lexistat.sources.shelf import SHELF_LINES
from lexistat.streaming.state import CorpusState

LANG_COUNTS = "lang_counts"
DOC_COUNTS = "doc_counts"
DAILY_WORDS = "daily_words"

TOP_K = 10
RARE_BELOW = 10


def read_line_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Parquet files of line rows arriving in ``folder``, read as a stream with the fixed line schema."""
    return (
        spark.readStream.schema(SHELF_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def start(
    lines: DataFrame,
    state: CorpusState,
    checkpoint: str,
    views: dict[str, Sequence[str]],
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the stream; it processes what is available now and then stops."""

    def process(batch: DataFrame, batch_id: int) -> None:
        state.add_batch(batch, batch_id, views)
        if after_batch is not None:
            after_batch(batch_id)

    return (
        lines.select("file_id", "line_no", "line").writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# -- views ----------------------------------------------------------------------
def language_counts(state: CorpusState) -> DataFrame:
    """``lang, word, n`` over the current versions seen so far."""
    view = state.view(LANG_COUNTS)
    return view if view is not None else _empty(state.spark, "lang string, word string, n long")


def daily_words(state: CorpusState) -> DataFrame:
    """``lang, day, words``: occurrences per language and day of modification."""
    view = state.view(DAILY_WORDS)
    if view is None:
        return _empty(state.spark, "lang string, day date, words long")
    return view.select("lang", "day", F.col("n").alias("words"))


def document_counts(state: CorpusState, only: DataFrame | None = None) -> DataFrame:
    """``lang, doc_id, word, n`` of the current versions, or of the documents ``only`` (``lang, doc_id``)."""
    view = state.view(DOC_COUNTS, only=only)
    return view if view is not None else _empty(state.spark, "lang string, doc_id string, word string, n long")


# -- jobs -------------------------------------------------------------------------
def count_languages(lines: DataFrame, state: CorpusState, checkpoint: str) -> StreamingQuery:
    """Keep per-language word counts current; the table is :func:`language_counts`."""
    return start(lines, state, checkpoint, {LANG_COUNTS: ["lang"]})


def count_days(lines: DataFrame, state: CorpusState, checkpoint: str) -> StreamingQuery:
    """Keep occurrences per language and modification day current; no day is ever closed."""
    return start(lines, state, checkpoint, {DAILY_WORDS: ["-", "lang", "day"]})


def rank_languages(
    lines: DataFrame, state: CorpusState, stop_entries: DataFrame, out: str, ranking: str, checkpoint: str
) -> StreamingQuery:
    """Replace each language's ranking (``top`` or ``rare``) at ``out`` after every batch."""
    stop = stopwords_by_language(stop_entries)

    def publish(batch_id: int) -> None:
        content = remove_stopwords(language_counts(state), stop)
        if ranking == "top":
            ranked = top_words(content, TOP_K, ["lang"])
        else:
            ranked = rare_words(content, RARE_BELOW, ["lang"])
        ranked.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(out)

    return start(lines, state, checkpoint, {LANG_COUNTS: ["lang"]}, publish)


def current_ranking(spark: SparkSession, out: str) -> DataFrame:
    """The ranking written by the last batch of :func:`rank_languages`."""
    try:
        return spark.read.parquet(out).select("lang", "rank", "word", "n")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return _empty(spark, "lang string, rank long, word string, n long")
        raise


def report_documents(lines: DataFrame, state: CorpusState, out: str, checkpoint: str) -> StreamingQuery:
    """Write or replace the frequency report of every document a batch touches.

    Each batch writes, below ``out/reports/batch=<id>``, the full report rows
    of the documents whose counts changed, and lists those documents in
    ``out/touched``; a document's current report is the one from the last
    batch that touched it (none when its current version has no words).
    """

    def publish(batch_id: int) -> None:
        spark = state.spark
        delta = spark.read.parquet(f"{state.path}/deltas/{DOC_COUNTS}").where(F.col("batch") == batch_id)
        touched = materialize(delta.select("lang", "doc_id").distinct())
        ranked = rank_documents(document_counts(state, touched), ["lang", "doc_id"]).withColumnRenamed("rank", "pos")
        rows = frequency_lines(ranked).select("lang", "doc_id", "word", "n", "pos", "value")
        writer = {"partitionOverwriteMode": "dynamic"}
        rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").options(**writer).partitionBy(
            "batch"
        ).parquet(f"{out}/reports")
        touched.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").options(**writer).partitionBy(
            "batch"
        ).parquet(f"{out}/touched")

    return start(lines, state, checkpoint, {DOC_COUNTS: ["lang", "doc_id"]}, publish)


def current_reports(spark: SparkSession, out: str) -> DataFrame:
    """Report rows ``lang, doc_id, word, n, pos, value`` of the last batch touching each document."""
    try:
        touched = spark.read.parquet(f"{out}/touched")
        reports = spark.read.parquet(f"{out}/reports")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return _empty(spark, "lang string, doc_id string, word string, n long, pos long, value string")
        raise
    latest = touched.groupBy("lang", "doc_id").agg(F.max("batch").alias("batch"))
    return reports.join(latest, ["lang", "doc_id", "batch"]).select("lang", "doc_id", "word", "n", "pos", "value")

