"""Batch jobs that write tables and reports.

Each job writes its result rows once as a Parquet table under its output
folder, builds the text reports from that table, and returns the table read
back, so the work is neither repeated for the reports nor for the caller.
Every write is in overwrite mode: a rerun, also after a stop, replaces what
an earlier run left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistat.operators.counts import remove_stopwords
from lexistat.operators.ranking import rank_documents, rank_words, rare_words, top_words
from lexistat.operators.reports import (
    frequency_lines,
    ranking_lines,
    write_grouped_report,
    write_single_report,
)
from lexistat.operators.stopwords import stopword_table, unmatchable_stopwords
from lexistat.plans.corpus import Corpus
from lexistat.session import job_output

TOP_K = 10
RARE_BELOW = 10
UNDECODABLE = "undecodable"


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


# -- per-document and per-language reports ------------------------------------
def document_reports(corpus: Corpus, out: str) -> DataFrame:
    """Write each document's frequency report; return ``lang, doc_id, word, n, pos, value``.

    Writes ``<out>/rows`` (Parquet, by language) and ``<out>/frequency``
    (``lang=…/doc_id=…`` report folders).  Documents without words have no rows,
    so no report.
    """
    return document_reports_from_counts(corpus.whole_doc_counts(), out)


def document_reports_from_counts(doc_counts: DataFrame, out: str) -> DataFrame:
    """:func:`document_reports` for any ``lang, doc_id, word, n`` table, also with a ``file_id`` for each document."""
    names = ["lang", "doc_id"]
    counts = doc_counts.withColumn("lang", F.coalesce("lang", F.lit("")))  # both have the same folder
    if "file_id" in counts.columns:
        document, ranked = ["file_id"], rank_documents(counts, ["file_id"], keep=names)
    else:
        document, ranked = ["doc_id"], rank_documents(counts, names)
    # the reports are written straight from the stored rows, which therefore lie in their order
    ordered = ranked.withColumnRenamed("rank", "pos").sortWithinPartitions("lang", *document, "pos")
    rows = frequency_lines(ordered).select("lang", "doc_id", "word", "n", "pos", "value")
    rows.write.mode("overwrite").partitionBy("lang").parquet(f"{out}/rows")
    table = _spark(rows).read.parquet(f"{out}/rows").select("lang", "doc_id", "word", "n", "pos", "value")
    write_grouped_report(table, f"{out}/frequency", ["lang", "doc_id"], "pos", in_order=True)
    return table


def language_reports(corpus: Corpus, out: str, ranking: str = "top") -> DataFrame:
    """Per-language job: document reports, then one ranking report per language.

    ``ranking="top"`` ranks the ten most frequent non-stopwords; ``"rare"``
    ranks every non-stopword whose language total is below ten.  Returns
    ``lang, rank, word, n, value``.
    """
    docs = document_reports(corpus, f"{out}/documents")
    return language_ranking(docs, corpus.stopwords, out, ranking)


def language_ranking(docs: DataFrame, stopwords: DataFrame, out: str, ranking: str = "top") -> DataFrame:
    """Rank each language's non-stopwords from document rows and write ``<out>/<ranking>``."""
    totals = docs.groupBy("lang", "word").agg(F.sum("n").cast("long").alias("n"))
    content = remove_stopwords(totals, stopwords)
    if ranking == "top":
        ranked = top_words(content, TOP_K, ["lang"])
    elif ranking == "rare":
        ranked = rare_words(content, RARE_BELOW, ["lang"])
    else:
        raise ValueError(f"unknown ranking {ranking!r}")
    rows = ranking_lines(ranked).select("lang", "rank", "word", "n", "value")
    rows.write.mode("overwrite").partitionBy("lang").parquet(f"{out}/ranking_rows")
    table = _spark(rows).read.parquet(f"{out}/ranking_rows").select("lang", "rank", "word", "n", "value")
    write_grouped_report(table, f"{out}/{ranking}", ["lang"], "rank")
    return table


# -- pooled reports ------------------------------------------------------------
def corpus_report(corpus: Corpus, out: str) -> DataFrame:
    """Pooled frequency report over every file of the run folders, any extension.

    Writes ``<out>/rows`` and the single ordered file ``<out>/frequency``;
    returns ``word, n, pos, value``.
    """
    return corpus_report_from_counts(corpus.corpus_counts(files=corpus.pooled_files), out)


def corpus_report_from_counts(counts: DataFrame, out: str) -> DataFrame:
    """:func:`corpus_report` for any ``word, n`` table."""
    ranked = rank_words(counts).withColumnRenamed("rank", "pos")
    rows = frequency_lines(ranked).select("word", "n", "pos", "value")
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    table = _spark(rows).read.parquet(f"{out}/rows")
    write_single_report(table, f"{out}/frequency", "pos")
    return table


def pooled_reports(corpus: Corpus, out: str) -> DataFrame:
    """Pooled job: the corpus frequency report, then the top ten after pooled stopword removal.

    Returns ``rank, word, n, value``; ``<out>/top10`` is one ordered file.
    """
    freq = corpus_report(corpus, out)
    return pooled_top(freq, corpus.stopwords, out)


def pooled_top(freq: DataFrame, stopwords: DataFrame, out: str) -> DataFrame:
    """Top ten of corpus frequency rows after pooled stopword removal; writes ``<out>/top10``."""
    content = remove_stopwords(freq.select("word", "n"), stopwords, pooled=True)
    rows = ranking_lines(top_words(content, TOP_K)).select("rank", "word", "n", "value")
    rows.write.mode("overwrite").parquet(f"{out}/top10_rows")
    table = _spark(rows).read.parquet(f"{out}/top10_rows")
    write_single_report(table, f"{out}/top10", "rank")
    return table


# -- loading -------------------------------------------------------------------
def ingest(corpus: Corpus, out: str) -> DataFrame:
    """Load corpus lines into ``<out>/lines`` (by language) and null lines into ``<out>/quarantine``.

    Returns ``lang, doc_id, file_id, line_no, line``: one row per distinct
    ``(file_id, line_no)`` with a decoded line, exactly as delivered.
    """
    shelf = corpus.shelf
    decoded = Corpus(shelf.with_lines(shelf.lines.where(F.col("line").isNotNull())), corpus.languages)
    good = decoded.lines(["lang", "doc_id"]).select("lang", "doc_id", "file_id", "line_no", "line")
    good.write.mode("overwrite").partitionBy("lang").parquet(f"{out}/lines")
    undecoded = Corpus(shelf.with_lines(shelf.lines.where(F.col("line").isNull())), corpus.languages)
    quarantine = undecoded.lines().select("file_id", "line_no", F.lit(UNDECODABLE).alias("reason"))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return _spark(good).read.parquet(f"{out}/lines").select("lang", "doc_id", "file_id", "line_no", "line")


def load_stopwords(corpus: Corpus, out: str) -> DataFrame:
    """Write the ``(lang, word, can_match)`` table and the report of entries that never match.

    Writes ``<out>/stopwords`` (Parquet) and ``<out>/unmatchable`` (Parquet rows
    ``list_name, entry_no, entry``); returns the stopword table.
    """
    table = stopword_table(corpus.shelf.stop_entries)
    table.write.mode("overwrite").parquet(f"{out}/stopwords")
    unmatchable_stopwords(corpus.shelf.stop_entries).write.mode("overwrite").parquet(f"{out}/unmatchable")
    return _spark(table).read.parquet(f"{out}/stopwords").select("lang", "word", "can_match")


# -- catalogue entries -----------------------------------------------------------
def document_frequency_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write one frequency report per corpus document; return its rows."""
    return document_reports(Corpus.open(spark, root), job_output(spark, "document_frequency_reports", root))


def language_top_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per-language job with the top-ten ranking report."""
    return language_reports(Corpus.open(spark, root), job_output(spark, "language_top_reports", root), "top")


def language_rare_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per-language job with the rare-word ranking report."""
    return language_reports(Corpus.open(spark, root), job_output(spark, "language_rare_reports", root), "rare")


def corpus_frequency_report(spark: SparkSession, root: str) -> DataFrame:
    """Pooled corpus frequency report as one ordered file."""
    return corpus_report(Corpus.open(spark, root), job_output(spark, "corpus_frequency_report", root))


def pooled_corpus_reports(spark: SparkSession, root: str) -> DataFrame:
    """Pooled job: frequency report and top-ten report."""
    return pooled_reports(Corpus.open(spark, root), job_output(spark, "pooled_corpus_reports", root))


def corpus_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load the corpus lines table and its quarantine."""
    return ingest(Corpus.open(spark, root), job_output(spark, "corpus_ingest", root))


def stopword_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the stopword table and report entries that can never match."""
    return load_stopwords(Corpus.open(spark, root), job_output(spark, "stopword_table_load", root))
