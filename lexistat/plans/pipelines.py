"""The report pipelines for any corpus DataFrame ``lang, doc_id, text``.

The shelf-table jobs in :mod:`lexistat.plans.jobs` select files and
de-duplicate lines first; a corpus read from text folders
(:func:`lexistat.sources.textfiles.read_corpus`) or adapted from another
table (:func:`lexistat.sources.textfiles.from_table`) is already one row per
line or document, so these pipelines start from its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexistat.operators.counts import word_counts
from lexistat.operators.tokens import words
from lexistat.plans.jobs import corpus_report_from_counts, document_reports_from_counts, language_ranking, pooled_top


def language_reports(corpus: DataFrame, stopwords: DataFrame, out: str, ranking: str = "top") -> DataFrame:
    """Document frequency reports, then each language's ``top`` or ``rare`` ranking report."""
    counts = word_counts(words(corpus, "text", keep=["lang", "doc_id"]), ["lang", "doc_id"])
    docs = document_reports_from_counts(counts, f"{out}/documents")
    return language_ranking(docs, stopwords, out, ranking)


def corpus_reports(corpus: DataFrame, stopwords: DataFrame, out: str) -> DataFrame:
    """The pooled frequency report and the top ten after pooled stopword removal."""
    freq = corpus_report_from_counts(word_counts(words(corpus, "text"), []), out)
    return pooled_top(freq, stopwords, out)
