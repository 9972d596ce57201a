"""Without broadcasts, as with large file listings, the queries give the same rows."""

from __future__ import annotations

import pytest

from lexistat.operators.ranking import rank_documents
from lexistat.plans import catalog, corpus
from lexistat.sources import lines
from tests.conftest import data_dir
from tests.test_queries import CASES, JOB_CASES, check, model

SHAPE_CASES = [
    "word_counts_by_document",
    "word_counts_by_language",
    "word_counts_corpus",
    "top_words_by_author",
    "document_lengths",
    "manifest_noise",
    "duplicate_documents",
    "language_coverage",
    "line_format_profile",
    "top_words_by_language",
    "rare_words_by_language",
    "distinctive_words_by_document",
    "top_words_corpus",
    "hapax_by_language",
]


@pytest.fixture
def large_listing(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(lines, "BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", SHAPE_CASES)
def test_shuffle_plan_matches_model(spark, large_listing, name):
    query, columns, expected = CASES[name]
    check(spark, "odd", query, columns, expected(model("odd")))


def test_shuffle_plan_pooled_report(spark, large_listing, out_dir):
    query, columns, expected = JOB_CASES["pooled_corpus_reports"]
    check(spark, "odd", query, columns, expected(model("odd")))


def test_shuffle_plan_document_reports(spark, large_listing, out_dir):
    query, columns, expected = JOB_CASES["document_frequency_reports"]
    check(spark, "odd", query, columns, expected(model("odd")))


def test_a_document_is_brought_together_once(spark):
    counts = corpus.Corpus.open(spark, f"{data_dir()}/sf0.001").whole_doc_counts()
    plan = rank_documents(counts, ["file_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(file_id") == 1
    assert "Exchange hashpartitioning(file_id" in plan and "word" not in plan[plan.index("Exchange hashpartitioning(file_id"):]


def test_files_are_selected_before_lines_are_split(spark):
    plan = catalog.word_counts_selected_languages(spark, f"{data_dir()}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("regexp_extract_all") < plan.index("Join Inner")
