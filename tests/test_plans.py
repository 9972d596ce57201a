"""Physical plan checks: the operators Spark should choose for the main queries."""

from __future__ import annotations

import re

import pytest

from lexistat.plans import catalog
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def physical(spark, query) -> str:
    df = query(spark, f"{data_dir()}/sf0.001")
    df.collect()
    return plan_of(df)


def test_top_words_uses_group_limit_and_broadcast_anti_join(spark):
    plan = physical(spark, catalog.top_words_by_language)
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan


def test_corpus_top_uses_take_ordered(spark):
    plan = physical(spark, catalog.top_words_corpus)
    assert "TakeOrderedAndProject" in plan


def test_counts_stay_in_the_jvm(spark):
    for query in (catalog.word_counts_by_language, catalog.word_counts_by_document, catalog.tokens):
        plan = physical(spark, query)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SortAggregate" not in plan


COUNT_QUERIES = [
    catalog.word_counts_by_document, catalog.word_counts_by_language, catalog.word_counts_corpus, catalog.word_counts_selected_languages,
    catalog.top_words_by_language, catalog.top_words_by_author, catalog.manifest_noise, catalog.vocabulary_by_language,
]


@pytest.mark.parametrize("query", COUNT_QUERIES)
def test_text_is_counted_where_it_lies(spark, query):
    df = query(spark, f"{data_dir()}/odd")
    df.collect()
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    moves = [block for block in plan.split("\n\n") if re.match(r"\s*\(\d+\) (Broadcast)?Exchange", block)]
    assert moves and not any("line#" in block for block in moves)


def test_line_scan_reads_only_needed_columns(spark):
    df = catalog.word_counts_corpus(spark, f"{data_dir()}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<file_id:bigint,line_no:bigint,line:string>" in text
    assert "ReadSchema: struct<file_id:bigint,path:string,folder:string,file_name:string,modified_at" in text
