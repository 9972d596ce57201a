"""Invariants: counts agree across levels, results do not depend on partitioning, rankings are contiguous."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexistat.plans import catalog
from tests.conftest import data_dir

ROOT = "odd"


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_counts_sum_across_levels(spark):
    path = f"{data_dir()}/{ROOT}"
    docs = catalog.word_counts_by_document(spark, path)
    langs = catalog.word_counts_by_language(spark, path)
    corpus = catalog.word_counts_corpus(spark, path)
    summed_docs = docs.groupBy("lang", "word").agg(F.sum("n").cast("long").alias("n"))
    assert as_set(summed_docs) == as_set(langs)
    summed_langs = langs.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    assert as_set(summed_langs) == as_set(corpus)
    tokens = catalog.tokens(spark, path).count()
    assert corpus.agg(F.sum("n")).first()[0] == tokens


def test_results_do_not_depend_on_partitioning(spark):
    path = f"{data_dir()}/{ROOT}"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = as_set(catalog.rare_words_by_language(spark, path))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = as_set(catalog.rare_words_by_language(spark, path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_ranks_are_contiguous_and_stopwords_gone(spark):
    path = f"{data_dir()}/{ROOT}"
    ranked = catalog.rare_words_by_language(spark, path)
    per_lang = ranked.groupBy("lang").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.count(F.lit(1)).alias("k"))
    for r in per_lang.collect():
        assert r.lo == 0 and r.hi == r.k - 1
    stop = catalog.stopwords_by_language(spark, path)
    assert ranked.join(stop, ["lang", "word"], "left_semi").count() == 0
    pooled = catalog.stopwords_pooled(spark, path)
    assert catalog.top_words_corpus(spark, path).join(pooled, "word", "left_semi").count() == 0
