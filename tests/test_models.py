"""Approximate, similarity and model queries: checked against exact answers and their error bounds."""

from __future__ import annotations

import itertools

import pytest

from lexistat.operators import langid
from lexistat.plans import catalog
from lexistat.plans.corpus import Corpus
from tests.conftest import data_dir

ROOTS = ["sf0.001", "odd"]


@pytest.mark.parametrize("root", ROOTS)
def test_vocabulary_estimate_within_five_percent(spark, root):
    path = f"{data_dir()}/{root}"
    exact = {r.lang: r for r in catalog.vocabulary_by_language(spark, path).collect()}
    got = catalog.approx_vocabulary_by_language(spark, path).collect()
    assert {r.lang for r in got} == {k for k, v in exact.items() if v.words > 0}
    for r in got:
        assert r.words == exact[r.lang].words
        assert abs(r.vocabulary_est - exact[r.lang].vocabulary) <= 0.05 * exact[r.lang].vocabulary


@pytest.mark.parametrize("root", ROOTS)
def test_frequent_words_within_bounds(spark, root):
    path = f"{data_dir()}/{root}"
    exact = {}
    for r in catalog.content_words_by_language(spark, path).collect():
        exact.setdefault(r.lang, {})[r.word] = r.n
    got = {(r.lang, r.word): r.n_est for r in catalog.approx_top_words_by_language(spark, path).collect()}
    for lang, counts in exact.items():
        total = sum(counts.values())
        for word, n in counts.items():
            if n >= 0.01 * total:
                assert (lang, word) in got
            if (lang, word) in got:
                assert n >= 0.005 * total
                assert abs(got[(lang, word)] - n) <= 0.001 * total


@pytest.mark.parametrize("root", ROOTS)
def test_length_quantiles_within_rank_error(spark, root):
    path = f"{data_dir()}/{root}"
    lengths = {}
    for r in catalog.document_lengths(spark, path).collect():
        lengths.setdefault(r.lang, []).append(r.words)
    got = catalog.approx_document_length_quantiles(spark, path).collect()
    assert {(r.lang, r.q) for r in got} == {(lang, q) for lang in lengths for q in (0.5, 0.9, 0.99)}
    for r in got:
        values = sorted(lengths[r.lang])
        n = len(values)
        positions = [p for p in range(1, n + 1) if values[p - 1] == r.words]
        assert any(abs(p - r.q * n) <= max(1, 0.01 * n) for p in positions)


def brute_pairs(sets, min_words):
    big = {f: s for f, s in sets.items() if len(s) >= min_words}
    return {(a, b): len(big[a] & big[b]) / len(big[a] | big[b]) for a, b in itertools.combinations(sorted(big), 2)}


@pytest.mark.parametrize("root", ROOTS)
def test_near_duplicates_against_all_pairs(spark, root):
    corpus = Corpus.open(spark, f"{data_dir()}/{root}")
    sets = {}
    for r in corpus.file_counts().collect():
        sets.setdefault(r.file_id, set()).add(r.word)
    pairs = brute_pairs(sets, 50)
    got = {(r.file_id_a, r.file_id_b): r.jaccard for r in catalog.near_duplicate_documents(spark, f"{data_dir()}/{root}").collect()}
    assert {k for k, j in pairs.items() if j >= 0.95} <= set(got)
    for k, j in got.items():
        assert pairs[k] >= 0.8
        assert j == pytest.approx(pairs[k], abs=1e-12)


def test_language_identification_held_out(spark):
    path = f"{data_dir()}/sf0.1"
    acc = catalog.language_identification_accuracy(spark, path).first()
    assert acc.files > 0
    assert acc.accuracy >= 0.95
    predictions = catalog.language_identification(spark, path)
    assert predictions.columns == ["file_id", "lang_code"]
    assert predictions.count() == predictions.select("file_id").distinct().count()


def test_document_clusters_cover_every_document(spark):
    path = f"{data_dir()}/sf0.001"
    got = catalog.document_clusters(spark, path).collect()
    files = catalog.corpus_files(spark, path).collect()
    assert sorted(r.file_id for r in got) == sorted(r.file_id for r in files)
    assert all(-1 <= r.cluster < 8 for r in got)


def test_rare_training_words_decide_a_language(spark):
    # made-up languages that share their 30,000 frequent words and differ in one rare word
    common = [(f, f"common{k}", 5) for f in (1, 2) for k in range(30_000)]
    texts = [(6, "onlyaa", 20), (7, "onlybb", 20)]
    counts = spark.createDataFrame([*common, (1, "onlyaa", 1), (2, "onlybb", 1), *texts], "file_id long, word string, n long")
    labels = spark.createDataFrame([(1, "aa"), (2, "bb")], "file_id long, lang_code string")
    found = {r.file_id: r.lang_code for r in langid.predict(counts, *langid.train(counts, labels)).collect()}
    assert (found[6], found[7]) == ("aa", "bb")
