"""Each query with reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from lexistat.plans import catalog, jobs
from lexistat.plans.reference_sql import BY_QUERY
from tests.conftest import data_dir

TABLES = ["shelf_files", "shelf_lines", "lang_folders", "stop_entries", "file_labels"]
QUERIES = {
    "corpus_files": catalog.corpus_files,
    "file_selection": catalog.file_selection,
    "file_versions": catalog.file_versions,
    "late_files": catalog.late_files,
    "redelivered_rows": catalog.redelivered_rows,
    "stopwords_by_language": catalog.stopwords_by_language,
    "stopwords_pooled": catalog.stopwords_pooled,
    "unmatchable_stopwords": catalog.unmatchable_stopwords_query,
    "tokens": catalog.tokens,
    "word_counts_by_document": catalog.word_counts_by_document,
    "word_counts_by_language": catalog.word_counts_by_language,
    "word_counts_corpus": catalog.word_counts_corpus,
    "word_counts_selected_languages": catalog.word_counts_selected_languages,
    "content_words_by_language": catalog.content_words_by_language,
    "content_words_corpus": catalog.content_words_corpus,
    "top_words_by_language": catalog.top_words_by_language,
    "rare_words_by_language": catalog.rare_words_by_language,
    "top_words_corpus": catalog.top_words_corpus,
    "ranked_words_by_document": catalog.ranked_words_by_document,
    "top_words_by_document": catalog.top_words_by_document,
    "word_document_frequency": catalog.word_document_frequency,
    "hapax_by_language": catalog.hapax_by_language,
    "shared_words": catalog.shared_words,
    "vocabulary_by_language": catalog.vocabulary_by_language,
    "document_lengths": catalog.document_lengths,
    "empty_documents": catalog.empty_documents,
    "word_length_histogram": catalog.word_length_histogram,
    "undecodable_lines": catalog.undecodable_lines,
    "line_format_profile": catalog.line_format_profile,
    "language_coverage": catalog.language_coverage,
    "manifest_noise": catalog.manifest_noise,
    "label_folder_conflicts": catalog.label_folder_conflicts,
    "stopword_share_by_language": catalog.stopword_share_by_language,
    "cross_language_stopword_hits": catalog.cross_language_stopword_hits,
    "duplicate_documents": catalog.duplicate_documents,
    "document_names": catalog.document_names,
    "distinctive_words_by_document": catalog.distinctive_words_by_document,
    "top_words_by_author": catalog.top_words_by_author,
    "zipf_slope_by_language": catalog.zipf_slope_by_language,
    "stopword_table_load": jobs.stopword_table_load,
    "corpus_ingest": jobs.corpus_ingest,
    "document_frequency_reports": jobs.document_frequency_reports,
    "language_top_reports": jobs.language_top_reports,
    "language_rare_reports": jobs.language_rare_reports,
    "corpus_frequency_report": jobs.corpus_frequency_report,
    "collocations_by_language": catalog.collocations_by_language,
    "author_style_distance": catalog.author_style_distance,
    "pooled_corpus_reports": jobs.pooled_corpus_reports,
}


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v for v in row)


def test_every_sql_has_a_query():
    assert set(BY_QUERY) == set(QUERIES)


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_spark_matches_reference_sql(spark, out_dir, root, name):
    path = f"{data_dir()}/{root}"
    cols, want = duck(path, BY_QUERY[name])
    df = QUERIES[name](spark, path)
    assert df.columns == cols
    got = sorted((norm(tuple(r)) for r in df.collect()), key=repr)
    want = sorted((norm(r) for r in want), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9)
            else:
                assert a == b, (g, w)
