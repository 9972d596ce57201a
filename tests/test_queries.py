"""Each catalogue query against the brute-force model, on the smallest and the odd tables."""

from __future__ import annotations

import math

import pytest

from lexistat.plans import catalog, jobs
from tests.conftest import data_dir
from tests.naive import Naive

ROOTS = ["sf0.001", "odd"]
_MODELS: dict[str, Naive] = {}


def model(name: str) -> Naive:
    if name not in _MODELS:
        _MODELS[name] = Naive(f"{data_dir()}/{name}")
    return _MODELS[name]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_of(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def expect(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def check(spark, root, query, columns, expected):
    df = query(spark, f"{data_dir()}/{root}")
    assert df.columns == columns
    got = rows_of(df, columns)
    want = expect(expected)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)


CASES = {
    "tokens": (catalog.tokens, ["file_id", "line_no", "pos", "word"], lambda m: m.tokens),
    "corpus_files": (
        catalog.corpus_files,
        ["file_id", "lang", "doc_id", "path", "modified_at"],
        lambda m: [(fid, *v) for fid, v in m.corpus.items()],
    ),
    "file_selection": (
        catalog.file_selection,
        ["file_id", "path", "included", "reason"],
        lambda m: [(f["file_id"], f["path"], m.reason(f) is None, m.reason(f)) for f in m.files],
    ),
    "document_names": (
        catalog.document_names, ["lang", "doc_id", "title", "author"], lambda m: list(m.names().values())
    ),
    "stopwords_by_language": (catalog.stopwords_by_language, ["lang", "word"], lambda m: m.stopwords),
    "stopwords_pooled": (catalog.stopwords_pooled, ["word"], lambda m: [(w,) for w in m.pooled_stopwords]),
    "unmatchable_stopwords": (
        catalog.unmatchable_stopwords_query, ["list_name", "entry_no", "entry"], lambda m: m.unmatchable_stopwords()
    ),
    "word_counts_by_document": (
        catalog.word_counts_by_document, ["lang", "doc_id", "word", "n"], lambda m: [(*k, n) for k, n in m.doc_counts.items()]
    ),
    "word_counts_by_language": (
        catalog.word_counts_by_language, ["lang", "word", "n"], lambda m: [(*k, n) for k, n in m.lang_counts.items()]
    ),
    "word_counts_corpus": (catalog.word_counts_corpus, ["word", "n"], lambda m: list(m.corpus_counts.items())),
    "word_counts_selected_languages": (
        catalog.word_counts_selected_languages,
        ["lang", "word", "n"],
        lambda m: [(*k, n) for k, n in m.lang_counts.items() if k[0] in ("Italian", "Spanish", "French")],
    ),
    "content_words_by_language": (
        catalog.content_words_by_language, ["lang", "word", "n"], lambda m: [(*k, n) for k, n in m.content_by_language.items()]
    ),
    "content_words_corpus": (catalog.content_words_corpus, ["word", "n"], lambda m: list(m.content_corpus.items())),
    "top_words_by_language": (
        catalog.top_words_by_language, ["lang", "rank", "word", "n"], lambda m: m.top_words_by_language()
    ),
    "rare_words_by_language": (
        catalog.rare_words_by_language, ["lang", "rank", "word", "n"], lambda m: m.rare_words_by_language()
    ),
    "top_words_corpus": (catalog.top_words_corpus, ["rank", "word", "n"], lambda m: m.top_words_corpus()),
    "ranked_words_by_document": (
        catalog.ranked_words_by_document, ["lang", "doc_id", "rank", "word", "n"], lambda m: m.ranked_words_by_document()
    ),
    "top_words_by_document": (
        catalog.top_words_by_document, ["lang", "doc_id", "rank", "word", "n"], lambda m: m.top_words_by_document()
    ),
    "top_words_by_author": (
        catalog.top_words_by_author, ["lang", "author", "rank", "word", "n"], lambda m: m.top_words_by_author()
    ),
    "distinctive_words_by_document": (
        catalog.distinctive_words_by_document,
        ["lang", "doc_id", "rank", "word", "score"],
        lambda m: m.distinctive_words_by_document(),
    ),
    "document_lengths": (
        catalog.document_lengths,
        ["lang", "doc_id", "lines", "empty_lines", "words", "distinct_words", "ratio"],
        lambda m: m.document_lengths(),
    ),
    "empty_documents": (catalog.empty_documents, ["lang", "doc_id", "lines"], lambda m: m.empty_documents()),
    "word_document_frequency": (
        catalog.word_document_frequency, ["lang", "word", "docs", "n"], lambda m: m.word_document_frequency()
    ),
    "hapax_by_language": (catalog.hapax_by_language, ["lang", "word", "doc_id"], lambda m: m.hapax_by_language()),
    "vocabulary_by_language": (
        catalog.vocabulary_by_language, ["lang", "docs", "words", "vocabulary", "hapax"], lambda m: m.vocabulary_by_language()
    ),
    "shared_words": (catalog.shared_words, ["word", "langs", "n"], lambda m: m.shared_words()),
    "word_length_histogram": (
        catalog.word_length_histogram, ["lang", "length", "words", "distinct_words"], lambda m: m.word_length_histogram()
    ),
    "undecodable_lines": (
        catalog.undecodable_lines, ["lang", "doc_id", "null_lines", "replacement_lines"], lambda m: m.undecodable_lines()
    ),
    "line_format_profile": (
        catalog.line_format_profile,
        ["lang", "doc_id", "lines", "cr_lines", "bom_lines", "tab_lines", "max_chars"],
        lambda m: m.line_format_profile(),
    ),
    "duplicate_documents": (
        catalog.duplicate_documents, ["file_id", "lang", "doc_id", "group_first", "copies"], lambda m: m.duplicate_documents()
    ),
    "redelivered_rows": (
        catalog.redelivered_rows, ["file_id", "path", "rows", "lines", "extra_rows"], lambda m: m.redelivered_rows()
    ),
    "file_versions": (
        catalog.file_versions,
        ["path", "versions", "current_file_id", "first_modified_at", "last_modified_at"],
        lambda m: m.file_versions(),
    ),
    "late_files": (catalog.late_files, ["file_id", "path", "folder", "delay_days"], lambda m: m.late_files()),
    "label_folder_conflicts": (
        catalog.label_folder_conflicts,
        ["file_id", "path", "folder_code", "labels", "unanimous"],
        lambda m: m.label_folder_conflicts(),
    ),
    "zipf_slope_by_language": (catalog.zipf_slope_by_language, ["lang", "words", "slope"], lambda m: m.zipf_slope_by_language()),
    "stopword_share_by_language": (
        catalog.stopword_share_by_language, ["lang", "words", "stop_words", "share"], lambda m: m.stopword_share_by_language()
    ),
    "cross_language_stopword_hits": (
        catalog.cross_language_stopword_hits, ["lang", "word", "n", "lists"], lambda m: m.cross_language_stopword_hits()
    ),
    "manifest_noise": (catalog.manifest_noise, ["word", "pooled_n", "corpus_n"], lambda m: m.manifest_noise()),
    "language_coverage": (
        catalog.language_coverage, ["lang", "files", "txt_files", "lines", "words"], lambda m: m.language_coverage()
    ),
    "stopword_flags": (catalog.stopword_flags, ["lang", "word", "can_match"], lambda m: m.stopword_table()),
}

JOB_CASES = {
    "document_frequency_reports": (
        jobs.document_frequency_reports,
        ["lang", "doc_id", "word", "n", "pos", "value"],
        lambda m: m.document_frequency_reports(),
    ),
    "language_top_reports": (
        jobs.language_top_reports,
        ["lang", "rank", "word", "n", "value"],
        lambda m: [(*r, f"#{r[1]}: {r[2]} ({r[3]})") for r in m.top_words_by_language()],
    ),
    "language_rare_reports": (
        jobs.language_rare_reports,
        ["lang", "rank", "word", "n", "value"],
        lambda m: [(*r, f"#{r[1]}: {r[2]} ({r[3]})") for r in m.rare_words_by_language()],
    ),
    "corpus_frequency_report": (
        jobs.corpus_frequency_report, ["word", "n", "pos", "value"], lambda m: m.corpus_frequency_report()
    ),
    "pooled_corpus_reports": (jobs.pooled_corpus_reports, ["rank", "word", "n", "value"], lambda m: m.pooled_top()),
    "corpus_ingest": (
        jobs.corpus_ingest,
        ["lang", "doc_id", "file_id", "line_no", "line"],
        lambda m: [
            (m.corpus[fid][0], m.corpus[fid][1], fid, ln, line)
            for (fid, ln), line in m.corpus_lines.items()
            if line is not None
        ],
    ),
    "stopword_table_load": (jobs.stopword_table_load, ["lang", "word", "can_match"], lambda m: m.stopword_table()),
}


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_model(spark, root, name):
    query, columns, expected = CASES[name]
    check(spark, root, query, columns, expected(model(root)))


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_job_matches_model(spark, out_dir, root, name):
    query, columns, expected = JOB_CASES[name]
    check(spark, root, query, columns, expected(model(root)))
