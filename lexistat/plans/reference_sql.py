"""Reference SQL (DuckDB dialect) for the deterministic catalogue queries.

Each constant states, over the raw tables registered as views under their
own names, what one query of :mod:`lexistat.plans.catalog` returns; the tests
run both and compare.  Two spellings make DuckDB lower-case like the JVM:
``İ`` becomes ``i`` followed by U+0307, and a ``Σ`` that ends a word after a
cased letter becomes ``ς``.
"""

from __future__ import annotations


def _lower(x: str) -> str:
    """JVM-style lower-casing of ``x`` in DuckDB SQL."""
    fixed = f"replace({x}, 'İ', 'i' || chr(775))"
    return (
        f"CASE WHEN regexp_matches({x}, '[\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]Σ$') "
        f"THEN lower(left({fixed}, length({fixed}) - 1)) || 'ς' ELSE lower({fixed}) END"
    )


_FILES = """
current AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1 AS is_current
  FROM shelf_files
),
classified AS (
  SELECT c.*,
    CASE
      WHEN NOT is_current THEN 'superseded'
      WHEN len(string_split(path, '/')) <> 3 THEN 'nested'
      WHEN folder NOT IN (SELECT folder FROM lang_folders WHERE in_run) THEN 'folder'
      WHEN NOT (contains(file_name, '.') AND regexp_extract(file_name, '\\.([^.]*)$', 1) = 'txt') THEN 'extension'
    END AS reason
  FROM current c
),
corpus_files AS (
  SELECT file_id, folder AS lang, file_name AS doc_id, path, modified_at FROM classified WHERE reason IS NULL
)"""

_WORDS = _FILES + f""",
lines AS (
  SELECT DISTINCT l.file_id, l.line_no, l.line FROM shelf_lines l WHERE l.file_id IN (SELECT file_id FROM corpus_files)
),
runs AS (
  SELECT file_id, line_no, unnest(regexp_extract_all(line, '\\p{{L}}+')) AS run FROM lines
),
tokens AS (
  SELECT t.file_id, t.line_no, {_lower('t.run')} AS word, c.lang, c.doc_id
  FROM runs t JOIN corpus_files c USING (file_id)
),
doc_counts AS (SELECT lang, doc_id, word, count(*)::BIGINT AS n FROM tokens GROUP BY ALL),
lang_counts AS (SELECT lang, word, count(*)::BIGINT AS n FROM tokens GROUP BY ALL),
corpus_counts AS (SELECT word, count(*)::BIGINT AS n FROM tokens GROUP BY ALL),
stopwords AS (SELECT DISTINCT list_name AS lang, {_lower('entry')} AS word FROM stop_entries),
content_lang AS (SELECT * FROM lang_counts c WHERE NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.lang = c.lang AND s.word = c.word)),
content_corpus AS (SELECT * FROM corpus_counts c WHERE c.word NOT IN (SELECT word FROM stopwords))"""


def _with(prefix: str, body: str) -> str:
    return f"WITH {prefix.strip()}\n{body.strip()}\n"


CORPUS_FILES_SQL = _with(_FILES, "SELECT * FROM corpus_files")
FILE_SELECTION_SQL = _with(_FILES, "SELECT file_id, path, reason IS NULL AS included, reason FROM classified")
FILE_VERSIONS_SQL = """
SELECT path, count(*)::BIGINT AS versions, arg_max(file_id, (modified_at, file_id)) AS current_file_id,
       min(modified_at) AS first_modified_at, max(modified_at) AS last_modified_at
FROM shelf_files GROUP BY path HAVING count(*) >= 2
"""
LATE_FILES_SQL = """
SELECT file_id, path, folder, epoch_us(arrived_at - modified_at) / 1e6 / 86400.0 AS delay_days
FROM shelf_files WHERE epoch_us(arrived_at - modified_at) / 1e6 > 30 * 86400
"""
REDELIVERED_ROWS_SQL = """
WITH per_file AS (
  SELECT file_id, count(*)::BIGINT AS rows, count(DISTINCT line_no)::BIGINT AS lines FROM shelf_lines GROUP BY file_id
)
SELECT p.file_id, f.path, p.rows, p.lines, p.rows - p.lines AS extra_rows
FROM per_file p LEFT JOIN shelf_files f USING (file_id) WHERE p.rows > p.lines
"""
STOPWORDS_BY_LANGUAGE_SQL = f"SELECT DISTINCT list_name AS lang, {_lower('entry')} AS word FROM stop_entries"
STOPWORDS_POOLED_SQL = f"SELECT DISTINCT {_lower('entry')} AS word FROM stop_entries"
UNMATCHABLE_STOPWORDS_SQL = f"""
SELECT DISTINCT list_name, entry_no::BIGINT AS entry_no, entry FROM stop_entries
WHERE NOT regexp_full_match({_lower('entry')}, '\\p{{L}}+')
"""
TOKENS_SQL = _with(_FILES + f""",
lines AS (
  SELECT DISTINCT l.file_id, l.line_no, l.line FROM shelf_lines l WHERE l.file_id IN (SELECT file_id FROM corpus_files)
),
runs AS (
  SELECT file_id, line_no, regexp_extract_all(line, '\\p{{L}}+') AS r FROM lines
),
numbered AS (
  SELECT file_id, line_no, unnest(r) AS run, (generate_subscripts(r, 1) - 1)::BIGINT AS pos FROM runs
)""", f"SELECT file_id, line_no, pos, {_lower('run')} AS word FROM numbered")
WORD_COUNTS_BY_DOCUMENT_SQL = _with(_WORDS, "SELECT * FROM doc_counts")
WORD_COUNTS_BY_LANGUAGE_SQL = _with(_WORDS, "SELECT * FROM lang_counts")
WORD_COUNTS_CORPUS_SQL = _with(_WORDS, "SELECT * FROM corpus_counts")
WORD_COUNTS_SELECTED_LANGUAGES_SQL = _with(
    _WORDS, "SELECT * FROM lang_counts WHERE lang IN ('Italian', 'Spanish', 'French')"
)
CONTENT_WORDS_BY_LANGUAGE_SQL = _with(_WORDS, "SELECT * FROM content_lang")
CONTENT_WORDS_CORPUS_SQL = _with(_WORDS, "SELECT * FROM content_corpus")
TOP_WORDS_BY_LANGUAGE_SQL = _with(_WORDS, """
SELECT lang, rank, word, n FROM (
  SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) - 1)::BIGINT AS rank, word, n FROM content_lang
) WHERE rank < 10
""")
RARE_WORDS_BY_LANGUAGE_SQL = _with(_WORDS, """
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) - 1)::BIGINT AS rank, word, n
FROM content_lang WHERE n < 10
""")
TOP_WORDS_CORPUS_SQL = _with(_WORDS, """
SELECT rank, word, n FROM (
  SELECT (row_number() OVER (ORDER BY n DESC, word) - 1)::BIGINT AS rank, word, n FROM content_corpus
) WHERE rank < 10
""")
RANKED_WORDS_BY_DOCUMENT_SQL = _with(_WORDS, """
SELECT lang, doc_id, (row_number() OVER (PARTITION BY lang, doc_id ORDER BY n DESC, word) - 1)::BIGINT AS rank, word, n
FROM doc_counts
""")
TOP_WORDS_BY_DOCUMENT_SQL = _with(_WORDS, """
SELECT lang, doc_id, rank, word, n FROM (
  SELECT lang, doc_id, (row_number() OVER (PARTITION BY lang, doc_id ORDER BY n DESC, word) - 1)::BIGINT AS rank, word, n
  FROM doc_counts d WHERE NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.lang = d.lang AND s.word = d.word)
) WHERE rank < 10
""")
WORD_DOCUMENT_FREQUENCY_SQL = _with(
    _WORDS, "SELECT lang, word, count(*)::BIGINT AS docs, sum(n)::BIGINT AS n FROM doc_counts GROUP BY ALL"
)
HAPAX_BY_LANGUAGE_SQL = _with(_WORDS, """
SELECT d.lang, d.word, d.doc_id FROM doc_counts d JOIN lang_counts l USING (lang, word) WHERE l.n = 1
""")
SHARED_WORDS_SQL = _with(_WORDS, """
SELECT word, count(*)::BIGINT AS langs, sum(n)::BIGINT AS n FROM lang_counts GROUP BY word HAVING count(*) >= 2
""")
VOCABULARY_BY_LANGUAGE_SQL = _with(_WORDS, """
SELECT f.lang, f.docs, coalesce(s.words, 0)::BIGINT AS words, coalesce(s.vocabulary, 0)::BIGINT AS vocabulary,
       coalesce(s.hapax, 0)::BIGINT AS hapax
FROM (SELECT lang, count(*)::BIGINT AS docs FROM corpus_files GROUP BY lang) f
LEFT JOIN (
  SELECT lang, sum(n) AS words, count(*) AS vocabulary, count(*) FILTER (WHERE n = 1) AS hapax FROM lang_counts GROUP BY lang
) s USING (lang)
""")

BY_QUERY = {
    "corpus_files": CORPUS_FILES_SQL,
    "file_selection": FILE_SELECTION_SQL,
    "file_versions": FILE_VERSIONS_SQL,
    "late_files": LATE_FILES_SQL,
    "redelivered_rows": REDELIVERED_ROWS_SQL,
    "stopwords_by_language": STOPWORDS_BY_LANGUAGE_SQL,
    "stopwords_pooled": STOPWORDS_POOLED_SQL,
    "unmatchable_stopwords": UNMATCHABLE_STOPWORDS_SQL,
    "tokens": TOKENS_SQL,
    "word_counts_by_document": WORD_COUNTS_BY_DOCUMENT_SQL,
    "word_counts_by_language": WORD_COUNTS_BY_LANGUAGE_SQL,
    "word_counts_corpus": WORD_COUNTS_CORPUS_SQL,
    "word_counts_selected_languages": WORD_COUNTS_SELECTED_LANGUAGES_SQL,
    "content_words_by_language": CONTENT_WORDS_BY_LANGUAGE_SQL,
    "content_words_corpus": CONTENT_WORDS_CORPUS_SQL,
    "top_words_by_language": TOP_WORDS_BY_LANGUAGE_SQL,
    "rare_words_by_language": RARE_WORDS_BY_LANGUAGE_SQL,
    "top_words_corpus": TOP_WORDS_CORPUS_SQL,
    "ranked_words_by_document": RANKED_WORDS_BY_DOCUMENT_SQL,
    "top_words_by_document": TOP_WORDS_BY_DOCUMENT_SQL,
    "word_document_frequency": WORD_DOCUMENT_FREQUENCY_SQL,
    "hapax_by_language": HAPAX_BY_LANGUAGE_SQL,
    "shared_words": SHARED_WORDS_SQL,
    "vocabulary_by_language": VOCABULARY_BY_LANGUAGE_SQL,
}

_LINE_FILES = _WORDS + f""",
pooled_files AS (
  SELECT file_id, folder AS lang, file_name AS doc_id,
         contains(file_name, '.') AND regexp_extract(file_name, '\\.([^.]*)$', 1) = 'txt' AS is_corpus
  FROM classified WHERE reason IS NULL OR reason = 'extension'
),
line_stats AS (
  SELECT file_id, count(*)::BIGINT AS lines,
         count(*) FILTER (WHERE line IS NULL OR NOT regexp_matches(line, '\\p{{L}}'))::BIGINT AS empty_lines,
         coalesce(sum(len(regexp_extract_all(line, '\\p{{L}}+'))), 0)::BIGINT AS words
  FROM lines GROUP BY file_id
)"""

DOCUMENT_LENGTHS_SQL = _with(_LINE_FILES, """
SELECT c.lang, c.doc_id, coalesce(s.lines, 0)::BIGINT AS lines, coalesce(s.empty_lines, 0)::BIGINT AS empty_lines,
       coalesce(s.words, 0)::BIGINT AS words, coalesce(v.distinct_words, 0)::BIGINT AS distinct_words,
       CASE WHEN coalesce(s.words, 0) > 0 THEN v.distinct_words / s.words END AS ratio
FROM corpus_files c
LEFT JOIN line_stats s USING (file_id)
LEFT JOIN (SELECT lang, doc_id, count(*) AS distinct_words FROM doc_counts GROUP BY ALL) v USING (lang, doc_id)
""")
EMPTY_DOCUMENTS_SQL = _with(_LINE_FILES, """
SELECT c.lang, c.doc_id, coalesce(s.lines, 0)::BIGINT AS lines
FROM corpus_files c LEFT JOIN line_stats s USING (file_id) WHERE coalesce(s.words, 0) = 0
""")
WORD_LENGTH_HISTOGRAM_SQL = _with(_WORDS, """
SELECT lang, length(word)::BIGINT AS length, sum(n)::BIGINT AS words, count(*)::BIGINT AS distinct_words
FROM lang_counts GROUP BY ALL
""")
UNDECODABLE_LINES_SQL = _with(_LINE_FILES, """
SELECT c.lang, c.doc_id, count(*) FILTER (WHERE l.line IS NULL)::BIGINT AS null_lines,
       count(*) FILTER (WHERE contains(l.line, chr(65533)))::BIGINT AS replacement_lines
FROM lines l JOIN corpus_files c USING (file_id) GROUP BY c.lang, c.doc_id
HAVING count(*) FILTER (WHERE l.line IS NULL) > 0 OR count(*) FILTER (WHERE contains(l.line, chr(65533))) > 0
""")
LINE_FORMAT_PROFILE_SQL = _with(_LINE_FILES, """
SELECT c.lang, c.doc_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE suffix(l.line, chr(13)))::BIGINT AS cr_lines,
       count(*) FILTER (WHERE prefix(l.line, chr(65279)))::BIGINT AS bom_lines,
       count(*) FILTER (WHERE contains(l.line, chr(9)))::BIGINT AS tab_lines,
       coalesce(max(length(l.line)), 0)::BIGINT AS max_chars
FROM lines l JOIN corpus_files c USING (file_id) GROUP BY c.lang, c.doc_id
""")
LANGUAGE_COVERAGE_SQL = _with(_LINE_FILES, """
SELECT r.folder AS lang,
       coalesce(p.files, 0)::BIGINT AS files, coalesce(p.txt_files, 0)::BIGINT AS txt_files,
       coalesce(s.lines, 0)::BIGINT AS lines, coalesce(s.words, 0)::BIGINT AS words
FROM (SELECT folder FROM lang_folders WHERE in_run) r
LEFT JOIN (SELECT lang, count(*) AS files, count(*) FILTER (WHERE is_corpus) AS txt_files FROM pooled_files GROUP BY lang) p
  ON p.lang = r.folder
LEFT JOIN (SELECT c.lang, sum(lines) AS lines, sum(words) AS words FROM line_stats JOIN corpus_files c USING (file_id) GROUP BY c.lang) s
  ON s.lang = r.folder
""")
MANIFEST_NOISE_SQL = _with(_LINE_FILES + f""",
pooled_lines AS (
  SELECT DISTINCT l.file_id, l.line_no, l.line FROM shelf_lines l WHERE l.file_id IN (SELECT file_id FROM pooled_files)
),
pooled_counts AS (
  SELECT {_lower('run')} AS word, count(*)::BIGINT AS n
  FROM (SELECT unnest(regexp_extract_all(line, '\\p{{L}}+')) AS run FROM pooled_lines) GROUP BY ALL
)""", """
SELECT p.word, p.n AS pooled_n, coalesce(c.n, 0)::BIGINT AS corpus_n
FROM pooled_counts p LEFT JOIN corpus_counts c USING (word) WHERE p.n <> coalesce(c.n, 0)
""")
LABEL_FOLDER_CONFLICTS_SQL = """
WITH per_file AS (SELECT file_id, list_sort(list(DISTINCT lang_code)) AS labels FROM file_labels GROUP BY file_id)
SELECT p.file_id, f.path, lf.lang_code AS folder_code, p.labels, len(p.labels) = 1 AS unanimous
FROM per_file p JOIN shelf_files f USING (file_id) LEFT JOIN lang_folders lf ON lf.folder = f.folder
WHERE len(list_filter(p.labels, lambda x: x IS DISTINCT FROM lf.lang_code)) > 0
"""
STOPWORD_SHARE_BY_LANGUAGE_SQL = _with(_WORDS, """
SELECT c.lang, sum(c.n)::BIGINT AS words, coalesce(sum(c.n) FILTER (WHERE s.word IS NOT NULL), 0)::BIGINT AS stop_words,
       coalesce(sum(c.n) FILTER (WHERE s.word IS NOT NULL), 0) / sum(c.n) AS share
FROM lang_counts c LEFT JOIN stopwords s USING (lang, word) GROUP BY c.lang
""")
CROSS_LANGUAGE_STOPWORD_HITS_SQL = _with(_WORDS, """
SELECT c.lang, c.word, c.n, l.lists
FROM content_lang c JOIN (SELECT word, list_sort(list(DISTINCT lang)) AS lists FROM stopwords GROUP BY word) l USING (word)
""")
DUPLICATE_DOCUMENTS_SQL = _with(_LINE_FILES + """,
contents AS (
  SELECT file_id, list(struct_pack(line_no := line_no, line := line) ORDER BY line_no) AS content FROM lines GROUP BY file_id
),
groups AS (
  SELECT content, min(file_id) AS group_first, count(*)::BIGINT AS copies FROM contents GROUP BY content HAVING count(*) >= 2
)""", """
SELECT t.file_id, c.lang, c.doc_id, g.group_first, g.copies
FROM contents t JOIN groups g USING (content) JOIN corpus_files c USING (file_id)
""")

BY_QUERY.update({
    "document_lengths": DOCUMENT_LENGTHS_SQL,
    "empty_documents": EMPTY_DOCUMENTS_SQL,
    "word_length_histogram": WORD_LENGTH_HISTOGRAM_SQL,
    "undecodable_lines": UNDECODABLE_LINES_SQL,
    "line_format_profile": LINE_FORMAT_PROFILE_SQL,
    "language_coverage": LANGUAGE_COVERAGE_SQL,
    "manifest_noise": MANIFEST_NOISE_SQL,
    "label_folder_conflicts": LABEL_FOLDER_CONFLICTS_SQL,
    "stopword_share_by_language": STOPWORD_SHARE_BY_LANGUAGE_SQL,
    "cross_language_stopword_hits": CROSS_LANGUAGE_STOPWORD_HITS_SQL,
    "duplicate_documents": DUPLICATE_DOCUMENTS_SQL,
})

_NAMES = """,
names AS (
  SELECT lang, doc_id, file_id,
         regexp_replace(regexp_replace(doc_id, '\\.txt$', ''), ' \\([0-9]+\\)$', '') AS base
  FROM corpus_files
),
split_names AS (
  SELECT lang, doc_id, file_id,
         CASE WHEN contains(base, ' - ') THEN regexp_extract(base, '^(.*) - (.*)$', 1) ELSE base END AS title,
         CASE WHEN contains(base, ' - ') THEN regexp_extract(base, '^(.*) - (.*)$', 2) END AS author
  FROM names
)"""

DOCUMENT_NAMES_SQL = _with(_FILES + _NAMES, "SELECT lang, doc_id, title, author FROM split_names")
TOP_WORDS_BY_AUTHOR_SQL = _with(_WORDS + _NAMES, """
SELECT lang, author, rank, word, n FROM (
  SELECT lang, author, (row_number() OVER (PARTITION BY lang, author ORDER BY n DESC, word) - 1)::BIGINT AS rank, word, n
  FROM (
    SELECT d.lang, s.author, d.word, sum(d.n)::BIGINT AS n
    FROM doc_counts d JOIN split_names s USING (lang, doc_id)
    WHERE s.author IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stopwords t WHERE t.lang = d.lang AND t.word = d.word)
    GROUP BY ALL
  )
) WHERE rank < 10
""")
ZIPF_SLOPE_BY_LANGUAGE_SQL = _with(_WORDS, """
SELECT lang, count(*)::BIGINT AS words, CASE WHEN count(*) > 1 THEN regr_slope(ln(n), ln(r)) END AS slope
FROM (SELECT lang, n, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS r FROM lang_counts)
GROUP BY lang
""")
STOPWORD_TABLE_LOAD_SQL = f"""
SELECT DISTINCT list_name AS lang, {_lower('entry')} AS word, regexp_full_match({_lower('entry')}, '\\p{{L}}+') AS can_match
FROM stop_entries
"""
CORPUS_INGEST_SQL = _with(_FILES, """
SELECT DISTINCT c.lang, c.doc_id, l.file_id, l.line_no, l.line
FROM shelf_lines l JOIN corpus_files c USING (file_id) WHERE l.line IS NOT NULL
""")
DOCUMENT_FREQUENCY_REPORTS_SQL = _with(_WORDS, """
SELECT lang, doc_id, word, n, (row_number() OVER (PARTITION BY lang, doc_id ORDER BY n DESC, word) - 1)::BIGINT AS pos,
       word || ' : ' || n AS value
FROM doc_counts
""")
LANGUAGE_TOP_REPORTS_SQL = _with(_WORDS, """
SELECT lang, rank, word, n, '#' || rank || ': ' || word || ' (' || n || ')' AS value FROM (
  SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) - 1)::BIGINT AS rank, word, n FROM content_lang
) WHERE rank < 10
""")
LANGUAGE_RARE_REPORTS_SQL = _with(_WORDS, """
SELECT lang, rank, word, n, '#' || rank || ': ' || word || ' (' || n || ')' AS value FROM (
  SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) - 1)::BIGINT AS rank, word, n
  FROM content_lang WHERE n < 10
)
""")
_POOLED = _LINE_FILES + f""",
pooled_lines AS (
  SELECT DISTINCT l.file_id, l.line_no, l.line FROM shelf_lines l WHERE l.file_id IN (SELECT file_id FROM pooled_files)
),
pooled_counts AS (
  SELECT {_lower('run')} AS word, count(*)::BIGINT AS n
  FROM (SELECT unnest(regexp_extract_all(line, '\\p{{L}}+')) AS run FROM pooled_lines) GROUP BY ALL
)"""
CORPUS_FREQUENCY_REPORT_SQL = _with(_POOLED, """
SELECT word, n, (row_number() OVER (ORDER BY n DESC, word) - 1)::BIGINT AS pos, word || ' : ' || n AS value FROM pooled_counts
""")
POOLED_CORPUS_REPORTS_SQL = _with(_POOLED, """
SELECT rank, word, n, '#' || rank || ': ' || word || ' (' || n || ')' AS value FROM (
  SELECT (row_number() OVER (ORDER BY n DESC, word) - 1)::BIGINT AS rank, word, n
  FROM pooled_counts WHERE word NOT IN (SELECT word FROM stopwords)
) WHERE rank < 10
""")
STREAMING_DAILY_WORDS_SQL = _with(_WORDS, """
SELECT c.lang, c.modified_at::DATE AS day, count(*)::BIGINT AS words
FROM tokens t JOIN corpus_files c USING (file_id) GROUP BY ALL
""")

BY_QUERY.update({
    "document_names": DOCUMENT_NAMES_SQL,
    "top_words_by_author": TOP_WORDS_BY_AUTHOR_SQL,
    "zipf_slope_by_language": ZIPF_SLOPE_BY_LANGUAGE_SQL,
    "stopword_table_load": STOPWORD_TABLE_LOAD_SQL,
    "corpus_ingest": CORPUS_INGEST_SQL,
    "document_frequency_reports": DOCUMENT_FREQUENCY_REPORTS_SQL,
    "language_top_reports": LANGUAGE_TOP_REPORTS_SQL,
    "language_rare_reports": LANGUAGE_RARE_REPORTS_SQL,
    "corpus_frequency_report": CORPUS_FREQUENCY_REPORT_SQL,
    "pooled_corpus_reports": POOLED_CORPUS_REPORTS_SQL,
})

# Queries whose final answer is, by definition, the answer of a batch query.
SAME_AS = {
    "incremental_count_merge": WORD_COUNTS_BY_LANGUAGE_SQL,
    "streaming_language_counts": WORD_COUNTS_BY_LANGUAGE_SQL,
    "streaming_top_words_by_language": TOP_WORDS_BY_LANGUAGE_SQL,
    "streaming_rare_words_by_language": RARE_WORDS_BY_LANGUAGE_SQL,
    "streaming_document_reports": DOCUMENT_FREQUENCY_REPORTS_SQL,
    "streaming_daily_words": STREAMING_DAILY_WORDS_SQL,
}

DISTINCTIVE_WORDS_BY_DOCUMENT_SQL = _with(_WORDS + """,
docs AS (SELECT lang, word, count(*) AS docs FROM doc_counts GROUP BY ALL),
sizes AS (SELECT lang, count(DISTINCT doc_id) AS n_docs FROM doc_counts GROUP BY lang),
scored AS (
  SELECT d.lang, d.doc_id, d.word, d.n * ln(s.n_docs / f.docs) AS score
  FROM doc_counts d JOIN docs f USING (lang, word) JOIN sizes s USING (lang)
),
keyed AS (
  SELECT *, CASE WHEN score = 0 THEN 0.0
                 ELSE round(score / pow(10.0, floor(log10(abs(score))) - 11)) * pow(10.0, floor(log10(abs(score))) - 11) END AS k
  FROM scored
)""", """
SELECT lang, doc_id, rank, word, score FROM (
  SELECT lang, doc_id, (row_number() OVER (PARTITION BY lang, doc_id ORDER BY k DESC, word) - 1)::BIGINT AS rank, word, score
  FROM keyed
) WHERE rank < 5
""")
BY_QUERY["distinctive_words_by_document"] = DISTINCTIVE_WORDS_BY_DOCUMENT_SQL

COLLOCATIONS_BY_LANGUAGE_SQL = _with(_FILES + f""",
lines AS (SELECT DISTINCT l.file_id, l.line_no, l.line FROM shelf_lines l WHERE l.file_id IN (SELECT file_id FROM corpus_files)),
runs AS (SELECT file_id, line_no, regexp_extract_all(line, '\\p{{L}}+') AS r FROM lines),
tokens AS (SELECT file_id, line_no, unnest(r) AS run, generate_subscripts(r, 1) AS pos FROM runs),
pairs AS (
  SELECT c.lang, {_lower('run')} AS first_word, lead({_lower('run')}) OVER (PARTITION BY file_id ORDER BY line_no, pos) AS second_word
  FROM tokens JOIN corpus_files c USING (file_id)
),
counted AS (SELECT lang, first_word, second_word, count(*)::BIGINT AS n FROM pairs WHERE second_word IS NOT NULL GROUP BY ALL),
summed AS (
  SELECT *, sum(n) OVER (PARTITION BY lang) AS every, sum(n) OVER (PARTITION BY lang, first_word) AS a,
         sum(n) OVER (PARTITION BY lang, second_word) AS b
  FROM counted
)""", "SELECT lang, first_word, second_word, n, n::DOUBLE * every / (a::DOUBLE * b) AS lift FROM summed WHERE n >= 10")
AUTHOR_STYLE_DISTANCE_SQL = _with(_WORDS + """,
bases AS (
  SELECT lang, doc_id, regexp_replace(regexp_replace(doc_id, '\\.txt$', ''), ' \\([0-9]+\\)$', '') AS base FROM corpus_files
),
named AS (SELECT lang, doc_id, regexp_extract(base, '(?s)^.* - (.*)$', 1) AS author FROM bases WHERE contains(base, ' - ')),
used AS (SELECT lang, author, word, sum(n) AS n FROM doc_counts JOIN named USING (lang, doc_id) GROUP BY ALL),
authors AS (SELECT lang, author, sum(n) AS words FROM used GROUP BY ALL),
chosen AS (
  SELECT lang, word FROM (SELECT lang, word, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS r FROM lang_counts) WHERE r <= 150
),
rates AS (
  SELECT lang, author, word, coalesce(u.n, 0) / a.words AS rate
  FROM authors a JOIN chosen c USING (lang) LEFT JOIN used u USING (lang, author, word)
),
spread AS (SELECT lang, word, avg(rate) AS m, CASE WHEN min(rate) = max(rate) THEN NULL ELSE stddev_pop(rate) END AS s FROM rates GROUP BY ALL),
scores AS (SELECT lang, author, word, coalesce((rate - m) / s, 0) AS z FROM rates JOIN spread USING (lang, word))""", """
SELECT a.lang, a.author AS author_a, b.author AS author_b, avg(abs(a.z - b.z)) AS delta
FROM scores a JOIN scores b ON a.lang = b.lang AND a.word = b.word AND a.author < b.author GROUP BY ALL
""")
BY_QUERY |= {"collocations_by_language": COLLOCATIONS_BY_LANGUAGE_SQL, "author_style_distance": AUTHOR_STYLE_DISTANCE_SQL}
