"""The query catalogue: one function ``(spark, root) -> DataFrame`` per question.

``root`` is the folder holding the shelf tables as ``<name>.parquet``.  The
returned DataFrames are lazy, but building one may run small jobs first: the
bounded count that decides whether the file listing is broadcast, checkpoints
of intermediate results that a plan reads twice, the rounds of k-means, and
the output tables that language identification writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistat.functions.text import significant
from lexistat.operators import clusters, documents, langid, phrases, profiles, similarity, sketches, style
from lexistat.operators.counts import remove_stopwords
from lexistat.operators.ranking import rank_documents, rank_words, rare_words, top_words
from lexistat.operators.stopwords import (
    stopword_lists,
    stopword_table,
    unmatchable_stopwords,
)
from lexistat.operators.tokens import words
from lexistat.plans.corpus import Corpus
from lexistat.session import job_output, materialize
from lexistat.sources import selection
from lexistat.sources.shelf import open_shelf

# Languages of the selected-languages count, matched case-sensitively.
SELECTED_LANGUAGES = ("Italian", "Spanish", "French")
# Size of the rankings: top ten, and rare words below ten occurrences.
TOP_K = 10
RARE_BELOW = 10
DISTINCTIVE_K = 5


# -- files and lines -----------------------------------------------------------
def corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """Files the per-language jobs read, tagged with language and document name."""
    return Corpus.open(spark, root).files


def file_selection(spark: SparkSession, root: str) -> DataFrame:
    """Every file version: whether the per-language jobs read it and, if not, why."""
    shelf = open_shelf(spark, root)
    return selection.file_selection(shelf.files, shelf.folders)


def tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence of the corpus: ``file_id, line_no, pos, word``."""
    return Corpus.open(spark, root).tokens()


def document_names(spark: SparkSession, root: str) -> DataFrame:
    """Title and author of each corpus document from its file name."""
    return documents.document_names(Corpus.open(spark, root).files)


# -- stopwords -----------------------------------------------------------------
def stopwords_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per-language stopword sets: ``lang, word``."""
    return Corpus.open(spark, root).stopwords


def stopwords_pooled(spark: SparkSession, root: str) -> DataFrame:
    """All lists' stopwords as one set: ``word``."""
    return Corpus.open(spark, root).pooled_stopwords


def unmatchable_stopwords_query(spark: SparkSession, root: str) -> DataFrame:
    """Stopword list lines that can never remove a word."""
    return unmatchable_stopwords(open_shelf(spark, root).stop_entries)


def stopword_flags(spark: SparkSession, root: str) -> DataFrame:
    """``lang, word, can_match`` for every distinct stopword entry."""
    return stopword_table(open_shelf(spark, root).stop_entries)


# -- counts --------------------------------------------------------------------
def word_counts_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word in each corpus document, stopwords included."""
    return Corpus.open(spark, root).doc_counts()


def word_counts_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word in each language, stopwords included."""
    return Corpus.open(spark, root).lang_counts()


def word_counts_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word over every corpus file, stopwords included."""
    return Corpus.open(spark, root).corpus_counts()


def word_counts_selected_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per-language counts for the chosen languages only; other files are never read."""
    return Corpus.open(spark, root, languages=SELECTED_LANGUAGES).lang_counts()


def content_words_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Per-language counts without that language's own stopwords."""
    corpus = Corpus.open(spark, root)
    return remove_stopwords(corpus.lang_counts(), corpus.stopwords)


def content_words_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Corpus counts without any word that some list names."""
    corpus = Corpus.open(spark, root)
    return remove_stopwords(corpus.corpus_counts(), corpus.stopwords, pooled=True)


# -- rankings ------------------------------------------------------------------
def top_words_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent non-stopwords of each language."""
    return top_words(content_words_by_language(spark, root), TOP_K, ["lang"])


def rare_words_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Every non-stopword below ten occurrences in its language, ranked."""
    return rare_words(content_words_by_language(spark, root), RARE_BELOW, ["lang"])


def top_words_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent words of the corpus after pooled stopword removal."""
    return top_words(content_words_corpus(spark, root), TOP_K)


def ranked_words_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Every word of each document ranked by its frequency there."""
    return rank_documents(Corpus.open(spark, root).doc_counts(), ["lang", "doc_id"])


def top_words_by_document(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent non-stopwords of each document."""
    corpus = Corpus.open(spark, root)
    return top_words(remove_stopwords(corpus.doc_counts(), corpus.stopwords), TOP_K, ["lang", "doc_id"])


def top_words_by_author(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent non-stopwords of each author in each language."""
    corpus = Corpus.open(spark, root)
    authors = documents.document_names(corpus.files).where(F.col("author").isNotNull())
    files = corpus.files.join(authors.select("lang", "doc_id", "author"), ["lang", "doc_id"])
    counts = corpus.grouped_counts(["lang", "author"], files=files)
    return top_words(remove_stopwords(counts, corpus.stopwords), TOP_K, ["lang", "author"])


def collocations_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Two-word phrases of each language that occur ten times or more, and how much more often than by chance."""
    return phrases.collocations(Corpus.open(spark, root).lines(["lang"]))


def author_style_distance(spark: SparkSession, root: str) -> DataFrame:
    """How differently each two authors of a language use its 150 most frequent words."""
    corpus = Corpus.open(spark, root)
    files = corpus.files.join(documents.document_names(corpus.files).select("lang", "doc_id", "author"), ["lang", "doc_id"])
    return style.style_distances(corpus.grouped_counts(["lang", "author"], files))


def distinctive_words_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Five words per document with the highest tf-idf score within its language."""
    corpus = Corpus.open(spark, root)
    counts = materialize(corpus.doc_counts())
    docs = profiles.word_document_frequency(counts).select("lang", "word", "docs")
    n_docs = counts.groupBy("lang").agg(F.countDistinct("doc_id").alias("_N"))
    scored = counts.join(docs, ["lang", "word"]).join(n_docs, "lang")
    scored = scored.withColumn("score", F.col("n") * F.log(F.col("_N") / F.col("docs")))
    scored = scored.withColumn("_order", significant("score"))
    return top_words(scored, DISTINCTIVE_K, ["lang", "doc_id"], value="score", order_by="_order")


# -- profiles ------------------------------------------------------------------
def document_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Lines, letterless lines, word occurrences and distinct words of each corpus file."""
    corpus = Corpus.open(spark, root)
    return profiles.document_lengths(corpus.files, corpus.lines(), corpus.file_counts())


def empty_documents(spark: SparkSession, root: str) -> DataFrame:
    """Corpus files that give no words: ``lang, doc_id, lines``."""
    return document_lengths(spark, root).where(F.col("words") == 0).select("lang", "doc_id", "lines")


def word_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per language and word: documents containing it and its occurrences."""
    return profiles.word_document_frequency(Corpus.open(spark, root).doc_counts())


def hapax_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Words occurring once in their language, with their document."""
    return profiles.hapax(Corpus.open(spark, root).doc_counts())


def vocabulary_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Documents, occurrences, vocabulary and once-only words of each language."""
    corpus = Corpus.open(spark, root)
    return profiles.vocabulary(corpus.files, corpus.lang_counts())


def shared_words(spark: SparkSession, root: str) -> DataFrame:
    """Words spelled identically in two or more languages."""
    return profiles.shared_words(Corpus.open(spark, root).lang_counts())


def word_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Word lengths per language, by occurrences and by distinct words."""
    return profiles.word_length_histogram(Corpus.open(spark, root).lang_counts())


def mixed_script_words(spark: SparkSession, root: str) -> DataFrame:
    """Words mixing letters of several writing systems."""
    return documents.mixed_script_words(Corpus.open(spark, root).lang_counts())


def undecodable_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines that failed to decode or hold replacement characters."""
    corpus = Corpus.open(spark, root)
    stats = profiles.undecodable_lines(corpus.lines())
    return corpus.attach(stats).select("lang", "doc_id", "null_lines", "replacement_lines")


def line_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per document: carriage returns, byte-order marks, tabs and the longest line."""
    corpus = Corpus.open(spark, root)
    stats = profiles.line_format(corpus.lines())
    return corpus.attach(stats).select("lang", "doc_id", "lines", "cr_lines", "bom_lines", "tab_lines", "max_chars")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Corpus documents whose content exactly equals another's."""
    corpus = Corpus.open(spark, root)
    return documents.duplicate_documents(corpus.files, corpus.lines())


def redelivered_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per file: line rows delivered more than once."""
    shelf = open_shelf(spark, root)
    return profiles.redelivered_rows(shelf.lines.select("file_id", "line_no"), shelf.files)


def file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Paths saved more than once and their current version."""
    return profiles.file_versions(open_shelf(spark, root).files)


def late_files(spark: SparkSession, root: str) -> DataFrame:
    """File versions that arrived more than thirty days after modification."""
    return profiles.late_files(open_shelf(spark, root).files)


def label_folder_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled files whose reviewers' language differs from their folder's."""
    shelf = open_shelf(spark, root)
    return profiles.label_folder_conflicts(shelf.labels, shelf.files, shelf.folders)


def zipf_slope_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Slope of log frequency against log rank per language."""
    ranked = rank_words(Corpus.open(spark, root).lang_counts(), ["lang"])
    return profiles.zipf_slope(ranked)


def stopword_share_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Share of each language's occurrences that its own list removes."""
    corpus = Corpus.open(spark, root)
    return profiles.stopword_share(corpus.lang_counts(), corpus.stopwords)


def cross_language_stopword_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words that pooled removal drops from a language although its own list keeps them."""
    corpus = Corpus.open(spark, root)
    kept = remove_stopwords(corpus.lang_counts(), corpus.stopwords)
    lists = stopword_lists(corpus.shelf.stop_entries)
    return kept.join(lists, "word").select("lang", "word", "n", "lists")


def manifest_noise(spark: SparkSession, root: str) -> DataFrame:
    """Word counts that change when the pooled job also reads non-``.txt`` files."""
    corpus = Corpus.open(spark, root)
    counts = corpus.grouped_counts(["is_corpus"], files=corpus.pooled_files)
    per_word = counts.groupBy("word").agg(
        F.sum("n").cast("long").alias("pooled_n"),
        F.sum(F.when(F.col("is_corpus"), F.col("n")).otherwise(0)).cast("long").alias("corpus_n"),
    )
    return per_word.where(F.col("pooled_n") > F.col("corpus_n"))


def language_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per run language: files in its folder, files read, lines and words."""
    corpus = Corpus.open(spark, root)
    run = selection.run_folders(corpus.shelf.folders).select(F.col("folder").alias("lang"))
    pooled = corpus.pooled_files.groupBy("lang").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(F.col("is_corpus"), 1).otherwise(0)).alias("txt_files"),
    )
    stats = corpus.attach(profiles.line_stats(corpus.lines()), ["lang"]).groupBy("lang").agg(
        F.sum("lines").alias("lines"), F.sum("words").alias("words")
    )
    out = run.join(pooled, "lang", "left").join(stats, "lang", "left")
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("files", "txt_files", "lines", "words")]
    return out.select("lang", *zero)



# -- approximate answers ---------------------------------------------------------
def approx_vocabulary_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Exact word occurrences and an HLL estimate of the vocabulary per language."""
    corpus = Corpus.open(spark, root)
    return sketches.approx_vocabulary(words(corpus.lines(["lang"]), keep=["lang"]))


def approx_top_words_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Frequent non-stopwords per language with sketch-estimated counts."""
    corpus = Corpus.open(spark, root)
    occurrences = words(corpus.lines(["lang"]), keep=["lang"])
    content = occurrences.join(corpus.stopwords.select("lang", "word").distinct(), ["lang", "word"], "left_anti")
    return sketches.approx_frequent_words(content)


def approx_document_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile document length in words per language."""
    return sketches.approx_quantiles(document_lengths(spark, root).select("lang", "words"))


# -- similarity, language and clusters -------------------------------------------
def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of corpus files whose word sets are nearly the same."""
    corpus = Corpus.open(spark, root)
    sets = corpus.file_counts().select("file_id", "word")
    return similarity.near_duplicates(sets)


def _language_model(corpus: Corpus):
    every_file = corpus.shelf.files.select("file_id")
    counts = materialize(corpus.file_counts(files=every_file))
    profile, params = langid.train(counts, corpus.shelf.labels)
    return counts, langid.predict(counts, profile, params)


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language code of every file version with at least twenty words.

    The held-out accuracy is written next to the predictions, below the job's
    output folder (``predictions`` and ``accuracy`` tables).
    """
    corpus = Corpus.open(spark, root)
    _, predictions = _language_model(corpus)
    out = job_output(spark, "language_identification", root)
    predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    langid.heldout_accuracy(stored, corpus.shelf.labels).write.mode("overwrite").parquet(f"{out}/accuracy")
    return stored.select("file_id", "lang_code")


def language_identification_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the language identifier: files, correct, accuracy."""
    corpus = Corpus.open(spark, root)
    _, predictions = _language_model(corpus)
    return langid.heldout_accuracy(predictions, corpus.shelf.labels)


def misfiled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Corpus files whose text reads as another language than their folder's.

    Columns: ``file_id, lang, doc_id, folder_code, predicted_code, margin``;
    ``margin`` is the per-word score lead of the predicted language.
    """
    corpus = Corpus.open(spark, root)
    _, predictions = _language_model(corpus)
    codes = corpus.shelf.folders.select(F.col("folder").alias("lang"), F.col("lang_code").alias("folder_code"))
    located = corpus.files.select("file_id", "lang", "doc_id").join(codes, "lang", "left")
    flagged = located.join(predictions, "file_id").where(~F.col("lang_code").eqNullSafe(F.col("folder_code")))
    return flagged.select("file_id", "lang", "doc_id", "folder_code", F.col("lang_code").alias("predicted_code"), "margin")


def document_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Corpus documents grouped by vocabulary: ``file_id, lang, doc_id, cluster, similarity``.

    Stopwords of each document's language are removed first; documents too
    short to seed or without a shared word get cluster -1.
    """
    corpus = Corpus.open(spark, root)
    counts = corpus.attach(corpus.file_counts(), ["lang"])
    content = remove_stopwords(counts, corpus.stopwords).select("file_id", "word", "n")
    vectors = materialize(clusters.document_vectors(content))
    assignment = clusters.kmeans(vectors)
    out = corpus.files.select("file_id", "lang", "doc_id").join(assignment, "file_id", "left")
    return out.select(
        "file_id", "lang", "doc_id",
        F.coalesce("cluster", F.lit(-1)).cast("int").alias("cluster"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )
