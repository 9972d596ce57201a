"""Corpus and delivery profiles: lengths, vocabularies, formats, versions and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistat.functions.text import word_runs

SECONDS_PER_DAY = 86_400.0


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def line_stats(lines: DataFrame) -> DataFrame:
    """Per ``file_id``: ``lines``, ``empty_lines`` (null or letterless) and ``words``."""
    n_words = F.coalesce(F.size(word_runs("line")), F.lit(0))
    n_words = F.when(F.col("line").isNull(), F.lit(0)).otherwise(n_words)
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(n_words == 0, 1).otherwise(0)).alias("empty_lines"),
        F.sum(n_words).alias("words"),
    )


def document_lengths(files: DataFrame, lines: DataFrame, file_counts: DataFrame) -> DataFrame:
    """Per corpus file, empty ones included: lines, empty_lines, words, distinct_words, ratio."""
    stats = line_stats(lines)
    vocab = file_counts.groupBy("file_id").agg(F.count(F.lit(1)).alias("distinct_words"))
    out = files.select("file_id", "lang", "doc_id").join(stats, "file_id", "left").join(vocab, "file_id", "left")
    out = out.select("lang", "doc_id", _zero("lines"), _zero("empty_lines"), _zero("words"), _zero("distinct_words"))
    ratio = F.when(F.col("words") > 0, F.col("distinct_words") / F.col("words"))
    return out.withColumn("ratio", ratio.cast("double"))


def word_document_frequency(doc_counts: DataFrame) -> DataFrame:
    """Per ``(lang, word)``: ``docs`` containing it and total ``n``."""
    return doc_counts.groupBy("lang", "word").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("n").cast("long").alias("n")
    )


def hapax(doc_counts: DataFrame) -> DataFrame:
    """Words occurring exactly once in their language, with the one document: ``lang, word, doc_id``."""
    per_word = doc_counts.groupBy("lang", "word").agg(F.sum("n").alias("_total"), F.min("doc_id").alias("doc_id"))
    return per_word.where(F.col("_total") == 1).select("lang", "word", "doc_id")


def vocabulary(files: DataFrame, lang_counts: DataFrame) -> DataFrame:
    """Per language with a corpus file: docs, words, vocabulary, hapax."""
    docs = files.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    stats = lang_counts.groupBy("lang").agg(
        F.sum("n").alias("words"),
        F.count(F.lit(1)).alias("vocabulary"),
        F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).alias("hapax"),
    )
    out = docs.join(stats, "lang", "left")
    return out.select("lang", _zero("docs"), _zero("words"), _zero("vocabulary"), _zero("hapax"))


def shared_words(lang_counts: DataFrame) -> DataFrame:
    """Words found in two or more languages: ``word, langs, n``."""
    per_word = lang_counts.groupBy("word").agg(
        F.count(F.lit(1)).alias("langs"), F.sum("n").cast("long").alias("n")
    )
    return per_word.where(F.col("langs") >= 2)


def word_length_histogram(lang_counts: DataFrame) -> DataFrame:
    """Per ``(lang, length)`` in code points: ``words`` (occurrences) and ``distinct_words``."""
    return (
        lang_counts.withColumn("length", F.length("word").cast("long"))
        .groupBy("lang", "length")
        .agg(F.sum("n").cast("long").alias("words"), F.count(F.lit(1)).alias("distinct_words"))
    )


def undecodable_lines(lines: DataFrame) -> DataFrame:
    """Per file_id with a null line or a U+FFFD: ``null_lines, replacement_lines``."""
    stats = lines.groupBy("file_id").agg(
        F.sum(F.when(F.col("line").isNull(), 1).otherwise(0)).cast("long").alias("null_lines"),
        F.sum(F.when(F.instr("line", "\ufffd") > 0, 1).otherwise(0)).cast("long").alias("replacement_lines"),
    )
    return stats.where((F.col("null_lines") > 0) | (F.col("replacement_lines") > 0))


def line_format(lines: DataFrame) -> DataFrame:
    """Per file_id: lines, cr_lines, bom_lines, tab_lines, max_chars."""
    line = F.col("line")

    def flag(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        flag(line.endswith("\r")).alias("cr_lines"),
        flag(line.startswith("\ufeff")).alias("bom_lines"),
        flag(F.instr(line, "\t") > 0).alias("tab_lines"),
        F.coalesce(F.max(F.length(line)), F.lit(0)).cast("long").alias("max_chars"),
    )


def redelivered_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per file_id with a repeated ``(file_id, line_no)``: path, rows, lines, extra_rows."""
    per_line = lines.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_line.groupBy("file_id").agg(
        F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("lines")
    )
    repeated = per_file.where(F.col("rows") > F.col("lines")).withColumn("extra_rows", F.col("rows") - F.col("lines"))
    return repeated.join(files.select("file_id", "path"), "file_id", "left").select(
        "file_id", "path", "rows", "lines", "extra_rows"
    )


def file_versions(files: DataFrame) -> DataFrame:
    """Paths saved more than once: versions, current_file_id, first and last modified_at."""
    newest = F.max(F.struct("modified_at", "file_id"))
    per_path = files.groupBy("path").agg(
        F.count(F.lit(1)).alias("versions"),
        newest.alias("_newest"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"),
    )
    return per_path.where(F.col("versions") >= 2).select(
        "path", "versions", F.col("_newest.file_id").alias("current_file_id"), "first_modified_at", "last_modified_at"
    )


def late_files(files: DataFrame, days: float = 30.0) -> DataFrame:
    """File versions that arrived more than ``days`` after modification: file_id, path, folder, delay_days."""
    seconds = F.timestamp_diff("MICROSECOND", F.col("modified_at"), F.col("arrived_at")) / F.lit(1_000_000.0)
    return (
        files.withColumn("_seconds", seconds)
        .where(F.col("_seconds") > days * SECONDS_PER_DAY)
        .select("file_id", "path", "folder", (F.col("_seconds") / F.lit(SECONDS_PER_DAY)).alias("delay_days"))
    )


def label_folder_conflicts(labels: DataFrame, files: DataFrame, folders: DataFrame) -> DataFrame:
    """Labelled files whose labels disagree with their folder's language code."""
    per_file = labels.groupBy("file_id").agg(F.array_sort(F.collect_set("lang_code")).alias("labels"))
    codes = folders.select("folder", F.col("lang_code").alias("folder_code"))
    located = per_file.join(files.select("file_id", "path", "folder"), "file_id").join(codes, "folder", "left")
    disagrees = F.exists("labels", lambda code: ~code.eqNullSafe(F.col("folder_code")))
    return located.where(disagrees).select(
        "file_id", "path", "folder_code", "labels", (F.size("labels") == 1).alias("unanimous")
    )


def stopword_share(lang_counts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per language: words, stop_words (own list), share."""
    listed = stopwords.select("lang", "word").distinct().withColumn("_stop", F.lit(True))
    marked = lang_counts.join(listed, ["lang", "word"], "left")
    out = marked.groupBy("lang").agg(
        F.sum("n").cast("long").alias("words"),
        F.sum(F.when(F.col("_stop"), F.col("n")).otherwise(0)).cast("long").alias("stop_words"),
    )
    return out.withColumn("share", (F.col("stop_words") / F.col("words")).cast("double"))


def zipf_slope(ranked: DataFrame) -> DataFrame:
    """Least-squares slope of ln n against ln rank per language: ``lang, words, slope``.

    ``ranked`` has ``lang, rank`` (0-based) and ``n``.  Spark's covariance and
    variance aggregates are centred and computed in one pass.
    """
    x = F.log(F.col("rank") + 1)
    y = F.log("n")
    fit = ranked.groupBy("lang").agg(
        F.count(F.lit(1)).alias("words"),
        F.covar_pop(x, y).alias("_cov"),
        F.var_pop(x).alias("_var"),
    )
    slope = F.when((F.col("words") > 1) & (F.col("_var") > 0), F.col("_cov") / F.col("_var"))
    return fit.select("lang", "words", slope.cast("double").alias("slope"))
