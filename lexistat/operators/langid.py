"""Language identification from word profiles (multinomial naive Bayes).

Training files are those whose reviewers agree on one language code; the
held-out files (``file_id mod 5 = 0``) never enter training.  Each language's
profile keeps all of its training words.  A
file's score for language ``l`` is

    log P(l) + n * log(alpha / (T_l + alpha V)) + sum_w c_w * log((count_lw + alpha) / alpha)

where ``n`` is the file's word occurrences, ``c_w`` its count of profile word
``w``, ``T_l`` the language's training occurrences and ``V`` the training
vocabulary size: the standard add-alpha estimate, split into a base term
for all words and a gain for profile words.  The gains are joined by ``word``; the base
terms of all languages are one row that every file is joined with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALPHA = 0.5
MIN_WORDS = 20
HOLDOUT_MOD = 5


def label_sets(labels: DataFrame) -> DataFrame:
    """``file_id, labels`` (sorted distinct codes) and ``unanimous`` (one code)."""
    per_file = labels.groupBy("file_id").agg(F.array_sort(F.collect_set("lang_code")).alias("labels"))
    return per_file.withColumn("unanimous", F.size("labels") == 1)


def is_heldout(file_id: F.Column) -> F.Column:
    return F.pmod(file_id, F.lit(HOLDOUT_MOD)) == 0


def train(file_counts: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the model on unanimous, not held-out files.

    Returns ``(profile, params)``: ``profile`` is ``lang_code, word, gain`` and
    ``params`` is ``lang_code, log_prior, log_unseen``.
    """
    sets = label_sets(labels)
    training = sets.where(F.col("unanimous") & ~is_heldout(F.col("file_id"))).select(
        "file_id", F.col("labels")[0].alias("lang_code")
    )
    per_word = file_counts.join(training, "file_id").groupBy("lang_code", "word").agg(F.sum("n").alias("cnt"))
    vocabulary = per_word.select("word").distinct().count()
    training_files = training.count()
    per_lang = per_word.groupBy("lang_code").agg(F.sum("cnt").alias("T"))
    docs = training.groupBy("lang_code").agg(F.count(F.lit(1)).alias("docs"))
    params = per_lang.join(docs, "lang_code").select(
        "lang_code",
        F.log(F.col("docs") / F.lit(float(training_files))).alias("log_prior"),
        F.log(F.lit(ALPHA) / (F.col("T") + F.lit(ALPHA * vocabulary))).alias("log_unseen"),
    )
    profile = per_word.select("lang_code", "word", F.log((F.col("cnt") + F.lit(ALPHA)) / F.lit(ALPHA)).alias("gain"))
    return profile, params


def predict(file_counts: DataFrame, profile: DataFrame, params: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``file_id, lang_code, margin`` for files with at least ``min_words`` occurrences.

    ``margin`` is the best score minus the second best, per word occurrence.
    """
    langs = params.select(F.struct(F.col("lang_code").alias("code"), F.col("log_prior").alias("prior"), F.col("log_unseen").alias("unseen")).alias("l"))
    every = langs.agg(F.collect_list("l").alias("_langs")).withColumn("_all", F.lit(True))
    sizes = file_counts.groupBy("file_id").agg(F.sum("n").alias("_n")).where(F.col("_n") >= min_words)
    gains = (
        file_counts.join(sizes.select("file_id"), "file_id", "left_semi")
        .join(profile, "word")
        .groupBy("file_id", "lang_code")
        .agg(F.sum(F.col("n") * F.col("gain")).alias("_gain"))
    )
    base = sizes.withColumn("_all", F.lit(True)).join(every, "_all").select("file_id", "_n", F.explode("_langs").alias("_l")).select(
        "file_id",
        "_n",
        F.col("_l.code").alias("lang_code"),
        (F.col("_l.prior") + F.col("_n") * F.col("_l.unseen")).alias("_base"),
    )
    scored = base.join(gains, ["file_id", "lang_code"], "left").withColumn(
        "_score", F.col("_base") + F.coalesce("_gain", F.lit(0.0))
    )
    order = Window.partitionBy("file_id").orderBy(F.desc("_score"), F.asc("lang_code"))
    ranked = scored.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= 2)
    return ranked.groupBy("file_id").agg(
        F.min_by("lang_code", "_r").alias("lang_code"),
        ((F.max("_score") - F.min("_score")) / F.first("_n")).alias("margin"),
    )


def heldout_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: ``files`` (held-out unanimous files predicted), ``correct``, ``accuracy``."""
    sets = label_sets(labels).where(F.col("unanimous") & is_heldout(F.col("file_id")))
    truth = sets.select("file_id", F.col("labels")[0].alias("_truth"))
    joined = predictions.join(truth, "file_id")
    return joined.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(F.col("lang_code") == F.col("_truth"), 1).otherwise(0)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("files"))
