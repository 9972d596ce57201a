"""Document-level operators: names, exact copies and mixed-script words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistat.functions.scripts import NEUTRAL_SCRIPTS, characters, script_of


def document_names(files: DataFrame) -> DataFrame:
    """Title and author from ``<Title> - <Author>.txt``: ``lang, doc_id, title, author``.

    The final ``.txt`` and one trailing copy marker `` (<digits>)`` are removed;
    the split is at the last `` - ``.  Without it the title is the whole base
    and the author is null.
    """
    base = F.regexp_replace("doc_id", r"\.txt\z", "")
    base = F.regexp_replace(base, r" \([0-9]+\)\z", "")
    named = files.select("lang", "doc_id", base.alias("_base"))
    split = F.col("_base").contains(" - ")
    title = F.when(split, F.regexp_extract("_base", r"(?s)^(.*) - (.*)\z", 1)).otherwise(F.col("_base"))
    author = F.when(split, F.regexp_extract("_base", r"(?s)^(.*) - (.*)\z", 2))
    return named.select("lang", "doc_id", title.alias("title"), author.alias("author"))


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file_id: an order-independent fingerprint of its distinct ``(line_no, line)`` pairs.

    Two 64-bit hashes with different seeds are combined with ``bit_xor`` (each
    ``line_no`` occurs once per file, so nothing cancels), together with the
    line count; equal contents give equal fingerprints.
    """
    is_null = F.col("line").isNull()
    text = F.coalesce(F.col("line"), F.lit(""))
    h1 = F.xxhash64(F.col("line_no"), is_null, text)
    h2 = F.xxhash64(F.lit("lexistat"), F.col("line_no"), is_null, text)
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.bit_xor(h1).alias("_h1"), F.bit_xor(h2).alias("_h2")
    )


def duplicate_documents(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files whose content equals another file's: ``file_id, lang, doc_id, group_first, copies``."""
    prints = content_fingerprints(lines)
    groups = prints.groupBy("_lines", "_h1", "_h2").agg(
        F.min("file_id").alias("group_first"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2)
    members = prints.join(groups, ["_lines", "_h1", "_h2"])
    return members.join(files.select("file_id", "lang", "doc_id"), "file_id").select(
        "file_id", "lang", "doc_id", "group_first", "copies"
    )


def mixed_script_words(lang_counts: DataFrame) -> DataFrame:
    """Words whose letters come from two or more scripts: ``lang, word, n, scripts``.

    Only the vocabulary is examined: each distinct character is looked up
    once, and the character table is joined back to the words.
    """
    chars = lang_counts.select("lang", "word", "n", F.explode(F.array_distinct(characters("word"))).alias("_ch"))
    alphabet = chars.select("_ch").distinct().withColumn("_script", script_of(F.col("_ch")))
    alphabet = alphabet.where(~F.col("_script").isin(list(NEUTRAL_SCRIPTS)))
    scripted = chars.join(alphabet, "_ch")
    per_word = scripted.groupBy("lang", "word", "n").agg(F.array_sort(F.collect_set("_script")).alias("scripts"))
    return per_word.where(F.size("scripts") >= 2).select("lang", "word", "n", "scripts")
