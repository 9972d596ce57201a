"""Which file versions the jobs read.

A path can be listed under several file ids when a file was saved again; its
current version is the one with the latest ``modified_at``, then the larger
``file_id``.  The per-language jobs read a current version when its path is
``corpus/<folder>/<file_name>`` (no sub-folder), its folder is a language in
the run (compared case-sensitively) and its extension is exactly ``txt``.
The pooled job drops only the extension rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexistat.functions.text import extension, path_parts

# Reasons a file version is not read, in the order they are tested.
SUPERSEDED = "superseded"
NESTED = "nested"
FOLDER = "folder"
EXTENSION = "extension"


def run_folders(folders: DataFrame) -> DataFrame:
    """Language folders that the runs process: ``folder, lang_code`` (folder names are unique)."""
    return folders.where(F.col("in_run")).select("folder", "lang_code")


def mark_current(files: DataFrame) -> DataFrame:
    """``files`` with ``is_current``: true for the current version of each path."""
    newest_first = Window.partitionBy("path").orderBy(F.desc("modified_at"), F.desc("file_id"))
    return files.withColumn("is_current", F.row_number().over(newest_first) == 1)


def classify_files(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Every file version with the rule it breaks, if any.

    Adds ``is_current``, ``top_level`` (path has three parts), ``in_run``,
    ``is_txt``, ``reason`` (first broken rule or null) and ``included``.
    """
    run = run_folders(folders).select(F.col("folder").alias("_run_folder"))
    marked = mark_current(files)
    joined = marked.join(run, marked["folder"] == run["_run_folder"], "left")
    flagged = (
        joined
        .withColumn("top_level", path_parts("path") == 3)
        .withColumn("in_run", F.col("_run_folder").isNotNull())
        .withColumn("is_txt", F.coalesce(extension("file_name") == "txt", F.lit(False)))
        .drop("_run_folder")
    )
    reason = (
        F.when(~F.col("is_current"), F.lit(SUPERSEDED))
        .when(~F.col("top_level"), F.lit(NESTED))
        .when(~F.col("in_run"), F.lit(FOLDER))
        .when(~F.col("is_txt"), F.lit(EXTENSION))
    )
    return flagged.withColumn("reason", reason).withColumn("included", F.col("reason").isNull())


def file_selection(files: DataFrame, folders: DataFrame) -> DataFrame:
    """One row per file version: ``file_id, path, included, reason``."""
    return classify_files(files, folders).select("file_id", "path", "included", "reason")


def corpus_files(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Files the per-language jobs read: ``file_id, lang, doc_id, path, modified_at``.

    ``lang`` is the folder and ``doc_id`` the file name; together they
    identify a row.  Empty files are included.
    """
    return (
        classify_files(files, folders)
        .where(F.col("included"))
        .select("file_id", F.col("folder").alias("lang"), F.col("file_name").alias("doc_id"), "path", "modified_at")
    )


def pooled_files(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Files the pooled job reads: current versions directly inside a run folder, any extension.

    Columns ``file_id, lang, doc_id, path, modified_at``; manifests such as
    ``desktop.ini`` and other extensions are included.
    """
    return (
        classify_files(files, folders)
        .where(F.col("is_current") & F.col("top_level") & F.col("in_run"))
        .select("file_id", F.col("folder").alias("lang"), F.col("file_name").alias("doc_id"), "path", "modified_at")
    )
