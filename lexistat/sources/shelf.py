"""The corpus store as delivered: file listing, line rows, language folders, labels, stopwords.

``shelf_files``: one row per file version found under ``corpus/``.
``shelf_lines``: one row per line of a file, possibly delivered twice.
``lang_folders``: language folders and whether the runs process them.
``stop_entries``: one row per line of a stopword list file.
``file_labels``: language labels given by reviewers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHELF_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

SHELF_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

LANG_FOLDERS = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("lang_code", T.StringType()),
    T.StructField("script", T.StringType()),
    T.StructField("in_run", T.BooleanType()),
])

STOP_ENTRIES = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("entry_no", T.LongType()),
    T.StructField("entry", T.StringType()),
])

FILE_LABELS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("lang_code", T.StringType()),
    T.StructField("labeler", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Shelf:
    """Lazily read shelf tables of one corpus store."""

    files: DataFrame
    lines: DataFrame
    folders: DataFrame
    stop_entries: DataFrame
    labels: DataFrame

    def with_lines(self, lines: DataFrame) -> "Shelf":
        """The same shelf with another line table, such as a filtered or streamed one."""
        return Shelf(self.files, lines, self.folders, self.stop_entries, self.labels)


def open_shelf(spark: SparkSession, root: str) -> Shelf:
    """The shelf tables under ``root``; nothing is read until an action runs."""
    return Shelf(
        files=read_table(spark, root, "shelf_files"),
        lines=read_table(spark, root, "shelf_lines"),
        folders=read_table(spark, root, "lang_folders"),
        stop_entries=read_table(spark, root, "stop_entries"),
        labels=read_table(spark, root, "file_labels"),
    )
