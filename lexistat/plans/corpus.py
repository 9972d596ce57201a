"""The corpus as the jobs see it: selected files, their distinct lines, words and counts.

The text of a line is not moved to be counted, except for work on whole documents.  A file list of up to ``BROADCAST_ROWS`` rows is
sent to the lines, so the text of other files is dropped at once.  With a longer list, the words
of every file are counted first, and the counts are joined to the list.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistat.operators.counts import merge_counts, word_counts
from lexistat.operators.joins import BROADCAST_ROWS
from lexistat.operators.stopwords import stopwords_by_language, stopwords_pooled
from lexistat.operators.tokens import tokenize, words
from lexistat.sources.lines import KEY, Repeated, distinct_lines, line_word_counts
from lexistat.sources.selection import corpus_files, pooled_files
from lexistat.sources.shelf import Shelf, open_shelf


@dataclass
class Corpus:
    """Derived tables of one shelf; each method returns a lazy DataFrame."""

    shelf: Shelf
    languages: Sequence[str] | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str, languages: Sequence[str] | None = None) -> "Corpus":
        return cls(open_shelf(spark, root), languages)

    # -- files ---------------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        """Corpus files: ``file_id, lang, doc_id, path, modified_at``."""
        files = corpus_files(self.shelf.files, self.shelf.folders)
        if self.languages is not None:
            files = files.where(F.col("lang").isin(list(self.languages)))
        return files

    @cached_property
    def pooled_files(self) -> DataFrame:
        """Every current file directly inside a run folder, any extension, with ``is_corpus``."""
        files = pooled_files(self.shelf.files, self.shelf.folders)
        if self.languages is not None:
            files = files.where(F.col("lang").isin(list(self.languages)))
        is_txt = F.coalesce(F.substring_index("doc_id", ".", -1) == "txt", F.lit(False)) & F.col("doc_id").contains(".")
        return files.withColumn("is_corpus", is_txt)

    def _meta(self, files: DataFrame | None, columns: Sequence[str]) -> DataFrame:
        files = self.files if files is None else files
        return files.select("file_id", *columns)

    @cached_property
    def few_files(self) -> bool:
        """Whether the listing is short enough to send any selection of it to the lines."""
        return self.shelf.files.count() <= BROADCAST_ROWS

    # -- lines and words -----------------------------------------------------
    @cached_property
    def repeated(self) -> Repeated:
        """Lines that were delivered more than once."""
        return Repeated.of(self.shelf.lines)

    def lines(self, columns: Sequence[str] = (), files: DataFrame | None = None) -> DataFrame:
        """Distinct lines ``file_id, line_no, line`` of the selected files, plus file ``columns``."""
        chosen = self._meta(files, columns)
        rows = self.shelf.lines.join(F.broadcast(chosen) if self.few_files else chosen, "file_id")
        return distinct_lines(rows, columns, self.repeated)

    def tokens(self) -> DataFrame:
        """``file_id, line_no, pos, word``: one row per word occurrence."""
        return tokenize(self.lines())

    def attach(self, df: DataFrame, columns: Sequence[str] = ("lang", "doc_id"), files: DataFrame | None = None) -> DataFrame:
        """Join file ``columns`` to a table keyed by ``file_id``."""
        return df.join(self._meta(files, columns), "file_id")

    # -- counts --------------------------------------------------------------
    def file_counts(self, files: DataFrame | None = None) -> DataFrame:
        """``file_id, word, n``: occurrences of each word in each selected file."""
        return self.grouped_counts(["file_id"], files)

    def doc_counts(self) -> DataFrame:
        """``lang, doc_id, word, n``: occurrences of each word in each corpus document."""
        return self.attach(self.file_counts()).select("lang", "doc_id", "word", "n")

    def whole_doc_counts(self) -> DataFrame:
        """``file_id, lang, doc_id, word, n`` like :meth:`doc_counts`, with all rows of a document in one task.

        For work on whole documents.  A document has fewer and shorter lines than counted words, so its lines
        are brought together, once, and everything after that stays in the task.
        """
        lines = self.shelf.lines.select(*KEY, "line")
        files = self._meta(None, ["lang", "doc_id"])
        if self.few_files:
            files = F.broadcast(files)
            lines = lines.join(files, "file_id", "left_semi")
        else:
            files = files.hint("shuffle_hash")
        together = lines.repartition("file_id").distinct()
        counts = word_counts(words(together, keep=["file_id"]), ["file_id"])
        return counts.join(files, "file_id").select("file_id", "lang", "doc_id", "word", "n")

    def grouped_counts(self, columns: Sequence[str], files: DataFrame | None = None) -> DataFrame:
        """Occurrences of each word per value of the file ``columns`` (such as ``lang``)."""
        columns = list(columns)
        chosen = self._meta(files, [c for c in columns if c != "file_id"])
        if self.few_files:
            return line_word_counts(self.shelf.lines.join(F.broadcast(chosen), "file_id"), columns, self.repeated)
        per_file = line_word_counts(self.shelf.lines, ["file_id"], self.repeated).join(chosen, "file_id")
        return per_file.select("file_id", "word", "n") if columns == ["file_id"] else merge_counts(per_file, by=columns)

    def lang_counts(self) -> DataFrame:
        """``lang, word, n``: occurrences of each word in each language."""
        return self.grouped_counts(["lang"])

    def corpus_counts(self, files: DataFrame | None = None) -> DataFrame:
        """``word, n``: occurrences of each word over all selected files."""
        return self.grouped_counts([], files)

    # -- stopwords -----------------------------------------------------------
    @cached_property
    def stopwords(self) -> DataFrame:
        """``lang, word`` of every stopword list."""
        return stopwords_by_language(self.shelf.stop_entries)

    @cached_property
    def pooled_stopwords(self) -> DataFrame:
        """``word`` of all lists together."""
        return stopwords_pooled(self.shelf.stop_entries)
