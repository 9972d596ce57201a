"""Word counts over the current file versions, maintained as file versions arrive.

The file listing (``shelf_files``) is static and says when each version
arrived; line rows arrive as a stream in that order.  After each micro-batch
the corpus is the set of *current* versions among those that have arrived:
for each path the latest ``modified_at`` (then the larger ``file_id``) among
the versions whose ``arrived_at`` is not after the latest arrival seen so
far.  A late older version therefore never replaces a newer one.

State kept below one folder, every table partitioned by batch id so that a
replayed batch (after a stop) overwrites its own partitions and never counts
twice:

* ``lines``: the lines that each batch brought and no earlier batch had, each
  once, so that a line delivered again is counted once.  They are stored as
  they came: a batch counts its new lines straight by the keys of a view, and
  only lines of files that start or stop being current are counted again.  If
  no view tells words apart, a line's number of words is stored instead of its
  text, which then never leaves the task that reads it;
* ``line_files``: the file versions whose lines each batch brought.  Only if a
  file got lines in several batches are the keys of earlier lines read;
* ``horizon``: the latest arrival time seen up to each batch;
* ``deltas/<view>``: signed count changes of a view (for example per
  ``(lang, word)``).  A file that stays current adds its new lines' counts, a
  file that becomes current adds all its counts, and a file that stops being
  current (superseded) withdraws all its counts.  A view's table is the sum
  of its deltas, keeping keys whose total is not zero (merge on read);
* ``snapshots/<view>``: every ``SNAPSHOT_EVERY`` batches the view is written
  whole, so reading it sums one snapshot and the few deltas after it rather
  than the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexistat.functions.text import word_runs
from lexistat.operators.joins import fits
from lexistat.operators.tokens import words
from lexistat.session import materialize
from lexistat.sources.lines import KEY, Repeated, distinct_lines
from lexistat.sources.selection import classify_files

LINES = "file_id long, line_no long, line string, words int, batch int"
LINE_FILES = "file_id long, batch int"

# Every this many batches a view's deltas are folded into a snapshot.
SNAPSHOT_EVERY = 8


def _only_totals(columns: Sequence[str]) -> bool:
    """Whether a view with these columns counts all words together."""
    return bool(columns) and columns[0] == "-"


def eligible_files(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Versions that are corpus files whenever they are current.

    Columns: ``file_id, path, lang, doc_id, modified_at, arrived_at``.  The
    path, folder and extension rules do not depend on the version, so only
    currency changes over time.
    """
    flagged = classify_files(files, folders)
    return flagged.where(F.col("top_level") & F.col("in_run") & F.col("is_txt")).select(
        "file_id", "path", F.col("folder").alias("lang"), F.col("file_name").alias("doc_id"),
        "modified_at", "arrived_at",
    )


def current_at(eligible: DataFrame, horizon: F.Column | None) -> DataFrame:
    """Current versions among those arrived by ``horizon`` (a timestamp literal); all when null."""
    arrived = eligible if horizon is None else eligible.where(F.col("arrived_at") <= horizon)
    newest_first = Window.partitionBy("path").orderBy(F.desc("modified_at"), F.desc("file_id"))
    return arrived.withColumn("_rn", F.row_number().over(newest_first)).where("_rn = 1").drop("_rn")


@dataclass
class CorpusState:
    """Lines and view deltas of one streaming corpus, kept below ``path``."""

    spark: SparkSession
    path: str
    files: DataFrame
    folders: DataFrame

    def __post_init__(self) -> None:
        self.eligible = materialize(eligible_files(self.files, self.folders))
        self._horizons: dict[int, object] = {}

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write or replace the rows of one batch."""
        df.write.mode("overwrite").parquet(f"{self.path}/{name}/batch={batch_id}")

    # -- stored tables ---------------------------------------------------------
    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/{name}")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def _written(self, name: str, schema: str) -> DataFrame:
        """A table that this batch has written to."""
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def horizon(self, upto: int) -> F.Column | None:
        """Latest arrival seen up to batch ``upto``, as a literal; None before the first batch."""
        if upto not in self._horizons:
            table = self._read("horizon")
            row = None
            if table is not None:
                row = table.where(F.col("batch") <= upto).agg(F.max("arrived_at").alias("h")).first()
            self._horizons[upto] = None if row is None else row["h"]
        value = self._horizons[upto]
        if value is None:
            return None
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")

    def _snapshot_batches(self, name: str) -> list[int]:
        table = self._read(f"snapshots/{name}")
        if table is None:
            return []
        found = set()
        for path in table.inputFiles():
            for part in path.split("/"):
                if part.startswith("batch="):
                    found.add(int(part[len("batch="):]))
        return sorted(found)

    def view(self, name: str, upto: int | None = None, only: DataFrame | None = None) -> DataFrame | None:
        """A view's table after batch ``upto`` (default: the latest): the latest snapshot plus later deltas.

        Keys whose total is zero are dropped.  With ``only``, a table of some of the view's keys, other rows
        are left out before anything is summed.
        """
        table = self._read(f"deltas/{name}")
        if table is None:
            return None
        keys = [c for c in table.columns if c not in ("dn", "batch")]
        if upto is not None:
            table = table.where(F.col("batch") <= upto)
        snaps = [b for b in self._snapshot_batches(name) if upto is None or b <= upto]
        parts = table.select(*keys, "dn")
        if snaps:
            snapshot = self.spark.read.parquet(f"{self.path}/snapshots/{name}").where(F.col("batch") == snaps[-1])
            parts = table.where(F.col("batch") > snaps[-1]).select(*keys, "dn").unionByName(
                snapshot.select(*keys, F.col("n").alias("dn"))
            )
        if only is not None:
            parts = parts.join(F.broadcast(only) if fits(only) else only, only.columns, "left_semi")
        summed = parts.groupBy(*keys).agg(F.sum("dn").cast("long").alias("n"))
        return summed.where(F.col("n") != 0)

    # -- one micro-batch -------------------------------------------------------
    def _store_lines(self, lines: DataFrame, batch_id: int, text: bool) -> None:
        """Store the lines that no earlier batch brought, each once, and the files they belong to.

        The text of nearly all lines stays in the tasks that read it; only keys move.  Without ``text``, lines
        are stored as their numbers of words.
        """
        self._write(lines.select("file_id").distinct(), "line_files", batch_id)
        repeated = Repeated.of(lines) if text else None
        files = self._written("line_files", LINE_FILES)
        earlier = files.where(F.col("batch") < batch_id).select("file_id").distinct()
        again = materialize(files.where(F.col("batch") == batch_id).select("file_id").join(earlier, "file_id", "left_semi"))
        if not again.isEmpty():
            some = F.broadcast(again) if fits(again) else again
            seen = self._written("lines", LINES).where(F.col("batch") < batch_id).join(some, "file_id", "left_semi").select(*KEY)
            known = materialize(seen.join(lines.join(some, "file_id", "left_semi").select(*KEY), KEY, "left_semi"))
            lines = lines.join(F.broadcast(known) if fits(known) else known, KEY, "left_anti")
        if text:
            stored = distinct_lines(lines, repeated=repeated)
        else:
            stored = lines.select(*KEY, F.array_size(word_runs("line")).alias("words")).distinct()
        self._write(stored, "lines", batch_id)

    def _changed_files(self, batch_id: int) -> DataFrame:
        """Files whose words change the views in this batch: ``file_id, lang, doc_id, modified_at, change``.

        ``change`` is 1 for a file that becomes current, -1 for one that stops being current and 0 for one that
        stays current.  Only paths with a version arriving since the last batch, or with new lines, are looked at;
        every other path keeps its current version and its counts.
        """
        before, now = self.horizon(batch_id - 1), self.horizon(batch_id)
        came = self._written("line_files", LINE_FILES).where(F.col("batch") == batch_id).select("file_id")
        window = self.eligible
        if now is not None:
            window = window.where(F.col("arrived_at") <= now)
        if before is not None:
            window = window.where(F.col("arrived_at") > before)
        with_lines = self.eligible.join(came, "file_id", "left_semi").select("path")
        touched = self.eligible.join(window.select("path").unionByName(with_lines).distinct(), "path", "left_semi")
        was = current_at(touched, before) if before is not None else touched.limit(0)
        is_now = current_at(touched, now) if now is not None else touched.limit(0)
        both = is_now.withColumn("change", F.lit(1)).unionByName(was.withColumn("change", F.lit(-1)))
        return both.groupBy("file_id", "lang", "doc_id", "modified_at").agg(F.sum("change").alias("change"))

    def _changed_lines(self, files: DataFrame, columns: Sequence[str], batch_id: int) -> DataFrame:
        """Lines that the views gain (``sign`` 1) or lose (-1) in this batch, with file ``columns``: ``line, words, sign``.

        Earlier lines are looked at only for files that start or stop being current.
        """
        lines = self._written("lines", LINES).where(F.col("line").isNotNull() | F.col("words").isNotNull())
        came = self._written("line_files", LINE_FILES).where(F.col("batch") < batch_id).select("file_id")
        gain = files.where("change >= 0").select("file_id", *columns, F.lit(1).alias("sign"))
        turned = files.where("change <> 0").join(came, "file_id", "left_semi")
        turned = turned.select("file_id", *columns, F.col("change").cast("int").alias("sign"))
        if fits(files):
            gain, turned = F.broadcast(gain), F.broadcast(turned)
        new = lines.where(F.col("batch") == batch_id).join(gain, "file_id")
        old = lines.where(F.col("batch") < batch_id).join(turned, "file_id")
        return new.unionByName(old).select(*columns, "line", "words", "sign")

    def add_batch(self, lines: DataFrame, batch_id: int, views: dict[str, Sequence[str]]) -> None:
        """Fold delivered line rows into the state and write each view's delta.

        ``views`` maps a view name to the file columns it groups by, besides
        ``word`` (``("lang",)``) or instead of it (a sequence starting with
        ``"-"``, such as ``("-", "lang", "day")`` for totals without words).
        """
        self._store_lines(lines, batch_id, text=not all(map(_only_totals, views.values())))

        came = self._written("line_files", LINE_FILES).where(F.col("batch") == batch_id)
        arrivals = came.select("file_id").join(self.files.select("file_id", "arrived_at"), "file_id")
        self._write(arrivals.agg(F.max("arrived_at").alias("arrived_at")), "horizon", batch_id)
        self._horizons.pop(batch_id, None)

        files = materialize(self._changed_files(batch_id).withColumn("day", F.to_date("modified_at")))
        for name, cols in views.items():
            totals = _only_totals(cols)
            keys = list(cols[1:] if totals else cols)
            changes = self._changed_lines(files, keys, batch_id)
            if totals:
                changes = changes.withColumn("dn", F.coalesce("words", F.array_size(word_runs("line"))) * F.col("sign"))
            else:
                changes = words(changes, keep=[*keys, "sign"]).withColumnRenamed("sign", "dn")
                keys.append("word")
            delta = changes.groupBy(*keys).agg(F.sum("dn").cast("long").alias("dn")).where(F.col("dn") != 0)
            self._write(delta, f"deltas/{name}", batch_id)
            if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
                whole = self.view(name, batch_id)
                if whole is not None:
                    # a repeated batch reads its own snapshot, which therefore stays until the new one is whole
                    stored = whole.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch")
                    stored.option("partitionOverwriteMode", "dynamic").parquet(f"{self.path}/snapshots/{name}")
