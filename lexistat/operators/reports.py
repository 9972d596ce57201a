"""Text reports: frequency lines ``word : n`` and ranking lines ``#rank: word (n)``.

A grouped report is one folder per group (``lang=…/doc_id=…``) holding ordered
part files, which read in name order give the lines in order.  The rows are range-partitioned on the group
keys and the line position, so a very large group is written by several tasks.  Rows of a stored table that
already has them in order are written by the tasks that read them.  The lines of a single-file report are sorted
in ranges and stored by many tasks; one task then copies the ranges in order.
Reports are written in overwrite mode, so a rerun, also after a stop,
replaces the earlier report.

A corpus has as many grouped reports as documents.  On a local or mounted disk Hadoop starts a process for
the permissions of every new file and folder, and moves all folders in one thread at the end, so there the tasks
write the files of grouped reports themselves, straight to their place.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistat.functions.text import frequency_line, ranking_line
from lexistat.session import materialize


def frequency_lines(counts: DataFrame) -> DataFrame:
    """``counts`` with ``value = '<word> : <n>'``."""
    return counts.withColumn("value", frequency_line("word", "n"))


def ranking_lines(ranking: DataFrame) -> DataFrame:
    """``ranking`` with ``value = '#<rank>: <word> (<n>)'``."""
    return ranking.withColumn("value", ranking_line("rank", "word", "n"))


def _disk_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a folder of a local or mounted disk; None if it lies in another store."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _partition_folder(column: str, value: str | None) -> str:
    """The folder name that Spark gives to a partition, and reads back as its value."""
    escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda found: f"%{ord(found[0]):02X}", value or "")
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str | None, ...], int, bytes]]:
    """The groups of a sorted batch ``by, order, value``, each with its first position and its lines as one text."""
    *keys, order, lines = batch.columns
    ends = sorted({end for key in keys for end in pc.run_end_encode(key).run_ends.to_pylist()})
    starts = [0, *ends[:-1]]
    first = pa.array(starts[: len(ends)], pa.int64())
    groups = zip(*(key.take(first).to_pylist() for key in keys))
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), lines), b"\n")
    return zip(groups, order.take(first).to_pylist(), texts.to_pylist())


def _group_writer(folder: str, by: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that writes sorted rows ``by, order, value`` as one file per group, and returns no rows.

    Files are named after the position of their first line.  A file gets its name when it is whole, so a
    repeated attempt replaces it with the same lines.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        texts = (found for batch in batches for found in _texts(batch))
        for group, parts in groupby(texts, key=lambda found: found[0]):
            place = os.path.join(folder, *map(_partition_folder, by, group))
            os.makedirs(place, exist_ok=True)
            _, position, text = next(parts)
            name = f"part-{position:012d}-{task.partitionId():05d}.txt"
            unfinished = f"{place}/.{name}.{task.taskAttemptId()}"
            with open(unfinished, "wb") as file:
                file.write(text + b"\n")
                file.writelines(text + b"\n" for _, _, text in parts)
            os.replace(unfinished, f"{place}/{name}")
        yield from ()

    return write


def write_grouped_report(df: DataFrame, path: str, by: Sequence[str], order: str, in_order: bool = False) -> None:
    """One report per ``by`` group below ``path``, lines in the order of the number ``order``.

    ``in_order``: ``df`` is a stored table whose files hold the lines of each group together and in order.
    """
    by = list(by)
    keys = [F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in by]  # both have the same folder
    lines = df.select(*keys, F.col(order).cast("long").alias(order), "value")
    folder = _disk_folder(df.sparkSession, path)
    if folder is None or not in_order:
        ranged = lines.repartitionByRange(*[F.col(c).asc_nulls_first() for c in [*by, order]])
        lines = ranged.sortWithinPartitions(*by, order)
    if folder is None:
        lines = lines.select(*by, "value")
    else:
        encoded = lines.withColumn("value", F.coalesce("value", F.lit("")).cast("binary"))
        lines = encoded.mapInArrow(_group_writer(folder, by), ", ".join(f"`{c}` string" for c in [*by, "value"]))
    # with the tasks' own files no rows are left here, but the earlier reports are still replaced
    lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).text(path)


def write_single_report(df: DataFrame, path: str, order: str) -> None:
    """The whole report as one text file at ``path``, lines in ``order`` order."""
    ranges = materialize(df.select(order, "value").orderBy(order))
    ranges.select("value").coalesce(1).write.mode("overwrite").text(path)
