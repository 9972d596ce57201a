"""A stored word-count table that is brought up to date delivery by delivery.

A delivery is a set of file versions that arrive together.  Merging it adds the counts of files that are now
current and withdraws those of the versions they replace, whichever earlier delivery brought them; a
late older version changes nothing.  Only the delivered files are counted.

A :class:`CountStore` keeps these tables below its folder, each with one partition per delivery:

* ``files``: the file versions that the delivery brought, with their number of words;
* ``file_counts``: the words of those that were current after it;
* ``counts``: the whole table ``lang, word, n`` after the delivery;
* ``totals``: documents, words and vocabulary of each language after it.

A delivery is built from the partitions of earlier ones and replaces its own, so repeating it, also after a
stop, leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lexistat.plans.corpus import Corpus
from lexistat.session import job_output, materialize
from lexistat.sources.shelf import Shelf, open_shelf
from lexistat.streaming.state import current_at, eligible_files

# Arrival time that separates the first delivery from the merged one.
CUTOFF = dt.datetime(2025, 7, 1)

FILES = "file_id long, path string, lang string, modified_at timestamp_ntz, words long"


@dataclass(frozen=True)
class CountStore:
    """Word counts per language over the current versions of all files delivered so far."""

    spark: SparkSession
    path: str

    def _earlier(self, name: str, delivery: str, schema: str) -> DataFrame:
        """The rows of a table that earlier deliveries wrote."""
        try:
            table = self.spark.read.schema(f"{schema}, delivery string").parquet(f"{self.path}/{name}")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], f"{schema}, delivery string")
        return table.where(F.col("delivery") < delivery)

    def _write(self, name: str, delivery: str, rows: DataFrame) -> DataFrame:
        path = f"{self.path}/{name}/delivery={delivery}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def merge(self, delivery: str, files: DataFrame, counts: DataFrame) -> None:
        """Merge the delivered ``files`` (``file_id, path, lang, modified_at``) with their ``counts`` (``file_id, word, n``).

        Deliveries are ordered by name.  One that comes again in another form must be followed by all later ones again.
        """
        sizes = counts.groupBy("file_id").agg(F.sum("n").alias("words"))
        arrived = files.select("file_id", "path", "lang", "modified_at").join(sizes, "file_id", "left").fillna(0, ["words"])
        arrived = self._write("files", delivery, arrived)
        known = self._earlier("files", delivery, FILES).drop("delivery")
        before, now = current_at(known, None), current_at(known.unionByName(arrived), None)
        gained, lost = now.join(before, "file_id", "left_anti"), before.join(now, "file_id", "left_anti")
        added = self._write("file_counts", delivery, counts.join(gained.select("file_id", "lang"), "file_id").select("file_id", "lang", "word", "n"))
        stored = self._earlier("file_counts", delivery, "file_id long, lang string, word string, n long")
        withdrawn = stored.join(lost, "file_id", "left_semi")
        # the table itself is stored after every delivery; the last one is the one to change
        tables = self._earlier("counts", delivery, "lang string, word string, n long")
        last = tables.agg(F.max("delivery")).first()[0]
        parts = [tables.where(F.col("delivery") == F.lit(last)), added, withdrawn.withColumn("n", -F.col("n"))]
        every = parts[0].select("lang", "word", "n").unionAll(parts[1].select("lang", "word", "n")).unionAll(parts[2].select("lang", "word", "n"))
        merged = every.groupBy("lang", "word").agg(F.sum("n").alias("n")).where("n != 0")
        vocabulary = self._write("counts", delivery, merged).groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"))
        sums = now.where("words > 0").groupBy("lang").agg(F.count(F.lit(1)).alias("documents"), F.sum("words").alias("words"))
        self._write("totals", delivery, sums.join(vocabulary, "lang").select("lang", "documents", "words", "vocabulary"))

    def counts(self, delivery: str) -> DataFrame:
        """``lang, word, n`` after a delivery."""
        return self.spark.read.parquet(f"{self.path}/counts/delivery={delivery}").select("lang", "word", "n")

    def totals(self) -> DataFrame:
        """``delivery, lang, documents, words, vocabulary`` after every delivery."""
        table = self.spark.read.schema("lang string, documents long, words long, vocabulary long, delivery string").parquet(f"{self.path}/totals")
        return table.select("delivery", "lang", "documents", "words", "vocabulary")


def merge_deliveries(shelf: Shelf, store: CountStore, delivery: F.Column, names: list[str]) -> None:
    """Merge all files of ``shelf`` in the deliveries ``names``, which the column ``delivery`` of the listing tells apart.

    The lines are read once: the words of every file are counted and stored by delivery before the first merge.
    """
    files = materialize(eligible_files(shelf.files, shelf.folders).withColumn("delivery", delivery))
    counted = f"{store.path}/delivered"
    Corpus(shelf).grouped_counts(["file_id", "delivery"], files).write.mode("overwrite").partitionBy("delivery").parquet(counted)
    counts = store.spark.read.schema("file_id long, word string, n long, delivery string").parquet(counted)
    for name in names:
        store.merge(name, files.where(F.col("delivery") == name), counts.where(F.col("delivery") == name).drop("delivery"))


def incremental_count_merge(spark: SparkSession, root: str) -> DataFrame:
    """Build the count table at the cutoff, merge the later arrivals, return the merged table."""
    store = CountStore(spark, job_output(spark, "incremental_count_merge", root))
    cutoff = F.lit(CUTOFF.isoformat(sep=" ")).cast("timestamp_ntz")
    merge_deliveries(open_shelf(spark, root), store, F.when(F.col("arrived_at") < cutoff, "1").otherwise("2"), ["1", "2"])
    return store.counts("2")


def quarterly_count_merge(spark: SparkSession, root: str) -> DataFrame:
    """Documents, words and vocabulary of each language after each quarter's arrivals were merged."""
    shelf = open_shelf(spark, root)
    store = CountStore(spark, job_output(spark, "quarterly_count_merge", root))
    quarter = F.date_trunc("quarter", "arrived_at").cast("date")
    bounds = shelf.files.agg(F.min(quarter).alias("first"), F.max(quarter).alias("last"))
    every = bounds.where("first IS NOT NULL").select(F.explode(F.expr("sequence(first, last, interval 3 months)")).alias("q"))
    names = sorted(r["q"].isoformat() for r in every.collect())
    merge_deliveries(shelf, store, quarter.cast("string"), names)
    totals = store.totals().where(F.col("delivery").isin(names))
    return totals.select(F.col("delivery").cast("date").alias("quarter"), "lang", "documents", "words", "vocabulary")
