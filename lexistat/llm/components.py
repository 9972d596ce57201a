"""Connected components of a table of links, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistat.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): the smallest node that links lead to.

    Each round ties the neighbours of every node to the smallest of them, first those
    above the node and then those below it, until all nodes hang on their root.  A node with very
    many links is only ever counted in part by each task, and its links are never gathered.
    """
    edges = materialize(_downward(links))
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        above = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = _downward(above)
        lowest = hung.groupBy("a").agg(F.min("b").alias("least"))
        below = hung.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(_downward(below.unionByName(lowest.select("a", F.col("least").alias("b")))))
        check = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if check == state:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.withColumn("root", F.col("node")))
        state = check


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
