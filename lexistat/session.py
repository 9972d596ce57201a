"""Session helpers: output locations and Spark settings the jobs rely on."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.lexistat.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and checkpoints below it.  When the
    setting is missing the warehouse folder is used, which a cluster also
    keeps on shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_lexistat_checkpoints"
    return path.rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """Default output folder of ``job``: ``spark.lexistat.output.dir`` or the checkpoint folder."""
    base = spark.conf.get(OUTPUT_CONF, None) or checkpoint_dir(spark) + "/lexistat-output"
    return f"{base.rstrip('/')}/{job}"


def job_output(spark: SparkSession, job: str, root: str) -> str:
    """Output folder of ``job`` for the tables under ``root``; reruns on the same tables reuse it."""
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_dir(spark, job)}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext at the checkpoint folder, unless it already has one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = checkpoint_dir(spark)
    sc.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a plan reads the same intermediate result twice.  The
    checkpoint is written to reliable storage, so a lost executor does not
    force the upstream work to run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
