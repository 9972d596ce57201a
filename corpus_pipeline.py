"""Turn raw documents into token ids for training, in stages that can be run again one by one.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before it kept, and the
folder of the tables.  Its result is written as Parquet and read back before the next stage, so a
lost machine never sends the work back to the start.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistat.llm import bpe, host_quality, queries, tiling, toxicity
from lexistat.llm.jaccard import ShingleJoin
from lexistat.session import output_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with clauses that read as toxic."""
    packed = docs.select(F.struct("*").alias("doc"), "text")
    scored = toxicity.with_clauses(packed, queries.toxicity_grammar(spark, sf_dir))
    return scored.where("score < 0.5").select("doc.*")


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and those of sources that mostly fail them."""
    return host_quality.keep_documents(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ShingleJoin(width=5, percent=80).one_of_each(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return tiling.without_leaks(docs, queries.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    coded = bpe.encode_decode(docs, queries.tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", remove_poor),
    ("near copies", remove_copies),
    ("benchmark decontamination", remove_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the token ids."""
    folder = f"{output_dir(spark, 'corpus-pipeline')}/{uuid4().hex}"
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
