"""The operators applied to whole tables; each function takes ``(spark, root)``.

``root`` holds the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations``.  Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistat.llm import bpe, chat, host_quality, licences, lm_scoring, negatives, runs, sharding, tiling, token_counts, toxicity, urls
from lexistat.llm.jaccard import ShingleJoin
from lexistat.operators.joins import fits
from lexistat.session import job_output

# Labelled texts that the toxicity grammar is learned from, about; more labels are thinned out by a hash of their id.
LABELLED_TEXTS = 20_000
# Context length of the model that the texts are counted for.
TOKEN_LIMIT = 4096
# Files that a training run reads side by side.
SHARDS = 16
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose 3-word shingles are at least 90 % the same, as connected components."""
    return ShingleJoin(width=3, percent=90).components(table(spark, root, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format chats given as rows of ``conv_id, turn, role, text`` and describe what can be read back.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the text that a model learns.
    """
    chats = chat.format_chats(chat.table_turns(turns.select("conv_id", "turn", "role", "text"), "conv_id", order="turn"), "conv_id")
    read = chats.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.masked_text(F.col("formatted"), F.col("loss_mask")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )


def licence_texts(spark: SparkSession, root: str) -> DataFrame:
    """Known licence texts and notices in the documents."""
    return licences.licence_findings(table(spark, root, "documents"), licences.known_licences(spark))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that a document holds at least half of, in any order."""
    return tiling.leaked_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def held_out(doc_id: str = "doc_id"):
    """The fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_grammar(spark: SparkSession, root: str) -> toxicity.Grammar:
    """The grammar learned from the labelled documents that are not held out."""
    labels = table(spark, root, "labels").where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = max(1, labels.count() // LABELLED_TEXTS)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).withColumnRenamed("doc_id", "_labelled")
    if fits(chosen, 2 * LABELLED_TEXTS):
        chosen = F.broadcast(chosen)
    texts = table(spark, root, "documents").select("doc_id", "text")
    return toxicity.learn(texts.join(chosen, F.col("doc_id") == F.col("_labelled")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out."""
    scored = toxicity.with_clauses(table(spark, root, "documents").select("doc_id", "text"), toxicity_grammar(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "clauses")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = table(spark, root, "pages").select("page_id", "url")
    return urls.judged(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def quality_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much more every document reads like the documents labelled good than like all documents."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    good = table(spark, root, "labels").where("quality = 1").select(F.col("doc_id").alias("_good"))
    if fits(good):  # else the planner may move all texts to meet a few labels
        good = F.broadcast(good)
    scored = lm_scoring.cross_entropy_difference(docs, docs.join(good, F.col("doc_id") == F.col("_good"), "left_semi"))
    return scored.select("doc_id", "target_loss", "background_loss", "score")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    cache = job_output(spark, "token-counts", root)
    counts = token_counts.token_counts(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def host_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether it is kept, given the other documents of its source."""
    return host_quality.judge_documents(table(spark, root, "documents"))


def encoded_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Number and digest of the token ids of every document, and digest of the text they decode to."""
    coded = bpe.encode_decode(docs.select("doc_id", "text"), tokenizer_path)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    return encoded_digests(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in texts given as ``doc_id, text``: their number, the one with most repeats, digests.

    ``runs_sha256`` covers start, length and period of every run, ``collapsed_sha256`` the text without the repeats.
    """
    found = docs.withColumn("_found", runs.periodic_runs(F.col("text"))).select("doc_id", "_found.runs", "_found.collapsed")
    most = F.reduce(
        F.col("runs"), F.get("runs", F.lit(0)),
        lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = found.select("doc_id", "runs", "collapsed", most.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, so that each shard has the same mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    dealt = sharding.interleaved(docs, SHARDS, keys=("doc_id", "text_crc32"))
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return dealt.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "source")


def hard_negative_pairs(vectors: DataFrame) -> DataFrame:
    """Hard negatives for each hundredth of the vectors (``vec_id, label, embedding``), whose scores are whole numbers."""
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0, "vec_id", "label", "embedding")
    scores = [F.col(c).cast("long").alias(c) for c in ("positive_score", "negative_score")]
    return found.select("anchor_id", "positive_id", "rank", "negative_id", *scores)
