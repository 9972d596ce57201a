"""Quality rules per document, and verdicts on the hosts that fail them often.

A document fails the base rules when it has too few words or repeats itself.
Failures are then added up per host.  A host with few documents says little
about itself, so its failure rate is shrunk towards the rate of all hosts with a
beta prior fitted to the hosts' own rates.  Documents of a host whose shrunk
rate reaches ``reject_rate`` are not kept, even if they pass the base rules.

Everything is a built-in Spark expression.  Documents of one host are counted in
the scan tasks first, so a host with a third of all documents costs no more than
the others.  A null host is a host of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexistat.llm.text import let
from lexistat.operators.joins import fits
from lexistat.session import materialize

# Separators of words, as a Java pattern: space, tab, line feed, vertical tab, form feed, carriage return.
GAP = r"[ \t-\r]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Rejected hosts up to this many are sent to every task; more are joined with a shuffle.
BROADCAST_HOSTS = 1_000_000


def _covered(windows: Column) -> Column:
    """Words inside windows (given by their hashes in text order) that occur more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        twin = lambda x, i: (x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h)
        return F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(twin(x, i), F.lit(False))), lambda x: x.i))

    def words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    return let(let(placed, repeated), words)


def repeated_words(words: Column) -> Column:
    """How many words lie in five-word windows that occur twice or more, the first included."""

    def of_hashes(h: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(h) - WINDOW)
        windows = F.transform(at, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW))))
        none = F.lit(0).cast("long")
        found = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), none).otherwise(_covered(w)))
        return F.when(F.size(h) <= WINDOW, none).otherwise(found)

    return let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``_stats``: word, symbol and repetition counts, and ``base_failed``."""
    whole = F.coalesce(F.col(text), F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words"))

    counted = docs.withColumn("_counts", let(F.array_remove(F.split(whole, GAP), ""), counts))
    n_words, n_repeat = F.col("_counts.n_words"), F.col("_counts.n_repeat_words")
    return counted.withColumn(
        "_stats",
        F.struct(
            n_words,
            F.length(F.translate(whole, SPACES, "")).cast("long").alias("word_chars"),
            (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            repeated_lines(whole).cast("long").alias("n_dup_lines"),
            n_repeat,
            ((n_words < 10) | (100 * n_repeat > 20 * n_words)).alias("base_failed"),
        ),
    ).drop("_counts")


def host_verdicts(judged: DataFrame, host: str, failed: str, reject_rate: float = 0.5) -> DataFrame:
    """``host, documents, failures, rate, rejected`` from one boolean ``failed`` per document.

    The prior is a beta distribution with the mean of the hosts' rates and their variance beyond
    chance (each host weighted by its documents).  When rates vary no more than by chance, hosts tell nothing
    about their documents, and the prior weighs as much as all documents.
    """
    hosts = judged.groupBy(host).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures")
    )
    rate, weight = F.col("failures") / F.col("documents"), F.col("documents")
    total = hosts.agg(
        F.sum("documents").alias("documents"), F.sum("failures").alias("failures"),
        F.sum(weight * rate * rate).alias("squares"), F.count(F.lit(1)).alias("hosts"),
    ).first()
    documents = total["documents"] or 1
    mean = (total["failures"] or 0) / documents
    chance = mean * (1 - mean) * total["hosts"] / documents
    variance = (total["squares"] or 0.0) / documents - mean * mean - chance
    strength = min(max(mean * (1 - mean) / variance - 1, 1.0), documents) if variance > 1e-12 else documents
    shrunk = (F.col("failures") + strength * mean) / (F.col("documents") + strength)
    return hosts.withColumn("rate", shrunk).withColumn("rejected", F.col("rate") >= reject_rate)


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", host: str = "source", reject_rate: float = 0.5
) -> DataFrame:
    """One row per document: its counts, ``base_failed``, its host's ``host_rate`` and ``kept``."""
    source = docs.select(F.col(id_col).alias("_id"), F.col(host).alias("_host"), F.col(text).alias("_text"))
    stats = materialize(with_text_statistics(source, "_text").select("_id", "_host", "_stats.*"))
    hosts = host_verdicts(stats, "_host", "base_failed", reject_rate).select(
        F.col("_host").alias("_named"), F.col("rate").alias("host_rate"), "rejected"
    )
    joined = stats.join(hosts, F.col("_host").eqNullSafe(F.col("_named")), "left")
    kept = ~F.col("base_failed") & ~F.coalesce(F.col("rejected"), F.lit(False))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return joined.select(F.col("_id").alias(id_col), *counts, kept.alias("kept"), "host_rate")


def keep_documents(docs: DataFrame, text: str = "text", host: str = "source", reject_rate: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and whose host is not rejected.

    The texts are read twice (once for the hosts, once to filter), which moves
    no text between tasks.
    """
    judged = with_text_statistics(docs.select(F.col(host).alias("_host"), F.col(text).alias("_text")), "_text")
    verdicts = materialize(
        host_verdicts(materialize(judged.select("_host", F.col("_stats.base_failed").alias("failed"))), "_host", "failed", reject_rate)
        .where("rejected").select("_host")
    )
    bad = F.broadcast(verdicts) if fits(verdicts, BROADCAST_HOSTS) else verdicts
    packed = docs.select(F.struct("*").alias("doc"), F.col(host).alias("_named"), F.col(text).alias("_text"))
    passed = with_text_statistics(packed, "_text").where(~F.col("_stats.base_failed"))
    return passed.join(bad, F.col("_named").eqNullSafe(F.col("_host")), "left_anti").select("doc.*")
