"""Count tokens once per distinct text and tokenizer, and keep the counts for later runs.

The cache is a Parquet table of ``model, digest, n_tokens``: the digest of a tokenizer
file, the digest of a text, and the tokens that the one makes of the other.  A run looks
up the digests of its texts, encodes one copy of every text that is missing and appends
the new counts.  A null text counts as an empty one.

A run writes its counts to a folder of its own below the cache, named by the tokenizer.
Runs at the same time can therefore count a text twice but never disturb each other, and a
lost task is simply run again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE = "model STRING, digest BINARY, n_tokens BIGINT"
# Distinct words whose counts a task remembers between batches.
WORDS = 500_000
# The character that stands for a blank inside a model; in a text, it counts as one.
BLANK = "▁"


class PieceCounter:
    """Counts the tokens of words and texts with a sentencepiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        both, one = self.count(["a ", "a"])
        self.last_blank = both - one
        self.words: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.processor.encode(texts, num_threads=1)]

    def count_words(self, words: list[str]) -> list[int]:
        """Tokens of words that each begin with a blank, the one that the model adds by itself."""
        if not self.words or len(self.words) + len(words) > WORDS:
            self.words = {" ": self.last_blank, BLANK: self.last_blank}
        table = self.words
        new = [w for w in words if w not in table]
        table.update(zip(new, self.count([w[1:] for w in new]), strict=True))
        return [table[w] for w in words]


def splits_at_blanks(model: bytes) -> bool:
    """True when no token of the model can reach over the blank before a word.

    That holds when no piece has a blank after another character, the text is not
    rewritten first, and a blank is put before it.  A word then always gives the same tokens.
    """
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    odd = "Å ﬁ  ① x "
    plain = processor.normalize(odd) == BLANK + odd.replace(" ", BLANK)
    return plain and not any(BLANK in piece.lstrip(BLANK) for piece in pieces)


def count_tokens(text: Column, spark: SparkSession, model: bytes) -> Column:
    """Tokens of a text, without tokens that mark its begin and end."""
    shared = spark.sparkContext.broadcast(model)
    if not splits_at_blanks(model):

        @F.arrow_udf("long")
        def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = PieceCounter(shared.value)
            for batch in batches:
                yield pa.array(counter.count(batch.to_pylist()), pa.int64())

        return whole(text)

    @F.arrow_udf("long")
    def by_word(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(shared.value)
        for batch in batches:
            words = batch.flatten().dictionary_encode()
            counts = np.array([*counter.count_words(words.dictionary.to_pylist()), 0], np.int64)
            sums = np.r_[0, np.cumsum(counts[words.indices.to_numpy(zero_copy_only=False)])]
            yield pa.array(np.diff(sums[batch.offsets.to_numpy() - batch.offsets[0].as_py()]))

    # every word with the blanks before it; the model itself puts one blank before a text
    words = F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(f"[ {BLANK}]+[^ {BLANK}]*"), F.lit(0))
    return F.when(text == "", F.lit(0).cast("long")).otherwise(by_word(words))


def _cached(spark: SparkSession, cache: str, model: str) -> DataFrame:
    """Counts of one tokenizer in the cache; none if there is no cache yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache)
    exists = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    known = spark.read.schema(CACHE).option("recursiveFileLookup", True).parquet(cache) if exists else spark.createDataFrame([], CACHE)
    return known.where(F.col("model") == model).groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, model_path: str, cache: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_bytes, n_tokens`` of every document, from the cache where it has them.

    ``model_path`` names a sentencepiece model on the calling machine; ``cache`` is a folder
    that all executors can reach.
    """
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.select(whole.alias("_text"), F.unhex(F.sha2(whole, 256)).alias("digest"))
    misses = (
        texts.groupBy("digest").agg(F.first("_text").alias("_text"))
        .join(_cached(spark, cache, version), "digest", "left_anti")
    )
    counted = misses.select(F.lit(version).alias("model"), "digest", count_tokens(F.col("_text"), spark, model).alias("n_tokens"))
    counted.write.parquet(f"{cache}/{version}/{uuid4().hex}")
    keyed = docs.select(
        F.col(id_col).alias("_id"), F.octet_length(whole).cast("long").alias("n_bytes"), F.unhex(F.sha2(whole, 256)).alias("digest")
    )
    joined = keyed.join(_cached(spark, cache, version), "digest")
    return joined.select(F.col("_id").alias(id_col), "n_bytes", "n_tokens")
