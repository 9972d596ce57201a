"""Byte-level BPE: encode texts to token ids and decode them again.

BPE never merges across the words that a tokenizer first splits a text into, so a word
always gives the same ids.  Spark splits the texts into words; each task encodes every
distinct word once, joins the ids back by the words' positions, and decodes by joining
the piece of every id.  Ids and pieces are joined as whole columns, not word by word.
No text or word moves between tasks.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct words that a task remembers between batches; it starts afresh beyond that, which bounds its memory.
WORDS = 250_000
# Texts that are encoded at a time.
ROWS = 500
# How byte-level tokenizers split a text into words, as a Java pattern.
SPACE = r"\t-\r \x{85}\p{Z}"
SPLIT = (
    rf" ?\p{{L}}+|'(?:[sdmt]|ll|ve|re)| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
RESULT = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


def split_words(text: Column, added: list[str]) -> Column:
    """The words of a text in order; strings of ``added`` tokens stay whole and split their surroundings."""
    find = lambda c: F.regexp_extract_all(c, F.lit(SPLIT), F.lit(0))
    if not added:
        return find(text)
    whole = "|".join(re.escape(t) for t in sorted(added, key=len, reverse=True))
    parts = F.split(text, f"(?={whole})|(?<={whole})")
    around = F.flatten(F.transform(parts, lambda p: F.when(p.isin(added), F.array(p)).otherwise(find(p))))
    return F.when(text.rlike(whole), around).otherwise(find(text))


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class WordTable:
    """Ids of the distinct words met so far, and the piece of each id."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        tokenizer, symbols = Tokenizer.from_str(tokenizer_json), byte_symbols()
        self.symbols = {byte: symbol for symbol, byte in symbols.items()}
        self.model = tokenizer.model
        self.added = {token["content"]: [token["id"]] for token in json.loads(tokenizer_json)["added_tokens"]}
        self.words: dict[str, list[int]] = dict(self.added)
        pieces = {i: bytes(map(symbols.__getitem__, p)) for p, i in tokenizer.get_vocab(False).items() if p not in self.added}
        pieces |= {i[0]: text.encode() for text, i in self.added.items()}
        self.pieces = pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.large_binary())

    def encode(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize("".join(map(self.symbols.__getitem__, word.encode())))]

    def ids(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; words not met before are encoded."""
        if len(self.words) + len(words) > WORDS:
            self.words = dict(self.added)
        table = self.words
        for word in words:
            if word not in table:
                table[word] = self.encode(word)
        return [table[word] for word in words]


def _ends(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where runs of items end when each item is replaced by ``lengths`` items."""
    return np.r_[0, np.cumsum(lengths)][starts]


def encode_batch(texts: pa.ListArray, table: WordTable) -> pa.StructArray:
    """Ids and decoded text of each list of words."""
    words = texts.flatten().dictionary_encode()
    known = table.ids(words.dictionary.to_pylist())
    at = words.indices.to_numpy(zero_copy_only=False)
    sizes = np.fromiter(map(len, known), np.int64, len(known))
    flat = np.fromiter(chain.from_iterable(known), np.int32, int(sizes.sum()))
    starts = np.cumsum(sizes) - sizes
    n = sizes[at]
    ids = flat[np.arange(n.sum()) + np.repeat(starts[at] - (np.cumsum(n) - n), n)]
    offsets = texts.offsets.to_numpy() - texts.offsets[0].as_py()
    id_offsets = _ends(offsets, n)
    pieces = table.pieces.take(pa.array(ids))
    byte_offsets = np.frombuffer(pieces.buffers()[1], np.int64)[: len(pieces) + 1][id_offsets]
    data = pieces.buffers()[2] or pa.py_buffer(b"")
    decoded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(byte_offsets.copy()), data])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(id_offsets.astype(np.int32)), pa.array(ids)), decoded.cast(pa.string())],
        fields=list(RESULT),
    )


def encode_decode(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of the text, and ``decoded``, the text that they give back.

    Strings of added tokens inside a text become those tokens; no token is put before or
    after it.  A null text gives no ids.  ``tokenizer_path`` names the tokenizer's JSON file on
    the calling machine; its content goes to the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(content)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(shared.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                yield encode_batch(batch.slice(at, ROWS), table)

    added = [token["content"] for token in json.loads(content)["added_tokens"]]
    words = split_words(F.coalesce(F.col(text), F.lit("")), added)
    result = docs.withColumn("_encoded", encoded(words))
    return result.withColumns({"ids": F.col("_encoded.ids"), "decoded": F.col("_encoded.decoded")}).drop("_encoded")
