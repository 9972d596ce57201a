"""Score texts for toxicity by matched clauses instead of single words.

A lexicon turns the words of a clause into symbols: insults, threats, targets, negations
and reports of what others say.  A chain of finite-state rewriting rules then reads the
symbols; each rule passes its output on to the next.  An insult that is denied or quoted is
weakened, one that is aimed at somebody is strengthened.  Each kind of clause has a weight, the
probability that such a clause stands in a toxic text, and a text's score is the probability
that at least one of its clauses is toxic.

Insults are learned from labelled texts as word stems of any length, since languages inflect them,
or as whole words where other words go on in the same way; the weights are learned from the same texts.  Without labels, a small lexicon and prior weights
apply.  Only the text is read: neither its language nor its source counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexistat.llm.text import MULTIPLIER
from lexistat.session import materialize

# Words of each symbol, in English, German, French and Spanish.
INSULTS = "idiot moron stupid loser scum trash clown pathetic worthless disgusting trottel abschaum crétin ordure estúpido basura"
LEXICON = {
    "H": "kill hurt beat destroy punish strangle töten umbringen schlagen vernichten tuer frapper détruire matar golpear destruir",
    "T": "you your yours u he she they him her them du dich dir ihr euch tu te toi vous tú ti usted ustedes vosotros",
    "N": "not no never isn't aren't wasn't nicht kein keine nie pas jamais ni nunca jamás",
    "R": "said says called calls quoted reported wrote sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
# Rules over the symbols of a clause (I insult, o other word), applied in this order.
# Their outputs: d denied or reported, a aimed at somebody, t threat against somebody.
RULES = [
    (re.compile(r"R(.{0,6})I"), r"R\1d"),
    (re.compile(r"N(o{0,2})I"), r"N\1d"),
    (re.compile(r"T([^T]{0,3})I|I([^T]{0,2})T"), r"T\1a\2"),
    (re.compile(r"N(o{0,2})H"), r"N\1o"),
    (re.compile(r"H(o{0,2})T"), r"t\1T"),
]
KINDS = "atId"
# Clauses in toxic and in other texts that each kind counts before any label is seen; "-" is a text without such a clause.
PRIOR = {"a": (4.0, 0.5), "t": (3.0, 1.0), "I": (3.0, 1.0), "d": (0.5, 1.5), "-": (0.1, 5.0)}

CLAUSE = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
# Letters of the shortest stem; a whole word may be shorter.
LEAST_STEM = 4
# A stem is learned from at least this many toxic texts, if it is this many times as frequent in them.
LEAST_TEXTS, LEAST_RATIO = 3, 25.0


@dataclass
class Grammar:
    """The lexicon and the weights; small enough to be sent to every task.

    A stem that ends in a blank stands for that word alone.
    """

    stems: frozenset[str] = frozenset()
    weights: dict[str, float] = field(default_factory=lambda: {k: a / (a + b) for k, (a, b) in PRIOR.items()})

    def __post_init__(self):
        self.symbols = {w: s for s, words in LEXICON.items() for w in words.split()} | dict.fromkeys(INSULTS.split(), "I")
        self.lengths = sorted({len(s) for s in self.stems})
        ends = sorted({s.replace(" ", r"\b") for s in self.stems} | {w + r"\b" for w, s in self.symbols.items() if s in "IH"})
        self.alarm = re.compile(rf"\b(?:{'|'.join(ends)})")

    def symbol(self, word: str) -> str:
        whole = word + " "
        return self.symbols.get(word) or ("I" if any(whole[:n] in self.stems for n in self.lengths) else "o")

    def clauses(self, text: str | None) -> str:
        """One letter of ``KINDS`` for each clause that matches, by its strongest part."""
        lower = (text or "").lower()
        if not self.alarm.search(lower):
            return ""
        found = []
        for clause in CLAUSE.split(lower):
            if self.alarm.search(clause):
                read = "".join(map(self.symbol, WORD.findall(clause)))
                for rule, output in RULES:
                    read = rule.sub(output, read)
                found.append(next((k for k in KINDS if k in read), ""))
        return "".join(found)

    def score(self, clauses: str) -> float:
        harmless = 1.0
        for kind in clauses or "-":
            harmless *= 1 - self.weights[kind]
        return 1 - harmless


def stem_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all stems of the words and of each word with a blank after it; the word's number and the length of each.

    The work grows with the number of letters, however long a word is.
    """
    letters = np.frombuffer("".join(w + " " for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), sizes)
    start = (np.cumsum(sizes) - sizes)[word]
    length = np.arange(len(letters)) - start + 1
    inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
    up, down = (np.cumprod(np.r_[np.uint64(1), np.full(len(letters), m)]) for m in (MULTIPLIER, inverse))
    sums = np.r_[np.uint64(0), np.cumsum(letters * up[:-1])]
    hashes = (sums[1:] - sums[start]) * down[start]
    kept = (length >= LEAST_STEM) | (letters == ord(" "))
    return hashes[kept].view(np.int64), word[kept], length[kept]


def _words(text: str | None) -> list[str]:
    return sorted(set(WORD.findall((text or "").lower())))


def _stems(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([np.unique(stem_hashes(_words(t.as_py()))[0]) for t in batch], pa.list_(pa.int64()))


def _telling(word: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, str | None]]:
    """Each of the learned stems of a word (length, hash, support, from short to long), with its letters if it is needed.

    A word alone is not needed if it also is a stem.  Of stems that extend each other, the longest of
    nearly the same support says it all.
    """
    if len(found) > 1 and found[-1][0] == len(word) + 1 and found[-2][0] == len(word):
        yield found.pop()[1], None
    most = 0
    for length, stem, support in reversed(found):
        yield stem, (word + " ")[:length] if most < 0.9 * support else None
        most = max(most, support)


def spelled_stems(toxic: DataFrame, support: dict[int, int]) -> frozenset[str]:
    """The letters of those learned stems (hash and number of texts) that are needed, read from the toxic texts."""
    shared = toxic.sparkSession.sparkContext.broadcast(support)

    @F.arrow_udf("array<struct<stem: long, letters: string>>")
    def spell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        learned = np.fromiter(shared.value, np.int64, len(shared.value))
        for batch in batches:
            out = []
            for text in batch:
                words = _words(text.as_py())
                hashes, word, length = stem_hashes(words)
                at = np.flatnonzero(np.isin(hashes, learned))
                by_word: dict[int, list[tuple[int, int, int]]] = {}
                for w, n, stem in zip(word[at].tolist(), length[at].tolist(), hashes[at].tolist(), strict=True):
                    by_word.setdefault(w, []).append((n, stem, shared.value[stem]))
                told = {pair for w, found in by_word.items() for pair in _telling(words[w], found)}
                out.append([{"stem": stem, "letters": letters} for stem, letters in told])
            yield pa.array(out, pa.list_(pa.struct([("stem", pa.int64()), ("letters", pa.string())])))

    told = toxic.select(F.explode(spell("text")).alias("t")).groupBy("t.stem")
    needed = told.agg(F.max("t.letters").alias("letters"), F.bool_and(F.col("t.letters").isNotNull()).alias("needed"))
    return frozenset(r["letters"] for r in needed.where("needed").collect())


def learn_stems(labelled: DataFrame) -> frozenset[str]:
    """Word stems and whole words that mark toxic texts, from ``_id, text, toxic``.

    A stem must be frequent in toxic texts and rare in others.  Most toxic texts that
    hold it must also hold no stem of much more support: words that merely stand
    beside an insult, as in copies of one text, are explained by the insult.
    """
    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")).first()
    stems = F.arrow_udf(_stems, "array<long>")
    seen = labelled.select("_id", "toxic", F.explode(stems("text")).alias("stem"))
    counts = seen.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
    ratio = (F.col("toxic") / ((totals["toxic"] or 0) + 1)) / ((F.col("other") + 0.5) / ((totals["other"] or 0) + 1))
    marks = counts.where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO)).select("stem", F.col("toxic").alias("n"))
    held = materialize(seen.where("toxic = 1").select("_id", "stem").join(marks, "stem"))
    best = held.groupBy("_id").agg(F.max("n").alias("most"))
    needed = F.sum((2 * F.col("n") >= F.col("most")).cast("long"))
    kept = held.join(best, "_id").groupBy("stem", "n").agg(needed.alias("needed")).where("2 * needed > n").collect()
    return spelled_stems(labelled.where("toxic = 1"), {r["stem"]: r["n"] for r in kept})


def learn(labelled: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic") -> Grammar:
    """Learn stems and weights from labelled texts (``label`` 1 or 0; rows without one do not count).

    The caller bounds the number of labelled texts; the stems learned from them are fewer.
    """
    rows = labelled.where(F.col(label).isin(0, 1))
    known = materialize(rows.select(F.col(id_col).alias("_id"), F.col(text).alias("text"), F.col(label).cast("long").alias("toxic")))
    grammar = Grammar(learn_stems(known))
    clauses = F.explode(F.split(F.when(F.col("clauses") == "", "-").otherwise(F.col("clauses")), ""))
    counts = with_clauses(known, grammar, "text").select("toxic", clauses.alias("kind")).groupBy("kind", "toxic").count().collect()
    seen = {k: list(prior) for k, prior in PRIOR.items()}
    for r in counts:
        if r["kind"] in seen:
            seen[r["kind"]][1 - r["toxic"]] += r["count"]
    return Grammar(grammar.stems, {k: a / (a + b) for k, (a, b) in seen.items()})


def with_clauses(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """``docs`` with ``clauses`` (the kinds of matched clauses) and ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast((grammar.stems, grammar.weights))

    @F.arrow_udf("struct<clauses: string, score: double>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Grammar(*shared.value)
        for batch in batches:
            found = [own.clauses(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(map(own.score, found), pa.float64())], ["clauses", "score"])

    judged = docs.withColumn("_judged", judge(F.col(text)))
    return judged.withColumns({"clauses": F.col("_judged.clauses"), "score": F.col("_judged.score")}).drop("_judged")
