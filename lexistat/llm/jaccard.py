"""Join documents whose sets of word n-grams are nearly equal, exactly and without comparing all pairs.

Two documents link when their sets of ``width``-word shingles have a Jaccard similarity of at least
``percent`` / 100.  The join works on ever fewer, more costly candidates:

1. Documents with equal sets are one *class*; only classes are compared.
2. The shingles of a class are ordered from rare to common.  Classes that link share one of the
   first few, the *prefix*.  Classes of equal prefix and size form a *group*.
3. Groups that share a prefix shingle and are of similar size are candidates.  A shingle may be in
   very many groups, so first one class of each group is checked against one *pivot* of each of its shingles,
   which joins large sets of near copies with one comparison each.
4. Where groups of different components still share a shingle, pairs of groups are filtered by size, by the place
   of the shingle and by 1024 bits of their sets, which tell most sets apart that cannot link.  The members of
   the remaining pairs are expanded and verified.  Classes that are already connected are not compared again.

The order of shingles comes from counts of all documents in a table of fixed size; any order gives
the same links.  Shingles are compared by 64-bit hashes, sets by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexistat.llm.components import components
from lexistat.llm.text import ascii_words, window_hashes, word_hashes
from lexistat.operators.joins import fits
from lexistat.session import materialize

# Bits of the table of shingle counts.
SLOT_BITS = 18
# A shingle is very common if its slot counts that many times the mean of all slots.
COMMON_SLOT = 20
# Bits of the marks that tell most unlike sets apart without their shingles.
MARK_BITS = 1024
# Sets above the first size also have marks of that many bits, since large sets fill the short ones.
WIDE_FROM, WIDE_BITS = 1500, 16384
# Pairs that share a shingle, per class, up to which the rest is expanded; above, further pivots are tried first.
PAIRS_PER_CLASS = 500


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text; a shorter text is one n-gram."""
    words = word_hashes(ascii_words(text))
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many documents hold a shingle of each slot, over all ``texts`` (one binary column)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                found = [shingles(text.as_py(), width) for text in batch.column(0).slice(at, 1000)]
                total += np.bincount(_slots(np.concatenate(found)), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(total[slots])], ["slot", "n"])

    found = texts.mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def marks(found: np.ndarray, bits: int = MARK_BITS) -> np.ndarray:
    """For each slot of hashes, whether the set has an odd number of them, as packed bits.

    One shingle more or less flips one bit, so two sets differ in at least as many shingles as their marks in bits.
    """
    odd = np.bincount((found % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


@dataclass
class ShingleJoin:
    """The join for one width and similarity, in percent."""

    width: int = 5
    percent: int = 80

    def possible(self, n_a: Column, pos_a: Column, n_b: Column, pos_b: Column) -> Column:
        """Whether two sets can link if the first prefix shingle that they share is at these places."""
        most = F.least(n_a - pos_a, n_b - pos_b)
        return most * (100 + self.percent) >= (n_a + n_b) * self.percent

    def signed(self, docs: DataFrame, text: str) -> DataFrame:
        """``docs`` with ``_set``: size ``n``, ``digest`` and ``prefix`` of each text's shingle set.

        ``common`` says how common even its rarest shingle is, ``rare`` how many of the prefix are not very common, ``g`` names the group of equal
        prefix and size, ``marks`` and ``wide`` are those of the whole set.
        """
        texts = docs.select(F.col(text).cast("binary").alias("_text"))
        counted = shingle_counts(texts, self.width)
        shared = docs.sparkSession.sparkContext.broadcast(counted)
        often = COMMON_SLOT * max(1, int(counted.mean()))
        width, percent = self.width, self.percent

        @F.arrow_udf("struct<n: long, digest: binary, common: long, rare: long, g: long, prefix: array<long>, marks: array<long>, wide: array<long>>")
        def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            longs = pa.list_(pa.int64())
            numbers = [(name, pa.int64()) for name in ("common", "rare", "g")]
            kind = pa.struct([("n", pa.int64()), ("digest", pa.binary()), *numbers, ("prefix", longs), ("marks", longs), ("wide", longs)])
            for batch in batches:
                out = []
                for item in batch:
                    found = shingles(item.as_py(), width)
                    n = len(found)
                    counts = shared.value[_slots(found)]
                    first = np.lexsort((found, counts))[: n - -(-percent * n // 100) + 1]
                    digest = xxhash.xxh3_128_digest(found.tobytes()) if n else None
                    common = int(counts[first].min()) if n else 0
                    rare = int((counts[first] <= often).sum())
                    prefix = found[first].view(np.int64)
                    group = int(np.uint64(xxhash.xxh3_64_intdigest(prefix.tobytes(), seed=n)).view(np.int64))
                    wide = marks(found, WIDE_BITS) if n > WIDE_FROM else None
                    short = marks(found, MARK_BITS)
                    out.append({"n": n, "digest": digest, "common": common, "rare": rare, "g": group, "prefix": prefix, "marks": short, "wide": wide})
                yield pa.array(out, kind)

        return docs.withColumn("_set", sign(F.col(text).cast("binary")))

    def sets(self, text: Column) -> Column:
        """The shingle set of a text and its digest."""
        width = self.width

        @F.arrow_udf("struct<digest: binary, shingles: array<long>>")
        def full(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                found = [shingles(item.as_py(), width) for item in batch]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                flat = np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)
                digests = pa.array([xxhash.xxh3_128_digest(f.tobytes()) for f in found], pa.binary())
                yield pa.StructArray.from_arrays([digests, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["digest", "shingles"])

        # otherwise the planner makes the sets of all texts before it looks for the wanted ones
        return full.asNondeterministic()(text.cast("binary"))

    def _close(self, kind: str) -> Column:
        """Whether marks of two sets (``<kind>_a``, ``<kind>_b``) leave open that they link; true where one is null."""
        bits = F.zip_with(f"{kind}_a", f"{kind}_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
        apart = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
        return F.coalesce(apart * (100 + self.percent) <= (F.col("n_a") + F.col("n_b")) * (100 - self.percent), F.lit(True))

    def alike(self, pairs: DataFrame, rows: DataFrame, kind: str, columns: tuple[str, ...] = ()) -> DataFrame:
        """The ``pairs`` (``a, b``) whose marks leave open that they link, with further columns of both ends."""
        wanted = F.broadcast(pairs) if fits(pairs) else pairs

        def end(side: str) -> DataFrame:
            found = rows.select(F.col("key").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("n", kind, *columns)))
            return found.join(wanted, side)

        both = end("a").join(end("b"), ["a", "b"]).where(self._close(kind))
        return both.select("a", "b", *(f"{c}_{side}" for side in "ab" for c in columns))

    def verified(self, pairs: DataFrame, texts: DataFrame, classes: DataFrame, signed: DataFrame) -> DataFrame:
        """Those of the candidate ``pairs`` (``a, b, marked``) that link; ``marked`` if their short marks were compared.

        Only the sets of candidates with similar marks are made, and each pair moves one set to the other.
        """
        pairs = materialize(pairs)
        unlike_gone = self.alike(pairs.where("NOT marked").select("a", "b"), classes, "marks")
        left = materialize(pairs.where("marked").select("a", "b").unionByName(unlike_gone))
        pairs = materialize(self.alike(left, signed, "wide", ("digest", "id")))

        def side(wanted: DataFrame, key: str) -> DataFrame:
            if fits(wanted):
                wanted = F.broadcast(wanted)
            found = texts.join(wanted, F.col("_own").eqNullSafe(F.col(f"id_{key}"))).withColumn("_s", self.sets(F.col("_text")))
            return found.where(F.col("_s.digest") == F.col(f"digest_{key}")).withColumn(f"_{key}", F.col("_s.shingles"))

        one = side(pairs.select("a", "digest_a", "id_a", "b"), "a").select("a", "b", "_a")
        both = one.join(side(pairs.select("b", "digest_b", "id_b").distinct(), "b").select("b", "_b"), "b")
        shared = F.size(F.array_intersect("_a", "_b"))
        enough = shared * (100 + self.percent) >= (F.size("_a") + F.size("_b")) * self.percent
        return materialize(both.where(enough).select("a", "b"))

    def links(self, classes: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
        """Links (``a, b``) between classes that connect all classes that any links connect.

        A group is named by the smallest key of its classes, ``r``.
        """
        groups = classes.groupBy("g").agg(F.min("key").alias("r"), F.count(F.lit(1)).alias("size"))
        first = signed.join(groups.select("r", "size"), F.col("key") == F.col("r"))
        held = materialize(self._with_partners(first.select("r", "n", "size", "common", "rare", F.posexplode("prefix").alias("pos", "token"))))
        members = classes.join(groups.where("size > 1"), "g").select("key", "r", F.col("key").alias("root"))
        members = materialize(members)
        total = classes.count()
        held = held.withColumn("root", F.when(F.col("size") == 1, F.col("r")))
        links, left = None, None
        for attempt in range(64):
            new = self.verified(self._stars(held, members, attempt), texts, classes, signed)
            links = new if links is None else links.unionByName(new)
            held, members = self._apart(held, members, components(links))
            before, left = left, self._pairs(held, "token", "size") + self._pairs(members, "r", F.lit(1))
            if left <= PAIRS_PER_CLASS * total or before is not None and left > 0.8 * before:
                break
        return links.unionByName(self.verified(self._expanded(held, members, classes), texts, classes, signed))

    def _with_partners(self, tokens: DataFrame) -> DataFrame:
        """Prefix shingles of groups that share them with a class of similar size.

        If any holder of a shingle is of similar size, the next smaller or larger one is.  Very common shingles are
        sure to have several holders; they stay without a look and are spread over all tasks.
        """
        spread = F.when(F.col("pos") >= F.col("rare"), F.col("r"))
        by_size = Window.partitionBy("token", "spread").orderBy("n")
        smaller, larger = F.lag("n").over(by_size), F.lead("n").over(by_size)
        similar = (smaller * 100 >= F.col("n") * self.percent) | (F.col("n") * 100 >= larger * self.percent)
        partner = F.col("spread").isNotNull() | (F.col("size") > 1) | F.coalesce(similar, F.lit(False))
        plain = [c for c in tokens.columns if c != "rare"]
        return tokens.select(*plain, spread.alias("spread")).select("*", partner.alias("partner")).where("partner").select(*plain)

    def _stars(self, held: DataFrame, members: DataFrame, attempt: int) -> DataFrame:
        """One candidate for each group and shingle, the shingle's pivot, and one for each class of a larger group."""
        # edited copies have rare shingles of their own, their original has not: it links to most of them
        rank = F.xxhash64("r", F.lit(attempt)) if attempt else F.col("common")
        pivots = held.groupBy("token").agg(F.max(F.struct(rank.alias("rank"), "r", "n", "root", "pos")).alias("p"))
        apart = F.coalesce(F.col("root") != F.col("p.root"), F.lit(True)) & (F.col("r") != F.col("p.r"))
        possible = self.possible(*map(F.col, ("n", "pos", "p.n", "p.pos")))
        between = held.join(pivots, "token").where(apart & possible).select(F.col("r").alias("a"), F.col("p.r").alias("b"))
        middle = members.groupBy("r").agg(F.max(F.struct(F.xxhash64("key", F.lit(attempt)), "key", "root")).alias("p"))
        within = members.join(middle, "r").where(F.col("root") != F.col("p.root")).select(F.col("key").alias("a"), F.col("p.key").alias("b"))
        return between.unionByName(within).distinct().withColumn("marked", F.lit(False))

    def _apart(self, held: DataFrame, members: DataFrame, roots: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Holders of the shingles that still occur in more than one component, and the classes of larger groups.

        Both get their ``root``; that of a group is null if its classes lie in several components.
        """
        members = materialize(
            members.drop("root").join(roots, F.col("key") == F.col("node"), "left").select("key", "r", F.coalesce("root", "key").alias("root"))
        )
        low, high = F.min("root"), F.max("root")
        larger = members.groupBy(F.col("r").alias("node")).agg(F.when(low == high, low).alias("root"))
        known = roots.join(larger, "node", "left_anti").unionByName(larger)
        root = F.when(F.col("node").isNull(), F.col("r")).otherwise(F.col("_root")).alias("root")
        plain = held.drop("root")
        rooted = plain.join(known.withColumnRenamed("root", "_root"), F.col("r") == F.col("node"), "left").select(*plain.columns, root)
        several = rooted.groupBy("token").agg(low.alias("low"), high.alias("high"), F.count("root").alias("settled"), F.count(F.lit(1)).alias("n_all"))
        several = several.where("low != high OR settled < n_all")
        return materialize(rooted.join(several.select("token"), "token")), members

    def _pairs(self, rows: DataFrame, shared: str, size: str | Column) -> int:
        """How many pairs of classes share a value of the column but no component."""
        own = rows.groupBy(shared, F.coalesce("root", "r").alias("root")).agg(F.sum(size).cast("double").alias("n"))
        sums = own.groupBy(shared).agg(F.sum("n").alias("s"), F.sum(F.col("n") * F.col("n")).alias("q"))
        return int(sums.agg(F.sum(F.col("s") * F.col("s") - F.col("q"))).first()[0] or 0) // 2

    def _expanded(self, held: DataFrame, members: DataFrame, classes: DataFrame) -> DataFrame:
        """Pairs of classes from different components that could still link.

        Pairs are made and filtered as pairs of groups.  Then the groups of several classes are expanded, which have
        no marks of their own.
        """
        marks = classes.select(F.col("key").alias("r"), "marks")
        known = held.join(marks, "r").withColumn("marks", F.when(F.col("size") == 1, F.col("marks")))
        tokens = materialize(known.select("token", "r", "n", "pos", "root", "marks"))
        a, b = (tokens.select("token", *(F.col(c).alias(f"{c}_{s}") for c in ("r", "n", "pos", "root", "marks"))) for s in "ab")
        apart = F.coalesce(F.col("root_a") != F.col("root_b"), F.lit(True))
        order = (F.col("r_a") < F.col("r_b")) | (F.col("r_a") == F.col("r_b")) & F.col("root_a").isNull()
        possible = self.possible(*map(F.col, ("n_a", "pos_a", "n_b", "pos_b")))
        pairs = a.join(b, "token").where(order & apart & possible & self._close("marks")).select("r_a", "root_a", "r_b", "root_b").distinct()
        one, two = (members.select(F.col("r").alias(f"r_{s}"), F.col("key").alias(s), F.col("root").alias(f"own_{s}")) for s in "ab")
        ends = [F.coalesce(s, f"r_{s}").alias(s) for s in "ab"]
        roots = [F.coalesce(f"own_{s}", f"root_{s}").alias(f"root_{s}") for s in "ab"]
        marked = (F.col("own_a").isNull() & F.col("own_b").isNull()).alias("marked")
        both = pairs.join(one, "r_a", "left").join(two, "r_b", "left").select("r_a", "r_b", *ends, *roots, marked)
        return both.where("root_a != root_b AND (r_a != r_b OR a < b)").select("a", "b", "marked")

    def components(self, docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
        """``id, n_shingles, component_id`` of every row: the smallest id that links lead to.

        Texts without words link with nothing.
        """
        signed = materialize(self.signed(docs.select(id_col, text), text).select(F.col(id_col).alias("id"), "_set.*", F.monotonically_increasing_id().alias("key")))
        same = [F.first(c).alias(c) for c in ("n", "g", "marks")]
        classes = signed.where("n > 0").groupBy("digest").agg(F.min("key").alias("key"), F.min("id").alias("id"), *same)
        classes = materialize(classes)
        roots = components(self.links(classes, signed, docs.select(F.col(id_col).alias("_own"), F.col(text).alias("_text"))))
        rooted = classes.join(roots, F.col("key") == F.col("node"), "left").select("digest", "id", F.coalesce("root", "key").alias("root"))
        least = rooted.groupBy("root").agg(F.min("id").alias("least"))
        named = rooted.join(least, "root").select(F.col("digest").alias("_digest"), "least")
        joined = signed.select("id", "n", "digest").join(named, F.col("digest") == F.col("_digest"), "left")
        return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))

    def one_of_each(self, docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
        """The rows of ``docs`` without near copies: of each component, the row of the smallest id stays.

        Rows count one by one, whatever their ids: ids may repeat or be null, and a null id comes last.
        """
        # stored, so that each row keeps its key however often the rows are read; packed, so that no column clashes
        rows = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("_row")))
        known = self.components(rows.select("_row", F.col("doc")[text].alias("_text")), "_row", "_text")
        known = materialize(known.select(F.col("_row").alias("_member"), F.col("component_id").alias("_component")))
        members = known.join(rows.select("_row", F.col("doc")[id_col].alias("_id")), F.col("_member") == F.col("_row"))
        first = members.groupBy("_component").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_member")).alias("f"))
        copies = known.select("_member").join(first.select(F.col("f._member").alias("_first")), F.col("_member") == F.col("_first"), "left_anti")
        copies = materialize(copies)
        if fits(copies):  # else the planner may move all texts to drop a few
            copies = F.broadcast(copies)
        return rows.join(copies, F.col("_row") == F.col("_member"), "left_anti").select("doc.*")
