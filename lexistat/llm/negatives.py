"""Mine hard negatives: rows of another label that are nearly as similar to an anchor as its positives.

Similarity is the inner product.  With one more component, which fills every vector up to the length of the
longest, the rows with the highest products are the nearest ones, so an index for distances applies.

The index is a multiway hyperplane tree.  A node has a few split points, and each row goes to the child of the
nearest one.  The node keeps the smallest and largest distance from every split point to the rows of
every child.  A search asks for rows whose distance from the anchor lies in a window, a ring
around it.  The distances from the anchor to the split points and the kept ranges tell which children
cannot hold such rows; all others are searched, and their leaves are compared row by row.  So results are exact.

Split points come from a sample of at most about ``SAMPLE`` rows, while every row is indexed and widens the ranges.
The sample also shows how near the wanted rows must be at least, which narrows the windows.
Rows of a leaf are dealt to blocks of bounded size, so copies of one vector never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexistat.session import materialize

# Rows that the split points are chosen from, about.
SAMPLE = 10_000
# Split points of a node, and rows of a leaf that is not split further.
FAN, LEAF = 8, 2_000
# Rows of a leaf that are compared at a time.
BLOCK = 4_000
# Anchors that are compared at a time.
ANCHORS = 256

MEMBERS = "leaf int, block int, asks boolean, member long, id long, label long, vector array<double>, lows array<double>, highs array<double>"
FOUND = "member long, range int, id long, score double"


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """Split points, the child of each (a node, or a leaf as ``-1 - leaf``) and the ranges ``[point, child]``."""

    points: np.ndarray
    children: list[int]
    low: np.ndarray
    high: np.ndarray


@dataclass
class Tree:
    """The index without its rows; small enough to be sent to every task.

    ``longest`` is the squared length of the longest vector, ``weight`` the number of rows that a row of the sample stands for.
    """

    longest: float
    weight: float
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    nodes: list[Node] = field(default_factory=list)
    leaves: int = 0

    def __post_init__(self):
        self.root = self._grown(self.lifted(self.vectors), np.random.default_rng(0))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with the component that makes them all equally long."""
        return np.c_[vectors, np.sqrt(np.maximum(self.longest - (vectors * vectors).sum(1), 0))]

    def _grown(self, points: np.ndarray, rng: np.random.Generator) -> int:
        if len(points) * self.weight > LEAF and len(points) >= 4 * FAN:
            split = self._spread(points, rng)
            nearest = _distances(points, split).argmin(1)
            if len(split) > 1 and np.bincount(nearest).max() < len(points):
                number, empty = len(self.nodes), np.full((len(split), len(split)), np.inf)
                self.nodes.append(Node(split, [], empty, -empty))
                self.nodes[number].children = [self._grown(points[nearest == k], rng) for k in range(len(split))]
                return number
        self.leaves += 1
        return -self.leaves

    def _spread(self, points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Up to ``FAN`` different points that lie far apart, from a few times as many drawn at random."""
        drawn = points[rng.permutation(len(points))[: 4 * FAN]]
        chosen, away = [0], _distances(drawn, drawn[:1])[:, 0]
        while len(chosen) < FAN and away.max() > 1e-6 * (1 + self.longest**0.5):
            chosen.append(int(away.argmax()))
            away = np.minimum(away, _distances(drawn, drawn[chosen[-1:]])[:, 0])
        return drawn[chosen]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        points, found = self.lifted(vectors), np.zeros(len(vectors), np.int32)
        waiting = [(self.root, np.arange(len(points)))]
        while waiting:
            number, rows = waiting.pop()
            if number < 0:
                found[rows] = -1 - number
            elif len(rows):
                nearest = _distances(points[rows], self.nodes[number].points).argmin(1)
                waiting += [(child, rows[nearest == k]) for k, child in enumerate(self.nodes[number].children)]
        return found

    def paths(self) -> dict[int, list[tuple[int, int]]]:
        """For each leaf, the nodes above it and the child that it hangs on."""
        found, waiting = {}, [(self.root, [])]
        while waiting:
            number, path = waiting.pop()
            if number < 0:
                found[-1 - number] = path
            else:
                waiting += [(child, [*path, (number, k)]) for k, child in enumerate(self.nodes[number].children)]
        return found

    def narrowed(self, asked: "Asked", same: bool, k: int) -> np.ndarray:
        """Lower bounds of the windows, raised to the ``k``-th best fitting score within the sample."""
        scores = asked.vectors @ self.vectors.T
        fits = ((asked.labels[:, None] == self.labels) == same) & (asked.ids[:, None] != self.ids)
        lows = asked.lows.copy()
        for w in range(lows.shape[1]):
            inside = fits & (scores >= lows[:, w, None]) & (scores <= asked.highs[:, w, None])
            if inside.shape[1] >= k:
                best = np.partition(np.where(inside, scores, -np.inf), -k, axis=1)[:, -k]
                lows[:, w] = np.maximum(lows[:, w], best)
        return lows

    def reached(self, vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an anchor and a leaf that may hold rows with scores in one of the anchor's windows."""
        anchors = np.c_[vectors, np.zeros(len(vectors))]
        squares = (vectors * vectors).sum(1)[:, None] + self.longest
        slack = 1e-6 * (1 + squares**0.5)
        inner = np.sqrt(np.maximum(squares - 2 * highs, 0)) - slack
        outer = np.sqrt(np.maximum(squares - 2 * lows, 0)) + slack
        outer[lows > highs] = -np.inf
        pairs, waiting = [], [(self.root, np.flatnonzero((lows <= highs).any(1)))]
        while waiting:
            number, who = waiting.pop()
            if number < 0:
                pairs.append((who, np.full(len(who), -1 - number)))
            elif len(who):
                node = self.nodes[number]
                away = _distances(anchors[who], node.points)[:, :, None]
                nearest = np.maximum(away - node.high, node.low - away).max(1)
                farthest = (away + node.high).min(1)
                rings = (nearest[:, :, None] <= outer[who][:, None]) & (farthest[:, :, None] >= inner[who][:, None])
                waiting += [(child, who[rings[:, k].any(1)]) for k, child in enumerate(node.children)]
        who, leaf = (np.concatenate([p[n] for p in pairs] or [np.empty(0, np.int64)]) for n in (0, 1))
        return who, leaf


class Asked:
    """A batch of anchors with their windows of scores; missing windows are empty."""

    def __init__(self, batch: pa.RecordBatch, size: int):
        self.members, self.ids, self.labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("member", "id", "label"))
        self.vectors = _matrix(batch.column("vector"), size)
        lows, highs = batch.column("lows").to_pylist(), batch.column("highs").to_pylist()
        widest = max(map(len, lows), default=0)
        self.lows, self.highs = np.full((len(lows), widest), np.inf), np.full((len(lows), widest), -np.inf)
        for n, (low, high) in enumerate(zip(lows, highs, strict=True)):
            self.lows[n, : len(low)], self.highs[n, : len(high)] = low, high


def _ranges(stored: DataFrame, tree: Tree) -> np.ndarray:
    """Let every row widen the ranges of ``tree``; returns the number of rows of each leaf."""
    shared = stored.sparkSession.sparkContext.broadcast(tree)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = shared.value, {}
        for batch in batches:
            leaves, points = batch.column(0).to_numpy(), known.lifted(_matrix(batch.column(1), known.vectors.shape[1]))
            for leaf, path in known.paths().items():
                rows = points[leaves == leaf]
                if len(rows):
                    found[-1 - leaf, 0, 0] = (0.0, 0.0, len(rows) + found.get((-1 - leaf, 0, 0), (0, 0, 0))[2])
                    for number, child in path:
                        away = _distances(rows, known.nodes[number].points)
                        for point, (low, high) in enumerate(zip(away.min(0).tolist(), away.max(0).tolist(), strict=True)):
                            old = found.get((number, child, point), (np.inf, -np.inf))
                            found[number, child, point] = (min(low, old[0]), max(high, old[1]), 0)
        rows = [dict(zip(("node", "child", "point", "low", "high", "n"), (*key, *value), strict=True)) for key, value in found.items()]
        kinds = [(c, pa.int32()) for c in ("node", "child", "point")] + [("low", pa.float64()), ("high", pa.float64()), ("n", pa.int64())]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    parts = stored.select("leaf", "vector").mapInArrow(measure, "node int, child int, point int, low double, high double, n long")
    whole = parts.groupBy("node", "child", "point").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
    sizes = np.zeros(tree.leaves, np.int64)
    for r in whole.collect():  # a few numbers for each split point of the tree
        if r["node"] < 0:
            sizes[-1 - r["node"]] = r["n"]
        else:
            node = tree.nodes[r["node"]]
            node.low[r["point"], r["child"]], node.high[r["point"], r["child"]] = r["low"], r["high"]
    return sizes


def _best(rows: pa.Table, asked: Asked, same: bool, k: int, size: int) -> pa.RecordBatch:
    """The ``k`` best rows for each window of each anchor, ties by the smaller id."""
    ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
    order = np.argsort(ids, kind="stable")
    ids, labels, vectors = ids[order], labels[order], _matrix(rows.column("vector").combine_chunks(), size)[order]
    found = []
    scores = asked.vectors @ vectors.T
    fits = ((asked.labels[:, None] == labels) == same) & (asked.ids[:, None] != ids) & (scores >= asked.lows.min(1, initial=np.inf)[:, None])
    for n, row in enumerate(scores):
        at = np.flatnonzero(fits[n])
        at = at[np.argsort(-row[at], kind="stable")]
        ranked = row[at]
        for w, (low, high) in enumerate(zip(asked.lows[n], asked.highs[n], strict=True)):
            first = int(np.searchsorted(-ranked, -high))
            last = min(first + k, int(np.searchsorted(-ranked, -low, "right")))
            found += [(asked.members[n], w, ids[i], row[i]) for i in at[first:last]]
    columns = zip(*found, strict=True) if found else [[]] * 4
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["member", "range", "id", "score"])


def _search(stored: DataFrame, tree: Tree, sizes: np.ndarray, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each window (``lows``, ``highs``) of each anchor: ``member, range, place, id, score``.

    ``same`` asks for rows of the anchor's label, else for all others.  Rows with the anchor's own id never count.
    """
    shared, size = stored.sparkSession.sparkContext.broadcast(tree), tree.vectors.shape[1]
    blocks = np.maximum(1, -(-sizes // BLOCK)).astype(int)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ANCHORS):
                batch = whole.slice(at, ANCHORS)
                asked = Asked(batch, size)
                lows = shared.value.narrowed(asked, same, k)
                who, leaf = shared.value.reached(asked.vectors, lows, asked.highs)
                copies = np.repeat(np.arange(len(who)), blocks[leaf])
                block = np.arange(len(copies)) - np.repeat(np.cumsum(blocks[leaf]) - blocks[leaf], blocks[leaf])
                narrow = pa.array(list(lows), pa.list_(pa.float64())).take(pa.array(who[copies]))
                wide = pa.array(list(asked.highs), pa.list_(pa.float64())).take(pa.array(who[copies]))
                own = [batch.column(c).take(pa.array(who[copies])) for c in ("member", "id", "label", "vector")]
                place = [pa.array(leaf[copies].astype(np.int32)), pa.array(block.astype(np.int32)), pa.array(np.ones(len(copies), bool))]
                yield pa.RecordBatch.from_arrays([*place, *own, narrow, wide], [part.split()[0] for part in MEMBERS.split(", ")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reads the rows of a block and then, one batch after another, the anchors that ask for it."""
        key, held = None, []
        for batch in batches:
            marks = np.c_[batch.column("leaf").to_numpy(), batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)]
            cuts = np.flatnonzero(np.r_[True, (marks[1:] != marks[:-1]).any(1), True])
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                part, place = batch.slice(start, end - start), tuple(marks[start, :2])
                if not marks[start, 2]:
                    key, held = place, [*(held if key == place else []), part]
                elif key == place:
                    held = [pa.Table.from_batches(held).combine_chunks().to_batches()[0]] if len(held) > 1 else held
                    for at in range(0, part.num_rows, ANCHORS):
                        yield _best(pa.Table.from_batches(held), Asked(part.slice(at, ANCHORS), size), same, k, size)

    none = F.lit(None).cast("array<double>")
    block = F.pmod(F.xxhash64("member"), F.get(F.lit(blocks.tolist()), F.col("leaf"))).cast("int").alias("block")
    rows = stored.select("leaf", block, F.lit(False).alias("asks"), "member", "id", "label", "vector", none.alias("lows"), none.alias("highs"))
    both = rows.unionByName(anchors.mapInArrow(ask, MEMBERS))
    met = both.repartition("leaf", "block").sortWithinPartitions("leaf", "block", "asks").mapInArrow(compare, FOUND)
    order = Window.partitionBy("member", "range").orderBy(F.desc("score"), "id")
    return met.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(
    rows: DataFrame, anchors: Column, id_col: str = "id", label: str = "label", vector: str = "vector",
    positives: int = 5, negatives: int = 5, percent: int = 80,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that fulfil ``anchors``.

    An anchor's positives are the ``positives`` rows of its label with the highest scores.  For each of them, the
    negatives are the rows of other labels with the highest scores between ``percent`` of the positive's score
    and that score itself.  Ties go to the smaller id, which is an integer; a positive without negatives gives no row.

    Rows take no part if their id, label or vector is null, if a component is null or not finite, or if the vector
    is not as long as most are.  Each of several rows with one id counts, but never as a partner of another.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    given = rows.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.when(F.col(label).isNotNull(), F.xxhash64(label)).alias("label"),
        F.col(vector).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).dropna()
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    facts = given.agg(F.count(F.lit(1)).alias("n"), F.max(squares).alias("longest"), F.mode(F.size("vector")).alias("size")).first()
    size, n = facts["size"] or 0, max(facts["n"], 1)
    given = given.where(F.size("vector") == size)
    drawn = given.select("id", "label", "vector").sample(min(1.0, SAMPLE / n), seed=1).toArrow().combine_chunks()
    ids, labels = (drawn.column(c).to_numpy() for c in ("id", "label"))
    vectors = np.array(drawn.column("vector").to_pylist(), float).reshape(len(ids), size)
    tree = Tree(facts["longest"] or 0.0, max(1.0, n / SAMPLE), ids, labels, vectors)
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    @F.arrow_udf("int")
    def leaf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(shared.value.leaf_of(_matrix(batch, size)))

    stored = materialize(given.withColumn("leaf", leaf("vector")).withColumn("member", F.monotonically_increasing_id()))
    sizes = _ranges(stored, tree)
    asking = stored.where("anchor").select("member", "id", "label", "vector")
    every = asking.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    liked = materialize(_search(stored, tree, sizes, every, True, positives).select("member", "place", "id", "score"))
    own = liked.groupBy("member").agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("p"))
    lows, highs = F.transform("p", lambda p: p.score * percent / 100), F.transform("p", lambda p: p.score)
    windows = asking.join(own, "member").select(*asking.columns, lows.alias("lows"), highs.alias("highs"))
    unlike = _search(stored, tree, sizes, windows, False, negatives)
    partners = liked.select("member", (F.col("place") - 1).alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    found = unlike.select("member", "range", F.col("place").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = found.join(partners, ["member", "range"]).join(asking.select("member", F.col("id").alias("anchor_id")), "member")
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
