"""Periodic runs, sharding and hard negatives against brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexistat.llm import negatives, queries, runs, sharding
from lexistat.llm.text import word_hashes


def brute_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            n = end - i + q
            own = words[i : i + n]
            if n >= max(6, 4 * q) and not any(own[d:] == own[:-d] for d in range(1, q)):
                found.append((i, n, q))
            i = end + 1
    return sorted(found)


def test_runs_equal_brute_force():
    rng = random.Random(4)
    texts = []
    for _ in range(400):
        words = rng.choices([str(k) for k in range(rng.choice([1, 2, 2, 3, 40]))], k=rng.randrange(300))
        for _ in range(rng.randrange(4)):
            start, period = rng.randrange(len(words) + 1), rng.randrange(1, 60)
            for i in range(start + period, min(len(words), start + period * rng.randrange(3, 9))):
                words[i] = words[i - period]
        texts.append(words)
    assert runs.find_runs([word_hashes(words) for words in texts]) == [brute_runs(words) for words in texts]
    long = [str(k % 5000) for k in range(30_000)]
    assert runs.find_runs([word_hashes(long)]) == [[(0, 30_000, 5000)]]


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n", "a a a a a a", "x y é é é é é é\tz", "a b " * 5 + "c", "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = docs.select("doc_id", runs.periodic_runs(F.col("text")).alias("r")).orderBy("doc_id").collect()
    assert [[tuple(run) for run in row.r.runs] for row in found] == [[], [], [], [(0, 6, 1)], [(1, 6, 1)], [(0, 10, 2)], []]
    assert [row.r.collapsed for row in found] == ["", "", "", "a", "x y é z", "a b c", texts[-1]]
    digests = queries.run_digests(docs).orderBy("doc_id").collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in digests][3:5] == [(1, 0, 6, 1, 6000), (1, 1, 6, 1, 6000)]
    assert digests[0].start is None and digests[0].runs_sha256 == digests[1].runs_sha256 is not None
    assert queries.run_digests(docs.limit(0)).count() == 0


def mixed_rows(spark):
    """A source with a third of the rows, one without a name, single rows, repeated rows and clashing columns."""
    sources = ["hot"] * 300 + [None] * 100 + [f"s{k % 7}" for k in range(350)] + [f"one{k}" for k in range(150)]
    rows = [(None if i % 90 == 0 else i, source, "clash", -1) for i, source in enumerate(sources)] + [(5, "hot", "again", -1)] * 3
    return spark.createDataFrame(rows, "doc_id long, source string, draw string, slot int").repartition(5)


def test_every_shard_has_the_mixture(spark):
    rows = mixed_rows(spark)
    dealt = sharding.interleaved(rows, 10)
    found = dealt.collect()
    assert dealt.columns == ["doc_id", "source", "draw", "shard", "slot"] and len(found) == rows.count()
    assert Counter((r.doc_id, r.source, r.draw) for r in found) == Counter((r.doc_id, r.source, r.draw) for r in rows.collect())
    slots = {k: sorted(r.slot for r in found if r.shard == k) for k in range(10)}
    assert all(slots[k] == list(range(len(slots[k]))) for k in slots) and {len(s) for s in slots.values()} == {90, 91}
    parts = Counter((r.source, r.shard) for r in found)
    for source, n in Counter(r.source for r in found).items():
        assert all(abs(parts[source, k] - n / 10) < 3 + n / 100 for k in range(10))
    assert len({r.shard for r in found if (r.source or "").startswith("one")}) == 10


def test_shards_follow_the_seed_and_not_the_partitions(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), (F.col("id") % 3).alias("source"))
    shards = [{tuple(r) for r in sharding.interleaved(rows.repartition(n), 7, seed=seed).collect()} for n, seed in ((2, 1), (9, 1), (9, 2))]
    assert shards[0] == shards[1] != shards[2]
    assert sharding.interleaved(rows.limit(0), 7).count() == 0
    assert {r.shard for r in sharding.interleaved(rows.limit(2), 7).collect()} == {0, 3}
    with pytest.raises(ValueError, match="at least one"):
        sharding.interleaved(rows, 0)


def test_written_shards_hold_their_rows_in_order(spark, out_dir):
    docs = mixed_rows(spark).withColumn("text", F.repeat("source", 3))
    sharding.write_shards(docs, f"{out_dir}/shards", 4)
    read = spark.read.parquet(f"{out_dir}/shards")
    assert read.count() == docs.count() and read.where("shard = 2").agg(F.max("slot")).first()[0] == read.where("shard = 2").count() - 1
    files = sorted(read.where("shard = 1").inputFiles())
    slots = [r.slot for f in files if "shard=1" in f for r in spark.read.parquet(f).collect()]
    assert slots == list(range(len(slots)))


def brute_negatives(ids, labels, vectors, every):
    found = []
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fitting = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            found += [(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fitting, 1)]
    return sorted(tuple(map(int, row)) for row in found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 40)
    monkeypatch.setattr(negatives, "BLOCK", 25)
    rng = np.random.default_rng(3)
    # clusters of whole numbers with many ties, and one vector that a third of the rows share
    vectors = np.round(rng.normal(0, 40, (30, 3))[rng.integers(0, 30, 900)] + rng.normal(0, 3, (900, 3)))
    vectors[::3] = [30, 5, -9]
    labels, ids = rng.integers(0, 4, 900), np.arange(900)
    rows = [(int(i), int(n), v.tolist()) for i, n, v in zip(ids, labels, vectors, strict=True)]
    # rows that take no part
    rows += [(1000, None, [1.0, 2.0, 3.0]), (1020, 1, None), (1040, 1, [1.0, None, 3.0]), (None, 1, [9.0] * 3), (1060, 2, [math.inf, 0.0, 0.0]),
             (1080, 2, [math.nan, 0.0, 0.0]), (1100, 2, [1.0])]
    df = spark.createDataFrame(rows, "id long, label int, vector array<double>").withColumn("member", F.lit("clash"))
    found = negatives.hard_negatives(df, F.col("id") % 20 == 0)
    assert sorted(tuple(map(int, r)) for r in found.collect()) == brute_negatives(ids, labels, vectors, 20)
    assert negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_the_tree_leaves_out_subtrees_that_cannot_hold_wanted_rows(monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 50)
    rng = np.random.default_rng(5)
    points = rng.normal(0, 10, (40, 4))[rng.integers(0, 40, 4000)] + rng.normal(0, 0.1, (4000, 4))
    tree = negatives.Tree(float((points**2).sum(1).max()), 1.0, np.arange(4000), np.zeros(4000), points)
    leaves, lifted = tree.leaf_of(points), tree.lifted(points)
    for leaf, path in tree.paths().items():
        for number, child in path:
            away, node = negatives._distances(lifted[leaves == leaf], tree.nodes[number].points), tree.nodes[number]
            node.low[:, child], node.high[:, child] = np.minimum(node.low[:, child], away.min(0)), np.maximum(node.high[:, child], away.max(0))
    scores = points[:50] @ points.T
    highs = np.sort(scores, axis=1)[:, -1:]
    who, reached = tree.reached(points[:50], 0.98 * highs, highs)
    pairs = set(zip(who.tolist(), reached.tolist(), strict=True))
    assert {(a, int(leaves[i])) for a, i in zip(*np.nonzero(scores >= 0.98 * highs), strict=True)} <= pairs
    assert len(pairs) < 0.3 * 50 * tree.leaves
