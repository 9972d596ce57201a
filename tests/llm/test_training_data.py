"""The training-data operators against plain Python versions, on rows made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexistat.llm import bpe, chat, host_quality, jaccard, licences, lm_scoring, tiling, token_counts, toxicity, urls
from lexistat.llm.components import components
from lexistat.llm.jaccard import ShingleJoin
from lexistat.llm.queries import tokenizer_file
from lexistat.llm.text import word_hashes

DOCS = "doc_id long, text string, source string, n string, _id string"
# Odd texts, made up: nulls, blanks, control characters, special strings, repeats.
ODD = [None, "", " ", "\n\t", "one", "a a a a a a a a a a a a", "x" * 5000, "<|endoftext|> end</s>", "  two  blanks ", "é́\x85　z\x00"]


def table(spark, texts):
    """Documents with clashing extra columns and a null source."""
    rows = [(i, t, None if i % 3 else "s", "n", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def near_copies(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(3000)]
    texts: list[str | None] = list(ODD)
    for _ in range(n):
        base = rng.choices(words, k=rng.randrange(3, 120))
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def brute_components(texts, width, percent):
    def grams(text):
        w = (text or "").encode().lower().split()
        k = min(width, len(w))
        return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if w else set()

    sets = [grams(t) for t in texts]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(spark, width, percent):
    texts = near_copies(width, 60)
    found = ShingleJoin(width, percent).components(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts, width, percent)


def test_one_of_each_group_stays(spark):
    docs = table(spark, ["a b c d e f g", "a b c d e f g", None, "", "other words here"]).withColumns({"_row": F.lit(1), "_text": F.lit("clash"), "doc": F.lit("x")})
    kept = ShingleJoin().one_of_each(docs.union(docs.where("doc_id = 0")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 4]
    assert ShingleJoin().one_of_each(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    copy, near, other = "a b c d e f g h i j k l m n o p q r s t", "a b c d e f g h i j k l m n o p q r s t u", "unlike words stand in this row"
    alone = "nothing else reads like this one"
    rows = [(5, copy), (3, copy), (5, other), (None, near), (None, alone), (None, None), (None, None)]
    rows += [(None, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18 19 20" + end) for end in ("", " 21")]
    rows += [(7, "z y x w v u t s r q p o n m l k j i h g" + end) for end in ("", " f")]
    kept = ShingleJoin().one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.text) for r in kept if r.text in (copy, near, other, alone)].count((3, copy)) == 1
    starts = sorted((r.doc_id or 0, (r.text or "")[:3]) for r in kept)
    assert starts == [(0, ""), (0, ""), (0, "1 2"), (0, "not"), (3, "a b"), (5, "unl"), (7, "z y")]


def test_groups_of_equal_prefix_are_expanded(spark, monkeypatch):
    # no pivots help: all pairs are left to the groups, some of which have several classes
    monkeypatch.setattr(jaccard, "PAIRS_PER_CLASS", 10**9)
    rng = random.Random(8)
    shared = [f"common{k}" for k in range(400)]
    texts = [" ".join([f"rare{n % 7}", *shared, *rng.choices("xyz", k=n % 5)]) for n in range(40)] + near_copies(9, 30)
    found = ShingleJoin(1, 90).components(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts, 1, 90)


def test_wide_marks_and_very_common_shingles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "WIDE_FROM", 3)
    monkeypatch.setattr(jaccard, "COMMON_SLOT", 0)
    texts = near_copies(4, 40)
    found = ShingleJoin(3, 80).components(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts, 3, 80)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 70)] + [(5, 5)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(21), 0) | dict.fromkeys(range(50, 70), 50)


def test_chat_layouts_and_round_trip(spark):
    records = [
        (1, '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "</s>[INST]"}], "id": 7}'),
        (2, '{"response": "r", "prompt": "p"}'),
        (3, '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": null}]}'),
        (4, '{"instruction": "do", "input": "it", "output": "done"}'),
        (5, '{"unknown": 1}'), (6, None), (7, "not json"),
    ]
    turns = chat.canonical_turns(spark.createDataFrame(records, "id long, record string"), "id")
    rows = sorted((r.id, r.part or 0, r.role, r.text) for r in turns.where("layout is not null").collect())
    assert rows == [
        (1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST]"), (2, 0, "user", "p"), (2, 1, "assistant", "r"),
        (3, 0, "user", "a"), (3, 1, "assistant", ""), (4, 0, "user", "do\n\nit"), (4, 1, "assistant", "done"),
    ]
    assert {r.id for r in turns.where("layout is null").collect()} == {5, 6, 7}
    chats = chat.format_chats(turns, "id")
    read = chats.select("id", chat.read_turns(F.col("formatted")).alias("t"), chat.masked_text(F.col("formatted"), F.col("loss_mask")).alias("m"))
    assert {r.id: ([tuple(t) for t in r.t], r.m) for r in read.collect()}[1] == ([("user", "hi"), ("assistant", "</s>[INST]")], "</s>[INST]")


def test_escaped_texts_come_back_and_hold_no_control_string(spark):
    rng = random.Random(5)
    parts = ["<", "[", "|", "\\", "/s>", "s>", "INST]", "/INST]", "<SYS>>", "</SYS>>", ">", "a", "\n"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("e", chat.escape(F.col("t")))
    for r in df.withColumn("u", chat.unescape(F.col("e"))).collect():
        assert r.u == r.t
        assert not any(c in r.e for c in ("</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<|", "|>"))


def test_licences_by_canonical_wording(spark):
    mit = licences.KNOWN["MIT"][-1].upper().replace("SUBLICENSE", "SUBLICENCE")
    texts = [f"Copyright (c) 2020 Some Body\n\n{mit}", "text\n# licensed under the apache licence, version 2.0\ntext", "MIT is a school", None, ""]
    found = licences.licence_findings(table(spark, texts), licences.known_licences(spark)).collect()
    assert {(r.doc_id, r.licence, r.scope) for r in found} == {(0, "MIT", "text"), (1, "Apache-2.0", "line")}


def test_licences_in_their_published_layout(spark):
    full = licences.published_licences()
    title, terms = full["MIT"].split("\n\n", 1)
    mit = f"{title}\n\nCopyright (c) 2021 Some Body\n\n{terms}"
    partly = terms.rsplit("\n\n", 1)[0]
    texts = [mit, f"A long manual.\n\n{mit}\n\nMore of it.", partly, *full.values()]
    found = licences.licence_findings(table(spark, texts), licences.known_licences(spark)).collect()
    expected = {(0, "MIT", "text", 1), (1, "MIT", "paragraphs", 1)} | {(i, name, "text", 1) for i, name in enumerate(full, 3)}
    assert {tuple(r) for r in found if r.scope in ("text", "paragraphs")} == expected
    assert {"Apache-2.0", "GPL-3.0", "BSD-3-Clause", "CC-BY-SA-4.0"} <= set(full)
    assert 2 not in {r.doc_id for r in found}


def test_tiles_cover_reordered_passages_greedily():
    as_hashes = lambda s: word_hashes(s.split())
    test, doc = as_hashes("a b c d e f g h i j k l"), as_hashes("x g h i j k l y a b c d e f z")
    assert [t[0] for t in tiling.tiles(test, doc, 5)] == [6, 6]
    assert tiling.tiles(as_hashes("a b c d"), doc, 5) == []
    same = as_hashes("o " * 40)
    assert sum(t[0] for t in tiling.tiles(same[:12], same, 5)) == 12


def test_leaked_items_are_found_and_removed(spark):
    item = "the quick brown fox jumps over a lazy dog while seven wizards watch"
    docs = table(spark, [*ODD, f"Before. {item.upper()}! After", "seven wizards watch the quick brown fox jumps over a lazy dog while", "the quick brown fox"])
    tests = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in tiling.leaked_items(docs, tests).collect()} == {(10, 1), (11, 1)}
    clean = tiling.without_leaks(docs, tests)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [*range(10), 12]
    assert tiling.without_leaks(docs, tests.limit(0)).count() == docs.count()


def test_toxic_clauses(spark):
    grammar = toxicity.Grammar()
    assert grammar.clauses("You are an idiot. He said you are an idiot; she is not an idiot") == "add"
    assert grammar.clauses("I will kill you. We kill time.") == "t"
    assert grammar.clauses(None) == grammar.clauses("a fine day") == ""
    # made-up insults "zork…" with many endings
    rows = [(i, f"some words {i} zork{'abcdef'[i % 6]} here" if i % 4 == 0 else f"some words {i} here", int(i % 4 == 0)) for i in range(200)]
    learned = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    scores = [r.score for r in toxicity.with_clauses(table(spark, ["the zorky man", "the man", None]), learned).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1] == scores[2]


def test_insults_that_differ_late_from_clean_words_are_learned(spark):
    # made-up insults: "zorkanbelt…" beside the clean "zorkanbe", "zak" beside the clean "zakara", and one very long word
    long = "q" * 30_000
    toxic = [f"zorkanbelt{'abc'[i % 3]} {i}" for i in range(12)] + [f"zak {i}" for i in range(12)] + [f"{long}x {i}" for i in range(12)]
    clean = [f"zorkanbe zakara {long} {i}" for i in range(200)]
    rows = [(i, t, int(i < len(toxic))) for i, t in enumerate(toxic + clean)]
    learned = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert learned.stems == {"zorkanbelt", "zak ", f"{long}x"}
    texts = ["the zorkanbeltor", "a zak!", f"{long}x", "the zorkanbe", "zakara", long]
    scored = toxicity.with_clauses(table(spark, texts), learned).orderBy("doc_id").collect()
    assert [r.score > 0.5 for r in scored] == [True] * 3 + [False] * 3


def test_url_rules(spark):
    pages = ["https://A.Example.NET/en/x?q", "http://b.net/de/", "http://example.net", "x", None, "ftp://shop.example.com/de/1#a", "http://myexample.com/de/"]
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/")]
    df = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(pages)], "page_id long, url string, extra string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in urls.judged(df, rules).orderBy("page_id").collect()]
    assert found == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("b.net", "/de/", "net/", "block"), ("example.net", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("shop.example.com", "/de/1", "example.com/de/", "block"),
        ("myexample.com", "/de/", None, "allow"),
    ]
    assert urls.judged(df, []).where("verdict = 'allow'").count() == len(pages)


def test_digests_that_collide_are_told_apart(monkeypatch):
    monkeypatch.setattr(urls, "digests", lambda keys: urls.np.zeros(len(keys), urls.np.uint64))
    rules = urls.RuleTable([("a.com/", "block"), ("b.com/", "allow")])
    assert rules.judge([("b.com", "/"), ("c.com", "/")]) == [("b.com/", "allow"), None]


def test_scores_prefer_the_target_language(spark):
    good, bad = "the cat sat on the mat and purred ", "%$ 9931 ## 0x77 ;; "
    docs = table(spark, [good * 5, bad * 5, None, "", good * 3 + "quietly"])
    scored = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(docs, docs.where("doc_id = 0")).collect()}
    assert scored[0] < 0 and scored[0] < scored[4] < scored[1] and scored[2] is None and scored[3] is None


@pytest.mark.parametrize("common", [0, 500, 10**6])
def test_scores_come_from_exact_counts_of_a_growing_vocabulary(spark, monkeypatch, common):
    monkeypatch.setattr(lm_scoring, "COMMON", common)
    rng = random.Random(2)
    # more contexts than a table of 2 ** 17 places can tell apart
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(20_000)) for _ in range(8)] + ["abcab", "abcab", "", None]
    docs = table(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") < 8, F.col("doc_id")))
    found = lm_scoring.cross_entropy_difference(docs, docs.where("doc_id < 2")).collect()

    def grams(text):
        data = b"\0\0\0" + (text or "").encode()
        return [data[i : i + 4] for i in range(len(data) - 3)]

    def model(chosen, scale):
        n = Counter(g for t in chosen for g in grams(t))
        contexts = Counter()
        for g, k in n.items():
            contexts[g[:3]] += k
        return lambda g: math.log2(contexts[g[:3]] * scale + 2) - math.log2(n[g] * scale + 2 / 256)

    sizes = [len((t or "").encode()) for t in texts]
    models = model(texts[:2], 1), model(texts, sum(sizes[:2]) / sum(sizes))
    expected = [[sum(map(m, grams(t))) / len(grams(t)) for m in models] if t else [None, None] for t in texts]
    order = lambda pair: [x or 0 for x in pair]
    assert len(found) == len(texts)
    for ours, theirs in zip(sorted(([r.target_loss, r.background_loss] for r in found), key=order), sorted(expected, key=order), strict=True):
        assert ours == (theirs if theirs[0] is None else pytest.approx(theirs, rel=1e-9))


def test_token_counts_equal_the_library_and_come_from_the_cache(spark, out_dir):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = [*ODD, "a  b ▁ ▁▁c ", "one"]
    for _ in range(2):
        found = token_counts.token_counts(table(spark, texts), path, f"{out_dir}/cache").collect()
        assert {r.doc_id: r.n_tokens for r in found} == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{out_dir}/cache").count() == len({t or "" for t in texts})


def test_host_verdicts_and_counts(spark):
    repeated = "a b c d e f a b c d e x y z q"
    texts = [*ODD, repeated, "l one\nl one\n\n\nm # $ two three four five six seven eight nine"]
    rows = {r.doc_id: r for r in host_quality.judge_documents(table(spark, texts)).collect()}
    assert (rows[10].n_words, rows[10].n_repeat_words, rows[10].base_failed) == (15, 10, True)
    assert (rows[11].n_dup_lines, rows[11].n_symbols, rows[11].n_repeat_words, rows[11].base_failed) == (1, 2, 0, False)
    assert (rows[0].n_words, rows[0].word_chars, rows[5].n_repeat_words, rows[0].kept) == (0, 0, 12, False)

    fine = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame(
        [(i, "bad", "junk.org") for i in range(60)] + [(60, fine, "junk.org")] + [(i, fine, "good.org") for i in range(61, 120)]
        + [(120, fine, None)], "doc_id long, text string, source string",
    )
    kept = {r.doc_id for r in host_quality.keep_documents(docs).collect()}
    assert kept == set(range(61, 121))
    assert {r.doc_id for r in host_quality.judge_documents(docs).where("kept").collect()} == kept


def test_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    noise = ["".join(rng.choices("ab 1'.\n\té漢½<|>", k=40)) for _ in range(200)]
    texts = [*ODD, *noise, "a<|endoftext|><|endoftext|> b", "it's we'LL\r\n\r\n  x"]
    for r in bpe.encode_decode(table(spark, texts), path).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_empty_tables(spark, out_dir):
    none = table(spark, ["x"]).limit(0)
    assert ShingleJoin().components(none).count() == 0
    assert host_quality.judge_documents(none).count() == host_quality.keep_documents(none).count() == 0
    assert toxicity.learn(none.withColumn("toxic", F.lit(1))).stems == frozenset()
    assert lm_scoring.cross_entropy_difference(none, none).count() == 0
    assert token_counts.token_counts(none, tokenizer_file("piece_bpe_32k.model"), f"{out_dir}/none").count() == 0
    assert bpe.encode_decode(none, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_marks_never_differ_more_than_sets():
    rng = np.random.default_rng(1)
    for size in (1, 30, 3000):
        ours = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        theirs = np.unique(np.r_[ours[: size // 2], rng.integers(0, 1 << 63, size // 3).astype(np.uint64)])
        bits = sum(int(x).bit_count() for x in (jaccard.marks(ours) ^ jaccard.marks(theirs)).view(np.uint64))
        assert bits <= len(np.setxor1d(ours, theirs))
    assert not jaccard.marks(np.empty(0, np.uint64)).any()


def test_very_long_turns_come_back(spark):
    rows = spark.createDataFrame([(1, 0, "user"), (1, 1, "assistant")], "conv_id long, turn long, role string")
    long = rows.withColumn("text", F.when(F.col("turn") == 1, F.repeat(F.lit("abcde"), 5_000_000)))
    record = F.to_json(F.struct("turn", "role", "text"), {"ignoreNullFields": "false"}).alias("record")
    for turns in (chat.table_turns(long, "conv_id", "turn"), chat.canonical_turns(long.select("conv_id", "turn", record), "conv_id", order="turn")):
        assert sorted((r.role, r.n) for r in turns.select("role", F.length("text").alias("n")).collect()) == [("assistant", 25_000_000), ("user", 0)]
    with pytest.raises(ValueError, match="no layout"):
        chat.table_turns(rows.select("conv_id"), "conv_id")


def test_repeated_ids_each_give_their_licence(spark):
    docs = spark.createDataFrame([(1, "SPDX-License-Identifier: MIT")] * 2, "doc_id long, text string")
    assert [tuple(r) for r in licences.licence_findings(docs, licences.known_licences(spark)).collect()] == [(1, "MIT", "text", 1)] * 2


def test_short_items_and_scripts_without_blanks_are_found(spark):
    # Han characters and short items, made up for the test
    docs = table(spark, ["so two words, here", "two other words", "他说今天天气很好我们去公园走走吧", "今天很好"])
    tests = spark.createDataFrame([("a", "Two words"), ("b", "今天天气很好我们去公园"), ("c", "!")], "item_id string, text string")
    assert {(r.doc_id, r.item_id) for r in tiling.leaked_items(docs, tests).collect()} == {(0, "a"), (2, "b")}


def test_hosts_that_fail_by_chance_are_not_rejected(spark):
    rng = random.Random(1)
    rows = [(f"h{i % 200}", rng.random() < 0.3) for i in range(600)]
    assert host_quality.host_verdicts(spark.createDataFrame(rows, "h string, f boolean"), "h", "f").where("rejected").count() == 0


def test_filters_keep_clashing_columns(spark):
    docs = table(spark, [" ".join(f"word{i}" for i in range(20))]).withColumns({c: F.lit(1) for c in ("_stats", "_host", "score", "doc")})
    kept = host_quality.keep_documents(docs)
    assert kept.columns == docs.columns and kept.first() == docs.first()
