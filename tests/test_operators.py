"""Operator-level cases on small hand-made frames."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from lexistat.functions.text import is_one_word
from lexistat.operators.documents import document_names, mixed_script_words
from lexistat.operators.ranking import rank_documents, rank_words, rare_words, top_words
from lexistat.operators.reports import ranking_lines
from lexistat.operators.tokens import tokenize


def tokens_of(spark, text):
    df = spark.createDataFrame([Row(file_id=1, line_no=1, line=text)], "file_id long, line_no long, line string")
    return [r.word for r in tokenize(df).orderBy("pos").collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Don't stop-me 42x_y", ["don", "t", "stop", "me", "x", "y"]),
        ("  …hi", ["hi"]),
        ("", []),
        ("123", []),
        (None, []),
        ("Straße STRASSE ẞ", ["straße", "strasse", "ß"]),
        ("П’ЄМО Її", ["п", "ємо", "її"]),
        ("Се\u0301верная", ["се", "верная"]),
        ("Mикола", ["mикола"]),
        ("漢字かな abc", ["漢字かな", "abc"]),
        ("\ufeffword", ["word"]),
        ("İstanbul", ["i\u0307stanbul"]),
        ("ΟΔΟΣ", ["οδος"]),
        ("ΟΔΟΣ'Α", ["οδος", "α"]),
        ("a\ufffdb\r", ["a", "b"]),
    ],
)
def test_tokenizer_cases(spark, text, expected):
    assert tokens_of(spark, text) == expected


def test_splitting_by_line_or_document_gives_the_same_words(spark):
    text = "Ab cd\nEF-gh\n\nélève 12 x"
    whole = tokens_of(spark, text)
    split = [w for line in text.split("\n") for w in tokens_of(spark, line)]
    assert whole == split


def test_one_word_rejects_trailing_carriage_return(spark):
    df = spark.createDataFrame([("a\r",), ("abc",), ("a b",), ("",), ("\ufeffa",), ("don't",)], "w string")
    got = [r.ok for r in df.select(is_one_word("w").alias("ok")).collect()]
    assert got == [False, True, False, False, False, False]


def counts_frame(spark, rows):
    return spark.createDataFrame(rows, "lang string, word string, n long")


ROWS = [
    ("en", "dog", 10), ("en", "bird", 9), ("en", "cat", 3), ("en", "ant", 3), ("en", "bee", 3),
    ("en", "aa", 1), ("en", "ab", 1), ("en", "a", 1), ("de", "katze", 2), ("de", "the", 1),
    (None, "x", 4), (None, "y", 4), (None, "z", 7),
]


def expected_ranks(rows):
    groups = {}
    for lang, word, n in rows:
        groups.setdefault(lang, []).append((word, n))
    out = []
    for lang, items in groups.items():
        for i, (w, n) in enumerate(sorted(items, key=lambda x: (-x[1], x[0]))):
            out.append((lang, i, w, n))
    return sorted(out, key=repr)


def test_rank_words_exact(spark):
    got = rank_words(counts_frame(spark, ROWS), ["lang"]).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected_ranks(ROWS)
    got = rank_documents(counts_frame(spark, ROWS), ["lang"]).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected_ranks(ROWS)


def test_rank_words_without_groups(spark):
    rows = [(None, w, n) for _, w, n in ROWS if _ == "en"]
    got = sorted(tuple(r) for r in rank_words(counts_frame(spark, rows).drop("lang")).collect())
    assert got == sorted((r[1], r[2], r[3]) for r in expected_ranks(rows))


def test_rank_words_splits_words_of_equal_count(spark):
    rows = [("en", f"prefix{i:05d}", 1) for i in range(4000)] + [("en", "often", 9), ("de", "prefix", 1)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked = rank_words(counts_frame(spark, rows), ["lang"])
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((tuple(r) for r in ranked.collect()), key=repr) == expected_ranks(rows)


def test_top_words_cuts_ties_by_word(spark):
    df = counts_frame(spark, ROWS)
    got = top_words(df, 4, ["lang"]).where("lang = 'en'").orderBy("rank").collect()
    assert [(r.rank, r.word) for r in got] == [(0, "dog"), (1, "bird"), (2, "ant"), (3, "bee")]
    corpus = top_words(df.drop("lang"), 2).orderBy("rank").collect()
    assert [(r.rank, r.word, r.n) for r in corpus] == [(0, "dog", 10), (1, "bird", 9)]


def test_rare_words_numbered_after_the_filter(spark):
    df = counts_frame(spark, ROWS)
    got = rare_words(df, 10, ["lang"]).where("lang = 'en'").orderBy("rank").collect()
    assert [(r.rank, r.word) for r in got] == [(0, "bird"), (1, "ant"), (2, "bee"), (3, "cat"), (4, "a"), (5, "aa"), (6, "ab")]
    lines = ranking_lines(rare_words(df, 10, ["lang"])).where("lang = 'de'").orderBy("rank").collect()
    assert [r.value for r in lines] == ["#0: katze (2)", "#1: the (1)"]


def test_document_names(spark):
    files = spark.createDataFrame(
        [
            ("en", "A - B - C.txt"),
            ("en", "Title - Author (1).txt"),
            ("en", "No author.txt"),
            ("en", "X - Y (1) (2).txt"),
            ("ru", "Дом - Автор.txt"),
        ],
        "lang string, doc_id string",
    )
    got = {r.doc_id: (r.title, r.author) for r in document_names(files).collect()}
    assert got["A - B - C.txt"] == ("A - B", "C")
    assert got["Title - Author (1).txt"] == ("Title", "Author")
    assert got["No author.txt"] == ("No author", None)
    assert got["X - Y (1) (2).txt"] == ("X", "Y (1)")
    assert got["Дом - Автор.txt"] == ("Дом", "Автор")


def test_mixed_script_words(spark):
    df = counts_frame(
        spark,
        [
            ("uk", "mикола", 2),
            ("uk", "микола", 5),
            ("en", "abc", 1),
            ("ja", "漢字かな", 1),
            ("el", "αb", 3),
        ],
    )
    got = {(r.lang, r.word): (r.n, list(r.scripts)) for r in mixed_script_words(df).collect()}
    assert got == {
        ("uk", "mикола"): (2, ["Cyrillic", "Latin"]),
        ("ja", "漢字かな"): (1, ["Han", "Hiragana"]),
        ("el", "αb"): (3, ["Greek", "Latin"]),
    }


def test_merge_counts_is_a_bag_union(spark):
    a = counts_frame(spark, [("en", "cat", 2), ("en", "dog", 1)])
    b = counts_frame(spark, [("en", "cat", 3), ("de", "katze", 1)])
    from lexistat.operators.counts import merge_counts

    got = sorted(tuple(r) for r in merge_counts(a, b, by=["lang"]).collect())
    assert got == [("de", "katze", 1), ("en", "cat", 5), ("en", "dog", 1)]


def test_tokenizer_on_generated_strings(spark):
    import random

    from tests.naive import words_of

    # Strings made up for the test from letters of several scripts and separators.
    pieces = list("abcXYZéßẞİıΣσςΑΒΓδжЖїЇґ漢字かなカナ") + [
        "ΟΔΟΣ", "Mикола", "п’ємо", "don't", "x-y", "12", "_", " ", "\t", "\r", "\ufeff", "\ufffd", "\u0301", "\u0307", ".", "’",
    ]
    rng = random.Random(7)
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(500)]
    df = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)], "file_id long, line_no long, line string")
    got = {}
    for r in tokenize(df).collect():
        got.setdefault(r.file_id, []).append((r.pos, r.word))
    for i, text in enumerate(texts):
        assert [w for _, w in sorted(got.get(i, []))] == words_of(text), text
