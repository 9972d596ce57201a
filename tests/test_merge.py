"""Word counts merged delivery by delivery against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from lexistat.plans import catalog
from lexistat.streaming.merge import CountStore, incremental_count_merge, quarterly_count_merge
from tests.conftest import data_dir
from tests.naive import Naive, words_of


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_quarters_equal_full_counts_of_what_had_arrived(spark, out_dir):
    root = f"{data_dir()}/odd"
    found = rows(quarterly_count_merge(spark, root))
    model = Naive(root)
    quarter = lambda t: dt.date(t.year, 3 * ((t.month - 1) // 3) + 1, 1)
    files, expected = model.files, []
    day, last = min(quarter(f["arrived_at"]) for f in files), max(quarter(f["arrived_at"]) for f in files)
    counts = {}
    for (file_id, _), line in model.all_lines.items():
        counts.setdefault(file_id, Counter()).update(words_of(line))
    while day <= last:
        then = Naive(root)
        then.files = [f for f in files if quarter(f["arrived_at"]) <= day]
        by_lang = {}
        for file_id, (lang, *_) in then.corpus.items():
            if counts.get(file_id):
                by_lang.setdefault(lang, []).append(counts[file_id])
        expected += [(day, lang, len(c), sum(map(Counter.total, c)), len(set().union(*c))) for lang, c in by_lang.items()]
        day = dt.date(day.year + (day.month == 10), (day.month + 2) % 12 + 1, 1)
    assert found == sorted(expected)


def test_later_deliveries_withdraw_from_any_earlier_one(spark, tmp_path):
    store = CountStore(spark, str(tmp_path))
    day = lambda n: dt.datetime(2025, 1, n)

    def deliver(name, *versions):
        files = spark.createDataFrame([(i, path, "Aa", day(n)) for i, path, n, _ in versions], "file_id long, path string, lang string, modified_at timestamp_ntz")
        counts = [(i, w, n) for i, _, _, text in versions for w, n in Counter(text.split()).items()]
        store.merge(name, files, spark.createDataFrame(counts, "file_id long, word string, n long"))
        return rows(store.counts(name))

    assert deliver("a", (1, "x", 1, "one two two"), (2, "y", 1, "two")) == [("Aa", "one", 1), ("Aa", "two", 3)]
    assert deliver("b", (3, "x", 3, "three")) == [("Aa", "three", 1), ("Aa", "two", 1)]
    # a late older version, a replaced version of the second delivery, and the same delivery again
    for _ in range(2):
        assert deliver("c", (4, "y", 1, "four"), (5, "x", 2, "five"), (6, "x", 4, "")) == [("Aa", "four", 1)]
    assert deliver("b", (3, "x", 3, "three")) == [("Aa", "three", 1), ("Aa", "two", 1)]
    assert rows(store.totals().where("delivery = 'c'")) == [("c", "Aa", 1, 1, 1)]


def test_merged_arrivals_equal_a_full_count(spark, out_dir):
    root = f"{data_dir()}/odd"
    for _ in range(2):
        assert rows(incremental_count_merge(spark, root)) == rows(catalog.word_counts_by_language(spark, root))
