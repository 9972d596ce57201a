"""Written reports and tables: read back, in order, and replaced by a rerun."""

from __future__ import annotations

import glob
import os
from urllib.parse import unquote

from lexistat.plans import jobs
from lexistat.plans.corpus import Corpus
from tests.conftest import data_dir
from tests.naive import Naive


def report_lines(folder: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    return lines


def grouped(folder: str, depth: int) -> dict[tuple[str, ...], list[str]]:
    out = {}
    pattern = "/".join(["*"] * depth)
    for leaf in glob.glob(f"{folder}/{pattern}"):
        if not os.path.isdir(leaf):
            continue
        keys = tuple(unquote(p.split("=", 1)[1]) for p in leaf[len(folder) + 1 :].split("/"))
        out[keys] = report_lines(leaf)
    return out


def test_language_reports_round_trip(spark, tmp_path):
    root = f"{data_dir()}/odd"
    model = Naive(root)
    corpus = Corpus.open(spark, root)
    out = str(tmp_path / "per_language")
    for _ in range(2):
        jobs.language_reports(corpus, out, ranking="top")
    top = grouped(f"{out}/top", 1)
    want = {}
    for lang, rank, word, n in sorted(model.top_words_by_language(), key=lambda r: (r[0], r[1])):
        want.setdefault((lang,), []).append(f"#{rank}: {word} ({n})")
    assert top == want
    docs = grouped(f"{out}/documents/frequency", 2)
    want_docs = {}
    for lang, doc, rank, word, n in sorted(model.ranked_words_by_document(), key=lambda r: (r[0], r[1], r[2])):
        want_docs.setdefault((lang, doc), []).append(f"{word} : {n}")
    assert docs == want_docs
    assert all(n for n in docs.values())


def test_rare_report_is_ordered_across_part_files(spark, tmp_path):
    root = f"{data_dir()}/sf0.001"
    model = Naive(root)
    out = str(tmp_path / "rare")
    jobs.language_reports(Corpus.open(spark, root), out, ranking="rare")
    got = grouped(f"{out}/rare", 1)
    want = {}
    for lang, rank, word, n in sorted(model.rare_words_by_language(), key=lambda r: (r[0], r[1])):
        want.setdefault((lang,), []).append(f"#{rank}: {word} ({n})")
    assert got == want


def test_pooled_reports_are_single_ordered_files(spark, tmp_path):
    root = f"{data_dir()}/odd"
    model = Naive(root)
    out = str(tmp_path / "pooled")
    jobs.pooled_reports(Corpus.open(spark, root), out)
    assert len(glob.glob(f"{out}/frequency/part-*")) == 1
    assert report_lines(f"{out}/frequency") == [v for _, _, _, v in model.corpus_frequency_report()]
    assert report_lines(f"{out}/top10") == [v for _, _, _, v in model.pooled_top()]


def test_ingest_writes_lines_and_quarantine(spark, tmp_path):
    root = f"{data_dir()}/odd"
    model = Naive(root)
    out = str(tmp_path / "ingest")
    for _ in range(2):
        jobs.ingest(Corpus.open(spark, root), out)
    lines = spark.read.parquet(f"{out}/lines")
    assert lines.count() == sum(1 for v in model.corpus_lines.values() if v is not None)
    quarantine = sorted(tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert quarantine == sorted((fid, ln, "undecodable") for (fid, ln), v in model.corpus_lines.items() if v is None)


def test_stopword_load_reports_unmatchable_entries(spark, tmp_path):
    root = f"{data_dir()}/odd"
    model = Naive(root)
    out = str(tmp_path / "stop")
    jobs.load_stopwords(Corpus.open(spark, root), out)
    report = sorted(tuple(r) for r in spark.read.parquet(f"{out}/unmatchable").collect())
    assert report == sorted(model.unmatchable_stopwords())


def test_single_report_joins_sorted_ranges_in_order(spark, tmp_path):
    from lexistat.operators.reports import write_single_report

    lines = spark.range(5000).repartition(11).selectExpr("id AS pos", "concat('line ', id) AS value")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_single_report(lines, str(tmp_path / "report"), "pos")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    (part,) = (tmp_path / "report").glob("part-*")
    assert part.read_text().splitlines() == [f"line {i}" for i in range(5000)]


def test_a_grouped_report_is_one_file_in_the_folder_that_spark_names(spark, tmp_path):
    from lexistat.operators.reports import write_grouped_report

    names = ["a b.txt", "50% = half?.txt", "[x] {y} ^z'\".txt", "tab\there: #1*.txt", "Ї’ж+é.txt", "back\\slash/x", "", None]
    rows = [("de", name, i, f"{name} line {i}") for name in names for i in range(3)]
    lines = spark.createDataFrame(rows, "lang string, doc_id string, pos long, value string")
    lines.select("lang", "doc_id", "value").write.partitionBy("lang", "doc_id").text(str(tmp_path / "spark"))
    write_grouped_report(lines.where("pos < 1"), str(tmp_path / "own"), ["lang", "doc_id"], "pos")
    write_grouped_report(lines.where("doc_id <> 'a b.txt' OR doc_id IS NULL"), str(tmp_path / "own"), ["lang", "doc_id"], "pos")
    folders = {f.name for f in (tmp_path / "spark/lang=de").iterdir()} - {"doc_id=a b.txt"}
    assert {f.name for f in (tmp_path / "own/lang=de").iterdir()} == folders
    for folder in folders:
        (part,) = (tmp_path / "own/lang=de" / folder).iterdir()
        lines_there = part.read_text().splitlines()
        assert [line[-1] for line in lines_there] == sorted(line[-1] for line in lines_there)
        assert sorted(lines_there) == sorted(report_lines(glob.escape(str(tmp_path / "spark/lang=de" / folder))))
    read = spark.read.text(str(tmp_path / "own"))
    assert read.count() == 3 * (len(names) - 1)
    assert {r["doc_id"] for r in read.collect()} == {n or None for n in names[1:]}


def test_a_report_written_where_its_rows_are_stored_is_in_order(spark, tmp_path):
    from lexistat.operators.reports import write_grouped_report

    lines = spark.range(300).selectExpr("'de' AS lang", "'long.txt' AS doc_id", "id AS pos", "concat('line ', id) AS value")
    for start in (200, 0, 100):
        lines.where(f"pos >= {start} AND pos < {start + 100}").coalesce(1).write.mode("append").parquet(str(tmp_path / "rows"))
    write_grouped_report(spark.read.parquet(str(tmp_path / "rows")), str(tmp_path / "own"), ["lang", "doc_id"], "pos", in_order=True)
    assert report_lines(str(tmp_path / "own/lang=de/doc_id=long.txt")) == [f"line {i}" for i in range(300)]


def test_document_rows_are_stored_in_the_order_of_their_reports(spark, tmp_path):
    import pyarrow.parquet as pq

    jobs.document_reports(Corpus.open(spark, f"{data_dir()}/sf0.001"), str(tmp_path))
    for part in glob.glob(f"{tmp_path}/rows/lang=*/part-*"):
        stored = pq.ParquetFile(part).read(["doc_id", "pos"]).to_pylist()
        starts = [row["doc_id"] for row in stored if row["pos"] == 0]
        assert len(starts) == len(set(starts))
        assert all(b["pos"] == 0 or (b["doc_id"], b["pos"]) == (a["doc_id"], a["pos"] + 1) for a, b in zip(stored, stored[1:]))
