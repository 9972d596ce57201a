"""A brute-force, pure-Python model of the corpus rules, used to check the Spark plans.

It reads the same Parquet tables with pandas and recomputes each result with
plain loops and dictionaries, following the rules as written rather than the
library's plans.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
import regex

LETTERS = regex.compile(r"\p{L}+")
ONE_WORD = regex.compile(r"\p{L}+")


def words_of(line):
    if line is None:
        return []
    return [run.lower() for run in LETTERS.findall(line)]


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def ranked(items, key_value):
    """Sort (word, value) pairs by value descending then word by code point; return (rank, word, value)."""
    ordered = sorted(items, key=lambda wv: (-wv[1], wv[0]))
    return [(i, w, v) for i, (w, v) in enumerate(ordered)]


@dataclass
class Naive:
    root: str

    def _read(self, name):
        df = pd.read_parquet(f"{self.root}/{name}.parquet")
        return [{k: _none(v) for k, v in r.items()} for r in df.to_dict("records")]

    @cached_property
    def files(self):
        return self._read("shelf_files")

    @cached_property
    def raw_lines(self):
        return self._read("shelf_lines")

    @cached_property
    def folders(self):
        return self._read("lang_folders")

    @cached_property
    def stop_entries(self):
        return self._read("stop_entries")

    @cached_property
    def labels(self):
        return self._read("file_labels")

    # -- files ---------------------------------------------------------------
    @cached_property
    def current_ids(self):
        best = {}
        for f in self.files:
            key = (f["modified_at"], f["file_id"])
            if f["path"] not in best or key > best[f["path"]][0]:
                best[f["path"]] = (key, f["file_id"])
        return {v[1] for v in best.values()}

    @cached_property
    def run_folders(self):
        return {f["folder"] for f in self.folders if f["in_run"]}

    def reason(self, f):
        if f["file_id"] not in self.current_ids:
            return "superseded"
        if len(f["path"].split("/")) != 3:
            return "nested"
        if f["folder"] not in self.run_folders:
            return "folder"
        name = f["file_name"]
        if "." not in name or name.rsplit(".", 1)[1] != "txt":
            return "extension"
        return None

    @cached_property
    def corpus(self):
        """file_id -> (lang, doc_id, path, modified_at)."""
        return {
            f["file_id"]: (f["folder"], f["file_name"], f["path"], f["modified_at"])
            for f in self.files
            if self.reason(f) is None
        }

    @cached_property
    def pooled(self):
        """file_id -> (lang, doc_id, is_corpus) for current top-level files of run folders."""
        out = {}
        for f in self.files:
            r = self.reason(f)
            if r is None or r == "extension":
                out[f["file_id"]] = (f["folder"], f["file_name"], r is None)
        return out

    # -- lines ---------------------------------------------------------------
    @cached_property
    def all_lines(self):
        """(file_id, line_no) -> line for every file, each key once."""
        out = {}
        for r in self.raw_lines:
            out[(r["file_id"], r["line_no"])] = r["line"]
        return out

    def lines_of(self, ids):
        return {k: v for k, v in self.all_lines.items() if k[0] in ids}

    @cached_property
    def corpus_lines(self):
        return self.lines_of(set(self.corpus))

    @cached_property
    def tokens(self):
        out = []
        for (fid, ln), line in self.corpus_lines.items():
            for pos, w in enumerate(words_of(line)):
                out.append((fid, ln, pos, w))
        return out

    # -- counts --------------------------------------------------------------
    @cached_property
    def file_counts(self):
        out = defaultdict(Counter)
        for fid, _, _, w in self.tokens:
            out[fid][w] += 1
        return out

    @cached_property
    def doc_counts(self):
        return {
            (self.corpus[fid][0], self.corpus[fid][1], w): n
            for fid, c in self.file_counts.items()
            for w, n in c.items()
        }

    @cached_property
    def lang_counts(self):
        out = Counter()
        for (lang, _, w), n in self.doc_counts.items():
            out[(lang, w)] += n
        return out

    @cached_property
    def corpus_counts(self):
        out = Counter()
        for (_, w), n in self.lang_counts.items():
            out[w] += n
        return out

    @cached_property
    def stopwords(self):
        return {(e["list_name"], e["entry"].lower()) for e in self.stop_entries}

    @cached_property
    def pooled_stopwords(self):
        return {w for _, w in self.stopwords}

    @cached_property
    def content_by_language(self):
        return {k: n for k, n in self.lang_counts.items() if k not in self.stopwords}

    @cached_property
    def content_corpus(self):
        return {w: n for w, n in self.corpus_counts.items() if w not in self.pooled_stopwords}

    # -- rankings ------------------------------------------------------------
    def grouped_ranking(self, counts, k=None, below=None):
        """counts: {(group..., word): n}; returns rows group..., rank, word, n."""
        groups = defaultdict(list)
        for key, n in counts.items():
            if below is not None and n >= below:
                continue
            groups[key[:-1]].append((key[-1], n))
        rows = []
        for g, items in groups.items():
            for rank, w, n in ranked(items, None):
                if k is None or rank < k:
                    rows.append((*g, rank, w, n))
        return rows

    def top_words_by_language(self):
        return self.grouped_ranking(self.content_by_language, k=10)

    def rare_words_by_language(self):
        return self.grouped_ranking(self.content_by_language, below=10)

    def top_words_corpus(self):
        return [(r, w, n) for r, w, n in ranked(self.content_corpus.items(), None)[:10]]

    def ranked_words_by_document(self):
        return self.grouped_ranking(self.doc_counts)

    def top_words_by_document(self):
        kept = {k: n for k, n in self.doc_counts.items() if (k[0], k[2]) not in self.stopwords}
        return self.grouped_ranking(kept, k=10)

    def names(self):
        out = {}
        for fid, (lang, doc, _, _) in self.corpus.items():
            base = doc[: -len(".txt")] if doc.endswith(".txt") else doc
            base = regex.sub(r" \([0-9]+\)\Z", "", base)
            if " - " in base:
                i = base.rfind(" - ")
                out[fid] = (lang, doc, base[:i], base[i + 3 :])
            else:
                out[fid] = (lang, doc, base, None)
        return out

    def top_words_by_author(self):
        counts = Counter()
        for fid, (lang, doc, _, author) in self.names().items():
            if author is None:
                continue
            for w, n in self.file_counts.get(fid, {}).items():
                if (lang, w) not in self.stopwords:
                    counts[(lang, author, w)] += n
        return self.grouped_ranking(counts, k=10)

    def distinctive_words_by_document(self):
        docs = Counter()
        n_docs = Counter()
        for (lang, doc, w) in self.doc_counts:
            docs[(lang, w)] += 1
        for fid, c in self.file_counts.items():
            if c:
                n_docs[self.corpus[fid][0]] += 1
        scores = {
            (lang, doc, w): n * math.log(n_docs[lang] / docs[(lang, w)])
            for (lang, doc, w), n in self.doc_counts.items()
        }
        return self.grouped_ranking(scores, k=5)

    # -- profiles ------------------------------------------------------------
    def document_lengths(self):
        rows = []
        per = defaultdict(list)
        for (fid, ln), line in self.corpus_lines.items():
            per[fid].append(line)
        for fid, (lang, doc, _, _) in self.corpus.items():
            ls = per.get(fid, [])
            words = sum(len(words_of(x)) for x in ls)
            empty = sum(1 for x in ls if not words_of(x))
            distinct = len(self.file_counts.get(fid, {}))
            rows.append((lang, doc, len(ls), empty, words, distinct, distinct / words if words else None))
        return rows

    def word_document_frequency(self):
        docs = Counter()
        for (lang, doc, w) in self.doc_counts:
            docs[(lang, w)] += 1
        return [(lang, w, docs[(lang, w)], n) for (lang, w), n in self.lang_counts.items()]

    def hapax_by_language(self):
        return [
            (lang, w, doc)
            for (lang, doc, w), n in self.doc_counts.items()
            if self.lang_counts[(lang, w)] == 1
        ]

    def vocabulary_by_language(self):
        docs = Counter(v[0] for v in self.corpus.values())
        words, vocab, hapax = Counter(), Counter(), Counter()
        for (lang, w), n in self.lang_counts.items():
            words[lang] += n
            vocab[lang] += 1
            hapax[lang] += n == 1
        return [(lang, d, words[lang], vocab[lang], hapax[lang]) for lang, d in docs.items()]

    def shared_words(self):
        langs, total = Counter(), Counter()
        for (lang, w), n in self.lang_counts.items():
            langs[w] += 1
            total[w] += n
        return [(w, langs[w], total[w]) for w in langs if langs[w] >= 2]

    def word_length_histogram(self):
        occ, dist = Counter(), Counter()
        for (lang, w), n in self.lang_counts.items():
            occ[(lang, len(w))] += n
            dist[(lang, len(w))] += 1
        return [(lang, ln, occ[(lang, ln)], dist[(lang, ln)]) for (lang, ln) in occ]

    def per_file_lines(self):
        per = defaultdict(list)
        for (fid, ln), line in self.corpus_lines.items():
            per[fid].append(line)
        return per

    def undecodable_lines(self):
        rows = []
        for fid, ls in self.per_file_lines().items():
            nulls = sum(1 for x in ls if x is None)
            repl = sum(1 for x in ls if x is not None and "\ufffd" in x)
            if nulls or repl:
                rows.append((self.corpus[fid][0], self.corpus[fid][1], nulls, repl))
        return rows

    def line_format_profile(self):
        rows = []
        for fid, ls in self.per_file_lines().items():
            s = [x for x in ls if x is not None]
            rows.append((
                self.corpus[fid][0], self.corpus[fid][1], len(ls),
                sum(x.endswith("\r") for x in s), sum(x.startswith("\ufeff") for x in s),
                sum("\t" in x for x in s), max((len(x) for x in s), default=0),
            ))
        return rows

    def duplicate_documents(self):
        content = defaultdict(set)
        for (fid, ln), line in self.corpus_lines.items():
            content[fid].add((ln, line))
        groups = defaultdict(list)
        for fid, c in content.items():
            if c:
                groups[frozenset(c)].append(fid)
        rows = []
        for members in groups.values():
            if len(members) >= 2:
                for fid in members:
                    rows.append((fid, self.corpus[fid][0], self.corpus[fid][1], min(members), len(members)))
        return rows

    def redelivered_rows(self):
        rows_per, keys = Counter(), defaultdict(set)
        for r in self.raw_lines:
            rows_per[r["file_id"]] += 1
            keys[r["file_id"]].add(r["line_no"])
        paths = {f["file_id"]: f["path"] for f in self.files}
        return [
            (fid, paths.get(fid), rows_per[fid], len(keys[fid]), rows_per[fid] - len(keys[fid]))
            for fid in rows_per
            if rows_per[fid] > len(keys[fid])
        ]

    def file_versions(self):
        per = defaultdict(list)
        for f in self.files:
            per[f["path"]].append(f)
        rows = []
        for path, fs in per.items():
            if len(fs) >= 2:
                cur = max(fs, key=lambda f: (f["modified_at"], f["file_id"]))
                mods = [f["modified_at"] for f in fs]
                rows.append((path, len(fs), cur["file_id"], min(mods), max(mods)))
        return rows

    def late_files(self):
        rows = []
        for f in self.files:
            secs = (f["arrived_at"] - f["modified_at"]).total_seconds()
            if secs > 30 * 86400:
                rows.append((f["file_id"], f["path"], f["folder"], secs / 86400))
        return rows

    def label_folder_conflicts(self):
        codes = {f["folder"]: f["lang_code"] for f in self.folders}
        files = {f["file_id"]: f for f in self.files}
        per = defaultdict(set)
        for lab in self.labels:
            per[lab["file_id"]].add(lab["lang_code"])
        rows = []
        for fid, labs in per.items():
            f = files[fid]
            code = codes.get(f["folder"])
            if any(x != code for x in labs):
                rows.append((fid, f["path"], code, sorted(labs), len(labs) == 1))
        return rows

    def zipf_slope_by_language(self):
        groups = defaultdict(list)
        for (lang, w), n in self.lang_counts.items():
            groups[lang].append((w, n))
        rows = []
        for lang, items in groups.items():
            pts = [(math.log(r + 1), math.log(n)) for r, w, n in ranked(items, None)]
            if len(pts) == 1:
                rows.append((lang, 1, None))
                continue
            mx = sum(x for x, _ in pts) / len(pts)
            my = sum(y for _, y in pts) / len(pts)
            num = sum((x - mx) * (y - my) for x, y in pts)
            den = sum((x - mx) ** 2 for x, _ in pts)
            rows.append((lang, len(pts), num / den))
        return rows

    def stopword_share_by_language(self):
        words, stop = Counter(), Counter()
        for (lang, w), n in self.lang_counts.items():
            words[lang] += n
            if (lang, w) in self.stopwords:
                stop[lang] += n
        return [(lang, words[lang], stop[lang], stop[lang] / words[lang]) for lang in words]

    def cross_language_stopword_hits(self):
        lists = defaultdict(set)
        for lang, w in self.stopwords:
            lists[w].add(lang)
        return [
            (lang, w, n, sorted(lists[w]))
            for (lang, w), n in self.content_by_language.items()
            if w in self.pooled_stopwords
        ]

    @cached_property
    def pooled_counts(self):
        out = Counter()
        for (fid, _), line in self.lines_of(set(self.pooled)).items():
            for w in words_of(line):
                out[w] += 1
        return out

    def manifest_noise(self):
        return [
            (w, n, self.corpus_counts.get(w, 0))
            for w, n in self.pooled_counts.items()
            if n != self.corpus_counts.get(w, 0)
        ]

    def language_coverage(self):
        rows = []
        per = self.per_file_lines()
        for lang in sorted(self.run_folders):
            files = [fid for fid, v in self.pooled.items() if v[0] == lang]
            txt = [fid for fid in files if self.pooled[fid][2]]
            lines = sum(len(per.get(fid, [])) for fid in txt)
            words = sum(len(words_of(x)) for fid in txt for x in per.get(fid, []))
            rows.append((lang, len(files), len(txt), lines, words))
        return rows

    def unmatchable_stopwords(self):
        return sorted({
            (e["list_name"], e["entry_no"], e["entry"])
            for e in self.stop_entries
            if not ONE_WORD.fullmatch(e["entry"].lower())
        })

    def stopword_table(self):
        return [(lang, w, bool(ONE_WORD.fullmatch(w))) for lang, w in self.stopwords]

    def empty_documents(self):
        return [(lang, doc, lines) for lang, doc, lines, _, words, _, _ in self.document_lengths() if words == 0]

    def document_frequency_reports(self):
        return [
            (lang, doc, w, n, rank, f"{w} : {n}")
            for lang, doc, rank, w, n in self.ranked_words_by_document()
        ]

    def corpus_frequency_report(self):
        return [(w, n, rank, f"{w} : {n}") for rank, w, n in ranked(self.pooled_counts.items(), None)]

    def pooled_top(self):
        kept = {w: n for w, n in self.pooled_counts.items() if w not in self.pooled_stopwords}
        return [(r, w, n, f"#{r}: {w} ({n})") for r, w, n in ranked(kept.items(), None)[:10]]
