"""Find licence texts and notices by the digest of their canonical wording.

A text is brought to a canonical form (case, punctuation, copyright lines and
equivalent spellings do not count) and its digest is joined to the digests of
known licences.  The digest covers an entire unit, never a part of one: the whole
document, each of its paragraphs and each of its lines are looked up as units.  A licence of several
paragraphs is also found inside a document, where all its paragraphs follow each other.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistat.llm.text import let

# Equivalent spellings, as whole words: the first is replaced by the second.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "authorisation": "authorization", "acknowledgement": "acknowledgment", "merchantibility": "merchantability",
    "favour": "favor", "organisation": "organization", "v2": "version 2", "v3": "version 3",
}
# Notices as they stand in file headers and page footers, and short licences as one paragraph.
KNOWN = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "This project is licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "This project is licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
        USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
        OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ],
}


def canonical(text: Column) -> Column:
    """Canonical wording of a text, line by line: words in lower case, one space apart.

    Lines that only state a copyright become empty.  Line feeds stay, so that
    paragraphs and lines can still be told apart.
    """
    lines = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n]*(?:copyright\b|\(c\) *(?=\d))[^\n]*\d{4}[^\n]*$", "")
    words = F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", " ")

    def spelled(text: Column) -> Column:
        usual = text
        for spelling, word in SPELLINGS.items():
            usual = F.regexp_replace(usual, rf"\b{spelling}\b", word)
        return F.when(text.rlike(rf"\b(?:{'|'.join(SPELLINGS)})\b"), usual).otherwise(text)

    return let(words, spelled)


def _digest(unit: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(unit, r"\s+", " ")), 256)


def _paragraphs(lines: Column) -> Column:
    return F.filter(F.split(lines, r"\n\s*\n"), lambda u: F.trim(u, F.lit(" \n")) != "")


def published_licences() -> dict[str, str]:
    """The full texts in the folder ``licence_texts``, each with its title as the first paragraph."""
    folder = files("lexistat.llm") / "licence_texts"
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}


def known_licences(spark: SparkSession, texts: Mapping[str, list[str]] = KNOWN, published: Mapping[str, str] | None = None) -> DataFrame:
    """``digest, licence, run, at, size`` of the given licence texts.

    Full texts (by default those of :func:`published_licences`) are known with and without their title and what
    follows their terms.  Their terms are also known as a ``run`` of ``size`` paragraphs, ``at`` counting from 0.
    """
    rows = {(name, text, False) for name, known in texts.items() for text in known}
    for name, text in (published_licences() if published is None else published).items():
        untitled = re.split(r"\n\s*\n", text.strip(), maxsplit=1)[-1]
        ends = [re.split(r"\n\s*END OF TERMS AND CONDITIONS", t)[0] for t in (text, untitled)]
        rows |= {(name, text, False), (name, untitled, False), (name, ends[0], False), (name, ends[1], True)}
    table = spark.createDataFrame(sorted(rows), "licence string, text string, terms boolean")
    read = table.select("licence", "terms", canonical(F.col("text")).alias("lines")).withColumn("run", _digest(F.col("lines")))
    whole = read.select(F.col("run").alias("digest"), "licence", "run", F.lit(0).alias("at"), F.lit(1).alias("size"))
    parts = read.where("terms").select("licence", "run", F.transform(_paragraphs(F.col("lines")), _digest).alias("parts")).where(F.size("parts") > 1)
    pieces = parts.select("licence", "run", F.size("parts").alias("size"), F.posexplode("parts").alias("at", "digest"))
    return whole.unionByName(pieces).distinct()


def licence_findings(docs: DataFrame, licences: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, licence, scope, places``: where a document holds a known licence text.

    ``scope`` is ``text`` when the whole document is the licence, else ``paragraphs`` (several that
    follow each other), ``paragraph`` or ``line``; ``places`` counts the places that match.  Documents
    without a known licence, and null or empty texts, give no row.
    """
    lines = F.col("_lines")
    read = docs.select(F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_row"), canonical(F.col(text)).alias("_lines"))

    def units(scope: str, found: Column) -> Column:
        return F.transform(found, lambda u, i: F.struct(F.lit(scope).alias("scope"), i.alias("at"), u.alias("unit")))

    every = F.concat(units("text", F.array(lines)), units("paragraph", _paragraphs(lines)), units("line", F.split(lines, r"\n")))
    parts = read.select("_id", "_row", F.explode(every).alias("u")).where(F.trim("u.unit") != "")
    digests = parts.select("_id", "_row", "u.scope", F.col("u.at").alias("_at"), _digest(F.col("u.unit")).alias("digest"))
    held = digests.join(licences, "digest").where("size = 1 OR scope = 'paragraph'")
    start = (F.col("_at") - F.col("at")).alias("start")
    runs = held.groupBy("_id", "_row", "licence", "scope", "run", "size", start).agg(F.count(F.lit(1)).alias("n")).where("n = size")
    scope = F.when(F.col("size") > 1, "paragraphs").otherwise(F.col("scope")).alias("scope")
    found = runs.groupBy("_id", "_row", "licence", scope).agg(F.count(F.lit(1)).alias("places"))
    order = F.array_position(F.array(*map(F.lit, ("text", "paragraphs", "paragraph", "line"))), F.col("scope"))
    widest = found.groupBy("_id", "_row", "licence").agg(F.min(F.struct(order.alias("o"), "scope", "places")).alias("w"))
    return widest.select(F.col("_id").alias(id_col), "licence", "w.scope", "w.places")
