"""Known licence texts and notices, found by the digest of their canonical form."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspark.llm.storage import apart, documents, saved

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Licence texts and the one-line notices that refer to a licence, by SPDX identifier.
KNOWN_TEXTS = [
    ("MIT", "MIT License\n" + _MIT_GRANT),
    ("MIT", _MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "ISC License\n" + _ISC_GRANT + "\n" + _ISC_DISCLAIMER),
    ("ISC", _ISC_GRANT + "\n" + _ISC_DISCLAIMER),
    ("0BSD", _ISC_GRANT.split(", provided")[0] + ".\n" + _ISC_DISCLAIMER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]
# Full licence texts, each in a file named by its SPDX identifier.
FULL_TEXTS = Path(__file__).with_name("license_texts")
# Spellings that count as one: (pattern, replacement), applied to lower-case text.
EQUIVALENT_SPELLINGS = [("licence", "license"), ("sub-license", "sublicense"), ("non-infringement", "noninfringement"), ("&", " and "), ("https://", "http://")]
_COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n©]*(?:©|\(c\)|copyright (?:©|\(c\)|\d)|all rights reserved)[^\n]*$"


def canonical_lines(text: Column) -> Column:
    """Lower-case lines of words joined by single spaces; punctuation, copyright and empty lines dropped."""
    c = F.lower(text)
    for old, new in EQUIVALENT_SPELLINGS:
        c = F.replace(c, F.lit(old), F.lit(new))
    c = F.regexp_replace(c, _COPYRIGHT_LINE, "")
    c = F.regexp_replace(c, r"[^\p{L}\p{N}\n]+", " ")
    return F.array_remove(F.transform(F.split(c, "\n"), lambda line: F.trim(line)), "")


def _digests(lines: str) -> Column:
    """(digest, whole) of the entire text, then of each of its lines."""
    whole = F.struct(F.sha2(F.array_join(lines, " "), 256).alias("digest"), F.lit(True).alias("whole"))
    each = F.transform(F.array_distinct(F.col(lines)), lambda line: F.struct(F.sha2(line, 256).alias("digest"), F.lit(False).alias("whole")))
    return F.concat(F.array(whole), each)


def full_texts() -> list[tuple[str, str]]:
    """(license, text) of the full licence texts, in the forms in which they are handed on.

    Guides to applying a licence may be left out or filled in.  BSD texts name
    the University of California or any copyright holder, number their
    conditions or not, and have two or three of them.
    """
    found = []
    for path in sorted(FULL_TEXTS.glob("*.txt")):
        text = path.read_text("utf-8")
        forms = [(path.stem, text), (path.stem, re.sub(r"(?m)^ *Copyright \[.*$", "", text))]
        if end := re.search(r"END OF TERMS AND CONDITIONS", text):
            forms.append((path.stem, text[: end.end()]))
        if path.stem == "BSD-3-Clause":
            general = text.replace("the University nor", "the copyright holder nor").replace("REGENTS AND", "COPYRIGHT HOLDERS AND").replace("REGENTS OR", "COPYRIGHT HOLDER OR")
            forms = [("BSD-3-Clause", text), ("BSD-3-Clause", general)]
            forms += [("BSD-2-Clause", re.sub(r"(?s)3\. Neither.*?permission\.\n", "", t)) for _, t in forms]
            forms += [(name, re.sub(r"(?m)^\d\. ", "", t)) for name, t in forms]
        found += forms
    return found


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """(digest, license) of each known text; without ``texts``, of all notices and full texts."""
    texts = [*KNOWN_TEXTS, *full_texts()] if texts is None else texts
    known = spark.createDataFrame(texts, "license string, text string").select("license", canonical_lines(F.col("text")).alias("_lines"))
    return known.select(F.sha2(F.array_join("_lines", " "), 256).alias("digest"), "license").distinct()


def scan_licenses(docs: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``licenses`` (sorted identifiers) and ``license_text``.

    ``license_text`` says that the entire text is a known licence text or notice,
    whatever its case, punctuation, spelling variants, line breaks or copyright
    lines.  A known notice that stands on a line of its own inside a longer text
    is listed in ``licenses`` as well.  Null and empty texts, and texts without a
    match, get an empty list.  So do full texts not held here, such as those of
    the CC BY licences, and ones with changed words.  Repeated rows each get the same result.
    Columns of ``docs`` named like the two added ones are replaced.
    """
    lines = docs.select(F.sha2(text, 256).alias("_key"), canonical_lines(F.col(text)).alias("_lines")).where(F.size("_lines") > 0)
    found = (
        lines.select("_key", F.inline(_digests("_lines")))
        .join(known, "digest")
        .groupBy("_key")
        .agg(F.array_sort(F.collect_set("license")).alias("_licenses"), F.max("whole").alias("_whole"))
    )
    found = saved(found, "licenses")
    # A null text has no digest; the empty key keeps the join free of a hot null key.
    names = [c for c in docs.columns if c not in (text, "licenses", "license_text")]
    own = apart(docs.select(*names, text), "_key", "_licenses", "_whole")
    keyed = own.withColumn("_key", F.coalesce(F.sha2(text, 256), F.lit("")))
    kept = own.columns[:-1]
    return keyed.select(*kept, "_key").join(found, "_key", "left").select(
        *kept,
        F.coalesce("_licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("_whole", F.lit(False)).alias("license_text"),
    ).toDF(*names, "licenses", "license_text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document is or names."""
    known = F.broadcast(known_licenses(spark))  # a few dozen digests of the texts held here
    return scan_licenses(documents(spark, data_dir).select("doc_id", "text"), known)
