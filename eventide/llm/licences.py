"""Recognise licences by the digest of their canonical text."""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import table

#: Spellings that count as equal, after case and punctuation are gone.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "authorise": "authorize", "behaviour": "behavior",
    "copyright owner": "copyright holder", "favour": "favor", "fulfilment": "fulfillment",
    "labour": "labor", "licence": "license", "non commercial": "noncommercial",
    "non infringement": "noninfringement", "organisation": "organization", "per cent": "percent",
    "recognise": "recognize", "sub license": "sublicense", "whilst": "while",
}

#: Headings that often stand above a licence text which has none of its own.
TITLES = {
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License"],
    "ISC": ["ISC License", "The ISC License"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
}

#: Wordings that differ between editions of the same licence text.
EDITIONS = [
    ("https://", "http://"),
    ("Copyright [yyyy] [name of copyright owner]", ""),
    ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"),
    ("the GNU Lesser General Public License instead", "the GNU Library General Public License instead"),
]
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

APACHE = """Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"""
MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

#: Sentences and paragraphs that place a work under a licence.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        *(f"{who} {APACHE} {where}" for where in ("", "http://www.apache.org/licenses/LICENSE-2.0", "https://www.apache.org/licenses/LICENSE-2.0") for who in (
            "Licensed under the",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work "
            "for additional information regarding copyright ownership. The ASF licenses this file to You under the")),
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": [MOZILLA, *(f"{MOZILLA} If a copy of the MPL was not distributed with this file, You can obtain one at {x}://mozilla.org/MPL/2.0/." for x in ("http", "https"))],
}
#: Licences of the GNU project, whose notices differ only in name and version.
GNU = {
    "AGPL-3.0": ("Affero General", "3"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
}


def notices(licence: str) -> list[str]:
    """All notices of a licence, its machine-readable identifiers included."""
    found = [*NOTICES.get(licence, []), f"SPDX-License-Identifier: {licence}"]
    if licence in GNU:
        name, version = GNU[licence]
        found += [f"SPDX-License-Identifier: {licence}-{x}" for x in ("only", "or-later")]
        found += [f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by "
                  f"the Free Software Foundation, {which}" for work in ("program", "library", "file")
                  for which in (f"either version {version} of the License, or (at your option) any later version.", f"version {version} of the License.", f"version {version}.")]
    return found


def editions(licence: str, text: str) -> set[str]:
    """A licence text in all its usual editions: with other addresses, with a heading, without the appendix."""
    found = {text}
    for one, other in EDITIONS:
        wrapped = re.compile(r"\s+".join(map(re.escape, one.split())) if " " in one else re.escape(one))
        found |= {wrapped.sub(other, t) for t in found}
    found |= {t[: t.index(END_OF_TERMS) + len(END_OF_TERMS)] for t in found if END_OF_TERMS in t}
    return found | {f"{title}\n\n{t}" for title in TITLES.get(licence, []) for t in found}


def canonical_lines(text: Column) -> Column:
    """The lines of a text without case, punctuation, copyright lines and differences of spelling."""
    out = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    out = F.regexp_replace(out, r"(?m)^[^\p{L}\p{N}\n]*(?:(?:portions )?copyright\b(?=[^\n]*(?:\(c\)|©|\d{4}|<year>))|\(c\)|©|all rights reserved\W*$)[^\n]*", "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")

    def respelled(words: Column) -> Column:
        usual = words
        for other, same in SPELLINGS.items():
            usual = F.replace(usual, F.lit(other), F.lit(same))
        return F.split(F.when(reduce(or_, (F.contains(words, F.lit(x)) for x in SPELLINGS)), usual).otherwise(words), " ?\n ?")

    return F.flatten(F.transform(F.array(out), respelled))


def digest(line: Column) -> Column:
    """Digest of a canonical line or of joined lines."""
    return F.sha2(F.trim(F.regexp_replace(line, " {2,}", " ")), 256)


def whole(lines: Column) -> Column:
    """Digest of all canonical lines, however the text was wrapped."""
    return digest(F.array_join(lines, " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts and notices as ``(licence, digest)``; a small table, the same for any input."""
    folder = resources.files("eventide.llm") / "licence_texts"
    texts = [(f.name.removesuffix(".txt").split("_")[0], f.read_text(encoding="utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    rows = {(k, x) for k, t in texts for x in editions(k, t)}
    rows |= {(k, x) for k in {*NOTICES, *GNU, *(k for k, _ in texts)} for x in notices(k)}
    names, bodies = zip(*sorted(rows))
    table = spark.createDataFrame(pa.table({"licence": names, "text": bodies}))
    return table.select("licence", whole(canonical_lines(F.col("text"))).alias("digest")).distinct()


def paragraphs(lines: Column) -> Column:
    """Every run of two or more lines between blank ones: its first line's number and its digest."""
    def blank(k: Column) -> Column:
        return F.trim(F.coalesce(F.get(lines, k), F.lit(""))) == ""

    def marked(line: Column, k: Column) -> Column:
        return F.when(blank(k), "\n").when(~blank(k - 1), line).when(blank(k + 1), "\n").otherwise(F.concat(F.lit("\n"), (k + 1).cast("string"), F.lit("\t"), line))

    runs = F.filter(F.split(F.array_join(F.transform(lines, marked), " "), "\n"), lambda x: F.contains(x, F.lit("\t")))
    return F.transform(runs, lambda x: F.struct(F.substring_index(x, "\t", 1).cast("int").alias("line"), digest(F.substring_index(x, "\t", -1)).alias("digest")))


def scan(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find texts that are a known licence, and lines and paragraphs that are a known notice.

    Returns a row ``(doc_id, line, licence)`` per find; ``line`` is 0 if the whole text is the licence and
    else counts from 1, for a paragraph to its first line. The whole text, its lines and its paragraphs are looked
    up by the digest of their canonical form, so a find is never a partial match. ``known`` has the columns of
    ``known_licences``. Null, empty and punctuation-only texts match nothing; repeated rows are reported each.
    """
    def units(lines: Column) -> Column:
        def parts(text: Column) -> Column:
            each = F.transform(lines, lambda x, k: F.struct((k + 1).alias("line"), digest(x).alias("digest")))
            more = F.concat(each, F.filter(paragraphs(lines), lambda x: x["digest"] != text))
            return F.concat(F.array(F.struct(F.lit(0).alias("line"), text.alias("digest"))), F.when(F.size(lines) > 1, more).otherwise(F.array()))

        return F.flatten(F.transform(F.array(whole(lines)), parts))

    # The lambdas make Spark work out the lines and the digest of the whole text once.
    digests = F.flatten(F.transform(F.array(canonical_lines(docs[text])), units))
    units_of = docs.select(docs[doc_id].alias("doc_id"), F.inline(digests))
    return units_of.join(known, "digest").select("doc_id", "line", "licence")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in the documents."""
    return scan(table(spark, data_dir, "documents"), F.broadcast(known_licences(spark)))
