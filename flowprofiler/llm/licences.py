"""Licence scans: entire texts looked up by canonical digest.

A text is brought to a canonical form in which case, punctuation, spacing,
copyright lines and equivalent spellings no longer matter, and its digest is
joined with those of known licences.  Besides whole documents, single lines are
looked up, which is where short licence notices stand.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowprofiler.operators.joins import join_small

#: Spellings that licence comparison treats as equal.
EQUIVALENT = {
    "licence": "license", "sub-license": "sublicense", "acknowledgement": "acknowledgment", "favour": "favor", "merchantibility": "merchantability",
    "organisation": "organization", "modelled": "modeled", "wilful": "willful", "whilst": "while", "per cent": "percent", "https:": "http:",
}

#: Where a licence names its holder or authors, in canonical form: any name will do.
NAMED = {
    r"neither the names? of .{1,120}? nor the names of (its|their|the|any) contributors": "neither the name of the holder nor the names of its contributors",
    r"this software is provided by .{1,120}? as is ": "this software is provided by the holder as is ",
    r"in no event shall .{1,120}? be liable": "in no event shall the holder be liable",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""



def _stored_texts() -> list[tuple[str, str]]:
    """The licences in ``licence_texts``, each file named by its identifier, in the forms in which they are passed on.

    Instructions for use after the terms may be missing, a BSD licence may have a
    title and no numbers, older copies give the foundation's former address, and a
    paragraph may be one line.
    """
    found = []
    for file in sorted(files("flowprofiler.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        forms = {text}
        if name.startswith("BSD"):
            forms |= {re.sub(r"(?m)^\d\. ", "", text)}
            forms |= {f"{title}\n{form}" for form in forms for title in (f"BSD {name[4]}-Clause License", f"The BSD {name[4]}-Clause License")}
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms |= {terms, terms + end}
        forms |= {re.sub(r"51 Franklin St(reet)?, Fifth Floor, Boston,? MA", "59 Temple Place, Suite 330, Boston, MA", form).replace("02110-1301", "02111-1307") for form in forms}
        forms |= {re.sub(r"(?<=\S)[ \t]*\n[ \t]*(?=\S)", " ", form) for form in forms}
        found += [(name, form) for form in sorted(forms)]
    return found


#: Known licences: SPDX identifier and a text, full licences first, then the usual one-line notices.
KNOWN = [
    *_stored_texts(),
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.\n" + _ISC_END),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n" + _ISC_END),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]


def canonical_lines(text: Column) -> Column:
    """Each line's words in lower case and one spelling, joined by single spaces; copyright lines are empty."""
    plain = F.lower(text)
    for spelling, equal in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(equal))
    plain = F.regexp_replace(F.regexp_replace(plain, "\u00a9", "(c)"), r"[^\p{L}\p{N}\n]+", " ")
    owned = r"^ ?(copyright(?! (notice|holder))\b|c (copyright|\d)|all rights reserved)"
    return F.transform(F.split(plain, "\n"), lambda line: F.when(line.rlike(owned), "").otherwise(F.trim(line)))


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``licence`` (the whole text is this licence) and ``notices`` (licences named by lines of their own).

    ``known`` has ``licence`` and ``text``.  Every document gets a row; where
    nothing is known, ``licence`` is null and ``notices`` empty.  If known texts
    of different licences are equal in canonical form, the first name counts.
    """
    whole_form = F.array_join(F.filter("lines", lambda line: line != ""), " ")
    for pattern, name in NAMED.items():
        whole_form = F.regexp_replace(whole_form, pattern, name)
    digests = known.select("licence", canonical_lines(F.col("text")).alias("lines")).select("licence", whole_form.alias("form"))
    digests = digests.where("form <> ''").select("licence", F.sha2("form", 256).alias("digest"))
    digests = digests.groupBy("digest").agg(F.min("licence").alias("licence")).checkpoint()
    forms = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), canonical_lines(F.col("text")).alias("lines"))
    # Digests of the whole text, numbered 0, and of its lines: one pass over the texts gives both.
    forms = forms.select("doc_id", "row", F.concat(F.array(whole_form), F.array_distinct(F.filter("lines", lambda line: line != ""))).alias("forms"))
    found = join_small(forms.select("row", F.posexplode("forms").alias("part", "form")).select("row", "part", F.sha2("form", 256).alias("digest")), digests, "digest")
    found = found.groupBy("row").agg(
        F.min(F.when(F.col("part") == 0, F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(F.col("part") > 0, F.col("licence")))).alias("notices"),
    ).checkpoint()
    whole = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"))
    return whole.join(found, "row", "left").select("doc_id", "licence", F.coalesce("notices", F.expr("CAST(array() AS array<string>)")).alias("notices"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document of the folder, by the texts in ``KNOWN``."""
    known = spark.createDataFrame(KNOWN, "licence string, text string")
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"), known)
