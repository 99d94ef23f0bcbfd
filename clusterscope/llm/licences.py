"""Licence scan: texts and lines that are a known licence or licence notice, word for word.

Known and scanned texts are brought to one canonical form (case, punctuation, white space, copyright
lines, equivalent spellings; for whole texts also titles and the names of those who license) and compared by
digest.  All of it is Spark SQL.  Longer licences are files of ``licence_texts``, named by SPDX identifier.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import read_table

#: Short licence texts and the notices that grant a licence in one line, by SPDX identifier.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
]

#: Spellings that licence comparison treats alike, and the one that stands for both.
EQUIVALENT = [
    ("licence", "license"), ("sub license", "sublicense"), ("organisation", "organization"),
    ("non infringement", "noninfringement"), ("merchantibility", "merchantability"), ("copyright owner", "copyright holder"),
    ("https", "http"),
]

#: What differs between copies of one licence, as patterns in whole canonical texts, and what stands for it.
VARIABLE = [
    (r"^(?:(?:this software is released under )?(?:the )?(?:(?:mit|isc|x11|zlib|boost software|(?:new |modified |simplified |revised )?bsd|bsd [023] clause|[023] clause bsd)"
     r" license(?: (?:mit|isc|zlib|bsd(?: [023] clause)?))?|all rights reserved) )+", ""),
    (r"\b(?:[1-4]|[a-d]|o) (?=redistributions? |neither the name|the names? of |the origin of |altered source |this notice may )", ""),
    (r"neither the names? of .{1,200}? nor the names? of (?:its|their|any|other|the)? ?contributors", "neither name nor contributors"),
    (r"this software is provided by .{1,200}? as is", "this software is provided as is"),
    (r"in no event shall .{1,200}? be liable", "in no event shall they be liable"),
]

COPYRIGHT_LINE = r"(?m)^\W*(?:copyright|©|\(c\))(?!\s+(?:notice|holder|owner|law)).*$"
MARKS = """.,;:!?"'`()[]{}<>*_#=~|/\\-–—“”‘’"""


def canonical_lines(text: Column) -> Column:
    """The lines of a text in lower case and one spelling, single spaces between words, no marks or copyright lines."""
    plain = F.translate(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), MARKS, " " * len(MARKS))
    plain = F.regexp_replace(plain, r"[^\S\n]+", " ")
    for spelling, chosen in EQUIVALENT:
        plain = F.replace(plain, F.lit(spelling), F.lit(chosen))
    return F.split(plain, " ?\n ?")


def whole_form(lines: Column) -> Column:
    """One canonical form of a whole text, whoever licenses by it and with or without a title."""
    text = F.trim(F.array_join(F.filter(lines, lambda line: F.trim(line) != ""), " "))
    text = F.regexp_replace(text, " +", " ")
    for pattern, chosen in VARIABLE:
        text = F.regexp_replace(text, pattern, chosen)
    return text


def known_licences() -> list[tuple[str, str]]:
    """(licence, text) of all known texts and notices; a text with instructions after its terms also without them."""
    known = list(KNOWN)
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        known += [(path.stem, version) for version in dict.fromkeys([text, terms + end, terms])]
    return known


def find_licences(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, licence, whole_text, lines): the known licences each document states.

    ``known``, a small table, has columns licence and text.  ``whole_text`` tells whether the document as a
    whole is that licence, ``lines`` how many of its lines are.  Documents without one, null and empty texts
    give no row; repeated rows of a doc_id add up, null ids count as one document.  Other columns are ignored.
    """
    whole = whole_form(F.col("lines"))
    forms = known.select("licence", canonical_lines(F.col("text")).alias("lines")).select("licence", whole.alias("form"))
    forms = forms.where("form <> ''")
    digests = forms.select(F.sha2("form", 256).alias("digest"), "licence").distinct()
    lengths = [row[0] for row in forms.select(F.length("form")).distinct().collect()]
    rows = docs.select(F.col(id_col).alias("doc_id"), canonical_lines(F.col(text_col)).alias("lines")).where("lines is not null")
    parts = F.concat(
        F.array(F.struct(F.lit(True).alias("whole_text"), whole.alias("part"))),
        F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole_text"), F.trim(line).alias("part"))),
    )
    fitting = F.filter(parts, lambda part: F.length(part["part"]).isin(lengths))  # texts of another length differ
    found = rows.select("doc_id", F.inline(fitting)).withColumn("digest", F.sha2("part", 256)).join(F.broadcast(digests), "digest")
    return found.groupBy("doc_id", "licence").agg(
        F.max("whole_text").alias("whole_text"), F.count(F.when(~F.col("whole_text"), 1)).alias("lines")
    )


def document_licences(spark, tables_dir: str) -> DataFrame:
    """Known licences and licence notices in every text of ``documents``."""
    return find_licences(read_table(spark, tables_dir, "documents"), spark.createDataFrame(known_licences(), "licence string, text string"))
