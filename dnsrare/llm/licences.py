"""Find known licence texts and notices by their canonical form.

A text and a known licence are the same if they differ only in case,
punctuation, white space, copyright lines or accepted spellings.  Both sides
are brought to that canonical form.  Notices are whole lines or paragraphs,
whose digests are joined.  The terms of a full licence are found anywhere in a
document, whatever stands around them and however their paragraphs are parted.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsrare.tables import read_table

# Lines that only name the holder of a copyright.
_COPYRIGHT_LINE = r"(?im)^\W*(?:copyright\s*(?:\(c\)|©|[0-9]{4}|<)|\(c\)\s*[0-9]{4}|©|all rights reserved)[^\n]*$"
# Spellings that licence texts use for one another, in canonical form.
SPELLINGS = {
    "licence": "license", "acknowledgement": "acknowledgment", "analogue": "analog", "authorise": "authorize",
    "behaviour": "behavior", "favour": "favor", "fulfil ": "fulfill ", "judgement": "judgment", "merchantibility":
    "merchantability", "non commercial": "noncommercial", "organisation": "organization", "per cent": "percent",
    "programme": "program", "recognise": "recognize", "https": "http",
}

_AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_END = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_BSD_START = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
# Identifier and text of the known licences, and of the notices that stand for one.
KNOWN = (
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""" + _AS_IS),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
""" + _ISC_END),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted.
""" + _ISC_END),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-3-Clause", _BSD_START + _BSD_NAMES + _BSD_END),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0-or-later", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
)
# Long licences are kept as files; their terms run from the first of these marks to the second, or to the end.
TEXTS = Path(__file__).with_name("licence_texts")
TERMS = {
    "Apache-2.0": ("1. Definitions.", "END OF TERMS AND CONDITIONS"),
    "GPL-1.0": ("0. This License Agreement applies", "END OF TERMS AND CONDITIONS"),
    "GPL-2.0": ("0. This License applies", "END OF TERMS AND CONDITIONS"),
    "GPL-3.0": ("0. Definitions.", "END OF TERMS AND CONDITIONS"),
    "LGPL-2.0": ("0. This License Agreement applies", "END OF TERMS AND CONDITIONS"),
    "LGPL-2.1": ("0. This License Agreement applies", "END OF TERMS AND CONDITIONS"),
    "LGPL-3.0": ("0. Additional Definitions.", None),
    "MPL-1.1": ("1. Definitions.", "EXHIBIT A -"),
    "MPL-2.0": ("1. Definitions", "Exhibit A - "),
    "CC0-1.0": ("Statement of Purpose", None),
    "GFDL-1.2": ("0. PREAMBLE", "ADDENDUM: How to use"),
    "GFDL-1.3": ("0. PREAMBLE", "ADDENDUM: How to use"),
    "Artistic-1.0-Perl": ("Definitions", "The End"),
}
# Every full licence has one of these.
_SAID = ("warrant", "licens")
# Words of the titles that stand above licences.
_TITLES = """the a mit x11 expat isc bsd 0bsd 0 1 2 3 zero two three clause new revised modified simplified free apache gnu
general lesser library public mozilla creative commons artistic documentation software license version v2 v3 text file terms
and conditions end of"""
# What full licences say in the holder's own words, and how they number conditions, in canonical form.
_OWN_WORDS = {
    r"\bprovided by .{1,200}? as is\b": "provided by as is",
    r"\bin no event shall .{1,200}? be liable\b": "in no event shall be liable",
    r"\bneither the names? of .{1,200}? nor the names? of .{1,200}? may be used\b": "neither name may be used",
    r"\b(?:[0-9]|[a-c]|i{1,3}) (?=redistributions (?:of source|in binary)|neither name may)": "",
}


def canonical(text: Column) -> Column:
    """Lower-case words joined by single spaces, without copyright lines, in one spelling."""
    plain = F.lower(text)
    # Most texts name no holder, and the pattern for such lines is slow.
    named = F.lit(False)
    for mark in ("copyright", "(c)", "©", "all rights reserved"):
        named = named | F.contains(plain, F.lit(mark))
    plain = F.when(named, F.regexp_replace(plain, _COPYRIGHT_LINE, "")).otherwise(plain)
    plain = F.concat(F.btrim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for other, spelling in SPELLINGS.items():
        plain = F.replace(plain, F.lit(other), F.lit(spelling))
    return F.btrim(plain)


def licence_digests(spark, known=KNOWN) -> DataFrame:
    """(licence, digest) of every known text."""
    table = spark.createDataFrame(list(known), "licence string, text string")
    return table.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()


def _plain_terms(text: Column) -> Column:
    """Canonical form without the words that each holder fills in."""
    plain = canonical(text)
    for own, common in _OWN_WORDS.items():
        plain = F.regexp_replace(plain, own, common)
    return F.concat(F.lit(" "), plain, F.lit(" "))


def licence_terms(spark) -> DataFrame:
    """(licence, terms, around) of every full licence; around are the words that may stand beside its terms."""
    rows = [(name, text, "") for name, text in KNOWN if "warrant" in text.lower()]
    for name, (begin, end) in TERMS.items():
        text = (TEXTS / f"{name}.txt").read_text(encoding="utf-8")
        first = text.index(begin)
        last = text.index(end, first) if end else len(text)
        rows.append((name, text[first:last], text[:first] + " " + text[last:]))
    table = spark.createDataFrame(rows, "licence string, terms string, around string")
    around = F.split(canonical(F.concat_ws(" ", "around", F.lit(_TITLES))), " ")
    return table.select("licence", _plain_terms(F.col("terms")).alias("terms"), F.array_distinct(around).alias("around"))


def find_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, licence, whole) of every full licence in a document.

    ``whole`` tells that beside the terms there are only words of the licence's
    own title, preamble and appendix.
    """
    lower = F.lower("text")
    able = docs.filter(F.contains(lower, F.lit(_SAID[0])) | F.contains(lower, F.lit(_SAID[1])))
    plain = able.select("doc_id", _plain_terms(F.col("text")).alias("plain"))
    rest = F.split(F.btrim(F.replace("plain", F.col("terms"), F.lit(" "))), " +")
    return plain.join(F.broadcast(terms), F.contains("plain", "terms")).select(
        "doc_id", "licence", (F.size(F.array_except(rest, F.concat("around", F.array(F.lit(""))))) == 0).alias("whole"))


def find_licences(docs: DataFrame, digests: DataFrame) -> DataFrame:
    """Licences of every document that holds one.

    Full licences are found anywhere.  Notices are compared with the whole
    document, its paragraphs (parted by empty lines) and its lines.  Returns doc_id, licences (sorted
    identifiers) and whole_text, true if the document is nothing but a
    licence.  Null and empty texts hold none; a repeated doc_id gives one row.
    ``digests`` is broadcast: it holds one short row per known text.
    """
    text = F.coalesce("text", F.lit(""))
    piece = lambda parts, whole: F.transform(parts, lambda t: F.struct(t.alias("text"), F.lit(whole).alias("whole")))
    pieces = F.concat(piece(F.array(text), True), piece(F.split(text, r"\n\s*\n"), False), piece(F.split(text, "\n"), False))
    hashed = docs.select("doc_id", F.explode(pieces).alias("piece")).select(
        # Never null, so that the join need not compute it a second time to test that.
        "doc_id", "piece.whole", F.coalesce(F.sha2(canonical(F.col("piece.text")), 256), F.lit("")).alias("digest"))
    return (
        hashed.join(F.broadcast(digests), "digest").select("doc_id", "licence", "whole")
        .unionByName(find_terms(docs, licence_terms(docs.sparkSession)))
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("licence")).alias("licences"), F.max("whole").alias("whole_text")))


def licence_scan_job(spark, data_dir: str) -> DataFrame:
    """Documents that hold a known licence text or notice."""
    return find_licences(read_table(spark, data_dir, "documents"), licence_digests(spark))
