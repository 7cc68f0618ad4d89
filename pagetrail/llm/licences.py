"""Recognising licence texts and notices by a digest of their canonical form."""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""
_ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_BSD_START = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
"""
_BSD_THIRD = """
3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission.
"""
_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""
_APACHE_PLACE = "\nhttp://www.apache.org/licenses/LICENSE-2.0"
_APACHE_TERMS = """
Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def _gnu_headers() -> list[tuple[str, str]]:
    """The headers that the GNU licences ask for in every file."""
    out = []
    for short, name, version in [
            ("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Lesser General", "2.1"),
            ("LGPL", "Lesser General", "3"), ("LGPL", "Library General", "2"),
            ("AGPL", "Affero General", "3")]:
        spdx = f"{short}-{version if '.' in version else version + '.0'}"
        for work in ("program", "library", "file", "software"):
            grant = (f"This {work} is free software: you can redistribute it and/or modify it under "
                     f"the terms of the GNU {name} Public License as published by the Free Software "
                     "Foundation, ")
            later = f"either version {version} of the License, or (at your option) any later version."
            rest = (f"\nThis {work} is distributed in the hope that it will be useful, but WITHOUT ANY "
                    "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
                    f"PARTICULAR PURPOSE. See the GNU {name} Public License for more details.\n"
                    f"You should have received a copy of the GNU {name} Public License along with "
                    f"this {work}. If not, see <https://www.gnu.org/licenses/>.")
            out += [(f"{spdx}-{kind}", grant + which + end) for end in ("", rest)
                    for kind, which in [("or-later", later), ("only", f"version {version}."),
                                        ("only", f"version {version} of the License.")]]
    return out


#: Licences by SPDX id, with short texts and notices that stand for them.
KNOWN = [
    ("MIT", "MIT License\n" + _PERMISSION), ("MIT", "The MIT License (MIT)\n" + _PERMISSION),
    ("MIT", _PERMISSION), ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("ISC", "ISC License\n" + _ISC_GRANT + ", provided that the above copyright notice and this "
            "permission notice appear in all copies.\n" + _ISC_TERMS),
    ("ISC", _ISC_GRANT + ", provided that the above copyright notice and this permission notice "
            "appear in all copies.\n" + _ISC_TERMS),
    ("0BSD", _ISC_GRANT + ".\n" + _ISC_TERMS),
    ("BSD-2-Clause", _BSD_START + _BSD_END),
    ("BSD-2-Clause", "BSD 2-Clause License\n" + _BSD_START + _BSD_END),
    ("BSD-3-Clause", _BSD_START + _BSD_THIRD + _BSD_END),
    ("BSD-3-Clause", "BSD 3-Clause License\n" + _BSD_START + _BSD_THIRD + _BSD_END),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("Apache-2.0", _APACHE_HEADER.split("\n")[0]), ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", _APACHE_HEADER + _APACHE_PLACE),
    ("Apache-2.0", _APACHE_HEADER + _APACHE_PLACE + _APACHE_TERMS),
    ("MPL-2.0", _MPL_HEADER), *_gnu_headers(),
]
#: The first line of what follows a licence's terms; many copies leave it out.
_APPENDIX = re.compile(r"^.*\b(?:how to (?:apply|use) th|exhibit a ?-).*$", re.I | re.M)
_END = re.compile(r"^\s*END OF TERMS AND CONDITIONS\s*\Z", re.M)


def full_texts() -> list[tuple[str, str]]:
    """The long licences shipped with this package, whole and without their appendix."""
    out = []
    for file in sorted(resources.files(__package__).joinpath("licence_texts").iterdir(),
                       key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        out.append((name, text))
        if appendix := _APPENDIX.search(text):
            terms = text[:appendix.start()]
            out += [(name, t) for t in dict.fromkeys((terms, _END.sub("", terms)))]
    return out


#: Spellings that mean the same, as patterns over lower-case text without punctuation.
EQUIVALENT = [
    ("licenc", "licens"), ("sub licens", "sublicens"), ("non infringement", "noninfringement"),
    (r"\bgnu gpl\b", "gnu general public license"), (r"\bv(?:er(?:sion)?)? ?(?=[0-9])", "version "),
    (r"\bcreative commons attribution\b", "cc by"), (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"), (r"\bhttps\b", "http"), (r"\b([0-9]+) 0\b", "$1"),
]
_RESERVED = "all rights reserved"
#: In any spelling, each text in :data:`KNOWN` and each long licence has one of these.
_HINTS = ("licen", "gpl", "permission", "redistribution", "reserved", "domain")
#: How the text after a copyright notice goes on, where the holder's name ends.
_AFTER_NAME = (r"(?i:permission\s+(?:is|to)\b|redistribution\b|everyone\s+is\b|licen[sc]ed\b|"
               r"released\b|this\b|unless\b|contributor\(s\)|gnomovision\s+comes\b)")
#: The word with a sign, a year or a place for one; a sign with a year; or, at the start
#: of a line, the word with a name.  The word alone also occurs inside licences.
_MARK = (r"(?:(?i:(?:(?:\(c\)|©)\s*)?\bcopyright[\s:]*(?:\(c\)|©|(?:19|20)[0-9]{2}\b|"
         r"[\[{<(](?:yyyy|year)[\]}>)])|(?:\(c\)|©)\s*(?:19|20)[0-9]{2}\b)|©|"
         r"(?m:^)[^\p{L}\p{N}\n\"“]*Copyright (?!Holder|Owner|Notice|Law|Act|License)(?=\p{Lu}))")
#: Names may go on in the next lines of their paragraph, up to the licence or the next notice.
_NOTICE = (_MARK + r"(?:(?:(?!\n\s*\n)[\s\S])*?(?<!\s)(?=\s+" + _AFTER_NAME
           + r"|\n[^\p{L}\p{N}\n]*(?i:copyright\b|\(c\)|©))|[^\n]*)")


def _canonical(text: Column) -> Column:
    """Lines in lower case, with single spaces for punctuation, without copyright notices."""
    text = F.translate(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\r", "\n")
    text = F.lower(F.regexp_replace(text, _NOTICE, "\n"))
    text = F.regexp_replace(F.replace(text, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}\n]+", " ")
    return F.trim(F.regexp_replace(text, r" ?\n ?", "\n"))


def _one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\n+", " "))


def _one_spelling(text: Column) -> Column:
    """The text with one spelling for equivalent ones."""
    out = text
    for pattern, one in EQUIVALENT:
        out = F.regexp_replace(out, pattern, one)
    # Few lines hold one of these spellings; the others skip the replacements.
    return F.when(text.rlike("|".join(p for p, _ in EQUIVALENT)), out).otherwise(text)


def _digest(text: Column) -> Column:
    """Digest of a canonical text; "all rights reserved" counts only where it is all there is."""
    rest = F.trim(F.regexp_replace(text, rf"(?:^| ){_RESERVED}(?= |$)", ""))
    return F.sha2(F.when(text.contains(_RESERVED) & (rest != ""), rest).otherwise(text), 256)


def known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """``digest, licence`` of licence texts given as ``(licence, text)``."""
    # Literals keep the table inside the JVM; a local one would start Python workers.
    rows = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text"))
                     for name, text in known]).cast("array<struct<licence:string,text:string>>")
    table = spark.range(1).select(F.explode(rows).alias("known")).select("known.*")
    return (table.select("licence", _one_line(_canonical(F.col("text"))).alias("unit"))
            .select("licence", _digest(_one_spelling(F.col("unit"))).alias("digest")).groupBy("digest").agg(F.min("licence").alias("licence")))


def find_licences(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id, scope, licence, times``: documents that are a known licence or have its notice.

    ``scope`` is ``text`` where the entire document equals a known text in
    canonical form, however its lines are broken, ``paragraph`` where several
    lines between empty ones do, and ``line`` where a single line does;
    ``times`` counts them.  Null and empty texts match nothing.  The known texts,
    which ship with the package, are the broadcast side of the join, so documents
    are not shuffled.
    """
    hints = _HINTS if known is None else ("",)
    known = KNOWN + full_texts() if known is None else known

    def hinted(text: Column) -> Column:
        return reduce(or_, [text.contains(h) for h in hints])

    def units(scope: str, texts: Column) -> Column:
        return F.transform(texts, lambda x: F.struct(F.lit(scope).alias("scope"), x.alias("unit")))

    text = F.col("text")
    clean = docs.where(hinted(F.lower(text))).select("doc_id", _canonical(text).alias("text"))
    found = clean.select("doc_id", F.explode(F.concat(
        units("text", F.array(_one_line(text))),
        units("paragraph", F.transform(F.filter(F.split(text, r"\n{2,}"),
                                                lambda x: F.trim(x, F.lit("\n")).contains("\n")),
                                       _one_line)),
        units("line", F.split(text, r"\n+")))).alias("u")).where(
        (F.col("u.unit") != "") & hinted(F.col("u.unit")))
    return (found.select("doc_id", "u.scope", _one_spelling(F.col("u.unit")).alias("unit"))
            .select("doc_id", "scope", _digest(F.col("unit")).alias("digest"))
            .join(F.broadcast(known_digests(docs.sparkSession, known)), "digest")
            .groupBy("doc_id", "scope", "licence").agg(F.count(F.lit(1)).alias("times")))
