"""Licence texts and notices in documents, found by digest.

A whole text, each paragraph and each line are brought into one canonical
form (lower case, no punctuation, no copyright lines, one spelling) and their
digests are looked up among those of known licences.  Built-in functions only.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Full texts, in a folder for each SPDX identifier.
TEXTS = Path(__file__).parent / "licence_texts"
#: Headings that stand above short texts or are left out.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "BSD License"],
}
#: Instructions after this line are often left out.
_TERMS_END = re.compile("END OF TERMS AND CONDITIONS")

#: Short texts and notices by SPDX identifier.
KNOWN = {
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
        IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
        THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
        "Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
        USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
        OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
        "Licensed under the ISC License.", "SPDX-License-Identifier: ISC"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.""",
        "SPDX-License-Identifier: Apache-2.0"],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
}

#: Spellings that mean the same, as pattern and replacement, applied in order.
SPELLINGS = [("licence", "license"), ("https ", "http "), ("this (?:software|file|project) is licensed", "this work is licensed"),
             ("non infringement", "noninfringement"), (" v(?:ersion)? ?(?=[0-9])", " version ")]


#: Copyright lines, postal addresses below them, and numbers of list items.
_LEFT_OUT = (r"(?m)^[^\p{L}\n©(]*(?:copyright\b(?= *(?:\(c\)|©|[0-9\[{<]))|\(c\)|©|all rights reserved|franklin st|temple place|mass ave).*$"
             r"|^[ \t]*\(?[0-9]{1,2}[.)](?=[ \t])")


def known_licences() -> dict[str, list[str]]:
    """``KNOWN`` and the texts of ``TEXTS``, with and without headings and closing instructions."""
    known = {licence: list(texts) for licence, texts in KNOWN.items()}
    for path in sorted(TEXTS.glob("*/*.txt")):
        known.setdefault(path.parent.name, []).append(path.read_text("utf-8"))
    for licence, texts in known.items():
        texts += [text[:end.end()] for text in texts if (end := _TERMS_END.search(text))]
        texts += [f"{title}\n{text}" for title in TITLES.get(licence, []) for text in texts if len(text) > 500]
    return known


def canonical(text: Column) -> Column:
    """A text in canonical form, its line breaks kept."""
    text = F.regexp_replace(F.lower(text), _LEFT_OUT, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, spelling in SPELLINGS:
        text = F.regexp_replace(text, pattern, spelling)
    return text


def _joined(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def licences(docs: DataFrame, known: dict[str, list[str]] | None = None, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """One row per document id and licence: ``doc_id``, ``licence``, ``scope``.

    ``scope`` says whether the whole ``text``, a ``paragraph`` or a ``line``
    equals the licence; the widest is given.  Documents without a licence, and
    null or empty texts, have no row.  ``known`` defaults to ``known_licences()``.
    """
    known = known_licences() if known is None else known
    listed = docs.sparkSession.createDataFrame([(k, t) for k, texts in known.items() for t in texts],
                                               "licence string, known string")
    listed = listed.select("licence", _digest(_joined(canonical(F.col("known")))).alias("digest")).distinct()

    def units(text: Column) -> Column:
        lines = F.transform(F.split(text, "\n"), lambda x: F.trim(x))
        paragraphs = F.transform(F.split(text, r"\n ?\n\s*"), _joined)
        return F.array_distinct(F.concat(
            F.array(F.struct(_digest(_joined(text)).alias("digest"), F.lit(0).alias("scope"))),
            F.transform(paragraphs, lambda x: F.struct(_digest(x).alias("digest"), F.lit(1).alias("scope"))),
            F.transform(lines, lambda x: F.struct(_digest(x).alias("digest"), F.lit(2).alias("scope")))))

    text = canonical(F.coalesce(docs[text_column].cast("string"), F.lit("")))
    read = docs.select(docs[id_column].alias("doc_id"),
                       F.explode(F.transform(F.array(text), units)[0]).alias("unit"))
    read = read.select("doc_id", "unit.digest", "unit.scope")
    found = read.join(F.broadcast(listed), "digest")  # as many rows as there are known texts
    return found.groupBy("doc_id", "licence").agg(F.min("scope").alias("scope")).select(
        "doc_id", "licence", F.element_at(F.array(*map(F.lit, ("text", "paragraph", "line"))), F.col("scope") + 1).alias("scope"))
