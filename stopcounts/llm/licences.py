"""Recognise texts that are a known licence or licence notice, word for word.

Case, punctuation, copyright lines, names of rights holders and equivalent
spellings are normalised, and the digest of the whole text is looked up among
those of known licences.  Everything is a DataFrame operation.

The full texts are the files in ``licence_texts``, named by SPDX identifier;
the notices are the licences' own and the usual one-line statements.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import product
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence guidelines treat as equal.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "merchantability": "merchantibility",
             "organisation": "organization", "favour": "favor", "acknowledgement": "acknowledgment", "https": "http"}

# A line that names a rights holder, not one of a licence's own sentences that happens to begin there.
_RIGHTS = (r"(?im)^[^\w\n]*(?:all rights reserved\W*$|(?:©|\(c\)(?=\W*(?:copyright|\d{4}))|copyright(?!\W+(?:holders?|notices?|and|laws?|owner|ownership|line"
           r"|disclaimer|interest|the\W+software|licen[sc]e|resulting|on|permission|patent|statement|or|of|also|like|those|treaty|are|if|doctrines)\b))[^\n]*)")

# Places that each rights holder or publisher fills in, in normalised text.
_FILLED_IN = {
    r"\b(neither the names?) of .+? (nor the names) of (?:its|any|the|other) ": "$1 $2 ",
    r"\b(is provided by) .+? (as is)\b": "$1 $2",
    r"\b(in no event shall) .+? (be liable)\b": "$1 $2",
    r"\b(as is and) .+? disclaims? (all warranties)\b": "$1 $2",
    r"\b(?:51 franklin|59 temple|675 mass) .{1,60}?\b(?:02110 1301|02111 1307|02139)(?: usa)?\b": "fsf",
}

# Names under which one-line notices refer to each licence.
NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD 2-Clause \"Simplified\" License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD 3-Clause \"New\" or \"Revised\" License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
    "ISC": ["ISC License", "ISC License (ISC)"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
}
GNU = {"GPL": ("General Public License", "program", "123"), "LGPL": ("Lesser General Public License", "library", "2.1 3"), "AGPL": ("Affero General Public License", "program", "3")}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

_VERBS = ("Licensed", "Released", "Distributed", "Published", "Available", *(
    f"This {what} is {verb}" for what in ("work", "project", "software", "program", "library", "package", "code", "file") for verb in ("licensed", "released", "distributed")))
_GNU_NOTICE = """This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by
the Free Software Foundation, {version}. This {what} is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more
details. You should have received a copy of the GNU {name} along with this {what}; if not, {where}"""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
limitations under the License."""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def _full_texts():
    """Each full text as it is published: with or without a title, numbers of short lists and the advice after its terms."""
    for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        licence, text = path.stem, path.read_text(encoding="utf-8")
        forms = [text]
        if (end := text.find("END OF TERMS AND CONDITIONS")) > 0:
            forms += [text[:end], text[:end] + "END OF TERMS AND CONDITIONS"]
        if len(text) < 2000:
            forms.append(re.sub(r"(?m)^\s*\d\. ", "", text))
            forms += [f"{the}{name}\n{form}" for the, name, form in product(("", "The "), NAMES.get(licence, ()), forms)]
        yield from ((licence, form) for form in forms)


def _notices():
    names = {licence: list(found) for licence, found in NAMES.items()}
    for short, (name, what, versions) in GNU.items():
        for version in versions.split() if " " in versions else versions:
            licence = f"{short}-{version if '.' in version else version + '.0'}"
            names[licence] = [f"{start}{middle}{version}{end}" for start, middle, end in product(
                (f"GNU {name}", f"GNU {short}", short), (", version ", " v", " "), ("", ".0") if "." not in version else ("",))]
            names[licence] += [f"{x} or later" for x in names[licence]]
            wordings = f"version {version} of the License", f"either version {version} of the License, or (at your option) any later version"
            places = "see <https://www.gnu.org/licenses/>.", "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
            for wording, place, thing in product(wordings, places, {what, "program"}):
                yield licence, _GNU_NOTICE.format(what=thing, name=name, version=wording, where=place)
            yield from ((licence, f"SPDX-License-Identifier: {licence}-{which}") for which in ("only", "or-later"))
    for (short, name), version in product(CREATIVE_COMMONS.items(), ("3.0", "4.0")):
        kind = "International" if version == "4.0" else "Unported"
        names[f"CC-{short}-{version}"] = [f"{start} {version}{end}" for start, end in product((f"CC {short}", f"Creative Commons {name}"), ("", " License", f" {kind}", f" {kind} License"))]
    for licence, found in names.items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        yield from ((licence, f"{verb} under {the}{name}") for verb, the, name in product(_VERBS, ("", "the ", "a "), found))
    yield from (("Apache-2.0", _APACHE_NOTICE), ("MPL-2.0", _MPL_NOTICE))


# Known licences and the notices that refer to them.
KNOWN = (*_full_texts(), *_notices(), ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."))


def canonical(text: Column) -> Column:
    """Lower-case words without copyright lines and rights holders, in one spelling."""
    bare = F.regexp_replace(text, _RIGHTS, " ")
    plain = F.btrim(F.regexp_replace(F.lower(bare), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS.items():
        plain = F.regexp_replace(plain, rf"\b{spelling}\b", usual)
    for place, rest in _FILLED_IN.items():
        plain = F.regexp_replace(plain, place, rest)
    return plain


def telling_words(known: DataFrame) -> list[str]:
    """A few long words of which every text of ``known`` has one, in all their spellings; a text with none of them is no known licence."""
    left = [set(re.findall("[a-z]{8,}", r["plain"])) or set(r["plain"].split()) for r in known.select(canonical(F.col("text")).alias("plain")).distinct().collect()]
    left, chosen = [words for words in left if words], []
    while left:
        counts = Counter(word for words in left for word in words)
        chosen.append(max(counts, key=lambda word: (counts[word], word)))
        left = [words for words in left if chosen[-1] not in words]
    return sorted({*chosen, *(spelling for spelling, usual in SPELLINGS.items() if usual in chosen)})


def match_licences(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``texts`` (with a column ``text``) that are a known licence, with its ``licence``.

    ``known`` has ``licence`` and ``text``.  Empty texts match nothing; a text
    known under two names gives the first of them.  A column ``licence`` of ``texts``
    is replaced, all others stay.
    """
    digests = known.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest"), canonical(F.col("text")).alias("plain"))
    digests = digests.where("plain <> ''").groupBy("digest").agg(F.min("licence").alias("licence"))
    rows = texts.select(F.struct(*[c for c in texts.columns if c != "licence"]).alias("row"), F.sha2(canonical(F.col("text")), 256).alias("digest"))
    return rows.join(F.broadcast(digests), "digest").select("row.*", "licence")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences in the whole ``documents`` table: those that a full text or one of its full lines states."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("text"), F.lit(False).alias("whole_text"))
    known = spark.createDataFrame(KNOWN, "licence string, text string")
    # Texts without any of these words need no digest.
    likely = docs.withColumn("whole_text", F.lit(True)).union(lines).where(F.lower("text").rlike("|".join(telling_words(known))))
    found = match_licences(likely, known)
    return found.groupBy("doc_id", "licence").agg(F.count("*").alias("n_places"), F.max("whole_text").alias("whole_text"))
