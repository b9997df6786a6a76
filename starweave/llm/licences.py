"""Licence notices recognised by the order of their sentences.

A text is normalised (lower case, letters and digits only) and searched for
the known sentences of public licences, each from the start of a sentence or
line to the end of one, however its lines are wrapped. The identifiers found, in
order, are then matched against rules: a rule names a licence and the sentences
that must follow each other for it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.tables import table

# Sentences of public licences and their usual notices, normalised, by identifier.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-notice-long": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit-notice": "released under the mit license",
    "mit-notice-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-as-is": "the software is provided as is and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-no-warranty": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "gpl-notice": "this work is licensed under the gnu general public license version 3",
    "gpl2-notice": "this work is licensed under the gnu general public license version 2",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-long": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc-by-sa-long": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-nc-long": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-work": "this work is licensed under cc by 4 0",
    "cc-by-sa-work": "this work is licensed under cc by sa 4 0",
    "cc-by-nc-work": "this work is licensed under cc by nc 4 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "all-rights": "all rights reserved",
    "apache-title": "apache license version 2 0 january 2004",
    "gpl-title": "gnu general public license version 3 29 june 2007",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "lgpl-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl-title": "gnu affero general public license version 3 19 november 2007",
    "mpl-title": "mozilla public license version 2 0",
    "epl-title": "eclipse public license v 2 0",
    "boost-title": "boost software license version 1 0 august 17th 2003",
    "zlib-altered": "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
}

# A licence holds where these sentences follow each other among the recognised ones.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-notice-long"]),
    ("Apache-2.0", ["apache-comply", "apache-copy"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-licensed"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0", ["gpl-notice"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-2.0", ["gpl2-notice"]),
    ("GPL-2.0-or-later", ["gpl2-free"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-4.0", ["cc-by-long"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-work"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-long"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-work"]),
    ("Unlicense", ["unlicense"]),
    ("all-rights-reserved", ["all-rights"]),
    ("Apache-2.0", ["apache-title"]),
    ("GPL-3.0", ["gpl-title"]),
    ("GPL-2.0", ["gpl2-title"]),
    ("LGPL-3.0", ["lgpl-title"]),
    ("AGPL-3.0", ["agpl-title"]),
    ("MPL-2.0", ["mpl-title"]),
    ("EPL-2.0", ["epl-title"]),
    ("BSL-1.0", ["boost-title"]),
    ("Zlib", ["zlib-altered"]),
]
# The rule of these licences doesn't hold where this sentence comes next.
NOT_BEFORE = {"BSD-2-Clause": "bsd-names"}

# Lines such as "SPDX-License-Identifier: MIT" name a licence by its identifier.
for _licence in {licence: None for licence, _ in RULES if licence != "all-rights-reserved"}:
    _name = _licence.lower().replace("-", " ").replace(".", " ")
    for _suffix in ("", " only") if _licence.split("-")[0] in ("GPL", "LGPL", "AGPL") and "later" not in _name else ("",):
        _sentence = f"spdx-{_name}{_suffix}".replace(" ", "-")
        SENTENCES[_sentence] = f"spdx license identifier {_name}{_suffix}"
        RULES.append((_licence, [_sentence]))

# Every known sentence has one of these; texts without any need no closer look.
TRIGGERS = ("licens", "permission", "permitted", "redistribut", "warrant", "reserved", "public domain",
            "altered source")

_END = "\u0001"
# Between two words: a space, a line end, or a stop inside the sentence ("free software: you can", "v. 2.0").
_GAP = f"(?:[ \n]|{_END}\n?)"
# What may stand before a notice in its sentence: a number, "this project is", or a copyright line.
_LEAD = (f"(?:[0-9] |(?:this|the){_GAP}(?:project|file|work|software|program|code|library|package|repository|module)"
         f"{_GAP}is{_GAP}|copyright(?: [a-z0-9]+){{0,30}}? )?")
_KNOWN = (f"(?:^|(?<=[\n{_END}])){_LEAD}("
          + "|".join(s.replace(" ", _GAP) for s in SENTENCES.values()) + f")(?=[\n{_END}]|$| see )")


def _normalised(text: Column) -> Column:
    """Words of ``text`` with a space, a line end or a mark for the end of a sentence between them."""
    marked = F.regexp_replace(F.lower(text), r"[.;:!?]+[\"')]*(?=\s|$)", _END)
    words = F.regexp_replace(marked, f"[^a-z0-9{_END}\n]+", " ")
    return F.trim(F.regexp_replace(words, f" ?([\n{_END}]) ?", "$1"))


def _identifiers(text: Column) -> Column:
    """Identifiers of the known sentences of ``text``, in order."""
    known = F.create_map(*[F.lit(x) for sentence in SENTENCES for x in (SENTENCES[sentence], sentence)])
    found = F.regexp_extract_all(_normalised(text), F.lit(_KNOWN), F.lit(1))
    return F.transform(found, lambda s: known[F.regexp_replace(s, f"[\n{_END}]+", " ")])


def licence_notices(docs: DataFrame) -> DataFrame:
    """Licences whose notice stands in a document's text.

    Returns one row per document and licence: doc_id, licence, sentences (the
    identifiers of all known sentences in the text, in order). Documents
    without a notice, and null or empty texts, give no row. Rows that repeat a
    doc_id are scanned each on its own; other columns are not read. The scan
    needs no shuffle.
    """
    text = F.lower("text")
    maybe = docs.where(reduce(or_, [text.contains(t) for t in TRIGGERS]))
    scanned = maybe.select("doc_id", _identifiers(F.col("text")).alias("sentences"))
    sequence = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    holds = {}
    for licence, rule in RULES:
        match = sequence.contains(" " + "  ".join(rule) + " ")
        if licence in NOT_BEFORE and len(rule) > 1:
            match = sequence.rlike(" " + "  ".join(rule) + f" (?! {NOT_BEFORE[licence]} )")
        holds[licence] = holds[licence] | match if licence in holds else match
    licences = F.array_compact(F.array(*[F.when(h, F.lit(licence)) for licence, h in holds.items()]))
    return (scanned.where(F.size("sentences") > 0)
            .select("doc_id", F.explode(licences).alias("licence"), "sentences"))


def licence_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(table(spark, folder, "documents"))
