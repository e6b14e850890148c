"""Licence recognition by known sentences and names.

The words of a text are compared with known licence sentences, wherever these stand and however their lines are
wrapped or commented out, and with the names of licences. Licence rules are ordered sequences of the identifiers
found; a document carries a licence if its own sequence contains the rule's, in order. Everything happens inside
the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIT_GRANT = ("permission is hereby granted free of charge to any person obtaining a copy of this software and "
              "associated documentation files the software to deal in the software without restriction")
_MIT_RIGHTS = (" including without limitation the rights to use copy modify merge publish distribute sublicense and or "
               "sell copies of the software and to permit persons to whom the software is furnished to do so")
_ISC_GRANT = ("permission to use copy modify and {}distribute this software for any purpose with or without fee is "
              "hereby granted")
_ISC_NOTICE = " provided that the above copyright notice and this permission notice appear in all copies"
_ENDORSE = ("may be used to endorse or promote products derived from this software without specific prior written "
            "permission")

#: Known sentences by identifier, in normal form: lower case, words and numbers with single blanks. Where several
#: match at one place, the longest counts.
SENTENCES = {
    "mit-grant": [_MIT_GRANT, _MIT_GRANT + _MIT_RIGHTS + " subject to the following conditions"],
    "mit0-grant": [_MIT_GRANT + _MIT_RIGHTS],
    "as-is": ["the software is provided as is without warranty of any kind express or implied",
              "the software is provided as is without warranty of any kind express or implied including but not limited "
              "to the warranties of merchantability fitness for a particular purpose and noninfringement"],
    "apache2-limits": ["you may not use this file except in compliance with the license"],
    "gpl-grant": ["this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation either version 3 of the license "
                  "or at your option any later version"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided "
                  "that the following conditions are met"],
    "bsd-advert": ["all advertising materials mentioning features or use of this software must display the following "
                   "acknowledgement"],
    "bsd-endorse": ["neither the name of the copyright holder nor the names of its contributors " + _ENDORSE,
                    "nor the names of its contributors " + _ENDORSE, "nor the names of their contributors " + _ENDORSE,
                    "the name of the author may not be used to endorse or promote products derived from this software "
                    "without specific prior written permission"],
    "isc-grant": [_ISC_GRANT.format(x) + _ISC_NOTICE for x in ("", "or ")],
    "0bsd-grant": [_ISC_GRANT.format(x) for x in ("", "or ")],
    "unlicense-grant": ["this is free and unencumbered software released into the public domain"],
    "zlib-grant": ["permission is granted to anyone to use this software for any purpose including commercial applications "
                   "and to alter it and redistribute it freely"],
    "boost-grant": ["permission is hereby granted free of charge to any person or organization obtaining a copy of the "
                    "software and accompanying documentation covered by this license"],
}

_VERSION = "(?: version| v)? ?v?"
_LATER = "(?: or)?(?: at your option)?(?: any)? (?:later|newer|greater|higher)(?: versions?)?"


def _gnu(kind: str, short: str, version: str) -> str:
    return (f"(?:gnu )?(?:{kind}general public license|{short})(?: (?:gnu )?{short})?(?: license)?"
            f"(?: as published by the free software foundation)?(?: either)?{_VERSION}{version}(?: 0)?(?: only)?"
            "(?: of the license)?(?: as published by the free software foundation)?")


_GNU = [("gpl2", "GPL-2.0", _gnu("", "gpl", "2")), ("gpl3", "GPL-3.0", _gnu("", "gpl", "3")),
        ("lgpl21", "LGPL-2.1", _gnu("lesser ", "lgpl", "2 1")), ("lgpl2", "LGPL-2.0", _gnu("(?:library|lesser) ", "lgpl", "2")),
        ("lgpl3", "LGPL-3.0", _gnu("lesser ", "lgpl", "3")), ("agpl3", "AGPL-3.0", _gnu("affero ", "agpl", "3"))]
_CC_PARTS = {"by": "(?:by|attribution)", "nc": "(?:nc|non ?commercial)", "sa": "(?:sa|share ?alike)",
             "nd": "(?:nd|no ?deriv(?:ative)?s?(?: works)?)"}
_CC = [(f"cc-{kind}{version.removesuffix('.0')}", f"CC-{kind.upper()}-{version}",
        f"(?:cc|creative commons) {' '.join(_CC_PARTS[x] for x in kind.split('-'))}(?: license)?{_VERSION}{version.replace('.', ' ')}")
       for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd") for version in ("4.0", "3.0", "2.5", "2.0", "1.0")]

#: Identifier, licence and a pattern of its names in normal form. The first that matches counts. A family without a
#: version, such as "the GPL", names no licence.
NAMES = (
    ("mit0", "MIT-0", "mit (?:0|no attribution)"),
    ("mit", "MIT", "(?:mit(?! style| like| press)|expat)(?: license mit)?"),
    ("apache2", "Apache-2.0", f"(?:apache(?: software)?(?: license)?|asl){_VERSION}2(?: 0)?"),
    *((f"{name}-later", f"{spdx}-or-later", pattern + _LATER) for name, spdx, pattern in _GNU),
    *_GNU,
    *_CC,
    ("cc0", "CC0-1.0", "(?:creative commons )?(?:cc0|zero|cc zero)(?: license)?(?: version| v)?(?: ?v?1 0)?"),
    ("bsd3", "BSD-3-Clause", "(?:bsd (?:3|three) clause|(?:(?:3|three) clause|new|modified|revised) bsd)"),
    ("bsd2", "BSD-2-Clause", "(?:bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd)"),
    ("0bsd", "0BSD", "(?:0bsd|bsd zero clause|zero clause bsd)"),
    ("isc", "ISC", "isc"),
    ("mpl2", "MPL-2.0", f"(?:mozilla public license|mpl)(?: mpl)?{_VERSION}2(?: 0)?"),
    ("mpl11", "MPL-1.1", f"(?:mozilla public license|mpl)(?: mpl)?{_VERSION}1 1"),
    ("epl2", "EPL-2.0", f"(?:eclipse public license|epl)(?: epl)?{_VERSION}2(?: 0)?"),
    ("epl1", "EPL-1.0", f"(?:eclipse public license|epl)(?: epl)?{_VERSION}1(?: 0)?"),
    ("boost", "BSL-1.0", f"(?:boost software license|bsl){_VERSION}1 0"),
    ("unlicense", "Unlicense", "unlicense"),
    ("zlib", "Zlib", "zlib"),
)
#: Licence, then the identifiers that must follow each other in this order (others may lie between).
RULES = (
    *((spdx, (f"{name}-name",)) for name, spdx, _ in NAMES),
    ("MIT", ("mit-grant", "as-is")),
    ("MIT-0", ("mit0-grant", "as-is")),
    ("GPL-3.0-or-later", ("gpl-grant",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-advert", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
)

#: What stands before the name of a licence that applies ...
_UNDER = ("(?:(?:(?:licensed|released|distributed|available|published|provided|covered|shared|offered|redistribute it|modify it)"
          "(?: [a-z]+){0,3}? under|subject to|governed by)(?: either(?: of)?| both)?(?: the terms(?: and conditions)? of)?"
          "(?: the| an?)?|spdx license identifier)")
#: ... before one that is a line or sentence of its own, before a further one, and after each.
_TITLE = "(?:license (?:osi approved )?)?(?:the )?"
_FURTHER = "(?:license )?(?:and |or )+(?:the )?"
_TAIL = ("(?: (?:international|unported|generic|universal|public|software|license))*"
         "(?:(?: [0-9]{1,2})? (?:january|february|june|november) [0-9]{4})?")


def _normal(text: Column) -> Column:
    """Lower-case words with one blank between them, or one line break where a line or sentence ends."""
    text = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    text = F.regexp_replace(text, "(gpl[- v.0-9]{1,8})\\+", "$1 or later")
    text = F.regexp_replace(text, "[.!?;](?=\\s|\\z)", "\n")
    text = F.regexp_replace(text, "[^\\p{L}\\p{N}\\n]++", " ")
    return F.regexp_replace(F.concat(F.lit("\n"), text, F.lit("\n")), " ?\\n[ \\n]*+", "\n")


def find_licenses(docs: DataFrame, sentences: dict[str, list[str]] = SENTENCES,
                  rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """``doc_id``, ``sentence_ids`` (in text order) and ``licenses`` (distinct, sorted) of every document.

    A known sentence counts anywhere, also inside a longer one. The name of a licence counts after words like
    "licensed under", or as a line or sentence of its own; one that is only talked about doesn't. A null, empty or
    licence-free text has empty arrays. Where one rule's sentences are part of another matching rule's, only the
    longer rule counts.
    """
    known = {text: name for name, texts in sentences.items() for text in texts}
    named = f"(?:{'|'.join(pattern for _, _, pattern in NAMES)}){_TAIL}"
    anywhere = "|".join([
        f" (?:{'|'.join(sorted(known, key=len, reverse=True))})",
        f"(?<!\\bnot|\\bnever|\\blonger) {_UNDER} {named}",
        f"(?<=[a-z0-9])\\G {_FURTHER}{named}",
    ]).replace(" ", "[ \\n]")
    title = f"\\n(?=[^\\n]*(?:license|creative commons|cc|gpl)){_TITLE}{named}(?=\\n)".replace(" ", "[ \\n]")
    pattern = f"(?:{anywhere}|{title})(?=[ \\n])"
    found = F.regexp_extract_all(_normal(F.coalesce("text", F.lit(""))), F.lit(pattern), F.lit(0))

    sentence_names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    def identifier(match: Column) -> Column:
        words = F.trim(F.translate(match, "\n", " "))
        by_name = [F.when(words.rlike(f"^(?:{_UNDER} |{_FURTHER}|{_TITLE})(?:{pattern}){_TAIL}$"), f"{name}-name")
                   for name, _, pattern in NAMES]
        return F.coalesce(F.try_element_at(sentence_names, words), *by_name)

    line = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    hits = []
    for name, sequence in rules:
        pattern_of = lambda s: " " + " (?:.* )?".join(s) + " "
        hit = line.rlike(pattern_of(sequence))
        for other in (s for _, s in rules if set(sequence) < set(s)):
            hit = hit & ~line.rlike(pattern_of(other))
        hits.append(F.when(hit, F.lit(name)))
    return docs.select("doc_id", F.transform(found, identifier).alias("sentence_ids")).withColumn(
        "licenses", F.when(F.size("sentence_ids") == 0, F.array().cast("array<string>")).otherwise(
            F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))))
