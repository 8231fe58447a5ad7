"""Licence recognition by sentences: known sentences become identifiers, and ordered identifiers make a licence.

A text is cut into sentences, each is brought to a plain form and looked up
among known licence sentences.  The sequence of identifiers is then matched
against rules, each an ordered list of identifiers that together mean one
licence.  Longer rules are tried first, so a full text wins over the short
notice that it begins with.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.llm.common import read_table

# A text without any of these words has no licence sentence.
HINTS = ("licen", "copyright", "(c)", "©", "rights reserved", "permission", "redistribut", "warrant", "public domain",
         "liable", "cc by", "cc0", "attribution", "creative commons", "version 2", "version 3")

# Identifier and pattern of each known sentence, in plain form: lower case, single spaces, no comment marks or quotes.
SENTENCES = (
    ("rights-reserved", r"all rights reserved"),
    ("copyright", r"(copyright|\(c\)|©).*\d{4}.*|copyright (\(c\)|©).*"),
    ("mit-notice", r"(released|licensed|distributed|available)?.*(under|subject to) (the )?(terms of the )?(mit|expat) licen[sc]e.*"),
    ("mit-grant", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software.*"),
    ("mit-condition", r"the above copyright notice and this permission notice.* shall be included in all copies.*"),
    ("as-is-software", r"the software is provided as is, without warranty of any kind.*"),
    ("no-liability-authors", r"in no event shall the authors or copyright holders be liable.*"),
    ("isc-grant", r"permission to use, copy, modify, and/?(or)? ?distribute this software for any purpose.*"),
    ("as-is-author", r"the software is provided as is and the author disclaims all warranties.*"),
    ("bsd-grant", r"redistribution and use in source and binary forms.*permitted provided that.*"),
    ("bsd-source", r"(\W*\d?\W*)redistributions of source code must retain the above copyright notice.*"),
    ("bsd-binary", r"(\W*\d?\W*)redistributions in binary form must reproduce the above copyright notice.*"),
    ("bsd-endorsement", r"(\W*\d?\W*)neither the names? of .* may be used to endorse or promote products.*"),
    ("bsd-disclaimer", r"this software is provided by .* as is and any express or implied warranties.*disclaimed.*"),
    ("apache-2-notice", r".*(under|subject to) (the )?(terms of the )?apache licen[sc]e,? (version )?2(\.0)?.*"),
    ("apache-2-condition", r"you may not use this file except in compliance with the licen[sc]e.*"),
    ("apache-2-copy", r"you may obtain a copy of the licen[sc]e at.*"),
    ("apache-2-basis", r"unless required by applicable law or agreed to in writing.*"),
    ("lgpl-2.1-notice", r".*gnu (lesser|library) general public licen[sc]e.*version 2(\.1)?\b.*"),
    ("lgpl-3-notice", r".*gnu lesser general public licen[sc]e.*version 3\b.*"),
    ("agpl-3-notice", r".*gnu affero general public licen[sc]e.*version 3\b.*"),
    ("gpl-2-notice", r".*gnu general public licen[sc]e.*version 2\b.*"),
    ("gpl-3-notice", r".*gnu general public licen[sc]e.*version 3\b.*"),
    # Older notices of the GNU licences name the version after a semicolon, in a sentence of its own.
    ("lgpl-name", r".*gnu (lesser|library) general public licen[sc]e,? as published by the free software foundation"),
    ("agpl-name", r".*gnu affero general public licen[sc]e,? as published by the free software foundation"),
    ("gpl-name", r".*gnu general public licen[sc]e,? as published by the free software foundation"),
    ("gnu-version-2", r"(either )?version 2(\.0)?( of the licen[sc]e.*|,? or .*later.*| only)?"),
    ("gnu-version-2.1", r"(either )?version 2\.1( of the licen[sc]e.*|,? or .*later.*| only)?"),
    ("gnu-version-3", r"(either )?version 3(\.0)?( of the licen[sc]e.*|,? or .*later.*| only)?"),
    ("gpl-hope", r"this (program|library|file) is distributed in the hope that it will be useful.*"),
    ("mpl-2-notice", r".*subject to the terms of the mozilla public licen[sc]e,? v(ersion|\.)? ?2\.0.*"),
    ("cc-by-nc-sa-4", r".*(cc by-nc-sa|attribution-noncommercial-sharealike) 4\.0.*"),
    ("cc-by-nc-nd-4", r".*(cc by-nc-nd|attribution-noncommercial-noderivatives) 4\.0.*"),
    ("cc-by-nc-4", r".*(cc by-nc|attribution-noncommercial) 4\.0.*"),
    ("cc-by-sa-4", r".*(cc by-sa|attribution-sharealike) 4\.0.*"),
    ("cc-by-4", r".*(cc by|creative commons attribution) 4\.0.*"),
    ("cc0", r".*(cc0|dedicated to the public domain|released into the public domain).*"),
)

# Licence and the ordered sentences that mean it.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement", "bsd-disclaimer")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-disclaimer")),
    ("Apache-2.0", ("apache-2-notice", "apache-2-condition", "apache-2-copy", "apache-2-basis")),
    ("MIT", ("mit-grant", "mit-condition", "as-is-software", "no-liability-authors")),
    ("MIT", ("mit-grant", "mit-condition", "as-is-software")),
    ("ISC", ("isc-grant", "as-is-author")),
    ("GPL-2.0", ("gpl-2-notice", "gpl-hope")),
    ("GPL-3.0", ("gpl-3-notice", "gpl-hope")),
    ("LGPL-2.1", ("lgpl-2.1-notice", "gpl-hope")),
    ("GPL-2.0", ("gpl-name", "gnu-version-2", "gpl-hope")),
    ("GPL-3.0", ("gpl-name", "gnu-version-3", "gpl-hope")),
    ("AGPL-3.0", ("agpl-name", "gnu-version-3", "gpl-hope")),
    ("LGPL-2.1", ("lgpl-name", "gnu-version-2", "gpl-hope")),
    ("LGPL-2.1", ("lgpl-name", "gnu-version-2.1", "gpl-hope")),
    ("LGPL-3.0", ("lgpl-name", "gnu-version-3", "gpl-hope")),
    ("GPL-2.0", ("gpl-name", "gnu-version-2")),
    ("GPL-3.0", ("gpl-name", "gnu-version-3")),
    ("AGPL-3.0", ("agpl-name", "gnu-version-3")),
    ("LGPL-2.1", ("lgpl-name", "gnu-version-2")),
    ("LGPL-2.1", ("lgpl-name", "gnu-version-2.1")),
    ("LGPL-3.0", ("lgpl-name", "gnu-version-3")),
    ("MIT", ("mit-notice",)),
    ("Apache-2.0", ("apache-2-notice",)),
    ("GPL-2.0", ("gpl-2-notice",)),
    ("GPL-3.0", ("gpl-3-notice",)),
    ("AGPL-3.0", ("agpl-3-notice",)),
    ("LGPL-2.1", ("lgpl-2.1-notice",)),
    ("LGPL-3.0", ("lgpl-3-notice",)),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa-4",)),
    ("CC-BY-NC-ND-4.0", ("cc-by-nc-nd-4",)),
    ("public-domain", ("cc0",)),
    ("all-rights-reserved", ("rights-reserved",)),
)

FOUND = "licences array<string>, sentences array<string>, unexplained array<string>"
_PATTERNS = [(name, re.compile(pattern)) for name, pattern in SENTENCES]
_HINT = re.compile("|".join(map(re.escape, HINTS)))
_MARKS = re.compile(r"(?m)^[ \t]*(//+|/?\*+/?|#+|--+|;+)[ \t]?|[\"'`“”]")
_END = re.compile(r"(?<=[a-z0-9)])(?<! v)[.:;](?=\s|$)|\n\s*\n")


def sentences_of(text: str) -> list[str]:
    """Plain sentences with a hint of a licence; a line break ends one only after a full stop or before a blank line."""
    plain = _MARKS.sub("", text.lower())
    return [" ".join(s.split()) for s in _END.split(plain) if _HINT.search(s)]


def identifiers(text: str | None) -> list[str]:
    """The known licence sentences of a text, in order."""
    if not text or not _HINT.search(text.lower()):
        return []
    found = []
    for sentence in sentences_of(text):
        name = next((name for name, pattern in _PATTERNS if pattern.fullmatch(sentence)), None)
        if name:
            found.append(name)
    return found


def licences(found: list[str]) -> tuple[list[str], list[str]]:
    """The licences that a sequence of identifiers means, each once, and the identifiers that no rule explains."""
    rest, named = list(found), []
    for licence, rule in sorted(RULES, key=lambda r: -len(r[1])):
        at = next((i for i in range(len(rest)) if tuple(rest[i:i + len(rule)]) == rule), None)
        while at is not None:
            named.append((found.index(rule[0]), licence))
            rest[at:at + len(rule)] = [""]  # its neighbours must not join over the gap
            at = next((i for i in range(len(rest)) if tuple(rest[i:i + len(rule)]) == rule), None)
    return list(dict.fromkeys(name for _, name in sorted(named))), [r for r in rest if r]


def scan(text: Column) -> Column:
    """``licences, sentences, unexplained`` of a text column; all empty for null, empty and unlicensed texts."""

    @F.pandas_udf(FOUND)
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = identifiers(text)
            rows.append((*licences(found), found))
        return pd.DataFrame([(names, found, rest) for names, rest, found in rows],
                            columns=["licences", "sentences", "unexplained"])

    return of(text)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in the stored documents."""
    return read_table(spark, tables_dir, "documents").select("doc_id", scan(F.col("text")).alias("found")).select(
        "doc_id", "found.*")
