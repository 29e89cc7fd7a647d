"""Find licences in texts by recognising their sentences.

A text is cut into sentences, which are brought to lower case without punctuation.
Known licence sentences get an identifier, and so do licences stated in SPDX lines. The text's sequence of identifiers is then
matched against ordered rules, longer ones first, so a full licence text is found once
and not again for each of its sentences.

Defined results: a null or empty text has no licences; repeated rows give equal rows; an
empty table gives no rows; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchlake.llm.tables import documents, slices


def _sentence(name: str) -> str:
    """The identifier of the sentence that names a licence."""
    return name.lower().removesuffix(".0")


def _gnu(full: str, short: str, version: str) -> tuple[str, str]:
    """Patterns of a GNU licence's version, with and without later ones."""
    name = rf"(?:gnu {full} public license|\b(?:gnu )?{short})"
    number = rf"(?:v|version )?{version}\b"
    later = r"(?: of the license)?(?: or)?(?: at your option)? (?:any )?(?:later|newer)\b"
    return (
        rf"{name} (?:.*version {version}\b.*any later version|{number}{later})|\b{short}{number}{later}"
        rf"|version {version} or (?:any )?later of the {name}|version {version} of the {name}.*any later version",
        rf"{name} (?:(?:as published .* )?(?:either )?version {version}\b|{number})|\b{short}{number}|version {version} of the {name}",
    )


# GNU licences by name and version; a longer version goes before its beginning.
_GNU = {
    "AGPL-3.0": _gnu("affero general", "(?:agpl|affero gpl)", "3(?: 0)?"),
    "LGPL-3.0": _gnu("lesser general", "(?:lgpl|lesser gpl)", "3(?: 0)?"),
    "LGPL-2.1": _gnu("lesser general", "(?:lgpl|lesser gpl)", "2 1"),
    "LGPL-2.0": _gnu("(?:library|lesser) general", "(?:lgpl|lesser gpl)", "2(?: 0)?"),
    "GPL-3.0": _gnu("general", "gpl", "3(?: 0)?"),
    "GPL-2.0": _gnu("general", "gpl", "2(?: 0)?"),
}
_GNU_SENTENCES = {
    f"{_sentence(name)}{end}": pattern for name, patterns in _GNU.items() for end, pattern in zip(("-or-later", ""), patterns)
}

# Creative Commons licences by their conditions, as short and as full names.
_CONDITIONS = {
    "BY-NC-SA": "non ?commercial share ?alike",
    "BY-NC-ND": "non ?commercial no ?deriv(?:ative)?s?(?: works)?",
    "BY-NC": "non ?commercial",
    "BY-SA": "share ?alike",
    "BY-ND": "no ?deriv(?:ative)?s?(?: works)?",
    "BY": "",
}
_CREATIVE_COMMONS = {
    f"CC-{short}-{version}": rf"(?:\bcc|\bcreative ?commons(?: org licenses)?) (?:{short.lower().replace('-', ' ')}"
    rf"|attribution{full and ' ' + full})(?: license)?(?: version)? {version.replace('.', ' ')}\b"
    for short, full in _CONDITIONS.items()
    for version in ("4.0", "3.0", "2.5", "2.0", "1.0")
}

# Licence sentences, as patterns of normalised text.
SENTENCES = {
    "mit-name": r"\bmit licensed?\b",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included",
    "as-is": r"software is provided (?:by .* )?as is",
    "apache-2-name": r"\bapache (?:software )?license (?:v|version )?2\b|\bapache (?:v|version )?2(?: 0)? license|\bapache 2 0\b(?! \d)",
    "apache-2-terms": r"you may not use this file except in compliance with the license",
    "apache-2-source": r"you may obtain a copy of the license at",
    **_GNU_SENTENCES,
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": r"may be used to endorse or promote products derived from this software",
    "mpl-2": r"mozilla public license (?:v|version)? ?2\b",
    "bsd-3-name": r"\bbsd 3 clause\b|\b(?:3|three) clause bsd\b|\b(?:new|revised|modified) bsd license",
    "bsd-2-name": r"\bbsd 2 clause\b|\b(?:2|two) clause bsd\b|\bsimplified bsd license",
    "isc-name": r"\bisc license",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software .*provided that the above copyright notice",
    **{_sentence(name): pattern for name, pattern in _CREATIVE_COMMONS.items()},
    "cc0": r"\bcc0\b|\bcreative ?commons (?:org publicdomain )?zero\b",
}

# Licences by the sentences that make them up, in order; the first rule that fits wins.
RULES = [
    ("MIT", ("mit-name", "mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("Apache-2.0", ("apache-2-name", "apache-2-terms", "apache-2-source")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-name",)),
    ("Apache-2.0", ("apache-2-name",)),
    ("BSD-3-Clause", ("bsd-3-name",)),
    ("BSD-2-Clause", ("bsd-2-name",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-name",)),
    *((f"{name}{end}", (f"{_sentence(name)}{end}",)) for name in _GNU for end in ("-or-later", "")),
    ("MPL-2.0", ("mpl-2",)),
    *((name, (_sentence(name),)) for name in _CREATIVE_COMMONS),
    ("CC0-1.0", ("cc0",)),
]

# Every licence sentence holds one of these, so other texts need no closer look.
_MARKS = ("licen", "gpl", "bsd", "apache", "cc by", "cc-by", "cc0", "creative", "permission", "redistribution", "copyright", "as is", "endorse")
_KNOWN = re.compile("|".join(f"(?P<s{n}>{pattern})" for n, pattern in enumerate(SENTENCES.values())))
# Neither 'v. 2.0' nor 'Foundation; either version 2' ends a sentence.
_SENTENCE_END = re.compile(r"(?<!\sv)(?!;\s+(?:either\s+)?version\b)[.;:!?][\"')]*\s+|\n\s*\n")
_COMMENT_MARK = re.compile(r"^[ \t]*(?://+|#+|\*+/?|/\*+|--|;+)", re.MULTILINE)
_NOT_A_WORD = re.compile(r"[^a-z0-9]+")


_OR_LATER = re.compile(r"(?<=\d)\+")
# A line that states licences by their short identifiers, such as 'MIT OR Apache-2.0'.
_SHORT_NAME = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?"
_SPDX = re.compile(rf"(?i:spdx-license-identifier):[ \t]*(\(*{_SHORT_NAME}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{_SHORT_NAME}\)*)*)")
_SPDX_PART = re.compile(rf"(WITH[ \t]+)?({_SHORT_NAME})")
_NO_LICENCE = ("AND", "OR", "NONE", "NOASSERTION")
_NAMES = {name.lower(): name for name, _ in RULES}


def _known_sentences(text: str) -> list[str]:
    names, found = list(SENTENCES), []
    for sentence in _SENTENCE_END.split(_COMMENT_MARK.sub(" ", text.lower())):
        words = _NOT_A_WORD.sub(" ", _OR_LATER.sub(" or later ", sentence)).replace("licence", "license")
        if any(mark in words for mark in _MARKS):
            found += [names[int(match.lastgroup[1:])] for match in _KNOWN.finditer(words)]
    return found


def _stated(expression: str) -> list[str]:
    """Identifiers for the licences of an SPDX line; exceptions to a licence are left out."""
    names = [name for exception, name in _SPDX_PART.findall(expression) if not exception and name not in _NO_LICENCE]
    usual = [re.sub(r"\+$", "-or-later", name.lower()).removesuffix("-only") for name in names]
    return [f"spdx:{_NAMES.get(low, name)}" for low, name in zip(usual, names)]


def sentence_ids(text: str | None) -> list[str]:
    """Identifiers of the licence sentences of a text, in order; 'spdx:' and the licence for one stated in an SPDX line."""
    text = text or ""
    low = text.lower()
    if not any(mark in low for mark in _MARKS):
        return []
    found, start = [], 0
    for match in _SPDX.finditer(text):
        found += _known_sentences(text[start : match.start()]) + _stated(match[1])
        start = match.end()
    return found + _known_sentences(text[start:])


def licences(ids: list[str]) -> list[str]:
    """The licences that a sequence of sentence identifiers stands for, in order, each once."""
    found, start = [], 0
    while start < len(ids):
        fits = ((name, len(rule)) for name, rule in RULES if tuple(ids[start : start + len(rule)]) == rule)
        stated = ids[start].removeprefix("spdx:") if ids[start].startswith("spdx:") else None
        name, length = next(fits, (stated, 1))
        if name and name not in found:
            found.append(name)
        start += length
    return found


def find_licences(docs: DataFrame) -> DataFrame:
    """Per document its licences and the licence sentences they were found by."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = [sentence_ids(text) for text in batch.column(1).to_pylist()]
            columns = [pa.array(map(licences, ids), pa.list_(pa.string())), pa.array(ids, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "licences", "sentences"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(find, "doc_id bigint, licences array<string>, sentences array<string>")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every text of the documents table for licences."""
    return find_licences(documents(spark, tables_dir))
