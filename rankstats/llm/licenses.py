"""Licence scans by sentence rules.

A text is cut into sentences, without the comment marks and line breaks in them, and each sentence is reduced to its
words. A sentence is known by how it opens, if it belongs to a standard licence text, or by the licence that it names,
if it is a title line, a tag or a grant such as "released under ...". The identifiers of the known sentences, in the
order of the text, are then matched against rules: a licence is a sequence of identifiers without others in between.
Longer rules go first, and what a rule has matched is used up.

Everything runs as Spark SQL functions. Null and empty texts have no licences. Repeated rows are scanned alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Openings of the sentences of standard licence texts, as words, and the sentences' identifiers.
OPENINGS = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-grant",
    "permission is hereby granted free of charge to any person or organization": "boost-grant",
    "the above copyright notice and this permission notice": "mit-notice",
    "the software is provided as is": "mit-as-is",
    "permission to use copy modify and distribute this software": "isc-grant",
    "permission to use copy modify and or distribute this software": "isc-grant",
    "permission to use copy modify or distribute this software": "isc-grant",
    "redistribution and use in source and binary forms": "bsd-grant",
    "redistributions of source code must retain": "bsd-source",
    "redistributions in binary form must reproduce": "bsd-binary",
    "neither the name of": "bsd-names",
    "the name of the author may not be used to endorse": "bsd-names",
    "this software is provided by the": "bsd-as-is",
    "you may obtain a copy of the license at": "apache-copy",
    "unless required by applicable law or agreed to in writing": "apache-as-is",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "notwithstanding any other provision of this license you have permission to link or combine": "gpl-combine",
    "all rights reserved": "reserved",
}
_VERSION = r"(?: version| ?v)? ?"
_PUBLISHED = r"(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?" + _VERSION
_LAST = r"(?= licen| style| or | and |$)"
#: Licences and the patterns of their names, as words. Where two start at one place the earlier one counts.
NAMES = {
    "AGPL-3.0": r"(?:version 3 of the )?(?:gnu )?(?:affero general public license|agpl)(?:" + _PUBLISHED + "3)?",
    "LGPL": r"(?:version [23](?:\.1)? of the )?(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "GPL-3.0": r"version 3 of the gnu general public license|(?:gnu )?(?:general public license|gpl)" + _PUBLISHED + "3",
    "GPL-2.0": r"version 2 of the gnu general public license|(?:gnu )?(?:general public license|gpl)" + _PUBLISHED + "2",
    "GPL": r"gnu general public license|gnu gpl|gpl",
    "Apache-2.0": r"apache(?: software)?(?: license)?" + _VERSION + r"2(?:\.0)?",
    "MPL-2.0": r"(?:mozilla public license|mpl)" + _VERSION + "2",
    "MPL-1.1": r"(?:mozilla public license|mpl)" + _VERSION + r"1\.1",
    "EPL-2.0": r"(?:eclipse public license|epl)" + _VERSION + "2",
    "EPL-1.0": r"(?:eclipse public license|epl)" + _VERSION + "1",
    "BSL-1.0": r"boost software license|bsl 1\.0",
    "Unlicense": r"unlicense",
    "BSD-3-Clause": r"bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    "BSD-2-Clause": r"bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD": r"bsd",
    "ISC": r"isc" + _LAST,
    "MIT": r"(?:mit|expat)" + _LAST,
    "CC0-1.0": r"cc0|creative commons zero",
    "CC-BY-NC-ND": r"cc by nc nd|(?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s",
    "CC-BY-NC-SA": r"cc by nc sa|(?:creative commons )?attribution non ?commercial share ?alike",
    "CC-BY-NC": r"cc by nc|(?:creative commons )?attribution non ?commercial",
    "CC-BY-SA": r"cc by sa|(?:creative commons )?attribution share ?alike",
    "CC-BY-ND": r"cc by nd|(?:creative commons )?attribution no ?deriv(?:ative)?s",
    "CC-BY": r"cc by|creative commons attribution",
}
#: Rules: a licence's name for each ordered sequence of sentence identifiers.
RULES = {
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is"): "BSD-3-Clause",
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"): "BSD-2-Clause",
    ("mit-grant", "mit-notice", "mit-as-is"): "MIT",
    ("isc-grant", "mit-as-is"): "ISC",
    ("apache-copy", "apache-as-is"): "Apache-2.0",
    ("boost-grant",): "BSL-1.0",
    ("unlicense-grant",): "Unlicense",
    ("mit-grant",): "MIT",
    ("isc-grant",): "ISC",
    ("bsd-grant",): "BSD",
    ("reserved",): "All rights reserved",
} | {(name,): name for name in NAMES}
#: Every text with a known sentence holds one of these.
HINT = r"(?i)licen[sc]e|reserved|redistribut|permission|unencumbered|gpl|commons|attribution|\b(?:mit|bsd|apache|mpl|epl|cc0|cc[^\p{L}\p{N}]+by)\b"

_NAME = "(?:" + "|".join(NAMES.values()) + ")"
#: What stands before the names of licences that a sentence grants.
_GRANT = (
    r"\b(?:(?:licens\w*|relicensed|released|distributed|available|provided|published|offered|covered|modify it|(?:work|software|code|file|project|program) is)(?: \w+){0,6}? under"
    r"|subject to|spdx license identifier|(?=cc by(?: n[cd]| sa)* [1-4]\.[0-9]|cc0 1\.0|creative commons (?:attribution|zero)))\b"
)
#: A sentence that is nothing but a licence's name, with a version or date.
_TITLE = r"^(?:the |license )?" + _NAME + r"(?:\.[0-9])?(?: license)?(?: (?:mit|isc))?(?: version [0-9.]+)?(?: [1-4]\.[0-9])?(?: international)?(?: (?:[0-9]{1,2} )?[a-z]+ [0-9]{4})?$"
#: Comment marks at the start of lines, and blanks at their end.
_MARKS = r"(?m)^[ \t]*+(?:(?:dnl|@?rem|REM)\b|[#*/;%!>|-]++)?[ \t]*+|(?<![ \t\r])[ \t\r]++$"
#: Ends of sentences: full stops, empty lines, and line breaks before a capital, a digit or a bracket unless the line ends
#: within a name. Some sentences also begin after none of these, in texts that have lost their line breaks.
_ENDS = (
    r"(?<=[^vV\s][.!?])[\"')\]]*\s+|\n\s*\n"
    r"|(?<!\b(?i:the|a|an|of|by|or|and|under|gnu|general|public|affero|lesser|free|software|mozilla|eclipse|boost|apache|creative|commons|version))\n(?!Version|VERSION)(?=[\p{Lu}0-9(\[\"])"
    r"|\s(?=Copyright\b|Permission (?:is|to)\b|Redistributions?\b|SPDX-)"
)


def _sentences(text: Column) -> Column:
    """The sentences of a text as words: letters, digits and inner dots in lower case, with single spaces."""
    words = lambda s: F.regexp_replace(F.regexp_replace(F.lower(s), r"\.(?![0-9])", " "), r"[^\p{L}\p{N}.]+", " ")
    plain = lambda s: F.regexp_replace(F.regexp_replace(F.trim(words(s)), "licence", "license"), r"^[0-9]+ (?=[a-z])(?!clause)", "")
    return F.transform(F.split(F.regexp_replace(text, _MARKS, ""), _ENDS), plain)


def _named(words: Column) -> Column:
    """Identifiers of the licences named in some words, in order."""
    known = F.array(*(F.struct(F.lit(i).alias("id"), F.lit(f"^(?:{p})").alias("pattern")) for i, p in NAMES.items()))
    first = lambda name: F.get(F.filter(known, lambda k: F.regexp_like(name, k["pattern"])), F.lit(0))["id"]
    return F.transform(F.regexp_extract_all(words, F.lit(rf"\b{_NAME}(?![\p{{L}}])"), F.lit(0)), first)


def _identifiers(sentence: Column) -> Column:
    """Identifiers of what a sentence is known by: one for its opening, or one for each licence that it names."""
    known = F.array(*(F.struct(F.lit(i).alias("id"), F.lit(o).alias("opening")) for o, i in OPENINGS.items()))
    opened = F.transform(F.slice(F.filter(known, lambda k: F.startswith(sentence, k["opening"])), 1, 1), lambda k: k["id"])
    title = sentence.rlike(_TITLE) & sentence.rlike(r"license|gpl|cc0|[0-9]\.[0-9]")
    named = F.when(title, _named(sentence)).otherwise(_named(F.regexp_extract(sentence, _GRANT + "(.*)", 1)))
    return F.when(F.size(opened) > 0, opened).when(sentence.endswith("all rights reserved"), F.array(F.lit("reserved"))).otherwise(named)


def _licenses(identifiers: Column) -> Column:
    """Names of the licences whose sequences occur among the identifiers."""
    mark = lambda ids: "".join(f"|{i}|" for i in ids)
    rules = F.array(*(F.struct(F.lit(mark(ids)).alias("ids"), F.lit(name).alias("name")) for ids, name in sorted(RULES.items(), key=lambda r: -len(r[0]))))
    begun = F.struct(F.array_join(F.transform(identifiers, lambda i: F.concat(F.lit("|"), i, F.lit("|"))), "").alias("left"), F.array().cast("array<string>").alias("names"))
    step = lambda done, rule: F.when(
        F.contains(done["left"], rule["ids"]),
        F.struct(F.replace(done["left"], rule["ids"], F.lit("/")).alias("left"), F.array_append(done["names"], rule["name"]).alias("names")),
    ).otherwise(done)
    return F.array_sort(F.array_distinct(F.aggregate(rules, begun, step, lambda done: done["names"])))


def license_scan(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's id, the known sentences in it by identifier, in order, and the names of its licences."""
    none = F.array().cast("array<string>")
    found = documents.select(F.col(doc_id).alias("_id"), F.when(F.col(text).rlike(HINT), F.flatten(F.transform(_sentences(F.col(text)), _identifiers))).otherwise(none).alias("sentences"))
    return found.select(F.col("_id").alias(doc_id), "sentences", F.when(F.size("sentences") > 0, _licenses(F.col("sentences"))).otherwise(none).alias("licenses"))
