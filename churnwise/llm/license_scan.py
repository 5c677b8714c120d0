"""Recognise licences by their sentences.

A text is cut into sentences, which are brought to a common form and looked up in a list of
known licence sentences. The identifiers found, in their order, are matched with the rules of
each licence. Everything is built-in column functions over one row at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences in lower case, without punctuation. Each holds one of the words of ``SIGNS``.
SENTENCES = {
    "apache-2.0-name": "licensed under the apache license version 2 0",
    "apache-2.0-name-the-license": "licensed under the apache license version 2 0 the license",
    "apache-2.0-compliance": "you may not use this file except in compliance with the license",
    "apache-2.0-copy": "you may obtain a copy of the license at",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc0-1.0-waived": "waived all copyright and related or neighboring rights to this work",
    "cc0-1.0-dedicated": "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "cc0-1.0-name": "licensed under cc0 1 0",
    "cc0-1.0-marked": "this work is marked with cc0 1 0",
    "cc0-1.0-marked-universal": "this work is marked with cc0 1 0 universal",
    "gpl-warranty": "without even the implied warranty of merchantability or fitness for a particular purpose",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mit-name": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mpl-2.0-form": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

#: The sentences that make a licence, in this order; others may stand between them.
RULES = [
    ("Apache-2.0", ["apache-2.0-name"]),
    ("Apache-2.0", ["apache-2.0-name-the-license", "apache-2.0-compliance", "apache-2.0-copy"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("CC0-1.0", ["cc0-1.0-waived"]),
    ("CC0-1.0", ["cc0-1.0-dedicated"]),
    ("CC0-1.0", ["cc0-1.0-name"]),
    ("CC0-1.0", ["cc0-1.0-marked"]),
    ("CC0-1.0", ["cc0-1.0-marked-universal"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MPL-2.0", ["mpl-2.0-form"]),
]


def _add(name: str, *then: str, **sentences: str) -> None:
    """Adds sentences each of which makes a licence, together with those that follow it."""
    SENTENCES.update(sentences)
    RULES.extend((name, [sentence, *then]) for sentence in sentences)


for _code, _words in {
    "BY": "attribution", "BY-SA": "attribution sharealike", "BY-ND": "attribution noderivatives", "BY-NC": "attribution noncommercial",
    "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives",
}.items():
    _id, _short = f"cc-{_code.lower()}-4.0", f"licensed under cc {_code.lower().replace('-', ' ')} 4 0"
    _add(f"CC-{_code}-4.0", **{
        f"{_id}-name": _short,
        f"{_id}-work-name": f"this work is {_short}",
        f"{_id}-work": f"this work is licensed under a creative commons {_words} 4 0 international license",
        f"{_id}-the-work": f"this work is licensed under the creative commons {_words} 4 0 international license",
        f"{_id}-international": f"this work is licensed under creative commons {_words} 4 0 international",
    })

# The GNU licences share their notices; the grant counts only together with the sentence on warranty.
for _code, _version, _words in [
    ("GPL", "2.0", "general"), ("GPL", "3.0", "general"), ("LGPL", "2.0", "library general"), ("LGPL", "2.1", "lesser general"),
    ("LGPL", "3.0", "lesser general"), ("AGPL", "3.0", "affero general"),
]:
    _id, _number = f"{_code}-{_version}".lower(), _version.removesuffix(".0").replace(".", " ")
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_words} public license"
    _publisher = "as published by the free software foundation"
    _add(f"{_code}-{_version}-only", **{f"{_id}-name": f"this work is licensed under the gnu {_words} public license version {_number}"})
    _add(f"{_code}-{_version}-or-later", "gpl-warranty", **{
        f"{_id}-redistribute-or-later": f"{_terms} {_publisher} either version {_number} of the license or at your option any later version",
    })
    _add(f"{_code}-{_version}-only", "gpl-warranty", **{
        f"{_id}-redistribute": f"{_terms} {_publisher} version {_number} of the license",
        f"{_id}-redistribute-version": f"{_terms} version {_number} {_publisher}",
    })

#: What everyday notices call a licence, after normalisation. "MIT" alone would be too common a word to be looked for anywhere.
NAMES = {
    "AGPL-3.0-only": ["gnu affero general public license version 3", "gnu affero general public license v3 0", "gnu agplv3"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license"],
    "CC0-1.0": ["cc0 1 0", "creative commons zero"],
    "GPL-2.0-only": ["gnu general public license version 2", "gnu general public license v2 0", "gnu gplv2"],
    "GPL-3.0-only": ["gnu general public license version 3", "gnu general public license v3 0", "gnu gplv3"],
    "ISC": ["isc license"],
    "LGPL-3.0-only": ["gnu lesser general public license version 3", "gnu lesser general public license v3 0", "gnu lgplv3"],
    "MIT": ["mit license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"],
}
for _code, _words in [
    ("BY", "attribution"), ("BY-SA", "attribution sharealike"), ("BY-ND", "attribution noderivatives"), ("BY-NC", "attribution noncommercial"),
    ("BY-NC-SA", "attribution noncommercial sharealike"), ("BY-NC-ND", "attribution noncommercial noderivatives"),
]:
    _short = f"cc {_code.lower().replace('-', ' ')}"
    # A notice without a version names the family only.
    NAMES[f"CC-{_code}"] = [f"creative commons {_words}", _short]
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _number = _version.replace(".", " ")
        NAMES[f"CC-{_code}-{_version}"] = [f"creative commons {_words} {_number}", f"{_short} {_number}"]
_SPDX = {name.lower().replace("-", " ").replace(".", " "): name for name in [*NAMES, *(name for name, _ in RULES)]}
_NAMED = {spelt: name for name, spellings in NAMES.items() for spelt in spellings}
_either = lambda names: "|".join(sorted(names, key=len, reverse=True))
# A notice says "under", a heading is the name alone, and source files have a line for machines.
_NOTICE = rf"\bunder (?:the )?(?:terms of )?(?:the |a |an )?({_either(_NAMED)})\b(?! or (?:any |\(?at your option\)? )?later)"
_HEADING = rf"^(?:the )?({_either(x for x in _NAMED if 'license' in x)})$"
_MACHINE = rf"^spdx license identifier ({_either(_SPDX)})$"
RULES.extend((name, [f"named-{name}"]) for name in dict.fromkeys([*_NAMED.values(), *_SPDX.values()]))

#: A licence that another one contains is reported only if the larger one isn't there.
PART_OF = {"BSD-2-Clause": "BSD-3-Clause"}

SIGNS = r"(?i)licen[cs]e|copyright|permission|redistribut|warranty|cc0"
# Known sentences start here whatever is before them, such as a program's name.
_STARTS = r"\b(?=you\W+can\W+redistribute\W+it\b|without\W+even\W+the\W+implied\b|(?:waived|dedicated)\W+all\W+copyright\b)"
# Other sentences end at a stop, colon or semicolon before white space, or at an empty or listed line. The number of
# a version is no list item if it begins a line, and a semicolon or "v." before it ends nothing.
_STOPS = r"(?:[!?]|(?<!\bv)\.|[:;](?!\W{1,99}(?:either\W+)?version\b))(?:\s+|$)"
_LINES = r"\n\s*(?:\n|[-*•]|(?<!\b(?:version|v\.|by|sa|nd|nc|cc0)\s{1,99})\(?\d+[.)]\s)\s*"
_ENDS = f"(?i){_STARTS}|{_STOPS}|{_LINES}"
# What makes a line a comment or a quotation.
_LINE_MARK = r"(?m)^[\x20\t]*(?://+|#+|--+|;+|%+|>+)"


def _without_comment_marks(text: Column) -> Column:
    """A text without the marks that comments have at the start of their lines.

    A star is such a mark between ``/*`` and ``*/`` only; elsewhere it begins a list item.
    """

    def bare(part: Column, at: Column) -> Column:
        halves = F.split(part, r"\*/", 2)
        inside = F.regexp_replace(halves[0], r"\n[\x20\t]*\*", "\n")
        return F.when((at > 0) & part.contains("*/"), F.concat_ws("\n\n", inside, F.get(halves, 1))).otherwise(part)

    parts = F.transform(F.split(text, r"/\*"), bare)
    return F.regexp_replace(F.array_join(parts, "\n\n"), _LINE_MARK, "")


def _identifiers(text: Column) -> Column:
    """The known sentences of a text in their order; one line can also be a sentence."""
    text = _without_comment_marks(text)
    known = F.array(*map(F.lit, SENTENCES.values()))
    names = F.array(*map(F.lit, SENTENCES))
    plain = lambda part: F.btrim(F.regexp_replace(F.lower(part), "[^a-z0-9]+", " "))
    sentences = F.transform(F.split(text, _ENDS), plain)
    lines = F.transform(F.split(text, r"\n"), plain)
    spelt = F.create_map(*[F.lit(x) for pair in (_SPDX | _NAMED).items() for x in pair])

    def identifier(*patterns: str):
        """The known sentence that a part is, or the licence that it names by one of the patterns."""
        name = lambda part: F.coalesce(*[F.nullif(F.regexp_extract(part, x, 1), F.lit("")) for x in patterns])
        return lambda part: F.coalesce(
            F.get(names, (F.array_position(known, part) - 1).cast("int")),
            F.when(part.rlike("licen[cs]e|under"), F.concat(F.lit("named-"), F.try_element_at(spelt, name(part)))),
        )

    # A line may end within a name, so notices are looked for in sentences only.
    found = F.concat(
        F.transform(F.array_except(lines, sentences), identifier(_HEADING, _MACHINE)),
        F.transform(sentences, identifier(_NOTICE, _HEADING, _MACHINE)),
    )
    return F.array_compact(found)


def find_licenses(documents: DataFrame) -> DataFrame:
    """The licences that every document names or quotes: doc_id, licenses and sentences.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``licenses`` has SPDX names in
    alphabetical order (Creative Commons notices without a version give the family, as in CC-BY),
    ``sentences`` the identifiers of the known sentences and the licences named. Missing and
    empty texts have neither, and any other sentence counts for nothing.
    """
    none = F.array().cast("array<string>")
    found = documents.select("doc_id", F.when(F.col("text").rlike(SIGNS), _identifiers(F.col("text"))).otherwise(none).alias("sentences"))
    listed = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    matched = [
        F.when(listed.rlike(".*".join(rf" \Q{part}\E(?= )" for part in parts)), F.lit(name)) for name, parts in RULES
    ]
    names = F.array_sort(F.array_distinct(F.array_compact(F.array(*matched))))
    for part, whole in PART_OF.items():
        names = F.when(F.array_contains(names, whole), F.array_remove(names, part)).otherwise(names)
    found = found.withColumn("sentences", F.coalesce("sentences", none))
    return found.select("doc_id", F.when(F.size("sentences") > 0, names).otherwise(none).alias("licenses"), "sentences")
