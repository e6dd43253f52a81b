"""Recognising licences by their sentences.

Each sentence of a text is normalised and looked up among the known sentences of licences; those that are unknown are passed over. The
identifiers of a text's known sentences, in order, are then matched with rules. A rule is a sequence of identifiers; rules are tried in
their order, at each place, and the sentences of a match take no part in others. Known sentences that no rule takes are reported as ``unclear``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

#: Known sentences as normalised text, by identifier. A star stands for up to eight words, such as names and years.
SENTENCES = {
    "apache-2": "licensed under the apache license version 2 0",
    "apache-2-the-license": "licensed under the apache license version 2 0 the license",
    "apache-2-may-not": "you may not use this file except in compliance with the license",
    "apache-2-copy": "you may obtain a copy of the license at",
    "apache-2-as-is": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "gpl-3-work": "this work is licensed under the gnu general public license version 3",
    "agpl-redistribute-3": "this * is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl-redistribute-2": "this * is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "lgpl-redistribute-3": "this * is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-redistribute-2": "this * is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-redistribute-3": "this * is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-hope": "this * is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "mit-released": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "bsd-redistribution": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-nc-4-long": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-4-long": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "isc-permission": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

#: Licences that short notices and tags name: identifier, and the name in words.
NAMED = {
    "AGPL-3.0-only": "gnu affero general public license version 3",
    "Apache-2.0": "apache license 2 0",
    "BSD-2-Clause": "bsd 2 clause license",
    "BSD-3-Clause": "bsd 3 clause license",
    "BSL-1.0": "boost software license version 1 0",
    "CC0-1.0": "creative commons zero v1 0 universal",
    "EPL-2.0": "eclipse public license 2 0",
    "GPL-2.0-only": "gnu general public license version 2",
    "GPL-3.0-only": "gnu general public license version 3",
    "ISC": "isc license",
    "LGPL-2.1-only": "gnu lesser general public license version 2 1",
    "LGPL-3.0-only": "gnu lesser general public license version 3",
    "MIT": "mit license",
    "MPL-2.0": "mozilla public license 2 0",
    "Unlicense": "unlicense",
}
TAGGED = [*NAMED, "AGPL-3.0-or-later", "GPL-2.0-or-later", "GPL-3.0-or-later", "LGPL-2.1-or-later", "LGPL-3.0-or-later", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0"]

#: Licences and the sequences of sentences that stand for them; the first that matches counts, so longer ones come first.
RULES = [
    ("Apache-2.0", ["apache-2-the-license", "apache-2-may-not", "apache-2-copy", "apache-2-as-is"]),
    ("Apache-2.0", ["apache-2-the-license"]),
    ("Apache-2.0", ["apache-2"]),
    ("BSD-3-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl-redistribute-3", "gpl-hope"]),
    ("GPL-3.0-or-later", ["gpl-redistribute-3"]),
    ("GPL-2.0-or-later", ["gpl-redistribute-2", "gpl-hope"]),
    ("GPL-2.0-or-later", ["gpl-redistribute-2"]),
    ("AGPL-3.0-or-later", ["agpl-redistribute-3", "gpl-hope"]),
    ("AGPL-3.0-or-later", ["agpl-redistribute-3"]),
    ("LGPL-2.1-or-later", ["lgpl-redistribute-2", "gpl-hope"]),
    ("LGPL-2.1-or-later", ["lgpl-redistribute-2"]),
    ("LGPL-3.0-or-later", ["lgpl-redistribute-3", "gpl-hope"]),
    ("LGPL-3.0-or-later", ["lgpl-redistribute-3"]),
    ("GPL-3.0-only", ["gpl-3-work"]),
    ("ISC", ["isc-permission"]),
    ("MIT", ["mit-permission", "mit-notice"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-4.0", ["cc-by-4-long"]),
    ("MPL-2.0", ["mpl-2"]),
]

#: Each known sentence has one of these, so texts without any need no further look.
_SIGN = re.compile("licen[sc]e|copyright|warrant|permi(?:ssion|tted)", re.IGNORECASE)
#: Sentences end at a mark before white space or at an empty line, list items at their number. Colons and semicolons may end one.
_END = re.compile(r"""[.!?]["')]*(?=\s|$)|\n[\s#*/;-]*\n|(?<!\S)\(?[0-9a-z][.)](?=\s)""")
_PART = re.compile(r"""[;:]["')]*(?=\s|$)""")
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+() -]+)")
#: How a sentence may begin that names a licence; "this project is released under the terms of the" says the same as "licensed under the".
_NOTICE = re.compile(r"(?:(?:this|the|all|our)(?: \w+){1,4}? (?:is|are) )?(?:licensed|released|distributed|published|(?:made )?available) under (?:the )?(?:terms of (?:the )?)?")
_WORD = re.compile(r"[^\W_]+")


def normalised(sentence: str) -> str:
    """Lower-case words with single spaces, and one spelling of licence."""
    return " ".join(_WORD.findall(sentence.lower())).replace("licence", "license")


_EXACT = {text: name for name, text in SENTENCES.items() if "*" not in text}
for _name, _words in NAMED.items():
    _EXACT.setdefault(f"licensed under the {_words}", f"named {_name}")
for _name in TAGGED:
    _EXACT[f"spdx license identifier {normalised(_name)}"] = f"tagged {_name}"
_ONE = {f"{how} {name}": name for name in TAGGED for how in ("named", "tagged")}
_OPEN = [(re.compile(re.escape(text).replace(r"\*", r"\w+(?: \w+){0,7}")), name) for name, text in SENTENCES.items() if "*" in text]


def _known(sentence: str) -> str | None:
    """The identifier of a sentence. What stands before it may lack its mark, so it can begin at the start of any of its lines."""
    lines = [normalised(line) for line in sentence.splitlines()]
    for first in range(len(lines)):
        whole = " ".join(filter(None, lines[first:]))
        notice = _NOTICE.match(whole)
        rest = whole[notice.end() :] if notice else None
        name = _EXACT.get(whole) or (rest and (_EXACT.get(f"licensed under the {rest}") or _EXACT.get(f"licensed under {rest}")))
        name = name or next((name for pattern, name in _OPEN if pattern.fullmatch(whole)), None)
        if name:
            return name
    return None


def _tags(match: re.Match) -> str:
    """Each licence of a tag as a paragraph of its own."""
    names = re.split(r" +(?:OR|AND) +", match[1].strip(" ()"))
    return "".join(f"\n\nSPDX-License-Identifier {name.strip(' ()')}\n\n" for name in names)


def known_sentences(text: str) -> list[str]:
    """The identifiers of the known sentences of a text, in order."""
    found, at = [], 0
    if not _SIGN.search(text):
        return found
    text = _TAG.sub(_tags, text)
    for end in [*(m.span() for m in _END.finditer(text)), (len(text), len(text))]:
        sentence, at = text[at : end[0]], end[1]
        if _SIGN.search(sentence):
            names = [_known(part) for part in _PART.split(sentence) if _SIGN.search(part)]
            found += filter(None, names if any(names) else [_known(sentence)])
    return found


def matched(sentences: list[str]) -> list[str]:
    """The licences of a sequence of identifiers, each once, in order."""
    found, at = [], 0
    while at < len(sentences):
        one = _ONE.get(sentences[at], "unclear"), 1
        name, size = next(((name, len(rule)) for name, rule in RULES if sentences[at : at + len(rule)] == rule), one)
        found.append(name)
        at += size
    return list(dict.fromkeys(found))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``license_sentences`` and ``licenses`` instead of columns of these names; both are empty for null and empty texts."""
    docs = docs.drop("license_sentences", "licenses")
    names = docs.columns
    place = names.index("text")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = [known_sentences(t.as_py()) if t.is_valid else [] for t in batch.column(place)]
            lists = [pa.array(x, pa.list_(pa.string())) for x in (sentences, list(map(matched, sentences)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*names, "license_sentences", "licenses"])

    strings = ArrayType(StringType())
    return docs.mapInArrow(scanned, StructType([*docs.schema, StructField("license_sentences", strings), StructField("licenses", strings)]))
