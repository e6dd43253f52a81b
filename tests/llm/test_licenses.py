"""Licences by sentences, on short texts made up for the tests and on the usual notices."""

from pluvio.llm.licenses import _SIGN, RULES, SENTENCES, find_licenses, known_sentences, matched

BSD = """Copyright (c) 2020, Some Body. All rights reserved.

Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission."""
APACHE = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""


def test_every_sentence_has_a_sign_and_a_rule():
    used = {s for _, rule in RULES for s in rule}
    assert all(_SIGN.search(text) or name in ("cc-by-nc-4",) for name, text in SENTENCES.items())
    assert used | {"apache-2-copy"} >= SENTENCES.keys() and used <= SENTENCES.keys()


def test_notices(spark, documents):
    cases = {
        BSD: ["BSD-2-Clause"],
        BSD + ENDORSE: ["BSD-3-Clause"],
        APACHE: ["Apache-2.0"],
        "Some words\nReleased under the MIT Licence.\nMore. Licensed under CC BY-NC 4.0.": ["MIT", "CC-BY-NC-4.0"],
        "Released under the MIT License. x. Released under the MIT License.": ["MIT"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "You may obtain a copy of the License at the desk.": [],
        "You may obtain a copy of the License at:": ["unclear"],
        "My driving license was released under the bridge.": [],
        "word " * 100_000: [],
        "": [],
        None: [],
    }
    rows = find_licenses(documents([*cases, *cases])).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [*cases.values()] * 2
    assert find_licenses(documents([])).count() == 0


GNU = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.

This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details."""


def test_short_notices_tags_and_gnu_notices():
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "The code of this tool is released under the terms of the ISC License.": ["ISC"],
        "// SPDX-License-Identifier: Apache-2.0\nint main() {}": ["Apache-2.0"],
        "# SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)\nimport os": ["MIT", "GPL-2.0-or-later"],
        GNU: ["LGPL-2.1-or-later"],
        GNU.replace("Lesser", "Affero").replace("2.1", "3").replace("software;", "software:"): ["AGPL-3.0-or-later"],
        "All roads are available under the bridge license.": [],
        "SPDX-License-Identifier: Unheard-Of-1.0": [],
    }
    for text, expected in cases.items():
        assert matched(known_sentences(text)) == expected


def test_rules_in_order():
    assert matched(["mit-notice", "mit-permission", "mit-notice"]) == ["unclear", "MIT"]
