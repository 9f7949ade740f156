"""License matches against a plain search of built texts."""

from __future__ import annotations

import re

from coinmill.llm import license_scan as scan

TEXTS = [
    "é GNU general\nPUBLIC license. gnu general public license! The Apache  License",
    "This work is licensed under the GNU General Public License, version 3.",
    "Licensed under CC BY-NC 4.0. mit-license CC\x00BY", "Licensed under a CC BY 4.0",
    "Apache Licenses, apacheélicense, cc by cc by", None, "", "...",
    "Copyright 2020 some people. All rights reserved.", "all rights were reserved",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files (the \"Software\"), to deal in the Software "
    "without restriction", "word " * 60_000 + "MIT License",
]
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}


def test_names_match_a_plain_search(docs_of):
    docs = docs_of(TEXTS, matches=["x"] * len(TEXTS))
    got = {r["doc_id"]: r for r in scan.licenses_report(scan.find_licenses(docs)).collect()}
    for i, text in enumerate(TEXTS):
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        row = got[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["first_word"] == min((p[0] for p in places), default=None)
        assert row["last_word"] == max((p[0] for p in places), default=None)
        assert row["base_labels"] == ",".join(sorted({p[1] for p in places}))
        assert set(row["base_labels"].split(",")) <= {*row["labels"].split(","), ""}
    assert got[1]["labels"] == "gpl,gpl-3.0" and got[1]["score"] == 1.0
    assert got[2]["labels"] == "cc-by,cc-by-nc-4.0,mit"
    assert got[3]["labels"] == "cc-by,cc-by-4.0"
    assert got[8]["labels"] == "all-rights-reserved" and got[9]["labels"] == ""
    # The opening of a license is not the license.
    assert got[10]["labels"] == "" and got[0]["score"] == 0.5


def test_published_notices(docs_of):
    gnu = ("This program is free software{} you can redistribute it and/or modify it under the "
           "terms of the GNU General Public License as published by the Free Software "
           "Foundation{} either version {} of the License, or (at your option) any later version.")
    work = "This work is licensed under a Creative Commons {} 4.0 International License."
    notices = {
        gnu.format(":", ",", 3): "gpl,gpl-3.0", gnu.format(";", ";", 2): "gpl,gpl-2.0",
        "it under the terms of version 2 of the GNU General Public License as published by the "
        "Free Software Foundation": "gpl,gpl-2.0",
        work.format("Attribution"): "cc-by-4.0",
        work.format("Attribution-NonCommercial"): "cc-by-nc-4.0",
        work.format("Attribution-ShareAlike"): "cc-by-sa-4.0",
        work.format("Attribution-NoDerivatives"): "cc-by-nd-4.0",
        work.format("Attribution-NonCommercial-ShareAlike"): "cc-by-nc-sa-4.0",
        work.format("Attribution-NonCommercial-NoDerivatives"): "cc-by-nc-nd-4.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.": "apache,apache-2.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation; either version 2.1 of the License, or (at your option) any later version": "lgpl-2.1",
        "under the terms of the GNU Affero General Public License as published by the Free Software "
        "Foundation, version 3.": "agpl-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        "To the extent possible under law, this is CC0 1.0 Universal": "cc0-1.0",
    }
    report = scan.licenses_report(scan.find_licenses(docs_of(list(notices)))).orderBy("doc_id")
    rows = report.collect()
    assert [r["labels"] for r in rows] == list(notices.values())
    assert {r["score"] for r in rows} == {1.0}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS
OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN
IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may
   be used to endorse or promote products derived from this software without specific
   prior written permission.
"""


def test_whole_licenses_and_changed_ones(docs_of):
    texts = {
        MIT: "mit", MIT.replace("THE\nAUTHORS OR COPYRIGHT HOLDERS", "SOME COMPANY"): "mit",
        MIT.replace("notice shall", "notice (including the next paragraph) shall"): "mit",
        ISC: "isc", ISC.replace("and/or", "and"): "isc", BSD.format(""): "bsd-2-clause",
        BSD.format(THIRD).replace("1. ", "* ").replace("2. ", "* "): "bsd-3-clause",
        BSD.format(THIRD.replace("the copyright holder", "Some University")): "bsd-3-clause",
        # One mandatory word is another, is missing, or was added.
        MIT.replace("without restriction", "without restriction except that selling is forbidden"): "",
        MIT.replace("sublicense", "rent"): "", ISC.replace("with or without fee", "without fee"): "",
        BSD.format(THIRD.replace("Neither", "Either")): "", BSD.format("").replace("must retain", "retain"): "",
    }
    report = scan.licenses_report(scan.find_licenses(docs_of([f"Some file. {t} More." for t in texts])))
    assert [r["labels"] for r in report.orderBy("doc_id").collect()] == list(texts.values())


def test_optional_and_free_wording():
    automaton = scan.WordAutomaton(scan.Template(
        "x", "one <<optional>>two <<optional>>three<<end>><<end>> <<any 2>> four"))

    def whole(text):
        return automaton.end_of_match(text.encode().split(), 0) == len(text.split())

    assert whole("one four") and whole("one two four") and whole("one two three four")
    assert whole("one a b four") and whole("one two a b four")
    assert not whole("one two three a b c four") and not whole("one two")


def test_empty_table(docs_of):
    assert scan.find_licenses(docs_of([])).count() == 0
