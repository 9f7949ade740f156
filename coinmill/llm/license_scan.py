"""Find license notices by templates with optional and replaceable wording.

A template is text with two kinds of markup: ``<<optional>> ... <<end>>`` encloses
wording that may be missing (and may be nested), and ``<<any N>>`` stands for up to
N words of any kind.  Templates are compiled into automata over words, so a notice
is accepted only if all of its mandatory wording stands there, in order and
unchanged; case and punctuation do not count.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.llm.batches import as_bytes, id_and_text, map_pieces, plain_words, read


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    names_only: bool = False


# Names of license families: naming one is weaker evidence than a whole notice.
NAMES = (
    Template("gpl", "GNU General Public License", names_only=True),
    Template("apache", "Apache License", names_only=True),
    Template("cc-by", "CC BY", names_only=True),
    Template("mit", "MIT License", names_only=True),
)


def _gnu_notices(label: str, name: str, version: str) -> tuple[Template, ...]:
    """A GNU license's own notice, with the version after or before its name."""
    later = "<<optional>>or <<optional>>at your option<<end>> any later version<<end>>"
    terms = "under the <<optional>>terms <<optional>>and conditions<<end>> of<<end>>"
    publisher = "<<optional>>as published by the Free Software Foundation<<end>>"
    return (Template(label, f"""{terms} <<optional>>the<<end>> GNU {name} Public License
                {publisher} <<optional>>either<<end>> version {version}
                <<optional>>of the License<<end>> {later}"""),
            Template(label, f"""{terms} version {version} of the GNU {name} Public License
                {publisher} {later}"""))


def _creative_commons_notices(label: str, short: str, *full: str) -> tuple[Template, ...]:
    """Notices with the short and the full name of a Creative Commons license."""
    return tuple(Template(label, f"licensed under <<optional>>a<<end>> {name} 4.0") for name in (
        f"CC {short}", f"Creative Commons {short}",
        *(f"<<optional>>Creative Commons<<end>> Attribution {rest}" for rest in full)))


# Usual notices, after the wording that the licenses themselves recommend.
NOTICES = (
    Template("apache-2.0", """Licensed under the Apache License, Version 2.0
        <<optional>>(the "License"); you may not use this file except in compliance with
        the License<<end>>"""),
    *_gnu_notices("gpl-3.0", "General", "3 <<optional>>0<<end>>"),
    *_gnu_notices("gpl-2.0", "General", "2 <<optional>>0<<end>>"),
    *_gnu_notices("lgpl-3.0", "Lesser General", "3 <<optional>>0<<end>>"),
    *_gnu_notices("lgpl-2.1", "Lesser General", "2.1"),
    *_gnu_notices("agpl-3.0", "Affero General", "3 <<optional>>0<<end>>"),
    Template("mpl-2.0", """subject to the terms of the Mozilla Public License <<optional>>v<<end>>
        <<optional>>version<<end>> 2.0"""),
    Template("cc0-1.0", "CC0 1.0 <<optional>>Universal<<end>>"),
    Template("cc0-1.0", "Creative Commons Zero <<optional>>v1.0<<end>> <<optional>>Universal<<end>>"),
    *_creative_commons_notices("cc-by-4.0", "BY", ""),
    *_creative_commons_notices("cc-by-nc-4.0", "BY-NC", "NonCommercial", "Non-Commercial"),
    *_creative_commons_notices("cc-by-sa-4.0", "BY-SA", "ShareAlike", "Share-Alike"),
    *_creative_commons_notices("cc-by-nd-4.0", "BY-ND", "NoDerivatives", "NoDerivs"),
    *_creative_commons_notices("cc-by-nc-sa-4.0", "BY-NC-SA", "NonCommercial-ShareAlike",
                               "Non-Commercial-Share-Alike"),
    *_creative_commons_notices("cc-by-nc-nd-4.0", "BY-NC-ND", "NonCommercial-NoDerivatives",
                               "NonCommercial-NoDerivs"),
    Template("all-rights-reserved", "<<optional>>Copyright <<any 6>><<end>> All rights reserved"),
)


def _bsd_license(label: str, *more_conditions: str) -> Template:
    conditions = "".join(f" <<optional>><<any 1>><<end>> {c}" for c in (
        """Redistributions of source code must retain the <<optional>>above<<end>> copyright notice,
        this list of conditions and the following disclaimer.""",
        """Redistributions in binary form must reproduce the <<optional>>above<<end>> copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or
        other materials provided with the distribution.""", *more_conditions))
    return Template(label, f"""Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met: {conditions}
        THIS SOFTWARE IS PROVIDED BY <<any 12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
        INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
        PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<any 12>> BE LIABLE FOR ANY DIRECT,
        INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
        LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
        BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
        STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
        USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE""")


_NO_ENDORSEMENT = """Neither the name of <<any 12>> nor the names of <<any 3>> contributors may be used
        to endorse or promote products derived from this software without specific prior written
        permission."""
_ADVERTISING = """All advertising materials mentioning features or use of this software must display
        the following acknowledgement: This product includes software developed by <<any 20>>"""

# Whole licenses that are short enough to be copied into files.  Names of holders and of the
# licensed work can be replaced; a license with any other change is another license.
LICENSES = (
    Template("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy
        of this <<any 4>> and associated documentation <<optional>>files<<end>> (the <<any 3>>), to
        deal in the <<any 3>> without restriction, including without limitation the rights to use,
        copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the <<any 3>>,
        and to permit persons to whom the <<any 3>> is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice <<optional>>(including the
        next paragraph)<<end>> shall be included in all copies or substantial portions of the
        <<any 3>>. THE <<any 3>> IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND <<optional>>NON<<end>> <<optional>>INFRINGEMENT<<end>>
        <<optional>>NONINFRINGEMENT<<end>>. IN NO EVENT SHALL <<any 12>> BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
        FROM, OUT OF OR IN CONNECTION WITH THE <<any 3>> OR THE USE OR OTHER DEALINGS IN THE
        <<optional>><<any 2>><<end>> SOFTWARE"""),
    Template("isc", """Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
        "AS IS" AND <<any 12>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<any 12>> BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
        FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
        TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
        SOFTWARE"""),
    _bsd_license("bsd-2-clause"),
    _bsd_license("bsd-3-clause", _NO_ENDORSEMENT),
    _bsd_license("bsd-4-clause", _ADVERTISING, _NO_ENDORSEMENT),
)
TEMPLATES = NAMES + NOTICES + LICENSES


class WordAutomaton:
    """Accepts word sequences of one template; states are sets of template positions."""

    def __init__(self, template: Template):
        self.template = template
        self.steps: list[bytes | None] = []  # the word to read at a position, None for any
        self.skips: dict[int, set[int]] = {}  # positions that can be reached without a word
        opened = []
        for part in re.split(r"(<<[^>]*>>)", template.text):
            if part == "<<optional>>":
                opened.append(len(self.steps))
            elif part == "<<end>>":
                self.skips.setdefault(opened.pop(), set()).add(len(self.steps))
            elif part.startswith("<<any "):
                first, most = len(self.steps), int(part[6:-2])
                self.steps += [None] * most
                for i in range(first, first + most):
                    self.skips.setdefault(i, set()).add(first + most)
            else:
                self.steps += plain_words(part.encode())
        self.start = self._reached({0})
        self.moves: dict[tuple, frozenset] = {}

    def _reached(self, positions: set[int]) -> frozenset[int]:
        found, new = set(positions), list(positions)
        while new:
            more = self.skips.get(new.pop(), set()) - found
            found |= more
            new += more
        return frozenset(found)

    def first_words(self) -> set[bytes]:
        """Words that a match can begin with; templates begin with fixed wording."""
        return {self.steps[i] for i in self.start}

    def end_of_match(self, words: list[bytes], at: int) -> int | None:
        """The end of the longest match that begins at word ``at``."""
        state, end = self.start, None
        while state:
            if len(self.steps) in state:
                end = at
            if at == len(words):
                break
            word = words[at]
            key = (state, word)
            if key not in self.moves and len(self.moves) < 100_000:
                self.moves[key] = self._next(state, word)
            state = self.moves.get(key) if key in self.moves else self._next(state, word)
            at += 1
        return end

    def _next(self, state: frozenset[int], word: bytes) -> frozenset[int]:
        return self._reached({i + 1 for i in state if i < len(self.steps)
                              and self.steps[i] in (None, word)})


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """``doc_id, n_words, matches`` for every row.

    ``matches`` has a struct ``label, start, end, names_only`` for every place where
    a template matches, in words from 0, the end exclusive.  Null texts count as
    empty; repeated rows stay repeated.
    """

    def make():
        by_first: dict[bytes, list[WordAutomaton]] = {}
        for template in templates:
            automaton = WordAutomaton(template)
            for word in automaton.first_words():
                by_first.setdefault(word, []).append(automaton)

        def matches(words: list[bytes]) -> list[dict]:
            found = []
            for at in [i for i, w in enumerate(words) if w in by_first]:
                for automaton in by_first[words[at]]:
                    end = automaton.end_of_match(words, at)
                    if end is not None:
                        found.append({"label": automaton.template.label, "start": at, "end": end,
                                      "names_only": automaton.template.names_only})
            return found

        def work(piece: pa.RecordBatch) -> dict:
            counts, found = [], []
            for text in as_bytes(piece.column("text")):
                words = plain_words(text)
                counts.append(len(words))
                found.append(matches(words))
            return {"doc_id": piece.column("doc_id"), "n_words": counts, "matches": found}
        return work

    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_pieces(
        docs, f"doc_id {kind}, n_words long, "
              "matches array<struct<label:string,start:long,end:long,names_only:boolean>>", make)


def licenses_report(found: DataFrame) -> DataFrame:
    """Per row: places that name a license family, and the labels of all matches.

    ``score`` is 1 where a whole notice stands, 0.5 where a license is only named.
    """
    named = F.filter("matches", lambda m: m["names_only"])
    starts = F.transform(named, lambda m: m["start"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.when(F.exists("matches", lambda m: ~m["names_only"]), 1.0)
        .when(F.size("matches") > 0, 0.5).otherwise(0.0).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices and names in every document."""
    return licenses_report(find_licenses(read(spark, data_dir, "documents")))
