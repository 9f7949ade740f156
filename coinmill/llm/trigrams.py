"""Boolean trigram queries that every match of a regular expression satisfies.

A query is a list of clauses, all of which must hold; a clause is a set of
alternatives, each a set of trigrams that must all be present.  An empty query
says nothing: such a rule has no mandatory trigrams.  Trigrams are of UTF-8 bytes
with A-Z lower-cased, so one query serves either case.
"""

from __future__ import annotations

import re
from itertools import product

# Alternatives of a literal run that are followed before it is cut.
_MOST_STRINGS = 64

Query = list[frozenset[frozenset[bytes]]]


def _trigrams(text: str) -> frozenset[bytes]:
    raw = text.encode().lower()
    return frozenset(raw[i:i + 3] for i in range(len(raw) - 2))


def _clause(strings: set[str]) -> Query:
    """One of these strings occurs; says nothing if one of them is too short."""
    found = set(map(_trigrams, strings))
    # An alternative that asks for more than another one adds nothing.
    alternatives = frozenset(a for a in found if not any(b < a for b in found))
    return [] if frozenset() in alternatives else [alternatives]


def _strings(node: tuple) -> set[str] | None:
    """All texts that a small part of a pattern can match, or None if they are many."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value)}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(c) for _, c in value}
    if kind == "SUBPATTERN":
        return _sequence_strings(value[-1])
    if kind == "BRANCH":
        parts = [_sequence_strings(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in ("MAX_REPEAT", "MIN_REPEAT"):
        low, high, body = value
        part = _sequence_strings(body) if high <= 4 else None
        if part is None:
            return None
        return {"".join(p) for n in range(low, high + 1) if len(part) ** n <= _MOST_STRINGS
                for p in product(part, repeat=n)} if len(part) ** high <= _MOST_STRINGS else None
    return {""} if kind == "AT" else None


def _sequence_strings(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        part = _strings(node)
        if part is None or len(found) * len(part) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in part}
    return found


def _of_sequence(nodes) -> Query:
    query: Query = []
    run = {""}
    for node in nodes:
        part = _strings(node)
        if part is not None and len(run) * len(part) <= _MOST_STRINGS:
            run = {a + b for a in run for b in part}
            continue
        query += _clause(run)
        run = part if part is not None else {""}
        if part is None:
            kind, value = str(node[0]), node[1]
            if kind == "SUBPATTERN":
                query += _of_sequence(value[-1])
            elif kind in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
                query += _of_sequence(value[2])
    return query + _clause(run)


def trigram_query(pattern: str) -> Query:
    return _of_sequence(re._parser.parse(pattern))
