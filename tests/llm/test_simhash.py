"""SimHash groups against plain fingerprints and all-pairs distances."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from coinmill.llm import simhash


def _plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints, radius):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def _texts():
    rng = random.Random(1)
    base = [" ".join(rng.choice(["oak", "Elm", "fir", "yew", "ash", "Été"]) + str(rng.randrange(40))
                     for _ in range(n)) for n in (1, 2, 3, 5, 300, 900, 900)]
    near = []
    for text in base[4:]:
        for _ in range(12):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    return [*base, *near, *near[:3], None, "", " \t\n", "a b c\x0bd", "x " * 50_000]


def test_documents_match_plain_groups(docs_of):
    texts = _texts()
    got = {r["doc_id"]: r for r in simhash.near_duplicates(
        docs_of(texts, fingerprint=["x"] * len(texts))).collect()}
    prints = [_plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == _plain_groups(prints, 2)


def test_bit_sliced_groups_match_all_pairs():
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    prints = list({centre ^ rng.getrandbits(16) for _ in range(700)} | {0, (1 << 64) - 1})
    for radius in (1, 2, 3):
        got = simhash.local_groups(np.array(prints, np.uint64), radius)
        assert got.tolist() == _plain_groups(prints, radius)


def test_one_of_each_keeps_the_smallest_id(spark):
    rows = [(5, "a b c d"), (3, "a b c d"), (3, "a b c d"), (9, "quite another text here"),
            (None, "a b c d"), (None, "all alone in this group")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(simhash.one_of_each(docs).collect(), key=str)
    assert [r["doc_id"] for r in kept] == [3, 9, None]
    assert simhash.one_of_each(docs).columns == docs.columns


def test_one_of_each_keeps_every_text_without_an_id_of_its_own(spark):
    rows = [(None, "one text without an id"), (None, "one text without an id"),
            (None, "some other words stand here"), (None, "a b c d"), (1, "a b c d"),
            (2, "this shares its id"), (2, "with quite different words"), (None, None), (None, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.one_of_each(docs).collect()]
    blank = [r for r in kept if not (r[1] or "").strip()]
    assert len(blank) == 1
    assert sorted(set(kept) - set(blank), key=str) == sorted(
        [rows[0], rows[2], rows[4], rows[5], rows[6]], key=str)
    assert len(kept) == 6


def test_one_of_each_with_any_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d", 1, 2, 3), (2, "a b c d", 4, 5, 6)],
                                 "doc_id long, text string, kept_id int, row int, doc int")
    assert [tuple(r) for r in simhash.one_of_each(docs).collect()] == [(1, "a b c d", 1, 2, 3)]
    assert simhash.one_of_each(docs.limit(0)).count() == 0


def test_empty_table(docs_of):
    assert simhash.near_duplicates(docs_of([])).count() == 0
