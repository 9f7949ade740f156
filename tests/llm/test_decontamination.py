"""Benchmark matches in built texts, and edit distances against the plain table."""

from __future__ import annotations

import random
import time
from itertools import accumulate

from coinmill.llm import decontamination as d


def _plain_closest(item, words):
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item):
        new = [i + 1]
        for j, b in enumerate(words):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        kind = rng.randrange(3)
        words[at:at + (kind != 2)] = [] if kind == 0 else [f"new{rng.randrange(999)}"]
    return words


def test_edit_distance_matches_the_plain_table():
    rng = random.Random(4)
    for _ in range(300):
        item = [rng.randrange(5) for _ in range(rng.randrange(1, 12))]
        words = [rng.randrange(5) for _ in range(rng.randrange(0, 20))]
        assert d.closest(item, words)[0] == _plain_closest(item, words)


def _items(rng, n):
    return [[f"w{int(rng.paretovariate(.6)) % 4000}" for _ in range(rng.randrange(12, 60))]
            for _ in range(n)]


def test_edited_copies_are_found():
    rng = random.Random(6)
    items = _items(rng, 120)
    index = d.ItemIndex([(i, [w.encode() for w in words]) for i, words in enumerate(items)])
    found = {0: 0, 1: 0}
    for number, words in enumerate(items):
        for full in found:
            edits = d.edits_allowed(len(words)) if full else 0
            text = [*_items(rng, 1)[0], *_edited(rng, words, edits), *_items(rng, 1)[0]]
            found[full] += number in {m[0] for m in index.matches([w.encode() for w in text])}
    assert found[0] == len(items)
    assert found[1] >= 0.95 * len(items)


def test_items_cut_off_at_the_ends_of_a_text_are_found():
    rng = random.Random(7)
    items = _items(rng, 100)
    index = d.ItemIndex([(i, [w.encode() for w in words]) for i, words in enumerate(items)])
    found = {"first": 0, "last": 0}
    for number, words in enumerate(items):
        cut, other = d.edits_allowed(len(words)), [f"other{i}" for i in range(70)]
        for side, text in (("first", words[cut:] + other), ("last", other + words[:-cut])):
            found[side] += number in {m[0] for m in index.matches([w.encode() for w in text])}
    assert min(found.values()) >= 0.99 * len(items)


def test_results_equal_a_search_of_every_stretch():
    """Items whose words are few and common, in texts made of the same words."""
    rng = random.Random(9)
    items = [[f"w{rng.randrange(30)}" for _ in range(rng.randrange(1, 30))] for _ in range(60)]
    index = d.ItemIndex([(i, [w.encode() for w in words]) for i, words in enumerate(items)])
    expected, found = set(), set()
    for number in range(150):
        item = items[number % 60]
        copied = _edited(rng, item, min(rng.randrange(5), len(item) - 1))
        text = [f"w{rng.randrange(30)}" for _ in range(40)] + copied + ["w1"] * rng.randrange(20)
        if number % 10 == 0:
            text = items[number % 60]
        for i, item in enumerate(items):
            limit = d.edits_allowed(len(item))
            if (item == text if len(item) < d.LEAST_WORDS else _plain_closest(item, text) <= limit):
                expected.add((number, i))
        found |= {(number, m[0]) for m in index.matches([w.encode() for w in text])}
    assert found <= expected
    assert len(expected) > 80 and len(found) >= 0.97 * len(expected)


def test_short_items():
    items = ["what is the capital of france", "yes", "one two three four five six seven eight nine"]
    index = d.ItemIndex([(i, t.encode().split()) for i, t in enumerate(items)])

    def found(text):
        return [m[0] for m in index.matches(text.encode().split())]

    assert found("well what is the capital of spain and what is the capital of france") == []
    assert found(items[0]) == [0] and found("yes") == [1] and found("oh yes") == []
    assert found(f"zero {items[2]} ten") == [2]
    assert found(f"zero {items[2].replace('five', '5')} ten") == []


def test_time_hardly_grows_with_the_benchmark():
    """Words as frequent as in a language: the n-th has an n-th of the first one's share."""
    rng = random.Random(10)
    words = [f"w{n}".encode() for n in range(1, 20_001)]
    shares = list(accumulate(1 / n for n in range(1, 20_001)))

    def texts(n, length):
        return [rng.choices(words, cum_weights=shares, k=length) for _ in range(n)]

    def seconds(index):
        began = time.perf_counter()
        for text in documents:
            index.matches(text)
        return time.perf_counter() - began

    documents, items = texts(100, 400), texts(10_000, 40)
    few, many = (d.ItemIndex(list(enumerate(items[:n]))) for n in (200, 10_000))
    # The benchmark is fifty times as large.
    assert seconds(many) < 10 * seconds(few) + 0.5


def test_documents(spark, docs_of):
    rng = random.Random(8)
    items = [" ".join(w) for w in _items(rng, 5)]
    clean = " ".join(" ".join(w) for w in _items(rng, 30))
    texts = [clean, f"{clean} {items[0].upper()}. {clean}", items[1], None, "", items[2][:20],
             f"{items[3]}! {items[3]}", clean + " x" * 90_000 + " " + items[4]]
    bench = spark.createDataFrame([*enumerate(items), (5, None), (6, "!"), (7, items[0])],
                                  "item_id long, text string")
    docs = docs_of(texts, item_id=["x"] * len(texts))
    for at_once in (3, 100):
        got = d.find_contamination(docs, bench, items_at_once=at_once).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in got) == [
            (1, 0), (1, 7), (2, 1), (6, 3), (7, 4)]
        assert {r["edits"] for r in got} == {0}
    kept = d.without_contaminated(docs, bench, items_at_once=3)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5]
    assert kept.columns == docs.columns
    assert d.find_contamination(docs_of([]), bench).count() == 0
    assert d.find_contamination(docs, bench.limit(0)).count() == 0
