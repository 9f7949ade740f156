"""Shards against the rules they promise: balance, gapless slots and one outcome for equal rows."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from coinmill.llm import sharding


def _checked(rows, texts, shards):
    """All rows are there once, sizes are near equal and slots have no gaps."""
    expected = sorted((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == expected
    slots, sizes = defaultdict(list), dict.fromkeys(range(shards), 0)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(shards))
    mean, largest = sum(sizes.values()) / shards, max(e[1] for e in expected)
    assert all(abs(size - mean) <= largest for size in sizes.values())


@pytest.mark.parametrize("range_rows", [25, 1_000_000])
def test_shards_are_balanced(spark, range_rows):
    rng = random.Random(1)
    texts = [(i, "é" * rng.randrange(400)) for i in range(3_000)]
    texts += [(i, "the same words") for i in range(3_000, 5_000)] + [(9_999, "x" * 20_000)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id long, text string, shard string")
    rows = sharding.assign_shards(docs, 7, range_rows).collect()
    _checked(rows, texts, 7)
    shuffled = docs.repartition(13)
    again = sharding.assign_shards(shuffled, 7, range_rows).collect()
    assert {(r["doc_id"], r["shard"], r["slot"]) for r in rows} == {
        (r["doc_id"], r["shard"], r["slot"]) for r in again}


def test_copies_stand_side_by_side(docs_of):
    texts = [f"text {i % 300}" for i in range(3_000)]
    home = defaultdict(set)
    for r in sharding.assign_shards(docs_of(texts), 4).collect():
        home[texts[r["doc_id"]]].add(r["shard"])
    # Only a text at the border of two shards is divided.
    assert sum(len(s) > 1 for s in home.values()) <= 3


def test_odd_tables(spark):
    kind = "doc_id long, text string"
    same = [(1, "a")] * 3_000 + [(None, None)] * 2_000 + [(None, "b"), (2, ""), (3, None)]
    rows = sharding.assign_shards(spark.createDataFrame(same, kind), 5, range_rows=100).collect()
    assert len(rows) == len(same)
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(same)
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(5)]
    assert max(sizes) - min(sizes) <= 4
    assert sharding.assign_shards(spark.createDataFrame([], kind)).collect() == []
    few = sharding.assign_shards(spark.createDataFrame([(1, "a"), (2, "b")], kind), 16).collect()
    assert len({r["shard"] for r in few}) == 2
