"""Toxicity: passages against brute force, and accuracy on held-out labels."""

from __future__ import annotations

import random

import pytest

from coinmill.llm import toxicity
from coinmill.llm.batches import read


def _plain_passages(values):
    """Maximal stretches by their definition: the best one, then those beside it."""
    best = max(((sum(values[i:j]), -(j - i), i, j) for i in range(len(values))
                for j in range(i + 1, len(values) + 1)), default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    _, _, i, j = best
    return (_plain_passages(values[:i]) + [(i, j, best[0])]
            + [(a + j, b + j, s) for a, b, s in _plain_passages(values[j:])])


def test_passages_match_the_definition():
    rng = random.Random(1)
    for _ in range(200):
        values = [rng.choice([-1.0, -1.0, 1.3, 2.17]) for _ in range(rng.randrange(14))]
        places = [i for i, v in enumerate(values) if v > 0]
        got = toxicity.passages(places, [values[i] for i in places], -1.0)
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in _plain_passages(values)]
        assert sum(t for *_, t in got) == pytest.approx(sum(t for *_, t in _plain_passages(values)))


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = toxicity.document_toxicity(spark, folder).join(read(spark, folder, "labels"), "doc_id")
    rows = scored.where("held_out").select("toxic", "predicted", "score").collect()
    assert sum(r["toxic"] == r["predicted"] for r in rows) >= 0.98 * len(rows)
    toxic = [r for r in rows if r["toxic"]]
    # About one in twenty texts labelled toxic has no toxic wording left.
    assert sum(r["predicted"] for r in toxic) >= 0.9 * len(toxic)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_rows(spark, docs_of):
    texts = ["calm words here"] * 20 + ["you grumbot there"] * 20 + [None, "", "grumbot " * 50_000]
    docs = docs_of(texts, toxic=["x"] * len(texts))
    labels = spark.createDataFrame([(i, int(i >= 20)) for i in range(40)] + [(3, None), (5, 0)],
                                   "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert got[40] == got[41] == 0 and got[42] > 0.9 and len(got) == len(texts)
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("score > 0").count() == 0
    assert toxicity.score_toxicity(docs_of([]), labels).count() == 0


def test_words_with_the_same_start_are_told_apart(spark, docs_of):
    # Invented texts: a word is toxic here only because its label says so.
    toxic = ["you grumbot there", "ты грумбот там", "你是坏蛋吗"]
    clean = ["you grumble there", "ты груша там", "你是坏人吗"]
    docs = docs_of((toxic + clean) * 40)
    labels = spark.createDataFrame([(i, int(i % 6 < 3)) for i in range(240)],
                                   "label_id long, toxic int")
    scores, _ = toxicity.learn_scores(toxicity.word_counts(docs, labels))
    assert {w.decode() for w in scores} == {"grumbot", "грумбот", "坏蛋", "蛋吗"}
    assert toxicity.scored_words("«ГРУМБОТ», you, 坏！".encode()) == [
        w.encode() for w in ("грумбот", "you", "坏")]


def test_every_clearly_toxic_word_counts(spark, docs_of):
    words = [f"bad{i}" for i in range(25_000)]
    calm = " ".join(f"calm{i}" for i in range(25_000))
    docs = docs_of([" ".join(words)] * 12 + [calm] * 60)
    labels = spark.createDataFrame([(i, int(i < 12)) for i in range(72)], "label_id long, toxic int")
    scores, _ = toxicity.learn_scores(toxicity.word_counts(docs, labels))
    assert scores.keys() == {w.encode() for w in words}
