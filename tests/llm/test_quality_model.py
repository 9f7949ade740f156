"""The weakly supervised quality scorer against labels that it never sees."""

from __future__ import annotations

import random

from coinmill.llm import quality_model as q
from coinmill.llm.batches import read


def test_posterior_recovers_the_better_labellers():
    rng = random.Random(1)
    patterns, truth = {}, {}
    for _ in range(20_000):
        good = rng.random() < 0.7
        right, wrong = ("g", "p") if good else ("p", "g")
        pattern = "".join(right if rng.random() < a else wrong for a in (0.95, 0.9, 0.8, 0.6))
        patterns[pattern] = patterns.get(pattern, 0) + 1
        truth.setdefault(pattern, []).append(good)
    found = q.posterior(patterns)
    assert all(abs(found[p] - sum(t) / len(t)) < 0.1 for p, t in truth.items() if len(t) > 300)


def test_accuracy_on_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = q.document_quality_scores(spark, folder).join(
        read(spark, folder, "labels"), "doc_id").select("quality", "kept").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    poor = [r["kept"] for r in rows if r["quality"] == 0]
    assert sum(good) >= 0.98 * len(good)
    assert sum(poor) <= 0.1 * len(poor)


def test_odd_rows(docs_of):
    texts = ["Some plain words make a sentence here. " * 5] * 30 + [None, "", " ", "x", "|" * 400_000]
    got = {r["doc_id"]: r["score"] for r in q.score_quality(
        docs_of(texts, score=["x"] * len(texts))).collect()}
    assert len(got) == len(texts) and got[30] == got[31] == got[32] == 0 and got[0] > 0.5
    assert q.score_quality(docs_of([])).count() == 0
