"""The stages together on built documents.  The credential is made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(2)

    def words(n):
        return " ".join(f"w{rng.randrange(5_000)}" for _ in range(n))

    item, copied = words(30), words(200)
    rows = [(1, copied), (2, copied), (3, words(90) + " " + item + " " + words(90)),
            (4, words(100) + " token=abcdefghijkl123456 end"), (5, "short"), (6, None),
            (7, words(100))]
    for name, frame in {
        "documents": spark.createDataFrame(
            [(i, t, "en", "src", t and len(t)) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long"),
        "benchmark": spark.createDataFrame([(0, item)], "item_id long, text string"),
        "labels": spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int"),
    }.items():
        frame.write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    texts = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(texts) == [1, 4, 7]
    assert texts[4]["text"].endswith(" [SECRET] end") and texts[4]["n_chars"] == len(texts[4]["text"])
    final = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {i: r["decoded_chars"] for i, r in final.items()} == {
        i: len(r["text"]) for i, r in texts.items()}
