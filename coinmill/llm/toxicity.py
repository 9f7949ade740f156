"""Score documents for toxicity by their significant toxic passages.

From labelled documents each word gets a log-likelihood ratio between toxic and clean
text, smoothed with a Dirichlet prior that has the overall word frequencies as its
mean.  Words that are clearly more frequent in toxic text keep their own ratio, all
others share one, slightly negative.  Words are whole and in lower case; in scripts
written without spaces, each pair of neighbouring characters counts as a word.

A linear scan finds every maximal passage of positive total.  Because the scores are
log-likelihood ratios, the best passage total of a clean text of n words follows an
extreme-value distribution: a total of S is reached by chance about n * exp(-S)
times.  A document's score is the probability that clean text of its length holds no
passage as strong as what was found.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.llm.batches import as_bytes, id_and_text, map_pieces, plain_words, read

# Most labelled documents that the word scores are learned from.  They also bound the model:
# it holds every word that these documents show to be clearly toxic.
TRAINING_DOCUMENTS = 200_000
# Total weight of the prior, in words.
PRIOR_WORDS = 500.0
# Least log-likelihood ratio statistic of a word's document counts to stand for itself.
CLEARLY = 15.0

# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff"
                       "\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")
_PUNCTUATION = re.compile("[\u00a0-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u200b"
                          "\u200e-\u206f\u3000-\u3004\u3008-\u303f\uff00-\uff0f\uff1a-\uff20]+")


def scored_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text that scores are about."""
    if text.isascii():
        return plain_words(text)

    def pairs(run: re.Match) -> str:
        chars = run[0]
        return f" {' '.join(map(str.__add__, chars, chars[1:])) or chars} "

    lower = _PUNCTUATION.sub(" ", text.decode().lower())
    return plain_words(_UNSPACED.sub(pairs, lower).encode())


def training_labels(labels: DataFrame, held_out: bool = False,
                    most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``label_id, toxic``: up to about ``most`` labelled documents, picked by a hash.

    Labels of documents whose ``crc32`` of the id is divisible by five are held out.
    Null labels are left out; of repeated labels the highest counts.
    """
    rest = F.crc32(F.col("doc_id").cast("string")) % 5
    usable = labels.where("toxic IS NOT NULL").where(rest == 0 if held_out else rest != 0)
    least = min(1.0, most / max(1, usable.count())) * 2.0 ** 63
    return (usable.where(F.abs(F.xxhash64("doc_id").cast("double")) <= least)
            .groupBy(F.col("doc_id").alias("label_id")).agg(F.max("toxic").alias("toxic")))


def word_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``word, toxic, clean, toxic_docs, clean_docs``: occurrences in labelled documents."""
    labelled = id_and_text(docs).join(F.broadcast(labels), F.col("doc_id") == F.col("label_id"))

    def make():
        def work(piece: pa.RecordBatch) -> dict:
            counts = {name: Counter() for name in names}
            for text, toxic in zip(as_bytes(piece.column("text")),
                                   piece.column("toxic").to_pylist()):
                words = scored_words(text)
                kind = "toxic" if toxic == 1 else "clean"
                counts[kind].update(words)
                counts[f"{kind}_docs"].update(set(words))
            words = list(counts["toxic"].keys() | counts["clean"].keys())
            return {"word": words} | {name: [counts[name][w] for w in words] for name in names}
        return work

    names = ("toxic", "clean", "toxic_docs", "clean_docs")
    parts = map_pieces(labelled.select("text", "toxic"),
                       "word binary, " + ", ".join(f"{name} long" for name in names), make)
    return parts.groupBy("word").agg(*(F.sum(name).alias(name) for name in names))


def learn_scores(counts: DataFrame) -> tuple[dict[bytes, float], float]:
    """Scores of clearly toxic words, and the score of any other word."""
    totals = counts.agg(*(F.sum(name) for name in counts.columns[1:])).first()
    toxic_words, clean_words, toxic_docs, clean_docs = (float(t or 0) for t in totals)
    if not toxic_words or not clean_words:
        return {}, 0.0
    prior = PRIOR_WORDS * (F.col("toxic") + F.col("clean")) / (toxic_words + clean_words)
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    ratio = F.log(in_toxic / (toxic_words + PRIOR_WORDS)) - F.log(
        in_clean / (clean_words + PRIOR_WORDS))
    in_docs = F.col("toxic_docs") + F.col("clean_docs")
    statistic = sum(2 * F.col(name) * F.log(
        F.greatest(F.col(name), F.lit(1)) * (toxic_docs + clean_docs) / (in_docs * part))
        for name, part in (("toxic_docs", toxic_docs), ("clean_docs", clean_docs)))
    rows = (counts.select("word", ratio.alias("score"), statistic.alias("statistic"),
                          (in_toxic / (toxic_words + PRIOR_WORDS)).alias("p_toxic"),
                          (in_clean / (clean_words + PRIOR_WORDS)).alias("p_clean"))
            .where((F.col("score") > 0) & (F.col("statistic") > CLEARLY))
            .orderBy("word").collect())
    rest_toxic = 1 - sum(r["p_toxic"] for r in rows)
    rest_clean = 1 - sum(r["p_clean"] for r in rows)
    return {bytes(r["word"]): r["score"] for r in rows}, min(0.0, math.log(rest_toxic / rest_clean))


def passages(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring stretches as ``(first word, end, total)``, in linear time.

    ``places`` are the words with positive ``scores``; every word between them counts
    ``other``, which is not positive.
    """
    # Each entry: total before it, total after it, first word, end, and the number of
    # the nearest earlier entry whose total before is smaller.
    kept: list[tuple[float, float, int, int, int]] = []
    total, at = 0.0, 0
    for place, score in zip(places, scores):
        total += (place - at) * other
        before, after, first, end = total, total + score, place, place + 1
        total, at = after, place + 1
        while True:
            lower = len(kept) - 1
            while lower >= 0 and kept[lower][0] >= before:
                lower = kept[lower][4]
            if lower < 0 or kept[lower][1] >= after:
                kept.append((before, after, first, end, lower))
                break
            before, first = kept[lower][0], kept[lower][2]
            del kept[lower:]
    return [(first, end, after - before) for before, after, first, end, _ in kept]


def no_chance(found: list[tuple[int, int, float]], n_words: int) -> float:
    """Probability that clean text of this length has no passage as strong as these.

    Passages that are each beyond chance add up; weaker ones count only by the best.
    """
    if not found:
        return 0.0
    beyond = [total - math.log(max(n_words, 2)) for _, _, total in found]
    excess = sum(b for b in beyond if b > 0) or max(beyond)
    return math.exp(-math.exp(-max(excess, -50.0)))


def toxic_passages(docs: DataFrame, scores: dict[bytes, float], other: float) -> DataFrame:
    """``doc_id, score, passages`` for every row.

    ``passages`` holds the maximal toxic stretches as ``start, end, total`` in words.
    Texts without toxic words, empty and null ones included, score 0.
    """

    def make():
        def work(piece: pa.RecordBatch) -> dict:
            results, found = [], []
            for text in as_bytes(piece.column("text")):
                words = scored_words(text)
                places = [i for i, w in enumerate(words) if w in scores]
                own = passages(places, [scores[words[i]] for i in places], other)
                results.append(no_chance(own, len(words)))
                found.append([{"start": a, "end": b, "total": t} for a, b, t in own])
            return {"doc_id": piece.column("doc_id"), "score": np.array(results, float),
                    "passages": found}
        return work

    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_pieces(docs, f"doc_id {kind}, score double, "
                            "passages array<struct<start:long,end:long,total:double>>", make)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, and score all.

    Returns a row for every row of ``docs``, repeated ones included.  Null and empty texts
    score 0; without toxic and clean labels, so does every text.
    """
    scores, other = learn_scores(word_counts(docs, training_labels(labels)))
    return toxic_passages(docs, scores, other)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the split that its labels were held to."""
    scored = score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return scored.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"))
