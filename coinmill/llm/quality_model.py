"""Score text quality with a model that learns from overlapping rough labellers.

Several rules of thumb each vote that a text is good, poor, or say nothing.  Nobody has to
label a document: expectation-maximisation over the patterns of votes estimates how often
each labeller is right for good and for poor texts, and with that how likely each pattern
is to come from a good text.  These posterior labels train a linear scorer on hashed
character pairs and binned counts, which also judges texts that the labellers leave open.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.llm.batches import as_bytes, id_and_text, map_pieces, read

# Documents that the scorer is trained on, at most about this many, and its weights.
TRAINING_DOCUMENTS = 10_000
FEATURES = 2_048
# Share of good documents that the estimation starts from.
GOOD_AT_FIRST = 0.8
NAMES = ("symbols", "odd_words", "capitals", "exclamations", "neighbours", "variety", "lines",
         "plain_words", "sentences")

_SYMBOLS = b"#*$%&|<>{}[]\\^~=_@"
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))
_STEPS = np.array([0.01, 0.03, 0.1, 0.2, 0.3, 0.5, 0.8])


def measures(text: bytes) -> np.ndarray:
    """Shares between 0 and 1 that the labellers look at, in the order of ``NAMES``."""
    words = text.split()
    n = len(words)
    if not n:
        return np.zeros(len(NAMES))
    letters = len(text) - len(text.translate(None, _LETTERS))
    without_letters = sum(1 for w in words if not w.translate(None, b"|#*$%&<>.,;:!?-_=+0123456789"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    ends = text.count(b".") + text.count(b"!") + text.count(b"?")
    return np.minimum(1.0, [
        (len(text) - len(text.translate(None, _SYMBOLS))) / n, without_letters / n,
        (len(text) - len(text.translate(None, _CAPITALS))) / max(letters, 1),
        (text.count(b"!") + text.count(b"?")) / n, sum(map(eq, words, words[1:])) / n,
        1 - len(set(words)) / n if n > 50 else 0.0, 1 - len(set(lines)) / len(lines),
        letters / max(1, len(text) - n), ends / n])


def votes(m: np.ndarray) -> str:
    """One character per labeller: ``g`` good, ``p`` poor, ``-`` no opinion."""
    symbols, odd_words, capitals, exclamations, neighbours, variety, lines, plain, sentences = m
    return "".join((
        "p" if symbols > 0.15 else "-", "p" if odd_words > 0.1 else "-",
        "p" if capitals > 0.4 else "-", "p" if exclamations > 0.2 else "-",
        "p" if neighbours > 0.1 else "-", "p" if variety > 0.8 else "-",
        "p" if lines > 0.3 else "-", "g" if plain > 0.93 and capitals < 0.2 else "-",
        "g" if 0.02 < sentences < 0.4 and neighbours < 0.02 and symbols < 0.05 else "-"))


def features(text: bytes, m: np.ndarray) -> np.ndarray:
    """Hashed shares of character pairs and hashed bins of the measures."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.bincount((raw[:-1] * 257 + raw[1:]) * 40_503 % 65_536 * FEATURES // 65_536,
                         minlength=FEATURES) if len(raw) > 1 else np.zeros(FEATURES)
    values = np.sqrt(counts / max(1, len(raw) - 1))
    bins = np.arange(len(m)) * 8 + np.searchsorted(_STEPS, m)
    np.add.at(values, (bins + 1) * 40_503 % 65_536 * FEATURES // 65_536, 0.5)
    return values


def posterior(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability of each voting pattern to come from a good text.

    Expectation-maximisation over the counts of patterns, of which there are at most three
    to the power of the number of labellers, however many documents there are.
    """
    if not patterns:
        return {}
    seen = np.array([[["-", "g", "p"].index(v) for v in p] for p in patterns])
    weight = np.array(list(patterns.values()), float)
    cast = (seen == 1).sum(axis=1) - 1.5 * (seen == 2).sum(axis=1)
    good = np.where(cast > 0, 0.95, np.where(cast < 0, 0.05, GOOD_AT_FIRST))
    one_hot = np.eye(3)[seen]
    for _ in range(rounds):
        logs = []
        for share in (good, 1 - good):
            own = weight * share
            votes_of = np.tensordot(own, one_hot, axes=1) + 0.5
            chance = votes_of / votes_of.sum(axis=1, keepdims=True)
            logs.append(np.log(own.sum() + 1) + (one_hot * np.log(chance)).sum(axis=(1, 2)))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return dict(zip(patterns, good.tolist()))


def fit(x: np.ndarray, target: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Logistic weights, the constant last, for targets between 0 and 1."""
    x = np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)
    weights, speed = np.zeros(x.shape[1], x.dtype), np.zeros(x.shape[1], x.dtype)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(x @ weights))) - target
        speed = 0.9 * speed - 1.0 * (x.T @ error / len(x) + 1e-5 * weights)
        weights += speed
    return weights


def _voting_patterns(docs: DataFrame) -> DataFrame:
    def make():
        def work(piece: pa.RecordBatch) -> dict:
            counts = Counter(votes(measures(t)) for t in as_bytes(piece.column("text")))
            return {"pattern": list(counts), "n": list(counts.values())}
        return work
    return map_pieces(docs.select("text"), "pattern string, n long", make)


def learn(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> np.ndarray | None:
    """Weights of the scorer, from votes on all documents and a sample's features.

    The sample is picked by a hash of the text and the id, so it does not depend on how the
    table is stored.
    """
    docs = id_and_text(docs)
    patterns = {r["pattern"]: r["n"] for r in _voting_patterns(docs).groupBy("pattern").agg(
        F.sum("n").alias("n")).collect()}
    total = sum(patterns.values())
    if not total:
        return None
    good = posterior(dict(sorted(patterns.items())))
    # Compared with all 63 bits of the hash's size, so that any table gets its sample.
    least = min(1.0, most / total) * 2.0 ** 63

    def make():
        def work(piece: pa.RecordBatch) -> dict:
            texts = as_bytes(piece.column("text"))
            measured = [measures(t) for t in texts]
            return {"x": [features(t, m).astype(np.float16).tobytes()
                          for t, m in zip(texts, measured)],
                    "target": [good[votes(m)] for m in measured]}
        return work

    picked = docs.where(F.abs(F.xxhash64("text", "doc_id").cast("double")) <= least)
    sample = map_pieces(picked.select("text"), "x binary, target double", make).toArrow()
    if not sample.num_rows:
        return None
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float16).reshape(-1, FEATURES)
    return fit(x.astype(np.float32), sample["target"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame) -> DataFrame:
    """``doc_id, score`` for every row: 0 to 1, higher for better text.

    Null texts count as empty.  Texts without words score 0.
    """
    weights = learn(docs)

    def make():
        def work(piece: pa.RecordBatch) -> dict:
            scores = []
            for text in as_bytes(piece.column("text")):
                value = features(text, measures(text)) @ weights[:-1] + weights[-1]
                scores.append(float(1 / (1 + np.exp(-value))) if text.strip() else 0.0)
            return {"doc_id": piece.column("doc_id"), "score": scores}
        return work

    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_pieces(docs, f"doc_id {kind}, score double", make)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; those scoring at least one half are kept."""
    return score_quality(read(spark, data_dir, "documents")).select(
        "doc_id", "score", (F.col("score") >= 0.5).alias("kept"))
