"""Quality measures against plain Python, and the bounds behind the cutoffs."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from coinmill.llm import quality_rules as q


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, covered = {}, set()
    for i, w in enumerate(windows):
        if w in seen:
            covered |= {*range(i, i + 3), *range(seen[w], seen[w] + 3)}
        seen[w] = i
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_python(docs_of):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("a b c é #x".split()) for _ in range(n)) for n in range(1, 40)]
    texts += ["a b c a b c", "a a a a", "x\n\n \t\nx\ny\x0bz\nx", None, "", " \n ", "   ",
              "  lead  and trail  ", "é" * 100_000, " ".join(str(i % 700) for i in range(20_000)),
              " ".join(rng.choice("abcdefgh") + rng.choice("abcdefgh") for _ in range(3_000))]
    got = {r["doc_id"]: r for r in q.measures(docs_of(texts, h=["x"] * len(texts))).collect()}
    for i, text in enumerate(texts):
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == _plain(text), text and text[:80]


@pytest.mark.parametrize("good, rejected", [(10, 0), (500, 0), (500, 3), (30_000, 250), (5, 5)])
def test_binomial_bound(spark, good, rejected):
    exact = sum(math.exp(math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
                         + k * math.log(0.01) + (good - k) * math.log(0.99))
                for k in range(rejected + 1))
    frame = spark.createDataFrame([(rejected, good)], "r long, g long")
    got = frame.select(q.chance_of_fewer(F.col("r"), F.col("g"), 0.01)).first()[0]
    assert got == pytest.approx(exact, rel=1e-6)


def test_poor_texts_go_and_good_ones_stay(spark):
    rng = random.Random(4)

    def text(mark=""):
        return " ".join(f"w{rng.randrange(9_999)}{mark}" for _ in range(60))

    rows = [(i, text("" if i % 5 else "##"), "en") for i in range(2_000)]
    rows += [(3_000, text("##"), "xx"), (3_001, text(), None), (3_002, "short", "en"),
             (3_003, None, None), (3_004, "one two three " * 40, "en"), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(2_000)] + [(1, None)],
                                   "doc_id long, quality int")
    got = {r["doc_id"]: r for r in q.judge(docs, labels).collect()}
    assert all(got[i]["kept"] == (i % 5 > 0) for i in range(2_000))
    assert got[0]["failed_rules"] == ["symbols"]
    # Without labels of their own, other languages face the fixed limits only.
    assert got[3_000]["kept"] and got[3_001]["kept"]
    assert not got[3_002]["kept"] and not got[3_003]["kept"] and got[3_004]["base_failed"]
    kept = q.without_poor(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(
        [i for i in range(2_000) if i % 5] + [1, 3_000, 3_001])
    assert q.judge(docs, labels.limit(0)).where("kept").count() == 2_003
    assert q.judge(docs.limit(0), labels).count() == 0


def test_bound_for_billions_of_labels(spark):
    # A normal distribution is exact enough here: 1.8354 standard deviations below the mean.
    frame = spark.createDataFrame([(29_990_000, 3_000_000_000), (40_000_000, 3_000_000_000)],
                                  "r long, g long")
    low, high = (r[0] for r in frame.select(q.chance_of_fewer(F.col("r"), F.col("g"), 0.01)).collect())
    assert low == pytest.approx(0.0332, abs=2e-3)
    assert high == 1.0


def test_rules_together_hold_the_limit(spark):
    """Five independent rules, each within the limit, reject too many good documents at once."""
    counts = {"n_symbols": 100, "n_dup_lines": 100, "n_repeat_words": 100, "n_capitals": 100,
              "n_exclamations": 100}

    def part(i, chance):
        return F.when(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(1_000)) < chance, 45).otherwise(0)

    good = F.col("id") % 5 > 0
    labelled = spark.range(200_000).select(
        good.cast("int").alias("quality"), F.lit("en").alias("stratum"),
        *(F.lit(100).alias(c) for c in ("n_words", "n_lines", "word_chars")),
        *(F.when(good, part(i, 4)).otherwise(part(i, 300 + 50 * i)).alias(c)
          for i, c in enumerate(counts)))
    cutoffs = {r["rule"]: r["cutoff"] for r in q.choose_cutoffs(labelled).collect()}
    # The rules that find most poor documents are used, as many as 1 % leaves room for.
    assert cutoffs == {"capitals": 0.4, "exclamations": 0.4}
    assert q.choose_cutoffs(labelled.withColumn("quality", F.lit(1))).collect() == []


def test_any_columns_and_types(spark):
    rows = [(i, "plain words of a good text " * 20 if i % 2 else "short", i % 3, i, "x", "y")
            for i in range(20)]
    docs = spark.createDataFrame(
        [(r[0], " ".join(f"{w}{n}" for n, w in enumerate(r[1].split())), *r[2:]) for r in rows],
        "doc_id long, text string, lang int, doc long, poor_id string, stratum string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    kept = q.without_poor(docs, labels)
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(1, 20, 2))
    assert q.without_poor(docs.drop("lang"), labels).count() == 10
    assert q.without_poor(docs.limit(0), labels).count() == 0
