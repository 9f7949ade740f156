"""Reject poor documents by rules whose cutoffs hold a proven limit on false rejections.

Each rule compares one measure of a text with a cutoff.  Cutoffs are chosen per language
from labelled documents.  For each rule the cutoff that separates poor from good documents
best is taken, and the rules are put in order of that gain.  Then as many of them are used,
from the first on, as are allowed together: the exact binomial (Clopper-Pearson) upper bound
on the share of good documents that any of them rejects must stay below ``MOST_REJECTED``.
The risk is divided by the number of all sets of cutoffs that could have been chosen in any
language, so the limit holds in all languages at once with probability ``1 - RISK``.  A
language with too few good examples gets no cutoffs, and its documents only face the fixed
limits.

Everything here is DataFrame expressions, evaluated where the data lies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinmill.llm.batches import read
from coinmill.operators.distribution import bounded_broadcast
from coinmill.staging import Scratch

MOST_REJECTED = 0.01
RISK = 0.05
# Fixed limits: fewest words, and most repeated words in a hundred.
LEAST_WORDS = 50
MOST_REPEATED = 50
# Cutoffs that are tried for every rule: shares of words, characters or lines.
CUTOFFS = [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7]
RULES = ("symbols", "duplicate_lines", "repeated_words", "capitals", "exclamations")

# Repeated windows that are looked up one by one; texts with more are sorted.
FEW_WINDOWS = 50

_SPACES = r"[\x20\x09-\x0D]+"


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in three-word windows that occur twice or more in the text."""

    def of_windows(hashes: Column) -> Column:
        # Equal windows stand side by side after sorting.
        repeated = _let(F.sort_array(hashes), lambda h: F.array_distinct(
            F.filter(h, lambda x, i: x == F.get(h, i + 1))))
        return _let(repeated, lambda r: F.when(F.size(r) == 0, 0).otherwise(covered(
            F.when(F.size(r) <= FEW_WINDOWS, found_among(hashes, r)).otherwise(sorted_out(hashes)))))

    def found_among(hashes: Column, repeated: Column) -> Column:
        return F.array_compact(F.transform(
            hashes, lambda h, i: F.when(F.array_contains(repeated, h), i)))

    def sorted_out(hashes: Column) -> Column:
        # For texts full of repetition, where looking up each window would take too long.
        places = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(places, lambda p: _let(F.transform(p, lambda w: w["h"]), lambda h: F.sort_array(
            F.array_compact(F.transform(p, lambda w, i: F.when(
                (w["h"] == F.get(h, i + 1)) | (w["h"] == F.get(h, i - 1)), w["i"]))))))

    def covered(repeated: Column) -> Column:
        # Each window adds its three words but those that the next one covers too.
        return _let(repeated, lambda at: F.aggregate(
            at, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(p - s["last"], F.lit(3)))
                                  .alias("n")), lambda s: s["n"]))

    return F.when(F.size(words) < 4, 0).otherwise(_let(
        F.transform(F.slice(words, 1, F.size(words) - 2), lambda word, i: F.xxhash64(
            word, F.get(words, i + 1), F.get(words, i + 2))), of_windows))


def measures(docs: DataFrame, *kept: str) -> DataFrame:
    """``doc_id, lang``, the ``kept`` columns and the counts that rules are about, for every row.

    Null texts count as empty and have zeros throughout.  A ``lang`` of any type counts by
    its text; without that column all rows count as one language.
    """
    text = F.coalesce("text", F.lit(""))
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    split = docs.select("doc_id", lang.alias("lang"), text.alias("text"), *kept,
                        F.array_remove(F.split(text, _SPACES), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: F.rlike(
                            line, F.lit(r"[^\x20\x09-\x0D]"))).alias("lines"))
    return split.select(
        "doc_id", "lang", *kept,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        _let(F.col("words"), _repeated_words).cast("long").alias("n_repeat_words"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit("[!?]")).cast("long").alias("n_exclamations"))


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rule_values() -> dict[str, Column]:
    return {"symbols": _share("n_symbols", "n_words"),
            "duplicate_lines": _share("n_dup_lines", "n_lines"),
            "repeated_words": _share("n_repeat_words", "n_words"),
            "capitals": _share("n_capitals", "word_chars"),
            "exclamations": _share("n_exclamations", "n_words")}


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function from 1 on, by Stirling's series beyond 7."""
    y = x + 7
    series = ((y - 0.5) * F.log(y) - y + math.log(2 * math.pi) / 2
              + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5))
    return series - sum((F.log(x + i) for i in range(1, 7)), F.log(x))


def chance_of_fewer(rejected: Column, good: Column, share: float) -> Column:
    """Probability of at most ``rejected`` of ``good`` at a true rejection share.

    The exact upper bound on the share is below ``share`` where this is below the risk.
    Counts of at least the expected number are no evidence and give 1.  Terms fall from
    the last one down, so those more than twelve standard deviations away are left out.
    """
    n, k = good.cast("double"), rejected.cast("double")
    last = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
                 + k * math.log(share) + (n - k) * math.log(1 - share))
    terms = F.least(k, F.ceil(12 * F.sqrt(n * share)) + 12).cast("int")
    summed = F.aggregate(
        F.sequence(F.lit(0), terms), F.struct(last.alias("term"), F.lit(0.0).alias("sum")),
        lambda s, i: F.struct(
            (s["term"] * (k - i) / (n - k + i + 1) * ((1 - share) / share)).alias("term"),
            (s["sum"] + s["term"]).alias("sum")))
    return F.when(k >= n * share, 1.0).otherwise(summed["sum"])


def _best_cutoffs(labelled: DataFrame) -> DataFrame:
    """``stratum, rule, cutoff, place``: cutoffs that do more good than harm, best rule first."""
    values = rule_values()
    # Counts per stratum, rule and cutoff come from one pass: each value is put between two
    # cutoffs, and those above a cutoff are added up afterwards.
    passed = [F.struct(F.lit(name).alias("rule"), F.size(F.filter(
        F.array(*map(F.lit, CUTOFFS)), lambda c: values[name] > c)).alias("above"))
        for name in RULES]
    bins = (labelled.select("stratum", "quality", F.explode(F.array(*passed)).alias("r"))
            .groupBy("stratum", "r.rule", "r.above")
            .agg(F.count_if(F.col("quality") == 1).alias("good"),
                 F.count_if(F.col("quality") == 0).alias("poor")))
    numbered = F.transform(F.array(*map(F.lit, CUTOFFS)),
                           lambda c, i: F.struct(c.alias("cutoff"), i.alias("number")))
    out = F.col("above") > F.col("c.number")
    tried = (bins.select("*", F.explode(numbered).alias("c"))
             .groupBy("stratum", "rule", F.col("c.cutoff").alias("cutoff"))
             .agg(F.sum("good").alias("n_good"), F.sum("poor").alias("n_poor"),
                  F.sum(F.when(out, F.col("good")).otherwise(0)).alias("good_out"),
                  F.sum(F.when(out, F.col("poor")).otherwise(0)).alias("poor_out")))
    gain = (F.col("poor_out") / F.greatest("n_poor", F.lit(1))
            - 10 * F.col("good_out") / F.greatest("n_good", F.lit(1)))
    # Between equals the laxer cutoff wins, which spares documents unlike any labelled one.
    best = tried.withColumn("gain", gain).where("gain > 0").groupBy("stratum", "rule").agg(
        F.max(F.struct("gain", "cutoff")).alias("best"))
    # A stratum has one row for each rule.
    order = Window.partitionBy("stratum").orderBy(F.desc("best.gain"), "rule")
    return best.select("stratum", "rule", "best.cutoff", F.row_number().over(order).alias("place"))


def choose_cutoffs(labelled: DataFrame, most_rejected: float = MOST_REJECTED,
                   risk: float = RISK) -> DataFrame:
    """``stratum, rule, cutoff`` of the rules that a stratum's labels allow together.

    ``labelled`` has the measures, a stratum and ``quality`` (1 good, 0 poor).
    """
    scratch = Scratch(labelled.sparkSession, "cutoffs")
    best = scratch.save(_best_cutoffs(labelled))
    chosen = best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct(
        "rule", F.struct("cutoff", "place")))).alias("rules"))
    # The first rule that rejects a good document says from which number of rules on it goes.
    places = F.array(*(F.when(value > F.col("rules")[name]["cutoff"], F.col("rules")[name]["place"])
                       for name, value in rule_values().items()))
    good = labelled.where("quality = 1").join(bounded_broadcast(chosen), "stratum").groupBy(
        "stratum", F.coalesce(F.array_min(places), F.lit(len(RULES) + 1)).alias("goes")).agg(
        F.count(F.lit(1)).alias("n"))
    together = good.select("stratum", "goes", "n", F.explode(F.sequence(
        F.lit(1), F.lit(len(RULES)))).alias("used")).groupBy("stratum", "used").agg(
        F.sum("n").alias("good"),
        F.sum(F.when(F.col("goes") <= F.col("used"), F.col("n")).otherwise(0)).alias("rejected"))
    tests = max(1, best.select("stratum").distinct().count()) * (len(CUTOFFS) + 1) ** len(RULES)
    allowed = together.where(chance_of_fewer(
        F.col("rejected"), F.col("good"), most_rejected) < risk / tests).groupBy("stratum").agg(
        F.max("used").alias("used"))
    return best.join(allowed, "stratum").where("place <= used").select("stratum", "rule", "cutoff")


def _judged(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Measured rows with ``base_failed``, ``failed_rules`` and ``kept``."""
    measured = measured.withColumn("stratum", F.coalesce("lang", F.lit("")))
    quality = labels.where("quality IS NOT NULL").groupBy(F.col("doc_id").alias("label_id")).agg(
        F.max("quality").alias("quality"))
    numbers = [c for c in measured.columns if c.startswith("n_") or c == "word_chars"]
    cutoffs = choose_cutoffs(measured.select("doc_id", "stratum", *numbers).join(
        quality, F.col("doc_id") == F.col("label_id")))
    by_stratum = bounded_broadcast(cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    failed = F.array_compact(F.array(*(
        F.when(value > F.col("cutoffs")[name], F.lit(name))
        for name, value in rule_values().items())))
    return (measured.join(by_stratum, "stratum", "left").drop("stratum")
            .withColumn("base_failed", base_failed())
            .withColumn("failed_rules", F.coalesce(failed, F.array().cast("array<string>")))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("cutoffs"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures of every row with ``base_failed``, ``failed_rules`` and ``kept``.

    Repeated rows are judged alike.  Null labels are left out; of repeated labels of a
    document the highest counts.
    """
    return _judged(Scratch(docs.sparkSession, "quality").save(measures(docs)), labels)


def without_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns, whatever their names.

    Rows are staged beside their measures and filtered where they lie, so texts are never
    shuffled.  Rows with a null or empty text go, as they have too few words; repeated rows
    are kept or dropped alike.
    """
    whole = docs.select(F.struct("*").alias("doc"), "doc_id", "text", *(
        ["lang"] if "lang" in docs.columns else []))
    measured = Scratch(docs.sparkSession, "quality").save(measures(whole, "doc"))
    return _judged(measured, labels).where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_rules")
