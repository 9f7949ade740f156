"""Maintenance of the fact history and the dimension's identifiers.

Older loads re-appended whole bronze histories and wrote NaN for missing
24-hour changes.  These jobs find and repair that.  Groups here are the
copies of one bronze row or the assets sharing one ticker, so every grouping
is small and partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinmill.functions.measures import nan_to_null

# Fact columns that say what was loaded, as opposed to when and as which row.
FACT_VALUE_COLUMNS = [
    "dim_id", "prices", "market_cap", "market_cap_rank", "total_volume", "high_24h",
    "low_24h", "price_change_24h", "price_change_percentage_24h", "ath", "ath_date",
    "last_updated", "bronze_id",
]

CHANGE_COLUMNS = ["price_change_24h", "price_change_percentage_24h"]


def repeated_fact_loads(fact: DataFrame) -> DataFrame:
    """Bronze rows loaded into the fact more than once.

    ``same_values`` compares the copies through the least and greatest value
    struct: under Spark's ordering null equals null and NaN equals NaN.
    """
    payload = F.struct(*FACT_VALUE_COLUMNS)
    groups = fact.where(F.col("bronze_id").isNotNull()).groupBy("bronze_id").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.min("id").alias("first_fact_id"),
        F.max("id").alias("last_fact_id"),
        F.min("load_id").alias("first_load_id"),
        F.max("load_id").alias("last_load_id"),
        F.min(payload).alias("_lo"),
        F.max(payload).alias("_hi"),
    )
    return groups.where(F.col("n_facts") >= 2).select(
        "bronze_id", "n_facts", "first_fact_id", "last_fact_id", "first_load_id",
        "last_load_id", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_values"))


def compact_repeated_facts(fact: DataFrame) -> DataFrame:
    """Keep the earliest fact (lowest id) per bronze_id; idempotent."""
    w = Window.partitionBy("bronze_id").orderBy("id")
    return fact.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def normalize_nan_changes(fact: DataFrame) -> DataFrame:
    """NaN in the two 24-hour change columns becomes null."""
    was_nan = F.lit(False)
    for c in CHANGE_COLUMNS:
        was_nan = was_nan | F.coalesce(F.isnan(c), F.lit(False))
    return fact.select(
        "id", *[nan_to_null(F.col(c)).alias(c) for c in CHANGE_COLUMNS],
        was_nan.alias("was_nan"))


def with_normalized_changes(fact: DataFrame) -> DataFrame:
    """The whole fact row with NaN changes replaced, for rewriting the table."""
    return fact.withColumns({c: nan_to_null(F.col(c)) for c in CHANGE_COLUMNS})


def shared_symbols(dim: DataFrame) -> DataFrame:
    """Folded ticker symbols (trimmed, lower-cased) used by several assets."""
    folded = F.lower(F.regexp_replace(F.col("symbol"), r"^\s+|\s+$", ""))
    rows = dim.where(F.col("symbol").isNotNull() & F.col("coin_id").isNotNull()).select(
        folded.alias("symbol"), "coin_id").distinct()
    groups = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.array_sort(F.collect_list("coin_id")).alias("coin_ids"))
    return groups.where(F.col("n_assets") >= 2)
