"""Bronze to cleaned snapshots: cast, deduplicate, range-check.

The order matters and is kept: deduplication runs before the range check, so an
invalid first copy of a quote hides a valid later copy of it.

Deduplication is keyed on ``(coin_id, ingestion_time)``: one asset within one
batch.  Groups are tiny (a batch's repeated copies) and the key includes the
batch, so a hot asset is spread over all of its batches and the single shuffle
stays balanced.  ``row_number() == 1`` lets Spark insert a partial
``WindowGroupLimit`` before the exchange, so only each map task's first row per
group crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinmill.functions.measures import CAST_MEASURES, CHECKED_MEASURES, all_positive

BATCH_KEY = ["coin_id", "ingestion_time"]


def cast_measures(bronze: DataFrame) -> DataFrame:
    """The seven price and volume measures become doubles; null stays null."""
    return bronze.withColumns({c: F.col(c).cast("double") for c in CAST_MEASURES})


def dedupe_snapshots(bronze: DataFrame, order_col: str = "id") -> DataFrame:
    """Keep the first-landed row (lowest id) per asset and batch.

    A null ``coin_id`` forms one group per batch, as window partitioning treats
    nulls as equal.
    """
    w = Window.partitionBy(*BATCH_KEY).orderBy(F.col(order_col).asc())
    return (
        bronze.withColumn("_first", F.row_number().over(w))
        .where(F.col("_first") == 1)
        .drop("_first")
    )


def filter_positive_ranges(bronze: DataFrame) -> DataFrame:
    """Keep rows whose six checked measures are present and above zero.

    Works on both decimal bronze and double-cast rows (NaN is rejected).
    """
    cond = F.lit(True)
    for name in CHECKED_MEASURES:
        floating = isinstance(bronze.schema[name].dataType, (T.DoubleType, T.FloatType))
        cond = cond & all_positive([name], exact=not floating)
    return bronze.where(cond)


def clean_snapshots(bronze: DataFrame) -> DataFrame:
    """Cast, then deduplicate, then range-check: the cleaned snapshots."""
    return bronze.transform(cast_measures).transform(dedupe_snapshots).transform(
        filter_positive_ranges
    )


def with_identity(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows that can name an asset: coin_id, symbol and name_ present."""
    return cleaned.where(
        F.col("coin_id").isNotNull() & F.col("symbol").isNotNull() & F.col("name_").isNotNull()
    )


def without_identity(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows set aside because coin_id, symbol or name_ is null."""
    return cleaned.where(
        F.col("coin_id").isNull() | F.col("symbol").isNull() | F.col("name_").isNull()
    )
