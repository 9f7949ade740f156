"""Column expressions for the quote measures.

Built-in expressions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven measures cleaning turns into doubles; rank and ath stay as stored.
CAST_MEASURES = [
    "current_price",
    "market_cap",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
]

# The six columns the positive-range check reads.
CHECKED_MEASURES = [
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
]


def is_positive(c: Column) -> Column:
    """True when the value is present, not NaN and above zero.

    NaN compares greater than every number in Spark, so it is excluded
    explicitly; a null makes the comparison null, which ``coalesce`` turns
    into false.
    """
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def is_positive_exact(c: Column) -> Column:
    """True when a decimal or integer value is present and above zero."""
    return F.coalesce(c > 0, F.lit(False))


def all_positive(columns: list[str], exact: bool = False) -> Column:
    test = is_positive_exact if exact else is_positive
    cond = F.lit(True)
    for name in columns:
        cond = cond & test(F.col(name))
    return cond


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def null_safe_equal(left: Column, right: Column) -> Column:
    """Equality where null equals null; NaN equals NaN in Spark already."""
    return left.eqNullSafe(right)
