"""Mergeable per-asset moments behind the reporting tables.

Both reports are functions of a few per-asset quantities: fact count, mean,
M2 (sum of squared deviations), minimum and maximum of price, the means of
volume and market cap with their counts, and the most recent fact.  The highest
bronze id loaded tells which later rows may rename the asset.  These
merge exactly (Chan's parallel update for mean and M2), so a run that appends
facts folds only its new facts into the previous run's moments instead of
rescanning the whole fact history.  Moments are kept per ``dim_id``; joining
them to the dimension gives the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinmill.operators.distribution import bounded_broadcast
from coinmill.operators.reports import recency_key

LATEST_FIELDS = ["id", "prices", "market_cap", "market_cap_rank", "total_volume",
                 "price_change_percentage_24h", "last_updated"]

# (count column, mean column, M2 column or None) per averaged measure.
_MEANS = {
    "p": ("prices", True),
    "v": ("total_volume", False),
    "c": ("market_cap", False),
}


def fact_moments(fact: DataFrame) -> DataFrame:
    """Moments of a set of facts, one row per dim_id (partial aggregation)."""
    aggs = []
    for tag, (col, with_m2) in _MEANS.items():
        aggs += [F.count(col).alias(f"n_{tag}"), F.avg(col).alias(f"mean_{tag}")]
        if with_m2:
            aggs.append((F.var_pop(col) * F.count(col)).alias(f"m2_{tag}"))
    return fact.where(F.col("dim_id").isNotNull()).groupBy("dim_id").agg(
        *aggs,
        F.min("prices").alias("min_p"),
        F.max("prices").alias("max_p"),
        F.max_by(F.struct(*LATEST_FIELDS), recency_key()).alias("latest"),
        F.max("bronze_id").alias("last_bronze"),
    )


def _merge_mean(tag: str, with_m2: bool) -> list[Column]:
    na, nb = F.coalesce(F.col(f"a.n_{tag}"), F.lit(0)), F.coalesce(F.col(f"b.n_{tag}"), F.lit(0))
    ma, mb = F.col(f"a.mean_{tag}"), F.col(f"b.mean_{tag}")
    n = na + nb
    delta = mb - ma
    mean = (F.when(na == 0, mb).when(nb == 0, ma)
            .otherwise(ma + delta * nb / n))
    cols = [n.alias(f"n_{tag}"), mean.alias(f"mean_{tag}")]
    if with_m2:
        m2a, m2b = F.col(f"a.m2_{tag}"), F.col(f"b.m2_{tag}")
        m2 = (F.when(na == 0, m2b).when(nb == 0, m2a)
              .otherwise(m2a + m2b + delta * delta * na * nb / n))
        cols.append(m2.alias(f"m2_{tag}"))
    return cols


def merge_moments(old: DataFrame, new: DataFrame) -> DataFrame:
    """Moments of the union of two disjoint fact sets."""
    a, b = old.alias("a"), new.alias("b")
    joined = a.join(b, F.col("a.dim_id") == F.col("b.dim_id"), "full_outer")
    cols = [F.coalesce(F.col("a.dim_id"), F.col("b.dim_id")).alias("dim_id")]
    for tag, (_, with_m2) in _MEANS.items():
        cols += _merge_mean(tag, with_m2)
    la, lb = F.col("a.latest"), F.col("b.latest")

    def key(s: Column) -> Column:
        return F.struct(s["last_updated"].isNull(), s["last_updated"], s["id"])

    latest = F.when(la.isNull(), lb).when(lb.isNull(), la).when(key(lb) > key(la), lb).otherwise(la)
    cols += [
        F.least(F.col("a.min_p"), F.col("b.min_p")).alias("min_p"),
        F.greatest(F.col("a.max_p"), F.col("b.max_p")).alias("max_p"),
        latest.alias("latest"),
        F.greatest(F.col("a.last_bronze"), F.col("b.last_bronze")).alias("last_bronze"),
    ]
    return joined.select(*cols)


def summary_from_moments(moments: DataFrame, dim: DataFrame) -> DataFrame:
    """Per (coin_id, symbol, name_): the statistics and the latest values,
    for a dimension with one row per coin_id."""
    d = bounded_broadcast(dim.select(F.col("id").alias("dim_id"), "coin_id", "symbol", "name_"))
    m = moments.join(d, "dim_id")
    vol = F.when(F.col("n_p") > 1, F.sqrt(F.col("m2_p") / (F.col("n_p") - 1)))
    latest = F.struct(
        F.col("latest.prices").alias("current_prices"), F.col("latest.market_cap"),
        F.col("latest.market_cap_rank"), F.col("latest.total_volume"),
        F.col("latest.price_change_percentage_24h"), F.col("latest.last_updated"))
    return m.select(
        "coin_id", "symbol", "name_",
        F.col("mean_p").alias("average_price"),
        F.col("mean_v").alias("average_volume"),
        F.col("max_p").alias("highest_price"),
        F.col("min_p").alias("lowest_price"),
        F.when(F.col("n_c") > 0, F.col("mean_c")).alias("average_market_cap"),
        vol.alias("price_volatility"),
        latest.alias("latest"),
    )

