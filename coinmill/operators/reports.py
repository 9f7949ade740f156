"""Gold reports over the star: latest state and statistics per asset.

Both reports aggregate the broadcast-joined star by asset.  The aggregation is
partial on the map side, so a hot asset contributes one partial row per task to
the shuffle, whatever its share of the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coinmill.functions.time import hour_bucket
from coinmill.operators.distribution import rank_within_groups
from coinmill.staging import Scratch

OVERVIEW_VALUES = [
    "symbol", "name_", "current_prices", "market_cap", "market_cap_rank", "total_volume",
    "price_change_percentage_24h", "last_updated",
]

STATISTICS_VALUES = [
    "symbol", "name_", "average_price", "average_volume", "highest_price", "lowest_price",
    "average_market_cap", "price_volatility",
]


def recency_key(time_col: str = "last_updated", id_col: str = "id") -> Column:
    """Sort key for "newest first": a null time counts as newest, then the
    latest time, then the highest id.  Larger key = more recent."""
    return F.struct(
        F.col(time_col).isNull().alias("_undated"),
        F.col(time_col).alias("_t"),
        F.col(id_col).alias("_i"),
    )


def recency_order(time_col: str = "last_updated", id_col: str = "id") -> list[Column]:
    """The same order as ``recency_key`` for sorts: descending, nulls first."""
    return [F.col(time_col).desc_nulls_first(), F.col(id_col).desc()]


def market_overview(star: DataFrame) -> DataFrame:
    """Latest fact per coin_id, under the dimension row that fact refers to."""
    latest = star.groupBy("coin_id").agg(
        F.max_by(
            F.struct(
                "symbol", "name_", F.col("prices").alias("current_prices"), "market_cap",
                "market_cap_rank", "total_volume", "price_change_percentage_24h",
                "last_updated",
            ),
            recency_key(),
        ).alias("r")
    )
    return latest.select("coin_id", *[F.col(f"r.{c}").alias(c) for c in OVERVIEW_VALUES])


def overview_history(cleaned: DataFrame) -> DataFrame:
    """Every row that the overview has shown of each asset, and from when to when.

    ``cleaned`` holds named snapshots, one for an asset and batch.  Batches count in order
    of landing.  A snapshot is shown from its landing on if it is newer than all that landed
    before; a stale one never is.  Assets are walked hour by hour: what earlier hours hold
    comes from a summary with one row per asset and hour.
    """
    hour = hour_bucket(F.col("ingestion_time"))
    rows = Scratch(cleaned.sparkSession, "history").save(cleaned.select(
        "coin_id", "ingestion_time", hour.alias("hour"), recency_key().alias("recency"), "id",
        F.col("current_price").alias("current_prices"), "market_cap", "market_cap_rank",
        "total_volume", "price_change_percentage_24h", "last_updated"))
    in_hour = Window.partitionBy("coin_id", "hour").orderBy("ingestion_time")
    hours = Window.partitionBy("coin_id").orderBy("hour")
    newest = rows.groupBy("coin_id", "hour").agg(F.max("recency").alias("newest")).select(
        "coin_id", "hour", F.max("newest").over(_before(hours)).alias("earlier"))
    beaten = F.greatest(F.max("recency").over(_before(in_hour)), "earlier")
    shown = rows.join(newest, ["coin_id", "hour"]).withColumn("beaten", beaten).where(
        F.col("beaten").isNull() | (F.col("recency") > F.col("beaten"))).drop("earlier", "beaten")

    summary = shown.groupBy("coin_id", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.min("ingestion_time").alias("first")).select(
        "coin_id", "hour", F.coalesce(F.sum("n").over(_before(hours)), F.lit(0)).alias("versions"),
        F.lead("first").over(hours).alias("next_hour"))
    return shown.join(summary, ["coin_id", "hour"]).select(
        "coin_id", (F.col("versions") + F.row_number().over(in_hour)).cast("int").alias("version"),
        F.col("id").alias("source_id"), "current_prices", "market_cap", "market_cap_rank",
        "total_volume", "price_change_percentage_24h", "last_updated",
        F.col("ingestion_time").alias("valid_from"),
        F.coalesce(F.lead("ingestion_time").over(in_hour), "next_hour").alias("valid_to"))


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def order_by_recency(star: DataFrame) -> DataFrame:
    """Every fact's 1-based position in its asset's newest-first order."""
    ranked = rank_within_groups(
        star.select("id", "coin_id", "last_updated"),
        ["coin_id"], recency_order(), "recency_rank",
    )
    return ranked.select("id", "coin_id", "last_updated", "recency_rank")


def market_statistics(star: DataFrame) -> DataFrame:
    """Price, volume and market-cap statistics per (coin_id, symbol, name_).

    Every joined fact counts, repeats included; the volatility is the sample
    standard deviation of price levels (null for a single fact).
    """
    return star.groupBy("coin_id", "symbol", "name_").agg(
        F.avg("prices").alias("average_price"),
        F.avg("total_volume").alias("average_volume"),
        F.max("prices").alias("highest_price"),
        F.min("prices").alias("lowest_price"),
        F.avg("market_cap").alias("average_market_cap"),
        F.stddev_samp("prices").alias("price_volatility"),
    )


def overview_from_summary(summary: DataFrame) -> DataFrame:
    return summary.select("coin_id", "symbol", "name_", "latest.*")


def statistics_from_summary(summary: DataFrame) -> DataFrame:
    return summary.select("coin_id", *STATISTICS_VALUES)


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str, run_time: Column | str,
                  values: list[str]) -> DataFrame:
    """Insert or replace rows of ``target`` by ``key``; keep the others.

    Every output row is stamped ``refresh_time = run_time``.  Nothing is
    deleted.  Both sides are per-asset tables.
    """
    stamp = F.lit(run_time).cast("timestamp_ntz") if isinstance(run_time, str) else run_time
    kept = target.join(updates.select(key), key, "left_anti").select(key, *values)
    return kept.unionByName(updates.select(key, *values)).withColumn("refresh_time", stamp)


def require_unique(df: DataFrame, key: str, what: str) -> None:
    """Raise when ``key`` repeats in ``df``, naming a few repeated values."""
    repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        shown = ", ".join(repr(r[key]) for r in repeated)
        raise ValueError(f"{what}: {key} repeats ({shown}); nothing was published")


def upsert_overview(prior: DataFrame, overview: DataFrame, run_time: Column | str) -> DataFrame:
    return upsert_by_key(prior, overview, "coin_id", run_time, OVERVIEW_VALUES)


def upsert_statistics(prior: DataFrame, statistics: DataFrame,
                      run_time: Column | str) -> DataFrame:
    """Upsert statistics; one asset under two dimension rows is an error."""
    require_unique(statistics, "coin_id", "market statistics")
    return upsert_by_key(prior, statistics, "coin_id", run_time, STATISTICS_VALUES)


def top_movers(overview: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` biggest gainers and losers by 24-hour percentage change.

    Each side is a global order with a limit, planned as a take-ordered
    scan in which every task keeps only its own top ``n``.
    """
    change = F.col("price_change_percentage_24h")
    eligible = overview.where(change.isNotNull() & ~F.isnan(change)).select(
        "coin_id", "symbol", "name_", "price_change_percentage_24h", "current_prices")

    def side(label: str, order: Column) -> DataFrame:
        top = eligible.orderBy(order, F.col("coin_id").asc()).limit(n)
        return top.withColumn("side", F.lit(label))

    picks = side("gainer", change.desc()).unionByName(side("loser", change.asc()))
    w = Window.partitionBy("side").orderBy(
        F.when(F.col("side") == "gainer", -change).otherwise(change), F.col("coin_id"))
    return picks.withColumn("position", F.row_number().over(w)).select(
        "side", "position", "coin_id", "symbol", "name_", "price_change_percentage_24h",
        "current_prices")


def overview_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each asset of a refresh: new, kept, renamed, changed, unchanged."""
    o = old.select("coin_id", *[F.col(c).alias(f"o_{c}") for c in OVERVIEW_VALUES],
                   F.lit(True).alias("_in_old"))
    n = new.select("coin_id", *[F.col(c).alias(f"n_{c}") for c in OVERVIEW_VALUES],
                   F.lit(True).alias("_in_new"))
    both = o.join(n, "coin_id", "full_outer")

    def same(c: str) -> Column:
        return F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))

    names_same = same("symbol") & same("name_")
    others_same = F.lit(True)
    for c in OVERVIEW_VALUES[2:]:
        others_same = others_same & same(c)
    change = (
        F.when(F.col("_in_old").isNull(), "new")
        .when(F.col("_in_new").isNull(), "kept")
        .when(~names_same, "renamed")
        .when(~others_same, "changed")
        .otherwise("unchanged")
    )
    return both.select(
        "coin_id", change.alias("change"),
        F.col("o_current_prices").alias("old_price"), F.col("n_current_prices").alias("new_price"),
    )
