"""Checks across layers and sources: what became of each bronze row, how the second source's
prices compare with the first's, and which of its quotes fill holes in the first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinmill.functions.measures import CHECKED_MEASURES, all_positive
from coinmill.functions.time import hour_bucket, seconds_between
from coinmill.operators.cleaning import cast_measures, with_identity
from coinmill.operators.timeseries import dated_snapshots
from coinmill.staging import Scratch


def bronze_fact_reconciliation(bronze: DataFrame, fact: DataFrame) -> DataFrame:
    """Per landing day, the fate of every bronze row and the facts that should not exist.

    A row is repeated (a later copy within its batch), invalid (fails the range check),
    unnamed, loaded or missing, by the first that applies.  Facts of rows that cleaning
    drops are wrong, facts beyond a row's first are extra, and facts of no bronze row
    are counted as wrong under a null day.

    One asset within one batch is a tiny group, so its first row is found by a
    partial aggregation and a hot asset is spread over its batches.
    """
    loads = fact.groupBy(F.col("bronze_id").alias("_bronze_id")).agg(
        F.count(F.lit(1)).alias("n_facts"))
    named = (F.col("coin_id").isNotNull() & F.col("symbol").isNotNull()
             & F.col("name_").isNotNull())
    rows = cast_measures(bronze).select(
        "id", "coin_id", "ingestion_time",
        F.coalesce(all_positive(CHECKED_MEASURES, exact=False), F.lit(False)).alias("valid"),
        named.alias("named"))
    joined = rows.join(loads, F.col("id") == F.col("_bronze_id"), "full_outer").withColumn(
        "n_facts", F.coalesce("n_facts", F.lit(0)))
    groups = joined.groupBy(F.col("id").isNull().alias("orphan"), "coin_id",
                            "ingestion_time").agg(
        F.count("id").alias("n_rows"), F.sum("n_facts").alias("n_facts"),
        F.min_by(F.struct("valid", "named", "n_facts"), "id").alias("first"))

    real, kept = ~F.col("orphan"), F.col("first.valid") & F.col("first.named")
    first_facts = F.col("first.n_facts")

    def total(condition, value=F.lit(1)):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("long")

    return groups.groupBy("orphan", F.to_date("ingestion_time").alias("day")).agg(
        total(real, F.col("n_rows")).alias("raw_rows"),
        total(real, F.col("n_rows") - 1).alias("repeated"),
        total(real & ~F.col("first.valid")).alias("invalid"),
        total(real & F.col("first.valid") & ~F.col("first.named")).alias("unnamed"),
        total(real & kept & (first_facts > 0)).alias("loaded"),
        total(real & kept & (first_facts == 0)).alias("missing"),
        total(F.lit(True), F.col("n_facts") - F.when(real & kept, first_facts).otherwise(0))
        .alias("wrong_facts"),
        total(real & kept & (first_facts > 0), first_facts - 1).alias("extra_facts"),
    ).drop("orphan")


def source_price_comparison(quotes: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each quote of another source beside the asset's latest snapshot at or before it.

    ``quotes`` has page_id, position, coin_id, last_updated and current_price.
    """
    snaps = dated_snapshots(bronze).select(
        "coin_id", "last_updated", F.col("id").alias("tie"),
        F.struct("id", "last_updated", F.col("current_price").alias("price")).alias("snap"))
    # Staged, as the search below reads them twice and quotes are costly to parse.
    offers = Scratch(quotes.sparkSession, "offers").save(quotes.where(
        F.col("coin_id").isNotNull() & F.col("last_updated").isNotNull()
        & (F.col("current_price") > 0)
    ).select("coin_id", "last_updated", F.struct(
        "page_id", "position", F.col("current_price").cast("double").alias("price")).alias("offer")))
    return _with_latest_earlier(offers, snaps).select(
        "offer.page_id", "offer.position", "coin_id", "last_updated",
        F.col("offer.price").alias("feed_price"), F.col("match.id").alias("snapshot_id"),
        F.col("match.price").alias("snapshot_price"),
        seconds_between(F.col("match.last_updated"), F.col("last_updated")).alias("age_seconds"),
        (F.col("offer.price") / F.col("match.price")).alias("ratio"))


def gap_quotes(cleaned: DataFrame, gaps: DataFrame, factor: float = 10.0) -> DataFrame:
    """The quotes of another source that lie inside a gap of the same asset.

    ``cleaned`` are that source's cleaned snapshots, ``gaps`` comes from ``priced_gaps``.
    ``wrong`` tells whether the price is more than ``factor`` times off the prices on both
    sides of the gap.
    """
    opened = gaps.select("coin_id", F.col("gap_start").alias("last_updated"),
                         F.lit(0).cast("long").alias("tie"),
                         F.struct("gap_start", "gap_end", "price_before", "price_after").alias("snap"))
    offers = with_identity(cleaned).where(F.col("last_updated").isNotNull()).select(
        "coin_id", "last_updated", F.struct(*cleaned.columns).alias("offer"))
    # Gaps of an asset do not overlap, so only the last one opened can hold a quote.
    inside = _with_latest_earlier(offers, opened).where(
        (F.col("last_updated") > F.col("match.gap_start")) & (F.col("last_updated") < F.col("match.gap_end")))
    price, sides = F.col("offer.current_price"), ("match.price_before", "match.price_after")
    return inside.select("offer.*", "match.gap_start", "match.gap_end", (
        (price < F.least(*sides) / factor) | (price > F.greatest(*sides) * factor)).alias("wrong"))


def _with_latest_earlier(offers: DataFrame, snaps: DataFrame) -> DataFrame:
    """``coin_id, last_updated, offer`` with the asset's latest ``snap`` at or before it as
    ``match``; of equally late ones that with the highest ``tie``.

    Both sides are walked per asset and hour, so a hot asset is spread over its hours; an
    offer without an earlier snap in its hour takes the last one of an earlier hour, from
    a summary with one row per asset and hour.
    """
    both = snaps.unionByName(offers, allowMissingColumns=True).withColumn(
        "hour", hour_bucket(F.col("last_updated")))

    # At equal times snapshots come first, the highest id last, then the quotes.
    so_far = Window.partitionBy("coin_id", "hour").orderBy(
        "last_updated", F.col("tie").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    nearby = both.withColumn("same_hour", F.last("snap", ignorenulls=True).over(so_far)).where(
        F.col("offer").isNotNull())
    hours = both.groupBy("coin_id", "hour").agg(F.max_by("snap", F.when(
        F.col("snap").isNotNull(), F.struct("last_updated", "tie"))).alias("newest"))
    earlier = Window.partitionBy("coin_id").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = hours.select("coin_id", "hour", F.last("newest", ignorenulls=True).over(
        earlier).alias("carried"))
    return nearby.join(carried, ["coin_id", "hour"]).select(
        "coin_id", "last_updated", "offer", F.coalesce("same_hour", "carried").alias("match")).where(
        F.col("match").isNotNull())
