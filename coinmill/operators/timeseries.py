"""Per-asset analytics over cleaned snapshots.

One asset may hold a large share of all quotes, so no operator here windows a
whole asset in one task:

* aggregations (bars, daily statistics, drawdown, approximations) are partial
  on the map side;
* predecessor lookups (returns, rank changes, gaps, name history) window each
  asset per hour bucket and stitch bucket edges from a small per-bucket
  summary (``previous_row``);
* the trailing seven-day mean is a difference of cumulative sums, each found
  per (asset, hour) bucket plus a prefix over earlier buckets;
* the exact median narrows the range of prices that holds each asset's middle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinmill.functions.measures import CHECKED_MEASURES, all_positive
from coinmill.functions.time import (
    MICROS_PER_HOUR,
    day_start,
    hour_bucket,
    hour_of,
    micros_between,
    seconds_between,
)
from coinmill.operators.cleaning import clean_snapshots, with_identity
from coinmill.operators.distribution import (
    bounded_broadcast,
    exact_medians,
    previous_row,
    rank_within_groups,
)
from coinmill.staging import Scratch

EVENT_ORDER = ["last_updated", "id"]
# Rows per id bucket when walking an asset in landing (id) order.
ID_BUCKET = 1 << 16
# Spans per bucket when looking for gaps.
SPAN_BUCKET = 1_000


def dated_snapshots(bronze: DataFrame) -> DataFrame:
    """Cleaned snapshots with a coin_id and a provider time."""
    return clean_snapshots(bronze).where(
        F.col("coin_id").isNotNull() & F.col("last_updated").isNotNull())


def keyed_snapshots(bronze: DataFrame) -> DataFrame:
    """Cleaned snapshots with a coin_id."""
    return clean_snapshots(bronze).where(F.col("coin_id").isNotNull())


def _event_key() -> Column:
    return F.struct(*[F.col(c) for c in EVENT_ORDER])


# --- predecessor-based ------------------------------------------------------------

def price_returns(bronze: DataFrame) -> DataFrame:
    """Simple return between consecutive snapshots of each asset, in
    (last_updated, id) order."""
    snaps = dated_snapshots(bronze).select("id", "coin_id", "last_updated", "current_price")
    linked = previous_row(snaps, "coin_id", EVENT_ORDER, ["current_price"],
                          hour_bucket(F.col("last_updated")))
    return linked.where("_has_prev").select(
        "id", "coin_id", "last_updated",
        F.col("prev_id").alias("prev_id"),
        F.col("current_price").alias("price"),
        F.col("prev_current_price").alias("prev_price"),
        (F.col("current_price") / F.col("prev_current_price") - 1).alias("simple_return"),
        seconds_between(F.col("prev_last_updated"), F.col("last_updated")).alias("seconds_apart"),
    )


def return_volatility(returns: DataFrame) -> DataFrame:
    return returns.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.avg("simple_return").alias("mean_return"),
        F.stddev_samp("simple_return").alias("return_stddev"),
        F.max(F.abs("simple_return")).alias("max_abs_return"),
    )


def rank_changes(bronze: DataFrame) -> DataFrame:
    """Every change of market-cap rank between consecutive snapshots."""
    snaps = dated_snapshots(bronze).select("id", "coin_id", "last_updated", "market_cap_rank")
    linked = previous_row(snaps, "coin_id", EVENT_ORDER, ["market_cap_rank"],
                          hour_bucket(F.col("last_updated")))
    changed = linked.where(
        F.col("_has_prev") & ~F.col("market_cap_rank").eqNullSafe(F.col("prev_market_cap_rank")))
    return changed.select(
        "id", "coin_id", "last_updated",
        F.col("prev_market_cap_rank").alias("prev_rank"),
        F.col("market_cap_rank").alias("new_rank"),
        (F.col("prev_market_cap_rank").cast("int") - F.col("market_cap_rank").cast("int"))
        .alias("rank_change"),
    )


def coverage_gaps(bronze: DataFrame, max_gap_hours: float = 6.0) -> DataFrame:
    """Consecutive snapshots of an asset more than ``max_gap_hours`` apart."""
    return priced_gaps(bronze, max_gap_hours).drop("price_before", "price_after")


def priced_gaps(bronze: DataFrame, max_gap_hours: float = 6.0) -> DataFrame:
    """The rows of ``coverage_gaps`` with the prices on both sides of each gap.

    Two snapshots within one span of ``max_gap_hours`` are never a gap apart, so only the
    first and the last one of each span are compared.
    """
    at = F.struct(*EVENT_ORDER, "current_price")
    spans = dated_snapshots(bronze).groupBy(
        "coin_id", hour_bucket(F.col("last_updated"), max_gap_hours).alias("span")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"))
    linked = previous_row(spans, "coin_id", ["first"], ["last"],
                          F.floor(F.col("span") / F.lit(SPAN_BUCKET)))
    gap = micros_between(F.col("prev_last.last_updated"), F.col("first.last_updated"))
    return linked.where(F.col("_has_prev") & (gap > F.lit(int(max_gap_hours * MICROS_PER_HOUR)))).select(
        "coin_id",
        F.col("prev_last.last_updated").alias("gap_start"),
        F.col("first.last_updated").alias("gap_end"),
        (gap / F.lit(float(MICROS_PER_HOUR))).alias("gap_hours"),
        F.col("prev_last.current_price").alias("price_before"),
        F.col("first.current_price").alias("price_after"),
    )


def asset_dimension_history(bronze: DataFrame) -> DataFrame:
    """Type-2 history of each asset's (symbol, name_) in landing order.

    Version starts are the few rows whose names differ from their
    predecessor's; everything after the predecessor lookup works on those.
    """
    rows = with_identity(clean_snapshots(bronze)).select(
        "id", "coin_id", "symbol", "name_", "ingestion_time")
    linked = previous_row(rows, "coin_id", ["id"], ["symbol", "name_"],
                          F.floor(F.col("id") / F.lit(ID_BUCKET)), position="_pos")
    starts = linked.where(
        ~F.col("_has_prev")
        | (F.col("symbol") != F.col("prev_symbol"))
        | (F.col("name_") != F.col("prev_name_"))
    ).select("coin_id", "id", "symbol", "name_", "ingestion_time", "_pos")
    totals = rows.groupBy("coin_id").agg(F.count(F.lit(1)).alias("_total"))
    w = Window.partitionBy("coin_id").orderBy("id")
    versions = starts.join(bounded_broadcast(totals), "coin_id").select(
        "coin_id",
        F.row_number().over(w).cast("int").alias("version"),
        "symbol", "name_",
        F.col("ingestion_time").alias("valid_from"),
        F.lead("ingestion_time").over(w).alias("valid_to"),
        F.col("id").alias("first_id"),
        (F.coalesce(F.lead("_pos").over(w), F.col("_total") + 1) - F.col("_pos"))
        .cast("long").alias("n_rows"),
        F.lead("id").over(w).isNull().alias("is_current"),
    )
    return versions


# --- aggregations -----------------------------------------------------------------

def daily_asset_statistics(bronze: DataFrame) -> DataFrame:
    snaps = dated_snapshots(bronze)
    return snaps.groupBy("coin_id", F.to_date("last_updated").alias("day")).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.avg("current_price").alias("avg_price"),
        F.max("current_price").alias("max_price"),
        F.min("current_price").alias("min_price"),
        F.stddev_samp("current_price").alias("price_stddev"),
        F.avg("total_volume").alias("avg_volume"),
        F.avg("market_cap").alias("avg_market_cap"),
    )


def hourly_price_bars(bronze: DataFrame) -> DataFrame:
    snaps = dated_snapshots(bronze)
    return snaps.groupBy("coin_id", hour_of(F.col("last_updated")).alias("hour")).agg(
        F.min_by("current_price", _event_key()).alias("open"),
        F.max("current_price").alias("high"),
        F.min("current_price").alias("low"),
        F.max_by("current_price", _event_key()).alias("close"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.max_by("total_volume", _event_key()).alias("close_volume"),
    )


def ath_drawdown(bronze: DataFrame) -> DataFrame:
    snaps = dated_snapshots(bronze)
    latest = snaps.groupBy("coin_id").agg(
        F.max_by(F.struct("last_updated", "current_price", "ath"), _event_key()).alias("r"))
    ath = F.col("r.ath").cast("double")
    return latest.select(
        "coin_id", F.col("r.last_updated").alias("last_updated"),
        F.col("r.current_price").alias("price"), ath.alias("ath"),
        F.when(ath > 0, 1 - F.col("r.current_price") / ath).alias("drawdown"),
    )


def daily_total_market_cap(bronze: DataFrame) -> DataFrame:
    snaps = dated_snapshots(bronze)
    closes = snaps.groupBy("coin_id", F.to_date("last_updated").alias("day")).agg(
        F.max_by("market_cap", _event_key()).alias("market_cap"))
    per_day = closes.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_assets"),
        F.sum("market_cap").alias("total_market_cap"),
        F.min_by(F.struct("coin_id", "market_cap"),
                 F.struct(-F.col("market_cap"), F.col("coin_id"))).alias("top"),
    )
    return per_day.select(
        "day", "n_assets", "total_market_cap", F.col("top.coin_id").alias("top_asset"),
        (F.col("top.market_cap") / F.col("total_market_cap")).alias("top_share"),
    )


def market_cap_share(bronze: DataFrame) -> DataFrame:
    """Each asset's share of its fetch batch's total market cap and its rank.

    Batch totals are a partial aggregation joined back; ranks come from a
    global range sort, so even one very large batch is ranked by many tasks.
    """
    snaps = Scratch(bronze.sparkSession, "caps").save(
        keyed_snapshots(bronze).select("id", "ingestion_time", "coin_id", "market_cap"))
    totals = bounded_broadcast(snaps.groupBy("ingestion_time").agg(
        F.sum("market_cap").alias("batch_total")))
    ranked = rank_within_groups(snaps, ["ingestion_time"],
                                [F.col("market_cap").desc(), F.col("coin_id").asc()],
                                "share_rank")
    return ranked.join(totals, "ingestion_time").select(
        "id", "ingestion_time", "coin_id", "market_cap", "batch_total",
        (F.col("market_cap") / F.col("batch_total")).alias("share"), "share_rank")


def stale_quote_report(bronze: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    snaps = keyed_snapshots(bronze).select("id", "coin_id", "ingestion_time", "last_updated")
    lag_micros = micros_between(F.col("last_updated"), F.col("ingestion_time"))
    return snaps.where(
        F.col("last_updated").isNull() | (lag_micros > F.lit(max_lag_seconds * 1_000_000))
    ).withColumn("lag_seconds", seconds_between(F.col("last_updated"), F.col("ingestion_time")))


def asset_first_last_seen(bronze: DataFrame, dim: DataFrame) -> DataFrame:
    rows = bronze.where(F.col("coin_id").isNotNull()).withColumn(
        "_valid", all_positive(CHECKED_MEASURES, exact=True).cast("long"))
    per_batch = rows.groupBy("coin_id", "ingestion_time").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_valid").alias("v"))
    per_asset = per_batch.groupBy("coin_id").agg(
        F.min("ingestion_time").alias("first_seen"),
        F.max("ingestion_time").alias("last_seen"),
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("v").cast("long").alias("n_valid"),
    )
    known = bounded_broadcast(
        dim.select(F.col("coin_id").alias("_known")).where(F.col("_known").isNotNull()).distinct())
    return per_asset.join(known, per_asset["coin_id"] == known["_known"], "left").select(
        "coin_id", "first_seen", "last_seen", "n_rows", "n_batches", "n_valid",
        F.col("_known").isNotNull().alias("in_dimension"))


def duplicate_quote_report(bronze: DataFrame) -> DataFrame:
    """Groups of rows sharing (coin_id, ingestion_time), with whether the
    copies agree and which of them pass the range check."""
    others = [c for c in bronze.columns if c not in ("id",)]
    rows = bronze.withColumns({
        "_valid": all_positive(CHECKED_MEASURES, exact=True),
        "_payload": F.struct(*others),
    })
    groups = rows.groupBy("coin_id", "ingestion_time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min("_payload").alias("_lo"),
        F.max("_payload").alias("_hi"),
        F.min_by("_valid", "id").alias("first_valid"),
        F.max("_valid").alias("any_valid"),
    )
    return groups.where(F.col("n_rows") >= 2).select(
        "coin_id", "ingestion_time", "n_rows", "first_id", "last_id",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        "first_valid", "any_valid",
    )


def batch_row_count_changes(bronze: DataFrame) -> DataFrame:
    """Raw and cleaned rows per batch, against the previous batch.

    Both inputs collapse to one row per batch before the ordered comparison.
    """
    raw = bronze.groupBy("ingestion_time").agg(F.count(F.lit(1)).alias("raw_rows"))
    clean = clean_snapshots(bronze).groupBy("ingestion_time").agg(
        F.count(F.lit(1)).alias("clean_rows"))
    per_batch = raw.join(clean, "ingestion_time", "left").withColumn(
        "clean_rows", F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long"))
    # Batches are compared day by day, so no task holds all of them.
    ordered = previous_row(per_batch.withColumn("series", F.lit(0)), "series", ["ingestion_time"],
                           ["clean_rows"], F.to_date("ingestion_time"))
    return ordered.select(
        "ingestion_time", "raw_rows", "clean_rows", "prev_clean_rows",
    ).withColumn(
        "ratio",
        F.when(F.col("prev_clean_rows") > 0,
               F.col("clean_rows") / F.col("prev_clean_rows")).cast("double"),
    )


# --- windows over time -------------------------------------------------------------

def moving_average_price(bronze: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean price over ``(t - days, t]`` at every snapshot.

    mean = (S(t) - S(t - days)) / (C(t) - C(t - days)), where S and C are the
    asset's cumulative price sum and count up to a time.  Both are read at
    every row (t) and at a probe placed at t - days; each cumulative value is
    the prefix over earlier (asset, hour) buckets plus a running sum inside
    its own bucket, so no task holds more than one hour of one asset.  Whole
    and fractional parts are summed apart as decimals, which is exact, so a huge
    early price does not blur later small ones.
    """
    snaps = dated_snapshots(bronze).select("id", "coin_id", "last_updated", "current_price")
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    exact = F.col("current_price").cast("decimal(38,18)")
    whole = F.floor(exact).cast("decimal(28,0)")
    rows = snaps.select(
        "coin_id", F.col("last_updated").alias("_t"), F.col("current_price").alias("_v"),
        whole.alias("_w"), (exact - whole).cast("decimal(28,18)").alias("_f"), F.lit(1).alias("_c"), F.col("id").alias("_origin"), F.lit(False).alias("_probe"))
    probes = snaps.select(
        "coin_id", (F.col("last_updated") - span).alias("_t"), F.lit(0.0).alias("_v"),
        F.lit(0).cast("decimal(28,0)").alias("_w"), F.lit(0).cast("decimal(28,18)").alias("_f"),
        F.lit(0).alias("_c"), F.col("id").alias("_origin"), F.lit(True).alias("_probe"))
    events = rows.unionByName(probes).withColumn("_b", hour_bucket(F.col("_t"))).withColumn(
        "_tm", micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("_t")))

    buckets = events.groupBy("coin_id", "_b").agg(
        *(F.sum(f"_{x}").alias(f"_b{x}") for x in "wfc"))
    earlier = Window.partitionBy("coin_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        F.col("coin_id").alias("_bk"), F.col("_b").alias("_bb"),
        *(F.coalesce(F.sum(f"_b{x}").over(earlier), F.lit(0)).alias(f"_p{x}") for x in "wfc"),
    )
    upto = Window.partitionBy("coin_id", "_b").orderBy("_tm").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = events.withColumns({f"_l{x}": F.sum(f"_{x}").over(upto) for x in "wfc"})
    cum = local.join(
        buckets, (F.col("coin_id") == F.col("_bk")) & (F.col("_b") == F.col("_bb")), "left"
    ).select(
        "coin_id", "_origin", "_probe", "_t", "_v",
        *((F.col(f"_p{x}") + F.col(f"_l{x}")).alias(f"_t{x}") for x in "wfc"),
    )
    at_row = cum.where(~F.col("_probe")).select(
        F.col("_origin").alias("id"), "coin_id", F.col("_t").alias("last_updated"),
        F.col("_v").alias("price"), *(F.col(f"_t{x}").alias(f"_{x}1") for x in "wfc"))
    at_probe = cum.where(F.col("_probe")).select(
        F.col("_origin").alias("_pid"), *(F.col(f"_t{x}").alias(f"_{x}0") for x in "wfc"))
    joined = at_row.join(at_probe, at_row["id"] == at_probe["_pid"])
    n = (F.col("_c1") - F.col("_c0")).cast("long")
    total = sum((F.col(f"_{x}1") - F.col(f"_{x}0")).cast("double") for x in "wf")
    return joined.select(
        "id", "coin_id", "last_updated", "price",
        (total / n).alias("ma_7d"), n.alias("n_in_window"))


def daily_asof_prices(bronze: DataFrame) -> DataFrame:
    """Price at every midnight of each asset's quoted period, as of the latest
    snapshot at or before it."""
    return _midnight_snapshots(bronze).select(
        "coin_id", "mark", F.col("snap.current_price").alias("price"),
        F.col("snap.id").alias("source_id"),
        seconds_between(F.col("snap.last_updated"), F.col("mark")).alias("age_seconds"),
    )


def market_index_daily(bronze: DataFrame, start: float = 100.0) -> DataFrame:
    """Index of the whole market at every midnight, weighted by market capitalisation.

    The level grows by the mean price growth of the assets that were quoted at both this
    midnight and the last, so one that is listed or drops out does not move it.  On days
    without such an asset the level stays.
    """
    marks = _midnight_snapshots(bronze).select(
        "coin_id", "mark", F.struct("snap.current_price", "snap.market_cap").alias("now"))
    # An asset has a row for every midnight of its period, so the row before is a day older.
    before = F.lag("now").over(Window.partitionBy("coin_id").orderBy("mark"))
    growth = F.col("now.current_price") / F.col("before.current_price")
    days = marks.withColumn("before", before).groupBy("mark").agg(
        F.count("before").alias("n_members"),
        (F.sum(F.col("before.market_cap") * growth) / F.sum("before.market_cap")).alias("growth"))
    # From here on there is one row for each day of the calendar.
    span = days.agg(F.min("mark").alias("first"), F.max("mark").alias("last")).where(
        F.col("first").isNotNull())
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("mark"))
    so_far = Window.orderBy("mark").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(days, "mark", "left").select(
        "mark", F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"), "growth",
        (F.lit(start) * F.product(F.coalesce("growth", F.lit(1.0))).over(so_far)).alias("index_level"))


def _midnight_snapshots(bronze: DataFrame) -> DataFrame:
    """``coin_id, mark, snap``: the latest snapshot at or before every midnight of an
    asset's quoted period.

    Works on one row per (asset, day): the day's last snapshot and any
    snapshot exactly at midnight; the as-of pick carries the last snapshot
    forward over the asset's days.
    """
    snaps = dated_snapshots(bronze).select(
        "id", "coin_id", "last_updated", "current_price", "market_cap")
    at = F.struct("id", "last_updated", "current_price", "market_cap")
    is_midnight = F.col("last_updated") == day_start(F.col("last_updated"))
    per_day = snaps.withColumn("day", F.to_date("last_updated")).groupBy("coin_id", "day").agg(
        F.max_by(at, _event_key()).alias("last_of_day"),
        # Highest-id snapshot exactly at midnight, if any (max skips nulls).
        F.max(F.when(is_midnight, at)).alias("at_midnight"),
    )
    spans = snaps.groupBy("coin_id").agg(
        F.min("last_updated").alias("lo"), F.max("last_updated").alias("hi"))
    first_mark = F.when(F.col("lo") == day_start(F.col("lo")), F.to_date("lo")).otherwise(
        F.date_add(F.to_date("lo"), 1))
    last_mark = F.to_date("hi")
    marks = spans.select(
        "coin_id",
        F.explode(F.when(first_mark <= last_mark,
                         F.sequence(first_mark, last_mark, F.expr("INTERVAL 1 DAY"))))
        .alias("day"),
    ).withColumn("_mark", F.lit(True))
    days = per_day.join(marks, ["coin_id", "day"], "full_outer")
    before = Window.partitionBy("coin_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_prev", F.last("last_of_day", ignorenulls=True).over(before))
    return carried.where(F.col("_mark").isNotNull()).select(
        "coin_id", F.col("day").cast("timestamp_ntz").alias("mark"),
        F.coalesce("at_midnight", "_prev").alias("snap")).where(F.col("snap").isNotNull())


def price_spike_outliers(bronze: DataFrame, factor: float = 10.0) -> DataFrame:
    """Snapshots more than ``factor`` times above or below the asset's median."""
    snaps = Scratch(bronze.sparkSession, "prices").save(keyed_snapshots(bronze).select(
        "id", "coin_id", "last_updated", "current_price"))
    medians = bounded_broadcast(exact_medians(snaps, "coin_id", "current_price").select(
        "coin_id", F.col("median").alias("median_price")))
    flagged = snaps.join(medians, "coin_id").where(
        (F.col("current_price") > F.col("median_price") * factor)
        | (F.col("current_price") < F.col("median_price") / factor))
    return flagged.select(
        "id", "coin_id", "last_updated", F.col("current_price").alias("price"), "median_price",
        (F.col("current_price") / F.col("median_price")).alias("ratio"))


# --- approximations ----------------------------------------------------------------

def approx_distinct_assets_daily(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = bronze.where(F.col("coin_id").isNotNull())
    return rows.groupBy(F.to_date("ingestion_time").alias("day")).agg(
        F.approx_count_distinct("coin_id", rsd).alias("approx_assets"))


def approx_price_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    snaps = keyed_snapshots(bronze)
    q = F.percentile_approx("current_price", [0.5, 0.9], accuracy)
    return snaps.groupBy("coin_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "coin_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_quoted_assets(bronze: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most quoted assets from a frequent-items sketch (one pass,
    merged across tasks)."""
    rows = bronze.where(F.col("coin_id").isNotNull())
    top = rows.agg(F.expr(f"approx_top_k(coin_id, {int(k)}, 10000)").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("coin_id"), F.col("t.count").cast("long").alias("est_rows"))


def late_batch_report(bronze: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per bronze batch, how far its newest quote lags its landing.

    A batch landed long after its quotes were fetched (a backfill or a
    delayed delivery) shows a large lag; ``late`` marks lags above
    ``late_hours``.  One partial aggregation per batch.
    """
    per_batch = bronze.groupBy("ingestion_time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("last_updated").alias("n_dated"),
        F.max("last_updated").alias("newest_quote"),
    )
    lag = micros_between(F.col("newest_quote"), F.col("ingestion_time")) / F.lit(
        float(MICROS_PER_HOUR))
    return per_batch.select(
        "ingestion_time", "n_rows", "n_dated", "newest_quote", lag.alias("lag_hours"),
        F.coalesce(lag > F.lit(late_hours), F.lit(False)).alias("late"),
    )
