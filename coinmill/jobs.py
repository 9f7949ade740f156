"""Runnable jobs over a data folder.

Each job takes a session and a folder of stored tables (``<name>.parquet``),
reads only what it needs with the declared schemas, and returns the result as
a lazy DataFrame.  Jobs that maintain tables (landing, refresh runs, repairs)
write below the session's shared checkpoint folder and return what they
published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.functions.time import EPOCH
from coinmill.operators import (
    checks,
    cleaning,
    facts,
    layers,
    models,
    reports,
    runs,
    star,
    timeseries,
)
from coinmill.plans import landing
from coinmill.plans import runs as plan_runs
from coinmill.plans.warehouse import Warehouse
from coinmill.session import fresh_folder
from coinmill.sources import feed, jdbc, pages, payload
from coinmill.staging import Scratch
from coinmill.streaming import landing as stream_landing
from coinmill.streaming import silver
from coinmill.sources.tables import read_table, stream_source


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_raw")


def _star(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.star_join(read_table(spark, data_dir, "fact_market"),
                          read_table(spark, data_dir, "asset_dim"))


def default_run_time(spark: SparkSession, data_dir: str, table: str = "market_raw") -> str:
    """A run stamped at the last load of a table it reads, so reruns give equal output."""
    latest = read_table(spark, data_dir, table).agg(F.max("ingestion_time")).first()[0]
    return str(latest) if latest is not None else EPOCH


# --- cleaning ---------------------------------------------------------------

def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_measures(_raw(spark, data_dir))


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_snapshots(_raw(spark, data_dir))


def filter_positive_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_positive_ranges(_raw(spark, data_dir))


def clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_snapshots(_raw(spark, data_dir))


# --- star and gold ------------------------------------------------------------

def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir)


def market_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_statistics(_star(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_overview(_star(spark, data_dir))


def order_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_by_recency(_star(spark, data_dir))


def overview_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each asset's row in the overview, rebuilt from bronze."""
    return reports.overview_history(
        cleaning.with_identity(cleaning.clean_snapshots(_raw(spark, data_dir))))


def upsert_overview(spark: SparkSession, data_dir: str, run_time: str | None = None) -> DataFrame:
    run_time = run_time or default_run_time(spark, data_dir, "fact_market")
    return reports.upsert_overview(read_table(spark, data_dir, "overview_prior"),
                                   reports.market_overview(_star(spark, data_dir)), run_time)


def upsert_statistics(spark: SparkSession, data_dir: str,
                      run_time: str | None = None) -> DataFrame:
    run_time = run_time or default_run_time(spark, data_dir, "fact_market")
    # Staged, as the upsert reads them twice.
    statistics = Scratch(spark, "statistics").save(reports.market_statistics(_star(spark, data_dir)))
    return reports.upsert_statistics(read_table(spark, data_dir, "statistics_prior"),
                                     statistics, run_time)


def upsert_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.upsert_dimension(read_table(spark, data_dir, "asset_dim"),
                                 cleaning.clean_snapshots(_raw(spark, data_dir)))


def top_movers_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_movers(reports.market_overview(_star(spark, data_dir)))


def overview_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overview_changes(read_table(spark, data_dir, "overview_prior"),
                                    reports.market_overview(_star(spark, data_dir)))


# --- constraints -----------------------------------------------------------------

def _silver_gold(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name)
            for name in ["asset_dim", "fact_market", "overview_prior", "statistics_prior"]}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null(_silver_gold(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(_silver_gold(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_foreign_key(read_table(spark, data_dir, "fact_market"),
                                    read_table(spark, data_dir, "asset_dim"))


# --- recorded pages ----------------------------------------------------------------

def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_pages")


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload.decode_payload(_pages(spark, data_dir))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload.check_required_fields(_pages(spark, data_dir))


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload.check_column_domains(_pages(spark, data_dir))


def quarantine_rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload.quarantine_rejected_pages(_pages(spark, data_dir))


def payload_extra_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload.payload_extra_keys(_pages(spark, data_dir))


# --- fetch runs ----------------------------------------------------------------------

def run_page_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_page_reconciliation(read_table(spark, data_dir, "fetch_runs"),
                                        payload.page_row_counts(_pages(spark, data_dir)))


def runs_needing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.runs_needing_restart(read_table(spark, data_dir, "fetch_runs"))


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_health_daily(read_table(spark, data_dir, "fetch_runs"))


# --- time series over cleaned snapshots ---------------------------------------------

def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.price_returns(_raw(spark, data_dir))


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.return_volatility(timeseries.price_returns(_raw(spark, data_dir)))


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.rank_changes(_raw(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.coverage_gaps(_raw(spark, data_dir))


def asset_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.asset_dimension_history(_raw(spark, data_dir))


def daily_asset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_asset_statistics(_raw(spark, data_dir))


def hourly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.hourly_price_bars(_raw(spark, data_dir))


def ath_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.ath_drawdown(_raw(spark, data_dir))


def daily_total_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_total_market_cap(_raw(spark, data_dir))


def market_cap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.market_cap_share(_raw(spark, data_dir))


def stale_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.stale_quote_report(_raw(spark, data_dir))


def asset_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.asset_first_last_seen(_raw(spark, data_dir),
                                            read_table(spark, data_dir, "asset_dim"))


def duplicate_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.duplicate_quote_report(_raw(spark, data_dir))


def batch_row_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.batch_row_count_changes(_raw(spark, data_dir))


def moving_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.moving_average_price(_raw(spark, data_dir))


def daily_asof_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_asof_prices(_raw(spark, data_dir))


def market_index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.market_index_daily(_raw(spark, data_dir))


def price_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.price_spike_outliers(_raw(spark, data_dir))


def approx_distinct_assets_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.approx_distinct_assets_daily(_raw(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.approx_price_quantiles(_raw(spark, data_dir))


def approx_top_quoted_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.approx_top_quoted_assets(_raw(spark, data_dir))


# --- fact maintenance ---------------------------------------------------------------

def repeated_fact_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.repeated_fact_loads(read_table(spark, data_dir, "fact_market"))


def compact_repeated_facts(spark: SparkSession, data_dir: str,
                           run_time: str | None = None) -> DataFrame:
    """Rewrite the stored fact history with each bronze row counted once,
    publish it with both reports recomputed, and return the new history."""
    wh = Warehouse(spark, fresh_folder(spark, "compact"), seed_dir=data_dir)
    plan_runs.compact_facts(wh, run_time or default_run_time(spark, data_dir, "fact_market"))
    return wh.facts()


def normalize_nan_changes(spark: SparkSession, data_dir: str,
                          run_time: str | None = None) -> DataFrame:
    """Rewrite the stored facts with NaN 24-hour changes as null; report each
    fact's migrated change values."""
    wh = Warehouse(spark, fresh_folder(spark, "normalize"), seed_dir=data_dir)
    plan_runs.normalize_facts(wh, run_time or default_run_time(spark, data_dir, "fact_market"))
    return facts.normalize_nan_changes(read_table(spark, data_dir, "fact_market"))


def shared_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.shared_symbols(read_table(spark, data_dir, "asset_dim"))


# --- runs over a warehouse ----------------------------------------------------------

def _warehouse(spark: SparkSession, data_dir: str | None, label: str) -> Warehouse:
    return Warehouse(spark, fresh_folder(spark, label), seed_dir=data_dir)


def land_pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the recorded pages into an empty bronze table; the landed rows."""
    wh = _warehouse(spark, None, "landing")
    landing.land(wh, _pages(spark, data_dir))
    return wh.bronze()


def market_refresh_run(spark: SparkSession, data_dir: str,
                       run_time: str | None = None) -> DataFrame:
    """One incremental run over the stored state; the published overview."""
    run_time = run_time or default_run_time(spark, data_dir)
    wh = _warehouse(spark, data_dir, "refresh")
    plan_runs.refresh(wh, _raw(spark, data_dir), run_time)
    return wh.overview()


def replay_bronze_reappend(spark: SparkSession, data_dir: str,
                           run_time: str | None = None) -> DataFrame:
    """The legacy replay: every cleaned row appended again; its statistics."""
    run_time = run_time or default_run_time(spark, data_dir)
    wh = _warehouse(spark, data_dir, "replay")
    result = plan_runs.refresh(wh, _raw(spark, data_dir), run_time, mode="reappend",
                               kind="replay")
    return result.fresh_statistics


def rebuild_from_bronze(spark: SparkSession, data_dir: str,
                        run_time: str | None = None) -> DataFrame:
    """Silver and gold rebuilt from bronze alone; the rebuilt statistics."""
    run_time = run_time or default_run_time(spark, data_dir)
    wh = _warehouse(spark, None, "rebuild")
    result = plan_runs.rebuild(wh, _raw(spark, data_dir), run_time)
    return result.fresh_statistics


def restart_incremental_load(spark: SparkSession, data_dir: str,
                             run_time: str | None = None) -> DataFrame:
    """Facts for cleaned rows not loaded yet, appended under a new load id."""
    run_time = run_time or default_run_time(spark, data_dir)
    wh = _warehouse(spark, data_dir, "restart")
    result = plan_runs.refresh(wh, _raw(spark, data_dir), run_time, kind="restart")
    return result.new_facts


def sync_facts_with_bronze(spark: SparkSession, data_dir: str,
                           run_time: str | None = None) -> DataFrame:
    """The stored facts brought in line with bronze: one for each cleaned row, under its
    asset's current identity.  ``kept_id`` is null for facts that were missing."""
    run_time = run_time or default_run_time(spark, data_dir)
    wh = _warehouse(spark, data_dir, "sync")
    known = read_table(spark, data_dir, "fact_market").agg(F.max("id")).first()[0] or 0
    plan_runs.sync(wh, _raw(spark, data_dir), run_time)
    kept = wh.facts().withColumn("kept_id", F.when(F.col("id") <= known, F.col("id")))
    return star.star_join(kept, wh.dim(), [
        "bronze_id", "kept_id", "coin_id", "symbol", "name_", "prices", "market_cap",
        "total_volume", "last_updated"])


def publish_run(spark: SparkSession, data_dir: str, run_time: str | None = None) -> DataFrame:
    """Audit the stored dimension and facts as a staged run; publish if clean."""
    run_time = run_time or default_run_time(spark, data_dir, "fact_market")
    wh = Warehouse(spark, fresh_folder(spark, "publish"))
    return plan_runs.stage_and_publish(wh, read_table(spark, data_dir, "asset_dim"),
                                       read_table(spark, data_dir, "fact_market"), run_time)


def backfill_newest_first(spark: SparkSession, data_dir: str,
                          run_time: str | None = None) -> DataFrame:
    """The star loaded from bronze year by year, newest first; its facts by run."""
    run_time = run_time or default_run_time(spark, data_dir)
    return plan_runs.backfill_newest_first(_warehouse(spark, None, "backfill"),
                                           _raw(spark, data_dir), run_time)


def pages_to_gold_run(spark: SparkSession, data_dir: str,
                      run_time: str | None = None) -> DataFrame:
    """Recorded pages landed, cleaned, loaded and published; both reports side by side."""
    wh = _warehouse(spark, None, "pages-to-gold")
    landing.land(wh, _pages(spark, data_dir))
    if run_time is None:
        run_time = str(wh.landed_pages().agg(F.max("fetched_at")).first()[0] or EPOCH)
    plan_runs.catch_up(wh, run_time)
    return wh.overview().drop("refresh_time").join(
        wh.statistics().drop("symbol", "name_", "refresh_time"), "coin_id")


def land_feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second source's pages landed behind the first source's bronze; the new rows."""
    wh = Warehouse(spark, fresh_folder(spark, "feed"), bronze_dir=data_dir)
    return landing.land_feed(wh, read_table(spark, data_dir, "feed_pages"))


def fill_gaps_from_feed(spark: SparkSession, data_dir: str,
                        run_time: str | None = None) -> DataFrame:
    """The star built from the first source, its gaps filled with quotes of the second;
    the quotes that were used."""
    run_time = run_time or default_run_time(spark, data_dir)
    wh = Warehouse(spark, fresh_folder(spark, "fill-gaps"), bronze_dir=data_dir)
    quotes = landing.land_feed(wh, read_table(spark, data_dir, "feed_pages"))
    bronze = _raw(spark, data_dir)
    plan_runs.rebuild(wh, bronze, run_time)
    return plan_runs.fill_gaps(wh, bronze, quotes, run_time)


def salvage_rejected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good quotes of pages that landing rejected for single bad ones; the new rows."""
    wh = _warehouse(spark, None, "salvage")
    landing.land(wh, _pages(spark, data_dir))
    return landing.salvage(wh, _pages(spark, data_dir))


# --- across layers and sources ---------------------------------------------------------

def bronze_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.bronze_fact_reconciliation(_raw(spark, data_dir),
                                             read_table(spark, data_dir, "fact_market"))


def source_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.source_price_comparison(
        feed.quotes(read_table(spark, data_dir, "feed_pages")), _raw(spark, data_dir))


def provider_key_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return payload.key_drift_daily({name: read_table(spark, data_dir, name)
                                    for name in ["quote_pages", "feed_pages"]})


# --- streams ---------------------------------------------------------------------------

def _silver_stream(spark: SparkSession, data_dir: str, overview: bool = False,
                   hourly: bool = False) -> silver.SilverStream:
    folder, file_name = stream_source(spark, data_dir, "market_raw")
    return silver.run_silver_stream(spark, folder, fresh_folder(spark, "silver-stream"),
                                    file_pattern=file_name, overview=overview, hourly=hourly)


def stream_clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze read as a stream into cleaned snapshots; the cleaned table."""
    return _silver_stream(spark, data_dir).cleaned()


def stream_latest_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-asset latest valid quote kept by the cleaning stream."""
    return _silver_stream(spark, data_dir, overview=True).overview()


def stream_hourly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price statistics kept by the cleaning stream."""
    return _silver_stream(spark, data_dir, hourly=True).hourly()


# --- models ----------------------------------------------------------------------------

def return_correlation_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.return_correlation_top50(_raw(spark, data_dir))


def co_movement_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.co_movement_components(_raw(spark, data_dir))


def kmeans_asset_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    vol = timeseries.return_volatility(timeseries.price_returns(_raw(spark, data_dir)))
    return models.kmeans_asset_clusters(vol)


def price_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.price_trend_slope(_raw(spark, data_dir))


def volume_vs_cap_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.volume_vs_cap_regression(reports.market_overview(_star(spark, data_dir)))


def return_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.return_forecast(_raw(spark, data_dir))


# --- relational database ----------------------------------------------------------------

def jdbc_roundtrip(spark: SparkSession, data_dir: str, url: str | None = None,
                   num_partitions: int = 4) -> DataFrame:
    """Copy the asset dimension to a database table and read it back by id
    ranges.  Without ``url`` a local session uses an in-process Derby
    database, which only that process can see."""
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("pass the JDBC url of a database the cluster can reach")
        url = f"jdbc:derby:memory:{fresh_folder(spark, 'db').rsplit('/', 1)[-1]};create=true"
    dim = read_table(spark, data_dir, "asset_dim")
    return jdbc.roundtrip(dim, url, "asset_dim_copy", "id", num_partitions)


def pages_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze serialised back into provider-style pages of 20 quotes."""
    return pages.pages_from_bronze(_raw(spark, data_dir))


def stream_pages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded pages landed by the streaming landing job; the bronze rows."""
    wh = _warehouse(spark, None, "stream-landing")
    folder, file_name = stream_source(spark, data_dir, "quote_pages")
    stream_landing.run_landing_stream(spark, folder, wh, file_pattern=file_name)
    return wh.bronze()


# --- single measures of the statistics ---------------------------------------------------

def _measure(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return reports.market_statistics(_star(spark, data_dir)).select("coin_id", "symbol", "name_",
                                                                    column)


def average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sampled price per asset."""
    return _measure(spark, data_dir, "average_price")


def average_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean traded volume per asset."""
    return _measure(spark, data_dir, "average_volume")


def highest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest sampled price per asset (not the 24-hour high or the all-time high)."""
    return _measure(spark, data_dir, "highest_price")


def lowest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest sampled price per asset (not the 24-hour low)."""
    return _measure(spark, data_dir, "lowest_price")


def average_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean market capitalisation per asset, nulls ignored."""
    return _measure(spark, data_dir, "average_market_cap")


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of price levels per asset."""
    return _measure(spark, data_dir, "price_volatility")


def late_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze batch: newest quote, its lag behind landing, late flag."""
    return timeseries.late_batch_report(_raw(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected pages per fetch day and reason."""
    return payload.quarantine_summary(_pages(spark, data_dir))
