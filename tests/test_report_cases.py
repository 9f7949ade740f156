"""Reports and checks on small built tables, with the rows they must give.

Every quote, page and run below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from coinmill import schemas
from coinmill.operators import checks, facts, reports, runs, timeseries
from coinmill.sources import payload
from rows import bronze, bronze_row, day
from test_payload_edges import page, pages_df, quote

LATE = dt.datetime(2024, 1, 2, 11, 30)


@pytest.fixture(scope="module")
def quotes(spark):
    """Two assets over three batches: a hidden copy (2), a price of zero (5), a late quote (6)."""
    return bronze(spark, [
        bronze_row(1, "a", price=10, batch=1, market_cap=300, name="Old"),
        bronze_row(2, "a", price=99, batch=1, market_cap=300),
        bronze_row(3, "b", price=5, batch=1, market_cap=100, rank=2, updated=day(1, 11)),
        bronze_row(4, "a", price=20, batch=2, market_cap=300, rank=2, updated=day(2, 11)),
        bronze_row(5, "b", price=0, batch=2, market_cap=100),
        bronze_row(6, "a", price=16, batch=3, market_cap=500, rank=2, updated=LATE)]).cache()


def landed(n):
    return dt.datetime(2024, 1, n, 12)


def date(n):
    return dt.date(2024, 1, n)


VOLUME = 35_000_000.0

SERIES = {
    "hourly_price_bars": [
        ("a", day(1, 10), 10, 10, 10, 10, 1, VOLUME), ("a", day(2, 11), 20, 20, 16, 16, 2, VOLUME),
        ("b", day(1, 11), 5, 5, 5, 5, 1, VOLUME)],
    "daily_asset_statistics": [
        ("a", date(1), 1, 10, 10, 10, None, VOLUME, 300),
        ("a", date(2), 2, 18, 20, 16, math.sqrt(8), VOLUME, 400),
        ("b", date(1), 1, 5, 5, 5, None, VOLUME, 100)],
    "rank_changes": [(4, "a", day(2, 11), 1, 2, -1)],
    "coverage_gaps": [("a", day(1, 10), day(2, 11), 25)],
    "daily_asof_prices": [("a", day(2, 0), 10, 1, 14 * 3600)],
    "ath_drawdown": [("a", LATE, 16, 200, 0.92), ("b", day(1, 11), 5, 200, 0.975)],
    "daily_total_market_cap": [(date(1), 2, 400, "a", 0.75), (date(2), 1, 500, "a", 1)],
    "market_cap_share": [
        (1, landed(1), "a", 300, 400, 0.75, 1), (3, landed(1), "b", 100, 400, 0.25, 2),
        (4, landed(2), "a", 300, 300, 1, 1), (6, landed(3), "a", 500, 500, 1, 1)],
    "stale_quote_report": [
        (1, "a", landed(1), day(1, 10), 7200), (6, "a", landed(3), LATE, 88_200)],
    "duplicate_quote_report": [("a", landed(1), 2, 1, 2, False, True, True)],
    "late_batch_report": [
        (landed(1), 3, 3, day(1, 11), 1, False), (landed(2), 2, 2, day(2, 11), 1, False),
        (landed(3), 1, 1, LATE, 24.5, True)],
    "asset_dimension_history": [
        ("a", 1, "aa", "Old", landed(1), landed(2), 1, 1, False),
        ("a", 2, "aa", "A", landed(2), None, 4, 2, True),
        ("b", 1, "bb", "B", landed(1), None, 3, 1, True)],
}


def assert_rows(df, want):
    got = sorted((tuple(r) for r in df.collect()), key=lambda r: [str(v) for v in r[:3]])
    assert len(got) == len(want), got
    for row, expected in zip(got, want):
        assert row == tuple(pytest.approx(v) if isinstance(v, (int, float)) and not isinstance(v, bool)
                            else v for v in expected)


@pytest.mark.parametrize("name", SERIES)
def test_series_reports(quotes, name):
    assert_rows(getattr(timeseries, name)(quotes), SERIES[name])


def test_first_and_last_sight_of_assets(spark, quotes):
    dim = spark.createDataFrame([(1, "a", "aa", "A")], schemas.ASSET_DIM)
    assert_rows(timeseries.asset_first_last_seen(quotes, dim), [
        ("a", landed(1), landed(3), 4, 3, 4, True), ("b", landed(1), landed(2), 2, 2, 1, False)])


def test_prices_far_off_the_median(spark):
    prices = [1, 1, 1, 10, "10.5", "0.1", "0.09"]
    rows = [bronze_row(i, price=p, batch=i) for i, p in enumerate(prices, start=1)]
    assert_rows(timeseries.price_spike_outliers(bronze(spark, rows)), [
        (5, "a", day(5), 10.5, 1, 10.5), (7, "a", day(7), 0.09, 1, 0.09)])


def overview_row(coin, price=1.0, change=0.0, name="N"):
    return (coin, coin, name, price, 9.0, 1, 9.0, change, day(1), day(1))


def test_movers_and_changes_of_the_overview(spark):
    def overview(*rows):
        return spark.createDataFrame(list(rows), schemas.OVERVIEW)

    moved = overview(*(overview_row(c, change=v) for c, v in [
        ("a", 5.0), ("b", 5.0), ("c", -2.0), ("d", None), ("e", math.nan)]))
    got = reports.top_movers(moved, 2).select("side", "position", "coin_id")
    assert_rows(got, [("gainer", 1, "a"), ("gainer", 2, "b"), ("loser", 1, "c"), ("loser", 2, "a")])

    old = overview(*(overview_row(c) for c in "abcd"))
    new = overview(overview_row("b"), overview_row("c", price=2.0),
                   overview_row("d", price=2.0, name="M"), overview_row("e"))
    assert_rows(reports.overview_changes(old, new), [
        ("a", "kept", 1, None), ("b", "unchanged", 1, 1), ("c", "changed", 1, 2),
        ("d", "renamed", 1, 2), ("e", "new", None, 1)])


def fact(spark, rows):
    """Facts given as id, dim_id, price, bronze_id and load."""
    return spark.createDataFrame([
        (i, d, p, 1.0, 1, 1.0, 1.0, 1.0, math.nan, None, None, None, day(1), day(1), b, load)
        for i, d, p, b, load in rows], schemas.FACT_MARKET)


def test_table_constraints_and_repeated_loads(spark):
    held = fact(spark, [(1, 1, 5.0, 10, 1), (2, 1, 5.0, 10, 2), (3, 7, 6.0, 11, 1),
                        (3, 1, None, 12, 1), (5, None, 8.0, 11, 3)])
    dim = spark.createDataFrame([(1, "a", "aa", "A"), (2, "a", None, "B")], schemas.ASSET_DIM)
    assert_rows(facts.repeated_fact_loads(held), [
        (10, 2, 1, 2, 1, 2, True), (11, 2, 3, 5, 1, 3, False)])
    tables = {"asset_dim": dim, "fact_market": held}
    assert_rows(checks.check_not_null(tables), [
        ("asset_dim", "symbol", "2"), ("fact_market", "dim_id", "5"), ("fact_market", "prices", "3")])
    tables |= {name: spark.createDataFrame([], schema) for name, schema in [
        ("overview_prior", schemas.OVERVIEW), ("statistics_prior", schemas.STATISTICS)]}
    assert_rows(checks.check_unique(tables), [
        ("asset_dim", "coin_id", "a", 2), ("fact_market", "id", "3", 2)])
    assert_rows(checks.check_foreign_key(held, dim), [(3, 7, 11), (5, None, 11)])


def test_pages_against_the_run_log(spark):
    log = spark.createDataFrame([
        (n, day(1), day(1), "manual", "success", "gold", pages, rows, "usd", 20, None)
        for n, pages, rows in [(1, 2, 3), (1, 2, 3), (2, 1, None), (3, 0, 0)]], schemas.FETCH_RUNS)
    found = spark.createDataFrame([(1, 3), (1, None), (2, 5), (4, 1)], "run_id long, n_rows int")
    assert_rows(runs.run_page_reconciliation(log, found), [
        (1, 2, 3, 2, 3, True), (2, 1, None, 1, 5, False), (3, 0, 0, 0, 0, True),
        (4, None, None, 1, 1, False)])


def test_extra_keys_and_rejected_pages(spark):
    pages = pages_df(spark, [
        page(1, [quote(roi=None), quote(roi=1, image="x")]), page(1, [quote(roi=None), quote(roi=1, image="x")]),
        page(2, [quote(roi=2), 7], minute=5), page(3, None, status=500), page(4, "[broken")])
    noon = landed(1)
    assert_rows(payload.payload_extra_keys(pages), [
        ("image", 1, 1, noon, noon), ("roi", 3, 2, noon, noon + dt.timedelta(minutes=5))])
    summary = payload.quarantine_summary(pages).collect()
    assert sum(r["n_pages"] for r in summary) == 3
    assert {r["day"] for r in summary} == {date(1)} and {r["n_runs"] for r in summary} == {1}
    assert sum(r["n_elements"] for r in summary) == 2
