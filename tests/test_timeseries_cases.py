"""Time-series reports on small built tables with known results."""

from __future__ import annotations

import pytest

from coinmill.operators import reports, timeseries
from coinmill.operators.cleaning import clean_snapshots
from rows import bronze, bronze_row, day


def test_moving_average_after_a_huge_price(spark):
    rows = [bronze_row(1, price=10**17, batch=1)]
    rows += [bronze_row(i, price="0.00001", batch=i + 8) for i in range(2, 8)]
    got = {r["id"]: r for r in timeseries.moving_average_price(bronze(spark, rows)).collect()}
    assert got[1]["ma_7d"] == 1e17
    assert [got[i]["n_in_window"] for i in range(2, 8)] == [1, 2, 3, 4, 5, 6]
    assert all(got[i]["ma_7d"] == pytest.approx(1e-5, rel=1e-12) for i in range(2, 8))


def test_batches_are_compared_with_the_one_before(spark):
    rows = [bronze_row(1, "a", batch=1), bronze_row(2, "b", batch=1), bronze_row(3, "a", batch=4),
            bronze_row(4, "b", price=0, batch=4), bronze_row(5, "a", price=0, batch=5),
            bronze_row(6, "a", batch=6)]
    got = timeseries.batch_row_count_changes(bronze(spark, rows)).orderBy("ingestion_time").collect()
    assert [tuple(r)[1:] for r in got] == [
        (2, 2, None, None), (2, 1, 2, 0.5), (1, 0, 1, 0.0), (1, 1, 0, None)]


def test_index_ignores_listings_and_dropouts(spark):
    rows = [bronze_row(1, "a", price=10, batch=1, market_cap=300),
            bronze_row(2, "a", price=20, batch=2, market_cap=600),
            bronze_row(3, "b", price=50, batch=1, market_cap=100),
            bronze_row(4, "b", price=50, batch=2, market_cap=100),
            # Listed later at a price of its own; a and b have no marks from the 4th on.
            bronze_row(5, "a", price=20, batch=3), bronze_row(6, "b", price=50, batch=3),
            bronze_row(7, "c", price=9999, batch=5), bronze_row(8, "c", price=9999, batch=7)]
    got = timeseries.market_index_daily(bronze(spark, rows)).orderBy("mark").collect()
    assert [(r["mark"].day, r["n_members"], r["growth"]) for r in got] == [
        (2, 0, None), (3, 2, pytest.approx(1.75)), (4, 0, None), (5, 0, None), (6, 0, None),
        (7, 1, 1.0)]
    assert [r["index_level"] for r in got] == pytest.approx([100, 175, 175, 175, 175, 175])
    assert timeseries.market_index_daily(bronze(spark, [])).count() == 0


def test_overview_keeps_what_it_showed(spark):
    def history(rows):
        got = reports.overview_history(clean_snapshots(bronze(spark, rows))).collect()
        return sorted((r["coin_id"], r["version"], r["source_id"], r["valid_from"].day,
                       r["valid_to"] and r["valid_to"].day) for r in got)

    rows = [bronze_row(1, "a", batch=1), bronze_row(2, "a", batch=2, updated=day(1, 1)),
            bronze_row(3, "a", batch=3), bronze_row(4, "a", batch=4, updated=day(3)),
            bronze_row(5, "b", batch=2), bronze_row(9, "a", price=0, batch=5)]
    first = [("a", 1, 1, 1, 3), ("a", 2, 3, 3, 4), ("a", 3, 4, 4, None), ("b", 1, 5, 2, None)]
    assert history(rows) == first
    # A quote without a time counts as newest from then on.
    undated = list(bronze_row(10, "a", batch=6))
    undated[-2] = None
    assert history(rows + [tuple(undated), bronze_row(11, "a", batch=7)]) == [
        *first[:2], ("a", 3, 4, 4, 6), ("a", 4, 10, 6, None), first[3]]


def test_gaps_are_searched_between_spans(spark, monkeypatch):
    compared, previous_row = [], timeseries.previous_row

    def counted(df, *args, **kwargs):
        compared.append(df.count())
        return previous_row(df, *args, **kwargs)

    monkeypatch.setattr(timeseries, "previous_row", counted)
    times = [day(1, 6), day(1, 7), day(1, 11), day(1, 12), day(1, 18), day(2, 1), day(2, 2)]
    rows = [bronze_row(n, "a", price=n, batch=n, updated=t) for n, t in enumerate(times, start=1)]
    rows += [bronze_row(8, None, batch=8), bronze_row(9, "b", batch=9)]
    got = timeseries.priced_gaps(bronze(spark, rows)).collect()
    # Exactly six hours, as before 18:00, are no gap.
    assert [tuple(r) for r in got] == [("a", day(1, 18), day(2, 1), 7.0, 5.0, 6.0)]
    assert compared == [5]
    shorter = timeseries.priced_gaps(bronze(spark, rows), 0.5).collect()
    assert sorted(r["gap_hours"] for r in shorter) == [1, 1, 1, 4, 6, 7]
