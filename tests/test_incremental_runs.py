"""Runs that follow new landings, and facts taken back after late copies.

Pages and quotes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from coinmill import schemas
from coinmill.operators import star
from coinmill.plans import landing, runs
from coinmill.plans.warehouse import Warehouse
from coinmill.session import fresh_folder
from rows import bronze, bronze_row


def _page(page_id, day, quotes):
    body = [{"id": coin, "symbol": coin, "name": name, "current_price": price, "market_cap": 9,
             "market_cap_rank": 1, "total_volume": 5, "high_24h": 3, "low_24h": 2,
             "price_change_24h": 1, "price_change_percentage_24h": 1, "ath": 7,
             "ath_date": "2023-01-01T00:00:00Z", "last_updated": f"2024-01-{day:02}T09:00:00Z"}
            for coin, name, price in quotes]
    return (page_id, 1, page_id, dt.datetime(2024, 1, day, 12), 200, json.dumps(body))


LANDINGS = [
    [_page(1, 1, [("a", "Alpha", 10), ("b", "Beta", -1)]), _page(2, 2, [("a", "Alpha", 20)])],
    [_page(3, 3, [("a", "Alpha II", 60), ("c", "Gamma", 5)])],
    # Late pages of the first two batches: copies that earlier ones hide, and a new asset.
    [_page(4, 1, [("a", "Old", 999), ("b", "Beta", 4)]), _page(5, 2, [("d", "Delta", 8)])],
]


def _reports(wh):
    """Both reports without their stamp, by asset."""
    return {table: sorted(tuple(r)[:-1] for r in df.collect())
            for table, df in {"overview": wh.overview(), "statistics": wh.statistics()}.items()}


def test_runs_after_each_landing_equal_a_rebuild(spark):
    wh = Warehouse(spark, fresh_folder(spark, "catch-up"))
    for day, pages in enumerate(LANDINGS, start=1):
        landing.land(wh, spark.createDataFrame(pages, schemas.QUOTE_PAGES))
        touched = {r["ingestion_time"].day for r in wh.touched_bronze(wh.waiting_landings()).collect()}
        assert touched == {p[3].day for p in pages}
        runs.catch_up(wh, f"2024-02-0{day} 00:00:00")
        assert wh.waiting_landings().isEmpty()
    whole = Warehouse(spark, fresh_folder(spark, "whole"))
    runs.rebuild(whole, wh.bronze(), "2024-02-03 00:00:00")
    assert _reports(wh) == _reports(whole)
    assert {r["coin_id"]: r["average_price"] for r in wh.statistics().collect()} == {
        "a": 30, "c": 5, "d": 8}
    # With nothing new, and over everything again, no fact is added.
    facts = wh.facts().count()
    runs.catch_up(wh, "2024-02-04 00:00:00")
    runs.refresh(wh, wh.bronze(), "2024-02-05 00:00:00")
    assert wh.facts().count() == facts
    assert _reports(wh) == _reports(whole)


def test_a_stopped_run_leaves_its_landings_waiting(spark):
    wh = Warehouse(spark, fresh_folder(spark, "stopped"))
    landing.land(wh, spark.createDataFrame(LANDINGS[0], schemas.QUOTE_PAGES))
    stopped = wh.begin("catch_up")
    wh.stage(wh.waiting_landings(), "loaded_landings", stopped)
    assert wh.waiting_landings().count() == 1
    runs.catch_up(wh, "2024-02-01 00:00:00")
    assert wh.facts().count() == 2


@pytest.mark.parametrize("late_price", [50, -5])
def test_facts_of_hidden_quotes_are_taken_back(spark, late_price):
    wh = Warehouse(spark, fresh_folder(spark, "sync"))
    early = [bronze_row(10, "a", price=10), bronze_row(20, "a", price=50, batch=2, name="Newer"),
             bronze_row(21, "b", price=3, batch=2)]
    runs.refresh(wh, bronze(spark, early), "2024-02-01 00:00:00")
    ids = {r["bronze_id"]: r["id"] for r in wh.facts().collect()}
    # A copy with a lower id arrives for the second batch, and a row that was never loaded.
    later = bronze(spark, [*early, bronze_row(15, "a", price=late_price, batch=2, name="Hides"),
                           bronze_row(16, "c", price=1)])
    runs.sync(wh, later, "2024-02-02 00:00:00")
    whole = Warehouse(spark, fresh_folder(spark, "whole"))
    runs.rebuild(whole, later, "2024-02-02 00:00:00")
    assert _reports(wh) == _reports(whole)
    held = {r["bronze_id"]: r["id"] for r in wh.facts().collect()}
    assert held.keys() == ({10, 15, 16, 21} if late_price > 0 else {10, 16, 21})
    assert held[10] == ids[10] and held[21] == ids[21]
    assert len(set(held.values()) | set(ids.values())) == len(held) + 1
    again = runs.sync(wh, later, "2024-02-03 00:00:00")
    assert again.new_facts.isEmpty()
    assert {r["bronze_id"]: r["id"] for r in wh.facts().collect()} == held
    # Later runs go on from there.
    runs.refresh(wh, bronze(spark, [*later.collect(), bronze_row(30, "a", price=9, batch=3)]),
                 "2024-02-04 00:00:00")
    assert wh.facts().count() == len(held) + 1


def test_repeated_and_misdirected_facts_are_corrected(spark):
    wh = Warehouse(spark, fresh_folder(spark, "repeats"))
    rows = bronze(spark, [bronze_row(1, "a", price=10), bronze_row(2, "b", price=5)])
    runs.refresh(wh, rows, "2024-02-01 00:00:00")
    runs.refresh(wh, rows, "2024-02-02 00:00:00", mode="reappend")
    first = {r["bronze_id"]: r["id"] for r in wh.facts().where("load_id = 1").collect()}
    # One fact points to no asset, as some old loads left them.
    runs.rewrite_facts(wh, wh.facts().selectExpr(
        "* EXCEPT (dim_id)", f"IF(id = {first[1]}, 999, dim_id) AS dim_id").select(
        *wh.facts().columns), "2024-02-03 00:00:00", "broken")
    assert wh.facts().count() == 4
    runs.sync(wh, rows, "2024-02-04 00:00:00")
    assert {r["bronze_id"]: r["id"] for r in wh.facts().collect()} == first
    assert star.star_join(wh.facts(), wh.dim()).count() == wh.facts().count() == 2


def test_facts_of_unpublished_runs_are_not_read(spark):
    wh = Warehouse(spark, fresh_folder(spark, "pruned"))
    for n in (1, 2):
        runs.refresh(wh, bronze(spark, [bronze_row(n, "a", batch=n)]), f"2024-02-0{n} 00:00:00")
    stopped = wh.begin("stopped")
    wh.stage(wh.facts(), "fact_market", stopped, key="load_id")
    assert wh.facts().count() == 2
    scan = wh.facts()._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in scan


def test_backfill_can_skip_files_of_other_years(spark, tmp_path, monkeypatch):
    read, refresh = [], runs.refresh

    def noted(wh, rows, *args, **kwargs):
        read.append(rows._jdf.queryExecution().executedPlan().toString())
        return refresh(wh, rows, *args, **kwargs)

    monkeypatch.setattr(runs, "refresh", noted)
    # The late row 3 belongs to the older year, between rows of the newer one.
    landed = {1: 2023, 2: 2024, 3: 2023, 4: 2024}
    bronze(spark, [(*bronze_row(i, "a", batch=i)[:-1], dt.datetime(year, 1, i))
                   for i, year in landed.items()]).write.parquet(f"{tmp_path}/raw")
    wh = Warehouse(spark, fresh_folder(spark, "backfill-test"))
    got = runs.backfill_newest_first(
        wh, spark.read.schema(schemas.MARKET_RAW).parquet(f"{tmp_path}/raw"), "2024-02-01 00:00:00")
    assert sorted((r["bronze_id"], r["run"]) for r in got.collect()) == [(1, 2), (2, 1), (3, 2), (4, 1)]
    assert len(read) == 2 and all("GreaterThanOrEqual(id," in plan for plan in read)
