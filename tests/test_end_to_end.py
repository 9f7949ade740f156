"""Recorded pages to published gold, as the README runs it."""

from __future__ import annotations

from pyspark.sql import functions as F

from coinmill.operators import cleaning
from coinmill.plans import landing, runs
from coinmill.plans.warehouse import Warehouse
from coinmill.session import fresh_folder
from coinmill.sources.tables import read_table


def test_pages_to_gold(spark, small_dir):
    pages = read_table(spark, small_dir, "quote_pages")
    wh = Warehouse(spark, fresh_folder(spark, "end-to-end"))
    landing.land(wh, pages)
    bronze = wh.bronze()
    runs.refresh(wh, bronze, "2026-02-01 00:00:00")

    cleaned = cleaning.with_identity(cleaning.clean_snapshots(bronze))
    assert wh.facts().count() == cleaned.count()
    coins = {r[0] for r in cleaned.select("coin_id").distinct().collect()}
    overview = {r["coin_id"]: r for r in wh.overview().collect()}
    assert set(overview) == coins
    latest = cleaned.groupBy("coin_id").agg(F.max_by("current_price", F.struct(
        F.col("last_updated").isNull(), "last_updated", "id")).alias("p"))
    for r in latest.collect():
        assert overview[r["coin_id"]]["current_prices"] == r["p"]

    # Landing the same pages again and refreshing changes nothing but the stamp.
    landing.land(wh, pages)
    before = sorted(tuple(r)[:-1] for r in wh.statistics().collect())
    runs.refresh(wh, wh.bronze(), "2026-02-02 00:00:00")
    assert sorted(tuple(r)[:-1] for r in wh.statistics().collect()) == before
    assert {r["refresh_time"].day for r in wh.statistics().collect()} == {2}
