"""The second source, salvaged pages, fetched pages and checks across layers.

Every page, quote and price below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coinmill import schemas
from coinmill.functions.time import micros_between, seconds_between
from coinmill.operators import layers
from coinmill.plans import landing, runs
from coinmill.plans.warehouse import Warehouse
from coinmill.session import fresh_folder
from coinmill.sources import feed, payload
from rows import bronze, bronze_row, day
from test_payload_edges import page, pages_df, quote

NOON = dt.datetime(2024, 1, 1, 12, 0, 0)


def feed_quote(**over):
    return {"slug": "a", "ticker": "AAA", "title": "Alpha", "priceUsd": "12.5", "cap": 1e9,
            "rank": 3, "volume24h": 5e6, "high": 13, "low": 12, "updated": 1704103200123} | over


def feed_df(spark, bodies):
    return spark.createDataFrame(
        [(i, NOON + dt.timedelta(minutes=i), 200, b if isinstance(b, str) else json.dumps(b))
         for i, b in enumerate(bodies, start=1)], schemas.FEED_PAGES)


def test_feed_lands_behind_the_first_source(spark, tmp_path):
    bronze(spark, [bronze_row(41)]).write.parquet(f"{tmp_path}/market_raw.parquet")
    wh = Warehouse(spark, fresh_folder(spark, "feed-test"), bronze_dir=str(tmp_path))
    old = feed_quote(price=7, cap=None)
    del old["priceUsd"], old["rank"]
    pages = feed_df(spark, [
        [feed_quote(price="not used"), old], [feed_quote(priceUsd=None, price=7)],
        [feed_quote(priceUsd="n/a")], [feed_quote(updated="2024-01-01")], [feed_quote(), 5],
        '[{"slug": "a"}] tail', [], [feed_quote(title="N" * 51)], [feed_quote(updated=1.5)]])
    landed = {(r["page_id"], r["position"]): r for r in landing.land_feed(wh, pages).collect()}
    assert set(landed) == {(1, 0), (1, 1), (2, 0)}
    assert [landed[k]["current_price"] for k in sorted(landed)] == [Decimal("12.5"), 7, None]
    assert landed[1, 0]["last_updated"] == dt.datetime(2024, 1, 1, 10, 0, 0, 123000)
    assert landed[1, 1]["market_cap_rank"] is None and landed[1, 0]["ath"] is None
    ids = [landed[k]["id"] for k in sorted(landed)]
    assert ids == sorted(set(ids)) and ids[0] > 41
    assert {r["page_id"]: r["reason"] for r in wh.quarantined_pages().collect()} == {
        3: "bad_value", 4: "bad_value", 5: "not_object", 6: "not_array", 8: "bad_value",
        9: "bad_value"}
    assert landing.land_feed(wh, pages).count() == 0
    assert wh.bronze().count() == 4


def test_good_quotes_of_rejected_pages_are_salvaged_once(spark):
    missing = quote()
    del missing["ath"]
    pages = pages_df(spark, [
        page(1, [quote()]), page(2, [quote(name="N" * 51), quote(id="b"), missing, None]),
        page(3, [missing]), page(4, [quote()], status=500)])
    wh = Warehouse(spark, fresh_folder(spark, "salvage-test"))
    first = {r["id"] for r in landing.land(wh, pages).collect()}
    got = landing.salvage(wh, pages).collect()
    assert [(r["page_id"], r["position"], r["coin_id"]) for r in got] == [(2, 1, "b")]
    assert not first & {r["id"] for r in got}
    assert sorted((r["page_id"], r["position"], r["reason"])
                  for r in wh.rejected_quotes().collect()) == [
        (2, 0, "bad_value"), (2, 2, "missing_key"), (2, 3, "missing_key"), (3, 0, "missing_key")]
    assert landing.salvage(wh, pages).count() == 0 and landing.land(wh, pages).count() == 0
    assert wh.bronze().count() == 2


def test_each_bronze_row_has_one_fate(spark):
    rows = [bronze_row(1, "a"), bronze_row(2, "a"), bronze_row(3, "b", price=0),
            bronze_row(4, None, symbol="x", name="x"), bronze_row(5, "c"), bronze_row(6, "d", batch=2)]
    facts = spark.createDataFrame(
        [(i,) for i in (1, 1, 2, 3, 99, 99)], "bronze_id long")
    got = layers.bronze_fact_reconciliation(bronze(spark, rows), facts).collect()
    assert {str(r["day"]): tuple(r)[1:] for r in got} == {
        "2024-01-01": (5, 1, 1, 1, 1, 1, 2, 1), "2024-01-02": (1, 0, 0, 0, 0, 1, 0, 0),
        "None": (0, 0, 0, 0, 0, 0, 2, 0)}


def test_quotes_meet_the_latest_earlier_snapshot(spark):
    snaps = bronze(spark, [
        bronze_row(1, "a", price=10, batch=1, updated=day(1, 9)),
        bronze_row(2, "a", price=20, batch=2, updated=day(2, 9)),
        bronze_row(3, "a", price=40, batch=3, updated=day(2, 9))])
    offers = [(1, "a", day(1, 8)), (2, "a", day(1, 9)), (3, "a", day(2, 8)), (4, "a", day(2, 9)),
              (5, "a", day(9, 9)), (6, "b", day(3)), (7, None, day(3)), (8, "a", None)]
    quotes = spark.createDataFrame(
        [(p, 0, c, t, Decimal(20)) for p, c, t in offers],
        "page_id long, position int, coin_id string, last_updated timestamp_ntz, "
        "current_price decimal(38,18)")
    got = layers.source_price_comparison(quotes, snaps).orderBy("page_id").collect()
    assert [(r["page_id"], r["snapshot_id"], r["ratio"], r["age_seconds"]) for r in got] == [
        (2, 1, 2.0, 0), (3, 1, 2.0, 23 * 3600), (4, 3, 0.5, 0), (5, 3, 0.5, 7 * 86400)]


def test_gaps_are_filled_once_with_plausible_quotes(spark, tmp_path):
    first = bronze(spark, [
        bronze_row(1, "a", price=10, batch=1), bronze_row(2, "a", price=20, batch=2),
        bronze_row(3, "b", price=10, batch=1), bronze_row(4, "b", price=10, batch=2, updated=day(1, 12))])
    first.write.parquet(f"{tmp_path}/market_raw.parquet")
    wh = Warehouse(spark, fresh_folder(spark, "gaps-test"), bronze_dir=str(tmp_path))

    def at(hour, price, **over):
        return feed_quote(updated=1704103200000 + (hour - 10) * 3_600_000, priceUsd=price) | over

    # One page for each quote, as a batch keeps one quote of an asset.
    quotes = landing.land_feed(wh, feed_df(spark, [[q] for q in [
        at(10, 15), at(11, 1), at(12, 0.9), at(13, 200), at(14, 201), at(34, 15), at(40, 15),
        at(11, 10, slug="b"), at(11, 10, slug="c"), at(20, 15, title=None), at(15, 0)]]))
    runs.rebuild(wh, first, "2024-01-03 00:00:00")
    used = runs.fill_gaps(wh, first, quotes, "2024-01-04 00:00:00")
    assert sorted((r["page_id"], r["coin_id"], r["price"], r["gap_start"], r["gap_end"])
                  for r in used.collect()) == [
        (2, "a", 1.0, day(1), day(2)), (4, "a", 200.0, day(1), day(2))]
    assert {r["coin_id"]: (r["symbol"], r["average_price"]) for r in wh.statistics().collect()} == {
        "a": ("aa", pytest.approx(231 / 4)), "b": ("bb", 10.0)}
    wrong = spark.read.parquet(wh.path("quarantine_rows")).where("current_price IS NOT NULL")
    assert sorted(r["current_price"] for r in wrong.collect()) == [0.9, 201.0]
    assert runs.fill_gaps(wh, first, quotes, "2024-01-05 00:00:00").count() == 0
    runs.catch_up(wh, "2024-01-06 00:00:00")
    assert wh.facts().count() == 6


def test_key_drift_between_readable_days(spark):
    def on(n, page_id, body):
        return (page_id, day(n), 200, json.dumps(body) if not isinstance(body, str) else body)
    pages = spark.createDataFrame([
        on(1, 1, [{"a": 1, "b": None}, {"a": 2}]), on(2, 2, "[broken"), on(2, 3, [7]),
        on(3, 4, [{"a": 1, "B": 1}]), on(4, 5, [{}]), on(4, 5, [{}]), on(5, 6, [{"a": 1}])],
        schemas.FEED_PAGES)
    got = payload.key_drift_daily({"x": pages}).collect()
    assert sorted((r["day"].day, r["key_name"], r["change"], r["prev_day"].day, r["n_elements"])
                  for r in got) == [
        (3, "B", "appeared", 1, 1), (3, "b", "disappeared", 1, 1), (4, "B", "disappeared", 3, 1),
        (4, "a", "disappeared", 3, 1), (5, "a", "appeared", 4, 1)]


def test_facts_follow_the_dimension_row_that_stays(spark, tmp_path):
    wh = Warehouse(spark, fresh_folder(spark, "repoint-test"))
    runs.refresh(wh, bronze(spark, [bronze_row(1, "a", price=10), bronze_row(2, "b")]),
                 "2024-01-02 00:00:00")
    dim = wh.dim().unionByName(spark.createDataFrame([(900, "a", "aa", "Old")], schemas.ASSET_DIM))
    facts = wh.facts()
    extra = facts.where("bronze_id = 1").withColumns({
        "id": F.lit(800).cast("long"), "dim_id": F.lit(900).cast("long"),
        "bronze_id": F.lit(500).cast("long"), "prices": F.lit(30.0)})
    for name, table in {"asset_dim": dim, "fact_market": facts.unionByName(extra),
                        "overview_prior": wh.overview(), "statistics_prior": wh.statistics()}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    seeded = Warehouse(spark, fresh_folder(spark, "repoint-seeded"), seed_dir=str(tmp_path))
    runs.normalize_facts(seeded, "2024-01-03 00:00:00")
    assert seeded.dim().count() == 3
    for _ in range(2):
        mean = seeded.statistics().where("coin_id = 'a'").first()["average_price"]
        assert mean == pytest.approx(20.0)
        runs.refresh(seeded, bronze(spark, [bronze_row(1, "a", price=10), bronze_row(2, "b")]),
                     "2024-01-04 00:00:00")
        assert seeded.dim().count() == 2 and seeded.facts().count() == 3
    assert seeded.facts().where("dim_id = 900").count() == 0


def test_time_differences_ignore_the_session_zone(spark):
    times = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 2, 30))],
        "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = times.select(seconds_between(F.col("a"), F.col("b")),
                           micros_between(F.col("b"), F.col("a"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == (3600, -3_600_000_000)


def test_feed_bodies_are_parsed_once(spark):
    # Made-up quotes: the second page has a faulty price, the third no object.
    pages = feed_df(spark, [[feed_quote(), feed_quote(slug=None)], [feed_quote(priceUsd="x")], [None]])
    quotes = feed.quotes(pages).where("coin_id IS NOT NULL AND current_price > 0")
    assert [(r["page_id"], r["position"]) for r in quotes.collect()] == [(1, 0)]
    plan = quotes._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
