"""Three runs, one after each batch, in both fact modes: renames, a NULL
time winning the overview, an asset that never gets a valid row, and the
re-append weighting of the legacy replay."""

from __future__ import annotations

import pytest

from coinmill.plans import runs
from coinmill.plans.warehouse import Warehouse
from coinmill.session import fresh_folder
from rows import bronze, bronze_row, day

GOLDEN = [
    # id, batch, coin, name, price, last_updated
    (1, 1, "a", "Alpha", 100, day(1)),
    (2, 1, "b", "Beta", -5, day(1)),
    (3, 1, "b", "Beta", 5, day(1)),
    (4, 2, "a", "Alpha", 110, day(2)),
    (5, 2, "c", "Gamma", 7, None),
    (6, 3, "a", "Alpha II", 120, day(3)),
    (7, 3, "c", "Gamma", 9, day(3)),
    (8, 3, "d", "Delta", 2, day(3)),
]

EXPECTED = {
    "incremental": {"a": ("Alpha II", 120, 110, 100, 120, 10.0),
                    "c": ("Gamma", 7, 8, 7, 9, 1.414214),
                    "d": ("Delta", 2, 2, 2, 2, None)},
    "reappend": {"a": ("Alpha II", 120, 106.666667, 100, 120, 8.164966),
                 "c": ("Gamma", 7, 7.666667, 7, 9, 1.154701),
                 "d": ("Delta", 2, 2, 2, 2, None)},
}


def _rows(batches):
    out = []
    for id_, batch, coin, name, price, updated in GOLDEN:
        if batch in batches:
            row = list(bronze_row(id_, coin, price=price, batch=batch, name=name))
            row[14] = updated
            out.append(tuple(row))
    return out


def test_late_bronze_rows_are_loaded(spark):
    wh = Warehouse(spark, fresh_folder(spark, "late"))
    early = [bronze_row(1, "a", price=100), bronze_row(10, "b", price=5)]
    runs.refresh(wh, bronze(spark, early), "2024-02-01 00:00:00")
    # A backfill lands below ids that an earlier run has seen.
    runs.refresh(wh, bronze(spark, [*early, bronze_row(5, "c", price=7, batch=2)]),
                 "2024-02-02 00:00:00")
    assert sorted(r["bronze_id"] for r in wh.facts().collect()) == [1, 5, 10]
    assert {r["coin_id"] for r in wh.overview().collect()} == {"a", "b", "c"}
    assert {r["coin_id"] for r in wh.statistics().collect()} == {"a", "b", "c"}


@pytest.mark.parametrize("mode", ["incremental", "reappend"])
def test_three_runs(spark, mode):
    wh = Warehouse(spark, fresh_folder(spark, f"golden-{mode}"))
    for k in (1, 2, 3):
        runs.refresh(wh, bronze(spark, _rows(range(1, k + 1))), f"2024-01-0{k} 23:00:00",
                     mode=mode)
    n_facts = wh.facts().count()
    assert n_facts == (6 if mode == "incremental" else 10)
    overview = {r["coin_id"]: r for r in wh.overview().collect()}
    stats = {r["coin_id"]: r for r in wh.statistics().collect()}
    assert set(overview) == set(stats) == {"a", "c", "d"}
    for coin, (name, ov_price, avg, low, high, vol) in EXPECTED[mode].items():
        assert overview[coin]["name_"] == name == stats[coin]["name_"]
        assert overview[coin]["current_prices"] == ov_price
        assert stats[coin]["average_price"] == pytest.approx(avg, abs=1e-6)
        assert stats[coin]["lowest_price"] == low and stats[coin]["highest_price"] == high
        if vol is None:
            assert stats[coin]["price_volatility"] is None
        else:
            assert stats[coin]["price_volatility"] == pytest.approx(vol, abs=1e-6)
    assert {r["refresh_time"].day for r in overview.values()} == {3}


def test_dimension_keys_never_change(spark):
    wh = Warehouse(spark, fresh_folder(spark, "golden-keys"))
    seen = {}
    for k in (1, 2, 3):
        runs.refresh(wh, bronze(spark, _rows(range(1, k + 1))), f"2024-01-0{k} 23:00:00")
        for r in wh.dim().collect():
            assert seen.setdefault(r["coin_id"], r["id"]) == r["id"]
    assert sorted(seen) == ["a", "c", "d"]


def test_rerun_without_new_bronze_changes_only_refresh_time(spark):
    wh = Warehouse(spark, fresh_folder(spark, "golden-rerun"))
    data = bronze(spark, _rows({1, 2, 3}))
    runs.refresh(wh, data, "2024-01-03 23:00:00")
    first = sorted(tuple(r)[:-1] for r in wh.overview().collect())
    facts_before = wh.facts().count()
    runs.refresh(wh, data, "2024-01-04 23:00:00")
    assert sorted(tuple(r)[:-1] for r in wh.overview().collect()) == first
    assert wh.facts().count() == facts_before


def test_failed_run_publishes_nothing(spark):
    wh = Warehouse(spark, fresh_folder(spark, "golden-fail"))
    runs.refresh(wh, bronze(spark, _rows({1})), "2024-01-01 23:00:00")
    before = sorted(tuple(r) for r in wh.overview().collect())
    latest = wh.latest()["run_id"]
    # A dimension with one coin_id under two keys makes the statistics upsert
    # fail: the staged run must stay invisible.
    dup = spark.createDataFrame([(1, "a", "aa", "A"), (2, "a", "aa", "A2")],
                                "id bigint, coin_id string, symbol string, name_ string")
    facts = spark.createDataFrame(
        [(10, 1, 1.0, 1.0, 1, 1.0, None, None, None, None, None, None, None, None, 1, 1),
         (11, 2, 2.0, 1.0, 1, 1.0, None, None, None, None, None, None, None, None, 2, 1)],
        wh.facts().schema)
    verdict = runs.stage_and_publish(wh, dup, facts, "2024-01-02 23:00:00").collect()
    assert not verdict[0]["published"]
    assert wh.latest()["run_id"] == latest
    assert sorted(tuple(r) for r in wh.overview().collect()) == before
    next_id = wh.begin("probe")
    assert next_id > latest + 1


def test_runs_batch_by_batch_equal_a_rebuild(spark, small_dir):
    from pyspark.sql import functions as F

    from coinmill.sources.tables import read_table

    raw = read_table(spark, small_dir, "market_raw")
    times = sorted(r[0] for r in raw.select("ingestion_time").distinct().collect())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3], times[-1]]
    wh = Warehouse(spark, fresh_folder(spark, "batchwise"))
    for cut in cuts:
        runs.refresh(wh, raw.where(F.col("ingestion_time") <= F.lit(cut)), str(cut))
    whole = Warehouse(spark, fresh_folder(spark, "rebuilt"))
    runs.rebuild(whole, raw, str(cuts[-1]))
    got = {r["coin_id"]: r for r in wh.statistics().collect()}
    want = {r["coin_id"]: r for r in whole.statistics().collect()}
    assert got.keys() == want.keys()
    for coin, w in want.items():
        g = got[coin]
        assert (g["symbol"], g["name_"]) == (w["symbol"], w["name_"])
        for c in ["average_price", "average_volume", "highest_price", "lowest_price",
                  "average_market_cap", "price_volatility"]:
            assert (g[c] is None) == (w[c] is None)
            if w[c] is not None:
                assert g[c] == pytest.approx(w[c], rel=1e-9)
    assert wh.facts().count() == whole.facts().count()
