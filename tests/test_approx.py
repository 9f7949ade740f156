"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from coinmill.operators import cleaning, timeseries
from coinmill.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "market_raw")


def test_distinct_assets_per_day(raw):
    pdf = raw.where("coin_id IS NOT NULL").select("coin_id", "ingestion_time").toPandas()
    exact = pdf.groupby(pdf["ingestion_time"].dt.date)["coin_id"].nunique()
    got = {r["day"]: r["approx_assets"]
           for r in timeseries.approx_distinct_assets_daily(raw).collect()}
    assert set(got) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(2, 0.05 * n)


def test_price_quantiles_are_values_near_the_exact_positions(raw):
    snaps = cleaning.clean_snapshots(raw).where("coin_id IS NOT NULL")
    prices = snaps.select("coin_id", "current_price").toPandas()
    got = {r["coin_id"]: r for r in timeseries.approx_price_quantiles(raw).collect()}
    for coin, group in prices.groupby("coin_id"):
        values = sorted(group["current_price"])
        n = len(values)
        assert got[coin]["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            allowed = set(values[max(0, target - 1 - slack): min(n, target + slack)])
            assert got[coin][col] in allowed


def test_top_quoted_assets(raw):
    pdf = raw.where("coin_id IS NOT NULL").select("coin_id").toPandas()
    counts = pdf["coin_id"].value_counts()
    total = len(pdf)
    kth = counts.iloc[19] if len(counts) >= 20 else 0
    got = {r["coin_id"]: r["est_rows"] for r in timeseries.approx_top_quoted_assets(raw).collect()}
    assert len(got) == min(20, len(counts))
    for coin, est in got.items():
        assert abs(est - counts[coin]) <= 0.001 * total
        assert counts[coin] >= kth - 0.002 * total
    for coin, n in counts.items():
        if n > kth + 0.002 * total:
            assert coin in got
