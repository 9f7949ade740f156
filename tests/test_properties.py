"""Property tests: cleaning equals a plain-Python rule on random rows, under
any partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from coinmill import schemas
from coinmill.operators import cleaning

CHECKED = [4, 5, 6, 7, 8, 9]  # positions of the six checked measures

measure = st.one_of(st.none(), st.sampled_from([Decimal("-1"), Decimal("0"), Decimal("0.5"),
                                                 Decimal("3"), Decimal("1E-7")]))
rank = st.one_of(st.none(), st.sampled_from([0, 1, 2, 40]))
row = st.tuples(
    st.sampled_from(["a", "b", "B", "a ", None]),   # coin_id, case and spaces matter
    st.integers(min_value=1, max_value=3),          # batch
    measure, measure, rank, measure, measure, measure,
)


def _bronze_rows(draw_rows):
    rows = []
    for i, (coin, batch, price, cap, rk, vol, hi, lo) in enumerate(draw_rows, start=1):
        rows.append((i * 7 % 101 + i * 1000, coin, "s", "n", price, cap, rk, vol, hi, lo,
                     None, None, None, None, dt.datetime(2024, 1, 1),
                     dt.datetime(2024, 1, batch)))
    return rows


def _expected(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r[0]):
        first.setdefault((r[1], r[15]), r)
    keep = []
    for r in first.values():
        if all(r[c] is not None and r[c] > 0 for c in CHECKED):
            keep.append(r[0])
    return sorted(keep)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25), st.integers(min_value=1, max_value=5))
def test_cleaning_matches_the_rule(spark, drawn, parts):
    rows = _bronze_rows(drawn)
    df = spark.createDataFrame(rows, schemas.MARKET_RAW).repartition(parts)
    got = sorted(r["id"] for r in cleaning.clean_snapshots(df).select("id").collect())
    assert got == _expected(rows)
