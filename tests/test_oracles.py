"""Every job with a DuckDB statement beside its code returns the same rows.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from coinmill import jobs
from coinmill.oracles import available, oracle_sql
from oracle import assert_same_rows

NAMES = [n for n in available() if hasattr(jobs, n)]
# Streams and warehouse runs are slower; they run on the smallest scale only.
SLOW = {"stream_clean_snapshots", "stream_latest_overview", "stream_hourly_statistics",
        "stream_pages_to_bronze", "market_refresh_run", "replay_bronze_reappend",
        "rebuild_from_bronze", "restart_incremental_load", "land_pages_to_bronze"}


def test_every_statement_has_a_job():
    assert set(available()) <= {n for n in dir(jobs)}


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert_same_rows(df, small_dir, oracle_sql(name))


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SLOW])
def test_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, odd, oracle_sql(name))
