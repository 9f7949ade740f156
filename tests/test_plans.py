"""Plan shape of the core jobs: no Python in the plan, no single-task
exchange over bronze or facts, the dimension broadcast and scans pruned."""

from __future__ import annotations

import pytest

from coinmill import jobs

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]

# Jobs whose plans must hold no single-partition exchange at all.
DISTRIBUTED = [
    "clean_snapshots", "dedupe_snapshots", "star_join", "market_overview", "market_statistics",
    "upsert_overview", "upsert_statistics", "check_not_null", "check_unique",
    "check_foreign_key", "price_returns", "moving_average_price", "daily_asof_prices",
    "asset_dimension_history", "hourly_price_bars", "daily_asset_statistics", "rank_changes",
    "coverage_gaps", "daily_total_market_cap", "decode_payload", "check_column_domains",
    "quarantine_rejected_pages", "repeated_fact_loads", "compact_repeated_facts",
]


def _plan(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", DISTRIBUTED)
def test_no_python_and_no_single_task_exchange(spark, small_dir, name):
    plan = _plan(spark, small_dir, name)
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan


def test_statistics_scan_is_pruned_and_dimension_broadcast(spark, small_dir):
    df = jobs.market_statistics(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    schemas = [line.split("ReadSchema: struct<", 1)[1].split(">", 1)[0]
               for line in plan.splitlines() if "ReadSchema: struct<dim_id" in line]
    assert len(schemas) == 1
    columns = {field.split(":")[0] for field in schemas[0].split(",")}
    assert columns == {"dim_id", "prices", "market_cap", "total_volume"}
