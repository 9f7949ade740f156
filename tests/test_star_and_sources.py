"""Dimension upsert laws, the incremental-load law, the JDBC round trip and the
page data source."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from coinmill.operators import cleaning, star
from coinmill.sources.tables import read_table
from coinmill.session import fresh_folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_dimension_is_idempotent_and_keeps_keys(spark, small_dir):
    dim = read_table(spark, small_dir, "asset_dim")
    cleaned = cleaning.clean_snapshots(read_table(spark, small_dir, "market_raw"))
    once = star.upsert_dimension(dim, cleaned)
    twice = star.upsert_dimension(once, cleaned)
    assert _rows(once) == _rows(twice)
    kept = star.current_dimension(dim).select("coin_id", "id")
    joined = kept.join(once.select("coin_id", F.col("id").alias("new_id")), "coin_id")
    assert joined.where("id <> new_id").count() == 0
    assert once.select("coin_id").distinct().count() == once.count()
    top = dim.agg(F.max("id")).first()[0]
    new = once.join(kept, "coin_id", "left_anti")
    assert new.where(F.col("id") <= top).count() == 0


def test_incremental_load_then_rerun_loads_nothing(spark, small_dir):
    facts = read_table(spark, small_dir, "fact_market")
    dim = read_table(spark, small_dir, "asset_dim")
    cleaned = cleaning.with_identity(cleaning.clean_snapshots(
        read_table(spark, small_dir, "market_raw")))
    new_dim = star.upsert_dimension(dim, cleaned)
    top = facts.agg(F.max("id")).first()[0]
    added = star.facts_from_cleaned(star.unloaded_rows(cleaned, facts), new_dim,
                                    "2026-01-01 00:00:00", 99, top)
    assert added.count() > 0
    assert added.join(facts, "id", "left_semi").count() == 0
    both = facts.unionByName(added)
    assert star.unloaded_rows(cleaned, both).count() == 0


def test_create_tables_declares_empty_typed_tables(spark):
    from coinmill.schemas import ASSET_DIM
    from coinmill.sources.tables import create_tables

    names = create_tables(spark, fresh_folder(spark, "declared"))
    assert names == ["bronze", "dim_asset", "fact_market", "market_overview",
                     "market_statistics"]
    assert spark.table("dim_asset").schema == ASSET_DIM
    assert all(spark.table(n).count() == 0 for n in names)
    for n in names:
        spark.sql(f"DROP TABLE {n}")


def test_a_run_over_empty_bronze_still_refreshes_gold(spark, small_dir):
    from coinmill.plans import runs
    from coinmill.plans.warehouse import Warehouse

    wh = Warehouse(spark, fresh_folder(spark, "empty-run"), seed_dir=small_dir)
    empty = read_table(spark, small_dir, "market_raw").limit(0)
    runs.refresh(wh, empty, "2030-01-01 00:00:00")
    prior = read_table(spark, small_dir, "overview_prior")
    overview = wh.overview()
    assert overview.count() >= prior.count()
    assert {r["refresh_time"].year for r in overview.collect()} == {2030}
    assert wh.facts().count() == read_table(spark, small_dir, "fact_market").count()


def test_shared_symbols_fold_case_and_spaces(spark):
    from coinmill.operators import facts

    # Made-up dimension rows: one ticker under three assets, a repeated coin_id,
    # a null symbol and a ticker used once.
    rows = [(1, "bitcoin", " BTC", "Bitcoin"), (2, "bitcoin-cash", "btc ", "Bitcoin Cash"),
            (3, "wrapped", "Btc", "Wrapped"), (4, "bitcoin", "BTC", "Bitcoin again"),
            (5, "eth", None, "Ether"), (6, "sol", "sol", "Sol")]
    dim = spark.createDataFrame(rows, "id bigint, coin_id string, symbol string, name_ string")
    got = [tuple(r) for r in facts.shared_symbols(dim).collect()]
    assert got == [("btc", 3, ["bitcoin", "bitcoin-cash", "wrapped"])]
