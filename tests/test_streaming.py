"""Streams give the batch result whatever the micro-batch boundaries, and
resume from saved progress without loss or repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from coinmill import jobs
from coinmill.operators import cleaning, reports
from coinmill.plans.warehouse import Warehouse
from coinmill.session import fresh_folder
from coinmill.sources import payload
from coinmill.sources.tables import read_table
from coinmill.streaming import landing, silver
from rows import bronze, bronze_row, day


def _parts(df, n_files, key="id"):
    """``df`` cut into ``n_files`` pieces by ranges of ``key``."""
    cut = df.withColumn("_part", F.ntile(n_files).over(Window.orderBy(key)))
    return [cut.where(F.col("_part") == i).drop("_part") for i in range(1, n_files + 1)]


def _split(df, folder, n_files, key="id"):
    for i, part in enumerate(_parts(df, n_files, key), start=1):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_cleaning_stream_equals_batch_with_restarts(spark, small_dir):
    raw = read_table(spark, small_dir, "market_raw")
    src = fresh_folder(spark, "bronze-src")
    root = fresh_folder(spark, "silver")
    # The source grows between runs; each run resumes from the checkpoint
    # and reads one file per micro-batch.
    for i, part in enumerate(_parts(raw, 6), start=1):
        part.coalesce(1).write.parquet(f"{src}/part-{i:03d}")
        if i % 2 == 0:
            silver.run_silver_stream(spark, src, root, max_files_per_trigger=1,
                                     overview=False, hourly=False)
    sink = silver.SilverStream(spark, root)
    expected = cleaning.clean_snapshots(raw)
    assert _rows(sink.cleaned()) == _rows(expected.select(*sink.cleaned().columns))


def test_lower_id_arriving_later_corrects_the_group(spark):
    first = bronze(spark, [bronze_row(5, "a", price=50, batch=1),
                           bronze_row(6, "b", price=60, batch=1)])
    later = bronze(spark, [bronze_row(3, "a", price=-1, batch=1),
                           bronze_row(7, "c", price=70, batch=1)])
    src = fresh_folder(spark, "bronze-late")
    first.coalesce(1).write.parquet(f"{src}/part-001")
    root = fresh_folder(spark, "silver-late")
    silver.run_silver_stream(spark, src, root, max_files_per_trigger=1)
    later.coalesce(1).write.parquet(f"{src}/part-002")
    silver.run_silver_stream(spark, src, root, max_files_per_trigger=1)
    sink = silver.SilverStream(spark, root)
    assert sorted(r["id"] for r in sink.cleaned().collect()) == [6, 7]
    assert sorted(r["coin_id"] for r in sink.overview().collect()) == ["b", "c"]


def test_overview_and_hourly_streams_match_batch(spark, small_dir):
    raw = read_table(spark, small_dir, "market_raw")
    src = fresh_folder(spark, "bronze-src2")
    _split(raw, src, 4)
    root = fresh_folder(spark, "silver2")
    silver.run_silver_stream(spark, src, root, max_files_per_trigger=1)
    sink = silver.SilverStream(spark, root)
    clean = cleaning.clean_snapshots(raw).where("coin_id IS NOT NULL")
    latest = clean.groupBy("coin_id").agg(F.max_by(F.struct(
        "symbol", "name_", "current_price", "market_cap", "market_cap_rank", "total_volume",
        "price_change_percentage_24h", "last_updated", F.col("id").alias("source_id")),
        reports.recency_key()).alias("r")).select("coin_id", "r.*")
    assert _rows(sink.overview()) == _rows(latest)
    hourly = silver.hourly_statistics(silver._hourly_eligible(clean))
    got = {(r["coin_id"], r["window_start"]): r for r in sink.hourly().collect()}
    want = {(r["coin_id"], r["window_start"]): r for r in hourly.collect()}
    assert got.keys() == want.keys()
    for k, r in want.items():
        assert got[k]["n_quotes"] == r["n_quotes"]
        assert got[k]["avg_price"] == pytest.approx(r["avg_price"])
        assert got[k]["open_price"] == r["open_price"] and got[k]["close_price"] == r["close_price"]


def test_landing_stream_lands_each_page_once(spark, small_dir):
    pages = read_table(spark, small_dir, "quote_pages")
    src = fresh_folder(spark, "pages-src")
    _split(pages, src, 3, key="page_id")
    wh = Warehouse(spark, fresh_folder(spark, "stream-wh"))
    landing.run_landing_stream(spark, src, wh, max_files_per_trigger=1)
    # A redelivery of every page in a later file lands nothing more.
    pages.coalesce(1).write.parquet(f"{src}/part-999")
    landing.run_landing_stream(spark, src, wh, max_files_per_trigger=1)
    batch = payload.land_pages(pages)
    cols = [c for c in batch.columns if c != "id"]
    assert _rows(wh.bronze().select(*cols)) == _rows(batch.select(*cols))
    assert wh.bronze().select("id").distinct().count() == batch.count()


def test_invalid_first_copy_arriving_later_leaves_its_window(spark):
    hour = day(1, 11)
    first = bronze(spark, [bronze_row(5, "a", price=50, updated=hour),
                           bronze_row(6, "b", price=60, updated=hour)])
    later = bronze(spark, [bronze_row(3, "a", price=-1, updated=hour),
                           bronze_row(4, "b", price=40, updated=hour)])
    src, root = fresh_folder(spark, "bronze-windows"), fresh_folder(spark, "silver-windows")
    for i, part in enumerate([first, later], start=1):
        part.coalesce(1).write.parquet(f"{src}/part-{i}")
        silver.run_silver_stream(spark, src, root)
    sink = silver.SilverStream(spark, root)
    assert _rows(sink.hourly()) == [("b", hour, 1, 40.0, 40.0, 40.0, 40.0, 40.0)]
    assert [r["id"] for r in sink.cleaned().collect()] == [4]
    assert [(r["coin_id"], r["source_id"]) for r in sink.overview().collect()] == [("b", 4)]


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path):
    for name in ("market_raw", "quote_pages"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    cleaned = jobs.stream_clean_snapshots(spark, str(tmp_path))
    expected = jobs.clean_snapshots(spark, small_dir).select(*cleaned.columns)
    assert expected.count() and _rows(cleaned) == _rows(expected)
    landed = jobs.stream_pages_to_bronze(spark, str(tmp_path)).count()
    assert landed == jobs.land_pages_to_bronze(spark, small_dir).count() > 0


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_a_repeated_micro_batch_leaves_the_right_overview(spark, monkeypatch, adaptive):
    """The second micro-batch stops after each of its writes in turn and is then repeated."""
    first = bronze(spark, [bronze_row(5, "a", price=50), bronze_row(6, "b", price=60)])
    # One asset is corrected, one gets a newer quote and one is new.
    second = bronze(spark, [bronze_row(3, "a", price=-1), bronze_row(7, "b", price=70, batch=2),
                            bronze_row(8, "c", price=80, batch=2)])
    written = []
    write = DataFrameWriter.parquet

    def parquet(self, path, *args, **options):
        write(self, path, *args, **options)
        written.append(path)
        if len(written) == stop_after:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        for step in range(1, 6):
            stop_after = None
            sink = silver.SilverStream(spark, fresh_folder(spark, "repeat"), hourly=False)
            sink.process(first, 0)
            written.clear()
            stop_after = step
            with pytest.raises(RuntimeError, match="stopped for the test"):
                sink.process(second, 1)
            stop_after = None
            written.clear()
            sink.process(second, 1)
            assert len(written) == 5
            assert {(r["coin_id"], r["source_id"]) for r in sink.overview().collect()} == {
                ("b", 7), ("c", 8)}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
