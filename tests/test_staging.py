"""Staged folders live as long as something reads them."""

from __future__ import annotations

import gc
import time
from pathlib import Path

from coinmill import staging
from coinmill.operators.distribution import with_sequence
from coinmill.session import checkpoint_root


def _folders(spark):
    return {p for p in Path(checkpoint_root(spark).removeprefix("file:")).glob("*-*") if p.is_dir()}


def _collected(spark, expected):
    """Removal follows both garbage collectors, which may need a few turns."""
    for _ in range(40):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.1)
        staging.remove_unused(spark)
        if _folders(spark) <= expected:
            return True
    return False


def test_folders_go_when_no_result_reads_them(spark):
    _collected(spark, set())
    before = _folders(spark)
    # Only the derived table is kept; it still needs the folder.
    derived = staging.Scratch(spark, "kept").save(spark.range(10)).where("id > 3").selectExpr("id + 1 AS n")
    assert not _collected(spark, before)
    assert derived.count() == 6
    del derived
    assert _collected(spark, before)


def test_repeated_calls_leave_no_files(spark):
    _collected(spark, set())
    before = _folders(spark)
    for _ in range(3):
        assert with_sequence(spark.range(100), ["id"], "n").where("n = id + 1").count() == 100
    assert _collected(spark, before)
