"""Merged per-asset moments equal the moments of the union of the facts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from coinmill.operators import moments as M
from coinmill.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merge_equals_union(spark, data_root, scale):
    facts = read_table(spark, f"{data_root}/{scale}", "fact_market")
    left = facts.where(F.col("id") % 3 == 0)
    right = facts.where(F.col("id") % 3 != 0)
    merged = {r["dim_id"]: r for r in M.merge_moments(
        M.fact_moments(left), M.fact_moments(right)).collect()}
    whole = {r["dim_id"]: r for r in M.fact_moments(facts).collect()}
    assert merged.keys() == whole.keys()
    for key, w in whole.items():
        m = merged[key]
        for c in ["n_p", "n_v", "n_c", "min_p", "max_p"]:
            assert m[c] == w[c]
        for c in ["mean_p", "mean_v", "mean_c", "m2_p"]:
            if w[c] is None or (isinstance(w[c], float) and math.isnan(w[c])):
                assert m[c] is None or math.isnan(m[c])
            else:
                assert m[c] == pytest.approx(w[c], rel=1e-9, abs=1e-9)
        assert m["latest"]["id"] == w["latest"]["id"]
