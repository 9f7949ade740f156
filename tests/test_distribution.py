"""The skew-safe helpers equal their single-window counterparts, with one key
holding most rows and the data split over many partitions."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from coinmill.functions.time import hour_bucket
from coinmill.operators.distribution import exact_medians, previous_row, rank_within_groups, with_sequence
from coinmill.operators.timeseries import moving_average_price
from rows import bronze, bronze_row


def _skewed(spark, n=3000):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 else f"k{i % 7}"
        # repeated times make ties that only the id breaks
        rows.append((i, key, base + dt.timedelta(minutes=37 * (i // 2)), float(i % 11)))
    return spark.createDataFrame(rows, "id long, key string, t timestamp_ntz, v double").repartition(7)


def test_sequence_is_dense_and_ordered(spark):
    df = _skewed(spark)
    got = with_sequence(df, ["t", "id"], "seq").select("id", "seq").collect()
    want = df.withColumn("seq", F.row_number().over(Window.orderBy("t", "id"))).select(
        "id", "seq").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_rank_within_groups_matches_row_number(spark):
    df = _skewed(spark)
    got = rank_within_groups(df, ["key"], [F.col("t").desc(), F.col("id").desc()], "r")
    want = df.withColumn("r", F.row_number().over(
        Window.partitionBy("key").orderBy(F.col("t").desc(), F.col("id").desc())))
    assert sorted(map(tuple, got.select("id", "r").collect())) == sorted(
        map(tuple, want.select("id", "r").collect()))


def test_previous_row_matches_lag_across_buckets(spark):
    df = _skewed(spark)
    got = previous_row(df, "key", ["t", "id"], ["v"], hour_bucket(F.col("t")), position="pos")
    w = Window.partitionBy("key").orderBy("t", "id")
    want = df.select("id", F.lag("id").over(w).alias("prev_id"), F.lag("v").over(w).alias("prev_v"),
                     F.row_number().over(w).alias("pos"))
    assert sorted(map(tuple, got.select("id", "prev_id", "prev_v", "pos").collect())) == sorted(
        map(tuple, want.collect()))


def test_moving_average_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        coin = "a" if i % 4 else "b"
        row = list(bronze_row(i + 1, coin, price=1 + (i * 7) % 13, batch=1 + i % 28))
        row[14] = base + dt.timedelta(hours=5 * (i // 2))  # pairs share a time
        row[15] = base + dt.timedelta(minutes=i)  # every row its own batch
        rows.append(tuple(row))
    got = {r["id"]: r for r in moving_average_price(bronze(spark, rows)).collect()}
    assert len(got) == len(rows)
    for r in rows:
        id_, coin, t = r[0], r[1], r[14]
        window = [float(x[4]) for x in rows
                  if x[1] == coin and t - dt.timedelta(days=7) < x[14] <= t]
        assert got[id_]["n_in_window"] == len(window)
        assert abs(got[id_]["ma_7d"] - sum(window) / len(window)) < 1e-9


def test_medians_without_gathering_groups(spark):
    rng = random.Random(2)
    groups = {
        "hot": [rng.lognormvariate(0, 5) for _ in range(5_000)],
        "even": [float(i) for i in range(1_000)],
        "half": [1.0] * 500 + [2.0 + i for i in range(500)],  # the middle lies between two values
        "same": [7.0] * 900, "mostly": [3.0] * 700 + [rng.random() for _ in range(300)],
        "two": [1.0, 4.0], "one": [5.0],
    }
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), (None, 2.0)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "key string, price double").repartition(5)
    expected = {k: statistics.median(v) for k, v in groups.items()}
    for most in (20, 100_000):
        got = {r["key"]: r["median"] for r in exact_medians(table, "key", "price", most).collect()}
        assert got == expected
