"""Cleaning rules on hand-built rows: order of dedupe and range check, NaN,
nulls and repeated quotes."""

from __future__ import annotations

from pyspark.sql import functions as F

from coinmill.operators import cleaning
from rows import bronze, bronze_row


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_zero_negative_and_null_measures_are_dropped(spark):
    rows = [bronze_row(1, "a"), bronze_row(2, "b", price=0), bronze_row(3, "c", price=-1),
            bronze_row(4, "d", price=None), bronze_row(5, "e", rank=0),
            bronze_row(6, "f", market_cap=None), bronze_row(7, "g", volume=0),
            bronze_row(8, "h", high=-1), bronze_row(9, "i", low=0)]
    assert ids(cleaning.clean_snapshots(bronze(spark, rows))) == [1]


def test_unchecked_columns_do_not_matter(spark):
    rows = [bronze_row(1, "a", change=-5, ath=None), bronze_row(2, "b", low=120, high=90),
            bronze_row(3, "c", change=None, change_pct=None)]
    out = cleaning.clean_snapshots(bronze(spark, rows))
    assert ids(out) == [1, 2, 3]
    nulls = out.where("id = 3").first()
    assert nulls["price_change_24h"] is None and nulls["price_change_percentage_24h"] is None


def test_invalid_first_copy_hides_valid_second(spark):
    rows = [bronze_row(2, "b", price=-5), bronze_row(3, "b", price=5)]
    assert ids(cleaning.clean_snapshots(bronze(spark, rows))) == []
    assert ids(cleaning.filter_positive_ranges(bronze(spark, rows))) == [3]


def test_lowest_id_wins_regardless_of_storage_order(spark):
    rows = [bronze_row(9, "a", price=9), bronze_row(4, "a", price=4), bronze_row(7, "a", price=7)]
    df = bronze(spark, rows).repartition(3)
    assert ids(cleaning.dedupe_snapshots(df)) == [4]


def test_same_quote_in_two_batches_is_kept_twice(spark):
    rows = [bronze_row(1, "a", batch=1, updated=bronze_row(0)[14]),
            bronze_row(2, "a", batch=2, updated=bronze_row(0)[14])]
    assert ids(cleaning.clean_snapshots(bronze(spark, rows))) == [1, 2]


def test_null_coin_ids_of_one_batch_form_one_group(spark):
    rows = [bronze_row(1, None, batch=1), bronze_row(2, None, batch=1),
            bronze_row(3, None, batch=2)]
    assert ids(cleaning.dedupe_snapshots(bronze(spark, rows))) == [1, 3]


def test_nan_is_rejected_after_the_cast(spark):
    df = cleaning.cast_measures(bronze(spark, [bronze_row(1, "a"), bronze_row(2, "b")]))
    df = df.withColumn("current_price",
                       F.when(df["id"] == 2, float("nan")).otherwise(df["current_price"]))
    assert ids(cleaning.filter_positive_ranges(df)) == [1]


def test_cleaning_is_idempotent_and_keeps_empty_input_empty(spark):
    rows = [bronze_row(i, c, batch=b, price=p) for i, (c, b, p) in enumerate(
        [("a", 1, 10), ("a", 1, -1), ("b", 1, 3), ("b", 2, 0), ("c", 2, 7)], start=1)]
    once = cleaning.clean_snapshots(bronze(spark, rows))
    twice = cleaning.clean_snapshots(once.select(*bronze(spark, rows).columns).withColumns(
        {c: once[c].cast("decimal(38,18)") for c in cleaning.CAST_MEASURES}))
    assert ids(once) == ids(twice) == [1, 3, 5]
    assert cleaning.clean_snapshots(bronze(spark, [])).count() == 0
