"""Table constraints as queries.

Parquet tables enforce no keys or NOT NULL, so the constraints of the silver
and gold tables are checked by jobs that return every violation.  Each check is
one scan (plus one aggregation for keys), never a row-by-row probe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinmill.operators.distribution import bounded_broadcast

# Columns each table requires, and the column that identifies a row in reports.
REQUIRED_COLUMNS = {
    "asset_dim": (["id", "coin_id", "symbol", "name_"], "id"),
    "fact_market": (["id", "dim_id", "prices", "total_volume"], "id"),
    "overview_prior": (["coin_id", "symbol", "name_"], "coin_id"),
    "statistics_prior": (["coin_id", "symbol", "name_"], "coin_id"),
}

# Key columns that must hold each value at most once.
UNIQUE_KEYS = [
    ("asset_dim", "id"),
    ("asset_dim", "coin_id"),
    ("fact_market", "id"),
    ("overview_prior", "coin_id"),
    ("statistics_prior", "coin_id"),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_violations(table_name: str, df: DataFrame, required: list[str],
                    row_key: str) -> DataFrame:
    """One row per (row, required column) holding null.  NaN is not null."""
    flagged = df.select(
        F.col(row_key).cast("string").alias("row_key"),
        F.explode(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
        ).alias("column_name"),
    ).where(F.col("column_name").isNotNull())
    return flagged.select(F.lit(table_name).alias("table_name"), "column_name", "row_key")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        required, key = REQUIRED_COLUMNS[name]
        parts.append(null_violations(name, df, required, key))
    return _union_all(parts)


def key_violations(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` held by two or more rows (nulls are not reported)."""
    counted = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
    return counted.select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("column_name"),
        F.col(key).cast("string").alias("key_value"), "n_rows",
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    return _union_all([key_violations(t, tables[t], k) for t, k in UNIQUE_KEYS if t in tables])


def check_foreign_key(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts whose dim_id matches no dimension id; a null dim_id counts too."""
    keys = bounded_broadcast(dim.select(F.col("id").alias("_dk")).distinct())
    return fact.join(keys, fact["dim_id"] == keys["_dk"], "left_anti").select(
        "id", "dim_id", "bronze_id")


def staged_run_audit(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Violation counts of a staged run: not_null, unique, foreign_key.

    ``unique`` counts rows that share a key value with another row of the
    same table (a pair counts 2; a row breaking both dimension keys counts
    once).  ``published`` is true exactly when all three counts are 0.
    """
    dim_nulls = dim.where(
        F.col("id").isNull() | F.col("coin_id").isNull() | F.col("symbol").isNull()
        | F.col("name_").isNull()
    ).select(F.lit(1).alias("one"))
    fact_nulls = fact.where(
        F.col("id").isNull() | F.col("dim_id").isNull() | F.col("prices").isNull()
        | F.col("total_volume").isNull()
    ).select(F.lit(1).alias("one"))
    not_null = dim_nulls.unionByName(fact_nulls).agg(F.count(F.lit(1)).alias("violations"))

    by_id = Window.partitionBy("id")
    by_coin = Window.partitionBy("coin_id")
    dim_flags = dim.select(
        F.when(F.col("id").isNotNull(), F.count(F.lit(1)).over(by_id)).alias("n_id"),
        F.when(F.col("coin_id").isNotNull(), F.count(F.lit(1)).over(by_coin)).alias("n_coin"),
    ).where((F.col("n_id") > 1) | (F.col("n_coin") > 1))
    fact_dupes = (
        fact.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
    )
    dim_dupes = dim_flags.agg(F.count(F.lit(1)).alias("v"))
    unique = dim_dupes.unionByName(fact_dupes).agg(F.sum("v").cast("long").alias("violations"))

    foreign = check_foreign_key(fact, dim).agg(F.count(F.lit(1)).alias("violations"))

    counts = (
        not_null.select(F.lit("not_null").alias("check_name"), "violations")
        .unionByName(unique.select(F.lit("unique").alias("check_name"), "violations"))
        .unionByName(foreign.select(F.lit("foreign_key").alias("check_name"), "violations"))
    )
    return counts
