"""The silver star schema: asset dimension and market fact.

The dimension is small (one row per asset) and is broadcast into the fact side
after a size check, so joining a fact of any size costs no shuffle of the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinmill.operators.cleaning import with_identity
from coinmill.operators.distribution import bounded_broadcast

STAR_COLUMNS = [
    "id", "bronze_id", "dim_id", "coin_id", "symbol", "name_", "prices", "market_cap",
    "market_cap_rank", "total_volume", "price_change_percentage_24h", "last_updated",
    "ingestion_time",
]

FACT_COLUMNS = [
    "id", "dim_id", "prices", "market_cap", "market_cap_rank", "total_volume", "high_24h",
    "low_24h", "price_change_24h", "price_change_percentage_24h", "ath", "ath_date",
    "last_updated", "ingestion_time", "bronze_id", "load_id",
]


def star_join(fact: DataFrame, dim: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Inner join of facts to the dimension on ``fact.dim_id = dim.id``.

    Every snapshot shows under its asset's current identity; a fact whose
    ``dim_id`` matches no dimension row drops out.
    """
    d = bounded_broadcast(
        dim.select(F.col("id").alias("_dim_key"), "coin_id", "symbol", "name_")
    )
    joined = fact.join(d, fact["dim_id"] == d["_dim_key"], "inner").drop("_dim_key")
    return joined.select(*(columns or STAR_COLUMNS))


def current_dimension(dim: DataFrame) -> DataFrame:
    """One row per coin_id: the row with the lowest id wins a repeated coin_id."""
    first = dim.groupBy("coin_id").agg(F.min(F.struct("id", "symbol", "name_")).alias("r"))
    return first.select(F.col("r.id").alias("id"), "coin_id",
                        F.col("r.symbol").alias("symbol"), F.col("r.name_").alias("name_"))


def replaced_keys(dim: DataFrame) -> DataFrame:
    """(dropped_id, kept_id) for each row that ``current_dimension`` leaves out."""
    kept = current_dimension(dim).select("coin_id", F.col("id").alias("kept_id"))
    return dim.join(kept, dim["coin_id"].eqNullSafe(kept["coin_id"])).where(
        F.col("id") != F.col("kept_id")).select(F.col("id").alias("dropped_id"), "kept_id")


def repoint_facts(fact: DataFrame, replaced: DataFrame) -> DataFrame:
    """Facts of dropped dimension rows moved to the row that stays for their asset."""
    moved = fact.join(bounded_broadcast(replaced), F.col("dim_id") == F.col("dropped_id"), "left")
    return moved.withColumn("dim_id", F.coalesce("kept_id", "dim_id")).select(*fact.columns)


def upsert_dimension(dim: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Type-1 upsert of the asset dimension from cleaned snapshots.

    Existing assets keep their key and take the symbol and name of their
    last-landed cleaned row (highest bronze id).  New assets get keys above
    every existing key, in order of their first cleaned row.  Applying it
    twice equals applying it once.
    """
    base = dim.agg(F.max("id")).first()[0] or 0
    latest = (
        with_identity(cleaned)
        .groupBy("coin_id")
        .agg(
            F.max_by(F.struct("symbol", "name_"), "id").alias("latest"),
            F.min("id").alias("first_id"),
        )
    )
    current = current_dimension(dim)
    merged = current.join(latest, "coin_id", "full_outer").select(
        "coin_id",
        F.col("id"),
        F.when(F.col("latest").isNotNull(), F.col("latest.symbol")).otherwise(F.col("symbol")).alias("symbol"),
        F.when(F.col("latest").isNotNull(), F.col("latest.name_")).otherwise(F.col("name_")).alias("name_"),
        "first_id",
    )
    known = merged.where(F.col("id").isNotNull()).select("id", "coin_id", "symbol", "name_")
    new = merged.where(F.col("id").isNull()).select(
        (F.lit(int(base)) + F.col("first_id")).alias("id"), "coin_id", "symbol", "name_")
    return known.unionByName(new)


def naming_rows(cleaned: DataFrame, dim: DataFrame, moments: DataFrame) -> DataFrame:
    """Cleaned rows that may name their asset: those landed after all rows that it was
    loaded from.  A run over older rows so leaves newer names alone."""
    last = moments.join(dim, moments["dim_id"] == dim["id"]).select(
        F.col("coin_id").alias("_named"), "last_bronze")
    return cleaned.join(bounded_broadcast(last), F.col("coin_id") == F.col("_named"), "left").where(
        F.col("last_bronze").isNull() | (F.col("id") > F.col("last_bronze"))).drop(
        "_named", "last_bronze")


def unloaded_rows(cleaned: DataFrame, fact: DataFrame) -> DataFrame:
    """Cleaned rows whose bronze id no fact has recorded yet."""
    low, high = cleaned.agg(F.min("id"), F.max("id")).first()
    # New rows mostly have ids above all loaded ones, so statistics of the fact files rule
    # most of them out.
    loaded = fact.where(F.col("bronze_id").between(low, high)).select(
        F.col("bronze_id").alias("_loaded"))
    return cleaned.join(loaded, cleaned["id"] == loaded["_loaded"], "left_anti")


def facts_from_cleaned(rows: DataFrame, dim: DataFrame, run_time: Column | str,
                       load_id: int, id_base: int) -> DataFrame:
    """Turn cleaned rows into fact rows.

    ``dim_id`` resolves each coin_id through the (already upserted) dimension.
    A fact's id is ``id_base`` plus its bronze id: unique within the load,
    above every earlier fact and rising with landing order, computed row by
    row without a sort.
    """
    keys = bounded_broadcast(current_dimension(dim).select(
        F.col("coin_id").alias("_ck"), F.col("id").alias("dim_id")))
    resolved = rows.join(keys, rows["coin_id"] == keys["_ck"], "inner").drop("_ck")
    stamp = F.lit(run_time).cast("timestamp_ntz") if isinstance(run_time, str) else run_time
    shaped = resolved.select(
        "dim_id",
        F.col("current_price").cast("double").alias("prices"),
        *[F.col(c).cast("double").alias(c) for c in ["market_cap"]],
        "market_cap_rank",
        *[F.col(c).cast("double").alias(c) for c in [
            "total_volume", "high_24h", "low_24h", "price_change_24h",
            "price_change_percentage_24h"]],
        "ath", "ath_date", "last_updated",
        stamp.alias("ingestion_time"),
        F.col("id").alias("bronze_id"),
        F.lit(load_id).cast("long").alias("load_id"),
    )
    numbered = shaped.withColumn("id", F.lit(int(id_base)) + F.col("bronze_id"))
    return numbered.select(*FACT_COLUMNS)


def fact_changes(fact: DataFrame, due: DataFrame) -> DataFrame:
    """What turns ``fact`` into ``due``, the facts that there should be, one for a bronze row.

    Each row holds a fact to remove (``removed``: its id and load), one to add (``added``),
    or both.  Of facts for the same bronze row the one with the lowest id stays; where its
    values are wrong, it is replaced under the same id.
    """
    compared = [c for c in FACT_COLUMNS if c not in ("id", "ingestion_time", "load_id")]
    # As many rows as there were loads of one bronze row.
    same_row = Window.partitionBy("bronze_id").orderBy("id", "load_id")
    held = fact.select(F.struct(*FACT_COLUMNS).alias("held"), F.col("bronze_id").alias("_held_row"),
                       (F.row_number().over(same_row) == 1).alias("_first"))
    wanted = due.select(F.struct(*FACT_COLUMNS).alias("due"), F.col("bronze_id").alias("_due_row"))
    both = held.join(wanted, (F.col("_held_row") == F.col("_due_row")) & F.col("_first"), "full_outer")
    right = F.struct(*(F.col(f"held.{c}") for c in compared)) == F.struct(
        *(F.col(f"due.{c}") for c in compared))
    found, needed = F.col("held").isNotNull(), F.col("due").isNotNull()
    return both.where(~(found & needed & right)).select(
        F.when(found, F.struct("held.id", "held.load_id")).alias("removed"),
        F.when(needed, F.col("due").withField("id", F.coalesce("held.id", "due.id"))).alias("added"))
