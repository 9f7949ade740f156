"""Serialising bronze back into provider-style pages.

The inverse of landing: each batch (one ``ingestion_time``) is cut into pages
of ``per_page`` quotes in id order, and each page becomes a JSON array with
explicit nulls.  Row positions inside a batch come from a global range sort,
so even a very large batch is numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinmill.functions.payload import BRONZE_NAMES, REQUIRED_KEYS
from coinmill.operators.distribution import rank_within_groups

# Times are written with microseconds and no zone.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIME_KEYS = {"ath_date", "last_updated"}


def quote_object():
    """A JSON object per bronze row with exactly the 14 payload keys."""
    fields = []
    for key in REQUIRED_KEYS:
        col = F.col(BRONZE_NAMES.get(key, key))
        fields.append(col.alias(key))
    return F.to_json(F.struct(*fields), {
        "ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT})


def pages_from_bronze(bronze: DataFrame, per_page: int = 20) -> DataFrame:
    positioned = rank_within_groups(
        bronze.select("id", "ingestion_time", quote_object().alias("obj")),
        ["ingestion_time"], ["id"], "_pos")
    paged = positioned.withColumn("page", (F.floor((F.col("_pos") - 1) / per_page) + 1).cast("int"))
    pages = paged.groupBy("ingestion_time", "page").agg(
        F.array_sort(F.collect_list(F.struct("id", "obj"))).alias("_items"),
        F.count(F.lit(1)).cast("int").alias("n_objects"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    body = F.concat(F.lit("["), F.array_join(F.transform("_items", lambda x: x["obj"]), ","),
                    F.lit("]"))
    return pages.select("ingestion_time", "page", "n_objects", "first_id", "last_id",
                        body.alias("body"))
