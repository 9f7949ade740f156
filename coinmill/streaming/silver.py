"""Continuous cleaning of the bronze stream, with a live overview and hourly
statistics.

Bronze is read as a file stream, and every micro-batch goes through one
``foreachBatch`` writer.  The lowest-id row of an asset's batch decides whether the
quote counts, so each micro-batch is compared with the first rows stored so far for the
same landing times:

* ``first_rows`` keeps one slim row per group and correction, instead of streaming state
  that would grow with bronze;
* ``cleaned`` is the silver table: valid first rows, appended;
* ``removed`` lists cleaned rows that a lower-id row replaced later (rare);
* the overview keeps one row per asset and is merged with each micro-batch;
  assets touched by a correction are recomputed from the cleaned table;
* hourly statistics are recomputed for the (asset, hour) windows that gain or lose a
  quote.

Every table has one folder per micro-batch, so a replayed micro-batch rewrites its own
rows, and a restart resumes from the query's checkpoint.  The overview is the exception, as
it is made from its own last version: each attempt writes a version of its own, always from
the one before its micro-batch, and a version counts once its marker is written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinmill import schemas
from coinmill.functions.measures import CAST_MEASURES, CHECKED_MEASURES, all_positive
from coinmill.functions.time import hour_of, micros_between
from coinmill.operators.cleaning import cast_measures
from coinmill.operators.reports import recency_key

OVERVIEW_STREAM = schemas.schema_of(
    "coin_id string, symbol string, name_ string, current_price double, market_cap double, "
    "market_cap_rank smallint, total_volume double, price_change_percentage_24h double, "
    "last_updated timestamp_ntz, source_id bigint"
)

CLEANED = T.StructType([
    T.StructField(f.name, T.DoubleType() if f.name in CAST_MEASURES else f.dataType)
    for f in schemas.MARKET_RAW.fields])
FIRST_ROWS = schemas.schema_of(
    "id bigint, coin_id string, ingestion_time timestamp_ntz, valid boolean, "
    "last_updated timestamp_ntz, batch_id bigint"
)
REMOVED = schemas.schema_of("id bigint, ingestion_time timestamp_ntz")
OVERVIEW_VERSIONS = schemas.schema_of("batch_id bigint, folder string")

HOURLY_COLUMNS = ["coin_id", "window_start", "n_quotes", "min_price", "max_price", "avg_price",
                  "open_price", "close_price"]
# Quotes more than this many hours older than their landing are left out of
# the hourly statistics.
MAX_STALENESS_HOURS = 2


def first_rows(bronze: DataFrame) -> DataFrame:
    """Per (coin_id, ingestion_time), the lowest-id row with its validity."""
    typed = cast_measures(bronze).withColumn("valid", all_positive(CHECKED_MEASURES))
    rest = [c for c in typed.columns if c not in ("id", "coin_id", "ingestion_time")]
    best = typed.groupBy("coin_id", "ingestion_time").agg(F.min(F.struct("id", *rest)).alias("r"))
    return best.select("coin_id", "ingestion_time", "r.*")


class SilverStream:
    """Tables kept current by the cleaning stream, below ``root``."""

    def __init__(self, spark: SparkSession, root: str, overview: bool = True,
                 hourly: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep_overview = overview
        self.keep_hourly = hourly

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)

    # --- readers -------------------------------------------------------------
    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        if not self._exists(self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name)).select(
            *schema.fieldNames())

    def cleaned(self) -> DataFrame:
        """The stored cleaned rows without those that a later correction removed."""
        removed = self._read("removed", REMOVED).select("id")
        return self._read("cleaned", CLEANED).join(removed, "id", "left_anti")

    def overview(self, before: int | None = None) -> DataFrame:
        """The overview after the latest micro-batch, or after the last one ``before`` a
        given one."""
        versions = self._read("overview_versions", OVERVIEW_VERSIONS)
        if before is not None:
            versions = versions.where(F.col("batch_id") < before)
        # Repeated attempts at a micro-batch leave equal versions.
        last = versions.orderBy(F.desc("batch_id"), "folder").first()
        if last is None:
            return self.spark.createDataFrame([], OVERVIEW_STREAM)
        return self.spark.read.schema(OVERVIEW_STREAM).parquet(self.path(last["folder"]))

    def hourly(self) -> DataFrame:
        p = self.path("hourly")
        schema = T.StructType([
            T.StructField("coin_id", T.StringType()),
            T.StructField("window_start", T.TimestampNTZType()),
            T.StructField("n_quotes", T.LongType()),
            T.StructField("min_price", T.DoubleType()),
            T.StructField("max_price", T.DoubleType()),
            T.StructField("avg_price", T.DoubleType()),
            T.StructField("open_price", T.DoubleType()),
            T.StructField("close_price", T.DoubleType()),
            T.StructField("batch_id", T.LongType()),
        ])
        if not self._exists(p):
            return self.spark.createDataFrame([], schema).drop("batch_id")
        rows = self.spark.read.schema(schema).parquet(p)
        latest = rows.groupBy("coin_id", "window_start").agg(
            F.max_by(F.struct(*HOURLY_COLUMNS[2:]), "batch_id").alias("r"))
        return latest.select("coin_id", "window_start", "r.*").where("n_quotes > 0")

    # --- the micro-batch writer -----------------------------------------------------
    def _store(self, rows: DataFrame, name: str, batch_id: int) -> None:
        """One folder per micro-batch, so a replay overwrites its own rows.  Sorted by
        landing time: reads of a few batches skip most row groups."""
        rows.sortWithinPartitions("ingestion_time").write.mode("overwrite").parquet(
            self.path(f"{name}/batch_id={batch_id}"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        arrived = first_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            span = arrived.agg(F.min("ingestion_time"), F.max("ingestion_time")).first()
            if span[0] is None:
                return
            start, end = (F.lit(str(t)).cast("timestamp_ntz") for t in span)
            before = self._read("first_rows", FIRST_ROWS).where(
                F.col("ingestion_time").between(start, end)
                & (F.col("batch_id") < batch_id)).groupBy("coin_id", "ingestion_time").agg(
                F.min(F.struct("id", "valid", "last_updated")).alias("earlier"))
            same = (arrived["coin_id"].eqNullSafe(before["coin_id"])
                    & (arrived["ingestion_time"] == before["ingestion_time"]))
            # A row that is not the lowest of its group so far changes nothing.
            fresh = arrived.join(before, same, "left").select(arrived["*"], "earlier").where(
                F.col("earlier").isNull() | (F.col("id") < F.col("earlier.id"))).persist(
                StorageLevel.MEMORY_AND_DISK)
            try:
                self._store(fresh.select("id", "coin_id", "ingestion_time", "valid",
                                         "last_updated"), "first_rows", batch_id)
                self._store(fresh.where("valid").select(*CLEANED.fieldNames()), "cleaned",
                            batch_id)
                self._store(fresh.where("earlier.valid").select("earlier.id", "ingestion_time"),
                            "removed", batch_id)
                if self.keep_overview:
                    self._update_overview(fresh, batch_id)
                if self.keep_hourly:
                    self._update_hourly(fresh, batch_id)
            finally:
                fresh.unpersist()
        finally:
            arrived.unpersist()

    def _update_overview(self, fresh: DataFrame, batch_id: int) -> None:
        corrected = fresh.where("earlier.valid").select("coin_id").distinct()
        current = self.overview(before=batch_id)
        new_rows = fresh.where("valid AND coin_id IS NOT NULL")
        pool = current.withColumnRenamed("source_id", "id").unionByName(_overview_rows(new_rows))
        if corrected.limit(1).count():
            # Assets with a correction are recomputed from the cleaned table;
            # only then is the cleaned history read.
            redo = self.cleaned().where(F.col("coin_id").isNotNull()).join(
                corrected, "coin_id", "left_semi")
            pool = pool.join(corrected, "coin_id", "left_anti").unionByName(_overview_rows(redo))
        merged = pool.groupBy("coin_id").agg(
            F.max_by(F.struct(*[c for c in pool.columns if c != "coin_id"]),
                     recency_key()).alias("r"))
        out = merged.select("coin_id", "r.*").withColumnRenamed("id", "source_id")
        folder = f"overview/{batch_id}-{uuid.uuid4().hex[:12]}"
        out.select(*OVERVIEW_STREAM.fieldNames()).write.parquet(self.path(folder))
        self.spark.createDataFrame([(batch_id, folder)], OVERVIEW_VERSIONS).coalesce(1).write.mode(
            "append").parquet(self.path("overview_versions"))

    def _update_hourly(self, fresh: DataFrame, batch_id: int) -> None:
        # Windows that gain a quote, and windows that lose one to a correction.
        gained = _hourly_eligible(fresh.where("valid"))
        lost = _hourly_eligible(fresh.where("earlier.valid").select(
            "coin_id", "ingestion_time", "earlier.last_updated"))
        window = hour_of(F.col("last_updated")).alias("window_start")
        touched = gained.select("coin_id", window).union(lost.select("coin_id", window)).distinct()
        first, last = touched.agg(F.min("window_start"), F.max("window_start")).first()
        if first is None:
            return
        # The scan skips row groups by this range: quotes are stored in landing order,
        # which their own times roughly follow.
        start, end = (F.lit(str(t)).cast("timestamp_ntz")
                      for t in (first, last + dt.timedelta(hours=1)))
        near = self.cleaned().where((F.col("last_updated") >= start) & (F.col("last_updated") < end))
        stats = hourly_statistics(_hourly_eligible(near))
        # A window left without quotes is stored with a count of zero.
        touched.join(stats, ["coin_id", "window_start"], "left").fillna(0, ["n_quotes"]).write.mode(
            "overwrite").parquet(self.path(f"hourly/batch_id={batch_id}"))


def _overview_rows(rows: DataFrame) -> DataFrame:
    return rows.select(
        "coin_id", "symbol", "name_", "current_price", "market_cap", "market_cap_rank",
        "total_volume", "price_change_percentage_24h", "last_updated", "id")


def _hourly_eligible(rows: DataFrame) -> DataFrame:
    lag = micros_between(F.col("last_updated"), F.col("ingestion_time"))
    return rows.where(
        F.col("coin_id").isNotNull() & F.col("last_updated").isNotNull()
        & (lag <= F.lit(MAX_STALENESS_HOURS * 3_600_000_000)))


def hourly_statistics(rows: DataFrame) -> DataFrame:
    key = F.struct("last_updated", "id")
    return rows.groupBy("coin_id", hour_of(F.col("last_updated")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.min("current_price").alias("min_price"),
        F.max("current_price").alias("max_price"),
        F.avg("current_price").alias("avg_price"),
        F.min_by("current_price", key).alias("open_price"),
        F.max_by("current_price", key).alias("close_price"),
    )


def run_silver_stream(spark: SparkSession, bronze_dir: str, root: str,
                      file_pattern: str | None = None,
                      max_files_per_trigger: int | None = None,
                      overview: bool = True, hourly: bool = True) -> SilverStream:
    """Run the cleaning stream over every bronze file available in
    ``bronze_dir`` (optionally only names matching ``file_pattern``) and stop;
    progress stays in ``root/_checkpoint`` for the next run."""
    reader = spark.readStream.schema(schemas.MARKET_RAW)
    reader = reader.option("recursiveFileLookup", "true")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(bronze_dir)
    sink = SilverStream(spark, root, overview=overview, hourly=hourly)
    query = (
        stream.writeStream
        .foreachBatch(sink.process)
        .option("checkpointLocation", sink.path("_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sink

