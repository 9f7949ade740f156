"""A folder of Parquet tables published run by run (write, audit, publish).

Layout below ``root``::

    bronze/ingestion_date=D/        append-only landed quotes (with their landing id)
    quarantine_pages/               rejected pages with their reason
    quarantine_quotes/              quotes still rejected after their page was salvaged
    fetched_pages/run_id=N/         every answer of a fetch run, as received
    fetched_ids/fetch=N/            the page ids and load times given to those answers
    quarantine_rows/run_id=N/       cleaned rows set aside by run N
    dim_asset/run_id=N/             the dimension as of run N (small, full copy)
    fact_market/load_id=N/          facts appended by run N
    removed_facts/run_id=N/         marks of earlier facts that run N took back
    loaded_landings/run_id=N/       landings whose rows run N loaded
    fact_base/run_id=N/             a rewritten fact history (repairs, rebuilds)
    gold_moments/run_id=N/          per-asset moments behind both reports
    market_overview/run_id=N/       reporting tables as of run N (one row per asset)
    market_statistics/run_id=N/
    _attempts/                      every run id ever handed out
    landed_pages/                   one row per landed page, for redelivery checks
    _landings/                      one row per committed landing, written last
    _published/                     one row per published run, written last

A run stages everything under its own id, where readers do not look, then
audits it and appends its row to ``_published`` in one small write: that row is
the commit.  Landings work the same way: bronze rows, the landed-page log and
the quarantine carry their landing id, and only landings listed in
``_landings`` are visible.  Readers resolve every table through the latest published row, so a
failed run leaves them on the previous one, and run ids are never reused.

A warehouse may start from a seed folder holding ``asset_dim``,
``fact_market``, ``overview_prior`` and ``statistics_prior``: that state
counts as published before the first run, and is read in place, not copied.
Likewise ``bronze_dir`` names a folder whose ``market_raw`` counts as landed before.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinmill import schemas
from coinmill.operators.distribution import bounded_broadcast
from coinmill.sources.tables import empty_table, read_table

PUBLISHED = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_time", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fact_base_run", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("max_fact_id", T.LongType()),
])
ATTEMPTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
])

REMOVED_FACTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
])
LOADED_LANDINGS = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
])

BRONZE_COLUMNS = [f.name for f in schemas.LANDED_BRONZE.fields]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    seed_dir: str | None = None
    bronze_dir: str | None = None

    # --- paths --------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame | None:
        p = self.path(name)
        if not _exists(self.spark, p):
            return None
        return self.spark.read.schema(schema).parquet(p)

    # --- run bookkeeping -------------------------------------------------------
    def published(self) -> DataFrame:
        df = self._read("_published", PUBLISHED)
        return df if df is not None else self.spark.createDataFrame([], PUBLISHED)

    def latest(self) -> Row | None:
        """The latest published run.  Remembered until this object publishes;
        call ``refresh_state`` after another writer published."""
        if not hasattr(self, "_latest"):
            self._latest = self.published().orderBy(F.col("run_id").desc()).first()
        return self._latest

    def refresh_state(self) -> None:
        self.__dict__.pop("_latest", None)

    def begin(self, kind: str) -> int:
        """Hand out a run id no earlier attempt used, and record the attempt."""
        attempts = self._read("_attempts", ATTEMPTS)
        last = attempts.agg(F.max("run_id")).first()[0] if attempts is not None else None
        seed_last = None
        if self.seed_dir and last is None:
            seed_last = read_table(self.spark, self.seed_dir, "fact_market").agg(
                F.max("load_id")).first()[0]
        run_id = int(max(x for x in [last, seed_last, 0] if x is not None)) + 1
        row = self.spark.createDataFrame([(run_id, kind, dt.datetime.now())], ATTEMPTS)
        row.coalesce(1).write.mode("append").parquet(self.path("_attempts"))
        return run_id

    def publish(self, run_id: int, run_time: str, kind: str, fact_base_run: int | None,
                max_fact_id: int | None = None) -> None:
        """The commit point: one row appended to ``_published``.

        ``max_fact_id`` is the highest published fact id, so the next run numbers
        its facts without reading the whole fact history.
        """
        row = self.spark.createDataFrame(
            [(run_id, dt.datetime.fromisoformat(str(run_time)), kind, fact_base_run,
              dt.datetime.now(), max_fact_id)], PUBLISHED)
        row.coalesce(1).write.mode("append").parquet(self.path("_published"))
        self.refresh_state()

    # --- published state ---------------------------------------------------------
    def _snapshot(self, table: str, seed_name: str, schema: T.StructType) -> DataFrame:
        latest = self.latest()
        if latest is not None:
            return self.spark.read.schema(schema).parquet(
                self.path(f"{table}/run_id={latest['run_id']}"))
        if self.seed_dir:
            return read_table(self.spark, self.seed_dir, seed_name)
        return empty_table(self.spark, seed_name)

    def dim(self) -> DataFrame:
        return self._snapshot("dim_asset", "asset_dim", schemas.ASSET_DIM)

    def overview(self) -> DataFrame:
        return self._snapshot("market_overview", "overview_prior", schemas.OVERVIEW)

    def statistics(self) -> DataFrame:
        return self._snapshot("market_statistics", "statistics_prior", schemas.STATISTICS)

    def _of_published_runs(self, df: DataFrame, key: str, since: int | None = None,
                           staged_run: int | None = None) -> DataFrame:
        """Rows that published runs wrote.  ``key`` names the run and is the folder's
        partition column, so folders of other runs are not read."""
        # One row for each run.
        runs = self.published().where(F.col("run_id") >= (since or 0)).select(
            F.col("run_id").alias("_run"))
        if staged_run is not None:
            runs = runs.union(self.spark.range(staged_run, staged_run + 1))
        return df.join(F.broadcast(runs), F.col(key) == F.col("_run"), "left_semi")

    def facts(self, staged_run: int | None = None) -> DataFrame:
        """Published facts: the base history and the loads of later runs, without those
        that a run took back.

        ``staged_run`` adds what the run in progress has staged.
        """
        latest = self.latest()
        base_run = latest["fact_base_run"] if latest is not None else None
        if base_run is not None:
            found = self.spark.read.schema(schemas.FACT_MARKET).parquet(
                self.path(f"fact_base/run_id={base_run}"))
        elif self.seed_dir:
            found = read_table(self.spark, self.seed_dir, "fact_market")
        else:
            found = empty_table(self.spark, "fact_market")
        loads = self._read("fact_market", schemas.FACT_MARKET)
        if loads is not None:
            found = found.unionByName(
                self._of_published_runs(loads, "load_id", base_run, staged_run))
        marks = self._read("removed_facts", REMOVED_FACTS)
        if marks is None:
            return found
        marks = self._of_published_runs(marks, "run_id", base_run, staged_run).select(
            F.col("id").alias("_id"), F.col("load_id").alias("_load"))
        return found.join(bounded_broadcast(marks), (F.col("id") == F.col("_id"))
                          & F.col("load_id").eqNullSafe(F.col("_load")), "left_anti")

    def moments(self) -> DataFrame | None:
        """The latest published run's per-asset moments, if it kept them."""
        latest = self.latest()
        if latest is None:
            return None
        p = self.path(f"gold_moments/run_id={latest['run_id']}")
        return self.spark.read.parquet(p) if _exists(self.spark, p) else None

    # --- landing ---------------------------------------------------------------
    _LANDINGS = T.StructType([T.StructField("landing_id", T.LongType()),
                              T.StructField("max_id", T.LongType())])

    def max_bronze_id(self) -> int:
        """The highest bronze id in use, from the landing markers; only the first landing
        behind earlier bronze reads that table's ids."""
        df = self._read("_landings", self._LANDINGS)
        top = None if df is None else df.agg(F.max("max_id")).first()[0]
        if top is None and self.bronze_dir:
            top = read_table(self.spark, self.bronze_dir, "market_raw").agg(
                F.max("id")).first()[0]
        return int(top or 0)

    def begin_landing(self) -> int:
        return self.begin("landing")

    def commit_landing(self, landing_id: int, max_id: int | None) -> None:
        """The landing's commit point, written after its bronze rows and logs."""
        self.spark.createDataFrame([(landing_id, max_id)], self._LANDINGS).coalesce(1).write.mode(
            "append").parquet(self.path("_landings"))

    def _landed(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of a landing table that belong to committed landings."""
        full = schema if "landing_id" in schema.fieldNames() else T.StructType(
            schema.fields + [T.StructField("landing_id", T.LongType())])
        df = self._read(name, full)
        committed = self._read("_landings", self._LANDINGS)
        if df is None or committed is None:
            return self.spark.createDataFrame([], schema)
        return df.join(committed, "landing_id", "left_semi").select(*schema.fieldNames())

    def _landed_bronze(self) -> DataFrame:
        return self._landed("bronze", T.StructType(
            schemas.LANDED_BRONZE.fields + [T.StructField("ingestion_date", T.DateType()),
                                            T.StructField("landing_id", T.LongType())]))

    def _all_bronze(self) -> DataFrame:
        """All bronze rows with their landing date and landing; the latter is null for rows
        from before the first landing."""
        landed = self._landed_bronze()
        if not self.bronze_dir:
            return landed
        earlier = read_table(self.spark, self.bronze_dir, "market_raw")
        return landed.unionByName(earlier.withColumn(
            "ingestion_date", F.to_date("ingestion_time")), allowMissingColumns=True)

    def bronze(self) -> DataFrame:
        return self._all_bronze().select(*BRONZE_COLUMNS)

    def waiting_landings(self) -> DataFrame:
        """``landing_id`` of committed landings that no published run has loaded."""
        committed = self._read("_landings", self._LANDINGS)
        if committed is None:
            return self.spark.createDataFrame([], "landing_id long")
        loaded = self._read("loaded_landings", LOADED_LANDINGS)
        if loaded is not None:
            committed = committed.join(self._of_published_runs(loaded, "run_id"),
                                       "landing_id", "left_anti")
        return committed.select("landing_id")

    def landings_of(self, rows: DataFrame) -> DataFrame:
        """``landing_id`` of the landings that brought the pages of these bronze rows."""
        pages = self._landed("landed_pages", T.StructType([
            T.StructField("page_id", T.LongType()), T.StructField("landing_id", T.LongType())]))
        return pages.join(rows, "page_id", "left_semi").select("landing_id").distinct()

    def touched_bronze(self, landings: DataFrame) -> DataFrame:
        """The bronze rows, old and new, of every batch that the landings brought rows for."""
        pages = self._landed("landed_pages", T.StructType([
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("landing_id", T.LongType())]))
        batches = pages.join(landings, "landing_id", "left_semi").select("fetched_at").distinct()
        # At most one value for each day of the calendar; it picks the folders to read.
        days = [r[0] for r in batches.select(F.to_date("fetched_at")).distinct().collect()]
        return self._all_bronze().where(F.col("ingestion_date").isin(days)).join(
            bounded_broadcast(batches), F.col("ingestion_time") == F.col("fetched_at"), "left_semi")

    def landed_by(self, landing_id: int) -> DataFrame:
        """The bronze rows of one committed landing."""
        return self._landed_bronze().where(F.col("landing_id") == landing_id).select(
            *BRONZE_COLUMNS)

    def landed_pages(self) -> DataFrame:
        """One row per landed page: its id and load time."""
        return self._landed("landed_pages", T.StructType([
            T.StructField("page_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampNTZType())]))

    def fetched_ids(self) -> DataFrame:
        """Every fetched page's request, page id, run and load time."""
        ids = self._read("fetched_ids", schemas.FETCHED_IDS)
        return self.spark.createDataFrame([], schemas.FETCHED_IDS) if ids is None else ids

    def quarantined_pages(self) -> DataFrame:
        return self._landed("quarantine_pages", schemas.QUARANTINE)

    # --- staging writes ------------------------------------------------------------
    def stage(self, df: DataFrame, table: str, run_id: int, key: str = "run_id") -> DataFrame:
        """Write a run's copy of a table where readers do not look; return it
        read back, so later steps do not recompute its plan."""
        path = self.path(f"{table}/{key}={run_id}")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append_bronze(self, rows: DataFrame, landing_id: int) -> None:
        """Append landed rows, one folder per landing date; rows are clustered
        by date first so each date gets as few files as its size needs."""
        dated = rows.select(*BRONZE_COLUMNS).withColumns({
            "ingestion_date": F.to_date("ingestion_time"),
            "landing_id": F.lit(landing_id).cast("long")})
        (dated.hint("rebalance", "ingestion_date").sortWithinPartitions("ingestion_date", "id")
         .write.mode("append").partitionBy("ingestion_date").parquet(self.path("bronze")))

    def append_quarantine(self, rows: DataFrame, landing_id: int) -> None:
        rows.withColumn("landing_id", F.lit(landing_id).cast("long")).write.mode(
            "append").parquet(self.path("quarantine_pages"))

    def append_rejected_quotes(self, rows: DataFrame, landing_id: int) -> None:
        rows.withColumn("landing_id", F.lit(landing_id).cast("long")).write.mode(
            "append").parquet(self.path("quarantine_quotes"))

    def rejected_quotes(self) -> DataFrame:
        """Quotes that stayed rejected when the rest of their page was salvaged."""
        return self._landed("quarantine_quotes", schemas.REJECTED_QUOTES)

    def append_landed_pages(self, pages: DataFrame, landing_id: int) -> None:
        pages.select("page_id", "fetched_at", F.lit(landing_id).cast("long").alias(
            "landing_id")).write.mode("append").parquet(self.path("landed_pages"))
