"""Streaming landing of recorded pages into bronze.

Pages arrive as a file stream.  Each micro-batch goes through the same landing
step as a batch run: accepted pages land whole, rejected pages go to the
quarantine, and pages whose id bronze or the quarantine already holds are
skipped.  That last rule makes a replayed micro-batch, a redelivered page and
a restart after any stop all land nothing twice; the stream's checkpoint keeps
the read position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinmill import schemas
from coinmill.plans import landing
from coinmill.plans.warehouse import Warehouse


def run_landing_stream(spark: SparkSession, pages_dir: str, warehouse: Warehouse,
                       file_pattern: str | None = None,
                       max_files_per_trigger: int | None = None) -> Warehouse:
    """Land every page file available in ``pages_dir`` and stop; progress is
    kept below the warehouse for the next run."""
    reader = spark.readStream.schema(schemas.QUOTE_PAGES)
    reader = reader.option("recursiveFileLookup", "true")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        landing.land(warehouse, batch)

    query = (
        reader.parquet(pages_dir).writeStream
        .foreachBatch(land_batch)
        .option("checkpointLocation", warehouse.path("_landing_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return warehouse
