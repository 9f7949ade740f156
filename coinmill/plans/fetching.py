"""From fetched provider pages to bronze in one job.

A request's answer has no identity of its own.  The job records every answer as it was
received, gives each page an id and a load time that no other page has, and lands it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinmill.operators.distribution import bounded_broadcast, with_sequence
from coinmill.plans import landing
from coinmill.plans.warehouse import Warehouse

# Page ids of one run start at its run id times this, above any recorded page's id.
PAGES_PER_RUN = 1 << 36


def fetch_to_bronze(wh: Warehouse, answers: DataFrame) -> DataFrame:
    """Record and land one fetch run; returns the landed rows with their request.

    ``answers`` has one row per request: ``page`` (unique), ``fetched_at``,
    ``http_status`` and ``body``, as ``sources.provider.fetch_pages`` gives them.  It is
    read once, so no page is requested twice.  A failed request ends in the quarantine
    and does not stop the others.

    The load time marks a bronze batch, so pages answered in the same microsecond must
    not share it: a run's pages count up from its start, one microsecond each, and a run
    starts after the last page of the run before.
    """
    run_id = wh.begin("fetch")
    received = wh.stage(answers.select(
        F.col("page").cast("long").alias("source_page_id"),
        F.col("fetched_at").alias("answered_at"), "http_status", "body"),
        "fetched_pages", run_id)
    last = wh.fetched_ids().agg(F.max("fetched_at")).first()[0]
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if last is not None and last >= start:
        start = last
    order = with_sequence(received.select("source_page_id"), ["source_page_id"], "number")
    ids = wh.stage(order.select(
        "source_page_id",
        (F.lit(run_id * PAGES_PER_RUN) + F.col("number")).alias("page_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.timestamp_add("MICROSECOND", F.col("number"),
                        F.lit(str(start)).cast("timestamp_ntz")).alias("fetched_at"),
    ), "fetched_ids", run_id, key="fetch")
    small = bounded_broadcast(ids)
    landed = landing.land(wh, received.join(small, "source_page_id"))
    return landed.join(small.select("source_page_id", "page_id", "run_id"), "page_id").select(
        "source_page_id", "position", "id", "run_id", "page_id",
        *[c for c in landed.columns if c not in ("id", "page_id", "position")])
