"""Landing recorded pages into bronze, with a quarantine for rejected pages.

Each page is judged once; the verdicts (without the raw text) are
staged, so landing and quarantining read the same decisions.  Pages
whose id the landed-page log or the quarantine already holds are skipped,
which makes a rerun land nothing twice; both logs have one row per page, so
the check does not read bronze.

Every source lands through the same steps; ``judge`` and ``columns`` say how its
pages are judged and how an accepted quote object becomes bronze columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinmill.functions.payload import as_json, typed_bronze_columns
from coinmill.operators.distribution import bounded_broadcast, with_sequence
from coinmill.plans.warehouse import Warehouse
from coinmill.sources import feed, payload
from coinmill.staging import Scratch

SALVAGED_REASONS = ["missing_key", "bad_value"]


def _append_quotes(wh: Warehouse, landing_id: int, pages: DataFrame,
                   columns: Callable[[Column], list[Column]]) -> int | None:
    """Append the pages' elements to bronze; the highest id that they may use."""
    if pages.isEmpty():
        return None
    # Pages are numbered on a slim (page_id, fetched_at) table; the numbers join
    # back to the staged pages.
    order = with_sequence(pages.select("page_id", "fetched_at"),
                          ["fetched_at", "page_id"], "page_seq")
    numbered = pages.join(bounded_broadcast(order.select("page_id", "page_seq")), "page_id")
    stats = numbered.agg(F.max("n_elements"), F.max("page_seq")).first()
    width, n_pages = int(stats[0]), int(stats[1])
    base = wh.max_bronze_id()
    wh.append_bronze(payload.land_numbered(numbered, base, width, columns), landing_id)
    return base + n_pages * width


def land(wh: Warehouse, pages: DataFrame,
         judge: Callable[[DataFrame], DataFrame] = payload.with_verdict,
         columns: Callable[[Column], list[Column]] = typed_bronze_columns) -> DataFrame:
    """Land every page not seen before: accepted pages whole into bronze,
    rejected ones into the quarantine.  Returns the newly landed rows."""
    landing_id, scratch = wh.begin_landing(), Scratch(wh.spark, "judged")
    seen = (wh.landed_pages().select("page_id")
            .unionByName(wh.quarantined_pages().select("page_id")))
    fresh = pages.join(seen, "page_id", "left_anti")
    judged = scratch.save(judge(payload.unique_pages(fresh)).select(
        "page_id", "run_id", "fetched_at", "n_elements", "reason",
        F.when(F.col("reason").isNull(), F.col("elements")).alias("elements")))

    accepted = judged.where(F.col("reason").isNull() & (F.col("n_elements") > 0))
    top = _append_quotes(wh, landing_id, accepted, columns)
    if top is not None:
        wh.append_landed_pages(accepted, landing_id)
    wh.append_quarantine(judged.where(F.col("reason").isNotNull()).select(
        "page_id", "run_id", "fetched_at", "reason", "n_elements"), landing_id)
    # Nothing of this landing is visible before this marker; a stop earlier
    # leaves its rows unseen and the next landing takes the pages again.
    wh.commit_landing(landing_id, top)
    scratch.drop()
    return wh.landed_by(landing_id)


def land_feed(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Land pages of the second source, which belong to no logged fetch run, into the
    bronze table of the first.  The two sources must not share page ids."""
    return land(wh, pages.withColumn("run_id", F.lit(None).cast("long")),
                feed.with_verdict, feed.bronze_columns)


def salvage(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Land the good quotes of pages that were quarantined for single bad ones.

    ``pages`` holds the recorded pages, of which only those waiting in the quarantine
    are read further.  Quotes that stay rejected go to ``quarantine_quotes`` with their
    reason.  A salvaged page enters the landed-page log, so it is salvaged once.
    """
    landing_id, scratch = wh.begin_landing(), Scratch(wh.spark, "judged")
    waiting = wh.quarantined_pages().where(F.col("reason").isin(SALVAGED_REASONS)).join(
        wh.landed_pages(), "page_id", "left_anti").select("page_id")
    parsed = payload.with_verdict(payload.unique_pages(
        pages.join(waiting, "page_id", "left_semi")))
    judged = scratch.save(parsed.select(
        "page_id", "run_id", "fetched_at", "n_elements", "elements",
        F.transform("elements", payload.element_reason).alias("reasons")))

    good = judged.withColumn("elements", F.transform(
        "elements", lambda e, i: F.when(F.get(F.col("reasons"), i).isNull(), e)))
    top = _append_quotes(
        wh, landing_id, good.where(F.exists("reasons", lambda r: r.isNull())),
        typed_bronze_columns)
    rejected = judged.select(
        "page_id", "fetched_at",
        F.posexplode(F.arrays_zip("reasons", "elements")).alias("position", "quote"))
    wh.append_rejected_quotes(rejected.where(F.col("quote.reasons").isNotNull()).select(
        "page_id", "position", "fetched_at", F.col("quote.reasons").alias("reason"),
        as_json(F.col("quote.elements")).alias("element")), landing_id)
    wh.append_landed_pages(judged, landing_id)
    wh.commit_landing(landing_id, top)
    scratch.drop()
    return wh.landed_by(landing_id)
