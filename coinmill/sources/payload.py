"""Recorded provider pages: decoding, validation, quarantine and landing.

A page is ``(page_id, run_id, page, fetched_at, http_status, body)``.  Its body
is parsed once per page into a ``VARIANT`` array; every per-page verdict is
computed with higher-order functions on that row, so validation is map-only
work.  The only shuffle is the removal of redelivered pages (identical rows
sharing a ``page_id``); landing adds one range sort of the accepted pages to
give bronze ids that rise with ``(fetched_at, page_id, position)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinmill.functions import payload as P
from coinmill.operators.distribution import with_sequence
from coinmill.staging import Scratch

REASONS = ["fetch_failed", "not_array", "missing_key", "bad_value"]


def unique_pages(pages: DataFrame) -> DataFrame:
    """One row per page_id (redelivered copies are identical rows)."""
    return pages.dropDuplicates(["page_id"])


def with_verdict(pages: DataFrame) -> DataFrame:
    """Add ``elements`` (the parsed array), ``n_elements`` and ``reason``.

    ``reason`` is the first rule a page breaks, in this order: fetch_failed,
    not_array, missing_key, bad_value; null for a page that lands.  The checks
    run as higher-order functions over the page's own array, so judging a
    page needs no shuffle.
    """
    parsed = pages.withColumn("elements", P.parse_array(F.col("body")))
    objects = F.transform(F.col("elements"), P.as_object)
    any_missing = F.exists(objects, lambda m: F.size(P.missing_keys(m)) > 0)
    any_bad = F.exists(objects, lambda m: m.isNotNull() & P.has_domain_violation(m))
    failed = (
        F.col("http_status").isNull() | (F.col("http_status") != 200) | F.col("body").isNull()
    )
    reason = (
        F.when(failed, F.lit("fetch_failed"))
        .when(F.col("elements").isNull(), F.lit("not_array"))
        .when(any_missing, F.lit("missing_key"))
        .when(any_bad, F.lit("bad_value"))
    )
    n_elements = F.when(F.col("elements").isNotNull(), F.size("elements")).cast("int")
    return parsed.withColumns({"n_elements": n_elements, "reason": reason})


def element_reason(element: Column) -> Column:
    """Why one element alone would keep its page out of bronze; null if it would not."""
    fields = P.as_object(element)
    return F.when(F.size(P.missing_keys(fields)) > 0, F.lit("missing_key")).when(
        P.has_domain_violation(fields), F.lit("bad_value"))


def _elements(pages: DataFrame) -> DataFrame:
    """One row per array element of pages whose body is a JSON array."""
    parsed = unique_pages(pages).withColumn("elements", P.parse_array(F.col("body")))
    return parsed.where(F.col("elements").isNotNull()).select(
        "page_id", "run_id", "fetched_at",
        F.posexplode("elements").alias("position", "element"),
    ).withColumn("position", F.col("position").cast("int"))


def decode_payload(pages: DataFrame) -> DataFrame:
    """Each array element as JSON text, with its page identity and position."""
    return _elements(pages).select(
        "page_id", "run_id", "fetched_at", "position",
        P.as_json(F.col("element")).alias("element"),
    )


def check_required_fields(pages: DataFrame) -> DataFrame:
    """(page_id, position, missing_key) for each required key an element lacks."""
    return _elements(pages).select(
        "page_id", "position",
        F.explode(P.missing_keys(P.as_object(F.col("element")))).alias("missing_key"),
    )


def check_column_domains(pages: DataFrame) -> DataFrame:
    """Values of present keys that the typed bronze columns cannot hold."""
    objs = _elements(pages).withColumn("fields", P.as_object(F.col("element")))
    found = objs.where(F.col("fields").isNotNull()).select(
        "page_id", "position",
        F.explode(F.filter(P.domain_violations(F.col("fields")), lambda x: x.isNotNull()))
        .alias("v"),
    )
    return found.select("page_id", "position", "v.field", "v.reason", "v.value")


def quarantine_rejected_pages(pages: DataFrame) -> DataFrame:
    """Every page that lands nothing, with the first reason that applies."""
    judged = with_verdict(unique_pages(pages))
    return judged.where(F.col("reason").isNotNull()).select(
        "page_id", "run_id", "fetched_at", "reason", "n_elements")


def payload_extra_keys(pages: DataFrame) -> DataFrame:
    """Top-level keys beyond the required 14: how many elements and pages
    carry each, and when it was first and last seen."""
    required = F.array(*[F.lit(k) for k in P.REQUIRED_KEYS])
    objs = _elements(pages).withColumn("fields", P.as_object(F.col("element")))
    keys = objs.where(F.col("fields").isNotNull()).select(
        "page_id", "fetched_at",
        F.explode(F.array_except(F.map_keys("fields"), required)).alias("key_name"),
    )
    per_page = keys.groupBy("key_name", "page_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("fetched_at"))
    return per_page.groupBy("key_name").agg(
        F.sum("n").cast("long").alias("n_elements"),
        F.count(F.lit(1)).alias("n_pages"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def land_pages(pages: DataFrame, id_base: int = 0) -> DataFrame:
    """Bronze rows of every accepted page, whole pages only.

    ``id`` is unique and rises with ``(fetched_at, page_id, position)``: pages
    are numbered in that order without a single-task window, and each page
    owns a block of ids as wide as the longest accepted page.
    """
    judged = with_verdict(unique_pages(pages))
    accepted = judged.where(F.col("reason").isNull() & (F.col("n_elements") > 0)).select(
        "page_id", "fetched_at", "n_elements", "elements")
    numbered = with_sequence(accepted, ["fetched_at", "page_id"], "page_seq")
    width = numbered.agg(F.max("n_elements")).first()[0] or 1
    return land_numbered(numbered, id_base, width)


def land_numbered(numbered: DataFrame, id_base: int | Column, width: int,
                  columns: Callable[[Column], list[Column]] = P.typed_bronze_columns) -> DataFrame:
    """Bronze rows of numbered pages; ``columns`` types one element's fields.

    An element that is null (not JSON null) was rejected and gives no row.
    """
    rows = numbered.select(
        "page_id", "fetched_at", "page_seq",
        F.posexplode("elements").alias("position", "element"),
    ).where(F.col("element").isNotNull())
    fields = P.as_object(F.col("element"))
    base = id_base if isinstance(id_base, Column) else F.lit(id_base)
    return rows.select(
        (base + (F.col("page_seq") - 1) * F.lit(width) + F.col("position") + 1)
        .cast("long").alias("id"),
        "page_id",
        F.col("position").cast("int").alias("position"),
        *columns(fields),
        F.col("fetched_at").alias("ingestion_time"),
    )


def page_row_counts(pages: DataFrame) -> DataFrame:
    """Per distinct page: run_id and the array length (0 when not an array)."""
    parsed = unique_pages(pages).select(
        "page_id", "run_id",
        F.coalesce(F.size(P.parse_array(F.col("body"))), F.lit(0)).alias("n_rows"),
    )
    return parsed.withColumn("n_rows", F.when(F.col("n_rows") < 0, 0).otherwise(F.col("n_rows")))


def quarantine_summary(pages: DataFrame) -> DataFrame:
    """Rejected pages per fetch day and reason, with the elements they held."""
    rejected = quarantine_rejected_pages(pages)
    return rejected.groupBy(F.to_date("fetched_at").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.coalesce(F.sum("n_elements"), F.lit(0)).cast("long").alias("n_elements"),
        F.countDistinct("run_id").alias("n_runs"),
    )


def key_drift_daily(sources: dict[str, DataFrame]) -> DataFrame:
    """Payload keys that appear or disappear between a source's consecutive fetch days.

    ``sources`` maps a name to its recorded pages.  Days without a readable quote
    object are skipped.  Bodies are parsed once; what follows works on one row per
    source, day and key.
    """
    found = None
    for name, pages in sources.items():
        objects = unique_pages(pages.select("page_id", "fetched_at", "body")).select(
            F.to_date("fetched_at").alias("day"),
            F.explode(P.parse_array(F.col("body"))).alias("element"),
        ).select("day", P.as_object(F.col("element")).alias("fields"))
        # An object without keys still marks its day, by a null key.
        keys = objects.where(F.col("fields").isNotNull()).select(
            F.lit(name).alias("source"), "day",
            F.explode_outer(F.map_keys("fields")).alias("key_name"))
        found = keys if found is None else found.unionByName(keys)
    daily = Scratch(found.sparkSession, "keys").save(
        found.groupBy("source", "day", "key_name").agg(F.count(F.lit(1)).alias("n_elements")))

    by_day = Window.partitionBy("source").orderBy("day")
    days = daily.select("source", "day").distinct().select(
        "source", "day", F.lag("day").over(by_day).alias("day_before"),
        F.lead("day").over(by_day).alias("day_after"))
    by_key = Window.partitionBy("source", "key_name").orderBy("day")
    held = daily.where(F.col("key_name").isNotNull()).select(
        "*", F.lag("day").over(by_key).alias("held_before"),
        F.lead("day").over(by_key).alias("held_after")).join(days, ["source", "day"])
    new = F.col("day_before").isNotNull() & ~F.col("day_before").eqNullSafe(F.col("held_before"))
    gone = F.col("day_after").isNotNull() & ~F.col("day_after").eqNullSafe(F.col("held_after"))
    return held.select(
        "source", "key_name", "n_elements",
        F.explode(F.array_compact(F.array(
            F.when(new, F.struct(F.col("day").alias("day"), F.lit("appeared").alias("change"),
                                 F.col("day_before").alias("prev_day"))),
            F.when(gone, F.struct(F.col("day_after").alias("day"),
                                  F.lit("disappeared").alias("change"),
                                  F.col("day").alias("prev_day")))))).alias("drift"),
    ).select("source", "drift.day", "key_name", "drift.change", "drift.prev_day", "n_elements")
