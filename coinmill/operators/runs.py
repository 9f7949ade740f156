"""The fetch-run log: restart candidates, daily health and reconciliation
with the recorded pages.

The log is small next to the market tables but is still processed as
DataFrames: repeated lines collapse with ``distinct``, a run's current state is
a per-run ``max_by`` (partial aggregation), and the reconciliation is a full
outer join of two per-run aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_COLUMNS = [
    "run_id", "started_at", "finished_at", "trigger_kind", "status", "stage_reached",
    "pages_fetched", "rows_fetched", "vs_currency", "per_page", "error_message",
]


def run_states(runs: DataFrame) -> DataFrame:
    """One line per run: the latest started_at, then the latest finished_at
    (a null finish counts as latest)."""
    distinct = runs.select(*RUN_COLUMNS).distinct()
    order = F.struct(
        F.col("started_at"), F.col("finished_at").isNull(), F.col("finished_at"),
        F.col("status"), F.col("stage_reached"), F.col("error_message"),
    )
    picked = distinct.groupBy("run_id").agg(
        F.max_by(F.struct(*[c for c in RUN_COLUMNS if c != "run_id"]), order).alias("s"))
    return picked.select("run_id", *[F.col(f"s.{c}").alias(c) for c in RUN_COLUMNS[1:]])


def last_error_line(message: Column) -> Column:
    """The last non-blank line of a message, trimmed; null if none."""
    lines = F.filter(F.split(message, r"\r?\n"),
                     lambda x: F.regexp_replace(x, r"\s+", "") != "")
    last = F.element_at(lines, -1)
    return F.when(F.size(lines) > 0, F.regexp_replace(last, r"^\s+|\s+$", ""))


def runs_needing_restart(runs: DataFrame) -> DataFrame:
    states = run_states(runs)
    return states.where(~F.coalesce(F.col("status") == "success", F.lit(False))).select(
        "run_id", "started_at", "status", "stage_reached",
        last_error_line(F.col("error_message")).alias("error_line"),
    )


def run_health_daily(runs: DataFrame) -> DataFrame:
    states = run_states(runs)

    def n_status(value: str) -> Column:
        return F.count(F.when(F.col("status") == value, 1))

    daily = states.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        n_status("success").alias("succeeded"),
        n_status("failed").alias("failed"),
        n_status("stopped").alias("stopped"),
        F.coalesce(F.sum("rows_fetched"), F.lit(0)).cast("long").alias("rows_fetched"),
    )
    return daily.withColumn(
        "failure_rate", ((F.col("failed") + F.col("stopped")) / F.col("runs")).cast("double"))


def run_page_reconciliation(runs: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Logged page and row counts per run against what the pages record.

    ``page_rows`` holds one row per distinct page: run_id and its array length.
    """
    logged = runs.groupBy("run_id").agg(
        F.max("pages_fetched").alias("logged_pages"), F.max("rows_fetched").alias("logged_rows"))
    recorded = page_rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("recorded_pages"),
        F.sum("n_rows").cast("long").alias("recorded_rows"))
    both = logged.join(recorded, "run_id", "full_outer")
    rec_pages = F.coalesce(F.col("recorded_pages"), F.lit(0)).cast("long")
    rec_rows = F.coalesce(F.col("recorded_rows"), F.lit(0)).cast("long")
    matches = F.coalesce(
        (F.col("logged_pages") == rec_pages) & (F.col("logged_rows") == rec_rows), F.lit(False))
    return both.select(
        "run_id", "logged_pages", "logged_rows", rec_pages.alias("recorded_pages"),
        rec_rows.alias("recorded_rows"), matches.alias("matches"))
