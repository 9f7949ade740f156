"""Runs over a warehouse: refresh, replay, rebuild, repairs and audits.

Every run stages its tables under a fresh run id, checks what it staged, and
publishes with one marker row.  Bronze is only ever read here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from coinmill.operators import checks, facts, layers, reports, star, timeseries
from coinmill.operators import moments as M
from coinmill.operators.cleaning import clean_snapshots, with_identity, without_identity
from coinmill.operators.distribution import bounded_broadcast
from coinmill.plans.warehouse import BRONZE_COLUMNS, Warehouse
from coinmill.sources.tables import empty_table
from coinmill.staging import Scratch


class PublishRefused(RuntimeError):
    """A staged run failed its audit; readers keep the previous run."""


@dataclass
class RunResult:
    run_id: int
    dim: DataFrame
    new_facts: DataFrame
    overview: DataFrame
    statistics: DataFrame
    fresh_statistics: DataFrame
    set_aside: DataFrame
    audit: DataFrame


def _max_id(df: DataFrame) -> int:
    return int(df.agg(F.max("id")).first()[0] or 0)


def _stage_facts(wh: Warehouse, rows: DataFrame, table: str, run_id: int,
                 key: str = "run_id") -> tuple[DataFrame, int]:
    """Staged facts and their highest id, which is found while they are written."""
    seen = Observation()
    staged = wh.stage(rows.observe(seen, F.max("id").alias("top")), table, run_id, key=key)
    return staged, int(seen.get["top"] or 0)


def _audit_or_refuse(audit: DataFrame) -> DataFrame:
    rows = audit.collect()
    bad = {r["check_name"]: r["violations"] for r in rows if r["violations"]}
    if bad:
        raise PublishRefused(f"staged run failed its audit: {bad}")
    return audit


def refresh(wh: Warehouse, bronze: DataFrame, run_time: str, mode: str = "incremental",
            kind: str = "refresh") -> RunResult:
    """Clean the given bronze, upsert the dimension, append facts, recompute both
    reports and publish them together.

    ``mode='incremental'`` appends facts only for cleaned rows no published
    fact has loaded yet, whatever their ids, so late landings are never missed;
    ``mode='reappend'`` appends every cleaned row again,
    as the legacy replay did.  ``bronze`` must hold whole batches.

    Where the dimension repeats a coin_id, facts of the rows that it loses move to the
    row that stays; such a run publishes a rewritten fact base.
    """
    if mode not in ("incremental", "reappend"):
        raise ValueError(f"unknown fact mode {mode!r}")
    return _load(wh, wh.begin(kind), clean_snapshots(bronze), run_time, mode, kind)


def catch_up(wh: Warehouse, run_time: str) -> RunResult:
    """Load what was landed since the last such run, as ``refresh`` over all bronze would.

    Only batches that the new landings brought rows for are cleaned, together with what
    they held before: an earlier copy of a quote hides a later one.  Bronze ids rise with
    every landing, so a row once loaded is never hidden afterwards.  The landings count as
    loaded when the run is published.
    """
    run_id = wh.begin("catch_up")
    new = wh.stage(wh.waiting_landings(), "loaded_landings", run_id)
    cleaned = clean_snapshots(wh.touched_bronze(new)).join(
        F.broadcast(new), "landing_id", "left_semi").select(*BRONZE_COLUMNS)
    return _load(wh, run_id, cleaned, run_time, "incremental", "catch_up")


def fill_gaps(wh: Warehouse, bronze: DataFrame, quotes: DataFrame, run_time: str) -> DataFrame:
    """Load another source's quotes where the first source has holes, and publish both reports.

    ``bronze`` is the first source's, without the other's; ``quotes`` are landed rows of the
    other.  Quotes in a gap whose price is far off both sides go to ``quarantine_rows``.
    Assets keep the names that the first source gave them.  The landings of ``quotes`` count
    as loaded, so ``catch_up`` leaves the rest of them alone.  Returns the quotes that became
    facts with their gap; a second run over the same rows adds none.
    """
    run_id = wh.begin("fill_gaps")
    # The search reads both twice, for the rows and for a summary of each asset's hours.
    cleaned = clean_snapshots(quotes).persist(StorageLevel.MEMORY_AND_DISK)
    gaps = timeseries.priced_gaps(bronze).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = Scratch(wh.spark, "gap-quotes").save(layers.gap_quotes(cleaned, gaps))
    finally:
        cleaned.unpersist()
        gaps.unpersist()
    wh.stage(wh.landings_of(quotes), "loaded_landings", run_id)
    filling = found.where(~F.col("wrong"))
    unknown = filling.join(wh.dim(), "coin_id", "left_anti")
    done = _load(wh, run_id, filling, run_time, "incremental", "fill_gaps", naming=unknown,
                 set_aside=found.where("wrong").select(*quotes.columns))
    return filling.join(done.new_facts.select("bronze_id"), F.col("id") == F.col("bronze_id")).select(
        "page_id", "position", "coin_id", "last_updated", F.col("current_price").alias("price"),
        "gap_start", "gap_end")


def _load(wh: Warehouse, run_id: int, cleaned: DataFrame, run_time: str, mode: str, kind: str,
          naming: DataFrame | None = None, set_aside: DataFrame | None = None) -> RunResult:
    """Bring cleaned rows into the star and publish the run.

    Assets are named by ``naming`` and the quarantine gets ``set_aside``, if given; else both
    come from the cleaned rows.
    """
    latest, prior = wh.latest(), wh.moments()
    # Cleaned once per run: the dedupe shuffle feeds the set-aside rows, the
    # dimension and the new facts.  Lost partitions are recomputed from the
    # plan.
    cleaned = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        set_aside = wh.stage(without_identity(cleaned) if set_aside is None else set_aside,
                             "quarantine_rows", run_id)
        named = with_identity(cleaned)
        current_facts = wh.facts()
        known_top = latest["max_fact_id"] if latest is not None else None
        id_base = known_top if known_top is not None else _max_id(current_facts)
        replaced = star.replaced_keys(wh.dim())
        if naming is None:
            naming = named if prior is None else star.naming_rows(named, wh.dim(), prior)
        dim = wh.stage(star.upsert_dimension(wh.dim(), naming), "dim_asset", run_id)
        base_run = latest["fact_base_run"] if latest is not None else None
        moved = None
        if not replaced.isEmpty() and not current_facts.join(bounded_broadcast(replaced), F.col(
                "dim_id") == F.col("dropped_id"), "left_semi").isEmpty():
            moved = wh.stage(star.repoint_facts(current_facts, replaced), "fact_base", run_id)
            base_run = run_id
        rows = star.unloaded_rows(named, current_facts) if mode == "incremental" else named
        new_facts, top = _stage_facts(
            wh, star.facts_from_cleaned(rows, dim, run_time, run_id, id_base),
            "fact_market", run_id, key="load_id")
    finally:
        cleaned.unpersist()
    if moved is not None:
        moments = M.fact_moments(moved.unionByName(new_facts))
    elif prior is not None:
        # Only this run's facts are read: they fold into the last moments.
        moments = M.merge_moments(prior, M.fact_moments(new_facts))
    else:
        moments = M.fact_moments(wh.facts(staged_run=run_id))
    overview, statistics, fresh_statistics = _publishable_gold(
        wh, moments, dim, run_id, run_time)

    audit = _audit_or_refuse(checks.staged_run_audit(dim, new_facts))
    wh.publish(run_id, run_time, kind, base_run, max_fact_id=max(id_base, top))
    return RunResult(run_id, dim, new_facts, overview, statistics, fresh_statistics,
                     set_aside, audit)


def sync(wh: Warehouse, bronze: DataFrame, run_time: str) -> RunResult:
    """Make the facts those that cleaning all of bronze gives, and publish both reports anew.

    Runs only ever append facts.  One whose quote was since hidden by a copy with a lower
    id, or dropped by a changed rule, stays until this run takes it back.  So do repeated
    loads of a row, and facts whose values or asset no longer match.  Facts are not
    rewritten: the run marks those that readers must leave out and appends what is missing.
    A fact that stays, or is replaced for its values, keeps its id.
    """
    run_id = wh.begin("sync")
    latest, held = wh.latest(), wh.facts()
    known_top = latest["max_fact_id"] if latest is not None else None
    id_base = known_top if known_top is not None else _max_id(held)
    cleaned = clean_snapshots(bronze).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        set_aside = wh.stage(without_identity(cleaned), "quarantine_rows", run_id)
        named = with_identity(cleaned)
        dim = wh.stage(star.upsert_dimension(wh.dim(), named), "dim_asset", run_id)
        due = star.facts_from_cleaned(named, dim, run_time, run_id, id_base)
        changes = star.fact_changes(held, due).persist(StorageLevel.MEMORY_AND_DISK)
        new_facts = wh.stage(changes.where("added IS NOT NULL").select("added.*"),
                             "fact_market", run_id, key="load_id")
        wh.stage(changes.where("removed IS NOT NULL").select("removed.*"), "removed_facts", run_id)
        changes.unpersist()
    finally:
        cleaned.unpersist()
    overview, statistics, fresh_statistics = _publishable_gold(
        wh, M.fact_moments(wh.facts(staged_run=run_id)), dim, run_id, run_time)
    audit = _audit_or_refuse(checks.staged_run_audit(dim, new_facts))
    wh.publish(run_id, run_time, "sync", latest["fact_base_run"] if latest is not None else None,
               max_fact_id=max(id_base, _max_id(new_facts)))
    return RunResult(run_id, dim, new_facts, overview, statistics, fresh_statistics,
                     set_aside, audit)


def backfill_newest_first(wh: Warehouse, bronze: DataFrame, run_time: str) -> DataFrame:
    """Load bronze in one run per calendar year of landing, the newest year first.

    Recent prices are published after the first run.  Each run cleans its own year only;
    names stay those of the last-landed row.  Returns every fact with its asset and the
    number of the run that loaded it.
    """
    year = F.year("ingestion_time")
    years = bronze.groupBy(year.alias("year")).agg(F.min("id"), F.max("id")).collect()
    number = F.lit(None).cast("int")
    for n, (landed, low, high) in enumerate(sorted(years, reverse=True), start=1):
        # Ids mostly rise with landing, so statistics of the bronze files rule most of the
        # other years out.
        rows = bronze.where((year == landed) & F.col("id").between(low, high))
        done = refresh(wh, rows, run_time, kind="backfill")
        number = F.when(F.col("load_id") == done.run_id, F.lit(n)).otherwise(number)
    facts_by_run = wh.facts().withColumn("run", number)
    return star.star_join(facts_by_run, wh.dim(),
                          ["bronze_id", "run", "coin_id", "symbol", "name_", "prices"])


def _publishable_gold(wh: Warehouse, moments: DataFrame, dim: DataFrame, run_id: int,
                      run_time: str, prior_overview: DataFrame | None = None,
                      prior_statistics: DataFrame | None = None):
    """Stage the run's moments and both reporting tables derived from them.

    The moments (one row per asset) are written first; the summary and both
    upserts then read that small table instead of the facts.
    """
    staged = wh.stage(moments, "gold_moments", run_id)
    # One row per asset, read by both upserts and their checks.
    summary = M.summary_from_moments(staged, dim).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fresh_overview = reports.overview_from_summary(summary)
        fresh_statistics = reports.statistics_from_summary(summary)
        overview = wh.stage(
            reports.upsert_overview(wh.overview() if prior_overview is None else prior_overview,
                                    fresh_overview, run_time),
            "market_overview", run_id)
        statistics = wh.stage(
            reports.upsert_statistics(
                wh.statistics() if prior_statistics is None else prior_statistics,
                fresh_statistics, run_time),
            "market_statistics", run_id)
    finally:
        summary.unpersist()
    return overview, statistics, fresh_statistics


def rebuild(wh: Warehouse, bronze: DataFrame, run_time: str) -> RunResult:
    """Rebuild silver and gold from bronze alone: a fresh dimension, one fact
    per cleaned row and both reports, published as a new fact base."""
    spark = wh.spark
    run_id = wh.begin("rebuild")
    cleaned = clean_snapshots(bronze).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        set_aside = wh.stage(without_identity(cleaned), "quarantine_rows", run_id)
        named = with_identity(cleaned)
        dim = wh.stage(star.upsert_dimension(empty_table(spark, "asset_dim"), named),
                       "dim_asset", run_id)
        base, top = _stage_facts(wh, star.facts_from_cleaned(named, dim, run_time, run_id, 0),
                                 "fact_base", run_id)
    finally:
        cleaned.unpersist()
    overview, statistics, fresh_statistics = _publishable_gold(
        wh, M.fact_moments(base), dim, run_id, run_time,
        empty_table(spark, "overview_prior"), empty_table(spark, "statistics_prior"))
    audit = _audit_or_refuse(checks.staged_run_audit(dim, base))
    wh.publish(run_id, run_time, "rebuild", run_id, max_fact_id=top)
    return RunResult(run_id, dim, base, overview, statistics, fresh_statistics, set_aside, audit)


def rewrite_facts(wh: Warehouse, rewritten: DataFrame, run_time: str, kind: str) -> RunResult:
    """Publish a rewritten fact history (e.g. compacted or migrated) as a new
    fact base, with both reports recomputed from it.  The dimension carries
    over unchanged; the reports count an asset's facts together even where the
    dimension repeats its coin_id."""
    run_id = wh.begin(kind)
    dim = wh.stage(wh.dim(), "dim_asset", run_id)
    base = wh.stage(rewritten, "fact_base", run_id)
    counted = star.repoint_facts(base, star.replaced_keys(dim))
    overview, statistics, fresh_statistics = _publishable_gold(
        wh, M.fact_moments(counted), star.current_dimension(dim), run_id, run_time)
    wh.publish(run_id, run_time, kind, run_id, max_fact_id=_max_id(base))
    empty = base.limit(0)
    return RunResult(run_id, dim, base, overview, statistics, fresh_statistics, empty,
                     empty.select(F.lit("none").alias("check_name")))


def compact_facts(wh: Warehouse, run_time: str) -> RunResult:
    """Drop re-appended facts: each bronze row keeps its earliest fact."""
    return rewrite_facts(wh, facts.compact_repeated_facts(wh.facts()), run_time, "compact")


def normalize_facts(wh: Warehouse, run_time: str) -> RunResult:
    """Rewrite legacy NaN 24-hour changes as null."""
    return rewrite_facts(wh, facts.with_normalized_changes(wh.facts()), run_time, "normalize")


def stage_and_publish(wh: Warehouse, dim: DataFrame, fact: DataFrame, run_time: str) -> DataFrame:
    """Stage a dimension and fact history as a run, audit them, and publish
    only when the audit is clean.  Returns the audit with its verdict."""
    run_id = wh.begin("stage")
    staged_dim = wh.stage(dim, "dim_asset", run_id)
    staged_facts = wh.stage(fact, "fact_base", run_id)
    counts = checks.staged_run_audit(staged_dim, staged_facts)
    rows = counts.collect()
    ok = all(r["violations"] == 0 for r in rows)
    if ok:
        _publishable_gold(wh, M.fact_moments(staged_facts), staged_dim, run_id, run_time)
        wh.publish(run_id, run_time, "stage", run_id, max_fact_id=_max_id(staged_facts))
    return counts.withColumn("published", F.lit(ok))
