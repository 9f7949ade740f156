"""Distribution helpers shared by the operators.

* ``bounded_broadcast`` broadcasts a side only after checking its row count,
  and leaves the join to a shuffle join above the bound.
* ``with_sequence`` numbers rows 1..n in a global order without moving them
  into one task: a range-partitioned sort, a staged table, per-partition
  counts (one row per partition) and a broadcast of their running offsets.
* ``rank_within_groups`` turns that global sequence into a 1-based position
  inside each group, so a group holding a third of all rows is still ranked
  by many tasks (the range partitioner splits it).
* ``exact_medians`` narrows the range of values that holds each group's middle until
  few enough values are left to look at them together.
* ``previous_row`` finds each row's predecessor within a key in time order.
  Rows are windowed per ``(key, time bucket)``, so a hot key is spread over its
  buckets; a bucket's first row takes the last row of the key's previous
  non-empty bucket from a small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinmill.staging import Scratch

# Row bound below which a join side is broadcast.  The asset dimension and the
# per-asset summaries are far below it; anything larger is shuffle-joined.
BROADCAST_ROW_LIMIT = 2_000_000

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition in bits 33+


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint only when the row count is proven to be within ``limit``."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_sequence(df: DataFrame, order: Sequence[str | Column], name: str,
                  start: int | Column = 0) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... in the given total order.

    The order should be total (end it with a unique column) for a
    deterministic numbering.
    """
    staged = Scratch(df.sparkSession, "sequence").save(
        df.orderBy(*_cols(order)).withColumn("_seq_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_seq_mid"), _PART_SHIFT)
    counts = staged.groupBy(part.alias("_seq_part")).agg(
        F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_mid").alias("_seq_first")
    )
    # One row per partition: the running offsets are a tiny ordered scan.
    before = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn(
        "_seq_offset", F.coalesce(F.sum("_seq_n").over(before), F.lit(0))
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        staged.join(F.broadcast(offsets), part == F.col("_seq_part"))
        .withColumn(
            name,
            (start_col + F.col("_seq_offset") + (F.col("_seq_mid") - F.col("_seq_first")) + 1)
            .cast("long"),
        )
        .drop("_seq_mid", "_seq_part", "_seq_n", "_seq_first", "_seq_offset")
    )


def rank_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                       name: str) -> DataFrame:
    """1-based position of each row inside its group under ``order``.

    Equivalent to ``row_number()`` over ``partitionBy(group).orderBy(order)``
    but computed from a global sort, so no single task holds a whole group.
    """
    seq = with_sequence(df, [*_cols(group), *_cols(order)], "_grp_seq")
    firsts = seq.groupBy(*group).agg(F.min("_grp_seq").alias("_grp_first"))
    firsts = bounded_broadcast(firsts)
    return (
        seq.join(firsts, [seq[g].eqNullSafe(firsts[g]) for g in group])
        .select(seq["*"], firsts["_grp_first"])
        .withColumn(name, (F.col("_grp_seq") - F.col("_grp_first") + 1).cast("int"))
        .drop("_grp_seq", "_grp_first")
    )


def exact_medians(df: DataFrame, key: str, value: str, most: int = 100_000) -> DataFrame:
    """``key, median`` of each group's values; nulls and rows without a key do not count.

    A group with more than ``most`` values is cut at approximate quantiles.  Exact counts
    between the cuts tell where its middle lies, and only that part is looked at again.  A
    value that is a cut is counted by itself, so one that fills half a group ends the search.
    """
    scratch = Scratch(df.sparkSession, "medians")
    rows = df.select(F.col(key).alias("k"), F.col(value).alias("v")).where(F.col("v").isNotNull())
    n = F.count(F.lit(1))
    # ``first`` and ``last`` are the places of the one or two middle values.
    parts = scratch.save(rows.groupBy("k").agg(
        F.min("v").alias("low"), F.max("v").alias("high"), n.alias("inside"),
        F.lit(0).cast("long").alias("before"), F.floor((n + 1) / 2).alias("first"),
        (F.floor(n / 2) + 1).alias("last"), F.lit(None).cast("double").alias("median")))
    large = F.col("median").isNull() & (F.col("inside") > most)
    while not parts.where(large).isEmpty():
        within = rows.join(bounded_broadcast(parts.where(large)), "k").where(
            F.col("v").between(F.col("low"), F.col("high")))
        cuts = within.groupBy("k").agg(F.percentile_approx(
            "v", [i / 64 for i in range(1, 64)], 1_000).alias("cuts"))
        cell = (2 * F.size(F.filter("cuts", lambda c: c < F.col("v")))
                + F.array_contains("cuts", F.col("v")).cast("int"))
        counted = within.join(bounded_broadcast(cuts), "k").groupBy(
            "k", "before", "first", "last", cell.alias("cell")).agg(
            F.min("v").alias("low"), F.max("v").alias("high"), n.alias("n"))
        # A group has at most 127 cells.
        end = F.col("before") + F.sum("n").over(Window.partitionBy("k").orderBy("cell"))
        middle = counted.withColumn("end", end).where(
            (F.col("end") >= F.col("first")) & (F.col("end") - F.col("n") < F.col("last")))
        narrowed = middle.groupBy("k", "first", "last").agg(
            n.alias("cells"), F.min("low").alias("low"), F.max("high").alias("high"),
            F.min_by("high", "cell").alias("left"), F.max_by("low", "cell").alias("right"),
            F.sum("n").alias("inside"), F.min(F.col("end") - F.col("n")).alias("before"))
        # Where the middle falls between two cells, their border values are the middle ones.
        known = (F.when(F.col("cells") > 1, (F.col("left") + F.col("right")) / 2)
                 .when(F.col("low") == F.col("high"), F.col("low")))
        parts = scratch.save(parts.where(~large).unionByName(
            narrowed.withColumn("median", known.cast("double")).select(*parts.columns)))
    scratch.drop(keep=1)
    rest = rows.join(bounded_broadcast(parts.where("median IS NULL")), "k").where(
        F.col("v").between(F.col("low"), F.col("high")))
    values = rest.groupBy("k", "before", "first", "last").agg(
        F.array_sort(F.collect_list("v")).alias("v"))
    picked = [F.get("v", F.col(place) - F.col("before") - 1) for place in ("first", "last")]
    return parts.where("median IS NOT NULL").select(F.col("k").alias(key), "median").unionByName(
        values.select(F.col("k").alias(key), ((picked[0] + picked[1]) / 2).alias("median")))


def previous_row(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                 bucket: Column, prefix: str = "prev_", position: str | None = None) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the predecessor's values.

    The predecessor is the previous row of the same ``key`` under ``order``
    (which must be total).  ``bucket`` must be non-decreasing in ``order``
    within a key, e.g. the hour of the event time.  Rows without a
    predecessor get nulls and ``_has_prev`` = false.  With ``position`` set,
    also adds the row's 1-based position within its key.
    """
    order_cols = list(order)
    keep = list(dict.fromkeys([*carry, *order_cols]))
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order_cols)
    local = b.withColumns({
        "_local_prev": F.lag(F.struct(*keep)).over(w),
        "_local_pos": F.row_number().over(w),
    })

    tail_key = F.struct(*order_cols)
    tails = b.groupBy(key, "_bucket").agg(
        F.max_by(F.struct(*keep), tail_key).alias("_tail"), F.count(F.lit(1)).alias("_n"))
    per_key = Window.partitionBy(key).orderBy("_bucket")
    earlier = per_key.rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.select(
        F.col(key).alias("_tk"), F.col("_bucket").alias("_tb"),
        F.lag("_tail").over(per_key).alias("_bucket_prev"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    joined = local.join(
        tails, (F.col(key) == F.col("_tk")) & (F.col("_bucket") == F.col("_tb")), "left"
    )
    prev = F.coalesce(F.col("_local_prev"), F.col("_bucket_prev"))
    out = joined.withColumn("_prev", prev)
    out = out.withColumns({f"{prefix}{c}": F.col("_prev")[c] for c in keep})
    out = out.withColumn("_has_prev", F.col("_prev").isNotNull())
    if position:
        out = out.withColumn(position, (F.col("_before") + F.col("_local_pos")).cast("long"))
    return out.drop("_local_prev", "_local_pos", "_tk", "_tb", "_bucket_prev", "_before",
                    "_prev", "_bucket")
