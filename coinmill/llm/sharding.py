"""Deal a corpus into shards of near equal size.

Records are put in the order of a hash of their text, so each shard is an even mix of the
corpus while copies of a text stand side by side.  The order is never sorted as a whole:

1. Records are drawn with a chance in proportion to their size, and the quantiles of the
   drawn keys are the boundaries of ranges.
2. Ranges that got too many rows for one task are divided again, at keys drawn from their
   own rows.  The key ends in the row's number, so even copies can be divided.
3. Each range is sorted by itself.  With the sizes of all ranges before it, every record
   knows how many bytes precede it in the whole order, and so its shard.

Only ids, sizes and hashes are moved, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinmill.llm.batches import read
from coinmill.operators.components import Scratch

SHARDS = 16
# Rows that a range should hold.  One with twice as many is divided again.
RANGE_ROWS = 500_000
LEAST_RANGES = 64
# Keys drawn for each boundary.
DRAWN = 16


def _key() -> Column:
    """Order of the records: by text, then by id; the row's number settles ties."""
    return F.struct("content", "record", "row")


def _described(docs: DataFrame) -> DataFrame:
    """Ids, sizes and keys of all rows; a null text takes no bytes but the closing one."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"),
        F.xxhash64("doc_id").alias("record"), F.monotonically_increasing_id().alias("row"))


def _drawn(rows: DataFrame, copies: Column, turn: int) -> DataFrame:
    """Every ``DRAWN``-th of the drawn keys in order; ``copies`` is how often a row is expected."""
    chance = F.pmod(F.xxhash64("content", "record", "row", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)
    times = F.floor(copies + chance).cast("int")
    keys = rows.where(times > 0).select(F.explode(F.array_repeat(_key(), times)).alias("key"))
    return keys.select("key", F.row_number().over(Window.orderBy("key")).alias("n")).where(
        F.col("n") % DRAWN == 0).select("key").distinct()


def _with_range(rows: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add ``range``: the number of boundaries up to the row's key, by binary search."""
    one = boundaries.agg(F.array_sort(F.collect_list("key")).alias("boundaries"))
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(24))))
    place = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("boundaries", at + step - 1) <= _key(), at + step).otherwise(at))
    return rows.join(F.broadcast(one)).select(*rows.columns, place.alias("range"))


def _ranges(scratch: Scratch, rows: DataFrame, total: int, n: int, range_rows: int) -> DataFrame:
    """All rows with a ``range`` of at most twice ``range_rows`` rows."""
    drawn = DRAWN * max(LEAST_RANGES, n // range_rows)
    boundaries = scratch.save(_drawn(rows, F.col("size") * (drawn / total), 0))
    turn = 0
    while True:
        ranged = _with_range(rows, boundaries)
        overfull = scratch.save(ranged.groupBy("range").agg(F.count(F.lit(1)).alias("rows"))
                                .where(F.col("rows") > 2 * range_rows))
        if overfull.isEmpty():
            return ranged
        turn += 1
        inside = ranged.join(F.broadcast(overfull.select("range")), "range", "left_semi")
        boundaries = scratch.save(boundaries.union(
            _drawn(inside, F.lit(2 * DRAWN / range_rows), turn)).distinct())


def assign_shards(docs: DataFrame, shards: int = SHARDS,
                  range_rows: int = RANGE_ROWS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's length in UTF-8 bytes plus one.  Shards are numbered from 0 and
    differ from the mean by less than the largest record; ``slot`` numbers a shard's records
    from 0 without gaps.  The outcome depends on the rows alone, not on how they are stored.

    Null texts count as empty.  Rows without a ``doc_id``, repeated rows and equal texts
    each get a slot of their own.  Other columns are not read.  An empty table has no rows;
    with fewer records than shards, some shards stay empty.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    rows = scratch.save(_described(docs))
    total, n = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    if not n:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"),
                           F.lit(0).cast("long").alias("slot"))
    ranged = _ranges(scratch, rows, total, n, range_rows)
    # One row for each range, so their order is a small sort.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("range").agg(F.sum("size").alias("b"), F.count(F.lit(1)).alias("r"))
    before = before.select("range", F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("bytes"),
                           F.coalesce(F.sum("r").over(earlier), F.lit(0)).alias("rows"))
    within = Window.partitionBy("range").orderBy("content", "record", "row")
    end = F.col("bytes") + F.sum("size").over(within)
    # A record belongs where its middle lies.
    middle = (2 * end - F.col("size")).cast("decimal(20,0)")
    placed = scratch.save(ranged.join(F.broadcast(before), "range").select(
        "doc_id", "size", "text_crc32",
        F.floor(middle * shards / F.lit(2 * total)).cast("int").alias("shard"),
        (F.col("rows") + F.row_number().over(within)).alias("place")))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    scratch.drop(keep=1)
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of near equal bytes."""
    return assign_shards(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
