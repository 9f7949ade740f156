"""Whiten embeddings: uncorrelated components of variance one, from an exact covariance.

Entries are scaled to integers.  The covariance needs the sums of the products of every two
dimensions; they are found without multiplying entries.  In a chunk of rows each dimension
is shifted to start at zero and cut into bit planes: plane ``a`` packs bit ``a`` of all rows
into machine words.  The rows in which bit ``a`` of one dimension meets bit ``b`` of another
are counted by AND and popcount, and each counts ``2 ** (a + b)``.  Sums of chunks are added
as integers, and are also centred as integers; only then do they become floating-point
numbers, for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.llm.batches import read
from coinmill.llm.vectors import as_matrix, finite

SCALE = 1024
COMPONENTS = 8
# Products of entries up to this size can be summed over 10**13 rows in 38 digits.
LARGEST = 2.0 ** 30
_CHUNK_ROWS = 16_384


def bit_planes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed planes of non-negative integers, with each plane's dimension and bit."""
    bits = np.arange(max(1, int(rows.max()).bit_length()))
    padded = np.ascontiguousarray(np.pad(rows, ((0, -len(rows) % 64), (0, 0))).T)
    planes = np.array([np.packbits((padded >> bit & 1).astype(np.uint8), axis=1).view(np.uint64)
                       for bit in bits])
    bit, dim = np.nonzero(planes.any(axis=2))
    return planes[bit, dim], dim, bit


def sums_and_products(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of the columns, and of the products of every two columns."""
    low = rows.min(axis=0)
    planes, dim, bit = bit_planes(rows - low)
    # Where bits are high, sums of weighted counts need more than 64 bits.
    exact = np.int64 if not len(bit) or bit.max() < 24 else object
    weights = np.zeros((len(planes), rows.shape[1]), exact)
    weights[np.arange(len(planes)), dim] = [1 << int(b) for b in bit]
    together = np.zeros((len(planes), len(planes)), np.int64)
    for at, plane in enumerate(planes):
        together[at, at:] = np.bitwise_count(plane & planes[at:]).sum(axis=1, dtype=np.int64)
    own = together.diagonal().copy()
    together += np.triu(together, 1).T
    sums = (own @ weights).astype(object)
    products = (weights.T @ (together @ weights)).astype(object)
    low, n = low.astype(object), len(rows)
    products += np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
    return sums + n * low, products


@dataclass(frozen=True)
class Whitening:
    """What whitening takes from the corpus: its size, sums and main directions."""

    n: int
    sums: np.ndarray  # of each dimension's integers
    directions: np.ndarray  # unit eigenvectors of the covariance, one in each column
    variances: np.ndarray  # along the directions, falling; zero where nothing varies
    total_variance: float

    def deviations(self, integers: np.ndarray) -> np.ndarray:
        """``n`` times each entry's distance from its dimension's mean, exactly."""
        most = self.n * int(np.abs(integers).max(initial=0)) + max(map(abs, self.sums), default=0)
        exact = np.int64 if most < 2 ** 63 else object
        return self.n * integers.astype(exact) - self.sums.astype(exact)

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        """Components of variance one; NaN along directions without variance."""
        along = (deviations / self.n).astype(float) @ self.directions
        spread = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return along / spread


def _integers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors).astype(np.int64)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that are whitened.

    Rows with a null vector, or with an entry that is null, NaN, infinite or ``LARGEST`` or
    more in size, are left out.  So are vectors of another length than most have.
    """
    kept = finite(vectors, LARGEST)
    lengths = kept.groupBy(F.size("vector").alias("dims")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    return kept.where(F.size("vector") == F.lit(usual["dims"] if usual else 0))


def _each_chunk(batches: Iterator[pa.RecordBatch], dims: int):
    """Ids and integers of bounded numbers of rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK_ROWS):
            part = batch.slice(start, _CHUNK_ROWS)
            yield part.column("vec_id"), _integers(as_matrix(part.column("vector"), dims))


def fit(kept: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``usable`` vectors; nothing where there are none."""
    first = kept.first()
    if first is None or not first["vector"]:
        return None
    dims = len(first["vector"])
    number = pa.decimal128(38, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        for _, rows in _each_chunk(batches, dims):
            more = sums_and_products(rows)
            n, sums, products = n + len(rows), sums + more[0], products + more[1]
        if n:
            # The sums stand in a column before the products.
            table = np.column_stack([sums, products])
            i, j = np.indices(table.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()),
                 pa.array(table.ravel().tolist(), number), pa.array([n] * table.size)],
                ["i", "j", "value", "n"])

    # Every task gives a table of dims * (dims + 1) numbers, however many rows it has.
    parts = kept.mapInArrow(run, "i int, j int, value decimal(38,0), n long")
    added = parts.groupBy("i", "j").agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
    table = np.zeros((dims, dims + 1), object)
    for row in added.collect():
        table[row["i"], row["j"]], n = int(row["value"]), row["n"]
    sums, products = table[:, 0], table[:, 1:]
    covariance = ((n * products - np.outer(sums, sums)) / n ** 2).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    falling = np.argsort(variances)[::-1][:components]
    variances = variances[falling]
    # What rounding leaves of a direction without variance.
    variances = np.where(variances > dims * np.finfo(float).eps * variances[0], variances, 0.0)
    return Whitening(n, sums, directions[:, falling], variances, float(np.trace(covariance)))


def identity_error(kept: DataFrame, fitted: Whitening) -> float:
    """Largest difference of the whitened vectors' covariance from the identity, as measured.

    Directions without variance do not count.
    """
    dims, varying = len(fitted.sums), np.flatnonzero(fitted.variances > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(varying), len(varying)))
        for _, rows in _each_chunk(batches, dims):
            whitened = fitted.whiten(fitted.deviations(rows))[:, varying]
            products += whitened.T @ whitened
        i, j = np.indices(products.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel(), pa.int32()), pa.array(
            j.ravel(), pa.int32()), pa.array(products.ravel())], ["i", "j", "product"])

    off = (kept.mapInArrow(run, "i int, j int, product double").groupBy("i", "j")
           .agg((F.sum("product") / fitted.n).alias("covariance"))
           .agg(F.max(F.abs(F.col("covariance") - (F.col("i") == F.col("j")).cast("double")))))
    return off.first()[0] or 0.0


def whiten(kept: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` of every ``usable`` vector.

    ``deviation`` is the squared distance from the mean times ``n`` squared, exactly.
    ``whitened`` has a number for each direction, null where nothing varies.  Repeated rows
    stay repeated.
    """
    dims = len(fitted.sums)
    kind = kept.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _each_chunk(batches, dims):
            deviations = fitted.deviations(rows)
            # Squares may need more than 64 bits.
            wide = deviations.astype(object)
            whitened = fitted.whiten(deviations)
            values = pa.array(whitened.ravel(), from_pandas=True)
            ends = pa.array(np.arange(len(rows) + 1) * whitened.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array((wide * wide).sum(axis=1).tolist(), pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(ends, values)], ["vec_id", "deviation", "whitened"])

    return kept.mapInArrow(run, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight whitened components of every embedding, one row for each, and the fit's quality.

    A deviation too large for 64 bits is null.
    """
    kept = usable(read(spark, data_dir, "embeddings"))
    fitted = fit(kept)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    if fitted is None:
        return spark.createDataFrame([], schema)
    total = fitted.total_variance
    explained = F.array(*(F.lit(float(v / total) if total else None).cast("double")
                          for v in fitted.variances))
    return (whiten(kept, fitted)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    F.expr("try_cast(deviation AS long)").alias("deviation"),
                    F.col("value").alias("whitened"), F.get(explained, F.col("at")).alias("explained"),
                    F.lit(identity_error(kept, fitted)).alias("identity_error")))
