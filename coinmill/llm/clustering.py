"""Exact k-means over embeddings in integer arithmetic, by dictionaries of subvectors.

Components are scaled to integers, so sums, means and distances are exact and do not depend
on how rows are spread over tasks.  Vectors are cut into blocks of two dimensions.  Each
chunk of rows is stored once as dictionaries, which list the distinct subvectors of every
block, and codes, which say where each row's subvectors stand in them.  A round computes the
distance of every listed subvector to its part of each centroid once; a row's distance to a
centroid is then the sum of the entries under its codes.  Sums for the new centroids come
from how often each code occurs in a cluster.  Nothing is rounded or left out, so the result
equals that of plain k-means over the same integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.llm.batches import read
from coinmill.llm.vectors import as_matrix, finite
from coinmill.operators.components import Scratch

DIMS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
# Up to this size, squared distances of 64 components fit 64 bits.
LARGEST = 2 ** 27 / SCALE
# A dictionary has at most this many entries, so that codes take two bytes.
CHUNK_ROWS = 65_536
_ROWS_AT_ONCE = 8_192

_CHUNK = "entries array<int>, dictionaries binary, codes binary"


def _integers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors).astype(np.int32)


class Chunk:
    """Rows of an even number of dimensions, as subvectors of two and codes."""

    def __init__(self, dictionaries: list[np.ndarray], codes: np.ndarray):
        self.dictionaries, self.codes = dictionaries, codes

    @classmethod
    def encode(cls, rows: np.ndarray) -> Chunk:
        # Two 32-bit components side by side are one 64-bit word.
        words = np.ascontiguousarray(rows, np.int32).view(np.int64)
        found = [np.unique(block, return_inverse=True) for block in words.T]
        return cls([d.view(np.int32).reshape(-1, 2) for d, _ in found],
                   np.array([c for _, c in found], np.uint16).reshape(len(found), len(rows)))

    def stored(self) -> dict:
        return {"entries": [len(d) for d in self.dictionaries],
                "dictionaries": np.concatenate(self.dictionaries).tobytes(),
                "codes": self.codes.tobytes()}

    @classmethod
    def load(cls, stored: dict) -> Chunk:
        listed = np.frombuffer(stored["dictionaries"], np.int32).reshape(-1, 2)
        codes = np.frombuffer(stored["codes"], np.uint16).reshape(len(stored["entries"]), -1)
        return cls(np.split(listed, np.cumsum(stored["entries"])[:-1]), codes)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest centroid, the first of equals, and its squared distance."""
        tables = []
        for at, listed in enumerate(self.dictionaries):
            away = listed[:, None, :].astype(np.int64) - centroids[None, :, 2 * at:2 * at + 2]
            tables.append((away * away).sum(axis=2))
        number = np.empty(self.codes.shape[1], np.int64)
        distance = np.empty_like(number)
        for start in range(0, len(number), _ROWS_AT_ONCE):
            part = slice(start, start + _ROWS_AT_ONCE)
            total = sum(table[codes[part]] for table, codes in zip(tables, self.codes))
            number[part] = total.argmin(axis=1)
            distance[part] = total.min(axis=1)
        return number, distance

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Sums of each cluster's rows: subvectors times their number of occurrences."""
        blocks = []
        for listed, codes in zip(self.dictionaries, self.codes):
            times = np.bincount(cluster * len(listed) + codes, minlength=clusters * len(listed))
            blocks.append(times.reshape(clusters, -1) @ listed.astype(np.int64))
        return np.concatenate(blocks, axis=1)


def _encoded(kept: DataFrame, dims: int) -> DataFrame:
    """The vectors in chunks, each with its rows' ids."""
    kind = kept.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = _integers(np.concatenate([as_matrix(b.column("vector"), dims) for b in waiting]))
            if dims % 2:
                rows = np.pad(rows, ((0, 0), (0, 1)))
            stored = Chunk.encode(rows).stored()
            ids = pa.concat_arrays([b.column("vec_id") for b in waiting])
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 pa.array([stored["entries"]], pa.list_(pa.int32())),
                 pa.array([stored["dictionaries"]]), pa.array([stored["codes"]])],
                ["vec_ids", "entries", "dictionaries", "codes"])

        waiting, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                if rows + part.num_rows > CHUNK_ROWS:
                    yield chunk(waiting)
                    waiting, rows = [], 0
                waiting.append(part)
                rows += part.num_rows
        if rows:
            yield chunk(waiting)

    return kept.mapInArrow(run, f"vec_ids array<{kind}>, {_CHUNK}")


def _first_centroids(kept: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """Vectors with the smallest hashes of seed and id; rows without an id come last."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = kept.orderBy(hashed.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return _integers(np.array([r["vector"] for r in rows])).astype(np.int64)


def _moved(chunks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of each centroid's vectors; a centroid without any stays."""
    clusters, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((clusters, dims), np.int64)
        rows = np.zeros(clusters, np.int64)
        for batch in batches:
            for at in range(batch.num_rows):
                chunk = Chunk.load(batch.slice(at, 1).to_pylist()[0])
                cluster, _ = chunk.nearest(centroids)
                total += chunk.sums(cluster, clusters)
                rows += np.bincount(cluster, minlength=clusters)
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(rows[used]), pa.array(total[used].tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"])

    parts = chunks.select("entries", "dictionaries", "codes").mapInArrow(
        run, "cluster long, n long, sums array<long>")
    # Each task gives a row for each of its clusters, so this moves little at any size.
    summed = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(
        F.sum(F.get("sums", F.lit(d)).cast("decimal(28,0)")) for d in range(dims))).alias("sums"))
    moved = centroids.copy()
    for row in summed.collect():
        moved[row["cluster"]] = [int(total) // row["n"] for total in row["sums"]]
    return moved


def _assigned(chunks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of every row."""
    kind = chunks.schema["vec_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, chunks = batch.column("vec_ids"), batch.drop_columns("vec_ids")
            for at in range(batch.num_rows):
                stored = chunks.slice(at, 1).to_pylist()[0]
                cluster, distance = Chunk.load(stored).nearest(centroids)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, 1).flatten(), pa.array(cluster, pa.int32()), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])

    return chunks.mapInArrow(run, f"vec_id {kind}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dims: int = DIMS, seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """``vec_id, cluster, distance`` of every usable vector, and ``cluster, centroid``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read.  Usable are
    vectors of ``dims`` components, none of them null, NaN, infinite or ``LARGEST`` or more
    in size; other rows are left out.  Components count in units of 1 / ``SCALE``, rounded
    down.  A vector equally near to several centroids goes to the first.  Repeated rows are
    kept and counted each.  With fewer vectors than clusters, each vector is a centroid; an
    empty table has no clusters.
    """
    spark = vectors.sparkSession
    kept = finite(vectors, LARGEST).where(F.size("vector") == dims)
    centroids = _first_centroids(kept, clusters, seed)
    if not len(centroids):
        return (kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")),
                spark.createDataFrame([], "cluster int, centroid array<long>"))
    centroids = np.pad(centroids, ((0, 0), (0, dims % 2)))
    chunks = Scratch(spark, "clusters").save(_encoded(kept, dims))
    for _ in range(rounds):
        centroids = _moved(chunks, centroids)
    return _assigned(chunks, centroids), spark.createDataFrame(
        [(i, c[:dims]) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in forty clusters, with each cluster's inertia and a digest of its centroid."""
    rows, centroids = cluster_vectors(read(spark, data_dir, "embeddings"))
    # One row for each cluster.
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    digest = centroids.select("cluster", F.sha2(F.array_join(
        F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return (rows.join(F.broadcast(inertia), "cluster").join(F.broadcast(total))
            .join(F.broadcast(digest), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
