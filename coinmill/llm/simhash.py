"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint is 64 bits, each the majority of that bit over the
hashes of its word shingles.  Fingerprints are linked when they differ in at
most ``radius`` bits, and documents fall into the connected components of those
links.

Links are searched among distinct fingerprints only, so exact copies cost one
entry however many there are.  The 64 bits are cut into eight bytes; two
fingerprints within two bits agree in at least six of them, so each fingerprint
is filed under the 28 choices of six bytes.  The two bytes left free bound a file
to 65,536 fingerprints, whatever the corpus holds.  Within a file the comparison
is bit-sliced: plane p holds bit p of 64 fingerprints in each machine word,
differences are added up with bitwise carry-save counters, and words in which
every fingerprint is beyond the radius are dropped at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.llm.batches import as_bytes, id_and_text, map_pieces, read
from coinmill.operators.components import component_roots
from coinmill.operators.distribution import bounded_broadcast
from coinmill.staging import Scratch

SEED = 42
_HASHES_AT_ONCE = 65_536
_QUERIES_AT_ONCE = 256
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


# --- fingerprints ------------------------------------------------------------------

def fingerprint(text: bytes, shingle_words: int = 3) -> bytes:
    """The eight fingerprint bytes of a UTF-8 text, highest bit first.

    A-Z are lower-cased; words are divided by ASCII white space.  A text with
    fewer words than a shingle is hashed whole; one without words gets zeros.
    """
    words = text.lower().split()
    if not words:
        return bytes(8)
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(shingles), _HASHES_AT_ONCE):
        hashes = b"".join(map(xxhash.xxh64_digest, shingles[start:start + _HASHES_AT_ONCE],
                              repeat(SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return np.packbits(2 * set_bits > len(shingles)).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed long) for every row."""

    def make():
        def work(piece: pa.RecordBatch) -> dict:
            found = b"".join(fingerprint(t, shingle_words) for t in as_bytes(piece.column("text")))
            return {"doc_id": piece.column("doc_id"),
                    "bits": pa.array(np.frombuffer(found, ">i8").astype(np.int64))}
        return work

    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_pieces(docs, f"doc_id {kind}, bits long", make)


# --- bit-sliced comparison ----------------------------------------------------------

def _planes(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit planes of the bits that vary, and those bits' numbers.

    Row p of the planes has bit p of fingerprint 64 * w + i at bit i of word w.
    """
    differing = np.bitwise_or.reduce(prints) ^ np.bitwise_and.reduce(prints)
    numbers = np.flatnonzero((differing >> np.arange(64, dtype=np.uint64)) & np.uint64(1))
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    planes = [np.packbits(((padded >> np.uint64(p)) & np.uint64(1)).astype(np.uint8),
                          bitorder="little").view("<u8") for p in numbers]
    return np.array(planes, np.uint64).reshape(len(numbers), -1), numbers.astype(np.uint64)


def _near(queries: np.ndarray, planes: np.ndarray, numbers: np.ndarray, wanted: np.ndarray,
          radius: int) -> np.ndarray:
    """Words marking which ``wanted`` fingerprints are within the radius of any query."""
    blocks = np.flatnonzero(wanted)
    query_of = np.repeat(np.arange(len(queries)), len(blocks))
    block_of = np.tile(blocks, len(queries))
    far = ~wanted[block_of]
    # counter[i] holds bit i of 64 distances in each word.
    counter = [np.zeros(len(block_of), np.uint64) for _ in range((radius + 1).bit_length())]
    for plane, number in zip(planes, numbers):
        own = ((queries >> number) & np.uint64(1)) * _ALL
        carry = plane[block_of] ^ own[query_of]
        beyond = _ALL
        for i, bits in enumerate(counter):
            counter[i], carry = bits ^ carry, bits & carry
            beyond = beyond & (counter[i] if (radius + 1) >> i & 1 else ~counter[i])
        far |= beyond
        alive = far != _ALL
        if 2 * np.count_nonzero(alive) < len(alive):
            query_of, block_of, far = query_of[alive], block_of[alive], far[alive]
            counter = [bits[alive] for bits in counter]
            if not len(block_of):
                break
    found = np.zeros_like(wanted)
    np.bitwise_or.at(found, block_of, ~far)
    return found


def _marked(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little"))


def local_groups(prints: np.ndarray, radius: int) -> np.ndarray:
    """For distinct fingerprints, the position of the first member of each one's group."""
    planes, numbers = _planes(prints)
    unseen = np.packbits(np.arange(planes.shape[1] * 64) < len(prints),
                         bitorder="little").view("<u8").astype(np.uint64)
    first = np.arange(len(prints))
    for start in range(len(prints)):
        word, bit = start // 64, np.uint64(1) << np.uint64(start % 64)
        if not unseen[word] & bit:
            continue
        unseen[word] ^= bit
        frontier = np.array([start])
        while len(frontier):
            reached = []
            for at in range(0, len(frontier), _QUERIES_AT_ONCE):
                found = _near(prints[frontier[at:at + _QUERIES_AT_ONCE]], planes, numbers,
                              unseen, radius)
                unseen &= ~found
                reached.append(_marked(found))
            frontier = np.concatenate(reached)
            first[frontier] = start
    return first


# --- links over the whole corpus ----------------------------------------------------

def _filed(prints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint under every choice of the bytes that a close one may share."""
    keys = []
    for number, kept in enumerate(combinations(range(8), 8 - radius)):
        mask = sum(0xFF << (8 * i) for i in kept)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("choice"),
                             F.col("bits").bitwiseAND(F.lit(signed)).alias("shared")))
    return prints.select("bits", F.explode(F.array(*keys)).alias("file")).select(
        "file.choice", "file.shared", "bits")


def _links(radius: int):
    """Link each fingerprint of a file to the first of its group, file by file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            rest = np.concatenate([rest, np.array([c.to_numpy() for c in batch.columns])], axis=1)
            if not rest.shape[1]:
                continue
            ended = np.flatnonzero((np.diff(rest[:2]) != 0).any(axis=0)) + 1
            if len(ended):
                yield _grouped(rest[:, :ended[-1]], radius)
                rest = rest[:, ended[-1]:]
        yield _grouped(rest, radius)

    return run


def _grouped(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    ends = np.flatnonzero((np.diff(rows[:2]) != 0).any(axis=0)) + 1
    bounds = np.concatenate([[0], ends, [rows.shape[1]]])
    members, firsts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in np.flatnonzero(np.diff(bounds) > 1):
        prints = rows[2, bounds[at]:bounds[at + 1]]
        first = local_groups(prints.view(np.uint64), radius)
        linked = np.flatnonzero(first != np.arange(len(prints)))
        members.append(prints[linked])
        firsts.append(prints[first[linked]])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(members)), pa.array(np.concatenate(firsts))], ["a", "b"])


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """``a, b``: links that connect all distinct ``bits`` within the radius of each other.

    Not every close pair is listed: each file's groups come as stars, which have
    the same connected components.
    """
    return (_filed(prints, radius).repartition("choice", "shared")
            .sortWithinPartitions("choice", "shared", "bits")
            .mapInArrow(_links(radius), "a long, b long"))


def _components(docs: DataFrame, shingle_words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id, bits`` of every row, and the smallest ``doc_id`` linked to each ``b`` of bits."""
    scratch = Scratch(docs.sparkSession, "simhash")
    marked = scratch.save(fingerprints(docs, shingle_words))
    prints = scratch.save(marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc")))
    roots = component_roots(near_links(prints.select("bits"), radius))
    grouped = prints.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "first_doc", F.coalesce("root", "bits").alias("root"))
    smallest = grouped.groupBy(F.col("root").alias("r")).agg(
        F.min("first_doc").alias("component_id"))
    return marked, grouped.join(smallest, F.col("root") == F.col("r")).select(
        F.col("bits").alias("b"), "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits.  ``component_id`` is the smallest
    ``doc_id`` that can be reached over links of at most ``radius`` bits, the
    row's own included.  Null texts count as empty; texts without words have the
    fingerprint zero and link like any other.  Repeated rows stay repeated.  A
    null ``doc_id`` is never the smallest unless the component has no other.
    """
    marked, named = _components(docs, shingle_words, radius)
    return marked.join(named, F.col("bits") == F.col("b")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """One row of each group of near duplicates: that of the smallest ``doc_id``.

    All columns are kept, whatever their names.  Rows without a ``doc_id`` stay only where
    their whole group has none.  Groups that share a ``doc_id``, or have none, keep a row
    each.  Null and empty texts are one group; of repeated rows one stays.
    """
    # Staged, so that the rows' numbers hold.
    rows = Scratch(docs.sparkSession, "documents").save(docs.select(
        F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    key = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row").alias("row"))
    _, named = _components(rows.select(key.alias("doc_id"), "doc.text"), shingle_words, radius)
    kept = bounded_broadcast(named.select(F.col("component_id.row").alias("row")).distinct())
    return rows.join(kept, "row", "left_semi").select("doc.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents, by 3-word shingles and 2 bits."""
    return near_duplicates(read(spark, data_dir, "documents"))
