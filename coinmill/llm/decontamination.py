"""Find benchmark items that occur in documents, whole or with some words changed.

An item occurs where a stretch of words is within ``max_share`` of its length in
word edits.  Candidates come from locality-sensitive hashing over windows of each
item's own length:

* The CGK embedding walks along a window, writing the current word at each step and
  moving on or staying by a random bit of that word and step.  Sequences that differ
  by few edits fall back into step, so their embeddings agree in most places.
* Each repetition reads a few places of an embedding of its own as the hash.  The
  number of repetitions sets the share of edited copies that is found; an unchanged
  copy is always found.
* Every candidate is then confirmed by its exact edit distance.

An edit breaks at most two of an item's word pairs.  So a text with the item holds at least
one of its rarest pairs, of which one more is filed than the allowed edits can break, and
enough of its pairs within one window.  Only windows that do are hashed.  This never loses a
match, and keeps the time of a document nearly the same however many items there are.

Short items are hard to tell from ordinary text.  Below ``EDITED_WORDS`` words an item must
stand unchanged, and below ``LEAST_WORDS`` it must be the whole text.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coinmill.llm.batches import as_bytes, id_and_text, map_pieces, plain_words, read

MAX_SHARE = 0.2
EDITED_WORDS = 12
LEAST_WORDS = 8
REPETITIONS = 12
PLACES = 2
# Benchmark items that one pass over the documents looks for; more take more passes.
ITEMS_AT_ONCE = 20_000
_WORDS_AT_ONCE = 1 << 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def edits_allowed(n_words: int, max_share: float = MAX_SHARE) -> int:
    return int(n_words * max_share) if n_words >= EDITED_WORDS else 0


def closest(item: list[int], words: list[int]) -> tuple[int, int]:
    """Fewest word edits from ``item`` to a stretch of ``words``, and that stretch's end."""
    where: dict[int, int] = defaultdict(int)
    for i, w in enumerate(item):
        where[w] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    # Bits tell where the distance rises and falls along a column of the edit table.
    rises, falls, distance = full, 0, len(item)
    best = (distance, 0)
    for at, w in enumerate(words):
        same = where[w] if w in where else 0
        cross = same | falls
        level = (((same & rises) + rises) ^ rises) | same
        up, down = falls | (full & ~(level | rises)), rises & level
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | (full & ~(cross | up)), up & cross
        if distance < best[0]:
            best = (distance, at + 1)
    return best


def _pairs(words: np.ndarray) -> np.ndarray:
    """Each two neighbouring word numbers as one number."""
    return (words[:-1] << 32) | words[1:]


@dataclass
class ItemIndex:
    """Word pairs and hashes of benchmark items, for finding them in word sequences."""

    items: list[tuple[int, list[bytes]]]
    max_share: float = MAX_SHARE
    repetitions: int = REPETITIONS
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    randomness: dict[int, tuple] = field(default_factory=dict)

    def __post_init__(self):
        self.whole = defaultdict(list)
        for i, words in self.items:
            if len(words) < LEAST_WORDS:
                self.whole[tuple(words)].append(i)
        self.items = [item for item in self.items if len(item[1]) >= LEAST_WORDS]
        self.ids = [i for i, _ in self.items]
        self.words = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                                for w in words], np.int64) for _, words in self.items]
        self.limits = [edits_allowed(len(w), self.max_share) for w in self.words]
        by_length = defaultdict(list)
        for number, words in enumerate(self.words):
            by_length[len(words)].append(number)
        self.hashes = np.zeros((len(self.words), self.repetitions), np.uint64)
        for length, numbers in by_length.items():
            at_once = max(1, _WORDS_AT_ONCE // (2 * length * self.repetitions))
            for at in range(0, len(numbers), at_once):
                some = numbers[at:at + at_once]
                self.hashes[some] = self._walk(np.array([self.words[i] for i in some]))
        self._file_rarest()

    def _file_rarest(self) -> None:
        """Pairs of each item, and postings of its rarest ones, sorted by pair."""
        counted = [np.unique(_pairs(words), return_counts=True) for words in self.words]
        self.pairs = [pairs for pairs, _ in counted]
        known, held_by = np.unique(np.concatenate([*self.pairs, np.zeros(0, np.int64)]),
                                   return_counts=True)
        filed, owners = [], []
        for number, (pairs, times) in enumerate(counted):
            rarest = np.argsort(held_by[np.searchsorted(known, pairs)], kind="stable")
            # Enough that the allowed edits cannot break them all.
            enough = np.searchsorted(np.cumsum(times[rarest]), 2 * self.limits[number] + 1) + 1
            filed.append(pairs[rarest[:enough]])
            owners.append(np.full(len(filed[-1]), number))
        filed, owners = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (filed, owners))
        order = np.argsort(filed, kind="stable")
        self.filed, self.owners = filed[order], owners[order]

    def _walk(self, windows: np.ndarray) -> np.ndarray:
        """A hash of each window (row) for each repetition (column)."""
        n, length = windows.shape
        read_at, mixers = self._random(length)
        steps = len(mixers)
        # Behind its end a window goes on with a word of its own kind.
        words = np.ones((n, length + steps), np.uint64)
        words[:, :length] = windows + 7
        at = np.repeat(np.arange(n)[:, None] * (length + steps), self.repetitions, axis=1)
        written = np.empty((steps, n, self.repetitions), np.uint64)
        for step in range(steps):
            np.take(words, at, out=written[step])
            at += (written[step] * mixers[step] >> np.uint64(63)).view(np.int64)
        key = np.arange(1, self.repetitions + 1, dtype=np.uint64)
        for places in read_at:
            seen = written[places, :, np.arange(self.repetitions)].T
            key = (key ^ (seen + places.astype(np.uint64))) * _SPREAD
        return key ^ (key >> np.uint64(29))

    def _random(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places to read and random bits' multipliers, for windows of one length."""
        if length not in self.randomness:
            random = np.random.default_rng(length)
            read_at = random.integers(0, 2 * length, (PLACES, self.repetitions))
            mixers = random.integers(1, 1 << 63, (read_at.max() + 1, self.repetitions), np.uint64)
            self.randomness[length] = read_at, mixers * np.uint64(2) + np.uint64(1)
        return self.randomness[length]

    def _candidates(self, words: np.ndarray) -> dict[int, list[int]]:
        """Window starts at which each item collides with the document, below 0 ahead of it."""
        found = {}
        at = _pairs(words)
        held = np.unique(at)
        first, last = (np.searchsorted(self.filed, held, side) for side in ("left", "right"))
        hit = np.flatnonzero(last > first)
        owners = chain.from_iterable(self.owners[first[i]:last[i]].tolist() for i in hit)
        for number in sorted(set(owners)):
            pairs, limit, length = self.pairs[number], self.limits[number], len(self.words[number])
            place = np.minimum(np.searchsorted(held, pairs), len(held) - 1)
            if np.count_nonzero(held[place] == pairs) < len(pairs) - 2 * limit:
                continue
            # Windows may reach beyond the text, where an item's first or last words are cut
            # off there.
            hits = np.pad(np.isin(at, pairs).astype(np.int64), (limit + 1, length - 1))
            sums = np.cumsum(hits)
            within = sums[length - 1:] - sums[:len(sums) - length + 1]
            starts = np.flatnonzero(within >= length - 1 - 2 * limit) - limit
            if len(collided := self._collide(words, starts, number)):
                found[number] = collided
        return found

    def _collide(self, words: np.ndarray, starts: np.ndarray, number: int) -> list[int]:
        """The starts of windows that share a hash with the item."""
        length, limit = len(self.words[number]), self.limits[number]
        padded = np.pad(words, (limit, length), constant_values=-1)
        at_once = max(1, _WORDS_AT_ONCE // (2 * length * self.repetitions))
        found = []
        for at in range(0, len(starts), at_once):
            some = starts[at:at + at_once]
            hashed = self._walk(padded[some[:, None] + limit + np.arange(length)])
            found += some[(hashed == self.hashes[number]).any(axis=1)].tolist()
        return found

    def matches(self, text_words: list[bytes]) -> list[tuple[int, int, int]]:
        """``(item, end word, edits)`` of each item that occurs, at its closest place."""
        if len(text_words) < LEAST_WORDS:
            own = self.whole.get(tuple(text_words), []) if text_words else []
            results = [(i, len(text_words), 0) for i in own]
        else:
            results = []
        if len(text_words) < 2 or not self.ids:
            return results
        get = self.vocabulary.get
        words = np.fromiter(map(get, text_words, repeat(0)), np.int64, len(text_words))
        for number, starts in self._candidates(words).items():
            item, limit = self.words[number].tolist(), self.limits[number]
            # Starts within one item's length of each other belong to one place.
            breaks = [i for i in range(1, len(starts)) if starts[i] - starts[i - 1] > len(item)]
            places = []
            for a, b in zip([0, *breaks], [*breaks, len(starts)]):
                low = max(0, starts[a] - 2 * limit)
                high = starts[b - 1] + len(item) + 2 * limit
                edits, end = closest(item, words[low:high].tolist())
                places.append((edits, low + end))
            edits, end = min(places)
            if edits <= limit:
                results.append((self.ids[number], end, edits))
        return results


def _item_blocks(benchmark: DataFrame, at_once: int):
    block = []
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        words = plain_words(row["text"].encode())
        if words:
            block.append((row["item_id"], words))
        if len(block) == at_once:
            yield block
            block = []
    if block:
        yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, max_share: float = MAX_SHARE,
                       repetitions: int = REPETITIONS,
                       items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``doc_id, item_id, end_word, edits`` for every row and item that occurs in it.

    The end and the word edits are those of the item's closest place in the text.

    The benchmark is the query set: it is read in blocks of ``items_at_once`` items,
    each matched against all documents in one pass.  Null texts and items without
    words match nothing; repeated rows give repeated results.
    """
    docs = id_and_text(docs)
    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_kind}, item_id {item_kind}, end_word long, edits int"

    def pass_over(block: list) -> DataFrame:
        # Built once and sent to the tasks.
        index = ItemIndex(block, max_share, repetitions)

        def make():
            def work(piece: pa.RecordBatch) -> dict:
                rows, found = [], []
                for i, text in enumerate(as_bytes(piece.column("text"))):
                    places = index.matches(plain_words(text))
                    rows += [i] * len(places)
                    found += places
                items, ends, edits = zip(*found) if found else ((), (), ())
                return {"doc_id": piece.column("doc_id").take(pa.array(rows, pa.int64())),
                        "item_id": items, "end_word": ends, "edits": edits}
            return work
        return map_pieces(docs, schema, make)

    found = docs.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(benchmark, items_at_once):
        found = found.union(pass_over(block))
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame, max_share: float = MAX_SHARE,
                         items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The rows in whose text no benchmark item occurs, with all their columns.

    Rows with a null or empty text stay, as do repeated rows.
    """
    names, schema = docs.columns, docs.schema
    text_at = names.index("text")

    def pass_over(rows: DataFrame, block: list) -> DataFrame:
        index = ItemIndex(block, max_share)

        def make():
            def work(piece: pa.RecordBatch) -> dict:
                clean = pa.array([not t or not index.matches(plain_words(t))
                                  for t in as_bytes(piece.column(text_at))], pa.bool_())
                return dict(zip(names, piece.filter(clean).columns))
            return work
        return map_pieces(rows, schema, make)

    for block in _item_blocks(benchmark, items_at_once):
        docs = pass_over(docs, block)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return find_contamination(read(spark, data_dir, "documents"),
                              read(spark, data_dir, "benchmark"))
