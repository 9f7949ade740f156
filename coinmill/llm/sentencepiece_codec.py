"""Encode texts with a SentencePiece byte-pair model, and decode them again.

A text is marked (spaces become the word mark, one more stands in front) and cut into
marked words.  The distinct words of a batch are sorted, so that walking them in order
is a depth-first walk of their trie, and every prefix is solved once for all words
that share it.

The forward state of a prefix is the last token of its encoding.  A byte-pair encoding
is fixed by its neighbours: tokens stand side by side in it exactly if merging the text
of the two alone gives the same two tokens.  So the last token of a longer prefix is the
one that ends there and can stand behind the encoding of what comes before.  This gives
the ids that the model's own merges give.  (A best sum of piece scores, as for unigram
models, would not: the scores of a byte-pair model are merge priorities.)
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.llm.batches import id_and_text, map_pieces, read

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Words whose ids a task remembers; beyond this it keeps those in use.
KEPT_WORDS = 600_000


class PieceModel:
    """Pieces, merge priorities and byte pieces of a byte-pair model file."""

    def __init__(self, content: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        special = {i for i in range(len(self.pieces))
                   if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        # A lower number merges first.
        self.order = {p: -model.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        # No token spans a line end that no piece holds, so words can be cut there too.
        ends = "" if any("\n" in p for p in self.ids) else "\n"
        self.units = re.compile(f"{MARK}*[^{MARK}{ends}]+|{MARK}+|\n")
        self.surface = [b"" if i in special else p.replace(MARK, " ").encode()
                        for i, p in enumerate(self.pieces)]
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        self.packed = {p: np.int32(i).tobytes() for p, i in self.ids.items()}
        # For each token, which tokens it can stand behind; "" is the start of a word.
        self.behind: dict[str, dict[str, bool]] = {p: {} for p in self.ids}
        self.encoded: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Tokens of a text by plain merging."""
        tokens: list[str | None] = list(text)
        left, right = list(range(-1, len(text) - 1)), [*range(1, len(text)), -1]
        waiting: list[tuple[float, int, str, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and tokens[a] + tokens[b] in self.order:
                heapq.heappush(waiting, (self.order[tokens[a] + tokens[b]], a, tokens[a], tokens[b]))

        for i in range(len(text) - 1):
            offer(i, i + 1)
        while waiting:
            _, a, first, second = heapq.heappop(waiting)
            b = right[a]
            if tokens[a] != first or b < 0 or tokens[b] != second:
                continue
            tokens[a], tokens[b] = first + second, None
            right[a] = right[b]
            if right[b] >= 0:
                left[right[b]] = a
            offer(left[a], a)
            offer(a, right[a])
        return [t for t in tokens if t is not None]

    def ids_of(self, token: str) -> bytes:
        """The packed id of a token, or those of its bytes if it is no piece."""
        if token not in self.packed:
            self.packed[token] = np.array([self.bytes[b] for b in token.encode()],
                                          np.int32).tobytes()
        return self.packed[token]

    def learn_words(self, words: Iterable[str]) -> None:
        """Encode distinct marked words, solving each shared prefix once."""
        # The last token of every prefix of the current word, and where it starts.
        previous, last, starts = "", [""], [0]
        for word in sorted(words):
            if word.startswith(MARK + MARK):
                # Runs of marks merge by place, not by neighbours.
                self.encoded[word] = b"".join(map(self.ids_of, self.merged(word)))
                continue
            shared = len(os.path.commonprefix((previous, word)))
            del last[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                    token = word[start:end]
                    behind = self.behind.get(token)
                    if behind is None:
                        if start < end - 1:
                            continue
                        behind = self.behind[token] = {}
                    before = last[start]
                    fits = behind.get(before)
                    if fits is None:
                        pair = [before, token] if before else [token]
                        fits = behind[before] = self.merged(before + token) == pair
                    if fits:
                        last.append(token)
                        starts.append(start)
                        break
            tokens, end = [], len(word)
            while end:
                tokens.append(self.ids_of(last[end]))
                end = starts[end]
            self.encoded[word] = b"".join(reversed(tokens))
            previous = word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        marked = [self.units.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        words = set().union(*marked)
        if len(self.encoded) > KEPT_WORDS:
            self.encoded = {w: self.encoded[w] for w in words & self.encoded.keys()}
        self.learn_words(words - self.encoded.keys())
        get = self.encoded.__getitem__
        return [np.frombuffer(b"".join(map(get, units)), np.int32) for units in marked]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, without the space that encoding puts in front."""
        raw = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return raw.decode("utf-8", "replace").removeprefix(" ")


def encode_texts(docs: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """``doc_id, tokens`` for every row.  Null and empty texts have no tokens.

    With ``decode`` the column ``decoded`` has the text that the tokens stand for, from the
    same pass: each worker then holds one model, and tokens are not sent to another.
    """

    def make():
        pieces = PieceModel(model)

        def work(piece: pa.RecordBatch) -> dict:
            ids = pieces.encode(piece.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
            columns = {"doc_id": piece.column("doc_id"),
                       "tokens": pa.ListArray.from_arrays(pa.array(ends), values)}
            return columns | ({"decoded": list(map(pieces.decode, ids))} if decode else {})
        return work

    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_pieces(docs, f"doc_id {kind}, tokens array<int>"
                            + ", decoded string" * decode, make)


def decode_tokens(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the column ``decoded``: the text that the tokens stand for.

    A word mark in an original text comes back as a space; all else as it was.
    """
    names = encoded.columns

    def make():
        pieces = PieceModel(model)

        def work(piece: pa.RecordBatch) -> dict:
            tokens = piece.column(names.index("tokens"))
            values = tokens.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum([0, *tokens.value_lengths().fill_null(0).to_pylist()])
            return dict(zip(names, piece.columns)) | {
                "decoded": [pieces.decode(values[a:b]) for a, b in zip(ends, ends[1:])]}
        return work

    return map_pieces(encoded, encoded.withColumn("decoded", F.lit("")).schema, make)


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A model file's content; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def tokenized(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_tokens, tokens, decoded_chars, decoded_hash`` for every row.

    Length and ``xxhash64`` of the decoded text let a reader check the round trip
    against the original without moving texts again.
    """
    return encode_texts(docs, model, decode=True).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens",
        F.length("decoded").cast("long").alias("decoded_chars"),
        F.xxhash64("decoded").alias("decoded_hash"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, with a digest of the text decoded from them."""
    return tokenized(read(spark, data_dir, "documents"), read_model())
