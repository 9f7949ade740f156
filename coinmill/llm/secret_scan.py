"""Find credentials in texts with regular expressions behind a trigram index.

Each piece of the corpus gets an inverted index from trigrams to the documents
that hold them.  A rule's pattern is turned into a Boolean query over trigrams;
the postings are intersected, and only the documents left are searched with the
pattern itself.  A rule without mandatory trigrams searches every document.  The
index holds the trigrams that some rule asks about, since no others are looked up.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinmill.llm.batches import id_and_text, map_pieces, read
from coinmill.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long a group of a match must be."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False


# Long-standing kinds first; counts and digests in reports are about these three.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", least=12, group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]+", least=16),
)
# What may stand between key lines: also quotes, marks of comments and written-out line ends.
_BREAK = r"""(?:\\[nrt]|[\s"'`+/\\#>*|,])++"""
# A key without its END line: headers, full lines of base64 and a shorter last one.
_OPEN_KEY = (rf"(?:{_BREAK}(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]+)*+"
             rf"(?:(?:{_BREAK}[A-Za-z0-9+/=]{{20,}})++"
             rf"(?:{_BREAK}[A-Za-z0-9+/]+(?:=+|(?=[\"'\x20]*(?:[\r\n\\]|\Z))))?"
             rf"|{_BREAK}[A-Za-z0-9+/=]+\Z)?")
# Published formats of service credentials.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                        r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
                        rf"|{_OPEN_KEY})"),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + FORMAT_RULES

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


class TrigramIndex:
    """Postings of chosen trigrams over the texts of one piece, as rows of booleans."""

    def __init__(self, trigrams: set[bytes]):
        self.row = {t: i for i, t in enumerate(sorted(trigrams))}
        self.row_of = np.zeros(1 << 24, np.uint16)
        for t, i in self.row.items():
            self.row_of[int.from_bytes(t, "big")] = i + 1

    def postings(self, texts: list[bytes]) -> np.ndarray:
        # A zero byte between texts keeps trigrams from spanning two of them.
        raw = _LOWER[np.frombuffer(b"\0".join(texts) + b"\0\0", np.uint8)]
        rows = self.row_of[(raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]]
        found = np.flatnonzero(rows)
        starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        held = np.zeros((len(self.row) + 1, len(texts)), bool)
        held[rows[found], np.searchsorted(starts, found, "right") - 1] = True
        return held[1:]

    def candidates(self, query: list, postings: np.ndarray) -> np.ndarray:
        """Numbers of the texts that satisfy a rule's query."""
        kept = np.ones(postings.shape[1], bool)
        for clause in query:
            kept &= np.any([postings[[self.row[t] for t in every]].all(axis=0)
                            for every in clause], axis=0)
        return np.flatnonzero(kept)


def scanner(rules: tuple[Rule, ...] = RULES):
    """A function from texts to each one's ``(kind, start, end)`` spans.

    Matches of a kind are leftmost and do not overlap; too short ones are dropped
    after matching.  Spans are ordered by start, then by the rules' order.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    index = TrigramIndex({t for q in queries for clause in q for every in clause for t in every})
    compiled = []
    for r in rules:
        # Where the pattern is one repeated class, its least length can be asked for at once.
        simple = r.group == 0 and re.fullmatch(r"\[[^\]]+\]\+", r.pattern)
        pattern = f"{r.pattern[:-1]}{{{r.least},}}" if simple else r.pattern
        compiled.append(re.compile(pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)))

    def scan(texts: list[str]) -> list[list[tuple[str, int, int]]]:
        spans: list[list] = [[] for _ in texts]
        postings = index.postings([t.encode() for t in texts])
        for order, (rule, query, pattern) in enumerate(zip(rules, queries, compiled)):
            for i in index.candidates(query, postings):
                for m in pattern.finditer(texts[i]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        spans[i].append((m.start(), order, m.end()))
        return [[(rules[order].kind, start, end) for start, order, end in sorted(s)]
                for s in spans]

    return scan


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every row: an array of ``kind, start, end`` structs.

    Positions count code points and ends are exclusive.  Null and empty texts have
    no spans; repeated rows stay repeated.
    """

    def make():
        scan = scanner(rules)

        def work(piece: pa.RecordBatch) -> dict:
            found = scan(piece.column("text").to_pylist())
            return {"doc_id": piece.column("doc_id"),
                    "spans": [[{"kind": k, "start": s, "end": e} for k, s, e in spans]
                              for spans in found]}
        return work

    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_pieces(docs, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>",
                      make)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                   mark: str = "[SECRET]") -> DataFrame:
    """The same rows with each found span replaced by ``mark``.

    Overlapping spans are replaced together.  ``n_chars``, where there is such a
    column, counts the new text.  Null texts stay null.
    """

    def replaced(text: str, spans: list) -> str:
        out, at = [], 0
        for _, start, end in spans:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join(out) + text[at:]

    names = docs.columns
    text_at = names.index("text")

    def make():
        scan = scanner(rules)

        def work(piece: pa.RecordBatch) -> dict:
            texts = piece.column(text_at).to_pylist()
            found = scan([t or "" for t in texts])
            new = [t if not s else replaced(t, s) for t, s in zip(texts, found)]
            return dict(zip(names, piece.columns)) | {"text": pa.array(new, pa.string())}
        return work

    cleaned = map_pieces(docs, docs.schema, make)
    if "n_chars" in names:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(
            F.col("text").isNotNull(), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cleaned


def secrets_report(found: DataFrame) -> DataFrame:
    """Per row: counts and a digest of the base kinds' spans, and all spans as text."""

    def text_of(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *(count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
                        F.sha2(text_of(base), 256).alias("base_sha256"), text_of(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secrets_report(find_secrets(read(spark, data_dir, "documents")))
