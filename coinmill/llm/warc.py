"""Write web pages to WARC archives, index the captures and read them back.

Archives are standard ``.warc.gz`` files: each record is a gzip member of its own, so it
can be read alone.  Pages with equal content are stored once; later ones become revisit
records that refer to the first.

The index has two levels.  Captures are sorted by URL with the host reversed
(``com,example,www)/path``), which keeps a site together, and are stored in compressed
blocks; each index file ends with a directory of its blocks' first keys.  A lookup finds
the block by binary search in the directory and reads only that range, then only the
records' ranges of the archives.

Files are written and read by the tasks through ``pyarrow.fs``, in a folder that every
executor reaches.  File names are new for each attempt of a task, and only the captures
of successful attempts are indexed, so lost executors leave at most unused files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coinmill.llm.batches import map_pieces, pieces, read
from coinmill.operators.components import Scratch
from coinmill.session import fresh_folder

ARCHIVE_BYTES = 1_000_000_000
BLOCK_CAPTURES = 1_000
CAPTURE = pa.schema([("key", pa.string()), ("page_id", pa.string()), ("file", pa.string()),
                     ("offset", pa.int64()), ("length", pa.int64())])
INDEX_FILE = pa.schema([("file", pa.string()), ("first", pa.string()), ("last", pa.string())])
RECORD = ("page_id string, url string, record_type string, refers_to string, "
          "payload_bytes long, payload_digest string, payload binary")


def url_key(url: str) -> str:
    """The sort key of a URL: its host reversed, then path and query."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return url
    if not host:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def _filesystem(folder: str):
    """The file system of a folder and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))


# --- records ------------------------------------------------------------------------

def _line(name: str, value: str) -> str:
    """A header line; line ends within a value would begin a new one."""
    return f"{name}: {re.sub(r'[\r\n]', ' ', value)}\r\n"


def record(page_id: str, url: str, payload: bytes, digest: str, refers_to: str | None,
           date: str) -> bytes:
    """One compressed record: the whole response, or a revisit without its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = "WARC/1.1\r\n" + _line("WARC-Type", "response" if refers_to is None else "revisit")
    head += _line("WARC-Record-ID", f"<urn:page:{page_id}>") + _line("WARC-Target-URI", url)
    head += _line("WARC-Date", date) + _line("WARC-Payload-Digest", f"sha1:{digest}")
    if refers_to is not None:
        head += _line("WARC-Refers-To", f"<urn:page:{refers_to}>") + _line(
            "WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head += "Content-Type: application/http;msgtype=response\r\n"
    head += f"Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 3, mtime=0)


def _headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def parse_record(compressed: bytes) -> dict:
    """The fields of a record; fails where a payload does not have its digest."""
    head, _, rest = zlib.decompress(compressed, 31).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = warc["WARC-Type"] == "response"
    if whole and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"payload of {warc['WARC-Record-ID']} does not match its digest")
    return {"page_id": warc["WARC-Record-ID"][10:-1], "url": warc["WARC-Target-URI"],
            "record_type": warc["WARC-Type"],
            "refers_to": None if whole else warc["WARC-Refers-To"][10:-1],
            "payload_bytes": int(_headers(http)["Content-Length"]), "payload_digest": digest,
            "payload": payload if whole else None}


# --- writing ------------------------------------------------------------------------

@dataclass(frozen=True)
class Archive:
    """Written archives: their folder and the index files, each with its key range."""

    spark: SparkSession
    folder: str
    index_files: list[tuple[str, str, str]]


def _write_records(folder: str, date: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        out, name = None, ""
        for piece in pieces(batches):
            rows = []
            for page in piece.to_pylist():
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
                data = record(page["page_id"], page["url"], page["html"].encode(), digest,
                              page["refers_to"], date)
                rows.append((url_key(page["url"]), page["page_id"], name, out.tell(), len(data)))
                out.write(data)
            yield _batch(rows, CAPTURE)
        if out:
            out.close()
    return run


def _batch(rows: list, fields: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)],
                                      schema=fields)


def _write_index(folder: str) -> Callable:
    """Write a task's sorted captures as blocks, then a directory and its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        name, out, directory, last = f"{uuid.uuid4().hex}.index", None, [], ""
        for piece in pieces(batches, BLOCK_CAPTURES):
            if not piece.num_rows:
                continue
            out = out or files.open_output_stream(f"{root}/{name}", compression=None)
            rows = [list(c.values()) for c in piece.to_pylist()]
            data = zlib.compress(json.dumps(rows).encode())
            directory.append((rows[0][0], out.tell(), len(data)))
            last = rows[-1][0]
            out.write(data)
        if out:
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + len(data).to_bytes(8, "big"))
            out.close()
            yield _batch([(name, directory[0][0], last)], INDEX_FILE)
    return run


def write_archive(pages: DataFrame, folder: str | None = None, least_bytes: int = 0,
                  date: str = "1970-01-01T00:00:00Z") -> Archive:
    """Write a record for every row of ``pages`` (``page_id, url, html``) and index them.

    Of pages with equal content of at least ``least_bytes`` bytes, those with the smallest
    ``page_id`` are stored whole and the others refer to them.  Null content and URLs
    count as empty; repeated rows get a record each.
    """
    spark = pages.sparkSession
    folder = folder or fresh_folder(spark, "warc")
    files, root = _filesystem(folder)
    files.create_dir(root, recursive=True)
    scratch = Scratch(spark, "warc-captures")
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
                          F.sha1(html.cast("binary")).alias("sha1"))
    firsts = scratch.save(
        hashed.where(F.octet_length("html") >= least_bytes).groupBy(F.col("sha1").alias("same"))
        .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    linked = hashed.join(firsts, F.col("sha1") == F.col("same"), "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "html",
        "sha1", F.when(~F.col("page_id").eqNullSafe(F.col("first_page")),
                       F.col("first_page").cast("string")).alias("refers_to"))
    captures = scratch.save(linked.mapInArrow(_write_records(folder, date), from_arrow_schema(CAPTURE)))
    # A URL captured very often is split over index files by the rest of the sort key.
    order = ["key", "page_id", "file", "offset"]
    index = (captures.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_write_index(folder), from_arrow_schema(INDEX_FILE)))
    # One row for each index file, so their number is that of the partitions.
    found = sorted(index.collect(), key=lambda r: (r["first"], r["last"]))
    scratch.drop()
    return Archive(spark, folder, [tuple(r) for r in found])


# --- reading ------------------------------------------------------------------------

def _with_index_files(index_files: list[tuple[str, str, str]]) -> Callable:
    """Send each key to the index files whose range holds it."""
    firsts, lasts = [f[1] for f in index_files], [f[2] for f in index_files]

    def make():
        def work(piece: pa.RecordBatch) -> dict:
            keys, names = [], []
            for url in piece.column("url").to_pylist():
                key = url_key(url or "")
                for i in range(bisect_left(lasts, key), bisect_right(firsts, key)):
                    keys.append(key)
                    names.append(index_files[i][0])
            return {"index_file": names, "key": keys}
        return work
    return make


def _find_captures(folder: str) -> Callable:
    """Look up keys that come sorted by index file and key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        name, file, directory, firsts, block, at = None, None, [], [], {}, -1
        for piece in pieces(batches):
            found = []
            for index_file, key in zip(*(c.to_pylist() for c in piece.columns)):
                if index_file != name:
                    name, at = index_file, -1
                    file = files.open_input_file(f"{root}/{name}")
                    end = file.size() - 8
                    length = int.from_bytes(file.read_at(8, end), "big")
                    directory = json.loads(zlib.decompress(file.read_at(length, end - length)))
                    firsts = [d[0] for d in directory]
                # Captures of a key may begin in the block before the first that starts with it.
                for i in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                    if i != at:
                        _, offset, length = directory[i]
                        at, block = i, {}
                        for row in json.loads(zlib.decompress(file.read_at(length, offset))):
                            block.setdefault(row[0], []).append(row)
                    found += block.get(key, [])
            yield _batch(found, CAPTURE)
    return run


def find_captures(archive: Archive, urls: DataFrame) -> DataFrame:
    """The captures of each distinct URL of ``urls`` (column ``url``; null: empty)."""
    keys = map_pieces(urls.select(F.col("url").cast("string").alias("url")).distinct(),
                      "index_file string, key string", _with_index_files(archive.index_files))
    return (keys.distinct().repartition("index_file").sortWithinPartitions("index_file", "key")
            .mapInArrow(_find_captures(archive.folder), from_arrow_schema(CAPTURE)))


def read_records(archive: Archive, captures: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records behind captures, read by range and checked against their digests."""
    folder = archive.folder

    def make():
        files, root = _filesystem(folder)
        opened: dict = {}

        def work(piece: pa.RecordBatch) -> dict:
            rows = []
            for c in piece.to_pylist():
                if c["file"] not in opened:
                    opened.clear()
                    opened[c["file"]] = files.open_input_file(f"{root}/{c['file']}")
                rows.append(parse_record(opened[c["file"]].read_at(c["length"], c["offset"])))
            return {name: [r[name] if with_payload or name != "payload" else None for r in rows]
                    for name in ("page_id", "url", "record_type", "refers_to", "payload_bytes",
                                 "payload_digest", "payload")}
        return work

    # Neighbours in an archive are read by one task, in order.
    near = F.floor(F.col("offset") / 16_000_000)
    return map_pieces(captures.repartition("file", near).sortWithinPartitions("file", "offset"),
                      RECORD, make)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then look all of their URLs up again and read the records."""
    pages = read(spark, data_dir, "pages")
    archive = write_archive(pages)
    records = read_records(archive, find_captures(archive, pages), with_payload=False)
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").try_cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").try_cast(kind).alias("refers_to"))
