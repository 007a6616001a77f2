"""Web pages in WARC archives: writing with duplicates as revisit records, and a sequential reader.

Each record is one gzip member, so a reader needs one record in memory at most and can start at any record.  The
reader decompresses as it goes, takes each block's size from ``Content-Length``, and checks every digest.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.store import new_file, open_stream
from lakegate.session import ship_package, work_path

#: A task begins a new archive after so many compressed bytes.
ARCHIVE_BYTES = 256 << 20
_READ = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, page: str, url: str, payload: bytes, payload_digest: str, refers_to: str | None) -> bytes:
    """One record as a gzip member. A revisit keeps the response's head but not its payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if kind == "response" else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Target-URI: {url}", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{payload_digest}", f"WARC-Block-Digest: sha1:{digest(block)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if kind == "revisit":
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes


def read_records(stream) -> Iterator[Record]:
    """Records of an open archive, one after another. Damage raises ValueError."""
    rest = b""
    while rest or (rest := stream.read(_READ)):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not rest and not (rest := stream.read(_READ)):
                raise ValueError("the archive ends within a record")
            try:
                parts.append(unpacker.decompress(rest))
            except zlib.error as error:
                raise ValueError("a record can't be decompressed") from error
            rest = unpacker.unused_data
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(x.split(": ", 1) for x in lines)
        size = int(headers["Content-Length"])
        if not version.startswith("WARC/") or body[size:] != b"\r\n\r\n":
            raise ValueError("a record's length is wrong")
        block = body[:size]
        if headers["WARC-Block-Digest"] != f"sha1:{digest(block)}":
            raise ValueError("a block doesn't fit its digest")
        yield Record(headers, block)


def payload(found: Record) -> tuple[int, bytes | None]:
    """The full payload's size and, for a response, the checked payload."""
    head, _, body = found.block.partition(b"\r\n\r\n")
    size = int(dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])["Content-Length"])
    if found.headers["WARC-Type"] == "revisit":
        return size, None
    if len(body) != size or found.headers["WARC-Payload-Digest"] != f"sha1:{digest(body)}":
        raise ValueError("a payload doesn't fit its digest")
    return size, body


def _write(folder: str):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, records, size = None, "", 0, 0

        def finish() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pylist([{"path": path, "records": records, "bytes": size}])

        for batch in batches:
            for row in zip(*(column for column in batch.columns)):
                page, url, html, first, hashed = (x.as_py() for x in row)
                if out is None:
                    (out, path), records, size = new_file(folder, ".warc.gz"), 0, 0
                kind = "response" if first is None or first == page else "revisit"
                name = base64.b32encode(bytes.fromhex(hashed)).decode()
                url = "".join(c if c > " " else "%20" for c in url or "")
                data = record(kind, "" if page is None else str(page), url, (html or "").encode(), name, None if first is None else str(first))
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    yield finish()
                    out = None
        if out is not None:
            yield finish()
    return work


def write_archives(pages: DataFrame, id_col: str = "page_id", url: str = "url", html: str = "html", revisit_from: int = 0,
                   folder: str | None = None) -> DataFrame:
    """Stores one record for each row and returns the list of archives: ``path``, ``records``, ``bytes``.

    Of rows with equal payloads of at least ``revisit_from`` bytes, the one with the largest id is the response and
    the others revisit it; rows that share this id are all responses, and so are rows without one.  Null html is an
    empty payload.  The list is stored too, and only archives on it count, so lost and repeated tasks do no harm.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or work_path(spark, "warc")
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html")).withColumn("hash", F.sha1(F.col("html").cast("binary")))
    last = rows.where(F.octet_length("html") >= revisit_from).groupBy("hash").agg(F.max("page").alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = rows.join(last.select("hash", "first"), "hash", "left")
    found = marked.select("page", "url", "html", F.when(F.col("page").isNotNull(), F.col("first")).alias("first"), "hash")
    found.mapInArrow(_write(f"{folder}/archives"), "path string, records long, bytes long").write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def _read(with_html: bool):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda x: int(x[10:-1]) if x and len(x) > 11 else None
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]

        def send(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with open_stream(path) as stream:
                    for found in read_records(stream):
                        size, body = payload(found)
                        h = found.headers
                        rows.append((number(h["WARC-Record-ID"]), h["WARC-Target-URI"], size, h["WARC-Payload-Digest"].removeprefix("sha1:"),
                                     h["WARC-Type"], number(h.get("WARC-Refers-To")), body.decode() if with_html and body is not None else None))
                        held += size * with_html + 200
                        if held >= 1 << 22:
                            yield send(rows)
                            rows, held = [], 0
                if rows:
                    yield send(rows)
    return work


def read_archives(archives: DataFrame, with_html: bool = True) -> DataFrame:
    """The records of archives listed by their ``path``: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and ``html`` (null for revisits and without ``with_html``)."""
    ship_package(archives.sparkSession)
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return archives.select("path").repartition(tasks, "path").mapInArrow(_read(with_html), schema)


def archived_pages(spark, root: str) -> DataFrame:
    """Stores all pages in archives and returns what the reader finds in them."""
    return read_archives(write_archives(spark.read.parquet(f"{root}/pages.parquet")), with_html=False).drop("url", "html")
