"""Web archives (WARC) with a two-level capture index.

Pages are written as gzip members of ``.warc.gz`` files.  A page whose payload
another page with a smaller id already stores becomes a revisit record.  The
index lists captures by URL key (host labels reversed, then the path): sorted
lines in compressed blocks, and for each index file a sparse directory with one
line per block.  A lookup binary-searches the directory, reads one block, binary-
searches its lines and then reads just the record's bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.storage import create, mapped, open_file
from gridform.session import materialize

BLOCK_LINES = 2000
FILE_BYTES = 1 << 30
CAPTURE = "key string, file string, at long, size long"
SHARD = "low string, high string, path string"
RECORD = ("page_id long, url string, payload binary, payload_bytes long, "
          "payload_digest string, record_type string, refers_to long")


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host labels, port, then path and query.

    ``https://www.example.org/a?b`` gives ``org,example,www)/a?b``; a null URL
    gives an empty key.  Control characters and spaces are percent-encoded.
    """
    url = clean_url(url)
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url
    if not host:
        return url
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){rest}"


def clean_url(url: str | None) -> str:
    return quote(url or "", safe="!#$%&'()*+,/:;=?@[]~-._")


def sha1_label(raw: bytes) -> str:
    return base64.b32encode(hashlib.sha1(raw).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None,
                 date: str) -> bytes:
    """One record: a response, or a revisit that keeps only the HTTP header."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date),
            ("WARC-Payload-Digest", f"sha1:{sha1_label(payload)}"),
            ("Content-Type", "application/http;msgtype=response"),
            ("Content-Length", str(len(block)))]
    if url is not None:
        head.append(("WARC-Target-URI", clean_url(url)))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Fields of a record; a response's digest is taken from its payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][10:-1]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    length = next(int(h[16:]) for h in http.split(b"\r\n") if h.startswith(b"Content-Length: "))
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "payload": None if revisit else payload, "payload_bytes": length if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else sha1_label(payload),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str | None = None,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page and return the captures, stored in
    ``folder/captures``.

    The payload is the page's text in UTF-8, empty for null.  Of equal payloads
    of ``least_bytes`` or more, the page with the smallest id is a response and
    the others revisit it; rows that repeat that id are responses too.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
            .withColumn("digest", F.sha1("payload")))
    first = (rows.where(F.length("payload") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
             .select("digest", "first"))

    def write(batches):
        out, path = None, ""
        for part in (b.slice(low, 100) for b in batches for low in range(0, b.num_rows, 100)):
            found = []
            for r in part.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out is not None:
                        out.close()
                    path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
                    out = create(path)
                revisit = r["first"] if r["first"] is not None and r["first"] != r["page_id"] else None
                raw = gzip.compress(record_bytes(r["page_id"], r["url"], r["payload"], revisit, date), 4, mtime=0)
                found.append((url_key(r["url"]), path, out.tell(), len(raw)))
                out.write(raw)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)],
                                                 ["key", "file", "at", "size"])
        if out is not None:
            out.close()

    (rows.join(first, "digest", "left").select("page_id", "url", "payload", "first")
     .mapInArrow(write, CAPTURE).write.parquet(f"{folder}/captures"))
    return pages.sparkSession.read.schema(CAPTURE).parquet(f"{folder}/captures")


def write_index(captures: DataFrame, folder: str, lines: int = BLOCK_LINES) -> DataFrame:
    """Sort captures by key into index files of compressed blocks.

    Returns the index files with their first and last key, stored in
    ``folder/index``.  A key with very many captures spreads over files.
    """

    def write(batches):
        path, out, directory, block, low = f"{folder}/index-{uuid.uuid4().hex}", None, [], [], None

        def flush() -> None:
            raw = zlib.compress("\n".join("\t".join(map(str, r)) for r in block).encode())
            directory.append(f"{block[0][0]}\t{out.tell()}\t{len(raw)}")
            out.write(raw)

        for batch in batches:
            for r in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    out, low = create(f"{path}.blocks"), r[0]
                if len(block) == lines:
                    flush()
                    block = []
                block.append(r)
        if out is not None:
            flush()
            out.close()
            with create(f"{path}.directory") as f:
                f.write("\n".join(directory).encode())
            yield pa.RecordBatch.from_pydict({"low": [low], "high": [block[-1][0]], "path": [path]})

    (captures.select("key", "file", "at", "size").repartitionByRange("key", "file", "at")
     .sortWithinPartitions("key", "file", "at").mapInArrow(write, SHARD)
     .write.parquet(f"{folder}/index"))
    return captures.sparkSession.read.schema(SHARD).parquet(f"{folder}/index")


def look_up(urls: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """Captures of the given URLs, each capture once.

    Keys are searched in sorted order, so a task opens each directory and each
    block once.  The blocks that may hold a key are found first and read in a
    second step, which spreads a key that fills many blocks.
    """
    spark = urls.sparkSession
    # One row per index file.
    shards = sorted(tuple(r) for r in spark.read.schema(SHARD).parquet(f"{folder}/index").collect())
    lows, highs = [s[0] for s in shards], [s[1] for s in shards]
    key = F.udf(url_key, "string")

    def find(batches):
        opened, firsts, blocks = None, [], []
        for batch in batches:
            rows = []
            for k in batch.column(0).to_pylist():
                for shard in range(bisect_left(highs, k), bisect_right(lows, k)):
                    path = shards[shard][2]
                    if path != opened:
                        text = mapped(f"{path}.directory", "u1").tobytes().decode()
                        blocks = [line.rsplit("\t", 2) for line in text.split("\n")]
                        firsts, opened = [b[0] for b in blocks], path
                    for b in range(max(0, bisect_left(firsts, k) - 1), bisect_right(firsts, k)):
                        rows.append((path, int(blocks[b][1]), int(blocks[b][2]), k))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["path", "at", "size", "key"])

    def scan(batches):
        opened, keys, lines = None, [], []
        for batch in batches:
            rows = []
            for path, at, size, k in zip(*(c.to_pylist() for c in batch.columns)):
                if (path, at) != opened:
                    with open_file(f"{path}.blocks") as f:
                        f.seek(at)
                        text = zlib.decompress(f.read(size)).decode()
                    lines = [line.rsplit("\t", 3) for line in text.split("\n")]
                    keys, opened = [line[0] for line in lines], (path, at)
                rows += [(k, file, int(a), int(n))
                         for _, file, a, n in lines[bisect_left(keys, k):bisect_right(keys, k)]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                 ["key", "file", "at", "size"])

    return (urls.select(key(F.col(url_col)).alias("key")).distinct()
            .repartitionByRange("key").sortWithinPartitions("key")
            .mapInArrow(find, "path string, at long, size long, key string")
            .repartition("path", "at").sortWithinPartitions("path", "at", "key")
            .mapInArrow(scan, CAPTURE))


def read_tasks(spark, size: int) -> int:
    """Tasks to read so many bytes with: all cores from a megabyte each, and more
    of them once a task would read 256 MB."""
    return max(1, min(size >> 20, 2 * spark.sparkContext.defaultParallelism), size >> 28)


def read_records(captures: DataFrame, payload: bool = True) -> DataFrame:
    """Read each capture's record by its byte range, in file order.

    The work is dealt by the bytes that the captures point to, not by the size of
    their rows.
    """
    captures = materialize(captures.select("file", "at", "size"))
    size = captures.agg(F.sum("size")).first()[0] or 0

    def read(batches):
        opened, file = None, None
        for batch in batches:
            for low in range(0, batch.num_rows, 100):
                rows = []
                for path, at, size in zip(*(c.to_pylist() for c in batch.slice(low, 100).columns)):
                    if path != opened:
                        if file is not None:
                            file.close()
                        file, opened = open_file(path), path
                    file.seek(at)
                    rows.append(parse_record(gzip.decompress(file.read(size))))
                    if not payload:
                        rows[-1]["payload"] = None
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
        if file is not None:
            file.close()

    return (captures.repartitionByRange(read_tasks(captures.sparkSession, size), "file", "at")
            .sortWithinPartitions("file", "at").mapInArrow(read, RECORD))


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64())])
