"""Web pages as WARC archives, and archives in one gzip stream made seekable.

An archive compressed as a whole can only be read from its start. ``normalise``
inflates such a stream once, writes every record as a gzip member of its own and puts
an index of the members' offsets beside the archive. Records can then be read singly.
Both formats stay valid WARC.

Tasks write through Arrow's file systems to a folder all executors share. Each attempt
has file names of its own and only those of finished tasks are passed on, so a task
may be lost and run again at any time.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.session import reliable_checkpoint, ship_package

#: Payloads below this many bytes are always stored.
LEAST_SHARED = 1000
#: An archive is closed when it holds this many bytes of records.
ARCHIVE_BYTES = 1 << 30
#: Compression of whole-stream archives. It is light, as ``normalise`` compresses their records again.
STREAM_LEVEL = 1
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, at long, size long"


def _open(uri: str, write: bool = False) -> BinaryIO:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[5:]
    store, path = fs.FileSystem.from_uri(uri)
    if not write:
        return store.open_input_file(path)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def with_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to`` of each page.

    Of equal payloads of ``LEAST_SHARED`` bytes or more, the page with the greatest id
    keeps the payload and the others refer to it. A null page is an empty payload.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    kept = rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(kept.where("n > 1").drop("n"), "digest", "left")
    return rows.withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first")


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(url or "urn:none", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``with_revisits`` to archives of one gzip stream each; returns their addresses (``archive``)."""
    ship_package(records.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = None, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    name = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    raw = _open(name, write=True)
                    out, size = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=STREAM_LEVEL, mtime=0), 0
                record = _record(*row)
                out.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.close(), raw.close()
                    out = None
                    yield pa.record_batch({"archive": [name]})
        if out is not None:
            out.close(), raw.close()
            yield pa.record_batch({"archive": [name]})

    rows = records.select("page_id", "url", "payload", "digest", "refers_to")
    return reliable_checkpoint(rows.mapInArrow(run, "archive string"))


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an inflated archive; names in lower case."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        yield head, stream.read(int(head["content-length"]))


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives with a member for each record; returns the index: ``archive``, ``at`` and ``size``.

    The index also lies beside each archive, one JSON object a line, with the record's
    id. Archives that have members already come out alike. Empty ones have no rows.
    """
    ship_package(archives.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (a for batch in batches for a in batch.column(0).to_pylist()):
            name, at, index = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
            with _open(source) as raw, gzip.GzipFile(fileobj=raw) as stream, _open(name, write=True) as out:
                for head, block in read_records(stream):
                    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
                    member = gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)
                    out.write(member)
                    index.append((at, len(member), head.get("warc-record-id", "")))
                    at += len(member)
            with _open(f"{name}.index", write=True) as side:
                side.write("".join(json.dumps({"at": a, "size": n, "id": i}) + "\n" for a, n, i in index).encode())
            yield pa.record_batch({"archive": [name] * len(index), "at": [a for a, _, _ in index], "size": [n for _, n, _ in index]})

    # A row is an address but stands for up to ARCHIVE_BYTES of work, so each gets a task; by number, these aren't coalesced.
    spread = archives.select("archive").repartitionByRange(max(1, archives.count()), "archive")
    return reliable_checkpoint(spread.mapInArrow(run, INDEX))


def read_pages(index: DataFrame) -> DataFrame:
    """What the indexed records say: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Size and digest are those of the full payload, for revisits as well.
    """
    ship_package(index.sparkSession)
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def page(urn: str | None) -> int | None:
        number = (urn or "").strip("<>").rpartition(":")[2]
        return int(number) if number else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            out = []
            for archive, at, size in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive != opened:
                    opened, file = archive, _open(archive)
                file.seek(at)
                head, block = next(read_records(gzip.GzipFile(fileobj=pa.BufferReader(file.read(size)))))
                http, _, payload = block.partition(b"\r\n\r\n")
                if head["warc-type"] == "response":
                    n, digest = len(payload), hashlib.sha1(payload).hexdigest()
                else:
                    n = int(http.lower().partition(b"content-length:")[2].split()[0])
                    digest = base64.b32decode(head["warc-payload-digest"].partition(":")[2]).hex()
                out.append((page(head["warc-record-id"]), n, digest, head["warc-type"], page(head.get("warc-refers-to"))))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            columns = zip(*out, strict=True) if out else [[]] * 5
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return index.select("archive", "at", "size").mapInArrow(run, schema)
