"""Web archives (WARC 1.1, one gzip member per record): a writer and a splittable reader.

The reader cuts archives into byte ranges. A task scans its range for gzip's magic bytes,
decodes what follows each candidate to see whether a WARC header begins there, and owns
every record that starts inside its range, even if it ends beyond.

Archives lie in the shared folder and are opened through pyarrow's file systems (local or
mounted folders, HDFS, S3, GCS), as Spark has no writer or range reader for binary files.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.session import new_run_dir

#: Shorter payloads are always written in full.
LEAST_SHARED_BYTES = 100
RANGE_BYTES = 32 << 20
_READ_BYTES = 1 << 16
_MAGIC = b"\x1f\x8b\x08"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if re.match(r"\w[\w+.-]*:", folder) else "file://" + folder)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzipped record: the whole response, or a revisit that names an equal response."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block = http if revisit else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
              f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>",
              "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response",
              f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}"]
    if page_id is not None:
        header.append(f"Page-ID: {page_id}")
    if url is not None:
        header.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if revisit:
        header += [f"WARC-Profile: {_SAME_PAYLOAD}", f"Refers-To-Page-ID: {refers_to}"]
    return gzip.compress("\r\n".join(header).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n",
                         compresslevel=5, mtime=0)


def write_archives(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in a new shared folder; returns (file, bytes).

    A null html is an empty payload. Of records with equal payloads of at least
    LEAST_SHARED_BYTES, the one with the smallest page_id is the response and the others
    revisit it; a row that repeats the response's page_id is a response too. Each task
    attempt writes a file of its own, and only the files of finished tasks are listed.
    """
    folder = new_run_dir(pages.sparkSession, "archives")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = (rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy(F.col("digest").alias("_digest"))
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
             .select("_digest", "first"))
    rows = rows.join(first, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches):
        store, path = _opened(folder)
        store.create_dir(path, recursive=True)
        name, size = f"{path}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    record = record_bytes(*row)
                    size += len(record)
                    out.write(record)
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name.rsplit('/', 1)[1]}"], "bytes": [size]})

    return stored(rows.mapInArrow(write, "file string, bytes long"), "archive-list")


class _Input:
    """Reads a file onwards from a position, a piece at a time."""

    def __init__(self, file, position: int):
        self.file, self.position, self.data = file, position, b""
        file.seek(position)

    def more(self) -> bool:
        data = self.file.read(_READ_BYTES)
        self.data += data
        return bool(data)

    def drop(self, n: int) -> None:
        self.data = self.data[n:]
        self.position += n


def _member(source: _Input) -> bytes | None:
    """The content of the gzip member at the position if it is a WARC record; moves past it."""
    decoder, parts, size, used = zlib.decompressobj(31), [], 0, 0
    while not decoder.eof:
        if used == len(source.data) and not source.more():
            return None
        try:
            parts.append(decoder.decompress(source.data[used:]))
        except zlib.error:
            return None
        used = len(source.data) - len(decoder.unused_data)
        size += len(parts[-1])
        if size >= 5 and not (parts[0] if len(parts[0]) >= 5 else b"".join(parts)).startswith(b"WARC/"):
            return None
    if size < 5:
        return None
    source.drop(used)
    return b"".join(parts)


def records_from(file, start: int, end: int) -> Iterator[bytes]:
    """Records whose first byte lies in [start, end), whole."""
    source = _Input(file, start)
    while source.position < end:
        at = source.data.find(_MAGIC)
        if at < 0:
            source.drop(max(len(source.data) - len(_MAGIC) + 1, 0))
            if not source.more():
                return
            continue
        source.drop(at)
        if source.position >= end:
            return
        record = _member(source)
        if record is None:
            source.drop(1)
        else:
            yield record


def parsed(record: bytes) -> tuple:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of a record.

    A response's payload is measured as read; a revisit's size and digest are those that its
    headers give for the payload it stands for.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = {k: int(fields[k]) if k in fields else None for k in ("Page-ID", "Refers-To-Page-ID")}
    if fields["WARC-Type"] == "revisit":
        size, digest, payload = int(http.rsplit(b": ", 1)[1]), fields["WARC-Payload-Digest"].partition(":")[2], None
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return (number["Page-ID"], fields.get("WARC-Target-URI"), fields["WARC-Type"], number["Refers-To-Page-ID"],
            size, digest, payload)


def read_archives(spark: SparkSession, files: DataFrame, range_bytes: int = RANGE_BYTES,
                  payloads: bool = True) -> DataFrame:
    """Records of the archives in ``files`` (file, bytes), read in byte ranges of equal size.

    Without ``payloads`` the payload column is null and only its size and digest come back.
    Payloads that hold gzipped WARC records themselves must be compressed in the archive,
    or a task that starts inside one may take them for records.
    """
    ranges = files.where("bytes > 0").select(
        "file", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def read(batches):
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns)):
                store, path = _opened(name)
                with store.open_input_file(path) as file:
                    rows = []
                    for record in records_from(file, start, start + range_bytes):
                        row = parsed(record)
                        rows.append(row if payloads else (*row[:-1], None))
                        if len(rows) == 200:
                            yield table(rows)
                            rows = []
                    if rows:
                        yield table(rows)

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")
