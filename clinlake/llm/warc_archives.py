"""Web pages as WARC records in ZIP packages, written and read by Spark tasks.

A package holds a WARC file of separately compressed records and an index of them, both stored
without further compression.  A reader opens the ZIP directory (with its ZIP64 part), finds where
these members lie, and reads single records by their byte range; nothing is unpacked.

Tasks reach the files through PyArrow's file systems, so the folder must be one that these can
open on every executor: a shared mount, S3, GCS or HDFS.
"""

from __future__ import annotations

import io
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.tasks import map_arrow
from clinlake.session import materialize, new_scratch_dir

MIN_REVISIT_BYTES = 100
PACKAGE_BYTES = 1 << 30  # a task starts another package beyond this
RANGE_BYTES = 4 << 20  # neighbouring records that are read at once
_RECORDS, _INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Add ``digest`` (SHA-256 of the payload) and ``refers_to`` from rows (page_id, url, html).

    Of equal payloads of at least 100 bytes all but the one with the smallest id refer to that.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.withColumn("digest", F.sha2(payload, 256))
    long = pages.filter(F.octet_length("html") >= MIN_REVISIT_BYTES)
    first = (long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select(F.col("digest").alias("_digest"), "first"))
    own = F.when(F.octet_length("html") >= MIN_REVISIT_BYTES, F.col("digest")).otherwise(
        F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))  # finds nothing, spreads rows
    return (pages.withColumn("_key", own).join(first, F.col("_key") == F.col("_digest"), "left")
            .withColumn("refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first"))).drop("_key", "_digest", "first"))


def _record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None) -> bytes:
    payload = (html or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    block = http + payload if refers_to is None else http
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha256:{digest}"}
    if url:
        head["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


class _Sink(io.RawIOBase):
    """An output stream that can't be rewound, as those of object stores."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream

    def writable(self) -> bool:
        return True

    def write(self, data: bytes) -> int:
        self.stream.write(data)
        return len(data)


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    rows = (row for batch in batches for part in (batch.slice(k, 200) for k in range(0, batch.num_rows, 200))
            for row in part.to_pylist())
    row = next(rows, None)
    while row is not None:
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0  # a new name for each attempt
        with store.open_output_stream(f"{root}/{name}") as stream, zipfile.ZipFile(_Sink(stream), "w") as package:
            with package.open(zipfile.ZipInfo(_RECORDS), "w", force_zip64=True) as member:
                while row is not None and at < PACKAGE_BYTES:
                    data = zlib.compress(_record(**row), 1, wbits=31)
                    member.write(data)
                    index.append(json.dumps({"url": row["url"], "offset": at, "length": len(data)}))
                    at, row = at + len(data), next(rows, None)
            package.writestr(zipfile.ZipInfo(_INDEX), "\n".join(index))
        yield pa.RecordBatch.from_pydict({"package": [name], "records": [len(index)]})


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write rows (page_id, url, html) into packages under ``folder``; return (package, records).

    Only the returned packages count: a task that was lost may have left others behind.
    """
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    rows = with_first_copies(pages).select("page_id", "url", "html", "digest", "refers_to")
    return materialize(map_arrow(rows, _write, "package string, records long", folder=folder), "packages")


def _ranges(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Where the records of each package lie, a few megabytes to a row."""
    store, root = fs.FileSystem.from_uri(folder)
    for name in (name for batch in batches for name in batch.column("package").to_pylist()):
        with store.open_input_file(f"{root}/{name}") as file, zipfile.ZipFile(file) as package:
            records, start, lengths = package.getinfo(_RECORDS), 0, []
            if records.compress_type != zipfile.ZIP_STORED:
                raise ValueError(f"{name}: {_RECORDS} is compressed, so its records have no byte range")
            file.seek(records.header_offset)
            local = file.read(30)  # the local header's own name and extra field precede the data
            base = records.header_offset + 30 + int.from_bytes(local[26:28], "little") + int.from_bytes(local[28:30], "little")
            with package.open(_INDEX) as index:
                for line in index:
                    entry = json.loads(line)
                    if lengths and sum(lengths) + entry["length"] > RANGE_BYTES:
                        yield pa.RecordBatch.from_pydict({"package": [name], "start": [base + start], "lengths": [lengths]})
                        start, lengths = start + sum(lengths), []
                    lengths.append(entry["length"])
            if lengths:
                yield pa.RecordBatch.from_pydict({"package": [name], "start": [base + start], "lengths": [lengths]})


_FIELDS = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
           "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    page, refers = (fields.get(k, "")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return (int(page) if page else None, fields.get("WARC-Target-URI"), fields["WARC-Type"], int(refers) if refers else None,
            fields["WARC-Payload-Digest"].removeprefix("sha256:"), length, payload if fields["WARC-Type"] == "response" else None)


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    for row in (row for batch in batches for row in batch.to_pylist()):
        with store.open_input_file(f"{root}/{row['package']}") as file:
            data, at, records = file.read_at(sum(row["lengths"]), row["start"]), 0, []
        for length in row["lengths"]:
            records.append(_parse(zlib.decompress(data[at:at + length], wbits=31)))
            at += length
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*records), _FIELDS.values())], list(_FIELDS))


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """All records of the named packages: page, URL, type, reference, payload with digest and size.

    A revisit has no payload; its digest and size are those of the page that it refers to.
    """
    ranges = map_arrow(packages.select("package"), _ranges, "package string, start long, lengths array<long>", folder=folder)
    schema = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")
    return map_arrow(ranges.repartition(F.col("package"), F.col("start")), _read, schema, folder=folder)


def round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write pages (page_id, url, html) to new packages in the shared folder and read them back.

    Null pages have an empty payload, null addresses none; repeated rows get a record each.
    """
    folder = new_scratch_dir(spark, "warc")
    return read_packages(write_packages(pages.select("page_id", "url", "html"), folder), folder)
