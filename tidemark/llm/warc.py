"""Writing pages as WARC archives, and reading them back.

The archives depend on the pages alone: records are sorted by id over all files, the borders
between files follow from ids and payloads, whatever the cluster or the order of the rows,
headers and digests are made anew, and no clock or random number enters.  Each task
writes its files under temporary names and renames them when complete; the manifest, which
Spark commits last, lists the files that belong to the archive, so a reader never sees
those of a lost or repeated task attempt.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.store import small_batches, stored
from tidemark.session import run_dir

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                     ("payload", pa.binary())])
_FILE = pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string())])


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _place(value: object, sha1: str) -> tuple:
    """Orders rows by id, then digest, as Spark does: nulls first, text by its bytes."""
    return value is not None, value.encode() if isinstance(value, str) else value, sha1


def range_borders(keys: DataFrame, range_bytes: int, spread: int = 8) -> list[tuple]:
    """Places (id, sha1) that cut the rows of ``keys`` (id, sha1, size) into ranges of about ``range_bytes``.

    A row is a candidate if a hash of its id and digest says so, with a chance in proportion to its
    size, so about ``spread`` candidates per range reach the driver and every
    ``spread``-th is a border.  The same rows always give the same borders.
    """
    weight = F.col("size") + 500  # headers
    ranges = (keys.agg(F.sum(weight)).first()[0] or 0) / range_bytes
    if ranges <= 1:
        return []
    chance = F.pmod(F.xxhash64("id", "sha1"), F.lit(1 << 40)) / float(1 << 40)
    found = keys.where(chance * range_bytes < weight * spread).select("id", "sha1").distinct().collect()
    return sorted(_place(r["id"], r["sha1"]) for r in found)[spread - 1::spread]


def _header(lines: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None).encode() + b"\r\n"


def page_record(page_id: str | None, url: str | None, payload: bytes, sha1: str, size: int, refers_to: str | None,
                date: str) -> bytes:
    """One page as an uncompressed record.  A revisit has the headers of its page but no payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _header([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size)])
    block = http if refers_to else http + payload
    return b"WARC/1.1\r\n" + _header([
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<urn:page:{page_id or ''}>"), ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if refers_to else None),
        ("WARC-Profile", _SAME_PAYLOAD if refers_to else None),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]) + block + b"\r\n\r\n"


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url: str = "url", payload: str = "html",
                  shared_bytes: int = 1000, file_bytes: int = 256_000_000, range_bytes: int = 128_000_000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row under ``path`` and return the manifest of the files.

    Of rows with equal payloads of at least ``shared_bytes``, the one with the largest id
    is a response and the others refer to it.  Every range of about ``range_bytes`` payload bytes
    is one task and starts a file, and a file is closed once it has ``file_bytes``
    compressed bytes.  A null payload is empty; rows without an id are always responses,
    and so are several rows with one largest id.
    """
    small_batches(pages.sparkSession)
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url).cast("string").alias("url"), body.alias("body"),
                         F.sha1(body.cast("binary")).alias("sha1"), F.octet_length(body).cast("long").alias("size"))
    keys = stored(pages.select("id", "sha1", "size"), "warc-keys")
    borders = range_borders(keys, range_bytes)
    large = keys.filter(F.col("size") >= shared_bytes).select("id", "sha1")
    shared = large.groupBy("sha1").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = large.join(shared, "sha1").filter("id < refers_to").select("id", "sha1", "refers_to").distinct()
    # A page's reference travels as a row of its own and is sorted in front of the page, so
    # that payloads are shuffled once, for the order of the archive.
    references = revisits.select("id", "sha1", F.col("refers_to").cast("string").alias("refers_to"))
    records = pages.withColumn("body", F.col("body").cast("binary")).unionByName(references, allowMissingColumns=True)

    def part_of(ids: pa.Array, digests: pa.Array) -> pa.Array:
        return pa.array([bisect_right(borders, _place(*row)) for row in zip(ids.to_pylist(), digests.to_pylist())], pa.int32())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(path)
        part, done = TaskContext.get().partitionId(), []  # tasks are numbered as ranges are
        reference = {"page": None, "sha1": None}
        out, name, temporary, count, size, digest = None, "", "", 0, 0, hashlib.sha256()

        def close():
            out.close()
            files.move(temporary, f"{root}/{name}")
            done.append((f"{path}/{name}", count, size, digest.hexdigest()))

        for batch in batches:
            for row in batch.to_pylist():
                if row["refers_to"]:
                    reference = row
                    continue
                same = (row["page"], row["sha1"]) == (reference["page"], reference["sha1"])
                if out is None:
                    name, count, size, digest = f"pages-{part:06d}-{len(done):04d}.warc.gz", 0, 0, hashlib.sha256()
                    temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(temporary)
                packer = zlib.compressobj(wbits=31)  # a gzip member of its own for each record
                data = packer.compress(page_record(row["page"], row["url"], row["body"] or b"", row["sha1"], row["size"],
                                                   reference["refers_to"] if same else None, date)) + packer.flush()
                out.write(data)
                digest.update(data)
                count, size = count + 1, size + len(data)
                if size >= file_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*done)) or [[]] * 4, _FILE)], schema=_FILE)

    part = F.arrow_udf(part_of, "int")("id", "sha1") if borders else F.lit(0)
    ordered = records.repartitionById(len(borders) + 1, part).sortWithinPartitions("id", "sha1", F.desc_nulls_last("refers_to"), "url").select(
        F.col("id").cast("string").alias("page"), "url", "sha1", "size", "refers_to", "body")
    return stored(ordered.mapInArrow(write, "path string, records long, bytes long, sha256 string"), "warc-manifest")


def _lines(stream) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def parse_archive(stream) -> Iterator[dict]:
    """The page records of an uncompressed archive stream; payloads are checked against their digests."""
    while (first := stream.readline()):
        if not first.strip():
            continue
        fields = _lines(stream)
        left = int(fields["Content-Length"])
        block = stream.read(left)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"(?i)\ncontent-length: *(\d+)", http)[1])
        sha1 = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        kind = fields["WARC-Type"]
        if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != sha1):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        page = lambda name: fields.get(name, "")[len("<urn:page:"):-1] or None
        yield {"record_id": page("WARC-Record-ID"), "record_type": kind, "target_uri": fields["WARC-Target-URI"],
               "payload_bytes": size, "payload_digest": sha1, "refers_to": page("WARC-Refers-To"),
               "payload": payload if kind == "response" else None}


def read_archive(manifest: DataFrame, payloads: bool = True, batch_bytes: int = 32_000_000) -> DataFrame:
    """The records of the files in a manifest.  Files are dealt to as many tasks as there are files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = _filesystem(path)
                with files.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    for record in parse_archive(stream):
                        if not payloads:
                            record["payload"] = None
                        rows.append(record)
                        size += len(record["payload"] or b"") + 2_000  # what the other fields take as objects
                        if size >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)

    # a number is given because Spark would otherwise join these few short rows into one task
    spread = manifest.select("path").repartition(max(1, manifest.count()), "path")
    return spread.mapInArrow(read, "record_id string, record_type string, target_uri string, payload_bytes long, "
                                   "payload_digest string, refers_to string, payload binary")


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records as read back."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    records = read_archive(write_archive(pages, run_dir(spark, "warc")), payloads=False)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"))
