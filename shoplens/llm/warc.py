"""WARC archives of web pages, with an index for reading single records.

Each task streams its pages into archives of its own, every record a gzip
member, and reports where each one lies. The index is a table; an archive
counts only once its index rows are committed, so a task that is lost and run
again leaves no half record behind. Reading sorts the wanted records by place
and fetches neighbours with one ranged read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import ship_package

# An archive is closed when it has grown beyond this.
ARCHIVE_BYTES = 1 << 30
# Records this close are fetched by one read, up to the size of a read.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20

_INDEX = {"page_id": "bigint", "url": "string", "payload_digest": "string", "archive": "string",
          "offset": "bigint", "length": "bigint"}
_RECORD = {"record_type": "string", "refers_to": "bigint", "payload_bytes": "bigint"}


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that keeps the payload's length and digest but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _parse(record: bytes) -> tuple[str, int | None, int, str, bytes | None]:
    """Type, page referred to, payload length, digest and payload (None for a revisit) of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "revisit":
        size = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]
        return "revisit", int(headers["WARC-Refers-To"][len("<urn:page:"):-1]), int(size), digest, None
    if payload_digest(payload) != digest:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return "response", None, len(payload), digest, payload


def revisits(pages: DataFrame, min_payload: int = 0) -> DataFrame:
    """Pages (page_id, digest) whose payload a page with a larger page_id has too, with that page as `refers_to`.

    Payloads under `min_payload` bytes are never revisits. A NULL page_id is below all others.
    """
    sized = pages.filter(F.octet_length("payload") >= min_payload)
    keys = sized.groupBy("digest", "page_id").agg(F.lit(1).alias("_one"))
    largest = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("_n"))
    shared = keys.join(largest.filter("_n > 1"), "digest")
    return shared.filter(F.col("refers_to") > F.coalesce("page_id", F.lit(-(1 << 63)))).select(
        "digest", "page_id", "refers_to")


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path there; S3 addresses may have the schemes that Hadoop uses."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0) -> None:
    """Write a record for each row of `pages` (page_id, url, html) below `folder`, and the index of them.

    The payload is the html in UTF-8; NULL counts as empty. Of equal payloads
    the one with the largest page_id becomes a response record and the others
    revisit it. `folder` is a path or URI that the executors share.
    """
    ship_package(pages.sparkSession)
    files, base = _files(folder)
    files.create_dir(f"{base}/archives")
    html = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    html = html.withColumn("digest", F.sha1("payload"))
    same = revisits(html, min_payload).select(F.col("digest").alias("_digest"), F.col("page_id").alias("_page"), "refers_to")
    marked = html.join(same, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    marked = marked.select(F.col("page_id").cast("bigint"), "url", "payload", F.col("refers_to").cast("bigint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _files(folder)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, text, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = text.encode()
                digest = payload_digest(payload)
                member = gzip.compress(_record(page_id, url, payload, digest, refers_to), 3, mtime=0)
                out.write(member)
                rows.append((page_id, url, digest, name, at, len(member)))
                at += len(member)
            yield pa.RecordBatch.from_pydict(dict(zip(_INDEX, zip(*rows))) if rows else {c: [] for c in _INDEX}, schema)
        if out:
            out.close()

    schema = pa.schema([(c, pa.int64() if kind == "bigint" else pa.string()) for c, kind in _INDEX.items()])
    marked.mapInArrow(run, ", ".join(f"{c} {kind}" for c, kind in _INDEX.items())).write.parquet(f"{folder}/index")


def read_archives(records: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The given rows of a folder's index with what their records hold.

    Adds record_type, refers_to and payload_bytes, and with `payload` the html
    (NULL for revisits). Payloads are checked against their digests.
    """
    ship_package(records.sparkSession)
    added = _RECORD | ({"html": "string"} if payload else {})
    types = {"bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema([(c, types[kind]) for c, kind in (_INDEX | added).items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _files(folder)
        opened: tuple[str, pa.NativeFile] | None = None
        for batch in batches:
            rows, read = batch.to_pylist(), 0
            while read < len(rows):
                first, last = rows[read], read + 1
                end = first["offset"] + first["length"]
                while (last < len(rows) and rows[last]["archive"] == first["archive"]
                       and rows[last]["offset"] - end <= GAP_BYTES
                       and rows[last]["offset"] + rows[last]["length"] - first["offset"] <= READ_BYTES):
                    end = rows[last]["offset"] + rows[last]["length"]
                    last += 1
                if opened is None or opened[0] != first["archive"]:
                    opened = first["archive"], store.open_input_file(f"{root}/{first['archive']}")
                data = opened[1].read_at(end - first["offset"], first["offset"])
                done = []
                for row in rows[read:last]:
                    begin = row["offset"] - first["offset"]
                    kind, refers_to, size, digest, body = _parse(gzip.decompress(data[begin:begin + row["length"]]))
                    found = {"record_type": kind, "refers_to": refers_to, "payload_bytes": size, "payload_digest": digest}
                    done.append(row | found | ({"html": body.decode() if body is not None else None} if payload else {}))
                yield pa.RecordBatch.from_pylist(done, schema)
                read = last

    # Records of one stretch of an archive meet in one task, in order.
    stretch = F.floor(F.col("offset") / (8 * READ_BYTES))
    ordered = records.select(*_INDEX).repartition("archive", stretch).sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(run, ", ".join(f"{c} {kind}" for c, kind in (_INDEX | added).items()))
