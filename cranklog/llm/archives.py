"""Web pages as WARC archives that can be read record by record.

Pages are first written the way a naive crawler does, one gzip stream per
file, in which no record can be reached without inflating all before it.  The
normaliser inflates each such file once and rewrites every record as a gzip
member of its own, with a sidecar index of offsets.  Reading goes through that
index.

Of pages with equal payloads one is stored as a response; the others become
revisit records, which carry no payload and refer to it.

Archives lie in a shared folder that pyarrow can open (local or network disk,
HDFS, S3, GCS).  Files get fresh names, so a task that runs again after a loss
never meets its own leftovers; only files of finished tasks are listed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cranklog.llm.shared import saved

PAGE = "urn:x-page:"
DATE = "2024-01-01T00:00:00Z"


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit if ``refers_to`` is given."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{PAGE}{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{PAGE}{refers_to}>")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an inflated stream, one at a time."""
    while first := stream.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {first[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if len(block) != int(headers["Content-Length"]) or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"cut off record {headers.get('WARC-Record-ID')}")
        yield headers, block


def _page(value: str | None) -> int | None:
    number = (value or "").strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def write_whole(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html, refers_to) as one gzip stream per task:
    returns the files' paths."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/whole", recursive=True)
        path, count = f"{root}/whole/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as whole:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns):
                    whole.write(record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), refers_to.as_py()))
                    count += 1
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])
        else:
            store.delete_file(path)

    return saved(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string"))


def _one_task_each(files: DataFrame) -> DataFrame:
    """Deal out paths over as many tasks as there are files.  Without a number
    Spark would put them together, as a list of paths is small."""
    return files.repartition(max(1, files.count()))


def normalise(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with a gzip member per record and a sidecar index."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/records", recursive=True)
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path = f"{root}/records/{uuid.uuid4().hex}.warc.gz"
                with (
                    store.open_input_stream(source, compression=None) as file,
                    gzip.GzipFile(fileobj=file) as whole,
                    store.open_output_stream(path, compression=None) as out,
                    store.open_output_stream(f"{path}.index", compression=None) as index,
                ):
                    at = 0
                    for headers, block in records(io.BufferedReader(whole, 1 << 20)):
                        head = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items())]).encode()
                        member = gzip.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)
                        out.write(member)
                        index.write(json.dumps({"id": headers["WARC-Record-ID"], "offset": at, "length": len(member)}).encode() + b"\n")
                        at += len(member)
                yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return saved(_one_task_each(files).mapInArrow(rewrite, "path string"))


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """One row per record of normalised archives, found through their indexes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with store.open_input_file(path) as file, store.open_input_stream(f"{path}.index", compression=None) as index:
                    for line in io.BufferedReader(index):
                        entry = json.loads(line)
                        file.seek(entry["offset"])
                        headers, block = next(records(io.BytesIO(gzip.decompress(file.read(entry["length"])))))
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind = headers["WARC-Type"]
                        size = len(payload) if kind == "response" else int(http.rpartition(b"Content-Length: ")[2])
                        code = digest(payload) if kind == "response" else headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        rows.append((_page(entry["id"]), size, code, kind, _page(headers.get("WARC-Refers-To"))))
                        if len(rows) == 5000:
                            yield batch_of(rows)
                            rows = []
                if rows:
                    yield batch_of(rows)

    return _one_task_each(files).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) below ``folder`` and read them back.

    Of equal payloads of ``least_bytes`` or more that with the largest page_id
    is the response and the others revisit it.  A NULL html is an empty
    payload, a NULL url is left out, a page without an id is always a
    response.  Rows that repeat a page_id and its payload are treated alike.
    """
    stored = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    keyed = stored.withColumn("key", F.sha1("html"))
    latest = (
        keyed.where(F.octet_length("html") >= least_bytes).groupBy("key")
        .agg(F.max("page_id").alias("latest"), F.count("*").alias("copies")).where("copies > 1").select("key", "latest")
    )
    linked = keyed.join(latest, "key", "left").withColumn("refers_to", F.when(F.col("page_id") < F.col("latest"), F.col("latest")))
    return read_archives(normalise(write_whole(linked, folder), folder), folder)
