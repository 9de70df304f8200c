"""Web archives: WARC records in Zstandard frames, with a dictionary per archive.

An archive starts with a skippable frame that holds the dictionary; then each
record is a frame of its own, so that records can be read one by one. Pages with
a payload that another page has too become revisit records without a body.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import stored, table
from tripmart.operators.joins import join_checked
from tripmart.session import run_folder

DICTIONARY_MAGIC = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
LEAST_REVISITED = 1000
ARCHIVE_BYTES = 64 << 20
TRAINING_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
MAX_BROADCAST_ROWS = 1_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
RECORD_TYPES = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record of an HTTP response; a revisit keeps the response's head and leaves out the body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    own = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{own}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url is not None else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if refers_to is not None else None,
        "WARC-Profile": PROFILE if refers_to is not None else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The fields of one record; ValueError if its headers, lengths or digest don't hold."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines if ": " in line)
    if not found or not version.startswith("WARC/1.") or len(fields) != len(lines):
        raise ValueError("a record doesn't start with WARC headers")
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('WARC-Record-ID')} hasn't the length that it states")
    http, found, body = rest[:length].partition(b"\r\n\r\n")
    stated = re.search(rb"\r\nContent-Length: (\d+)", http)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not found or not stated:
        raise ValueError(f"record {fields['WARC-Record-ID']} holds no HTTP response")
    if not revisit and (int(stated[1]) != len(body) or hashlib.sha1(body).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} has another payload than it states")

    def page(name: str) -> int | None:
        number = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(number[1]) if number else None

    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(stated[1]),
        "payload_digest": digest,
        "payload": None if revisit else body,
    }


def archive(records: list[bytes]) -> bytes:
    """Records as one archive; its dictionary is trained on the first of them, if they are enough for one."""
    sample, size = [], 0
    for data in records:
        sample.append(data[: 64 << 10])
        size += len(sample[-1])
        if size > TRAINING_BYTES:
            break
    try:
        trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), sample)
    except zstandard.ZstdError:
        trained = None  # too few or too short
    compressor = zstandard.ZstdCompressor(level=3, dict_data=trained)
    head = b""
    if trained:
        packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
        head = struct.pack("<II", DICTIONARY_MAGIC, len(packed)) + packed
    return head + b"".join(map(compressor.compress, records))


def frames(data: bytes) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded one by one with the dictionary that leads it."""
    place, trained = 0, None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_MAGIC:
        place = 8 + struct.unpack_from("<I", data, 4)[0]
        content = data[8:place]
        if content.startswith(ZSTD_MAGIC):
            content = zstandard.ZstdDecompressor().decompress(content)
        trained = zstandard.ZstdCompressionDict(content)
    decompressor, view = zstandard.ZstdDecompressor(dict_data=trained), memoryview(data)
    while place < len(data):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if place >= len(data):
                raise ValueError("the archive ends within a record")
            chunk = view[place : place + (1 << 16)]
            parts.append(frame.decompress(chunk))
            place += len(chunk)
        place -= len(frame.unused_data)
        yield b"".join(parts)


def revisits(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of pages whose payload a page with a larger page_id has too."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    digests = digests.where(F.col("size") >= LEAST_REVISITED).select("page_id", "digest")
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    last = last.where("first < refers_to").drop("first")
    return digests.join(last, "digest").where("page_id < refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as archives into a folder that all workers reach.

    Returns the written archives, path and records; files that aren't listed there
    come from tasks that were repeated. Of pages with equal payloads of at least 1000
    bytes the one with the largest page_id is written whole. A null html is an empty
    payload, a null url is left out, and other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    rows = join_checked(rows, stored(revisits(pages), "revisits"), ["page_id", "digest"], MAX_BROADCAST_ROWS, "left")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for row in batch.select(["page_id", "url", "payload", "digest", "refers_to"]).to_pylist():
                waiting.append(record(**row, date=date))
                size += len(waiting[-1])
                if size >= ARCHIVE_BYTES:
                    yield _written(waiting, folder)
                    waiting, size = [], 0
        if waiting:
            yield _written(waiting, folder)

    return stored(rows.mapInArrow(write, "path string, records bigint"), "archives")


def _written(records: list[bytes], folder: str) -> pa.RecordBatch:
    path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
    files, place = FileSystem.from_uri(path)
    files.create_dir(place.rpartition("/")[0], recursive=True)
    with files.open_output_stream(place, compression=None) as file:
        file.write(archive(records))
    return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(records)])], ["path", "records"])


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives named in path: page_id, url, record_type, refers_to and the payload's data.

    A damaged record or archive fails the read. The payload of a revisit is null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, place = FileSystem.from_uri(path)
                with files.open_input_stream(place, compression=None) as file:
                    data = file.read()
                waiting = []
                for frame in frames(data):
                    waiting.append(parsed(frame))
                    if len(waiting) == 256:
                        yield pa.RecordBatch.from_pylist(waiting, RECORD_TYPES)
                        waiting = []
                yield pa.RecordBatch.from_pylist(waiting, RECORD_TYPES)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count()), "path").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and read them back, one row per page."""
    archives = write_archives(table(spark, folder, "pages"), run_folder(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
