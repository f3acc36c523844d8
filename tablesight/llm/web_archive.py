"""Web archives: WARC records packed with their index into ZIP files, and a reader that needs no extraction.

Each record is compressed by itself, and the ZIP stores the WARC file as it is, so one record can be read
by its place alone: the reader parses the ZIP's central directory (with ZIP64 where sizes need it), finds
the stored index, and reads just the bytes of each record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.llm.common import same, small_side, written
from tablesight.session import new_work_dir
from tablesight.sources.tables import read_table

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.jsonl"
#: Bytes of records after which a task begins another archive.
ARCHIVE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 0
_RECORD_ID = "<urn:page:{}>"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response, or without its payload a revisit of another page's response."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_RECORD_ID.format('' if page_id is None else page_id)}"]
    head += ["WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_RECORD_ID.format(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines.decode().split("\r\n")[1:])


def parse_record(raw: bytes) -> dict:
    """Page id, payload size and digest, type and referred page of a record; a response's payload is checked."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    if warc["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = warc.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": digest, "record_type": warc["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member of a ZIP file, from its central directory."""
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, at):  # the true figures are in the ZIP64 record
        (record,) = struct.unpack_from("<Q", tail, end - 20 + 8)
        file.seek(record)
        count, length, at = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(at)
    directory, members, p = file.read(length), {}, 0
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_comment, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, p)
        name = directory[p + 46 : p + 46 + n_name].decode()
        extra, e = directory[p + 46 + n_name : p + 46 + n_name + n_extra], 0
        while e + 4 <= len(extra):
            tag, n = struct.unpack_from("<HH", extra, e)
            if tag == 1:  # holds, in this order, those of the three that don't fit
                wide = list(struct.unpack_from(f"<{n // 8}Q", extra, e + 4))
                full = wide.pop(0) if full == 0xFFFFFFFF else full
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            e += 4 + n
        if method == 0:
            file.seek(header)
            own_name, own_extra = struct.unpack_from("<26xHH", file.read(30))
            members[name] = header + 30 + own_name + own_extra, packed
        p += 46 + n_name + n_extra + n_comment
    return members


class _ArchiveWriter:
    """One archive file in the making."""

    def __init__(self, folder: str) -> None:
        store, path = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.zip")
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.name, self.bytes, self.index = f"{folder}/{path.rpartition('/')[2]}", 0, []
        self.file = store.open_output_stream(path, compression=None)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(WARC_MEMBER, "w", force_zip64=True)

    def add(self, record: bytes) -> None:
        packed = gzip.compress(record, 6, mtime=0)
        self.member.write(packed)
        self.index.append(json.dumps({"offset": self.bytes, "length": len(packed)}))
        self.bytes += len(packed)

    def close(self) -> str:
        self.member.close()
        self.zip.writestr(INDEX_MEMBER, "\n".join(self.index))
        self.zip.close()
        self.file.close()
        return self.name


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record per page into archives below ``folder``; returns their files, as a written table (file, records).

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one with the smallest ``page_id`` is a
    response, and the others revisit it. Null html is an empty payload; a page without an id is always a response.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    prints = rows.where(F.length("payload") >= min_revisit_bytes).select("page_id", F.sha1("payload").alias("digest"))
    firsts = prints.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = prints.join(firsts, "digest").where("page_id > first").select(F.col("page_id").alias("of"), F.col("digest").alias("same"), "first").distinct()
    revisits = small_side(written(revisits, "revisits"))
    marked = rows.join(revisits, same(rows["page_id"], F.col("of")) & (F.sha1("payload") == F.col("same")), "left").select("page_id", "url", "payload", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            for page_id, url, payload, first in zip(*batch.columns, strict=True):
                archive = archive or _ArchiveWriter(folder)
                archive.add(_record(page_id.as_py(), url.as_py(), payload.as_py(), first.as_py()))
                if archive.bytes >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict({"records": [len(archive.index)], "file": [archive.close()]})
                    archive = None
        if archive:
            yield pa.RecordBatch.from_pydict({"records": [len(archive.index)], "file": [archive.close()]})

    return written(marked.mapInArrow(write, "records long, file string"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of the archives named in column ``file``: its page, payload size and digest, type and referred page."""
    kind = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(name)
                with store.open_input_file(path) as file:
                    members = stored_members(file, file.size())
                    start, length = members[INDEX_MEMBER]
                    file.seek(start)
                    index, (start, _) = file.read(length).decode().splitlines(), members[WARC_MEMBER]
                    for at in range(0, len(index), 1_000):
                        found = []
                        for entry in map(json.loads, index[at : at + 1_000]):
                            file.seek(start + entry["offset"])
                            found.append(parse_record(gzip.decompress(file.read(entry["length"]))))
                        yield pa.RecordBatch.from_pylist(found, kind)

    spread = files.select("file").repartition(files.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    return read_archives(write_archives(read_table(spark, tables_dir, "pages"), new_work_dir(spark, "web-archives")))
