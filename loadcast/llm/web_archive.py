"""Web pages as WARC records in ZIP packages, written and read by parallel tasks.

A package holds a WARC file and an index of its records as stored (uncompressed) members, so a
record can be read by one range request.  The reader finds the members through the package's
central directory, ZIP64 included, and never unpacks it.  Packages lie on any file system that
Arrow opens by its address (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterable, Iterator
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.operators.joins import broadcast_if_small
from loadcast.session import ensure_checkpoint_dir

DATA, INDEX = "archive/data.warc", "indexes/index.cdxj"
MIN_REVISIT_BYTES = 1000
RECORD = "id long, type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address.  Spark writes local ones with a single slash."""
    scheme, _, rest = path.partition(":/")
    return fs.FileSystem.from_uri(f"file:///{rest.lstrip('/')}" if scheme == "file" else path)


def warc_record(page: dict[str, Any], date: str) -> bytes:
    """A response record, or a revisit record that names the page it repeats and leaves the payload out."""
    payload, again = (page["html"] or "").encode(), page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if again else http + payload
    name = "" if page["id"] is None else page["id"]
    head = {
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if again:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest


def parse_record(record: bytes) -> dict[str, Any]:
    """Fields of ``RECORD``.  A response's size and digest are taken from its payload, a revisit's from its headers."""
    head, rest = _headers(record)
    http, payload = _headers(rest[: int(head["Content-Length"])])
    page = lambda name: int(n) if (n := head.get(name, "").strip("<>").rpartition(":")[2]) else None
    again = head["WARC-Type"] == "revisit"
    told = base64.b32decode(head["WARC-Payload-Digest"].partition(":")[2]).hex()
    if not again and hashlib.sha1(payload).hexdigest() != told:
        raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
    return {
        "id": page("WARC-Record-ID"), "type": head["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        "url": head["WARC-Target-URI"] or None, "payload_bytes": int(http["Content-Length"]) if again else len(payload),
        "payload_digest": told, "payload": None if again else payload,
    }


def write_package(path: str, pages: Iterator[dict[str, Any]], date: str, max_bytes: int) -> bool:
    """Write pages to one package until it holds ``max_bytes``; whether pages may be left.

    The package appears under its name only when it is complete.
    """
    store, place = open_store(path)
    part = f"{place}.{TaskContext.get().taskAttemptId() if TaskContext.get() else 0}.part"
    index, at, more = [], 0, False
    with store.open_output_stream(part) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as data:
            for page in pages:
                record = warc_record(page, date)
                data.write(record)
                index.append((quote(page["url"] or "-"), at, len(record)))
                at += len(record)
                if at >= max_bytes:
                    more = True
                    break
        with package.open(INDEX, "w", force_zip64=True) as lines:
            for url, offset, length in sorted(index):
                lines.write(f"{url} {date} {json.dumps({'offset': offset, 'length': length})}\n".encode())
    store.move(part, place)
    return more


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", max_bytes: int = 64 << 20,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Write a record per page to packages in a new ``folder`` that all executors reach; their paths.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with the largest id is
    written whole and the others as revisits of it.  A null page is an empty payload; a null id or
    address is read back as null; repeated rows are all written whole.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    digest = F.when(F.octet_length("html") >= MIN_REVISIT_BYTES, F.sha1("html"))
    copies = (
        rows.select("id", digest.alias("digest")).where("digest is not null")
        .groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n")
    )
    marked = rows.withColumn("digest", digest).join(broadcast_if_small(copies), "digest", "left")
    marked = marked.select("id", "url", "html", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        todo = (page for batch in batches for i in range(0, len(batch), 64) for page in batch.slice(i, 64).to_pylist())
        store, place = open_store(folder)
        store.create_dir(place, recursive=True)
        number, more = 0, True
        while more and (page := next(todo, None)):
            path = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{number:04d}.zip"
            more = write_package(path, (p for part in ([page], todo) for p in part), date, max_bytes)
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])
            number += 1

    return marked.mapInArrow(run, "path string").checkpoint()


def read_directory(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and size of every stored member of a package, from its central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail[end - 20 : end - 16] == b"PK\x06\x07":
        wide = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", wide, 40)
    entries, at, members = file.read_at(length, start), 0, {}
    while at < length:
        method, = struct.unpack_from("<H", entries, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", entries, at + 20)
        local, = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46 : at + 46 + name_size].decode()
        extra, i = entries[at + 46 + name_size : at + 46 + name_size + extra_size], 0
        while i + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, i)
            if kind == 1:  # 64-bit values, only of the fields that are full in the entry itself
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, i + 4))
                full, packed, local = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, local))
            i += 4 + n
        if method == 0:
            skip = sum(struct.unpack("<HH", file.read_at(4, local + 26)))
            members[name] = (local + 30 + skip, packed)
        at += 46 + name_size + extra_size + note_size
    return members


def read_records(file: pa.NativeFile) -> Iterator[dict[str, Any]]:
    """Records of a package in order of their place, each by a range read that the index gives."""
    members = read_directory(file)
    (data, _), (index, size) = members[DATA], members[INDEX]
    places = [json.loads(line.split(b" ", 2)[2]) for line in file.read_at(size, index).splitlines()]
    for place in sorted(places, key=lambda p: p["offset"]):
        yield parse_record(file.read_at(place["length"], data + place["offset"]))


def read_archives(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """Records (``RECORD``) of the packages at ``path``; without ``payloads`` that column is null."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, place = open_store(path)
            with store.open_input_file(place) as file:
                held: list[dict[str, Any]] = []
                room = 8 << 20
                for record in read_records(file):
                    room -= record["payload_bytes"]
                    held.append(record if payloads else record | {"payload": None})
                    if room < 0 or len(held) == 4096:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, room = [], 8 << 20
                yield pa.RecordBatch.from_pylist(held, schema)

    return packages.select("path").mapInArrow(run, RECORD)
