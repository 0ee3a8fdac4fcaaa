"""Web archives: WARC records in ZIP packages, written and read by many tasks.

A package is a ZIP file with two stored (uncompressed) members: ``archive/data.warc.gz``, one gzip
member per record, and ``indexes/index.cdxj``, one line per record with its place. A reader finds
the members through the ZIP's central directory, reads the index, and then fetches records by byte
range; nothing is extracted, and several tasks can share one package.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import stored

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
LEAST_REVISIT_BYTES = 1000
PACKAGE_BYTES = 1 << 30
READ_BYTES = 8 << 20
RECORD_TYPE = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
               "refers_to bigint, payload binary")
_ID = "<urn:x-page:{}>"
# The tables hold no capture times; the format demands one.
_DATE = "1970-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder all machines share."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


# --- records -----------------------------------------------------------------------------------


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip-compressed WARC record: a response, or a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_ID.format(page_id)}", f"WARC-Date: {_DATE}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + json.dumps(url, ensure_ascii=False)[1:-1])  # no line breaks in a header
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_ID.format(refers_to)}", f"WARC-Profile: {_REVISIT}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page(value: str | None) -> int | None:
    found = re.fullmatch(r"<urn:x-page:(-?\d+)>", value or "")
    return int(found[1]) if found else None


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD_TYPE``. Size and digest of a response come from the payload itself."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    row = {"page_id": _page(warc["warc-record-id"]), "record_type": warc["warc-type"],
           "url": json.loads(f'"{warc["warc-target-uri"]}"') if "warc-target-uri" in warc else None}
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": int(_headers(http)["content-length"]), "refers_to": _page(warc["warc-refers-to"]),
                      "payload_digest": base64.b32decode(warc["warc-payload-digest"].partition(":")[2]).hex(),
                      "payload": None}
    return row | {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(),
                  "refers_to": None, "payload": payload}


# --- packages ----------------------------------------------------------------------------------


def write_package(out, records: Iterable[bytes], most: int = PACKAGE_BYTES) -> int:
    """Write records to the binary stream ``out`` until ``most`` bytes are reached; returns their number."""
    places, at = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as member:
            for record in records:
                member.write(record)
                places.append((at, len(record)))
                at += len(record)
                if at >= most:
                    break
        with package.open(INDEX, "w", force_zip64=True) as member:
            for start, size in places:
                member.write(f'- {_DATE} {{"offset": {start}, "length": {size}, "filename": "{ARCHIVE}"}}\n'.encode())
    return len(places)


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    size: int
    header: int  # offset of the member's own header


def list_members(file: pa.NativeFile) -> dict[str, Member]:
    """The central directory of a ZIP file, also beyond 4 GiB or 65,535 members (ZIP64)."""
    total = file.size()
    tail_size = min(total, 65_557)  # the end record and the longest comment
    tail = file.read_at(tail_size, total - tail_size)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, size, start = struct.unpack("<10xHII", tail[end:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07" and (count, size, start) != (0, 0, 0):
        wide = struct.unpack("<8xQ", tail[end - 20:end - 4])[0]
        size, start = struct.unpack("<40xQQ", file.read_at(56, wide))
    directory, at, found = file.read_at(size, start), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, packed, unpacked, name, extra, comment, header = struct.unpack("<10xH8xIIHHH8xI", directory[at:at + 46])
        label = directory[at + 46:at + 46 + name].decode("utf-8", "replace")
        more, end = at + 46 + name, at + 46 + name + extra
        while more < end:
            kind, length = struct.unpack("<HH", directory[more:more + 4])
            if kind == 1:  # the 64-bit values of those fields that are full, in this order
                wide = iter(struct.unpack(f"<{length // 8}Q", directory[more + 4:more + 4 + length // 8 * 8]))
                unpacked = next(wide) if unpacked == 0xFFFFFFFF else unpacked
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            more += 4 + length
        found[label] = Member(label, method, packed, header)
        at = end + comment
    return found


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Where a stored member's bytes begin in the package."""
    if member.method:
        raise ValueError(f"member {member.name} is compressed; ranges can only be read from stored members")
    name, extra = struct.unpack("<26xHH", file.read_at(30, member.header))
    return member.header + 30 + name + extra


def record_places(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Offset and length in the package of every record its indexes list."""
    members = list_members(file)
    starts = {name: data_offset(file, m) for name, m in members.items() if name.startswith("archive/")}
    indexes = [m for name, m in members.items() if re.fullmatch(r"indexes/.*\.cdxj?", name)]
    if starts and not indexes:
        raise ValueError("the package has no index")
    for index in indexes:
        for line in file.read_at(index.size, data_offset(file, index)).splitlines():
            place = json.loads(line[line.index(b"{"):])
            name = place["filename"] if place["filename"].startswith("archive/") else f"archive/{place['filename']}"
            yield starts[name] + int(place["offset"]), int(place["length"])


# --- Spark -------------------------------------------------------------------------------------


def _digest() -> Column:
    return F.sha2(F.col("html").cast("binary"), 256).alias("digest")


def find_revisits(pages: DataFrame, least: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``(page_id, digest, refers_to)`` of payloads of at least ``least`` bytes that a larger id also has."""
    digests = stored(pages.filter(F.octet_length("html") >= least).select("page_id", _digest()), "digests")
    keepers = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
               .filter("refers_to > least").select("digest", "refers_to"))
    return digests.join(keepers, "digest").filter("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` and return the packages as ``(path, records)``.

    Every task writes packages of its own under new names; the returned table lists those of the
    tasks that finished, so what a lost executor left behind is never read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*(batch.column(k) for k in range(4))))
        records = (make_record(page.as_py(), url.as_py(), (html.as_py() or "").encode(), of.as_py())
                   for page, url, html, of in rows)
        while (first := next(records, None)) is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            with system.open_output_stream(f"{root}/{name}") as out:
                n = write_package(out, _with_first(first, records))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([n], pa.int64())], ["path", "records"])

    # an id can come with several payloads, of which only some are stored elsewhere
    rows = pages.select(F.col("page_id").cast("bigint"), "url", "html", _digest()).join(
        find_revisits(pages), ["page_id", "digest"], "left")
    return stored(rows.select("page_id", "url", "html", "refers_to").mapInArrow(run, "path string, records bigint"), "packages")


def _with_first(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_archives(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the packages at ``path``, as ``RECORD_TYPE``; ``payload`` is null if not asked for."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = open_folder(path)
                with system.open_input_file(name) as file:
                    runs: list[list] = []
                    for start, size in sorted(record_places(file)):
                        if not runs or start != runs[-1][1] or start - runs[-1][0] >= READ_BYTES:
                            runs.append([start, start, []])
                        runs[-1][1] = start + size
                        runs[-1][2].append(size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(runs)), pa.array([r[0] for r in runs], pa.int64()),
                     pa.array([r[2] for r in runs], pa.list_(pa.int64()))], ["path", "start", "sizes"])

    fields = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, name = open_folder(row["path"])
                with system.open_input_file(name) as file:
                    data, at, found = file.read_at(sum(row["sizes"]), row["start"]), 0, []
                for size in row["sizes"]:
                    found.append(parse_record(data[at:at + size]) | ({} if payloads else {"payload": None}))
                    at += size
                yield pa.RecordBatch.from_arrays([pa.array([r[f] for r in found], t) for f, t in zip(fields, types)], fields)

    ranges = packages.select("path").mapInArrow(places, "path string, start bigint, sizes array<bigint>")
    # the ranges are dealt out again, so that no task reads a whole package; Spark would merge the tiny
    # rows that name them into few tasks if it were not told a number
    tasks = max(4 * packages.count(), packages.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(tasks, "path", "start").mapInArrow(records, RECORD_TYPE)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` below ``folder`` and return what the archives hold.

    One row per page: ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``. Of equal
    payloads of at least 1000 bytes, the page with the largest id is stored and the others refer to
    it. Null pages have an empty payload; rows without an id are always stored; repeated rows give
    repeated records; other columns are ignored; an empty table gives no rows.
    """
    return read_archives(write_archives(pages, folder), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
