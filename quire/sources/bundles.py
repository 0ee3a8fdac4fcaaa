"""Read the members of compressed tar archives without unpacking them to files.

A gzip stream can only be read from its start, so one task reads one archive, a piece at a time,
and hands its members on as it meets them. Whoever does costly work on them deals them to more
tasks first.
"""

from __future__ import annotations

import sys
import tarfile
import zlib

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources import files as _files
from quire.sources.files import READ_BYTES, _filesystem, deal_by_size, list_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(_files)

PIECE = 1024 * 1024
MEMBER_SCHEMA = "bundle string, member string, length bigint, content binary, broken string"
MEMBER_TYPE = pa.schema([("bundle", pa.string()), ("member", pa.string()), ("length", pa.int64()),
                         ("content", pa.binary()), ("broken", pa.string())])


class _Unzipped:
    """The bytes of a gzip stream up to where it ends or breaks off; ``broken`` then says why."""

    def __init__(self, raw):
        self.raw, self.broken, self.ended = raw, None, False
        self.unzip, self.rest = zlib.decompressobj(31), b""
        self.tail = b""

    def read(self, size: int) -> bytes:
        parts, missing = [], size
        while missing and not self.ended:
            data = self.rest or self.raw.read(PIECE)
            try:
                part = self.unzip.decompress(data, missing)
            except zlib.error as error:
                self.ended, self.broken = True, f"damaged compressed data: {error}"
                break
            if not (data or part or self.unzip.eof):
                self.ended, self.broken = True, "breaks off within the compressed data"
                break
            self.rest = self.unzip.unconsumed_tail
            parts.append(part)
            missing -= len(part)
            if self.unzip.eof:  # another compressed part may follow
                self.rest = self.unzip.unused_data or self.raw.read(PIECE)
                self.unzip = zlib.decompressobj(31)
                self.ended = not self.rest.strip(b"\0")
        found = b"".join(parts)
        self.tail = (self.tail + found)[-tarfile.BLOCKSIZE:]
        return found


def read_members(raw):
    """``(name, content, None)`` for every complete file of an archive, then ``(None, None, reason)`` if it is broken."""
    stream = _Unzipped(raw)
    reason = None
    try:
        with tarfile.open(fileobj=stream, mode="r|", encoding="utf-8", errors="replace") as archive:
            for entry in archive:
                archive.members = []  # the archive would remember every entry
                if entry.isreg():
                    content = archive.extractfile(entry).read()
                    if len(content) < entry.size:
                        raise tarfile.ReadError("unexpected end of data")
                    yield entry.name, content, None
        if stream.tail.strip(b"\0"):
            reason = "the archive has no end mark"
    except (tarfile.TarError, EOFError, OSError) as error:
        reason = f"broken archive: {error}"
    if stream.broken or reason:
        yield None, None, stream.broken or reason


def _member_reader(root: str, most: int):
    def read_batches(batches):
        filesystem, _, prefix = _filesystem(root)

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), MEMBER_TYPE)],
                                              schema=MEMBER_TYPE)

        for batch in batches:
            for bundle in batch.column("path").to_pylist():
                rows, held = [], 0
                with filesystem.open_input_stream(bundle[len(prefix):], compression=None) as raw:
                    for name, content, broken in read_members(raw):
                        rows.append((bundle, name, None if content is None else len(content), content, broken))
                        held += len(content or b"") + 100
                        if held >= most:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)
    return read_batches


def read_bundles(spark: SparkSession, root: str, suffix: str = ".tar.gz") -> DataFrame:
    """``(bundle, member, length, content, broken)`` for every file in the archives below ``root``.

    ``bundle`` is the archive's path. An archive that is damaged or breaks off gives its complete
    members and then one row that holds nothing but the reason, in ``broken``. Memory holds one
    member, or ``READ_BYTES`` of small ones, whatever the size of the archive.
    """
    bundles = list_files(spark, root).filter(F.col("path").endswith(suffix)).select("path", F.col("size").alias("length"))
    return deal_by_size(bundles).mapInArrow(_member_reader(root, READ_BYTES), MEMBER_SCHEMA)
