"""Bring a copy of a folder tree up to date and prove that every file there is complete."""

from __future__ import annotations

import hashlib
import sys
import uuid

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.session import stored
from quire.sources import files as _files
from quire.sources.files import _filesystem, deal_by_size, list_files

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(_files)

PIECE = 4 * 1024 * 1024


def _digest(filesystem, path: str, copy_to=None) -> str:
    """SHA-256 of a file, read in pieces that are also written to ``copy_to`` if given."""
    digest = hashlib.sha256()
    with filesystem.open_input_stream(path, compression=None) as source:
        while piece := source.read(PIECE):
            digest.update(piece)
            if copy_to is not None:
                copy_to.write(piece)
    return digest.hexdigest()


def _copy(source_fs, source: str, target_fs, target: str) -> str:
    """Copy one file under a passing name, read it back, and give it its own name only if it is whole."""
    folder, name = target.rsplit("/", 1)
    target_fs.create_dir(folder, recursive=True)
    passing = f"{folder}/.copy-{uuid.uuid4().hex}"
    try:
        with target_fs.open_output_stream(passing, compression=None) as out:
            sent = _digest(source_fs, source, out)
        if _digest(target_fs, passing) != sent:
            raise OSError(f"the copy of {source} differs from it")
        target_fs.move(passing, f"{folder}/{name}")
    except BaseException:
        if target_fs.get_file_info(passing).type == pafs.FileType.File:
            target_fs.delete_file(passing)
        raise
    return sent


def _worker(source: str, target: str, work):
    def run(batches):
        source_fs, source_root, _ = _filesystem(source)
        target_fs, target_root, _ = _filesystem(target)
        for batch in filter(len, batches):
            found = [work(source_fs, source_root + row["path"], target_fs, target_root + row["path"], row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("path"), *(pa.array(c, t) for c, t in zip(
                zip(*found), (pa.int64(), pa.string(), pa.string())))], names=["path", "length", "sha256", "action"])
    return run


def _compare(source_fs, source, target_fs, target, row):
    if row["held"] is None:
        return row["length"], None, "copied"
    if row["held"] == row["length"]:
        digest = _digest(source_fs, source)
        if _digest(target_fs, target) == digest:
            return row["length"], digest, "kept"
    return row["length"], None, "replaced"


def _transfer(source_fs, source, target_fs, target, row):
    digest = _copy(source_fs, source, target_fs, target)
    return target_fs.get_file_info(target).size, digest, row["action"]


def mirror_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Give every file below ``source`` an exact copy at the same place below ``target``.

    Returns ``(path, length, sha256, action)`` per file: its place below the roots, what ``target``
    holds afterwards, and whether it was ``copied``, ``replaced`` or ``kept``. What is to be done is
    settled and stored before anything is copied, so a repeated task reports the same. Files are
    dealt to tasks by size. A file appears under its name only when it is complete; intact copies
    are not touched, and neither are files that only ``target`` has. A file that cannot be copied
    fails the run.
    """
    source, target = source.rstrip("/"), target.rstrip("/")
    target_fs, target_root, _ = _filesystem(target)
    target_fs.create_dir(target_root, recursive=True)

    def listing(root, size):
        return list_files(spark, root).select(F.substr("path", F.lit(len(root) + 1)).alias("path"), F.col("size").alias(size))

    schema = "path string, length bigint, sha256 string, action string"
    both = listing(source, "length").join(listing(target, "held"), "path", "left")
    judged = stored(deal_by_size(both).mapInArrow(_worker(source, target, _compare), schema), "compared-files")
    moved = deal_by_size(judged.filter("action != 'kept'")).mapInArrow(_worker(source, target, _transfer), schema)
    return stored(judged.filter("action = 'kept'").unionByName(moved), "mirrored-files")
