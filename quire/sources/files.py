"""File-system sources: list a directory tree and read its files into store-shaped tables.

Spark's ``binaryFile`` source skips empty files and names starting with ``_`` or ``.``; the
store needs every file. The tree is therefore listed level by level: each level is a table of
directories whose entries are listed by the tasks (``mapInArrow`` with ``pyarrow.fs``), so a
wide tree is listed in parallel and nothing but the next level's directories is carried over.
File bytes are read by the tasks too, never by the driver.
"""

from __future__ import annotations

import sys
from itertools import islice

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.packing import assign_containers
from quire.session import scratch_root, stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = "dir string, path string, length bigint, modification_time timestamp, is_dir boolean"
READ_BYTES = 64 * 1024 ** 2
TASK_BYTES = 256 * 1024 ** 2
OPEN_BYTES = 32 * 1024  # opening a file counts as much as reading so many bytes
ENTRIES_AT_ONCE = 10_000


def _filesystem(root: str):
    """The file system of ``root``, the path of ``root`` in it, and the prefix that turns a path
    of that file system back into a full name. Plain local paths stay plain."""
    if "://" not in root:
        return pafs.LocalFileSystem(), root, ""
    filesystem, path = pafs.FileSystem.from_uri(root)
    return filesystem, path, root[: root.index(path)] if path and path in root else ""


ENTRY_TYPE = pa.schema([("dir", pa.string()), ("path", pa.string()), ("length", pa.int64()),
                        ("modification_time", pa.timestamp("us", tz="UTC")), ("is_dir", pa.bool_())])


def _lister(root: str):
    def list_batches(batches):
        filesystem, _, prefix = _filesystem(root)
        for batch in batches:
            for directory in batch.column("dir").to_pylist():
                entries = iter(filesystem.get_file_info(pafs.FileSelector(directory, recursive=False)))
                while page := list(islice(entries, ENTRIES_AT_ONCE)):
                    is_dir = [info.type == pafs.FileType.Directory for info in page]
                    yield pa.RecordBatch.from_pydict({
                        "dir": [info.path if d else None for info, d in zip(page, is_dir)],
                        "path": [prefix + info.path for info in page],
                        "length": [None if d else info.size for info, d in zip(page, is_dir)],
                        "modification_time": [info.mtime for info in page],
                        "is_dir": is_dir}, schema=ENTRY_TYPE)
    return list_batches


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``(size, path, modification_time)`` for every file below ``root``, recursively.

    Empty files and names with spaces, parentheses, non-ASCII letters or a leading ``_`` or
    ``.`` are all listed. Each level's directories are listed by the tasks and checkpointed
    (below ``spark.checkpoint.dir``) before the next level, so the plan stays one level deep.
    """
    scratch_root(spark)
    _, start, _ = _filesystem(root)
    level = spark.createDataFrame([(start.rstrip("/") or "/",)], "dir string")
    files = None
    while True:
        entries = level.mapInArrow(_lister(root), ENTRY_SCHEMA).checkpoint(eager=True)
        found = entries.filter(~F.col("is_dir")).select(F.col("length").alias("size"), "path", "modification_time")
        files = found if files is None else files.unionByName(found)
        level = entries.filter("is_dir").select("dir")
        if level.isEmpty():
            return files
        level = level.repartition(max(1, spark.sparkContext.defaultParallelism))


def _reader(root: str, most: int):
    """Open the files of each row; a batch is handed on once it holds ``most`` bytes."""
    def read_batches(batches):
        filesystem, _, prefix = _filesystem(root)
        for batch in batches:
            contents, held = [], 0
            for row, name in enumerate(batch.column("path").to_pylist()):
                try:
                    with filesystem.open_input_stream(name[len(prefix):]) as stream:
                        contents.append(stream.read())
                except FileNotFoundError:  # removed since it was listed
                    contents.append(None)
                held += len(contents[-1] or b"")
                if held >= most or row == len(batch) - 1:
                    part = batch.slice(row + 1 - len(contents), len(contents))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(k) for k in ("path", "length", "modification_time")]
                        + [pa.array(contents, type=pa.binary())],
                        names=["path", "length", "modification_time", "content"])
                    contents, held = [], 0
    return read_batches


def deal_by_size(listed: DataFrame) -> DataFrame:
    """Rows with ``path`` and ``length``, dealt to tasks so that their files' sizes add up to about the same."""
    listed = stored(listed, "files-to-read")
    weighed = listed.withColumn("length", F.col("length") + OPEN_BYTES)
    total = weighed.agg(F.sum("length")).first()[0] or 0
    half = max(1, min(TASK_BYTES // 2, -(-total // listed.sparkSession.sparkContext.defaultParallelism)))
    places = stored(assign_containers(weighed, half), "tasks")
    tasks = (places.agg(F.max("container")).first()[0] or 0) + 1
    return (listed.join(places, "path").repartitionById(tasks, F.col("container").cast("int"))
            .select(*listed.columns))


def read_files(spark: SparkSession, root: str, text: bool = False, only: DataFrame | None = None,
               listing: DataFrame | None = None) -> DataFrame:
    """The files below ``root`` as ``(path, length, modification_time, content)``: the shape of
    ``article_files`` (bytes), or of ``text_files`` with ``text=True`` (UTF-8 text).

    With ``only``, no file is opened but those its ``path`` column names. ``listing`` may pass the
    result of ``list_files``. A file that has gone since it was listed has null content.

    Files are dealt to tasks by their sizes: none reads more than ``TASK_BYTES``, unless one file
    does. A small tree is spread over all cores.
    """
    listed = (list_files(spark, root) if listing is None else listing).select(
        "path", F.col("size").alias("length"), "modification_time")
    if only is not None:
        listed = listed.join(only.select("path"), "path", "left_semi")
    files = deal_by_size(listed).mapInArrow(_reader(root, READ_BYTES), "path string, length bigint, modification_time timestamp, content binary")
    if text:
        files = files.withColumn("content", F.col("content").cast("string"))
    return files
