"""Listing and reading a real directory tree, including files Spark's own file sources skip."""

import os

from pyspark.sql import functions as F

from quire.operators import text
from quire.sources.files import list_files, read_files


def make_tree(root):
    files = {"empty.xml": b"", "_x.xml": b"<a/>", ".hidden.txt": b"secret-free\n", "a b.xml": b"<a>b</a>\n",
             "sub/c(4).xml": b"<c>4</c>\n", "sub/deeper/ünï.txt": "word wörd\n".encode(), "sub/deeper/e.txt": b"e"}
    for name, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "wb") as handle:
            handle.write(data)
    os.makedirs(os.path.join(root, "empty_dir"))
    return files


def test_every_file_is_listed_with_its_size(spark, scratch):
    expected = make_tree(scratch)
    listed = {r.path: r.size for r in list_files(spark, scratch).collect()}
    assert listed == {os.path.join(scratch, name): len(data) for name, data in expected.items()}


def test_files_read_into_store_shaped_tables(spark, scratch):
    expected = make_tree(scratch)
    files = read_files(spark, scratch)
    assert {r.path: bytes(r.content) for r in files.collect()} == {
        os.path.join(scratch, name): data for name, data in expected.items()}
    texts = read_files(spark, os.path.join(scratch, "sub", "deeper"), text=True)
    assert dict(text.word_count(texts).collect()) == {"word": 1, "wörd": 1, "e": 1}


def test_only_named_files_are_opened(spark, scratch):
    """Files that no one asks for may be unreadable, and a file gone since the listing has no content."""
    expected = make_tree(scratch)
    os.chmod(os.path.join(scratch, "_x.xml"), 0)
    os.symlink(os.path.join(scratch, "nowhere"), os.path.join(scratch, "broken.xml"))
    listing = list_files(spark, scratch)
    named = spark.createDataFrame([(os.path.join(scratch, n),) for n in ("a b.xml", "empty.xml", "absent.xml")], "path string")
    got = {os.path.basename(r.path): bytes(r.content) for r in read_files(spark, scratch, only=named, listing=listing).collect()}
    assert got == {n: expected[n] for n in ("a b.xml", "empty.xml")}
    os.rename(os.path.join(scratch, "a b.xml"), os.path.join(scratch, "moved.xml"))
    gone = read_files(spark, scratch, only=named.filter("path like '%a b.xml'"), listing=listing)
    assert [r.content for r in gone.collect()] == [None]


def test_batches_are_cut_by_bytes(scratch):
    import pyarrow as pa
    from quire.sources.files import _reader
    names = []
    for i in range(7):
        names.append(os.path.join(scratch, str(i)))
        with open(names[-1], "wb") as handle:
            handle.write(b"x" * 40)
    batch = pa.RecordBatch.from_arrays([pa.array(names), pa.array([40] * 7), pa.array([0] * 7)],
                                       ["path", "length", "modification_time"])
    parts = list(_reader(scratch, 100)([batch]))
    assert [len(p) for p in parts] == [3, 3, 1]
    assert [n for p in parts for n in p.column("path").to_pylist()] == names


def test_files_are_dealt_to_tasks_by_their_sizes(spark, scratch, monkeypatch):
    from quire.sources import files
    monkeypatch.setattr(files, "TASK_BYTES", 1000)
    monkeypatch.setattr(files, "OPEN_BYTES", 1)
    monkeypatch.setattr(files, "ENTRIES_AT_ONCE", 7)  # the listing comes in several pages
    sizes = [5000, 1200] + [0] * 20 + [100 + i for i in range(60)]
    for i, size in enumerate(sizes):
        with open(os.path.join(scratch, f"{i:03}"), "wb") as handle:
            handle.write(b"x" * size)
    read = read_files(spark, scratch).select("length", F.spark_partition_id().alias("task")).collect()
    tasks = {}
    for r in read:
        tasks.setdefault(r.task, []).append(r.length)
    assert len(read) == len(sizes) and all(sum(own) <= 1000 or len(own) == 1 for own in tasks.values())
