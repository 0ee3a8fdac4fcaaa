"""Containers hold every file once, stay below their limit and are few."""

import glob
import os

import pytest

from quire.operators.packing import assign_containers, pack_files

SCHEMA = "path string, length bigint, content binary"


def made_up(spark, sizes):
    return spark.createDataFrame([(f"f{i:04d}", n, bytearray(bytes([i % 251]) * n)) for i, n in enumerate(sizes)], SCHEMA)


def test_containers_are_full_but_not_over(spark):
    sizes = [(i * 37) % 100 for i in range(500)] + [130, 101, 250, 0]
    files = made_up(spark, sizes).repartition(5)
    held = {}
    for r in assign_containers(files, 100).join(files, "path").collect():
        held.setdefault(r.container, []).append(r.length)
    assert sum(map(len, held.values())) == len(sizes)
    assert all(sum(h) <= 200 or len(h) == 1 for h in held.values())
    assert len(held) <= 1 + sum(sizes) / 100


def test_files_come_back_with_their_bytes(spark, scratch):
    files = made_up(spark, [10, 0, 70, 60, 300, 5])
    out = os.path.join(scratch, "packed")
    packed = pack_files(files, out, half=100)
    assert {r.path: bytes(r.content) for r in packed.collect()} == {r.path: bytes(r.content) for r in files.collect()}
    parts = glob.glob(os.path.join(out, "container=*", "part-*"))
    assert len(parts) == packed.select("container").distinct().count()
    with pytest.raises(FileExistsError):
        pack_files(files, out)
    assert pack_files(files.limit(1), out, mode="overwrite").count() == 1
    assert pack_files(files.limit(0), os.path.join(scratch, "none")).count() == 0
