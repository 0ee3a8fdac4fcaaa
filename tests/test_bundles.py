"""Archives give every complete member, also when they break off."""

import gzip
import io
import os
import tarfile

import pytest

from quire.plans.jobs import bundles_to_parquet_job
from quire.sources.bundles import read_members
from samples import article_variants


def packed(members, kind=tarfile.PAX_FORMAT):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w", format=kind) as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name)
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))
    return out.getvalue()


MEMBERS = [("é" * 120 + "/long name.nxml", b"x" * 700), ("empty", b""), ("big", os.urandom(300_000)), ("big", b"again"), ("last", b"z" * 5000)]


@pytest.mark.parametrize("kind", [tarfile.PAX_FORMAT, tarfile.GNU_FORMAT])
def test_members_come_back(kind):
    tar = packed(MEMBERS, kind)
    for data in (gzip.compress(tar), gzip.compress(tar[:9000]) + gzip.compress(tar[9000:]) + b"\0" * 100):
        assert list(read_members(io.BytesIO(data))) == [(*m, None) for m in MEMBERS]
    assert list(read_members(io.BytesIO(gzip.compress(packed([]))))) == []


def test_broken_archives_lose_no_complete_member():
    tar = packed(MEMBERS)
    ends, at = [], 0
    with tarfile.open(fileobj=io.BytesIO(tar)) as archive:
        ends = [entry.offset_data + entry.size for entry in archive]
    for cut in [1, 511, 3000, *(e + d for e in ends for d in (-1, 0, 1, 100)), len(tar) - 10240]:
        for data in (gzip.compress(tar[:cut]), gzip.compress(tar[:cut])[:-8]):  # only the tar, or also its compression
            *found, last = read_members(io.BytesIO(data))
            assert found == [(*m, None) for m, end in zip(MEMBERS, ends) if end <= cut], cut
            assert last[:2] == (None, None) and last[2]
    assert [m[0] for m in read_members(io.BytesIO(b"no archive at all"))] == [None]
    assert [m[0] for m in read_members(io.BytesIO(b""))] == [None]


def test_job_quarantines_members_and_bundles(spark, scratch):
    variants = article_variants()
    root = os.path.join(scratch, "in")
    os.makedirs(f"{root}/A-B/Soil & Söhne")
    data = gzip.compress(packed(variants.items()))
    for name, content in (("whole", data), ("cut", data[:-20]), ("bad", b"none")):
        with open(f"{root}/A-B/Soil & Söhne/{name}.tar.gz", "wb") as out:
            out.write(content)
    specs = spark.createDataFrame([("s", 1, "title", "STRING", "//article-title")],
                                  "spec_name string, position int, name string, type string, x_path string")
    out = os.path.join(scratch, "out")
    job = bundles_to_parquet_job(spark, root, "store://x/", specs, out, "s")
    rows = job.rows.collect()
    accepted = set(variants) - {"truncated.nxml", "empty.nxml", "extra_end.nxml"}
    for name in ("whole", "cut"):
        assert {r.member for r in rows if r.bundle == f"store://x/A-B/Soil & Söhne/{name}"} == accepted
    assert len(rows) == 2 * len(accepted)
    rejected = job.quarantine.collect()
    assert sorted(r.bundle.rsplit("/", 1)[1] for r in rejected if r.member is None) == ["bad", "cut"]
    assert len(rejected) == 2 + 2 * 3 and all(r.reason for r in rejected)
    with pytest.raises(FileExistsError):
        bundles_to_parquet_job(spark, root, "store://x/", specs, out, "s")
