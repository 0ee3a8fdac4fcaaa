"""A mirrored tree equals its source, and intact files are left as they are."""

import hashlib
import os

import pytest

from quire.sources.mirror import mirror_folder

FILES = {"a/one (1).txt": b"first", "a/b/é.bin": bytes(range(256)) * 50_000, "a/empty": b"", "_c/.hidden": b"h", "a/late": b"new", "top": b"t\0"}


def write(root, files):
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as out:
            out.write(content)


def held(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            with open(os.path.join(folder, name), "rb") as source:
                found[os.path.relpath(os.path.join(folder, name), root)] = source.read()
    return found


def test_copy_replace_and_keep(spark, scratch):
    source, target = f"{scratch}/source", f"{scratch}/target"
    write(source, FILES)
    write(target, {"a/one (1).txt": b"first", "a/late": b"old", "top": b"t", "a/empty": b"x", "own": b"only here"})
    before = os.stat(f"{target}/a/one (1).txt")
    got = {r.path[1:]: (r.length, r.sha256, r.action) for r in mirror_folder(spark, source, target).collect()}
    actions = {"a/one (1).txt": "kept", "a/late": "replaced", "top": "replaced", "a/empty": "replaced"}
    assert got == {n: (len(c), hashlib.sha256(c).hexdigest(), actions.get(n, "copied")) for n, c in FILES.items()}
    assert held(target) == {**FILES, "own": b"only here"}
    after = os.stat(f"{target}/a/one (1).txt")
    assert (before.st_ino, before.st_mtime_ns) == (after.st_ino, after.st_mtime_ns)
    assert {r.action for r in mirror_folder(spark, source, target).collect()} == {"kept"}


def test_a_file_that_cannot_be_copied_fails_the_run(spark, scratch):
    write(f"{scratch}/source", {"a": b"file", "b": b"fine"})
    write(f"{scratch}/target", {"a/inner": b"a folder stands in the way"})
    with pytest.raises(Exception):
        mirror_folder(spark, f"{scratch}/source", f"{scratch}/target").count()
    assert held(f"{scratch}/target").keys() <= {"a/inner", "b"}
