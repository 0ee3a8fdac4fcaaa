"""Manifest parsing in both dialects, validation, host relocation and reconciliation."""

from quire.operators import manifests
from quire.operators.ordering import with_position
from samples import manifest_lines

OLD = "hdfs://nn-old.store.invalid:8020/corpus/"
NEW = "hdfs://nn-new.store.invalid:8020/corpus/"
LINES = {
    "listings/a": ["size\tpath", f"10\t{OLD}x.nxml", f"9\t{NEW}a b.nxml\r", "", "  \t ", f"n/a\t{NEW}y.nxml",
                   f"3000000000\t{OLD}bundle.tar", f"10\t{OLD}x.nxml", "justtext", f"99999999999999999999\t{NEW}z",
                   "12\t", f"7\t{NEW}tab\tinside.nxml"],
    "relocated/b": [f"10 {NEW}x.nxml", f"5  {NEW}with space.nxml", f" 5 {NEW}lead.nxml"],
}


def test_tab_dialect_splits_at_the_first_tab(spark):
    parsed = manifests.parse_manifest_tab(manifest_lines(spark, LINES))
    rows = {(r.manifest, r.line_no): (r.size, r.path) for r in parsed.rows.collect()}
    assert rows[("listings/a", 1)] == (None, "path")
    assert rows[("listings/a", 3)] == (9, f"{NEW}a b.nxml")
    assert rows[("listings/a", 7)] == (3000000000, f"{OLD}bundle.tar")
    assert rows[("listings/a", 10)] == (None, f"{NEW}z")
    assert rows[("listings/a", 12)] == (7, f"{NEW}tab\tinside.nxml")
    rejected = {(r.manifest, r.line_no) for r in parsed.rejected.collect()}
    assert rejected == {("listings/a", 4), ("listings/a", 9), ("relocated/b", 1), ("relocated/b", 2),
                        ("relocated/b", 3)}


def test_space_dialect_and_problems(spark):
    lines = manifest_lines(spark, LINES)
    rows = {(r.manifest, r.line_no): (r.size, r.path) for r in manifests.parse_manifest_space(lines).collect()}
    assert ("listings/a", 4) not in rows and ("listings/a", 5) not in rows
    assert rows[("listings/a", 9)] == (None, None)
    assert rows[("relocated/b", 2)] == (5, f"{NEW}with space.nxml")
    assert rows[("relocated/b", 3)] == (None, f"5 {NEW}lead.nxml")
    problems = {(r.manifest, r.line_no): r.reason for r in manifests.manifest_line_problems(lines).collect()}
    assert problems == {("listings/a", 1): "bad_size", ("listings/a", 4): "blank", ("listings/a", 5): "blank",
                        ("listings/a", 6): "bad_size", ("listings/a", 9): "no_separator",
                        ("listings/a", 10): "bad_size", ("listings/a", 11): "empty_path",
                        ("relocated/b", 3): "bad_size"}
    accepted = manifests.relocate(lines).rows
    assert accepted.count() + len(problems) == lines.count()


def test_rewrite_is_literal_and_idempotent(spark):
    rows = manifest_lines(spark, {"m": [f"1 hdfs://nn-oldXstore.invalid/a", f"2 {OLD}nn-old.store.invalid/b"]})
    once = manifests.relocated_paths(rows)
    twice = manifests.rewrite_paths(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.path for r in once.collect()} == {"hdfs://nn-oldXstore.invalid/a", f"{NEW}nn-new.store.invalid/b"}


def test_reconciliation_with_the_store(spark):
    lines = manifest_lines(spark, LINES)
    store = spark.createDataFrame([(f"{NEW}x.nxml", 3), (f"{NEW}a b.nxml", 9), (f"{NEW}unlisted.nxml", 0)],
                                  "path string, length bigint")
    store_paths = manifests.store_paths(store)
    relocated = manifests.relocated_paths(lines)
    missing = {r.path: r.lines for r in manifests.missing_files(relocated, store_paths).collect()}
    assert missing[f"{NEW}bundle.tar"] == 1 and f"{NEW}x.nxml" not in missing
    unlisted = {r.path for r in manifests.unlisted_files(store, relocated).collect()}
    assert unlisted == {f"{NEW}unlisted.nxml"}
    duplicates = {r.path: (r.lines, r.manifests) for r in manifests.duplicate_paths(relocated).collect()}
    assert duplicates[f"{NEW}x.nxml"] == (3, 2)
    mismatched = {(r.manifest, r.line_no): (r.listed_size, r.actual_size)
                  for r in manifests.size_mismatches(relocated, store_paths).collect()}
    assert mismatched == {("listings/a", 2): (10, 3), ("listings/a", 8): (10, 3), ("relocated/b", 1): (10, 3)}


def test_host_counts(spark):
    counts = {(r.manifest, r.host): r.lines for r in manifests.host_counts(manifest_lines(spark, LINES)).collect()}
    assert counts[("listings/a", "nn-old.store.invalid:8020")] == 3
    assert counts[("listings/a", None)] == 2  # the header's path "path" and the empty path of "12<TAB>"


def test_sizes_sort_numerically_with_exact_positions(spark):
    rows = manifests.parse_manifest_space(manifest_lines(spark, LINES)).filter("size is not null")
    ranked = with_position(rows, "size", "path", "manifest", "line_no").orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    sizes = [r.size for r in ranked]
    assert sizes == sorted(sizes) and sizes[-1] == 3000000000


def test_manifest_files_read_in_either_dialect(spark, scratch):
    import os

    from quire.sources.tables import read_manifest
    folder = os.path.join(scratch, "m")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000"), "w") as handle:
        handle.write(f"10\t{NEW}a b.nxml\n\n7 {NEW}c.nxml\n")
    tab = read_manifest(spark, folder, "tab")
    assert [(r.size, r.path) for r in tab.rows.collect()] == [(10, f"{NEW}a b.nxml")]
    assert tab.rejected.count() == 2
    space = read_manifest(spark, folder, "space")
    assert sorted((r.size, r.path) for r in space.rows.collect()) == [(7, f"{NEW}c.nxml"), (10, f"{NEW}a b.nxml")]
    assert [r.reason for r in space.rejected.collect()] == ["blank"]
    ranked = manifests.sort_by_size(space.rows).orderBy("position").collect()
    assert [(r.position, r.size) for r in ranked] == [(1, 7), (2, 10)]
