"""End-to-end jobs: written files, their order, refusal of existing outputs, and chains."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from quire.operators import documents
from quire.plans import jobs, resumable
from quire.plans.resumable import run_resumable
from quire.sources.tables import read_manifest_text
from samples import PREFIX, article_files, manifest_lines, text_files
from test_spec import SPEC_ROWS

SPEC = [row for row in SPEC_ROWS if row[0] == "article_info"]


def written_lines(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as handle:
            lines += handle.read().split("\n")[:-1]
    return lines


def test_word_count_job_writes_in_byte_order(spark, scratch):
    files = text_files(spark, {"a.txt": "Zeta zeta été \"q,\\\" 10 9\nzeta 9 \u00c9 9"})
    out = os.path.join(scratch, "wc")
    result = jobs.word_count_job(files, out)
    expected = sorted(result.rows.collect(), key=lambda r: r.position)
    assert [r.word for r in expected] == sorted(r.word for r in expected)  # code-point order = UTF-8 byte order
    assert written_lines(out) == [f"{r.word}\t{r['count']}" for r in expected]
    with pytest.raises(FileExistsError):
        jobs.word_count_job(files, out)
    with pytest.raises(ValueError):
        jobs.word_count_job(files, None)


def test_line_count_job_reports_counters(spark, scratch):
    lines = ["0123456789", "1234567890x"] + ["(c) no rights kept"] * 5 + ["", "été été été"] + ["ISSN 1234-5679"] * 3
    files = text_files(spark, {"a.txt": "\r\n".join(lines[:6]) + "\r\n", "b.txt": "\n".join(lines[6:])})
    result = jobs.line_count_job(files, os.path.join(scratch, "lc"))
    assert result.counters == {"long_lines": 10, "short_lines": 2, "digit_lines": 4}
    assert written_lines(os.path.join(scratch, "lc")) == [
        "(c) no rights kept\t5", "1234567890x\t1", "ISSN 1234-5679\t3", "été été été\t1"]


def test_manifest_job_sorts_sizes_numerically(spark, scratch):
    store = spark.createDataFrame([("hdfs://h/empty.xml", 0), ("hdfs://h/_x.xml", 4), ("hdfs://h/a b.xml", 9),
                                   ("hdfs://h/sub/c(4).xml", 10)], "path string, length bigint")
    out = os.path.join(scratch, "manifest")
    jobs.manifest_job(store, out=out)
    assert written_lines(out) == ["0\thdfs://h/empty.xml", "4\thdfs://h/_x.xml", "9\thdfs://h/a b.xml",
                                  "10\thdfs://h/sub/c(4).xml"]


def test_relocate_job_keeps_large_sizes_and_quarantines(spark, scratch):
    lines = manifest_lines(spark, {"m": ["3000000000 hdfs://nn-old.store.invalid/old/a b.xml", "n/a\thdfs://x", ""]})
    out = os.path.join(scratch, "relocated")
    result = jobs.relocate_job(lines, out)
    assert written_lines(out) == ["3000000000\thdfs://nn-new.store.invalid/old/a b.xml"]
    assert {r.reason for r in result.quarantine.collect()} == {"bad_size", "blank"}


def test_xml_jobs_and_chains(spark, scratch):
    files = article_files(spark)
    listing = [f"1\t{PREFIX}sample.nxml", f"1\t{PREFIX}sample.nxml", f"2\t{PREFIX}truncated.nxml",
               f"3\t{PREFIX}absent.nxml", "no tab here", f"4\t{PREFIX}copy (1).nxml"]
    lines = manifest_lines(spark, {"listing": listing})
    specs = spark.createDataFrame(SPEC, "spec_name string, position int, name string, type string, x_path string")
    avro = jobs.xml_to_avro_job(lines, files, specs, os.path.join(scratch, "avro"))
    values = [r.value for r in avro.rows.collect()]
    assert len(values) == 3 and {v.articlePublisherId for v in values} == {60412}
    assert {r.reason.split(":")[0] for r in avro.quarantine.collect()} == {"no tab", "no such file", "malformed XML"}
    landed = jobs.avro_to_parquet_job(avro.rows, os.path.join(scratch, "flat"))
    assert sorted(tuple(r) for r in landed.rows.collect()) == sorted(tuple(v) for v in values)

    table = jobs.xml_to_parquet_job(lines, files, os.path.join(scratch, "table"))
    assert table.rows.count() == 9  # three authors for each of three accepted lines
    assert table.rows.columns[:2] == ["nlmTa", "isoAbbrev"] and "path" not in table.rows.columns
    with pytest.raises(FileExistsError):
        jobs.xml_to_parquet_job(lines, files, os.path.join(scratch, "table"))

    chained = jobs.store_to_article_table(files, os.path.join(scratch, "m2"), os.path.join(scratch, "t2"))
    assert chained.rows.count() == 5 * 3  # five well-formed files with three authors each
    manifest = read_manifest_text(spark, os.path.join(scratch, "m2"))
    assert manifest.count() == 10


def test_resumable_run_restarts_to_the_same_result(spark, scratch):
    files = article_files(spark)
    listing = [f"1 {PREFIX}{name}" for name in ["sample.nxml", "copy (1).nxml", "bom.nxml", "latin.nxml",
                                                 "truncated.nxml", "nbsp.nxml", "absent.nxml", "sample.nxml"]]
    lines = manifest_lines(spark, {"listing": listing + ["", "lonely"]})
    once = jobs.xml_to_parquet_job(lines, files, os.path.join(scratch, "once"))
    out, work = os.path.join(scratch, "resumed"), os.path.join(scratch, "work")
    assert run_resumable(lines, files, out, work, stop_after=1) is None
    assert not os.path.exists(out)

    def finished():
        return {n for n in os.listdir(os.path.join(work, "_committed")) if n.startswith("unit")}

    before = finished()
    assert len(before) == 1  # a small store has units to resume by, too
    resumed = run_resumable(lines, files, out, work)
    assert before < finished() and len(finished()) == 2  # finished units keep their attempts
    assert sorted(map(repr, resumed.collect())) == sorted(map(repr, once.rows.collect()))
    assert resumed.count() == 6 * 3  # six accepted lines, repeats included, three authors each
    reasons = sorted(r.reason.split(":")[0] for r in spark.read.parquet(out + ".quarantine").collect())
    assert reasons == ["malformed XML", "no path on the line", "no such file"]
    assert run_resumable(lines, files, out, work).count() == 18  # a finished run is read back


def test_resumable_run_writes_few_files_and_reads_the_store_in_place(spark, scratch):
    store = os.path.join(scratch, "store.parquet")
    article_files(spark).repartition(8).write.parquet(store)
    files = spark.read.parquet(store)
    lines = manifest_lines(spark, {"listing": [f"1 {PREFIX}{n}" for n in ("sample.nxml", "bom.nxml", "latin.nxml")]})
    out, work = os.path.join(scratch, "out"), os.path.join(scratch, "work")
    assert run_resumable(lines, files, out, work, unit_bytes=3000).count() == 9
    parts = glob.glob(os.path.join(work, "**", "part-*"), recursive=True)
    assert len(parts) < 100 and not any("content" in spark.read.parquet(p).columns for p in parts)


def test_resumable_units_read_only_their_own_lines_and_files(spark, scratch, monkeypatch):
    store = os.path.join(scratch, "store.parquet")
    article_files(spark).repartitionByRange(8, "path").write.parquet(store)
    files = spark.read.parquet(store)
    names = ("sample.nxml", "bom.nxml", "latin.nxml", "absent.nxml")
    lines = manifest_lines(spark, {"listing": [f"1 {PREFIX}{n}" for n in names]})
    seen, flatten = [], resumable.article_rows_for_lines

    def watched(listed, part, cache):
        seen.append(({r.path for r in listed.collect()}, {r.f for r in part.select(F.input_file_name().alias("f")).collect()}))
        return flatten(listed, part, cache)
    monkeypatch.setattr(resumable, "article_rows_for_lines", watched)
    assert run_resumable(lines, files, os.path.join(scratch, "out"), os.path.join(scratch, "work"), unit_bytes=3000).count() == 9
    assert len(seen) >= 2 and sum(len(paths) for paths, _ in seen) == 3
    opened = [f for _, part in seen for f in part]
    assert len(opened) == len(set(opened)) < len(files.inputFiles())


def test_resumable_run_with_nothing_to_do_or_a_foreign_output(spark, scratch):
    files, out = article_files(spark), os.path.join(scratch, "out")
    empty = manifest_lines(spark, {"listing": ["", "lonely"]})
    assert run_resumable(empty, files, out, os.path.join(scratch, "work")).count() == 0
    assert spark.read.parquet(out + ".quarantine").count() >= 1
    with pytest.raises(FileExistsError):
        run_resumable(empty, files, out, os.path.join(scratch, "another"))


def test_large_listings_give_the_same_result(spark, scratch, monkeypatch):
    files = article_files(spark)
    listing = [f"1 {PREFIX}{name}" for name in ["sample.nxml", "truncated.nxml", "absent.nxml", "sample.nxml"]]
    lines = manifest_lines(spark, {"listing": listing})
    broadcast = jobs.xml_to_parquet_job(lines, files, os.path.join(scratch, "a"))
    monkeypatch.setattr(documents, "LISTING_BROADCAST_BYTES", 0)
    in_place = jobs.xml_to_parquet_job(lines, files, os.path.join(scratch, "b"))
    assert sorted(map(repr, in_place.rows.collect())) == sorted(map(repr, broadcast.rows.collect()))
    assert sorted(map(repr, in_place.quarantine.collect())) == sorted(map(repr, broadcast.quarantine.collect()))


def test_fetching_a_missing_file_fails_unless_quarantined(spark):
    from quire.operators.documents import fetch_listed
    files = article_files(spark)
    listed = spark.createDataFrame([("m", 1, PREFIX + "sample.nxml"), ("m", 2, PREFIX + "absent.nxml")],
                                   "manifest string, line_no bigint, path string")
    with pytest.raises(FileNotFoundError):
        fetch_listed(listed, files)
    split = fetch_listed(listed, files, on_missing="quarantine")
    assert [r.line_no for r in split.rows.collect()] == [1]
    assert [r.line_no for r in split.quarantine.collect()] == [2]


def test_a_run_stopped_while_publishing_finishes_on_restart(spark, scratch, monkeypatch):
    from quire.plans import resumable
    files = article_files(spark)
    listing = [f"1 {PREFIX}{name}" for name in ["sample.nxml", "bom.nxml", "latin.nxml", "nbsp.nxml", "truncated.nxml"]]
    lines = manifest_lines(spark, {"listing": listing})
    once = jobs.xml_to_parquet_job(lines, files, os.path.join(scratch, "once"))
    out, work = os.path.join(scratch, "out"), os.path.join(scratch, "work")
    real_rename, calls = resumable.rename, []

    def failing_rename(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("interrupted")  # made up: the process stops while publishing
        return real_rename(*args, **kwargs)

    monkeypatch.setattr(resumable, "rename", failing_rename)
    with pytest.raises(RuntimeError):
        run_resumable(lines, files, out, work)
    monkeypatch.setattr(resumable, "rename", real_rename)
    resumed = run_resumable(lines, files, out, work)
    assert sorted(map(repr, resumed.collect())) == sorted(map(repr, once.rows.collect()))
    quarantine = spark.read.parquet(out + ".quarantine")
    assert sorted(r.reason.split(":")[0] for r in quarantine.collect()) == ["malformed XML"]


def test_any_spec_lands_as_parquet_in_its_own_schema(spark, scratch):
    meta = "/article/front/article-meta"
    rows = [("own", 1, "length", "INT", f"{meta}/volume"), ("own", 2, "path", "STRING", f"string({meta}/lpage)"),
            ("own", 3, "accepted", "DATE_YYYY_MM_DD", SPEC[3][4])]
    specs = spark.createDataFrame(rows, "spec_name string, position int, name string, type string, x_path string")
    lines = manifest_lines(spark, {"m": [f"1\t{PREFIX}sample.nxml"]})
    result = jobs.spec_records_to_parquet(lines, article_files(spark), specs, os.path.join(scratch, "a"),
                                          os.path.join(scratch, "b"), spec_name="own", zone="America/New_York")
    assert result.rows.columns == ["filePath", "length", "path", "accepted"]
    assert [tuple(r) for r in result.rows.collect()] == [
        (PREFIX + "sample.nxml", 8, "48", 1362614400000 + 5 * 3600 * 1000)]


def test_planning_an_article_job_runs_no_shuffle_of_file_bytes(spark):
    """Author rows are spread out after the join, and no job runs before an action but the measuring."""
    from quire.operators import articles
    files = article_files(spark)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "")
    try:
        articles.article_author_rows(files)
        assert len(tracker.getJobIdsForGroup("planning")) == 0
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_run_stopped_between_its_two_outputs_can_be_repeated(spark, scratch, monkeypatch):
    lines = manifest_lines(spark, {"m": [f"1 {PREFIX}sample.nxml", f"2 {PREFIX}absent.nxml"]})
    files, out, write, calls = article_files(spark), os.path.join(scratch, "table"), jobs.write_parquet, []

    def stops_at_the_second(df, path, **options):
        calls.append(path)
        if len(calls) == 2:
            raise OSError("stopped")
        write(df, path, **options)
    monkeypatch.setattr(jobs, "write_parquet", stops_at_the_second)
    with pytest.raises(OSError):
        jobs.xml_to_parquet_job(lines, files, out)
    assert not os.path.exists(out) and not os.path.exists(out + ".quarantine")
    result = jobs.xml_to_parquet_job(lines, files, out)
    assert result.rows.count() == 3 and result.quarantine.count() == 1
