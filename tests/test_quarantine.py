"""Results that set rows aside write every one of them with a reason."""

import os

import pytest

from quire.operators import manifests
from quire.plans import reports
from quire.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.mark.parametrize("name", ["extract_spec_fields", "journal_metadata", "article_metadata", "publication_dates",
                                  "extract_authors", "article_author_rows", "article_rows_keep_authorless"])
def test_malformed_documents(spark, folder, scratch, name):
    out = os.path.join(scratch, name)
    rows = getattr(reports, name)(spark, folder, quarantine=out)
    rejected = {r.path: r.reason for r in spark.read.parquet(out).collect()}
    malformed = {r.path for r in reports.quarantine_malformed_documents(spark, folder).collect()}
    assert malformed and malformed <= set(rejected) and all(rejected.values())
    kept = {r[0] for r in rows.select(rows.columns[0]).collect()}
    assert not kept & set(rejected)
    if name not in ("article_author_rows", "extract_spec_fields"):  # the others have a row for every file they accept
        assert len(kept) + len(rejected) == read_table(spark, folder, "article_files").count()


def test_unreadable_dates_and_manifest_lines(spark, folder, scratch):
    reports.accepted_per_issn_year(spark, folder, quarantine=os.path.join(scratch, "dates"))
    reasons = {r.reason.split(":")[0] for r in spark.read.parquet(os.path.join(scratch, "dates")).collect()}
    assert "unreadable date in articleDateAccepted" in reasons
    lines = read_table(spark, folder, "manifest_lines")
    kept = reports.parse_manifest_tab(spark, folder, quarantine=os.path.join(scratch, "lines"))
    assert kept.count() + spark.read.parquet(os.path.join(scratch, "lines")).count() == lines.count()
    pairs = reports.fetch_listed_documents(spark, folder, quarantine=os.path.join(scratch, "missing"))
    listed = manifests.parse_manifest_space(lines).filter("path is not null").count()
    assert pairs.count() + spark.read.parquet(os.path.join(scratch, "missing")).count() == listed
