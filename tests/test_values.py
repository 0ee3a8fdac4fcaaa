"""Results with values worked out by hand on small made-up tables."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quire.functions.columns import utc_year
from quire.operators import text
from quire.plans import reports
from samples import ARTICLE, PREFIX, article_files, manifest_lines, text_files
from test_spec import SPEC_ROWS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small store: six articles under two pmids, three texts, and two manifests."""
    root = str(tmp_path_factory.mktemp("store"))
    other = ARTICLE.replace(">1001<", ">1002<").replace("J Soil", "Soil J")
    documents = {"a.nxml": ARTICLE, "b.nxml": ARTICLE, "c.nxml": other, "d.nxml": other.replace("Vale", "Voss"),
                 "e.nxml": ARTICLE.replace("1234-5679", "1111-1111").replace(">1001<", ">7<"), "bad.nxml": "<a>"}
    files = article_files(spark, {n: t.encode() for n, t in documents.items()})
    texts = text_files(spark, {"J_A/1.txt": "one two two", "J_A/2.txt": "two", "J_B/3.txt": ""})
    tables = {
        "article_files": files, "text_files": texts,
        "manifest_lines": manifest_lines(spark, {
            "m1": [f"{len(ARTICLE.encode())}\t{PREFIX}a.nxml", f"5\t{PREFIX}b.nxml", f"9\t{PREFIX}absent.nxml", "", "n/a\tx"],
            "m2": [f"3\t{PREFIX.replace('nn-new', 'nn-old')}bad.nxml"]}),
        "field_specs": spark.createDataFrame(SPEC_ROWS, "spec_name string, position int, name string, type string, x_path string"),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_store_summaries(spark, folder):
    sizes = {r.journal_dir: (r.files, r.bytes) for r in reports.journal_corpus_sizes(spark, folder).collect()}
    assert sizes["J_A"] == (2, 14) and sizes["J_B"] == (1, 0) and sizes["Journal_of_Soil"][0] == 6
    month = reports.store_growth_by_month(spark, folder).collect()
    assert len(month) == 1 and month[0].files == 9 and month[0].bytes == sum(b for _, b in sizes.values())
    assert str(month[0].month).startswith(datetime(2014, 1, 1).strftime("%Y-%m"))


def test_manifest_coverage(spark, folder):
    assert rows(reports.manifest_coverage(spark, folder)) == [("m1", 5, 3, 1, 1), ("m2", 1, 1, 0, 0)]


def test_duplicates_and_conflicts(spark, folder):
    assert rows(reports.duplicate_articles_by_pmid(spark, folder)) == [(1001, 2), (1002, 2)]
    assert rows(reports.issn_journal_conflicts(spark, folder)) == [("1234-5679", 2, 4, "J Soil", "Soil J")]


def test_chains_from_manifest_to_records(spark, folder):
    landed = rows(reports.spec_records_to_parquet(spark, folder))
    record = ("Growth of beans at pH < 7", 60412, "1234-5679", 1362614400000)
    assert landed == [(PREFIX + "a.nxml", *record), (PREFIX + "b.nxml", *record)]
    moved = reports.relocated_manifest_extraction(spark, folder)
    assert sorted(r.value.filePath for r in moved.collect()) == [PREFIX + "a.nxml", PREFIX + "b.nxml"]


def test_sketches_keep_their_bounds(spark, folder, data_root):
    assert rows(reports.approx_top_words(spark, folder)) == [("one", 1), ("two", 3)]
    small = os.path.join(data_root, "sf0.01")
    exact = dict(map(tuple, reports.word_count(spark, small).collect()))
    total, order = sum(exact.values()), sorted(exact.values(), reverse=True)
    found = dict(map(tuple, reports.approx_top_words(spark, small).collect()))
    assert len(found) == 100 and all(abs(exact[w] - n) <= 0.001 * total for w, n in found.items())
    assert {w for w, n in exact.items() if n > order[99] + 0.002 * total} <= set(found)


def test_authors_that_differ_only_in_which_part_is_missing(spark, tmp_path):
    people = "".join(f"<contrib contrib-type='author'>{c}</contrib>" for c in (
        "<name><surname>A</surname></name>", "<name><given-names>A</given-names></name>", "<address><email>A</email></address>"))
    article = f"<article><front><article-meta><contrib-group>{people}</contrib-group></article-meta></front></article>"
    article_files(spark, {"x.nxml": article.encode()}).write.parquet(str(tmp_path / "article_files.parquet"))
    assert reports.approx_distinct_authors(spark, str(tmp_path)).first()[0] == 3.0


def test_text_files_are_split_once(spark):
    lines = text.read_text_lines(text_files(spark, {"a.txt": "x\ny"}))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1


def test_a_far_accepted_date_leaves_the_other_rows(spark, tmp_path):
    far = {"x.nxml": ARTICLE.replace("<year>2013</year></date>", "<year>20110315</year></date>"), "z.nxml": ARTICLE}
    article_files(spark, {n: a.encode() for n, a in far.items()}).write.parquet(str(tmp_path / "article_files.parquet"))
    spark.createDataFrame(SPEC_ROWS, "spec_name string, position int, name string, type string, x_path string").write.parquet(
        str(tmp_path / "field_specs.parquet"))
    got = {r.year: r.articles for r in reports.accepted_per_issn_year(spark, str(tmp_path)).collect()}
    assert got == {20110315: 1, 2013: 1}


def test_years_agree_with_the_calendar(spark):
    days = spark.range(-800_000, 2_900_000, 997).selectExpr("id * 86400000 + 5 as millis", "year(date_from_unix_date(cast(id as int))) as year")
    assert days.filter(~utc_year(F.col("millis")).eqNullSafe(F.col("year"))).count() == 0
