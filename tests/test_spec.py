"""XPath field specs: validation, extraction and coercion by XPath rules."""

import pytest
from pyspark.sql import functions as F

from quire.functions.columns import lenient_date_millis
from quire.operators import spec
from samples import PREFIX, article_files

ACCEPTED = ("concat(/article/front/article-meta/history/date[@date-type='accepted']/year,'-',"
            "substring(concat('0',/article/front/article-meta/history/date[@date-type='accepted']/month),"
            "string-length(/article/front/article-meta/history/date[@date-type='accepted']/month)),'-',"
            "substring(concat('0',/article/front/article-meta/history/date[@date-type='accepted']/day),"
            "string-length(/article/front/article-meta/history/date[@date-type='accepted']/day)))")

SPEC_ROWS = [
    ("article_info", 1, "articleTitle", "STRING", "string(/article/front/article-meta/title-group/article-title)"),
    ("article_info", 2, "articlePublisherId", "INT",
     "/article/front/article-meta/article-id[@pub-id-type='publisher-id']/text()"),
    ("article_info", 3, "articleIssnPPub", "STRING", "/article/front/journal-meta/issn[@pub-type='ppub']/text()"),
    ("article_info", 4, "articleDateAccepted", "DATE_YYYY_MM_DD", ACCEPTED),
    ("loose", 1, "issue", "INT", "/article/front/article-meta/issue"),
    ("loose", 2, "fpage", "INT", "/article/front/article-meta/fpage"),
    ("loose", 3, "missing", "STRING", "/article/front/nothing"),
    ("loose", 4, "missingNumber", "INT", "/article/front/nothing"),
    ("bad", 1, "a", "FLOAT", "/x"),
    ("bad", 2, "a", "int", "/y"),
    ("bad", 3, None, "STRING", "/z"),
    ("bad", 4, "b", "STRING", None),
    ("bad", 5, "c", "STRING", "/x["),
    ("bad", 6, "", "STRING", "/x"),
]


@pytest.fixture()
def specs(spark):
    return spark.createDataFrame(SPEC_ROWS, "spec_name string, position int, name string, type string, x_path string")


def test_validation_counts_faulty_fields(specs):
    got = {r.spec_name: (r.fields, r.problems, r.valid) for r in spec.validate_field_specs(specs).collect()}
    assert got == {"article_info": (4, 0, True), "loose": (4, 0, True), "bad": (6, 6, False)}


def test_invalid_spec_is_refused_before_reading(specs):
    with pytest.raises(ValueError, match="invalid"):
        spec.load_spec(specs, "bad")
    with pytest.raises(ValueError, match="no field spec"):
        spec.load_spec(specs, "absent")


def test_article_info_record_of_the_sample(spark, specs):
    fields = spec.load_spec(specs, "article_info")
    result = spec.extract_fields(article_files(spark), fields)
    rows = {r.filePath: r for r in result.rows.collect()}
    assert rows[PREFIX + "sample.nxml"].asDict() == {
        "filePath": PREFIX + "sample.nxml", "articleTitle": "Growth of beans at pH < 7",
        "articlePublisherId": 60412, "articleIssnPPub": "1234-5679", "articleDateAccepted": 1362614400000}
    quarantined = {r.path[len(PREFIX):]: r.reason for r in result.quarantine.collect()}
    # The HTML page is well-formed but has no accepted date, so its date '-0-0' is unreadable.
    assert set(quarantined) == {"truncated.nxml", "empty.nxml", "extra_end.nxml", "html.nxml"}
    assert "-0-0" in quarantined["html.nxml"]


def test_int_and_string_coercion_follow_xpath(spark, specs):
    fields = spec.load_spec(specs, "loose")
    row = {r.filePath: r for r in spec.extract_fields(article_files(spark), fields).rows.collect()}[
        PREFIX + "sample.nxml"]
    assert (row.issue, row.fpage, row.missing, row.missingNumber) == (11, 0, "", 0)


def test_int_edge_cases(spark):
    df = spark.createDataFrame([("<a><n> 12.9 </n></a>",), ("<a><n>e12</n></a>",), ("<a><n>99999999999</n></a>",),
                                ("<a><n>-3.7</n></a>",)], "x string")
    field = spec.Field(1, "n", "INT", "/a/n")
    assert [r[0] for r in df.select(spec.field_column(F.col("x"), field)).collect()] == [12, 0, 2147483647, -3]


def test_lenient_dates_roll_over(spark):
    cases = {"2011-02-30": "2011-03-02", "2011-13-32": "2012-02-01", "2011-9-8junk": "2011-09-08",
             "2011-0-0": "2010-11-30", "-0-0": None, "2013-03-07": "2013-03-07", "": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    millis = lenient_date_millis(F.col("s"))
    got = dict(df.select("s", F.date_format(F.timestamp_millis(millis), "yyyy-MM-dd")).collect())
    assert got == cases


def test_dates_of_any_year(spark):
    from datetime import date
    from quire.functions.columns import days_since_epoch
    cases = ["0000-01-01", "12011-01-01", "9999-12-31", "0001-01-01", "200000000-1-1", "1969-12-31", "1900-3-1", "2000-2-30"]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(lenient_date_millis(F.col("s"))).collect()]
    day = 86_400_000
    epoch = date(1970, 1, 1).toordinal()
    assert got[0] == (date(1, 1, 1).toordinal() - 366 - epoch) * day  # year 0 is a leap year
    assert got[1] == (date(2011, 1, 1).toordinal() - epoch + 25 * 146_097) * day  # the calendar repeats after 400 years
    assert got[2:4] == [(d.toordinal() - epoch) * day for d in (date(9999, 12, 31), date(1, 1, 1))]
    assert got[4] is not None and got[5] == -day
    rows = [(y, m, d) for y in (1, 1600, 1899, 1900, 2000, 2023, 2024) for m in (1, 2, 3, 12) for d in (1, 28)]
    days = spark.createDataFrame(rows, "y bigint, m bigint, d bigint").select(
        days_since_epoch(F.col("y"), F.col("m"), F.col("d"))).collect()
    assert [r[0] for r in days] == [date(*r).toordinal() - epoch for r in rows]


def test_specs_may_have_any_number_of_rows(spark, specs):
    many = spark.range(10_001).selectExpr("concat('spec', id) as spec_name", "1 as position", "'a' as name",
                                          "'INT' as type", "'/x' as x_path")
    assert len(spec.load_spec(specs.unionByName(many), "article_info")) == 4


def test_fields_named_like_internal_columns(spark):
    fields = [spec.Field(1, "length", "INT", "/article/front/article-meta/volume"),
              spec.Field(2, "Volume", "INT", "/article/front/article-meta/volume"),
              spec.Field(3, "volume", "STRING", "string(/article/front/article-meta/lpage)")]
    rows = spec.extract_fields(article_files(spark), fields).rows
    assert rows.columns == ["filePath", "length", "Volume", "volume"]
    assert tuple(next(r for r in rows.collect() if r[0] == PREFIX + "sample.nxml"))[1:] == (8, 8, "48")


def test_a_failing_session_does_not_make_an_xpath_invalid(spark, monkeypatch):
    def lost(*args):
        raise RuntimeError("connection lost")  # made up: the session fails while the expression is tried
    monkeypatch.setattr(spec.F, "xpath_string", lost)
    with pytest.raises(RuntimeError):
        spec.xpath_validity(spark, ["/only/tried/here"])
    monkeypatch.undo()
    assert spec.xpath_validity(spark, ["/only/tried/here"]) == {"/only/tried/here": True}


def test_fused_evaluation_equals_one_xpath_per_field(spark, data_root):
    """Every spec of the sample tables, fused, against Spark's xpath_* run field by field."""
    import os

    from quire.operators.documents import parse_documents, split_parsed
    from quire.sources.tables import read_table

    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        files = read_table(spark, folder, "article_files")
        specs = read_table(spark, folder, "field_specs")
        for spec_name in ("article_info", "journal_keys", "review_dates"):
            fields = spec.load_spec(specs, spec_name)
            fused = {r.filePath: tuple(r)[1:] for r in spec.extract_fields(files, fields).rows.collect()}
            parsed = split_parsed(parse_documents(files, serialise=True)).rows
            direct = parsed.select("path", *[spec.field_column(F.col("doc.xml"), f).alias(f.name) for f in fields])
            expected = {r.path: tuple(r)[1:] for r in direct.collect() if None not in tuple(r)[1:]}
            assert fused == expected, (name, spec_name)


def test_numbers_from_fused_strings(spark):
    df = spark.createDataFrame([("NaN",), ("Infinity",), ("-Infinity",), ("12.9",), ("-3.7",),
                                ("100000000000000000000",), ("0",)], "s string")
    got = [r[0] for r in df.select(spec.xpath_number_to_int(F.col("s"))).collect()]
    assert got == [0, 2147483647, -2147483648, 12, -3, 2147483647, 0]


def test_dates_at_midnight_of_another_zone(spark):
    df = spark.createDataFrame([("2013-03-07",)], "s string")
    utc, tokyo = df.select(lenient_date_millis(F.col("s")), lenient_date_millis(F.col("s"), "Asia/Tokyo")).first()
    assert utc == 1362614400000 and utc - tokyo == 9 * 3600 * 1000


def test_large_specs_are_split_into_groups_the_engine_accepts(spark):
    fields = [spec.Field(i, f"accepted{i}", "DATE_YYYY_MM_DD", ACCEPTED) for i in range(1, 25)]
    groups = spec.fused_groups(spark, fields)
    assert len(groups) > 1 and [f for g in groups for f in g] == fields
    rows = spec.extract_fields(article_files(spark), fields).rows.collect()
    sample = next(r for r in rows if r.filePath == PREFIX + "sample.nxml")
    assert set(tuple(sample)[1:]) == {1362614400000}


def test_field_coverage_counts_misses_and_unreadable_dates(spark):
    meta = "/article/front/article-meta"
    fields = [spec.Field(1, "title", "STRING", f"string({meta}/title-group/article-title)"),
              spec.Field(2, "publisher", "INT", f"{meta}/article-id[@pub-id-type='publisher-id']"),
              spec.Field(3, "absent", "INT", f"{meta}/no-such-element"),
              spec.Field(4, "accepted", "DATE_YYYY_MM_DD",
                         f"concat({meta}/history/date[@date-type='accepted']/year, '-', "
                         f"{meta}/history/date[@date-type='accepted']/month, '-', "
                         f"{meta}/history/date[@date-type='accepted']/day)")]
    got = sorted(tuple(r) for r in spec.field_coverage(article_files(spark), fields).collect())
    # Seven files are well-formed: six copies of the made-up article and one HTML page, which
    # matches none of the paths; the truncated, empty and doubly closed files are not counted.
    assert got == [(1, "title", "STRING", 7, 1, 0), (2, "publisher", "INT", 7, 1, 0),
                   (3, "absent", "INT", 7, 7, 0), (4, "accepted", "DATE_YYYY_MM_DD", 7, 0, 1)]
