"""Results over the sample tables checked against plain-Python computations, error bounds and laws."""

import collections
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from quire.functions.xmldoc import decode_document
from quire.plans import reports

TOKEN = re.compile(r"[^ \t\n\r\f]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def table(folder, name, columns=None):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=columns).to_pylist()


def true_word_counts(folder):
    counts = collections.Counter()
    for row in table(folder, "text_files", ["content"]):
        counts.update(TOKEN.findall(row["content"]))
    return counts


def test_sketches_stay_within_their_bounds(spark, folder):
    counts = true_word_counts(folder)
    estimate = reports.approx_distinct_words(spark, folder).first()[0]
    assert abs(estimate - len(counts)) <= 0.05 * len(counts)
    n = sum(counts.values())
    top = {r.word: r.count_estimate for r in reports.approx_top_words(spark, folder).collect()}
    assert len(top) == min(100, len(counts))
    assert all(abs(top[w] - counts[w]) <= 0.001 * n for w in top)
    kth = sorted(counts.values(), reverse=True)[min(100, len(counts)) - 1]
    assert all(w in top for w, c in counts.items() if c > kth + 0.002 * n)
    lengths = sorted(r["length"] for name in ("article_files", "text_files") for r in table(folder, name, ["length"]))
    for row in reports.approx_file_size_quantiles(spark, folder).collect():
        ranks = [i for i, v in enumerate(lengths, 1) if v == row.size]
        assert ranks and min(abs(r - row.quantile * len(lengths)) for r in ranks) <= 0.01 * len(lengths) + 1


def test_author_estimate_and_laws(spark, folder):
    identities = reports.author_publication_counts(spark, folder).collect()
    estimate = reports.approx_distinct_authors(spark, folder).first()[0]
    assert abs(estimate - len(identities)) <= 0.05 * max(1, len(identities))
    lists = reports.distinct_authors(spark, folder).collect()
    assert sum(r.articles for r in identities) == sum(len(r.authors) for r in lists)
    histogram = {r.authors: r.documents for r in reports.author_count_histogram(spark, folder).collect()}
    assert histogram == dict(collections.Counter(len(r.authors) for r in lists))
    journals = reports.journal_article_counts(spark, folder).collect()
    assert sum(r.articles for r in journals) == len(lists)
    years = reports.publication_year_counts(spark, folder).collect()
    assert sum(r.articles for r in years) == len(lists)


def test_accepted_counts_follow_the_extracted_records(spark, folder):
    from quire.operators import spec
    from quire.sources.tables import read_table
    fields = spec.load_spec(read_table(spark, folder, "field_specs"), "article_info")
    records = spec.extract_fields(read_table(spark, folder, "article_files"), fields).rows.collect()
    expected = collections.Counter(
        (r.articleIssnPPub, (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.articleDateAccepted)).year)
        for r in records)
    got = {(r.issn, r.year): r.articles for r in reports.accepted_per_issn_year(spark, folder).collect()}
    assert got == dict(expected)


def test_titles_are_counted_like_text(spark, folder):
    titles = [r.articleTitle for r in reports.article_metadata(spark, folder).collect() if r.articleTitle is not None]
    expected = collections.Counter(w for t in titles for w in TOKEN.findall(t))
    assert dict(reports.title_word_count(spark, folder).collect()) == dict(expected)


def test_words_by_folder(spark, folder):
    expected = collections.Counter()
    for row in table(folder, "text_files", ["path", "content"]):
        expected.update((row["path"].split("/")[-2], w) for w in TOKEN.findall(row["content"]))
    got = {(r.journal_dir, r.word): r["count"] for r in reports.word_count_by_journal(spark, folder).collect()}
    assert got == dict(expected)


def test_fetched_documents_are_decoded_files(spark, folder):
    contents = {r["path"]: r["content"] for r in table(folder, "article_files", ["path", "content"])}
    rows = reports.fetch_listed_documents(spark, folder).collect()
    assert rows
    for r in rows:
        assert r.xml == decode_document(contents[r.path])
    listed = reports.parse_manifest_space(spark, folder).collect()
    assert len(rows) == sum(1 for r in listed if r.path in contents)


def test_job_results_have_exact_positions(spark, folder):
    for name, key in (("sort_manifest_by_size", "size"), ("word_count_job", "word"), ("manifest_job", "size")):
        rows = sorted(getattr(reports, name)(spark, folder).collect(), key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        values = [r[key] for r in rows]
        assert values == sorted(values)


def test_results_ignore_the_session_time_zone(spark, folder):
    def run():
        return (sorted(map(tuple, reports.store_growth_by_month(spark, folder).collect())),
                sorted(map(tuple, reports.accepted_per_issn_year(spark, folder).collect())),
                sorted(map(repr, reports.publication_dates(spark, folder).collect())))
    zone = spark.conf.get("spark.sql.session.timeZone")
    first = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        second = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert first == second
