"""XML results checked against a plain-Python DOM walk of every article file in the sample tables.

The DOM side shares only the XML parser with the library; selection (first, last, by attribute),
typing and de-duplication are written independently here, straight from the rules.
"""

import datetime as dt
import os
import re
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest

from quire.plans import reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def documents(folder):
    table = pq.read_table(os.path.join(folder, "article_files.parquet"), columns=["path", "content"]).to_pylist()
    parsed = {}
    for row in table:
        try:
            parsed[row["path"]] = minidom.parseString(row["content"])
        except Exception:
            parsed[row["path"]] = None
    return parsed


def children(node, name):
    return [c for c in node.childNodes if c.nodeType == c.ELEMENT_NODE and c.tagName == name]


def walk(node, *names):
    found = [node]
    for name in names:
        found = [c for f in found for c in children(f, name)]
    return found


def text(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(text(c) for c in node.childNodes if c.nodeType in (c.ELEMENT_NODE, c.TEXT_NODE,
                                                                      c.CDATA_SECTION_NODE))


def valid_int(value):
    if value is None or not re.fullmatch(r"[+-]?[0-9]+", value):
        return None
    number = int(value)
    return number if -2**31 <= number < 2**31 else None


def expected_row(doc):
    root = doc.documentElement
    jm = walk(root, "front", "journal-meta")
    am = walk(root, "front", "article-meta")

    def sel(parents, *names):
        return [n for p in parents for n in walk(p, *names)]

    def typed(nodes, attr, value):
        return [n for n in nodes if n.getAttribute(attr) == value and n.hasAttribute(attr)]

    def last(nodes):
        return text(nodes[-1]) if nodes else None

    def first(nodes):
        return text(nodes[0]) if nodes else None

    def ids(kind):
        values = [valid_int(text(n)) for n in typed(sel(am, "article-id"), "pub-id-type", kind)]
        values = [v for v in values if v is not None]
        return values[-1] if values else None

    def date(kind):
        dates = typed(sel(am, "pub-date"), "pub-type", kind)
        if not dates:
            return None
        d = dates[-1]
        year, month, day = (first(children(d, n)) for n in ("year", "month", "day"))
        if year is None or not re.fullmatch("[0-9]+", year):
            return None
        if month is not None and not re.fullmatch("[0-9]+", month):
            return None
        if month is None:
            day = None
        elif day is not None and not re.fullmatch("[0-9]+", day):
            return None
        try:
            return dt.date(int(year), int(month or 1), int(day or 1))
        except ValueError:
            return None

    authors = []
    for contrib in typed(sel(am, "contrib-group", "contrib"), "contrib-type", "author"):
        author = (first(walk(contrib, "name", "surname")), first(walk(contrib, "name", "given-names")),
                  first(walk(contrib, "address", "email")))
        authors.append(author)
    distinct = []
    for author in authors:
        if author not in distinct:
            distinct.append(author)
    return {
        "nlmTa": last(typed(sel(jm, "journal-id"), "journal-id-type", "nlm-ta")),
        "isoAbbrev": last(typed(sel(jm, "journal-id"), "journal-id-type", "iso-abbrev")),
        "journalTitle": first(sel(jm, "journal-title-group", "journal-title")),
        "ppub": last(typed(sel(jm, "issn"), "pub-type", "ppub")),
        "epub": last(typed(sel(jm, "issn"), "pub-type", "epub")),
        "publisherName": "".join(text(n) for n in sel(jm, "publisher", "publisher-name")),
        "publisherLoc": "".join(text(n) for n in sel(jm, "publisher", "publisher-loc")),
        "pmid": ids("pmid"), "pmc": ids("pmc"),
        "articleTitle": first(sel(am, "title-group", "article-title")),
        "volume": valid_int(first(sel(am, "volume"))), "issue": valid_int(first(sel(am, "issue"))),
        "fpage": valid_int(first(sel(am, "fpage"))), "lpage": valid_int(first(sel(am, "lpage"))),
        "pubDateEpub": date("epub"), "pubDatePmcRelease": date("pmc-release"), "pubDatePpub": date("ppub"),
        "authors": authors, "distinct": distinct,
    }


def test_quarantine_matches_the_parser_verdict(spark, folder):
    docs = documents(folder)
    bad = {r.path for r in reports.quarantine_malformed_documents(spark, folder).collect()}
    assert bad == {p for p, d in docs.items() if d is None}


def test_document_columns_match_the_dom_walk(spark, folder):
    expected = {p: expected_row(d) for p, d in documents(folder).items() if d is not None}
    journal = {r.path: r.asDict() for r in reports.journal_metadata(spark, folder).collect()}
    article = {r.path: r.asDict() for r in reports.article_metadata(spark, folder).collect()}
    dates = {r.path: r.asDict() for r in reports.publication_dates(spark, folder).collect()}
    authors = {r.path: [tuple(a) for a in r.authors] for r in reports.extract_authors(spark, folder).collect()}
    distinct = {r.path: [tuple(a) for a in r.authors] for r in reports.distinct_authors(spark, folder).collect()}
    assert set(journal) == set(article) == set(dates) == set(authors) == set(expected)
    for path, want in expected.items():
        got = {**journal[path], **article[path], **dates[path], "authors": authors[path], "distinct": distinct[path]}
        got.pop("path")
        assert got == want, path


def test_author_rows_follow_the_distinct_lists(spark, folder):
    expected = {p: expected_row(d)["distinct"] for p, d in documents(folder).items() if d is not None}
    rows = reports.article_author_rows(spark, folder).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.path, r.author_no)):
        got.setdefault(r.path, []).append((r.authorSurname, r.authorGivenNames, r.authorEmail))
    assert got == {p: a for p, a in expected.items() if a}
    kept = reports.article_rows_keep_authorless(spark, folder).collect()
    assert {r.path for r in kept} == set(expected)


def test_page_count_histogram_matches_the_dom_walk(spark, folder):
    counts = {}
    for doc in documents(folder).values():
        if doc is None:
            continue
        row = expected_row(doc)
        first, last = row["fpage"], row["lpage"]
        pages = last - first + 1 if first is not None and last is not None and last >= first else None
        counts[pages] = counts.get(pages, 0) + 1
    got = {r.pages: r.articles for r in reports.page_count_histogram(spark, folder).collect()}
    assert got == counts
