"""The sample tables' XPath specs re-implemented by hand over a DOM (XPath 1.0 rules for text(),
string(), number() and substring()), compared with the fused Spark evaluation."""

import calendar
import datetime as dt
import math
import os
import re

import pytest

from quire.operators import spec
from quire.sources.tables import read_table
from test_xml_brute_force import children, documents, text, walk


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


def first_text_node(nodes):
    """``string(path/text())``: the first text child of the first matching element."""
    for node in nodes:
        for child in node.childNodes:
            if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
                return child.data
    return ""


def string_value(nodes):
    return text(nodes[0]) if nodes else ""


def number(value):
    match = re.fullmatch(r"\s*(-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*", value)
    return float(match.group(1)) if match else math.nan


def to_int(value):
    if math.isnan(value):
        return 0
    return int(max(-2**31, min(2**31 - 1, math.trunc(value))))


def typed(nodes, attr, value):
    return [n for n in nodes if n.hasAttribute(attr) and n.getAttribute(attr) == value]


def root_named(doc, name):
    return [doc.documentElement] if doc.documentElement.tagName == name else []


def substring_from(s, start):
    return s[max(start, 1) - 1:] if start >= 0 else s


def lenient_millis(value):
    match = re.match(r"([0-9]+)-([0-9]+)-([0-9]+)", value)
    if not match:
        return None
    year, month, day = (int(g) for g in match.groups())
    month_index = year * 12 + month - 1
    year, month = divmod(month_index, 12)
    first = dt.date(year, month + 1, 1)
    date = first + dt.timedelta(days=day - 1)
    return calendar.timegm(date.timetuple()) * 1000


def accepted_text(root, kind):
    dates = typed(walk(root, "front", "article-meta", "history", "date"), "date-type", kind)
    year = string_value([c for d in dates for c in children(d, "year")])
    month = string_value([c for d in dates for c in children(d, "month")])
    day = string_value([c for d in dates for c in children(d, "day")])
    return (f"{year}-{substring_from('0' + month, len(month))}-{substring_from('0' + day, len(day))}")


def expected_journal_keys(doc):
    roots = root_named(doc, "article")
    jm = [n for r in roots for n in walk(r, "front", "journal-meta")]
    am = [n for r in roots for n in walk(r, "front", "article-meta")]
    sel = lambda parents, name: [c for p in parents for c in children(p, name)]
    return (first_text_node(typed(sel(jm, "journal-id"), "journal-id-type", "nlm-ta")),
            string_value(typed(sel(jm, "issn"), "pub-type", "epub")),
            to_int(number(string_value(sel(am, "volume")))), to_int(number(string_value(sel(am, "issue")))),
            to_int(number(string_value(sel(am, "fpage")))),
            to_int(number(string_value(typed(sel(am, "article-id"), "pub-id-type", "pmid")))))


def expected_article_info(doc):
    roots = root_named(doc, "article")
    jm = [n for r in roots for n in walk(r, "front", "journal-meta")]
    am = [n for r in roots for n in walk(r, "front", "article-meta")]
    sel = lambda parents, name: [c for p in parents for c in children(p, name)]
    title = string_value([t for g in sel(am, "title-group") for t in children(g, "article-title")])
    publisher = to_int(number(first_text_node(typed(sel(am, "article-id"), "pub-id-type", "publisher-id"))))
    issn = first_text_node(typed(sel(jm, "issn"), "pub-type", "ppub"))
    millis = lenient_millis(accepted_text(roots[0], "accepted")) if roots else lenient_millis("--")
    return title, publisher, issn, millis


@pytest.mark.parametrize("spec_name, expected", [("journal_keys", expected_journal_keys),
                                                  ("article_info", expected_article_info)])
def test_spec_matches_a_hand_evaluation(spark, folder, spec_name, expected):
    fields = spec.load_spec(read_table(spark, folder, "field_specs"), spec_name)
    got = {r[0]: tuple(r)[1:] for r in spec.extract_fields(read_table(spark, folder, "article_files"),
                                                            fields).rows.collect()}
    want = {}
    for path, doc in documents(folder).items():
        if doc is None:
            continue
        values = expected(doc)
        if None not in values:
            want[path] = values
    assert got == want


@pytest.mark.parametrize("spec_name, expected", [("journal_keys", expected_journal_keys),
                                                  ("article_info", expected_article_info)])
def test_field_coverage_matches_a_hand_count(spark, folder, spec_name, expected):
    fields = spec.load_spec(read_table(spark, folder, "field_specs"), spec_name)
    got = [tuple(r) for r in spec.field_coverage(read_table(spark, folder, "article_files"), fields).collect()]
    values = [expected(doc) for doc in documents(folder).values() if doc is not None]
    want = []
    for i, f in enumerate(fields):
        column = [v[i] for v in values]
        no_match = sum(1 for v in column if v == spec.NO_MATCH.get(f.type, object()))
        unreadable = sum(1 for v in column if v is None) if f.type == "DATE_YYYY_MM_DD" else 0
        want.append((f.position, f.name, f.type, len(values), no_match, unreadable))
    assert sorted(got) == sorted(want)
