"""Catalogue, people, journals and record comparison against plain Python over the same extracted columns."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from quire.operators import articles, spec
from quire.operators.components import connected_components
from quire.plans import reports
from quire.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def documents(spark, folder):
    files = read_table(spark, folder, "article_files")
    columns = [*articles.journal_columns(), *articles.article_columns(), *articles.date_columns(),
               articles.distinct_author_list().alias("authors")]
    return articles.judged_columns(files, columns, keep=("modification_time",)).rows.collect()


def newest(documents):
    groups = defaultdict(list)
    for r in documents:
        groups[r.pmid if r.pmid is not None else r.path].append(r)
    return [(min(g, key=lambda r: (-r.modification_time.timestamp(), r.path.encode())), len(g)) for g in groups.values()]


def test_catalogue_has_one_entry_per_article(spark, folder, documents):
    got = {r.path: r for r in reports.article_catalogue(spark, folder).collect()}
    want = newest(documents)
    assert len(got) == len(want) and sum(r.files for r in got.values()) == len(documents)
    for r, files in want:
        assert (got[r.path].files, got[r.path].articleTitle, got[r.path].authors) == (files, r.articleTitle, r.authors)


def test_coauthors(spark, folder, documents):
    want = Counter()
    for r, _ in newest(documents):
        people = {(a.surname, a.givenNames) for a in r.authors or [] if a.surname is not None}
        order = lambda p: (p[0].encode(), p[1] is not None, (p[1] or "").encode())
        want.update(combinations(sorted(people, key=order), 2))
    got = {((r.surname1, r.givenNames1), (r.surname2, r.givenNames2)): r.articles
           for r in reports.coauthor_pairs(spark, folder).collect()}
    assert got == want and got


def test_journal_directory(spark, folder, documents):
    carried = [{(k, v) for k, v in (("nlmTa", r.nlmTa), ("issn", r.ppub), ("issn", r.epub)) if v} for r in documents]
    count = Counter(i for ids in carried for i in ids)
    group = {i: {i} for i in count}
    for ids in carried:
        merged = set().union(*(group[i] for i in ids))
        for i in merged:
            group[i] = merged
    name = lambda g: min(g, key=lambda i: (i[0] != "nlmTa", -count[i], i[1].encode()))[1]
    got = {(r.kind, r.value): (r.documents, r.journal) for r in reports.journal_directory(spark, folder).collect()}
    assert got == {i: (count[i], name(group[i])) for i in count}


def test_review_times(spark, folder, documents):
    fields = spec.load_spec(read_table(spark, folder, "field_specs"), "review_dates")
    dates = spec.extract_fields(read_table(spark, folder, "article_files"), fields).rows.collect()
    journal = {r.path: r.nlmTa for r in documents}
    days = defaultdict(list)
    for r in dates:
        days[journal[r.filePath]].append((r.dateAccepted - r.dateReceived) // 86_400_000)
    got = {r.nlmTa: (r.articles, r.median_days, r.p90_days) for r in reports.review_time_by_journal(spark, folder).collect()}
    assert got == {j: (len(d), median(d), sorted(d)[math.ceil(0.9 * len(d)) - 1]) for j, d in days.items()}


def test_keywords(spark, folder):
    import xml.etree.ElementTree as ET

    texts = {}
    good = {r.path for r in reports.journal_metadata(spark, folder).collect()}
    for r in read_table(spark, folder, "article_files").filter(F.col("path").isin(sorted(good))).collect():
        try:
            node = ET.fromstring(bytes(r.content)).find("front/article-meta/abstract")
        except ET.ParseError:  # an entity that only the absent DTD declares
            continue
        texts[r.path] = re.findall(r"[^ \t\n\r\f]+", "".join(node.itertext())) if node is not None else []
    got = defaultdict(list)
    for r in reports.article_keywords(spark, folder).orderBy("path", "rank").collect():
        got[r.path].append((r.word, r.score))
    for path, words in texts.items():
        assert len(got.get(path, [])) == min(10, len(set(words)))
        scores = [s for _, s in got.get(path, [])]
        assert scores == sorted(scores, reverse=True) and {w for w, _ in got.get(path, [])} <= set(words)


def test_records_against_the_store(spark, folder):
    names = ["articleTitle", "articlePublisherId", "articleIssnPPub", "articleDateAccepted"]
    fields = spec.load_spec(read_table(spark, folder, "field_specs"), "article_info")
    split = spec.extract_fields(read_table(spark, folder, "article_files"), fields)
    fresh = {r.filePath: r for r in split.rows.collect()}
    rejected = {r.path for r in split.quarantine.collect()}
    earlier = {r.filePath: r for r in read_table(spark, folder, "earlier_records").collect()}
    want = {}
    for path in fresh.keys() | earlier.keys():
        different = [n for n in names if path in fresh and path in earlier and fresh[path][n] != earlier[path][n]]
        want[path] = ("new" if path not in earlier else "rejected" if path in rejected else "gone" if path not in fresh
                      else "changed" if different else "same", different)
    got = {r.filePath: (r.status, r.changedFields) for r in reports.article_records_vs_store(spark, folder).collect()}
    assert got == want

    same = {(r.path, r.length, r.modification_time) for r in read_table(spark, folder, "earlier_files").collect()}
    files = read_table(spark, folder, "article_files").select("path", "length", "modification_time").collect()
    reused = {r.path for r in files if tuple(r) in same and r.path in earlier}
    refreshed = {r.filePath: r for r in reports.refresh_article_records(spark, folder).collect()}
    assert set(refreshed) == reused | fresh.keys()
    for path, row in refreshed.items():
        source = earlier[path] if path in reused else fresh[path]
        assert row.reused == (path in reused) and all(row[n] == source[n] for n in names)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1001 + i) for i in range(300)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(rows) == 201 + 301
    assert len({r.root for r in rows if r.node <= 200}) == 1 and len({r.root for r in rows}) == 2
