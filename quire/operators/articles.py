"""Journal articles (JATS-style XML) flattened into typed columns and author rows.

One parse per document collects the nodes at a fixed set of front-matter paths (below the root,
whatever its name). Everything else is Spark expressions over that node array: ``filter`` by
path and attribute, first or last match via ``try_element_at``, integers and dates typed with
built-ins, and per-article author de-duplication with ``array_distinct``. No step shuffles:
rows leave in the partitions they were read in.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.columns import partial_date, valid_int
from quire.functions.xml_columns import node_fields
from quire.operators.documents import Split, cached, parse_documents, split_parsed

JOURNAL = "front/journal-meta"
ARTICLE = "front/article-meta"
CONTRIB = f"{ARTICLE}/contrib-group/contrib"
PUB_DATE = f"{ARTICLE}/pub-date"

# Front-matter paths to collect, each with the attribute whose value keys it (if any).
WANTED_PATHS: dict[str, str | None] = {
    f"{JOURNAL}/journal-id": "journal-id-type",
    f"{JOURNAL}/journal-title-group/journal-title": None,
    f"{JOURNAL}/issn": "pub-type",
    f"{JOURNAL}/publisher/publisher-name": None,
    f"{JOURNAL}/publisher/publisher-loc": None,
    f"{ARTICLE}/article-id": "pub-id-type",
    f"{ARTICLE}/title-group/article-title": None,
    f"{ARTICLE}/volume": None,
    f"{ARTICLE}/issue": None,
    f"{ARTICLE}/fpage": None,
    f"{ARTICLE}/lpage": None,
    PUB_DATE: "pub-type",
    f"{PUB_DATE}/year": None,
    f"{PUB_DATE}/month": None,
    f"{PUB_DATE}/day": None,
    CONTRIB: "contrib-type",
    f"{CONTRIB}/name/surname": None,
    f"{CONTRIB}/name/given-names": None,
    f"{CONTRIB}/address/email": None,
}

JOURNAL_COLUMNS = ["nlmTa", "isoAbbrev", "journalTitle", "ppub", "epub", "publisherName", "publisherLoc"]
ARTICLE_COLUMNS = ["pmid", "pmc", "articleTitle", "volume", "issue", "fpage", "lpage"]
DATE_COLUMNS = ["pubDateEpub", "pubDatePmcRelease", "pubDatePpub"]
AUTHOR_COLUMNS = ["authorSurname", "authorGivenNames", "authorEmail"]
# Column order of the flattened article table.
ARTICLE_ROW_COLUMNS = (JOURNAL_COLUMNS + ["pmid", "pmc", "articleTitle"] + AUTHOR_COLUMNS + DATE_COLUMNS
                       + ["volume", "issue", "fpage", "lpage"])

_FIELDS = node_fields(WANTED_PATHS)


def _built_once(build):
    """Build a column expression once per JVM and reuse it.

    The expressions are unresolved trees that belong to no session, so every query can share
    them; building the higher-order functions from Python takes hundreds of calls into the JVM,
    which would otherwise be repeated for each query.
    """
    built: dict[int, object] = {}

    @functools.wraps(build)
    def get():
        key = id(SparkContext._gateway)
        if key not in built:
            built[key] = build()
        return built[key]

    return get


def _at(path: str) -> Column:
    """The nodes at ``path``, in document order."""
    return F.col("doc.nodes").getField(_FIELDS[path])


def _keyed(path: str, key: str) -> Column:
    return F.filter(_at(path), lambda n: n["key"] == F.lit(key))


def _first_text(nodes: Column) -> Column:
    return F.try_element_at(nodes, F.lit(1)).getField("text")


def _last_text(nodes: Column) -> Column:
    return F.try_element_at(nodes, F.lit(-1)).getField("text")


def _joined_text(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["text"]), "")


def _child_text(parent: Column, relative: str) -> Column:
    """Text of the first node at path ``relative`` below ``parent``; null when there is none.

    The parse lists, on each node, the first text of every wanted path below it, so this is a
    map lookup rather than a search of all nodes at that path.
    """
    return F.try_element_at(F.map_from_entries(parent.getField("kids")), F.lit(relative))


def _last_valid_int(nodes: Column) -> Column:
    values = F.filter(F.transform(nodes, lambda n: valid_int(n["text"])), lambda v: v.isNotNull())
    return F.try_element_at(values, F.lit(-1))


@_built_once
def journal_columns() -> tuple[Column, ...]:
    return (
        _last_text(_keyed(f"{JOURNAL}/journal-id", "nlm-ta")).alias("nlmTa"),
        _last_text(_keyed(f"{JOURNAL}/journal-id", "iso-abbrev")).alias("isoAbbrev"),
        _first_text(_at(f"{JOURNAL}/journal-title-group/journal-title")).alias("journalTitle"),
        _last_text(_keyed(f"{JOURNAL}/issn", "ppub")).alias("ppub"),
        _last_text(_keyed(f"{JOURNAL}/issn", "epub")).alias("epub"),
        _joined_text(_at(f"{JOURNAL}/publisher/publisher-name")).alias("publisherName"),
        _joined_text(_at(f"{JOURNAL}/publisher/publisher-loc")).alias("publisherLoc"),
    )


@_built_once
def article_columns() -> tuple[Column, ...]:
    return (
        _last_valid_int(_keyed(f"{ARTICLE}/article-id", "pmid")).alias("pmid"),
        _last_valid_int(_keyed(f"{ARTICLE}/article-id", "pmc")).alias("pmc"),
        _first_text(_at(f"{ARTICLE}/title-group/article-title")).alias("articleTitle"),
        *[valid_int(_first_text(_at(f"{ARTICLE}/{name}"))).alias(name)
          for name in ("volume", "issue", "fpage", "lpage")],
    )


def _pub_date(pub_type: str) -> Column:
    date = F.try_element_at(_keyed(PUB_DATE, pub_type), F.lit(-1))
    return partial_date(_child_text(date, "year"), _child_text(date, "month"), _child_text(date, "day"))


@_built_once
def date_columns() -> tuple[Column, ...]:
    return (_pub_date("epub").alias("pubDateEpub"),
            _pub_date("pmc-release").alias("pubDatePmcRelease"),
            _pub_date("ppub").alias("pubDatePpub"))


@_built_once
def author_list() -> Column:
    """Authors in document order: contribs of type exactly 'author', with their first surname,
    given names and email (null when absent, '' when empty). Repeats are kept."""
    contribs = F.filter(_at(CONTRIB), lambda c: c["key"] == F.lit("author"))
    return F.transform(contribs, lambda c: F.struct(
        _child_text(c, "name/surname").alias("surname"),
        _child_text(c, "name/given-names").alias("givenNames"),
        _child_text(c, "address/email").alias("email")))


@_built_once
def distinct_author_list() -> Column:
    """Authors with later repeats of a (surname, givenNames, email) triple removed; null equals
    null, null differs from ''. First occurrences keep their order."""
    return F.array_distinct(author_list())


def parse_articles(files: DataFrame, cache: list[DataFrame] | None = None) -> Split:
    """Parse each file once, keeping the front-matter nodes; malformed files are quarantined."""
    return split_parsed(parse_documents(files, WANTED_PATHS), cache)


def judged_columns(files: DataFrame, columns: Sequence[Column], cache: list[DataFrame] | None = None,
                   keep: tuple[str, ...] = ()) -> Split:
    """``path``, ``keep`` and ``columns`` of every well-formed file, and ``(path, length, reason)`` of the others.

    The columns come out of a one-row generator, so filters that Catalyst infers later (such as a
    non-empty author list before an explode) cannot be pushed below it and copy its work. With a
    ``cache`` list both halves read the same columns; the parsed documents are not kept.
    """
    judged = cached(parse_documents(files, WANTED_PATHS, keep=("path", "length", *keep)).select(
        "path", "length", *keep, F.col("doc.error").alias("reason"), F.inline(F.array(F.struct(*columns)))), cache)
    return Split(judged.filter("reason is null").drop("length", "reason"),
                 judged.filter("reason is not null").select("path", "length", "reason"))


def journal_metadata(files: DataFrame, cache: list[DataFrame] | None = None) -> Split:
    return judged_columns(files, journal_columns(), cache)


def article_metadata(files: DataFrame, cache: list[DataFrame] | None = None) -> Split:
    return judged_columns(files, article_columns(), cache)


def page_count(fpage: Column, lpage: Column) -> Column:
    """Printed pages ``lpage - fpage + 1`` (64-bit), or null when either page number is missing
    or the range runs backwards."""
    first, last = fpage.cast("bigint"), lpage.cast("bigint")
    return F.when(last >= first, last - first + 1)


def publication_dates(files: DataFrame, cache: list[DataFrame] | None = None) -> Split:
    return judged_columns(files, date_columns(), cache)


def extract_authors(files: DataFrame, cache: list[DataFrame] | None = None) -> Split:
    return judged_columns(files, [author_list().alias("authors")], cache)


def distinct_authors(files: DataFrame, cache: list[DataFrame] | None = None) -> Split:
    return judged_columns(files, [distinct_author_list().alias("authors")], cache)


def article_table(files: DataFrame, cache: list[DataFrame] | None = None) -> Split:
    """Per document: path, every journal, article and date column, and its distinct authors."""
    return judged_columns(files, [*journal_columns(), *article_columns(), *date_columns(),
                                  distinct_author_list().alias("authors")], cache)


def explode_authors(articles: DataFrame, keep_authorless: bool = False) -> DataFrame:
    """One row per (article, distinct author), numbered from 1 in list order.

    Articles without authors give no row, or one row with null author columns when
    ``keep_authorless`` is set.
    """
    explode = F.posexplode_outer if keep_authorless else F.posexplode
    document_columns = [c for c in articles.columns if c != "authors"]
    exploded = articles.select(*document_columns, explode("authors").alias("pos", "author"))
    return exploded.select(
        "path", (F.col("pos") + 1).cast("int").alias("author_no"),
        *[F.col(c) for c in JOURNAL_COLUMNS], "pmid", "pmc", "articleTitle",
        F.col("author.surname").alias("authorSurname"),
        F.col("author.givenNames").alias("authorGivenNames"),
        F.col("author.email").alias("authorEmail"),
        *DATE_COLUMNS, "volume", "issue", "fpage", "lpage")


def article_author_rows(files: DataFrame, keep_authorless: bool = False, cache: list[DataFrame] | None = None) -> Split:
    split = article_table(files, cache)
    return Split(explode_authors(split.rows, keep_authorless), split.quarantine)
