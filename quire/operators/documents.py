"""XML documents of the store: well-formedness, quarantine and fetching listed files.

Each document is parsed once per use, in the task that holds it (see ``functions.xmldoc``).
The parse yields a struct ``doc`` with an ``error`` (null when well-formed), the nodes at the
paths an operator asked for, and optionally the document as plain XML text for XPath.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.xml_columns import decode_xml, parse_xml, xml_structure, xml_text
from quire.operators.path_filter import files_passing
from quire.session import spread


class Split(NamedTuple):
    """Accepted rows and quarantined ones (with a reason)."""

    rows: DataFrame
    quarantine: DataFrame


def parse_documents(files: DataFrame, wanted: dict[str, str | None] | None = None,
                    serialise: bool = False, keep: tuple[str, ...] = ("path", "length")) -> DataFrame:
    """``keep`` columns plus ``doc``, the parse result of each file's ``content``.

    The parse comes out of a one-row generator: Catalyst cannot push later filters (such as
    ``doc.error IS NULL``) below it and so never copies the parse into a second evaluation,
    while the parse stays deterministic, so a lost executor's work is simply recomputed.
    """
    parsed = F.struct(parse_xml(F.col("content"), wanted, serialise).alias("doc"))
    return files.select(*keep, F.inline(F.array(parsed)))


def cached(df: DataFrame, cache: list[DataFrame] | None) -> DataFrame:
    """Persist ``df`` (memory, spilling to disk) when a cache list is given, and record it there
    so the caller can unpersist it when done. Lost blocks are recomputed from lineage."""
    if cache is None:
        return df
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    cache.append(df)
    return df


def split_parsed(parsed: DataFrame, cache: list[DataFrame] | None = None) -> Split:
    """Well-formed documents, and ``(path, length, reason)`` for the others.

    With a ``cache`` list both halves read one cached parse instead of parsing twice.
    """
    parsed = cached(parsed, cache)
    rows = parsed.filter(F.col("doc.error").isNull())
    quarantine = parsed.filter(F.col("doc.error").isNotNull()).select(
        "path", "length", F.col("doc.error").alias("reason"))
    return Split(rows, quarantine)


def missing_lines(listed: DataFrame, files: DataFrame) -> DataFrame:
    """``(manifest, line_no, path, reason)`` of the listed lines that name no stored file."""
    return (listed.join(files.select("path"), "path", "left_anti")
            .select("manifest", "line_no", "path", F.lit("no such file").alias("reason")))


def malformed_documents(files: DataFrame) -> DataFrame:
    """``(path, length, reason)`` for every file that is not one well-formed XML document."""
    return split_parsed(parse_documents(files)).quarantine


# Largest set of listed paths broadcast as they are; measured before use.
LISTING_BROADCAST_BYTES = 64 * 1024 ** 2


def measure_listing(listed: DataFrame) -> tuple[bool, int]:
    """Whether the listed paths may be broadcast, and an estimate of how many different ones there are."""
    size, paths = listed.agg(F.sum(F.octet_length("path") + F.lit(16)), F.approx_count_distinct("path", 0.02)).first()
    return (size or 0) <= LISTING_BROADCAST_BYTES, paths


def files_named(files: DataFrame, paths: DataFrame) -> DataFrame:
    """The store files to read for a set of listed paths, filtered where they lie.

    The listing is measured in one pass summed per task, without a shuffle. Up to
    ``LISTING_BROADCAST_BYTES`` its paths are broadcast (a semi join ignores repeats) and exactly the
    listed files remain. The paths of a larger listing are condensed into a ``path_filter``, which
    lets a few unlisted files pass: callers join what they extract to the listed paths. File bytes
    cross the network in neither case.
    """
    files, listed_paths = spread(files), paths.select("path")
    small, listed = measure_listing(listed_paths)
    if small:
        return files.join(F.broadcast(listed_paths), "path", "left_semi")
    return files_passing(files, listed_paths, listed)


def fetch_listed(listed: DataFrame, files: DataFrame, on_missing: str = "fail") -> Split:
    """Pair listed paths with the decoded text of the file they name.

    ``listed`` has ``manifest, line_no, path``. Each listed file is decoded once, in the task
    that read it; repeated lines share that text. A line naming no file fails the call, or with
    ``on_missing="quarantine"`` goes to the quarantine output.
    """
    if on_missing not in ("fail", "quarantine"):
        raise ValueError("on_missing is 'fail' or 'quarantine'")
    fetched = files_named(files, listed).select("path", decode_xml(F.col("content")).alias("xml"))
    # where the paths were small enough to broadcast, so are the lines: the texts stay in place
    lines = F.broadcast(listed) if measure_listing(listed)[0] else listed
    rows = fetched.join(lines, "path").select("manifest", "line_no", "path", "xml")
    missing = missing_lines(listed, files)
    if on_missing == "fail":
        first = missing.first()
        if first is not None:
            raise FileNotFoundError(f"{first.manifest} line {first.line_no} lists a missing file: {first.path}")
    return Split(rows, missing)


def defect_kind(reason: F.Column, length: F.Column) -> F.Column:
    """A coarse kind for a quarantine reason given by the XML parser."""
    return (F.when(length == 0, "empty")
            .when(reason.rlike("no element found|unclosed token"), "truncated")
            .when(reason.rlike("^markup after the root element"), "text after the root")
            .when(reason.rlike("mismatched tag"), "mismatched tag")
            .when(reason.rlike("undefined entity"), "undeclared entity")
            .otherwise("other"))


def quarantine_reasons(files: DataFrame) -> DataFrame:
    """``(defect, files, bytes)``: malformed files counted by kind of defect."""
    bad = malformed_documents(files)
    return (bad.groupBy(defect_kind(F.col("reason"), F.col("length")).alias("defect"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def duplicate_contents(files: DataFrame) -> DataFrame:
    """``(content_sha256, files, bytes, first_path)`` for contents stored at two or more paths.

    Only a fixed-size digest per file is shuffled, and each group keeps counts and the smallest
    path rather than a list, so a content copied many times is still one small row.
    """
    digests = files.select("path", "length", F.sha2(F.col("content").cast("binary"), 256).alias("content_sha256"))
    return (digests.groupBy("content_sha256")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"), F.min("path").alias("first_path"))
            .filter(F.col("files") >= 2))


def structure_profile(files: DataFrame, cache: list[DataFrame] | None = None) -> Split:
    """``(xPath, documents, occurrences, maxPerDocument, filled)`` for all paths of the well-formed files.

    Shows what field specs can ask for. A path is written like ``/article/front`` or
    ``/article/@article-type``; ``filled`` counts occurrences that hold more than white space. Each
    document is summed up where it is read, and paths combine before the shuffle.
    """
    parsed = F.struct(xml_structure(F.col("content")).alias("doc"))
    split = split_parsed(spread(files).select("path", "length", F.inline(F.array(parsed))), cache)
    rows = split.rows.select(F.inline("doc.paths")).groupBy("xPath").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("n").alias("occurrences"), F.max("n").alias("maxPerDocument"),
        F.sum("filled").alias("filled"))
    return Split(rows, split.quarantine)


def plain_texts(files: DataFrame, cache: list[DataFrame] | None = None) -> Split:
    """``(path, text)``: title, abstract and body of every well-formed article, a line per paragraph."""
    parsed = F.struct(xml_text(F.col("content")).alias("doc"))
    split = split_parsed(spread(files).select("path", "length", F.inline(F.array(parsed))), cache)
    return Split(split.rows.select("path", "doc.text"), split.quarantine)
