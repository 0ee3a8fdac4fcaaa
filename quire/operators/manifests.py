"""Manifests: text files that list the store, one ``size<sep>path`` line per file.

Two dialects exist. The listing job writes ``size<TAB>path``; the relocation job historically
wrote ``size path``. Parsing, validation, host relocation and reconciliation with the store are
all column expressions, anti joins and aggregates keyed by path.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.columns import drop_one_trailing_cr, unsigned_long, uri_host
from quire.operators.ordering import with_position

OLD_HOST = "nn-old.store.invalid"
NEW_HOST = "nn-new.store.invalid"


class Parsed(NamedTuple):
    """Parsed manifest rows and the lines set aside, each with manifest and line_no."""

    rows: DataFrame
    rejected: DataFrame


def parse_manifest_tab(lines: DataFrame) -> Parsed:
    """Tab dialect: split at the first tab only; later tabs and spaces stay in the path.

    ``size`` is null unless the text before the tab is ASCII digits within 64 bits. Lines
    without a tab (blank and space-separated ones included) are rejected.
    """
    line = drop_one_trailing_cr(F.col("line"))
    tab = F.instr(line, "\t")
    rows = lines.filter(tab > 0).select(
        "manifest", "line_no",
        unsigned_long(F.substring_index(line, "\t", 1)).alias("size"),
        F.substr(line, tab + F.lit(1)).alias("path"))
    rejected = lines.filter(tab == 0).select("manifest", "line_no", "line",
                                             F.lit("no tab").alias("reason"))
    return Parsed(rows, rejected)


def _space_parts(line: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    blank = line.rlike(r"\A[ \t]*\z")
    size_text = F.regexp_extract(line, r"(?s)\A([^ \t]*)", 1)
    path = F.when(line.rlike("[ \t]"), F.regexp_extract(line, r"(?s)\A[^ \t]*[ \t]+(.*)\z", 1))
    return blank, size_text, path


def parse_manifest_space(lines: DataFrame) -> DataFrame:
    """Either dialect: split once at the first run of spaces or tabs.

    Blank lines give no row; a line without a separator has a null path; inner spaces stay in
    the path. ``size`` is null unless the first field is ASCII digits within 64 bits.
    """
    blank, size_text, path = _space_parts(drop_one_trailing_cr(F.col("line")))
    return lines.filter(~blank).select("manifest", "line_no", unsigned_long(size_text).alias("size"),
                                       path.alias("path"))


def manifest_line_problems(lines: DataFrame) -> DataFrame:
    """``(manifest, line_no, line, reason)`` for every line a relocation would skip or reject.

    Reasons, first match wins: ``blank``, ``no_separator``, ``bad_size``, ``empty_path``.
    """
    blank, size_text, path = _space_parts(drop_one_trailing_cr(F.col("line")))
    reason = (F.when(blank, "blank")
              .when(path.isNull(), "no_separator")
              .when(unsigned_long(size_text).isNull(), "bad_size")
              .when(path == "", "empty_path"))
    return (lines.select("manifest", "line_no", "line", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def rewrite_paths(rows: DataFrame, pattern: str = OLD_HOST, replacement: str = NEW_HOST) -> DataFrame:
    """Replace every occurrence of the literal ``pattern`` in ``path``; nothing else changes."""
    return rows.withColumn("path", F.replace(F.col("path"), F.lit(pattern), F.lit(replacement)))


def relocated_paths(lines: DataFrame, pattern: str = OLD_HOST, replacement: str = NEW_HOST) -> DataFrame:
    """Rows of ``parse_manifest_space`` with a path, host rewritten (sizes passed through)."""
    return rewrite_paths(parse_manifest_space(lines).filter(F.col("path").isNotNull()), pattern, replacement)


def relocate(lines: DataFrame, pattern: str = OLD_HOST, replacement: str = NEW_HOST) -> Parsed:
    """Accepted lines with a valid size and non-empty path, rewritten; the rest rejected."""
    blank, size_text, path = _space_parts(drop_one_trailing_cr(F.col("line")))
    size = unsigned_long(size_text)
    accepted = lines.filter(~blank & size.isNotNull() & path.isNotNull() & (path != "")).select(
        "manifest", "line_no", size.alias("size"),
        F.replace(path, F.lit(pattern), F.lit(replacement)).alias("path"))
    return Parsed(accepted, manifest_line_problems(lines))


def sort_by_size(rows: DataFrame) -> DataFrame:
    """Manifest rows with a 1-based ``position`` by numeric size, then path bytes (and manifest
    and line number when present), as the listing job emits them; rows without a size are
    left out."""
    keys = ["size", "path"] + [c for c in ("manifest", "line_no") if c in rows.columns]
    return with_position(rows.filter(F.col("size").isNotNull()), *keys)


def store_paths(*stores: DataFrame) -> DataFrame:
    """``(path, length)`` of every file in the given store tables."""
    parts = [s.select("path", "length") for s in stores]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


def missing_files(relocated: DataFrame, store: DataFrame) -> DataFrame:
    """``(path, lines)`` for listed paths naming no stored file.

    Lines are counted per path before the anti join, so a path listed many times reaches the
    shuffle as one partial count per task.
    """
    listed = relocated.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    return listed.join(store.select("path"), "path", "left_anti")


def unlisted_files(files: DataFrame, relocated: DataFrame) -> DataFrame:
    """``(path, size)`` for stored files that no manifest path names."""
    listed = relocated.select("path").distinct()
    return files.select("path", F.col("length").alias("size")).join(listed, "path", "left_anti")


def duplicate_paths(relocated: DataFrame) -> DataFrame:
    """``(path, lines, manifests)`` for paths listed on two or more lines."""
    return (relocated.groupBy("path")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("manifest").alias("manifests"))
            .filter(F.col("lines") >= 2))


def size_mismatches(relocated: DataFrame, store: DataFrame) -> DataFrame:
    """Lines whose listed size differs from the length of the file they name."""
    sized = relocated.filter(F.col("size").isNotNull())
    return (sized.join(store.select("path", F.col("length").alias("actual_size")), "path")
            .filter(F.col("size") != F.col("actual_size"))
            .select("manifest", "line_no", "path", F.col("size").alias("listed_size"), "actual_size"))


def host_counts(lines: DataFrame) -> DataFrame:
    """``(manifest, host, lines)``; the host keeps its port and is null without '://'."""
    rows = parse_manifest_space(lines).filter(F.col("path").isNotNull())
    return (rows.groupBy("manifest", uri_host(F.col("path")).alias("host"))
            .agg(F.count(F.lit(1)).alias("lines")))


def coverage(lines: DataFrame, store: DataFrame, pattern: str = OLD_HOST, replacement: str = NEW_HOST) -> DataFrame:
    """``(manifest, lines, accepted, missing, stale)`` per manifest.

    ``accepted`` lines have a valid size and a path; ``missing`` ones of those name no stored
    file after relocation, and ``stale`` ones name a file whose length differs from the listed
    size. One left join of accepted lines with the store's ``(path, length)`` feeds all counts.
    """
    totals = lines.groupBy("manifest").agg(F.count(F.lit(1)).alias("lines"))
    accepted = relocate(lines, pattern, replacement).rows
    matched = accepted.join(store.select("path", F.col("length").alias("_length")), "path", "left")
    counts = matched.groupBy("manifest").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(F.col("_length").isNull()).alias("missing"),
        F.count_if(F.col("_length") != F.col("size")).alias("stale"))
    return (totals.join(counts, "manifest", "left")
            .select("manifest", "lines", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                            for c in ("accepted", "missing", "stale")]))
