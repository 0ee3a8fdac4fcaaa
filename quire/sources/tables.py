"""Readers for the corpus store's tables.

The store keeps one Parquet table per kind of object: ``article_files`` and ``text_files`` (one
row per file, with its bytes), ``manifest_lines`` (one row per line of a manifest text file),
``field_specs``, ``article_records`` (key/value envelopes) and ``legacy_records`` (flat rows).
Readers return lazy DataFrames; Catalyst prunes unused columns, so a size-only query never
reads file contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_manifest_text(spark: SparkSession, path: str) -> DataFrame:
    """Manifest text files written by a job, as ``(manifest, line_no, line)`` rows.

    ``manifest`` is the part file's name and ``line_no`` a unique, increasing id in reading
    order. No window or shuffle numbers the lines, so a manifest of any size is read in parallel
    splits; downstream steps use ``line_no`` only as a key. The numbered lines are checkpointed
    (below ``spark.checkpoint.dir``), so work recomputed after a lost executor sees the same
    numbers.
    """
    from pyspark.sql import functions as F

    from quire.session import scratch_root

    scratch_root(spark)
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("manifest"),
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("value").alias("line")).checkpoint(eager=True)


def read_manifest(spark: SparkSession, path: str, dialect: str = "tab"):
    """Manifest text files at ``path``, parsed: a ``Parsed`` pair of ``(manifest, line_no, size,
    path)`` rows and the lines set aside with a reason.

    ``dialect="tab"`` splits at the first tab and sets aside lines without one; ``"space"``
    splits once at the first run of spaces or tabs and sets aside blank lines.
    """
    from pyspark.sql import functions as F

    from quire.operators import manifests

    lines = read_manifest_text(spark, path)
    if dialect == "tab":
        return manifests.parse_manifest_tab(lines)
    if dialect == "space":
        blank = manifests.manifest_line_problems(lines).filter(F.col("reason") == "blank")
        return manifests.Parsed(manifests.parse_manifest_space(lines), blank)
    raise ValueError("dialect is 'tab' or 'space'")
