"""Store-wide summaries over ``article_files`` and ``text_files``.

These read only ``path``, ``length`` and ``modification_time``; column pruning keeps the file
bytes out of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.columns import folder_name

MICROS_PER_DAY = 86_400_000_000


def _union(stores: tuple[DataFrame, ...], *columns: str) -> DataFrame:
    union = stores[0].select(*columns)
    for store in stores[1:]:
        union = union.unionByName(store.select(*columns))
    return union


def list_store_files(*stores: DataFrame) -> DataFrame:
    """``(size, path)`` for every file, empty files and unusual names included."""
    return _union(stores, "length", "path").select(F.col("length").alias("size"), "path")


def utc_month(ts: F.Column, local_time: bool = False) -> F.Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone.

    A zone-less timestamp (``local_time``) already holds UTC wall-clock time.
    """
    if local_time:
        return F.trunc(F.to_date(ts), "month")
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
    return F.trunc(day, "month")


def growth_by_month(*stores: DataFrame) -> DataFrame:
    """``(month, files, bytes)`` by month of last modification; late rows count in their month."""
    rows = _union(stores, "length", "modification_time")
    zone_less = rows.schema["modification_time"].dataType.typeName() == "timestamp_ntz"
    return (rows.groupBy(utc_month(F.col("modification_time"), zone_less).alias("month"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def folder_sizes(*stores: DataFrame) -> DataFrame:
    """``(journal_dir, files, bytes)`` per name of the folder holding each file."""
    rows = _union(stores, "length", "path")
    return (rows.groupBy(folder_name(F.col("path")).alias("journal_dir"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


def size_quantiles(*stores: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """``(quantile, size)`` from a mergeable quantile sketch over all file lengths.

    The sketch's rank error is at most N / accuracy, far inside a 1% budget, and each task keeps
    only its own bounded summary.
    """
    lengths = _union(stores, "length")
    sketch = lengths.agg(F.percentile_approx("length", list(quantiles), accuracy).alias("sizes"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
                         F.col("sizes").alias("size"))
    return sketch.select(F.inline(pairs)).select(F.col("quantile").cast("double"),
                                                 F.col("size").cast("bigint"))
