"""Comparing the store and its records with an earlier state, and bringing records up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators import spec
from quire.operators.documents import Split, files_named
from quire.session import stored


def store_changes(earlier: DataFrame, files: DataFrame) -> DataFrame:
    """``(path, change, earlier_length, length)`` of the files added, removed or modified since ``earlier``.

    Both are listings with ``path``, ``length`` and ``modification_time``; file contents are not read.
    """
    then = earlier.select("path", F.col("length").alias("earlier_length"), F.col("modification_time").alias("then"))
    now = files.select("path", "length", F.col("modification_time").alias("now"))
    change = (F.when(F.col("then").isNull(), "added").when(F.col("now").isNull(), "removed")
              .when((F.col("earlier_length") != F.col("length")) | (F.col("then") != F.col("now")), "modified"))
    return (then.join(now, "path", "full_outer").select("path", change.alias("change"), "earlier_length", "length")
            .filter("change is not null"))


def compare_records(records: DataFrame, files: DataFrame, fields: list[spec.Field],
                    cache: list[DataFrame] | None = None) -> DataFrame:
    """``(filePath, status, changedFields)``: earlier ``records`` against a fresh extraction of the store.

    A record is ``gone`` without its file, ``rejected`` when the file can no longer be read,
    ``changed`` or ``same``; a file without a record is ``new``. Nulls equal each other only.
    """
    fresh = spec.extract_fields(files, fields, cache=cache)
    names = [f.name for f in fields]
    # one row per stored file, so that a record needs one join to find its file, read or not
    now = fresh.rows.select("filePath", F.struct(*names).alias("now"), F.lit(True).alias("stored")).unionByName(
        fresh.quarantine.select(F.col("path").alias("filePath"), F.lit(True).alias("stored")), allowMissingColumns=True)
    then = records.select("filePath", F.struct(*names).alias("then"))
    changed = F.array_compact(F.array(*(
        F.when(~F.col(f"now.`{n}`").eqNullSafe(F.col(f"then.`{n}`")), F.lit(n)) for n in names)))
    status = (F.when(F.col("stored").isNull(), "gone").when(F.col("then").isNull() & F.col("now").isNotNull(), "new")
              .when(F.col("now").isNull(), "rejected").when(F.size(changed) > 0, "changed").otherwise("same"))
    return (now.join(then, "filePath", "full_outer").filter("then is not null or now is not null")
            .select("filePath", status.alias("status"), changed.alias("different"))
            .select("filePath", "status", F.when(F.col("status") == "changed", F.col("different"))
                    .otherwise(F.array().cast("array<string>")).alias("changedFields")))


def refresh_records(records: DataFrame, earlier: DataFrame, files: DataFrame, fields: list[spec.Field],
                    cache: list[DataFrame] | None = None) -> Split:
    """Records of all readable files of the store, ``reused`` where the file has not changed.

    Only files that are new, have changed since the listing ``earlier`` or have no record are read.
    """
    names = [f.name for f in fields]
    same = files.select("path", "length", "modification_time").join(
        earlier.select("path", "length", "modification_time"), ["path", "length", "modification_time"], "left_semi")
    kept = stored(records.join(same, records["filePath"] == same["path"], "left_semi").select("filePath", *names), "reused")
    stale = files.select("path").join(kept, F.col("path") == F.col("filePath"), "left_anti")
    fresh = spec.extract_fields(files_named(files, stale), fields, cache=cache)
    # files that were read without need have a record already
    read = fresh.rows.join(kept.select("filePath"), "filePath", "left_anti")
    refused = fresh.quarantine.join(kept.select(F.col("filePath").alias("path")), "path", "left_anti")
    rows = kept.withColumn("reused", F.lit(True)).unionByName(read.withColumn("reused", F.lit(False)))
    return Split(rows, refused)
