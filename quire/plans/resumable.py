"""Manifest-driven article flattening that can be stopped at any point and restarted.

An index, built once from the paths and lengths of the stored files, tells which of the store table's
own files holds an article. Those files are dealt into units by their bytes, and every accepted
manifest line goes to the unit of its article. The run goes in three durable steps:

1. The lines are written by unit, together with the units; lines without a path or a file are set aside.
2. Every unit that is not done yet reads its own lines and its own part of the store; its rows and
   rejections are written, and then a marker records it. A restart skips units that have a marker,
   and the parts of the store that no line names are never opened.
3. The rows of all units are gathered in a new folder, which is renamed to the output in one step,
   so readers see either no output or all of it.

Every step writes into a folder of its own attempt and records it when complete
(``session.commit``); a restart uses recorded attempts and never removes what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import articles, manifests
from quire.operators.packing import assign_containers
from quire.plans.jobs import article_rows_for_lines
from quire.session import commit, committed, fresh_path, new_attempt, path_exists, rename, stored
from quire.sources.sinks import write_parquet
from quire.sources.tables import read_table

LINES = "manifest string, line_no bigint, path string"
REJECTED = f"{LINES}, reason string"
PLACES = "unit bigint, part string, share int, shares int"
UNIT_BYTES = 128 * 1024 ** 3
MOST_SHARES = 1000  # of one of the table's files


def run_resumable(lines: DataFrame, files: DataFrame, out: str, work: str, unit_bytes: int | None = None,
                  stop_after: int | None = None) -> DataFrame | None:
    """Flatten every listed article into author rows at ``out`` (quarantine at ``out.quarantine``).

    ``work`` holds the durable progress; run again with the same arguments to resume. A unit has less
    than twice ``unit_bytes`` of files: 128 GiB, or half of a smaller store, unless the first run says
    otherwise. ``stop_after`` ends the run after that many units, as an interruption would; it returns
    None then. An ``out`` that another run wrote is refused.
    """
    spark = lines.sparkSession
    done = committed(spark, work)
    if path_exists(spark, out):
        if "publish" not in done or path_exists(spark, f"{work}/publish/{done['publish']}/rows"):
            raise FileExistsError(f"output {out} exists and is not this run's")
        return spark.read.parquet(out)
    staged = f"{work}/lines/{done.get('stage') or _stage(lines, files, work, unit_bytes)}"
    listed = spark.read.schema(f"{LINES}, unit bigint").parquet(f"{staged}/listed")
    units: dict[int, list] = {}
    for place in spark.read.schema(PLACES).parquet(f"{staged}/units").collect():  # a row for each file of the table
        units.setdefault(place.unit, []).append(place)
    units = units or {0: []}  # without any line to follow, one empty unit gives the output its columns
    processed = 0
    for unit in sorted(units):
        if f"unit{unit}" in done:
            continue
        if stop_after is not None and processed >= stop_after:
            return None
        own = listed.filter(F.col("unit") == unit).drop("unit")
        done[f"unit{unit}"] = _flatten(own, _part_of(files, units[unit]), work, unit)
        processed += 1
    _publish(spark, work, out, [f"{unit}/{done[f'unit{unit}']}" for unit in sorted(units)],
             spark.read.schema(REJECTED).parquet(f"{staged}/rejected"), done.get("publish"))
    return spark.read.parquet(out)


def _source(files: DataFrame):
    """The table's own file that holds a row; one name for all rows where the table has no files."""
    return F.col("_metadata.file_path") if files.inputFiles() else F.lit("")


def _share(shares):
    return F.pmod(F.xxhash64("path"), shares).cast("int")


def _part_of(files: DataFrame, places: list) -> DataFrame:
    """The stored files of one unit; a filter on the table's file names keeps Spark from opening others."""
    part = files.filter(_source(files).isin([p.part for p in places]))
    return part.filter(_share(F.lit(places[0].shares)) == places[0].share) if places and places[0].shares > 1 else part


def _stage(lines: DataFrame, files: DataFrame, work: str, unit_bytes: int | None) -> str:
    """Write the manifest lines by unit, the lines set aside, and the units that have lines."""
    spark, attempt = lines.sparkSession, new_attempt()
    staged = f"{work}/lines/{attempt}"
    index = stored(files.select("path", "length", _source(files).alias("part")), "path-index")
    sizes = stored(index.groupBy("part").agg(F.sum("length").alias("length")), "part-sizes")
    most = unit_bytes or max(1, min(UNIT_BYTES, -(-(sizes.agg(F.sum("length")).first()[0] or 0) // 2)))
    # one of the table's files that is larger than a unit is shared by several, by the hash of the path
    pieces = F.least(F.greatest(F.ceil(F.col("length") / most), F.lit(1)), F.lit(MOST_SHARES)).cast("int")
    places = (assign_containers(sizes.withColumnRenamed("part", "path"), most).withColumnRenamed("path", "part")
              .join(sizes.select("part", pieces.alias("shares")), "part")
              .select("part", "shares", "container", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")))
    places = stored(places.select((F.col("container") * MOST_SHARES + F.col("share")).alias("unit"), "part", "share", "shares"), "units")

    parsed = manifests.parse_manifest_space(lines).select("manifest", "line_no", "path")
    found = index.join(places.groupBy("part").agg(F.max("shares").alias("shares")), "part").select(
        "path", "part", _share(F.col("shares")).alias("share")).join(places, ["part", "share"]).select("path", "unit")
    placed = stored(parsed.join(found, "path", "left"), "placed-lines")
    (placed.filter("unit is not null").hint("rebalance", "unit").write.partitionBy("unit").parquet(f"{staged}/listed"))
    placed.filter("unit is null").select("manifest", "line_no", "path", F.when(
        F.col("path").isNull(), "no path on the line").otherwise("no such file").alias("reason")).write.parquet(f"{staged}/rejected")
    places.join(placed.select("unit").distinct(), "unit", "left_semi").write.parquet(f"{staged}/units")
    commit(spark, work, "stage", attempt)
    return attempt


def _flatten(listed: DataFrame, files: DataFrame, work: str, unit: int) -> str:
    cache: list[DataFrame] = []
    result = article_rows_for_lines(listed, files, cache)
    attempt = new_attempt()
    write_parquet(result.rows.select(*articles.ARTICLE_ROW_COLUMNS), f"{work}/rows/{unit}/{attempt}")
    result.quarantine.write.parquet(f"{work}/quarantine/{unit}/{attempt}")
    for df in cache:
        df.unpersist()
    commit(listed.sparkSession, work, f"unit{unit}", attempt)
    return attempt


def _publish(spark: SparkSession, work: str, out: str, parts: list[str], rejected: DataFrame, begun: str | None) -> None:
    """Gather what the units wrote and rename it to ``out``; the attempt is recorded before the rename."""
    if begun is None:
        begun = new_attempt()
        write_parquet(spark.read.parquet(*(f"{work}/rows/{p}" for p in parts)), f"{work}/publish/{begun}/rows")
        malformed = spark.read.schema(REJECTED).parquet(*(f"{work}/quarantine/{p}" for p in parts))
        write_parquet(malformed.unionByName(rejected), f"{work}/publish/{begun}/quarantine")
        commit(spark, work, "publish", begun)
    if path_exists(spark, f"{work}/publish/{begun}/quarantine"):
        rename(spark, f"{work}/publish/{begun}/quarantine", f"{out}.quarantine")
    rename(spark, f"{work}/publish/{begun}/rows", out)


def resumable_article_extraction(spark, folder):
    """The restartable article flattening over all manifest lines, run to completion."""
    return run_resumable(read_table(spark, folder, "manifest_lines"), read_table(spark, folder, "article_files"),
                         fresh_path(spark, "article-table"), fresh_path(spark, "article-table-work"))
