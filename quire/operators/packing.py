"""Packing many small files into few large containers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.operators.documents import measure_listing
from quire.operators.ordering import with_position
from quire.session import check_output, stored

HALF_CONTAINER = 64 * 1024 ** 2
CONTAINERS_AT_MOST = 16  # that a task writes on average, where there are more than cores


def assign_containers(files: DataFrame, half: int = HALF_CONTAINER) -> DataFrame:
    """``(path, container)`` for files with ``path`` and ``length``; contents are not read.

    In path order, a container holds the files that begin within ``half`` bytes, so none exceeds
    twice that. Larger files get a container each. The running total is taken per sorted partition
    and shifted by the totals of the partitions before it.
    """
    small = files.filter(F.col("length") <= half).select("path", "length")
    ordered = stored(small.repartitionByRange("path").select("*", F.spark_partition_id().alias("part")), "packing")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("part").agg(F.sum("length").alias("bytes")).select(  # one row per partition
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("part").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("length").over(inside), F.lit(0))
    packed = ordered.join(F.broadcast(totals), "part").select("path", F.floor(start / half).alias("container"))
    last = packed.agg(F.max("container")).first()[0]
    large = with_position(files.filter(F.col("length") > half).select("path"), "path").select(
        "path", (F.col("position") + (-1 if last is None else last)).alias("container"))
    return packed.unionByName(large)


def pack_files(files: DataFrame, out: str, mode: str = "errorifexists", half: int = HALF_CONTAINER) -> DataFrame:
    """Write ``files`` (``path``, ``length``, ``content`` as bytes) into containers below ``out``.

    Every container is one Parquet file with the path and exact bytes of its members. Returns the
    containers as read back: ``(container, path, content)``.
    """
    spark = files.sparkSession
    check_output(spark, out, mode)
    places = stored(assign_containers(files, half), "containers")
    # where the places are few enough to broadcast, the bytes are moved once, to their containers
    joined = files.select("path", "content").join(
        F.broadcast(places) if measure_listing(places)[0] else places, "path")
    containers = (places.agg(F.max("container")).first()[0] or 0) + 1
    tasks = max(min(containers, spark.sparkContext.defaultParallelism), -(-containers // CONTAINERS_AT_MOST))
    (joined.repartition(tasks, "container").write.partitionBy("container")
     .mode("overwrite" if mode == "overwrite" else "errorifexists").parquet(out))
    return spark.read.schema("path string, content binary, container bigint").parquet(out).select("container", "path", "content")
