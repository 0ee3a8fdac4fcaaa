"""Global order with exact positions, without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into one partition. Instead the
rows are range-partitioned and sorted in parallel, the sorted partitions are checkpointed so that
their contents are fixed, and each row's position is its index inside its partition plus the
number of rows in all earlier partitions. Only one row per partition is aggregated and
broadcast, so the broadcast is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.session import scratch_root


def with_position(df: DataFrame, *keys: str | Column, name: str = "position") -> DataFrame:
    """Add a 1-based ``position`` by ``keys`` ascending. Keys must give a total order."""
    columns = df.columns
    scratch_root(df.sparkSession)  # checkpoints need the shared scratch folder
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    index_in_part = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + index_in_part + 1).alias(name), *columns))
