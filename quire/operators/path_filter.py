"""A compact filter of paths that drops most other files where they lie.

Every path sets five bits in one block of 4,096; a file passes if its five bits are set. Twelve bits
per listed path let about one other file in 200 pass, so callers join the rows they keep to the
paths afterwards. The blocks are a table like any other: they are built by aggregation and reach the
files by a broadcast join on the block's number, all inside Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 4096
PATH_BITS = 12
MARKS = 5
MOST_BYTES = 512 * 1024 ** 2  # enough for 350 million paths; beyond that, more other files pass


def _block(path: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(path), F.lit(blocks))


def _marks(path: Column) -> list[Column]:
    """Places of the path's bits in its block: groups of 12 bits of a second hash."""
    other = F.xxhash64(path, F.lit("marks"))
    return [F.shiftrightunsigned(other, 12 * i).bitwiseAND(BLOCK_BITS - 1) for i in range(MARKS)]


def path_filter(paths: DataFrame, distinct: int) -> tuple[DataFrame, int]:
    """``(block, bits)`` for the ``path`` column of ``paths``, and the number of blocks.

    ``distinct`` estimates how many different paths there are; it sets the size, never the result.
    """
    blocks = max(1, min(-(-distinct * PATH_BITS // BLOCK_BITS), MOST_BYTES * 8 // BLOCK_BITS))
    marks = paths.select(_block(F.col("path"), blocks).alias("block"), F.explode(F.array(*_marks(F.col("path")))).alias("mark"))
    words = (marks.groupBy("block", F.shiftright("mark", 6).cast("int").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(mark & 63 as int)))").alias("bits")))
    place = F.map_from_entries(F.collect_list(F.struct("word", "bits")))  # 64 words at most
    filled = words.groupBy("block").agg(place.alias("words")).select("block", F.transform(
        F.sequence(F.lit(0), F.lit(BLOCK_BITS // 64 - 1)), lambda i: F.coalesce(F.try_element_at("words", i), F.lit(0).cast("bigint"))
    ).alias("bits"))
    return filled, blocks


def files_passing(files: DataFrame, paths: DataFrame, distinct: int) -> DataFrame:
    """The rows of ``files`` whose ``path`` is in ``paths``, and few others; no row of ``files`` is moved."""
    filled, blocks = path_filter(paths, distinct)
    filled = filled.alias("path_filter")
    bits = F.col("path_filter.bits")
    hit = _block(files["path"], blocks) == F.col("path_filter.block")
    for mark in _marks(files["path"]):
        word = F.get(bits, F.shiftright(mark, 6).cast("int"))
        hit &= F.call_function("getbit", word, mark.bitwiseAND(63).cast("int")) == 1
    return files.join(F.broadcast(filled), hit, "left_semi")
