"""A positional word index over text files, and lookups that read only a small part of it."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.columns import TOKEN_PATTERN
from quire.session import check_output
from quire.sources.sinks import write_parquet

INDEX_BLOCK_SIZE = 8 * 1024 * 1024  # a lookup reads whole row groups, so they are small


def word_positions(files: DataFrame) -> DataFrame:
    """``(word, path, positions)``: where each word stands among the tokens of each file, from 1."""
    tokens = F.regexp_extract_all("content", F.lit(TOKEN_PATTERN), F.lit(0))
    places = files.select("path", F.posexplode(tokens).alias("pos", "word"))
    return places.groupBy("word", "path").agg(F.sort_array(F.collect_list(F.col("pos") + 1)).alias("positions"))


def write_index(files: DataFrame, out: str, mode: str = "errorifexists") -> DataFrame:
    """Write the index of ``files`` sorted by word and return it as read back.

    Each file of the index covers a range of words and a word met in very many files spans several,
    so that the word ranges that Parquet keeps per row group rule out all but a few of them.
    """
    check_output(files.sparkSession, out, mode)
    ordered = word_positions(files).repartitionByRange("word", "path").sortWithinPartitions("word", "path")
    write_parquet(ordered, out, mode, block_size=INDEX_BLOCK_SIZE)
    return files.sparkSession.read.schema("word string, path string, positions array<int>").parquet(out)


def _moved_back(offset: int) -> F.Column:
    return F.transform("positions", lambda p: p - offset)


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """``(path, positions)`` of every place where the words of ``phrase`` follow one another.

    Reads the index rows of these words alone. A place is the position of the first word; a phrase
    without words is found nowhere.
    """
    words = re.findall(TOKEN_PATTERN, phrase)
    if not words:
        return index.select("path", "positions").limit(0)
    offsets: dict[str, list[int]] = {}
    for offset, word in enumerate(words):
        offsets.setdefault(word, []).append(offset)
    starts = F.lit(None).cast("array<array<int>>")
    for word, places in offsets.items():
        begun = F.array(*[_moved_back(offset) for offset in places])
        starts = F.when(F.col("word") == word, begun).otherwise(starts)
    held = index.filter(F.col("word").isin(*offsets)).select("path", F.explode(starts).alias("starts"))
    lists = held.groupBy("path").agg(F.collect_list("starts").alias("lists")).filter(F.size("lists") == len(words))
    common = F.reduce(F.slice("lists", 2, len(words)), F.col("lists")[0], F.array_intersect)
    return lists.select("path", F.sort_array(common).alias("positions")).filter("size(positions) > 0")
