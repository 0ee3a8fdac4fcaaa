"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; one root per component.

    In each round every node is merged into the neighbour that comes first in a random order, and
    the links are renamed accordingly; a constant share of the nodes disappears each time, whatever
    the shape of the graph. Neighbours are reduced by a minimum, which combines before the shuffle,
    so a node with very many links is no hot spot. Every round is stored, so a lost executor costs
    no more than the round it worked on.
    """
    rounds: list[DataFrame] = []
    live = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    while not live.isEmpty():
        order = F.lit(len(rounds))
        rank = F.struct(F.xxhash64("b", order), F.col("b").alias("best"))
        both = live.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                           .alias("e")).select("e.a", "e.b")
        merged = both.groupBy(F.col("a").alias("node")).agg(F.min(rank).alias("next"))
        moves = stored(merged.select("node", F.least("next", F.struct(F.xxhash64("node", order), F.col("node").alias("best")))
                                     ["best"].alias("root")), "moves")
        ends = [moves.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root")) for name in ("a", "b")]
        live = stored(live.join(ends[0], "a").join(ends[1], "b")
                      .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
                      .filter("a <> b").distinct(), "links")
        rounds.append(moves)
    if not rounds:
        return live.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        onward = later.select(F.col("node").alias("root"), F.col("root").alias("last"))
        return earlier.join(onward, "root", "left").select("node", F.coalesce("last", "root").alias("root"))

    return reduce(follow, reversed(rounds[:-1]), rounds[-1])
