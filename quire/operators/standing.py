"""The standing of people in a weighted co-author network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.ordering import with_position
from quire.session import stored

FOLLOW = 0.85  # share of a person's standing that goes to the co-authors
TOLERANCE = 1e-4  # largest relative error of any standing


def author_standing(pairs: DataFrame, follow: float = FOLLOW, tolerance: float = TOLERANCE) -> DataFrame:
    """``(surname, givenNames, coauthors, standing)`` for everyone in ``coauthor_pairs``.

    People hand on a share ``follow`` of their standing to their co-authors, by common articles, and
    all get an equal part of the rest. This linear system is solved by Chebyshev iteration, which
    takes about half as many joins as handing on the standings again and again. A person's
    share of all common articles bounds how far an error can spread, so the loop ends only when the
    remaining change proves every standing, small or large, to be within ``tolerance``.
    """
    ends = [F.struct(F.col(f"surname{i}").alias("surname"), F.col(f"givenNames{i}").alias("givenNames")) for i in (1, 2)]
    both = stored(pairs.select(F.explode(F.array(
        F.struct(ends[0].alias("a"), ends[1].alias("b"), "articles"),
        F.struct(ends[1].alias("a"), ends[0].alias("b"), "articles"))).alias("link")).select("link.*"), "links")
    totals = both.groupBy("a").agg(F.count(F.lit(1)).alias("coauthors"), F.sum("articles").alias("weight"))
    people = stored(with_position(totals, "a").withColumnRenamed("position", "id"), "people")
    n, total = people.agg(F.count(F.lit(1)), F.sum("weight")).first()
    if not n:
        return people.select("a.surname", "a.givenNames", "coauthors", F.lit(0.0).alias("standing"))
    ids = people.select("a", "id", "weight")
    links = stored(both.join(ids, "a").select(F.col("id").alias("source"), "b", (F.col("articles") / F.col("weight")).alias("share"))
                   .join(ids.select(F.col("a").alias("b"), F.col("id").alias("target")), "b")
                   .select("source", "target", "share"), "shares")

    even = F.lit((1 - follow) / n)
    state = people.select("id", (F.col("weight") / total).alias("part")).withColumns({"last": F.lit(0.0), "now": F.col("part")})
    factor = 1.0
    while True:
        received = (links.join(state.select(F.col("id").alias("source"), "now"), "source").groupBy(F.col("target").alias("id"))
                    .agg(F.sum(F.col("share") * F.col("now")).alias("received")))
        handed = even + follow * F.col("received")
        state = stored(state.join(received, "id").select(
            "id", "part", F.col("now").alias("last"), (F.lit(factor) * (handed - F.col("last")) + F.col("last")).alias("now"),
            (F.abs(handed - F.col("now")) / F.col("part")).alias("change"), (F.col("now") / F.col("part")).alias("level")), "standing")
        change, level = state.agg(F.max("change"), F.min("level")).first()
        if level > 0 and change / (1 - follow) <= tolerance * level:
            break
        state = state.drop("change", "level")
        factor = 1 / (1 - follow ** 2 / 2) if factor == 1.0 else 1 / (1 - follow ** 2 * factor / 4)
    return people.join(state.select("id", F.col("last").alias("standing")), "id").select(
        "a.surname", "a.givenNames", "coauthors", "standing")
