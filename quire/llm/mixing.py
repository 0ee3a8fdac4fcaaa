"""Mixing sources to target weights by dependent rounding.

Every source gets a share of all words. A document is then taken ``target / source size`` times:
the whole part of that number for certain, the rest with a probability. Probabilities are rounded
in pairs: words move at random from one document of a pair to the other until one of the two is
in or out for certain. Each step keeps the expected number of copies of every document and the
exact number of words, so a source misses its target by less than one document.

Pairs are folded inside small groups, and what remains of each group goes up a tree of groups, so
no task ever holds a source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.session import stored
from quire.llm.words import let, unused_name, word_count
from quire.operators.ordering import with_position

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
GROUP = 256
# Up to this many sources, their targets are broadcast to the documents; above, both are shuffled.
BROADCAST_SOURCES = 10_000


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Words each source should give: ``(source, source_size, documents, target)``.

    Sources in code point order, null last, get ``weights`` in turn and share all words by them.
    No target exceeds three times its source; what is cut off is shared among the others by
    weight, until none is above.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    ranked = with_position(totals, F.col("source").asc_nulls_last())
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("position") - 1) % len(weights)).cast("int"))
    sources = stored(ranked.select("source", "source_size", "documents", weight.alias("weight")), "sources")
    limit = F.col("source_size") * float(MOST_COPIES)
    per_weight, capped = 0.0, -1
    while True:
        above = F.col("weight") * per_weight > limit
        found = sources.agg(
            F.sum("source_size").alias("all"), F.count_if(above).alias("capped"),
            F.sum(F.when(above, limit)).alias("given"), F.sum(F.when(~above, F.col("weight"))).alias("free")).first()
        if found.capped == capped or not found.free:
            break
        capped = found.capped
        per_weight = (found["all"] - (found.given or 0.0)) / found.free
    return sources.select("source", "source_size", "documents",
                          F.least(limit, F.col("weight") * per_weight).alias("target"))


def _uniform(a: Column, b: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(a, b), 11) / float(2 ** 53)


def _pair(state: Column, b: Column) -> Column:
    """Round one of two documents: ``state`` holds the open one and the keys taken so far."""
    def rest(x: Column, share: Column, taken: Column) -> Column:
        return F.struct(x["h"].alias("h"), x["key"].alias("key"), x["size"].alias("size"),
                        share.alias("share"), taken.alias("taken"))

    def decide(m: Column) -> Column:
        a = m["a"]
        to_a = _uniform(a["h"], b["h"]) * (m["up"] + m["down"]) < m["down"]
        taken_a = F.concat(a["taken"], F.array(a["key"]))
        taken_b = F.concat(a["taken"], F.array(b["key"]))
        return (F.when(to_a & (m["room_a"] <= m["has_b"]), rest(b, b["share"] - m["up"] / b["size"], taken_a))
                .when(to_a, rest(a, a["share"] + m["up"] / a["size"], a["taken"]))
                .when(m["has_a"] <= m["room_b"], rest(b, b["share"] + m["down"] / b["size"], a["taken"]))
                .otherwise(rest(a, a["share"] - m["down"] / a["size"], taken_b)))

    has_a, room_a = state["share"] * state["size"], (1 - state["share"]) * state["size"]
    has_b, room_b = b["share"] * b["size"], (1 - b["share"]) * b["size"]
    words = F.struct(state.alias("a"), has_a.alias("has_a"), room_a.alias("room_a"), has_b.alias("has_b"),
                     room_b.alias("room_b"), F.least(room_a, has_b).alias("up"), F.least(has_a, room_b).alias("down"))
    return let(words, decide)


def _fold(open_rows: Column) -> Column:
    """Round a group's documents pair by pair, long ones first; one, mostly a short one, may stay open."""
    def run(rows: Column) -> Column:
        first = F.get(rows, 0)
        start = F.struct(first["h"].alias("h"), first["key"].alias("key"), first["size"].alias("size"),
                         first["share"].alias("share"), F.array().cast("array<bigint>").alias("taken"))
        return F.aggregate(F.slice(rows, 2, F.greatest(F.size(rows) - 1, F.lit(0))), start, _pair)

    return let(F.sort_array(open_rows), run)


def round_shares(shares: DataFrame, most: int) -> DataFrame:
    """Keys of the rows taken once more: ``shares`` has ``(source, h, key, size, share, documents)``.

    ``most`` is the largest number of rows of a source; it sets the height of the tree.
    """
    taken = None
    levels = max(1, math.ceil(math.log(max(most, 2), GROUP)))
    for level in range(1, levels + 1):
        groups = F.ceil(F.col("documents") / float(GROUP ** level))
        part = F.pmod(F.xxhash64("h", F.lit(level)), groups)
        folded = stored(
            shares.groupBy("source", part.alias("part")).agg(
                F.max("documents").alias("documents"),
                F.collect_list(F.struct((-F.col("size")).alias("order"), "h", "key", "size", "share")).alias("open"))
            .select("source", "documents", _fold(F.col("open")).alias("r")).select("source", "documents", "r.*"),
            "mix")
        now = folded.select(F.explode("taken").alias("key"))
        taken = now if taken is None else taken.unionByName(now)
        shares = folded.drop("taken")
    # what is left of each source is one document, in or out by its own share
    last = shares.filter(_uniform(F.col("h"), F.lit(0)) < F.col("share")).select("key")
    return taken.unionByName(last)


def mix_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How much of every document the mix takes.

    Returns ``(doc_id, size, source_size, target, taken, copies)``: words of the document and of
    its source, the source's target, and the words and copies taken. Null texts have no words and
    are never taken; a null source is a source of its own; rows with equal ids are rounded as
    separate documents; other columns are ignored. Equal input gives an equal mix.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    F.monotonically_increasing_id().alias("key")), "sizes")
    targets = stored(source_targets(sized, weights), "targets")
    known = targets.agg(F.count(F.lit(1)).alias("n"), F.max("documents").alias("most")).first()
    names = targets.withColumnRenamed("source", "of")
    if known.n <= BROADCAST_SOURCES:
        names = F.broadcast(names)
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (sized.join(names, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("wanted", F.when(F.col("size") > 0, wanted).otherwise(F.lit(0.0))))
    whole = F.floor("wanted")
    open_rows = rows.filter(F.col("wanted") > whole).select(
        "source", "documents", F.xxhash64(F.coalesce("doc_id", "key"), F.lit(seed)).alias("h"), "key",
        F.col("size").cast("double").alias("size"), (F.col("wanted") - whole).alias("share"))
    more = round_shares(open_rows, known.most or 0).select("key", F.lit(1).alias("more"))
    copies = whole + F.coalesce(F.col("more"), F.lit(0))
    return rows.join(more, "key", "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def take_mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns.

    Rows that share an id share the copies taken of them as evenly as they divide; rows without an
    id count as one document where their texts are equal. Null and empty texts are never taken. The
    texts are shuffled once, by a key that the numbering of rows and the join have in common.
    """
    columns = documents.columns
    key, total, rows, turn, copy = (unused_name(documents, n) for n in ("key", "total", "rows", "turn", "copy"))
    keyed = documents.withColumn(key, F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")))
    taken = mix_documents(keyed.select(F.col(key).alias("doc_id"), "source", "text"), weights, seed).groupBy(
        F.col("doc_id").alias(key)).agg(F.sum("copies").alias(total), F.count(F.lit(1)).alias(rows)).filter(F.col(total) > 0)
    own = Window.partitionBy(key).orderBy("text")
    copies = F.floor(F.col(total) / F.col(rows)) + (F.col(turn) <= F.col(total) % F.col(rows)).cast("int")
    return (keyed.withColumn(turn, F.row_number().over(own)).join(taken, key)
            .withColumn(copy, F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select(*(F.col(f"`{c}`") for c in columns)))
