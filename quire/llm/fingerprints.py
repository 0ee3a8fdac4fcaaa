"""Document fingerprints: threshold-scaled sketches of a text's five-word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Its size follows the
document, so a short document can be compared with a much longer one that contains it, and the
sketch of a union is the union of the sketches.

Everything is Spark expressions. Comparing each document with its neighbour in id order takes one
shuffle of the texts: ids are cut into ranges, and the row at each cut goes to both sides of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.llm.words import let, word_array

SHINGLE_WORDS = 5
HASH_BITS = 31
FRACTION = 0.25
RANGES_PER_PARTITION = 8


def sketch(text: Column, fraction: float = FRACTION) -> Column:
    """Sorted distinct shingle hashes below ``fraction`` of the hash range, as ``array<int>``.

    A text of fewer than five words is one shingle. A text whose hashes all lie above the
    threshold keeps its smallest one, so only a text without words has an empty sketch. Such a hash
    tells equal texts, but not whether a longer text contains this one: at a fraction of a quarter,
    containment holds from about 20 words on (one text in 100 of that length has no hash below).
    """
    limit = int(fraction * 2 ** HASH_BITS)

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
        # a word beyond the end is null, which leaves a hash as it is
        shingles = F.transform(starts, lambda i: F.shiftrightunsigned(
            F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))), 64 - HASH_BITS).cast("int"))
        return let(shingles, lambda h: let(F.filter(h, lambda x: x < limit), lambda low: F.when(
            F.size(low) > 0, F.sort_array(F.array_distinct(low))).otherwise(F.array(F.array_min(h)))))

    return let(word_array(text), lambda w: F.when(F.size(w) > 0, hashed(w)).otherwise(F.array().cast("array<int>")))


def merge(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The sketch of all shingles of two texts, from their sketches of the same ``fraction``."""
    limit = int(fraction * 2 ** HASH_BITS)
    return let(F.sort_array(F.array_union(a, b)), lambda both: F.when(
        F.get(both, F.lit(0)) < limit, F.filter(both, lambda x: x < limit)).otherwise(F.slice(both, 1, 1)))


def containment(a: Column, b: Column) -> Column:
    """Share (0 to 1) of the smaller sketch that the other one holds; two empty ones are alike."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise(
        (F.size(a) == F.size(b)).cast("double"))


def as_text(sketched: Column) -> Column:
    """A sketch as one string: its hashes in ascending order, separated by spaces."""
    return F.array_join(sketched.cast("array<string>"), " ")


def _cuts(documents: DataFrame, ranges: int) -> list[int]:
    """At most ``ranges`` ids of the table that cut it into even ranges; the last is the largest id."""
    shares = [(k + 1) / ranges for k in range(ranges)]
    found = documents.agg(F.percentile_approx("doc_id", shares, 20 * ranges).alias("cuts"),
                          F.max("doc_id").alias("top")).first()
    return sorted({*(found.cuts or []), found.top} - {None})


def _range_of(value: Column, cuts: list[int]) -> Column:
    """Index of the first cut that is not below ``value``, by binary search."""
    bounds = F.lit(cuts).cast("array<bigint>")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(len(cuts).bit_length())),
        F.struct(F.lit(0).alias("low"), F.lit(len(cuts) - 1).alias("high")),
        lambda s, _: let(F.shiftright(s["low"] + s["high"], 1), lambda mid: F.when(
            F.get(bounds, mid) < value, F.struct(F.least(mid + 1, s["high"]).alias("low"), s["high"].alias("high"))
        ).otherwise(F.struct(s["low"].alias("low"), mid.alias("high")))),
        lambda s: s["low"])


def with_next(documents: DataFrame, columns: list[str], names: list[str]) -> DataFrame:
    """Add ``columns`` of the next row by descending ``doc_id`` under ``names``.

    The row after the last is the first. Rows without an id come last; rows with equal ids are
    ordered by ``tie``, so equal input gives equal neighbours.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = _cuts(documents.select("doc_id"), RANGES_PER_PARTITION * partitions)
    if cuts:
        own = F.coalesce(_range_of(F.col("doc_id"), cuts), F.lit(0))
        # the row at a cut is also the one that follows the range above it
        places = let(own, lambda k: F.when(
            F.col("doc_id") == F.get(F.lit(cuts).cast("array<bigint>"), k),
            F.array(F.struct(k.alias("range"), F.lit(0).alias("copy")),
                    F.struct(((k + 1) % len(cuts)).alias("range"), F.lit(1).alias("copy")))
        ).otherwise(F.array(F.struct(k.alias("range"), F.lit(0).alias("copy")))))
    else:
        places = F.array(F.struct(F.lit(0).alias("range"), F.lit(0).alias("copy")))
    order = Window.partitionBy("range").orderBy("copy", F.col("doc_id").desc_nulls_last(), "tie")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = [F.lead(c).over(order) if cuts else F.coalesce(F.lead(c).over(order), F.first(c).over(whole))
                 for c in columns]
    return (documents.select("*", F.inline(places))
            .select("*", *(c.alias(name) for c, name in zip(following, names)))
            .filter("copy = 0").drop("range", "copy"))


def fingerprint_documents(documents: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare neighbours.

    The edited copy's second half (rounded down, in code points) is the beginning of the next
    document's text by descending id. ``near_edited`` and ``near_next`` are the containment of the
    document's sketch with the edited copy's and with the next document's. Null texts count as
    empty; rows with equal ids are each compared with the row that follows; columns other than
    ``doc_id`` and ``text`` are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("tie"),
                            sketch(text, fraction).alias("sketch"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    compared = with_next(rows, ["text", "sketch"], ["next_text", "next_sketch"]).select(
        "doc_id", n.cast("bigint").alias("n_chars"), "sketch", "next_sketch",
        F.inline(F.array(let(edited, lambda e: F.struct(
            F.sha2(e, 256).alias("edited_sha256"), sketch(e, fraction).alias("edited"))))))
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited")).alias("near_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
