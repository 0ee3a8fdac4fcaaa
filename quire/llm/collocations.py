"""Phrases whose words stand together more often than chance has it, per language.

Frequent phrases are mined by partitions. Documents are dealt into ``SHARDS`` shards by their texts. A
phrase with enough occurrences in all has its share of them in one shard at least, so every shard is
mined completely at that lower support, and all phrases that are frequent somewhere are counted
exactly over all documents.

A shard may be larger than any task: it is mined length by length, each pass counting only phrases
whose shorter runs were frequent in the shard. Passes tell phrases apart by 61-bit hashes. Two phrases
that share one, or a crowded filter, can only add phrases to the final count, which goes by the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.session import stored

SUPPORT, LONGEST, MOST = 100, 5, 2000
SHARD_BITS = 3
SHARDS = 1 << SHARD_BITS
FILTER_BITS = 26  # 8 MB, however many phrases there are
BYTES_AT_ONCE, KEYS_AT_ONCE = 1 << 20, 1 << 19

_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _ENDS + b"\t", bytes(range(97, 123)) + b"." * len(_ENDS) + b" ")


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xC2B2AE3D27D4EB4F), (32, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


class Words:
    """The words of some texts: their bytes, the piece each stands in, and hashes of runs of them."""

    def __init__(self, texts: list[bytes], languages: np.ndarray, salts: np.ndarray):
        data = np.frombuffer(b".".join(texts).translate(_PLAIN), np.uint8)
        inner = (data != 32) & (data != 46)
        starts = np.flatnonzero(inner & ~np.r_[False, inner[:-1]])
        self.piece = np.cumsum(data == 46)[starts]
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(ends, starts, "right")
        self.language = languages[self.text]
        self.letters = data[inner]
        self.first = np.r_[np.cumsum(inner)[starts] - 1, len(self.letters)] if len(starts) else np.zeros(1, np.int64)
        place = np.arange(len(self.letters)) - np.repeat(self.first[:-1], np.diff(self.first))
        weights = _mixed(np.arange(1, place.max(initial=0) + 2, dtype=np.uint64)) | np.uint64(1)
        word = np.add.reduceat(weights[place] * (self.letters + np.uint64(1)), self.first[:-1]) if len(starts) else place
        self.hashes = [_mixed(word.astype(np.uint64) ^ salts[self.language])]

    def __len__(self) -> int:
        return len(self.piece)

    def array(self) -> pa.Array:
        return pa.BinaryArray.from_buffers(pa.binary(), len(self), [None, pa.py_buffer(self.first.astype(np.int32)),
                                                                    pa.py_buffer(self.letters)])

    def runs(self, length: int) -> np.ndarray:
        """A hash for the run of ``length`` words from every position that has so many after it; the last bits are 0."""
        while len(self.hashes) < length:
            k = len(self.hashes)
            self.hashes.append(_mixed(self.hashes[-1][:max(len(self) - k, 0)] * np.uint64(3) + self.hashes[0][k:]))
        return self.hashes[length - 1] & ~np.uint64(SHARDS - 1)

    def together(self, length: int) -> np.ndarray:
        """True where a run of ``length`` words stays within one piece."""
        return self.piece[length - 1:] == self.piece[:max(len(self) - length + 1, 0)]


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - FILTER_BITS)) ^ ((keys & np.uint64(SHARDS - 1)) << np.uint64(FILTER_BITS - SHARD_BITS))


def _known(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = _slots(keys)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _filter(keys: DataFrame) -> Broadcast:
    """A bit for every slot that one of the ``key`` falls into, on all executors; its size is fixed."""
    slot = (F.shiftrightunsigned("key", 64 - FILTER_BITS)
            .bitwiseXOR(F.shiftleft(F.col("key").bitwiseAND(SHARDS - 1), FILTER_BITS - SHARD_BITS)))
    cells = (keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bits)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[Words, np.ndarray, list[str]]]:
    """The words of the batch in runs of texts of bounded size, the texts' shards and the names of the languages."""
    from xxhash import xxh64_intdigest

    codes = batch.column("lang").dictionary_encode()
    names, language = codes.dictionary.to_pylist(), codes.indices.to_numpy()
    salts = np.array([xxh64_intdigest(n.encode()) for n in names], np.uint64)
    shard = batch.column("shard").to_numpy().astype(np.uint64)
    texts, start, size = batch.column("text"), 0, 0
    lengths = pc.binary_length(texts).to_pylist()
    for i, length in enumerate(lengths):
        size += length
        if size >= BYTES_AT_ONCE or i == len(lengths) - 1:
            some = slice(start, i + 1)
            yield Words(texts[some].to_pylist(), language[some], salts), shard[some], names
            start, size = i + 1, 0


def _frequent_in_a_shard(texts: DataFrame, lengths: range, known: Broadcast | None, support: int) -> DataFrame:
    """``key`` of the phrases of these lengths with their share of ``support`` in a shard; its last bits name the shard.

    ``known`` has the frequent phrases that are one word shorter than the first of ``lengths``.
    """
    def keys_of(words: Words, shard: np.ndarray) -> Iterator[np.ndarray]:
        if known is not None:
            short = words.runs(lengths[0] - 1)
            frequent = _known(known.value, short | shard[:len(short)])
        for length in lengths:
            keys, own = words.runs(length), words.together(length)
            if known is not None:
                for k in range(length - lengths[0] + 2):
                    own = own & frequent[k:k + len(own)]
            yield (keys | shard[:len(keys)])[own]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])

        for batch in batches:
            for words, shards, _ in _slices(batch):
                held += keys_of(words, shards[words.text])
                if sum(map(len, held)) >= KEYS_AT_ONCE:
                    yield counted()
        if held:
            yield counted()

    counts = texts.mapInArrow(run, "key bigint, count bigint").groupBy("key").agg(F.sum("count").alias("count"))
    return counts.filter(F.col("count") * SHARDS >= support).select("key")


def _count_exactly(texts: DataFrame, known: Broadcast, longest: int) -> DataFrame:
    """``(lang, words, phrase, count)`` over all texts of the phrases in the filter; no words and '' count all words."""
    def rows(names: list[str], language: np.ndarray, length: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()).take(pa.array(language)), pa.array(np.full(len(counts), length, np.int32)),
             phrases, pa.array(counts)], ["lang", "words", "phrase", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _, names in _slices(batch):
                total = np.bincount(words.language, minlength=len(names))
                yield rows(names, np.arange(len(names)), 0, pa.array([""] * len(names)), total)
                each = words.array()
                codes = each.dictionary_encode().indices.to_numpy().astype(np.int64)
                group, distinct = words.language.astype(np.int64), codes.max(initial=0) + 1
                for length in range(1, longest + 1):
                    # group tells the shorter runs apart, -1 where they are not in the filter
                    count = max(len(words) - length + 1, 0)
                    at = np.flatnonzero((group[:count] >= 0) & words.together(length) & _known(known.value, words.runs(length)))
                    if not len(at):
                        break
                    number, keys = pd.factorize(group[at] * distinct + codes[at + length - 1])
                    first = np.zeros(len(keys), np.int64)
                    first[number[::-1]] = at[::-1]
                    phrases = pc.binary_join_element_wise(*(each.take(pa.array(first + k)) for k in range(length)), b" ")
                    yield rows(names, words.language[first], length, phrases.cast(pa.string()), np.bincount(number))
                    group = np.full(len(words), -1)
                    group[at] = number

    return (texts.mapInArrow(run, "lang string, words int, phrase string, count bigint")
            .groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count")))


def count_phrases(documents: DataFrame, support: int = SUPPORT, longest: int = LONGEST) -> DataFrame:
    """``(lang, words, phrase, count)`` of all phrases of 1 to ``longest`` words that occur ``support`` times or more.

    A-Z count as lower case and no phrase reaches over a punctuation mark or line end. A row with 0
    ``words`` and an empty phrase has the number of all words of its language. Null texts count as
    empty, null languages as ``und``; repeated rows count each; an empty table gives no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                             F.pmod(F.xxhash64("text"), F.lit(SHARDS)).alias("shard"))
    found, known = [], None
    for start in range(1, longest + 1, 2):
        lengths = range(start, min(start + 2, longest + 1))
        found.append(stored(_frequent_in_a_shard(texts, lengths, known, support), "shard-phrases"))
        known = _filter(found[-1])
    anywhere = reduce(DataFrame.union, found).select(F.col("key").bitwiseAND(-SHARDS).alias("key")).distinct()
    counts = _count_exactly(texts, _filter(anywhere), longest)
    return stored(counts.filter((F.col("words") == 0) | (F.col("count") >= support)), "phrases")


def _scored(counts: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its score at the cut where it is lowest.

    A phrase of ``a`` occurrences, cut into parts of ``l`` and ``r`` occurrences among ``n`` words, scores
    1000 a n / (l r), rounded down. The products have up to 38 digits, so they are decimals.
    """
    phrases = counts.filter("words > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    parts = counts.filter("words > 0")
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r"))
    totals = counts.filter("words = 0").select("lang", F.col("count").alias("n"))
    cut = (phrases.withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
           .withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
           .join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang"))
    long = {name: F.col(name).cast("decimal(19,0)") for name in ("count", "n", "l", "r")}
    cut = (cut.withColumn("above", long["count"] * long["n"] * 1000).withColumn("below", long["l"] * long["r"])
           .withColumn("score", F.expr("above div below")))
    return (cut.groupBy("lang", "phrase", "words", F.col("count").alias("a"), "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
            .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score"))


def find_collocations(documents: DataFrame, support: int = SUPPORT, longest: int = LONGEST, most: int = MOST) -> DataFrame:
    """The ``most`` phrases of each language that chance explains worst, best first.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``, see ``_scored``. A phrase is left out if a longer
    frequent one contains it and occurs as often. Ties go to the more frequent phrase, then to the first
    in byte order. See ``count_phrases`` for what counts as a phrase, and for null, empty and repeated rows.
    """
    counts = count_phrases(documents, support, longest)
    # a longer phrase around one with a word more occurs no more often than that one
    inside = (counts.filter("words > 2").withColumn("phrase", F.explode(F.expr(
        "array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")))
        .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase"))
    return (_scored(counts).join(inside, ["lang", "phrase"], "left").filter("longer is null or longer < a")
            .withColumn("rank", rank).filter(F.col("rank") <= most)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
