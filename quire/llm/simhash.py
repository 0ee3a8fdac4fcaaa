"""Near-duplicates by SimHash: fingerprints that differ in few bits are linked.

Every document becomes one 64-bit fingerprint. The bits are cut into blocks such that two
fingerprints within the radius agree in at least two blocks; fingerprints that agree in a pair of
blocks meet in a bucket and are compared there. A bucket is compared bit-sliced: bit j of all its
fingerprints forms one long integer, shifting it lines every fingerprint up with its k-th
neighbour, and carry-save counters add up the differing bits of all pairs at once.

Equal fingerprints are one node, however many documents share them. Buckets beyond a tile's size
are split into pairs of tiles, which together still compare every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.operators.components import connected_components
from quire.session import stored
from quire.llm.words import unused_name

BITS = 64
TILE = 2048
SMALL_GROUP = 64
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of the ``width``-word shingles of a UTF-8 text, repeats included, as a signed 64-bit number.

    A-Z count as lower case. Fewer words than ``width`` are one shingle; no words give 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # on bytes both treat ASCII only
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(width))))
    total, ones = len(words) - width + 1, np.zeros(BITS, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        n = min(HASHES_AT_ONCE, total - start)
        hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, n)), "<u8", n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint_documents(documents: DataFrame, width: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = np.fromiter((fingerprint(t.as_py() or b"", width) for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, fp bigint")


def _planes(values: np.ndarray) -> list[int]:
    """Bit j of all values as one long integer, for every j."""
    bits = np.unpackbits(values.view(np.uint8).reshape(len(values), 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return [int.from_bytes(row.tobytes(), "little") for row in packed]


def _within(planes: list[int], lag: int, pairs: int, radius: int) -> int:
    """Those of ``pairs`` (bit i: values i and i + lag) that differ in at most ``radius`` bits."""
    width = radius.bit_length()
    start = (1 << width) - 1 - radius  # the counters overflow at radius + 1
    counters = [pairs if start >> k & 1 else 0 for k in range(width)]
    near = pairs
    for plane in planes:
        carry = (plane ^ (plane >> lag)) & near
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        near &= ~carry
        if not near:  # every pair of the block is too far apart
            return 0
    return near


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a[i]`` and ``b[i]``; every entry of the result points at its group's least."""
    while True:
        left, right = parent[a], parent[b]
        apart = left != right
        if not apart.any():
            return parent
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def near_links(units: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all ``values`` within ``radius`` bits of each other in the same unit.

    ``units`` is sorted. Each value is linked to the least-placed one it is connected with, so there
    are fewer links than values however many pairs are near.
    """
    starts = np.flatnonzero(np.r_[True, units[1:] != units[:-1]])
    sizes = np.diff(np.r_[starts, len(units)])
    small = np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes)
    parts = [np.flatnonzero(small)] if small.any() else []
    parts += [np.arange(s, s + n) for s, n in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP])]
    found = []
    for rows in parts:
        unit, value = units[rows], values[rows]
        planes, parent = _planes(value), np.arange(len(rows))
        for lag in range(1, len(rows)):
            together = unit[lag:] == unit[:-lag]
            if not together.any():
                break
            pairs = int.from_bytes(np.packbits(together, bitorder="little").tobytes(), "little")
            near = _within(planes, lag, pairs, radius)
            if near:
                bits = np.frombuffer(near.to_bytes(len(rows) // 8 + 1, "little"), np.uint8)
                first = np.flatnonzero(np.unpackbits(bits, bitorder="little"))
                parent = _unite(parent, first, first + lag)
        moved = np.flatnonzero(parent != np.arange(len(rows)))
        found.append((value[moved], value[parent[moved]]))
    if not found:
        return values[:0], values[:0]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _bucket_keys(fp: Column, radius: int) -> Column:
    """One key for each pair of blocks. Two blocks more than the radius leave at least two equal."""
    edges = np.linspace(0, BITS, radius + 3).round().astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    return F.array(*(F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(m).cast("bigint"))) for i, m in enumerate(signed)))


def link_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fp`` within ``radius`` bits of each other."""
    keyed = fingerprints.select("fp", F.explode(_bucket_keys(F.col("fp"), radius)).alias("unit"))
    large = stored(keyed.groupBy("unit").count().filter(F.col("count") > TILE), "buckets")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    tile = F.pmod(F.xxhash64("fp"), tiles).cast("int")
    spread = F.when(F.col("count").isNull(), F.array("unit")).otherwise(F.transform(
        F.sequence(F.lit(0), tiles - 1), lambda t: F.xxhash64("unit", F.least(t, tile), F.greatest(t, tile))))
    dealt = keyed.join(large, "unit", "left").select(F.explode(spread).alias("unit"), "fp")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            units = np.r_[units, batch.column("unit").to_numpy()]
            values = np.r_[values, batch.column("fp").to_numpy()]
            if units[0] == units[-1]:
                continue
            cut = np.searchsorted(units, units[-1])  # the last unit may go on in the next batch
            yield _as_links(*near_links(units[:cut], values[:cut], radius))
            units, values = units[cut:], values[cut:]
        if len(units):
            yield _as_links(*near_links(units, values, radius))

    return dealt.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, "a bigint, b bigint")


def _as_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def group_near_duplicates(documents: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to.

    Returns ``(doc_id, fingerprint, component_id)``: 16 hexadecimal digits, and the smallest
    ``doc_id`` that can be reached over links of at most ``radius`` differing bits. Null and empty
    texts have fingerprint zero and are linked like any other; repeated rows share a group; a group
    of rows without ids has a null ``component_id``; an empty table gives an empty result.
    """
    documents = stored(fingerprint_documents(documents, width), "fingerprints")
    nodes = stored(documents.groupBy("fp").agg(F.min("doc_id").alias("first")), "nodes")
    roots = connected_components(link_fingerprints(nodes.select("fp"), radius))
    placed = (nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(least, "root").select("fp", "component_id")
    return documents.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, width: int = 3, radius: int = 3) -> DataFrame:
    """One document of each group, that with the smallest id, with its own columns.

    Rows without an id count as one document where their texts are equal.
    """
    key, turn = unused_name(documents, "key"), unused_name(documents, "turn")
    keyed = documents.withColumn(key, F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")))
    kept = (group_near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), width, radius)
            .filter("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct())
    return (keyed.join(kept, key, "left_semi")
            .withColumn(turn, F.row_number().over(Window.partitionBy(key).orderBy("text")))
            .filter(F.col(turn) == 1).drop(key, turn))
