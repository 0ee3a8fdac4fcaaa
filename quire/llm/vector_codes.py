"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on integers. Parts and entries are padded with zeros to a power of two and put
through the Walsh-Hadamard transform, which multiplies every squared distance by that power. The
squared differences are added coefficient by coefficient, smoothest first, where most of the
distance usually lies; an entry leaves as soon as its sum exceeds the distance of an entry that was
measured in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quire.session import stored

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
PAIRS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` holds the integer components of one entry."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers with commas between them."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vector: Column) -> Column:
    """True for a vector without null, infinite or undefined components."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def transform(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of order ``size``, a power of two, its columns by number of sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[:, np.argsort((np.diff(matrix, axis=0) != 0).sum(axis=0))]


def _integers(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Scaled components by row, part and place; vectors shorter than ``parts * width`` end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * float(SCALE))
    order = 1 << max(width - 1, 0).bit_length()
    if len(flat) and np.abs(flat).max() >= (2**61 / order**3) ** 0.5:
        raise OverflowError("vector components are too large for exact 64-bit distances")
    out = np.zeros((len(vectors), parts * width), np.int64)
    out[np.arange(parts * width) < lengths[:, None]] = flat
    return out.reshape(len(vectors), parts, width)


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest entry, the first of equally near ones, and the squared distance."""
    count, width = entries.shape
    order = 1 << max(width - 1, 0).bit_length()
    matrix = transform(order)[:width]  # the rows of zeros that padding adds change nothing
    x, e = rows @ matrix, entries @ matrix
    sums = (x[:, :1] - e[:, 0]) ** 2
    guess = sums.argmin(axis=1)
    most = ((x - e[guess]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= most[:, None])
    total = sums[row, entry]
    for k in range(1, order):
        total += (x[row, k] - e[entry, k]) ** 2
        near = total <= most[row]
        row, entry, total = row[near], entry[near], total[near]
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    least = np.minimum.reduceat(total, first)
    hit = np.flatnonzero(total == least[row])
    hit = hit[np.r_[True, row[hit][1:] != row[hit][:-1]]]
    return entry[hit], least // order


def assign(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers by row and part, and each row's squared distances added up."""
    codes, errors = np.zeros(rows.shape[:2], np.int64), np.zeros(len(rows), np.int64)
    step = max(1, PAIRS_AT_ONCE // max(1, entries.shape[1]))
    for start in range(0, len(rows), step):
        some = slice(start, start + step)
        for part in range(rows.shape[1]):
            codes[some, part], far = nearest_entries(rows[some, part], entries[part])
            errors[some] += far
    return codes, errors


def _refined(vectors: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay."""
    parts, count, width = entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, count, width + 1), np.int64)  # the last place counts
        for batch in batches:
            if len(batch):
                rows = _integers(batch.column("embedding"), parts, width)
                codes, _ = assign(rows, entries)
                np.add.at(sums, (np.arange(parts), codes), np.pad(rows, ((0, 0), (0, 0), (0, 1)), constant_values=1))
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(sums.ravel()[slots])], ["slot", "total"])

    sums = np.zeros(parts * count * (width + 1), np.int64)
    # as many rows as the codebooks have numbers, however many vectors there are
    for slot, total in (vectors.select("embedding").mapInArrow(run, "slot bigint, total bigint")
                        .groupBy("slot").agg(F.sum("total")).collect()):
        sums[slot] = total
    sums = sums.reshape(parts, count, width + 1)
    used = sums[..., -1:]
    return np.where(used > 0, sums[..., :-1] // np.maximum(used, 1), entries)


def _kept(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("embedding", F.col("embedding").cast("array<double>")).filter(usable(F.col("embedding")))


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks that start as the parts of the first vectors by ``vec_id`` and improve in each round.

    Unusable vectors take no part. Shorter vectors count as if they went on with zeros, also where
    the length is no multiple of ``parts``. Fewer vectors than ``entries`` give fewer entries, an
    empty table none.
    """
    kept, seen = _kept(vectors), Observation()
    first = (kept.observe(seen, F.max(F.size("embedding")).alias("length")).select("vec_id", "embedding")
             .orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow())
    width = -(-(seen.get["length"] or 0) // parts) if len(first) else 0
    start = _integers(first.column("embedding").combine_chunks(), parts, width) if len(first) else np.zeros((0, parts, 0), int)
    books = start.transpose(1, 0, 2)
    for _ in range(rounds if width else 0):
        books = _refined(kept, books)
    return Codebooks(np.ascontiguousarray(books))


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``(vec_id, label, code, error)`` of every usable vector: one byte per part, and the squared distance lost."""
    entries = codebooks.entries
    parts, _, width = entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if width:
                codes, errors = assign(_integers(batch.column("embedding"), parts, width), entries)
            else:
                codes, errors = np.zeros((len(batch), parts), int), np.zeros(len(batch), int)
            data = codes.astype(np.uint8).tobytes()
            code = pa.array([data[i:i + parts] for i in range(0, len(data), parts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), code, pa.array(errors)],
                                             ["vec_id", "label", "code", "error"])

    kept = _kept(vectors).select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding")
    return kept.mapInArrow(run, "vec_id bigint, label bigint, code binary, error bigint")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """The code of every usable vector, with the error of the vector and of all vectors of its label.

    Returns ``(vec_id, code, error, label_error, codebooks_sha256)``, the code as hexadecimal digits.
    Rows without a label count as one label; repeated rows are coded each; null vectors and those
    with null, infinite or undefined components are left out; an empty table gives an empty result.
    """
    codebooks = fit_codebooks(vectors)
    coded = stored(encode_vectors(vectors, codebooks), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"))
