"""Bounded samples of labelled documents for fitting the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """True for the documents of one of ``folds`` parts by id; they never serve for training."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return F.coalesce(part == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                    rows: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``rows`` labelled documents outside the held-out part.

    The ids are chosen by their hashes, so the sample is the same on every run. Rows without a
    label or an id are left out; of repeated labels of a document the largest counts.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(folds, fold))
              .orderBy(F.xxhash64("doc_id"), F.col("label").desc()).limit(rows)
              .groupBy("doc_id").agg(F.max("label").alias("label")))
    # the ids are at most ``rows`` numbers, small enough for every executor
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
