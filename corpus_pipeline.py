"""From raw documents to training tokens.

``STAGES`` lists the steps in order. Each is a function ``(spark, docs, folder)`` that works on all
documents its predecessor kept and returns those it keeps, with the same columns; the last returns
tokens. ``folder`` holds the tables, of which the classifier reads ``labels``. The tokenizer's file
is ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quire.llm import mixing, quality_classifier, quality_rules, sentencepiece, simhash
from quire.session import stored
from quire.sources.tables import read_table

TOKENIZER = "piece_bpe_32k.model"
SHINGLE_WORDS, MOST_BITS = 3, 3


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones, rejects."""
    model = quality_classifier.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality_classifier.keep_good_documents(docs, model)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or break a threshold."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MOST_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights."""
    return mixing.take_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, with the text they decode to."""
    vocabulary = sentencepiece.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return sentencepiece.encode_documents(docs, vocabulary)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder; each writes what the next one reads."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
