"""The corpus operators applied to a folder of tables: one ``(spark, folder)`` function each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (collocations, fingerprints, html_text, mixing, neighbours, quality_classifier, quality_rules,
                       sentencepiece, simhash, toxicity, url_filter, vector_codes, warc)
from quire.session import fresh_path
from quire.sources.tables import read_table


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to.

    The vocabulary is ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR.
    """
    vocabulary = sentencepiece.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentencepiece.encode_documents(read_table(spark, folder, "documents"), vocabulary)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when the sources are mixed at weights 5, 2 and 1."""
    return mixing.mix_documents(read_table(spark, folder, "documents"))


def fingerprint_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches of every document and of an edited copy, with their likeness."""
    return fingerprints.fingerprint_documents(read_table(spark, folder, "documents"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    return html_text.extract_main_text(read_table(spark, folder, "pages"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to web archives below the scratch folder, as read back from them."""
    return warc.archive_pages(read_table(spark, folder, "pages"), fresh_path(spark, "archives"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of every web page is allowed, by the rule list or by mined rules."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a grammar trained on the labelled ones."""
    documents = read_table(spark, folder, "documents")
    return toxicity.score_documents(documents, toxicity.fit_grammar(documents, read_table(spark, folder, "labels")))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.group_near_duplicates(read_table(spark, folder, "documents"))


def judge_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the keep-or-drop verdict of the quality rules for every document."""
    return quality_rules.judge_documents(read_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, by trees trained on the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = quality_classifier.fit_quality(documents, read_table(spark, folder, "labels"))
    return quality_classifier.score_documents(documents, model)


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most remarkably."""
    return collocations.find_collocations(read_table(spark, folder, "documents"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every vector, with what it loses."""
    return vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
