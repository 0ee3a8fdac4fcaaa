"""The stages in a row on the smallest sample tables."""

import os

import pytest

import corpus_pipeline


def test_stages_keep_the_columns_and_pass_on_what_they_keep(spark, small):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0 and counts[4] > 0
    tokens = corpus_pipeline.run(spark, small)
    assert tokens.count() == counts[4] and tokens.filter("n_tokens = 0").count() == 0
