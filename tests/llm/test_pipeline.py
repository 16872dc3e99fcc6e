"""The whole preparation of a corpus, over the smallest tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from portstar.llm.secret_scan import known_secrets


def test_pipeline_keeps_documents_and_removes_secrets(spark, sf001):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = corpus_pipeline.run(spark, sf001)
    assert documents.count() / 2 < rows.count() <= documents.count()
    assert rows.where(F.size("ids") == 0).count() == 0
    assert rows.select(F.explode(known_secrets(F.col("decoded")))).count() == 0
