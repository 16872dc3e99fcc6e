"""From raw documents to token ids: the preparation of a training corpus, stage by stage.

Each stage takes what the one before it kept, written as Parquet to the shared
folder, so a stage that fails is repeated alone and no plan grows across stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from portstar.llm import decontaminate, near_duplicates, personal_data, quality_rules, secret_scan, sentence_pieces
from portstar.session import scratch_path


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.drop_rejected(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and known secrets replaced by their kind."""
    return personal_data.sanitise(docs, first=secret_scan.without_known_secrets)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encode(docs, model, decoded=True)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_copy),
    ("benchmark", drop_benchmark_copies),
    ("personal_data", hide_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
