"""The operators over a folder of tables: each function takes the session and the folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portstar.llm import (
    collocations,
    decontaminate,
    license_scan,
    near_duplicates,
    personal_data,
    quality_model,
    quality_rules,
    repeats,
    secret_scan,
    sentence_pieces,
    token_counts,
    vector_codes,
    web_archive,
)
from portstar.llm.text import count_kind, span_list
from portstar.session import scratch_path

CONTEXT_TOKENS = 1024
#: One id in five is kept from training, to measure the model on.
HELD_OUT_PART = 5
GOOD_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.apply_rules(_table(spark, data_dir, "documents"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    counts = [
        count_kind(F.col("identifiers"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_list(F.col("identifiers")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("known"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into web archives, read them back and describe each capture."""
    path = scratch_path(spark, "archives")
    web_archive.write_archives(_table(spark, data_dir, "pages"), path)
    captures = web_archive.read_captures(spark, path)

    def field(name: str) -> Column:
        return F.regexp_extract("metadata.fields", rf"(?m)^{name}: ([0-9-]+)", 1).try_cast("bigint")

    return captures.select(
        field("pageId").alias("page_id"),
        field("payloadBytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.regexp_extract("response.refers_to", r"^<urn:capture:([0-9-]+):", 1).try_cast("bigint").alias("refers_to"),
    )


def count_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents"), vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encode_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode(_table(spark, data_dir, "documents"), model, decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to."""
    classes = near_duplicates.find_classes(_table(spark, data_dir, "documents"))
    return classes.select("doc_id", "class_id", "class_size")


def find_benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that copy a benchmark item, with the item and the alignment score."""
    copies = decontaminate.find_copies(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return copies.select("doc_id", "item_id", "score")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from labels of four fifths of the ids."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")

    def held_out(identifier: Column) -> Column:
        return F.coalesce(F.crc32(identifier.cast("string").cast("binary")) % HELD_OUT_PART == 0, F.lit(False))

    model = quality_model.train(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = quality_model.score_documents(documents, model)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted"),
    )


def encode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector, the error summed over equal labels, and a digest of the codebooks."""
    coded = vector_codes.compress(_table(spark, data_dir, "embeddings"))
    path = f"{scratch_path(spark, 'coded-vectors')}/codes"
    coded.vectors.select("vec_id", "label", "code", "error").write.parquet(path)
    rows = spark.read.parquet(path)
    totals = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry.cast("bigint")), 2, "0")))
    numbers = ",".join(map(str, coded.codebooks.ravel().tolist()))
    return rows.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of every language."""
    return collocations.find_collocations(_table(spark, data_dir, "documents"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those in passages of earlier documents, and a digest of the rest."""
    reduced = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return reduced.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
