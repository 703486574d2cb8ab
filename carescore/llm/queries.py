"""The corpus operators over the tables of a data folder, one function (spark, folder) per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carescore.llm.byte_bpe import decode_documents, encode_documents
from carescore.llm.decontamination import benchmark_passages
from carescore.llm.license_scan import license_notices
from carescore.llm.line_dedup import without_repeated_lines
from carescore.llm.near_duplicates import near_duplicates
from carescore.llm.quality_rules import quality_verdicts
from carescore.llm.repeated_passages import repeated_passages
from carescore.llm.source_mix import mix_plan
from carescore.llm.token_counts import token_counts as count_tokens
from carescore.llm.token_shards import read_token_shards, write_token_shards
from carescore.plans.workspace import work_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in `folder`, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def rank_file() -> bytes:
    """The byte-level BPE vocabulary for many languages."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram reading of a BPE vocabulary.

    The model's merge order is read as piece scores, so the counts aren't those
    of its own tokenizer: 311,093 against 273,078 tokens on 300 documents.
    """
    return count_tokens(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group."""
    return near_duplicates(_documents(spark, folder))


def passages_seen_before(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stood in an earlier document."""
    return repeated_passages(_documents(spark, folder))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and check them by what is read back.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian uint32 values).
    """
    path = work_path(spark, "llm", "token-shards", unique=True)
    write_token_shards(_documents(spark, folder), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    documents = read_token_shards(spark.read.parquet(path))
    return documents.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in documents."""
    return license_notices(_documents(spark, folder))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that stood earlier."""
    return without_repeated_lines(_documents(spark, folder))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids and return digests of both."""
    ranks = rank_file()
    decoded = decode_documents(encode_documents(_documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality measures and verdict."""
    return quality_verdicts(_documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix by source weights takes from every document."""
    return mix_plan(_documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
