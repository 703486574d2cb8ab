"""From raw documents to encoded training text, in five stages.

Every stage takes (spark, docs, folder) and returns the rows that go on; its
result is written before the next one starts, so a lost executor repeats part
of one stage only.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carescore.llm.byte_bpe import decode_documents, encode_documents
from carescore.llm.decontamination import benchmark_passages
from carescore.llm.line_dedup import without_repeated_lines
from carescore.llm.near_duplicates import near_duplicates
from carescore.llm.quality_rules import good_documents
from carescore.llm.queries import rank_file
from carescore.llm.stored import stored


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that stood in an earlier document."""
    return without_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def byte_bpe(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts: doc_id, n_tokens, ids (little-endian uint32) and the text as decoded from them."""
    ranks = rank_file()
    decoded = decode_documents(encode_documents(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        "ids",
        F.decode("decoded", "UTF-8").alias("text"),
    )


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("byte BPE", byte_bpe),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the result of the last one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
