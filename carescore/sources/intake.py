"""Input check of a run: size, repeats and key nulls of every source.

Reading goes through read_source, so a source that lacks a used column or
carries it with another type fails the check instead of producing a row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carescore.sources.readers import read_source, source_paths
from carescore.sources.schemas import SCORING_SOURCES, SOURCE_SCHEMAS

PROFILED_SOURCES: tuple[str, ...] = (*SCORING_SOURCES, "quality_domain_details")


def profile_source(name: str, df: DataFrame) -> DataFrame:
    """One row: row_count, distinct_rows (NULLs equal), key_null_rows, distinct_keys (non-NULL).

    Rows are compared by a 128-bit digest, so that long texts aren't shuffled.
    """
    # xxhash64 passes over NULLs, so which columns are NULL goes in as well.
    content = [*df.columns, *(F.col(c).isNull() for c in df.columns)]
    digests = [F.xxhash64(F.lit(half), *content).alias(f"digest_{half}") for half in (1, 2)]
    key = F.col("key")
    rows = df.select(F.col(SOURCE_SCHEMAS[name].key).alias("key"), *digests)
    copies = rows.groupBy("key", "digest_1", "digest_2").agg(F.count("*").alias("copies"))
    return copies.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(key.isNull(), F.col("copies"))), F.lit(0)).alias("key_null_rows"),
        F.count_distinct(key).alias("distinct_keys"),
    ).select(F.lit(name).alias("source"), "*")


def source_intake_profile(spark: SparkSession, source_dir: str, names: Iterable[str] = PROFILED_SOURCES) -> DataFrame:
    """Profile of each named source under source_dir; fails on a missing or mistyped used column."""
    paths = source_paths(source_dir, names)
    frames = [profile_source(name, read_source(spark, name, path)) for name, path in paths.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
