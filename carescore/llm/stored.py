"""Intermediate tables written to the cluster's shared folder, so that a lost executor repeats one step only."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carescore.plans.workspace import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to a new folder below the shared one and return it as read back."""
    path = work_path(df.sparkSession, "llm", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
