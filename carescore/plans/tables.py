"""The tables of a resumable run: every write is a new version, readers see the latest committed one.

A table folder holds one partition folder per version (`version=...`) and a
commit log (`_commits`, one row per committed version), so any Parquet reader
can open it and pick a version.  A version is committed by
appending its row to the log after its data was written, so a write cut
off midway leaves a version nobody reads, and a new write replaces the
table for readers without removing anything.  A commit can carry a tag
(the run generation that wrote it) so that readers can ask for the latest
version of one generation.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_token() -> str:
    """A version name; zero-padded time first, so the greatest name is the latest."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at path, or None when there is no such path."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class CommitLog:
    """An append-only Parquet log of (version, tag) rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self, tag: str | None = None) -> str | None:
        """The greatest committed version, of one tag when given; None when there is none."""
        log = read_if_present(self.spark, self.path)
        if log is None:
            return None
        if tag is not None:
            log = log.where(F.col("tag") == tag)
        return log.agg(F.max("version")).first()[0]

    def append(self, version: str, tag: str = "") -> None:
        row = self.spark.createDataFrame([(version, tag)], "version string, tag string")
        row.coalesce(1).write.mode("append").parquet(self.path)


class VersionedTable:
    """A Parquet table at `path` written as committed versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = CommitLog(spark, f"{self.path}/_commits")

    def read(self, tag: str | None = None) -> DataFrame | None:
        """The latest committed version (of one tag when given), or None."""
        version = self.log.latest(tag)
        return None if version is None else self.read_version(version)

    def read_version(self, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/version={version}")

    def write(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Write df as a new version, commit it, and return the committed data as read back."""
        version = new_token()
        df.write.mode("errorifexists").parquet(f"{self.path}/version={version}")
        self.log.append(version, tag)
        return self.read_version(version)
