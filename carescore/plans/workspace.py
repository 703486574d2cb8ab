"""Shared working folder of a session, taken from `spark.checkpoint.dir`.

Written stages must live on storage every executor and the driver can
reach, which is what the cluster names as its checkpoint folder.  Where it
names none, the warehouse folder serves, which they share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, or its warehouse folder when it names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder; unique=True appends a fresh id."""
    pieces = [shared_folder(spark), "carescore", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write df to a new Parquet folder and return it as read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
