"""Published scores of successive runs, kept as one history table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carescore.plans.run_summaries import RunSummaries
from carescore.plans.tables import new_token, read_if_present

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class ScoreHistory:
    """History of published scores at `path`, a Parquet table with one partition per run added.

    A run is known by its as-of time.  Its rows are written first and then
    listed as one entry of the small table `_runs`; only listed partitions are
    read.  So a run stopped midway has no rows, and adding a run again
    replaces its own rows for readers while nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.runs = RunSummaries(spark, f"{self.path}/_runs")

    def add(self, as_of: dt.datetime, published: DataFrame) -> None:
        """Record the published scores of the run of as_of, a time with a zone."""
        entry = new_token()
        published.select(F.lit(as_of).alias("as_of"), "*").write.parquet(f"{self.path}/entry={entry}")
        self.runs.add(as_of, self.spark.createDataFrame([(entry,)], "entry string"))

    def read(self) -> DataFrame:
        """All runs' rows: as_of and the published columns.  Filter by providerid for a score over time."""
        return self.spark.read.parquet(self.path).join(self.runs.read(), "entry", "left_semi").drop("entry")

    def latest(self) -> tuple[dt.datetime, DataFrame] | None:
        """The greatest as-of time and its published rows; None in an empty history."""
        if read_if_present(self.spark, self.runs.path) is None:
            return None
        last = self.runs.read().select(F.unix_micros("as_of").alias("micros"), "entry").orderBy(F.desc("micros")).first()
        rows = self.spark.read.parquet(f"{self.path}/entry={last.entry}").drop("as_of")
        return EPOCH + dt.timedelta(microseconds=last.micros), rows
