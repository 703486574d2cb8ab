"""Watch arriving cost files for rows loaded after the snapshot period.

Late rows are counted per market and week, so that one sees where scores are
due for a refresh.  Rows delivered again are recognised as long as their load
time lies within the watermark; older rows are forgotten, so the state stays
small.  Every micro-batch stores its own counts under its number, and a batch
repeated after a stop replaces them, so a restart neither loses nor
double-counts rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carescore.plans.run_summaries import RunSummaries
from carescore.sources.schemas import SOURCE_SCHEMAS

WEEK = dt.timedelta(days=7)


def start_late_cost_watch(
    spark: SparkSession,
    landing_path: str,
    counts_path: str,
    checkpoint_path: str,
    cutoff: dt.datetime,
    watermark: str = "45 days",
    bytes_per_trigger: int = 64 << 30,
) -> StreamingQuery:
    """Take in all cost files present under landing_path, oldest first, and stop.

    A row is late if it was loaded after the cutoff, a time with a zone; weeks
    count from the cutoff.  watermark is the longest time by which the load
    times of files may be out of order.
    """
    rows = (
        spark.readStream.schema(SOURCE_SCHEMAS["cost_ntiles"].struct)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(landing_path)
    )
    # The load time is one of the compared columns, so Spark forgets a row when the watermark passes it.
    late = rows.where(F.col("loaded_at") > F.lit(cutoff)).withWatermark("loaded_at", watermark).dropDuplicates()
    offset = int(cutoff.timestamp() % WEEK.total_seconds())
    week = F.window("loaded_at", f"{WEEK.days} days", startTime=f"{offset} seconds")["start"].alias("week_start")

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("market", week).agg(F.count("*").alias("late_rows"), F.sum("episodecount").alias("late_episodes"))
        RunSummaries(spark, counts_path, "batch_id").add(batch_id, counts)

    writer = late.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_path)
    return writer.trigger(availableNow=True).start()


def late_costs(spark: SparkSession, counts_path: str) -> DataFrame:
    """Late rows and their episodes per market and week, over all batches so far."""
    counts = RunSummaries(spark, counts_path, "batch_id").read()
    return counts.groupBy("market", "week_start").agg(*[F.sum(c).alias(c) for c in ("late_rows", "late_episodes")])
