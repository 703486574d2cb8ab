"""Cost pillar kept current while cost files arrive.

Cost files land in a folder over time, late loads included.  A streaming
aggregation keeps, per provider, specialty and payer group, the greatest
ntile in text order (the cost pillar of the scoring run) and the number of
rows seen.  There is no watermark: a row loaded after the snapshot period is
still counted, and the state is bounded by the number of keys.

The state of the stream is the result: `current_cost_pillars` reads it with
Spark's state data source as of the last committed micro-batch, so there is
no second copy to keep in step.  Progress and state live in the checkpoint
folder, and a batch replayed after a stop starts from the state before it: a
restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carescore.functions import text_max_int
from carescore.sources.schemas import SOURCE_SCHEMAS

COST_KEY = ("providerid", "specialtyid", "payergroup")


def cost_pillar_updates(cost_rows: DataFrame) -> DataFrame:
    """Per cost key: greatest ntile in text order (NULL if all are NULL) and the row count."""
    return cost_rows.groupBy(*COST_KEY).agg(
        text_max_int(F.col("bestcomparativentile")).alias("cost_score"),
        F.count("*").alias("cost_rows"),
    )


def start_cost_pillar_stream(
    spark: SparkSession,
    landing_path: str,
    checkpoint_path: str,
    bytes_per_trigger: int = 64 << 30,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream over landing_path (Parquet cost files, read oldest first).

    available_now=True processes every file present and stops; otherwise the
    query keeps running, polling every processing_time.  A micro-batch takes
    files of up to bytes_per_trigger together.
    """
    cost_rows = (
        spark.readStream.schema(SOURCE_SCHEMAS["cost_ntiles"].struct)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(landing_path)
    )
    writer = (
        cost_pillar_updates(cost_rows)
        .writeStream.outputMode("update")
        .format("noop")
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_cost_pillars(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """The pillar and row count of every cost key after the last committed micro-batch.

    A stream that hasn't finished a micro-batch yet has no state, which Spark reports as an error.
    """
    state = spark.read.format("statestore").load(checkpoint_path)
    # The state holds the buffers of the aggregates in their order: the greatest ntile, its text key, the count.
    ntile, _, rows = state.schema["value"].dataType.names
    return state.select(
        *(F.col("key")[name].alias(name) for name in COST_KEY),
        F.col("value")[ntile].alias("cost_score"),
        F.col("value")[rows].alias("cost_rows"),
    )
