"""A SparkSession configured for scoring runs.

The settings are the ones the jobs are planned around: adaptive execution
(partition coalescing and skew-join splitting at runtime), UTC timestamps
for the cost load times, and a RocksDB state store for the cost stream,
whose state grows with the number of cost keys.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def scoring_session(app_name: str = "carescore", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with RECOMMENDED_CONF, overridden by conf.

    The cluster's spark.checkpoint.dir names the shared folder for written
    stages; it is not set here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
