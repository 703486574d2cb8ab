"""Take in care-level weights as they are handed in over time."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.operators.scoring import WEIGHT_COLUMNS, WEIGHTS_SCHEMA

LEVELS = (1, 2, 3, 4)


def checked_loads(loads: DataFrame) -> DataFrame:
    """The distinct loaded rows with `reason`, why a row is refused; NULL for a valid one."""
    weights = [F.col(c) for c in WEIGHT_COLUMNS.values()]
    absent = functools.reduce(operator.or_, [w.isNull() for w in weights])
    outside = functools.reduce(operator.or_, [~w.between(0, 1) for w in weights])
    reason = (
        F.when(F.col("level").isNull() | ~F.col("level").isin(*LEVELS), "unknown level")
        .when(absent, "a weight is absent")
        .when(outside, "a weight is outside 0 to 1")
        .when(functools.reduce(operator.add, weights) != 1, "the weights do not add up to 1")
    )
    return loads.select("level", *weights, "date").distinct().withColumn("reason", reason)


def updated_weights(checked: DataFrame) -> DataFrame:
    """The weights table after all loads: the latest valid row of each level is active, older ones are not."""
    valid = checked.where("reason is null")
    latest = valid.groupBy("level").agg(F.max("date").alias("latest"))
    return (
        valid.join(latest, "level")
        .withColumn("activeflag", F.col("date") == F.col("latest"))
        .select(*WEIGHTS_SCHEMA.fieldNames())
    )
