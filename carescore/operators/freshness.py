"""Which load period each pillar source covers, and whose rows arrived late."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.sources import Sources

#: Provider column of the pillar sources whose load times stand in the load log.
LOGGED_SOURCES = {
    "aoc_scores": "providerid",
    "experience_ranks": "providerid",
    "patient_experience": "_c0",
    "quality_scores": "providerid",
}


def provider_loads(src: Sources, load_log: DataFrame) -> DataFrame:
    """One row per pillar source and provider: whether the source holds it, its first and last load time.

    Cost rows carry their own load time.  The other sources' times come from
    load_log (source, providerid, loaded_at).
    """
    times = (F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load"))
    cost = src.cost_ntiles.groupBy(F.lit("cost_ntiles").alias("source"), "providerid").agg(F.lit(True).alias("held"), *times)
    held = [
        src.tables[name].select(F.lit(name).alias("source"), F.col(column).alias("providerid")).distinct()
        for name, column in LOGGED_SOURCES.items()
    ]
    held = functools.reduce(DataFrame.unionByName, held).withColumn("held", F.lit(True))
    logged = load_log.where(F.col("source").isin(*LOGGED_SOURCES)).groupBy("source", "providerid").agg(*times)
    return held.join(logged, ["source", "providerid"], "full").withColumn("held", F.coalesce("held", F.lit(False))).unionByName(cost)


def late_providers(loads: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Source and provider of rows that arrived after the cutoff."""
    return loads.where(F.col("held") & (F.col("last_load") > F.lit(cutoff))).select("source", "providerid", "last_load")


def source_freshness(loads: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """One row per pillar source: load period, providers, late and undated ones; zeros for an empty source."""
    names = loads.sparkSession.createDataFrame([(n,) for n in ("cost_ntiles", *LOGGED_SOURCES)], "source string")
    held = F.col("held") & F.col("providerid").isNotNull()
    figures = loads.groupBy("source").agg(
        F.min("first_load").alias("first_loaded_at"),
        F.max("last_load").alias("last_loaded_at"),
        F.count_if(held).alias("providers"),
        F.count_if(held & (F.col("last_load") > F.lit(cutoff))).alias("late_providers"),
        F.count_if(held & F.col("last_load").isNull()).alias("undated_providers"),
    )
    return names.join(figures, "source", "left").fillna(0, ["providers", "late_providers", "undated_providers"])
