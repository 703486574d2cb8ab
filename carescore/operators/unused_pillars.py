"""Pillar source rows that no roster row can use."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carescore.sources import Sources


def _spelling(name: Column) -> Column:
    """A category name without the case of A-Z and without outer spaces."""
    return F.trim(F.translate(name, string.ascii_uppercase, string.ascii_lowercase))


def unused_pillar_rows(roster: DataFrame, src: Sources) -> dict[str, DataFrame]:
    """Per pillar source, its rows that match no roster row at the pillar's key; a NULL matches nothing.

    The roster holds every payer group in which a provider has a cost row, so
    a cost row is used if it names a payer group and the roster holds its
    provider and specialty.  Experience rows also tell whether they would match
    with the category spelt as in the roster (misspelt).
    """
    def same(row: DataFrame, column: str, key: str) -> Column:
        return row[column].cast("string") == roster[key].cast("string")

    aoc, quality, patients = src.aoc_scores, src.quality_scores, src.patient_experience
    ranks, cost = src.experience_ranks, src.cost_ntiles
    category = same(ranks, "providerid", "providerid") & same(ranks, "rollup_category_key", "rollup_category_key")
    unused_ranks = ranks.join(roster, category & (ranks.rollup_category == roster.rollup_category), "left_anti")
    names = roster.select(
        "providerid", "rollup_category_key", _spelling(F.col("rollup_category")).alias("spelling"), F.lit(True).alias("misspelt")
    ).distinct()
    respelt = unused_ranks.withColumns(
        {"spelling": _spelling(F.col("rollup_category")), "key": F.col("rollup_category_key").cast("string")}
    ).join(names.withColumnRenamed("rollup_category_key", "key"), ["providerid", "key", "spelling"], "left")
    return {
        "aoc_scores": aoc.join(roster, aoc.providerid == roster.providerid, "left_anti"),
        "quality_scores": quality.join(roster, quality.providerid == roster.providerid, "left_anti"),
        "patient_experience": patients.join(roster, patients._c0 == roster.providerid, "left_anti"),
        "experience_ranks": respelt.select(*ranks.columns, F.coalesce("misspelt", F.lit(False)).alias("misspelt")),
        "cost_ntiles": cost.join(
            roster,
            (cost.providerid == roster.providerid) & same(cost, "specialtyid", "specialtyid") & cost.payergroup.isNotNull(),
            "left_anti",
        ),
    }


def unused_row_counts(name: str, source: DataFrame, unused: DataFrame) -> DataFrame:
    """One row: the source's rows, its unused and misspelt ones, and the providers of the unused ones."""
    provider = "_c0" if name == "patient_experience" else "providerid"
    misspelt = F.count_if("misspelt") if "misspelt" in unused.columns else F.lit(0).cast("bigint")
    figures = unused.agg(
        F.count("*").alias("unused_rows"),
        F.count_distinct(provider).alias("unused_providers"),
        misspelt.alias("misspelt_rows"),
    )
    rows = source.agg(F.count("*").alias("row_count"))
    # Two single rows side by side.
    both = rows.withColumn("source", F.lit(name)).join(figures.withColumn("source", F.lit(name)), "source")
    return both.select("source", "row_count", "unused_rows", "unused_providers", "misspelt_rows")
