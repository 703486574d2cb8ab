"""Pillars that count less the fewer cases stand behind them.

A value that rests on few cases says little about its provider.  It is pulled
towards the mean of its kind: with n cases, value v becomes
(n * v + k * mean) / (n + k), so k is the number of cases at which the value
and the mean weigh the same.  Absent and zero values stay as they are, because
the scoring rules treat them as missing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from carescore.config import DEFAULT_CONFIG, ScoringConfig
from carescore.functions import exact_mean
from carescore.operators.pillars import PillarTables, recoded_pe
from carescore.sources import Sources

#: Cases at which a value counts half.
HALF_WEIGHT_CASES = 30


def pulled_to_mean(value: Column, cases: Column, mean: Column, half_weight_cases: float) -> Column:
    """A positive value moved towards the mean; any other is returned unchanged."""
    cases = F.coalesce(cases, F.lit(0))
    moved = (cases * value + half_weight_cases * mean) / (cases + half_weight_cases)
    return F.when(value > 0, moved).otherwise(value)


def _mean(value: Column) -> Column:
    """Aggregate: the mean of the positive values of already distinct rows."""
    return exact_mean(F.when(value > 0, value)).alias("mean")


def reliable_pillars(
    tables: PillarTables, src: Sources, half_weight_cases: float = HALF_WEIGHT_CASES, config: ScoringConfig = DEFAULT_CONFIG
) -> PillarTables:
    """tables with experience, quality and patient experience pulled to their means.

    Experience ranks are compared within their care category, the other two
    over all providers.  Means are taken over distinct source rows.  As the
    values change, each pillar's maximum is numeric.  With
    half_weight_cases = 0 the values don't change.
    """

    def adjusted(value: Column, cases: str, mean: Column) -> Column:
        value = value.cast("double")
        return value if not half_weight_cases else pulled_to_mean(value, F.col(cases), mean, half_weight_cases)

    rank = F.col("rank_combined")
    # One row per care category, a dimension of a few hundred rows.
    category_means = src.experience_ranks.distinct().groupBy("rollup_category_key").agg(_mean(rank))
    relex = (
        src.experience_ranks.join(F.broadcast(category_means), "rollup_category_key", "left")
        .groupBy("providerid", F.col("rollup_category_key").cast("string").alias("rollup_category_key"), "rollup_category")
        .agg(F.max(adjusted(rank, "case_volume", F.col("mean"))).alias("relex_score"))
    )
    overall = recoded_pe(F.col("_c7"), config)
    pe_mean = src.patient_experience.distinct().agg(_mean(overall)).scalar()
    pe = src.patient_experience.groupBy(F.col("_c0").alias("providerid")).agg(
        F.max(adjusted(overall, "_c2", pe_mean)).alias("pe_score")
    )
    quality = F.col("avgmeasurescore")
    cqm_mean = src.quality_scores.distinct().agg(_mean(quality)).scalar()
    cqm = src.quality_scores.groupBy("providerid").agg(F.max(adjusted(quality, "measurecount", cqm_mean)).alias("cqm_final"))
    return replace(tables, relex=relex, pe=pe, cqm=cqm)
