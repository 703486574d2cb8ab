"""Office-visit score: a per-provider blend of the provider's scored categories.

Office-visit providers are put in cohorts by the care categories their
specialties reach (family medicine, behavioral health, pediatrics, or
uncategorised).  A provider's office-visit score is the mean of its best 4
(family medicine, pediatrics) or 5 (uncategorised) scored rows, or of all
of them (behavioral health), taken in that priority order, and replaces
the office-visit category with six synthetic payer-group rows.

All per-provider work is keyed by providerid.  The best-k ranking uses a
`row_number() <= k` window, which Spark executes with a partial group limit
before the shuffle, so even a provider holding a large share of the rows
sends at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carescore.config import DEFAULT_CONFIG, ScoringConfig
from carescore.functions import exact_mean
from carescore.operators.scoring import SCORED_COLUMNS
from carescore.sources import Sources

FLAGS = ("bh_flag", "fm_flag", "peds_flag", "uncat_flag")


def _flag_columns(category: str, config: ScoringConfig) -> dict:
    bh = F.when(F.col(category).isin(list(config.bh_keys)), 1).otherwise(0)
    fm = F.when(F.col(category).isin(list(config.fm_keys)), 1).otherwise(0)
    peds = F.when(F.col(category).isin(list(config.peds_keys)), 1).otherwise(0)
    uncat = F.when((bh == 0) & (fm == 0) & (peds == 0), 1).otherwise(0)
    return {"bh_flag": bh, "fm_flag": fm, "peds_flag": peds, "uncat_flag": uncat}


def _reachable_categories(providers: DataFrame, src: Sources) -> DataFrame:
    rollups = src.specialty_rollups.select("specialtyid", F.col("rollup_category_key").alias("other_rollups"))
    return providers.join(src.provider_specialties.select("providerid", "specialtyid"), "providerid", "left").join(
        rollups, "specialtyid", "left"
    )


def office_visit_cohorts(src: Sources, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each office-visit roster row x reachable category, with the four cohort flags, each distinct row once."""
    joined = _reachable_categories(src.office_visit_roster, src)
    return (
        joined.select("providerid", "visitcount", "practicezip", "specialtyid", "other_rollups")
        .withColumns(_flag_columns("other_rollups", config))
        .distinct()
    )


def provider_cohort_flags(src: Sources, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per office-visit provider; a flag is 1 if any reachable category sets it.

    The maximum ignores repeats, so the roster is not deduplicated first.
    """
    joined = _reachable_categories(src.office_visit_roster.select("providerid"), src)
    flagged = joined.withColumns(_flag_columns("other_rollups", config))
    return flagged.groupBy("providerid").agg(*[F.max(f).alias(f) for f in FLAGS])


def office_visit_candidates(category_scores: DataFrame, flags: DataFrame) -> DataFrame:
    """Every scored row, office visits and payer copies included, with the provider's flags (NULL if none).

    flags has one short row per provider, so a task hashes its share of them and sorts no scored rows.
    """
    scored = category_scores.where(F.col("scoreflag") == "Score")
    return scored.join(flags.hint("shuffle_hash"), "providerid", "left").select(*SCORED_COLUMNS, *FLAGS)


def cohort_averages(candidates: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per candidate provider: its flags and the four cohort means (NULL where the flag is not 1).

    The best-k means come from one ranking per provider and are summed in
    rank order.  The behavioral mean is a partial aggregate over all rows,
    summed as exact decimals so that it does not depend on how the rows
    are split over tasks.
    """
    scored = candidates.where(F.col("compscore").isNotNull()).select("providerid", "compscore")
    rank = F.row_number().over(Window.partitionBy("providerid").orderBy(F.col("compscore").desc()))
    best = (
        scored.withColumn("rn", rank)
        .where(F.col("rn") <= config.top_k)
        .groupBy("providerid")
        .agg(
            F.avg(F.when(F.col("rn") <= config.fm_top_k, F.col("compscore"))).alias("fm_best"),
            F.avg(F.when(F.col("rn") <= config.peds_top_k, F.col("compscore"))).alias("peds_best"),
            F.avg(F.when(F.col("rn") <= config.uncat_top_k, F.col("compscore"))).alias("uncat_best"),
        )
    )
    ismddo = F.col("ismddo")
    per_provider = candidates.groupBy("providerid").agg(
        *[F.max(f).alias(f) for f in FLAGS],
        exact_mean(F.col("compscore"), scale=18).alias("all_mean"),
        F.max(F.coalesce(ismddo, F.lit(False))).alias("md_do_true"),
        F.max(F.coalesce(~ismddo, F.lit(False))).alias("md_do_false"),
        F.max(ismddo.isNull()).alias("md_do_null"),
    )
    # The provider's ismddo values (true, false, NULL) as an array, so scores need no second pass.
    values = F.array(
        F.when(F.col("md_do_true"), F.struct(F.lit(True).alias("ismddo"))),
        F.when(F.col("md_do_false"), F.struct(F.lit(False).alias("ismddo"))),
        F.when(F.col("md_do_null"), F.struct(F.lit(None).cast("boolean").alias("ismddo"))),
    )
    return per_provider.join(best.hint("shuffle_hash"), "providerid", "left").select(
        "providerid",
        *FLAGS,
        F.filter(values, lambda v: v.isNotNull()).alias("ismddo_values"),
        F.when(F.col("fm_flag") == 1, F.col("fm_best")).alias("avgtop4fm"),
        F.when(F.col("bh_flag") == 1, F.col("all_mean")).alias("avgbhcompscore"),
        F.when(F.col("peds_flag") == 1, F.col("peds_best")).alias("avgtop4ped"),
        F.when(F.col("uncat_flag") == 1, F.col("uncat_best")).alias("avgtop5uncat"),
    )


def cohort_average(averages: DataFrame, flag: str, column: str) -> DataFrame:
    """Providers with the cohort flag set and their cohort mean."""
    return averages.where(F.col(flag) == 1).select("providerid", column)


def office_visit_scores(averages: DataFrame) -> DataFrame:
    """One row per candidate (providerid, ismddo): cohort means and the first non-NULL in priority order.

    averages is the output of cohort_averages, which lists each provider's
    ismddo values among its candidates.
    """
    return averages.select(
        "providerid",
        F.explode("ismddo_values").alias("md_do"),
        "avgtop4fm",
        "avgbhcompscore",
        "avgtop4ped",
        "avgtop5uncat",
    ).select(
        "providerid",
        F.col("md_do.ismddo").alias("ismddo"),
        "avgtop4fm",
        "avgbhcompscore",
        "avgtop4ped",
        "avgtop5uncat",
        F.coalesce("avgtop4fm", "avgbhcompscore", "avgtop4ped", "avgtop5uncat").alias("officevisitscore"),
        F.lit("").alias("payergroupnumber"),
    )


def office_visit_rows(scores: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Six synthetic office-visit rows per provider score, shaped like scored detail rows."""
    zero = F.lit(0.0)
    return scores.select(
        "providerid",
        "ismddo",
        F.lit(config.office_visit_key).alias("rollup_category_key"),
        F.lit(config.office_visit_category).alias("rollup_category"),
        F.lit("").alias("level"),
        F.explode(F.array(*[F.lit(g) for g in config.payer_groups])).alias("payergroupnumber"),
        *[zero.alias(p) for p in ("aoc_score", "relex_score", "pe_score", "cost_score", "cqm_final")],
        F.lit("Score").alias("scoreflag"),
        *[F.lit(0).alias(c) for c in SCORED_COLUMNS[SCORED_COLUMNS.index("relex_score_missing"): SCORED_COLUMNS.index("num")]],
        zero.alias("num"),
        F.col("officevisitscore").alias("compscore"),
    )
