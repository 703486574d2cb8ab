"""Provider roster: provider x specialty x care category, with the level of care.

The roster is the grain every pillar is attached to.  Attributes are text,
with '' for anything missing, because the scoring rules compare them as text
('' is a blank level, '485' is a category key).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.config import DEFAULT_CONFIG, ScoringConfig
from carescore.functions import text_or_blank
from carescore.operators.task_sizes import PROVIDERS_PER_TASK, tasks_for
from carescore.sources import Sources

def _as_roster_text(df: DataFrame) -> DataFrame:
    return df.select(
        "providerid",
        "ismddo",
        text_or_blank(F.col("specialtyid")).alias("specialtyid"),
        text_or_blank(F.col("specialtycode")).alias("specialtycode"),
        text_or_blank(F.col("rollup_category")).alias("rollup_category"),
        text_or_blank(F.col("rollup_category_key")).alias("rollup_category_key"),
        text_or_blank(F.col("level")).alias("level"),
    )


def _dimensions(src: Sources) -> tuple[DataFrame, DataFrame, DataFrame]:
    specialties = src.specialties.select("specialtyid", "specialtycode")
    rollups = src.specialty_rollups.select("specialtyid", "rollup_category_key", "rollup_category")
    levels = src.care_levels.select("rollup_category_key", "level")
    return specialties, rollups, levels


def care_roster(src: Sources) -> DataFrame:
    """Every physicians row x its specialties x their categories x category levels, as a bag.

    Left joins throughout: a step without a match continues as one row with
    blanks, and a NULL specialtyid matches nothing.
    """
    specialties, rollups, levels = _dimensions(src)
    joined = (
        src.physicians.select("providerid", "ismddo")
        .join(src.provider_specialties.select("providerid", "specialtyid"), "providerid", "left")
        .join(specialties, "specialtyid", "left")
        .join(rollups, "specialtyid", "left")
        .join(levels, "rollup_category_key", "left")
    )
    return _as_roster_text(joined)


def override_care_level(roster: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Providers who are not MD/DOs move to level 4 in the listed categories.

    ismddo must be false; a NULL ismddo keeps its level.
    """
    moved = (~F.col("ismddo")) & F.col("rollup_category_key").isin(list(config.level4_override_keys))
    return roster.withColumn("level", F.when(moved, F.lit(config.override_level)).otherwise(F.col("level")))


def roster_care_levels(src: Sources, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The roster with the level override applied, each distinct row once."""
    return override_care_level(care_roster(src), config).distinct()


def roster_filtered(src: Sources, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Roster rows that have both a specialty and a named care category, each once.

    Equal to filtering roster_care_levels on specialtyid != '' and
    rollup_category != '', but planned as inner joins: rows the filter would
    drop are never built.  specialties is unique on specialtyid, so its left
    join only adds the code.  Providers and their specialties are dealt out by
    providerid while rows are narrow.  The final distinct needs no shuffle then.
    """
    specialties, _, levels = _dimensions(src)
    named = src.specialty_rollups.where(
        F.col("rollup_category").isNotNull() & (F.col("rollup_category") != "")
    ).select("specialtyid", "rollup_category_key", "rollup_category")
    of_provider = src.provider_specialties.where(F.col("specialtyid").isNotNull()).select("providerid", "specialtyid")
    joined = (
        src.physicians.select("providerid", "ismddo")
        .repartition(tasks_for(src.physicians, PROVIDERS_PER_TASK), "providerid")
        .join(of_provider.hint("merge"), "providerid")
        .join(named, "specialtyid")
        .join(specialties, "specialtyid", "left")
        .join(levels, "rollup_category_key", "left")
    )
    return override_care_level(_as_roster_text(joined), config).distinct()


def sources_as_of(src: Sources, date: dt.date) -> Sources:
    """src with only the specialties and care levels in force on the date.

    A row is in force from its effective_date on.  Of a category's levels, the
    latest counts, and the greatest of several with that date.  Categories are
    few, so one aggregate finds their levels, and no join compares dates.
    """
    in_force = F.col("effective_date") <= F.lit(date)
    latest = F.max(F.struct("effective_date", "level"))
    levels = src.care_levels.where(in_force).groupBy("rollup_category_key").agg(latest.alias("latest"))
    return src.replace(
        provider_specialties=src.provider_specialties.where(in_force),
        care_levels=levels.select("rollup_category_key", "latest.level", "latest.effective_date"),
    )


def roster_as_of(src: Sources, date: dt.date, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """roster_filtered as it stood on the date.

    A category without a level in force keeps its rows with a blank level.  The
    other sources carry no dates of effect and are used whole.
    """
    return roster_filtered(sources_as_of(src, date), config)


def roster_dropouts(src: Sources, kept: DataFrame) -> DataFrame:
    """Providers of physicians that no specialty or named category reaches.

    One aggregation over provider marks: each physicians provider is listed,
    each roster_filtered provider kept; dropped = listed and not kept.
    """
    marks = src.physicians.select("providerid", F.lit(True).alias("listed"), F.lit(False).alias("kept")).unionByName(
        kept.select("providerid", F.lit(False).alias("listed"), F.lit(True).alias("kept"))
    )
    per_provider = marks.groupBy("providerid").agg(F.max("listed").alias("listed"), F.max("kept").alias("kept"))
    return per_provider.agg(
        F.count_if(F.col("listed")).alias("roster_providers"),
        F.count_if(F.col("listed") & F.col("kept")).alias("kept_providers"),
        F.count_if(F.col("listed") & ~F.col("kept")).alias("dropped_providers"),
    )
