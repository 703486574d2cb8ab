"""The five pillars: reduce each source to its lookup key, then attach them.

Grain of the collapse: provider, ismddo, category key and name,
level and payer group.  Only the cost pillar differs between payer groups, so
the work is done on one row per care category, which lists its payer groups
with their costs; rows per payer group are made from it last, without a
shuffle.  Each pillar's maximum over a group only depends on
the pillar's own lookup key, so every source is first reduced to one value
per key (a partial aggregate, combined map-side), and the reduced tables are
joined to the roster.  This replaces a join of all five raw sources followed
by a dedup, whose size is the product of the matches.

Pillars stay typed here (INT, DECIMAL) with NULL for absent; text is only
produced for the stage views that show it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carescore.config import DEFAULT_CONFIG, ScoringConfig
from carescore.functions import decimal_text_key, pillar_array_max, pillar_max, text_max_int, text_or_blank
from carescore.operators.task_sizes import PROVIDERS_PER_TASK, tasks_for
from carescore.sources import Sources

GRAIN = ("providerid", "ismddo", "rollup_category_key", "rollup_category", "level", "payergroupnumber")
CATEGORY_GRAIN = GRAIN[:-1]
PILLARS = ("aoc_score", "relex_score", "pe_score", "cost_score", "cqm_final")
TEXT_PILLARS = ("relex_score", "pe_score", "cost_score", "cqm_final")


def recoded_pe(score: Column, config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """Patient-experience score with the placeholder value read as the default."""
    return F.when(score == config.pe_recode_from, F.lit(config.pe_recode_to)).otherwise(score)


def rounded_aoc(score: Column, config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """AOC domain score rounded to 2 decimals, halves away from zero; the default when NULL."""
    return F.coalesce(F.round(score, 2), _aoc_default(config))


def _aoc_default(config: ScoringConfig) -> Column:
    return F.lit(config.aoc_default).cast("decimal(17,2)")


def cqm_max(value: Column, text_order: bool) -> Column:
    """Maximum quality score, by its six-decimal text or numerically."""
    return F.max_by(value, decimal_text_key(value)) if text_order else F.max(value)


@dataclass(frozen=True)
class PillarTables:
    """Each pillar reduced to one value per lookup key."""

    cost: DataFrame   # providerid, payergroup (raw), cost_scores: specialtyid (text) -> cost_score
    aoc: DataFrame    # providerid, aoc_score
    relex: DataFrame  # providerid, rollup_category_key (text), rollup_category, relex_score
    pe: DataFrame     # providerid, pe_score
    cqm: DataFrame    # providerid, cqm_final


def cost_by_key(cost_ntiles: DataFrame, text_order: bool = True) -> DataFrame:
    """Greatest ntile per provider, specialty and payer group (raw payer text, NULL a group)."""
    return (
        cost_ntiles.groupBy("providerid", "specialtyid", "payergroup")
        .agg(pillar_max(F.col("bestcomparativentile"), text_order).alias("cost_score"))
        .select("providerid", F.col("specialtyid").cast("string").alias("specialtyid"), "payergroup", "cost_score")
    )


def cost_by_payer(cost_ntiles: DataFrame, tasks: int, text_order: bool = True) -> DataFrame:
    """One row per provider and payer group with any cost row, mapping each specialty to its greatest ntile.

    The row says that the provider has the payer group, and the map holds its
    cost pillars, so one pass over the cost table serves both.  A map has at
    most one entry per specialty.  A NULL payer group is a group of its own,
    in which no cost pillar is found.

    Reduced rows are dealt out by provider to so many tasks, where all that follows needs them.
    """
    return _by_payer(cost_by_key(cost_ntiles, text_order), tasks)


def _by_payer(cost_keys: DataFrame, tasks: int) -> DataFrame:
    found = F.col("specialtyid").isNotNull() & F.col("payergroup").isNotNull()
    entries = F.collect_list(F.when(found, F.struct("specialtyid", "cost_score")))
    return (
        cost_keys.repartition(tasks, "providerid")
        .groupBy("providerid", "payergroup")
        .agg(F.map_from_entries(entries).alias("cost_scores"))
    )


def cost_by_provider(cost: DataFrame) -> DataFrame:
    """cost_by_payer as one row per provider: its named payer groups with their maps, and whether it has a NULL one."""
    named = F.when(F.col("payergroup").isNotNull(), F.struct("payergroup", "cost_scores"))
    return cost.groupBy("providerid").agg(
        F.collect_list(named).alias("payers"), F.max(F.col("payergroup").isNull()).alias("payerless")
    )


def pillar_tables(src: Sources, config: ScoringConfig = DEFAULT_CONFIG, cost_ntiles: DataFrame | None = None) -> PillarTables:
    """Reduce the five pillar sources to their lookup keys.

    cost_ntiles may be passed to score against a filtered cost snapshot.
    """
    text_order = config.text_order_max
    tasks = tasks_for(src.physicians, PROVIDERS_PER_TASK)
    cost = cost_by_payer(src.cost_ntiles if cost_ntiles is None else cost_ntiles, tasks, text_order)
    aoc = src.aoc_scores.groupBy("providerid").agg(F.max(rounded_aoc(F.col("domainscore"), config)).alias("aoc_score"))
    relex = src.experience_ranks.repartition(tasks, "providerid").groupBy(
        "providerid",
        F.col("rollup_category_key").cast("string").alias("rollup_category_key"),
        "rollup_category",
    ).agg(pillar_max(F.col("rank_combined"), text_order).alias("relex_score"))
    pe = (
        src.patient_experience.select(F.col("_c0").alias("providerid"), recoded_pe(F.col("_c7"), config).alias("pe"))
        .groupBy("providerid")
        .agg(pillar_max(F.col("pe"), text_order).alias("pe_score"))
    )
    cqm = src.quality_scores.groupBy("providerid").agg(cqm_max(F.col("avgmeasurescore"), text_order).alias("cqm_final"))
    return PillarTables(cost, aoc, relex, pe, cqm)


def _payer_costs(greatest: Callable[[Column], Column], cost_type: str = "int") -> Column:
    """The payer groups of a row of cost_by_provider, '' for a missing one, each once with its greatest cost.

    greatest takes the costs found for the row's specialties.
    """

    def greatest_cost(payer: Column) -> Column:
        return greatest(F.transform("specialties", lambda specialty: payer["cost_scores"][specialty]))

    named = F.transform(
        "payers", lambda p: F.struct(p["payergroup"].alias("payergroupnumber"), greatest_cost(p).alias("cost_score"))
    )
    # A missing payer group has no cost and joins the blank one, which can have some.
    blank = F.array(F.struct(F.lit("").alias("payergroupnumber"), F.lit(None).cast(cost_type).alias("cost_score")))
    has_blank = F.exists("payers", lambda p: p["payergroup"] == "")
    return F.when(F.col("payerless") & ~has_blank, F.concat(named, blank)).otherwise(F.coalesce(named, blank))


def _with_pillars(roster: DataFrame, relex: DataFrame, *by_provider: DataFrame) -> DataFrame:
    """One row per care category of a provider, with its specialties and its rows of reduced pillar tables.

    Experience comes first, while rows are still narrow: large tables are
    sorted for that join, and the order by provider lets results compress well.
    The other tables have one row per provider.  A task hashes its share of
    them, so rows that grow wider with every join are not sorted again.
    """
    categories = roster.groupBy(*CATEGORY_GRAIN).agg(F.collect_set("specialtyid").alias("specialties"))
    joined = categories.join(relex, ["providerid", "rollup_category_key", "rollup_category"], "left")
    for table in by_provider:
        joined = joined.join(table.hint("shuffle_hash"), "providerid", "left")
    return joined


def category_pillars(roster: DataFrame, tables: PillarTables, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per provider and care category: its pillars (typed, NULL when absent) and payer_costs.

    payer_costs lists each payer group of the provider once, '' for a missing
    one, with the greatest cost over the specialties that reach the category.
    """
    by_provider = (tables.aoc, tables.pe, tables.cqm, cost_by_provider(tables.cost))
    return _with_pillars(roster, tables.relex, *by_provider).select(
        *CATEGORY_GRAIN,
        F.coalesce(F.col("aoc_score"), _aoc_default(config)).alias("aoc_score"),
        "relex_score",
        "pe_score",
        "cqm_final",
        _payer_costs(lambda costs: pillar_array_max(costs, config.text_order_max)).alias("payer_costs"),
    )


def collapse_pillars(categories: DataFrame) -> DataFrame:
    """One row per collapse grain with each pillar's maximum, from the output of category_pillars."""
    return categories.select("*", F.inline("payer_costs")).select(*GRAIN, *PILLARS)


def attach_payer_groups(roster: DataFrame, cost: DataFrame) -> DataFrame:
    """Each roster row once per payer group of the provider; NULL payer when it has no cost rows."""
    return roster.join(cost, "providerid", "left")


def pillar_lookup(roster_payers: DataFrame, src: Sources, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every distinct combination of a roster row with its matches in each pillar source.

    This is the uncollapsed stage, kept for inspection.  Each source is
    projected to its key and value text and deduplicated before the join,
    which leaves the distinct result unchanged and keeps the fan-out to the
    number of distinct values.
    """
    aoc = src.aoc_scores.select("providerid", rounded_aoc(F.col("domainscore"), config).alias("aoc_score")).distinct()
    relex = src.experience_ranks.select(
        "providerid",
        F.col("rollup_category_key").cast("string").alias("rollup_category_key"),
        "rollup_category",
        text_or_blank(F.col("rank_combined")).alias("relex_score"),
    ).distinct()
    pe = src.patient_experience.select(
        F.col("_c0").alias("providerid"), text_or_blank(recoded_pe(F.col("_c7"), config)).alias("pe_score")
    ).distinct()
    cost = src.cost_ntiles.select(
        "providerid",
        F.col("specialtyid").cast("string").alias("specialtyid"),
        "payergroup",
        text_or_blank(F.col("bestcomparativentile")).alias("cost_score"),
    ).distinct()
    cqm = src.quality_scores.select("providerid", text_or_blank(F.col("avgmeasurescore")).alias("cqm_final")).distinct()
    joined = (
        roster_payers.drop("specialtycode", "cost_scores")
        .join(aoc, "providerid", "left")
        .join(relex, ["providerid", "rollup_category_key", "rollup_category"], "left")
        .join(pe, "providerid", "left")
        .join(cost, ["providerid", "specialtyid", "payergroup"], "left")
        .join(cqm, "providerid", "left")
    )
    return joined.select(
        "providerid",
        "ismddo",
        "specialtyid",
        "rollup_category_key",
        "rollup_category",
        "level",
        F.coalesce(F.col("payergroup"), F.lit("")).alias("payergroupnumber"),
        F.coalesce(F.col("aoc_score"), _aoc_default(config)).cast("double").alias("aoc_score"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXT_PILLARS],
    ).distinct()


def as_text_pillars(collapsed: DataFrame) -> DataFrame:
    """The collapse with pillars spelled as text ('' when absent) and AOC as a double."""
    return collapsed.select(
        *GRAIN,
        F.col("aoc_score").cast("double").alias("aoc_score"),
        *[text_or_blank(F.col(c)).alias(c) for c in TEXT_PILLARS],
    )


def text_max_divergence(roster: DataFrame, src: Sources, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Groups and pillars whose text-order maximum differs from the numeric maximum.

    Both maxima are computed per pillar lookup key; absent values are ignored.
    Cost varies by specialty, so its maxima are taken per cost key and then
    over the specialties of each care category.  As in the collapse, the work is
    done on one row per care category; only groups that differ get rows of their own.
    """

    def both(text_max: Column, numeric_max: Column) -> Column:
        return F.struct(text_max.alias("text_max"), numeric_max.alias("numeric_max"))

    def maxima(df: DataFrame, keys: list, value: str, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(both(text_max_int(F.col(value)), F.max(value)).alias(name))

    def differs(pillar: str) -> Column:
        return F.col(pillar)["text_max"] != F.col(pillar)["numeric_max"]

    tasks = tasks_for(src.physicians, PROVIDERS_PER_TASK)
    specialty = F.col("specialtyid").cast("string").alias("specialtyid")
    cost = maxima(src.cost_ntiles, ["providerid", specialty, "payergroup"], "bestcomparativentile", "cost_score")
    category_key = F.col("rollup_category_key").cast("string").alias("rollup_category_key")
    ranks = src.experience_ranks.repartition(tasks, "providerid")
    relex = maxima(ranks, ["providerid", category_key, "rollup_category"], "rank_combined", "relex_score")
    experience = src.patient_experience.select(F.col("_c0").alias("providerid"), recoded_pe(F.col("_c7"), config).alias("pe"))
    pe = maxima(experience, ["providerid"], "pe", "pe_score")
    quality = F.col("avgmeasurescore")
    cqm = src.quality_scores.groupBy("providerid").agg(both(cqm_max(quality, True), F.max(quality)).alias("cqm_final"))

    def greatest(costs: Column) -> Column:
        return both(pillar_array_max(costs["text_max"], True), F.array_max(costs["numeric_max"]))

    by_provider = (pe.where(differs("pe_score")), cqm.where(differs("cqm_final")), cost_by_provider(_by_payer(cost, tasks)))
    payer_costs = _payer_costs(greatest, "struct<text_max:int,numeric_max:int>")
    groups = (
        _with_pillars(roster, relex.where(differs("relex_score")), *by_provider)
        .select(*CATEGORY_GRAIN, "relex_score", "pe_score", "cqm_final", payer_costs.alias("payer_costs"))
        .select("*", F.inline("payer_costs"))
    )
    found = [
        F.when(
            differs(pillar),
            F.struct(
                F.lit(pillar).alias("pillar"),
                *[F.col(pillar)[name].cast("double").alias(name) for name in ("text_max", "numeric_max")],
            ),
        )
        for pillar in TEXT_PILLARS
    ]
    return groups.select(*GRAIN, F.inline(F.array_compact(F.array(*found))))
