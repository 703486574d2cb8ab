"""Payer-group completion of the collapsed pillar rows.

A row whose provider has no payer group ('' after the lookup) is copied to
each of the six payer groups; rows that already have a group stay as they
are, so partial coverage stays partial and a provider with both kinds of
rows can hold two rows for one payer group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carescore.config import DEFAULT_CONFIG, ScoringConfig
from carescore.operators.pillars import collapse_pillars


def _payer_groups(config: ScoringConfig):
    return F.array(*[F.lit(g) for g in config.payer_groups])


def payerless_rows(collapsed: DataFrame) -> DataFrame:
    """Collapsed rows without a payer group."""
    return collapsed.where(F.col("payergroupnumber") == "")


def covered_rows(collapsed: DataFrame) -> DataFrame:
    """Collapsed rows with a payer group; together with payerless_rows they partition the input."""
    return collapsed.where(F.col("payergroupnumber") != "")


def payer_group_fill(payerless: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each payer-less row once per payer group."""
    return payerless.withColumn("payergroupnumber", F.explode(_payer_groups(config)))


def complete_payer_groups(collapsed: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Filled payer-less rows followed by the covered rows, as a bag.

    One narrow explode instead of split, cross join and union: a blank payer
    group expands to the six groups, any other value to itself.  The
    collapse is unique on its grain, so neither side holds repeats that a
    per-side dedup would remove.
    """
    groups = F.when(F.col("payergroupnumber") == "", _payer_groups(config)).otherwise(F.array(F.col("payergroupnumber")))
    return collapsed.withColumn("payergroupnumber", F.explode(groups))


def scored_payer_groups(categories: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows of complete_payer_groups with their cost imputed, each different row once.

    categories is the output of category_pillars.  A filled row can equal one
    that had the payer group already, always of the same care category, so
    repeats are removed within a category's list and no row is shuffled.
    """

    def filled(entry: Column) -> Column:
        cost = F.coalesce(entry["cost_score"], F.lit(config.cost_default)).alias("cost_score")
        groups = F.when(entry["payergroupnumber"] == "", _payer_groups(config)).otherwise(F.array(entry["payergroupnumber"]))
        return F.transform(groups, lambda group: F.struct(group.alias("payergroupnumber"), cost))

    different = F.array_distinct(F.flatten(F.transform("payer_costs", filled)))
    return collapse_pillars(categories.withColumn("payer_costs", different))
