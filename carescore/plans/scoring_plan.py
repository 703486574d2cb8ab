"""The scoring pipeline as one lazy plan.

ScoringPlan exposes every stage as a DataFrame built from the stage before
it, so any stage (or an audit over it) can be asked for on its own and
Catalyst optimises the whole chain.  Stages are typed internally; the
`*_view` properties give the spelling each stage is published in.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.config import DEFAULT_CONFIG, ScoringConfig
from carescore.operators import office_visits as ov
from carescore.operators import payers, pillars, roster, scoring
from carescore.sources import Sources

PUBLISHED_COLUMNS = ("providerid", "rollup_category_key", "rollup_category", "payergroupnumber", "compscore")


def final_score_detail(category_scores: DataFrame, office_visit_rows: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Category rows other than office visits, plus the synthetic office-visit rows.

    Both inputs are already free of repeats (so are the rows that are scored,
    the weights are unique per level, and office-visit rows are unique per
    provider, ismddo and payer group) and cannot equal each other, since
    their category names differ.  The union therefore needs no dedup and no
    shuffle.
    """
    categories = scoring.as_double_pillars(category_scores.where(F.col("rollup_category") != config.office_visit_category))
    return categories.select(*scoring.SCORED_COLUMNS).unionByName(office_visit_rows.select(*scoring.SCORED_COLUMNS))


def published_scores(detail: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scored detail rows with a score, on the 0-100 scale; no rounding or clamping."""
    return detail.where((F.col("scoreflag") == "Score") & F.col("compscore").isNotNull()).select(
        "providerid",
        "rollup_category_key",
        "rollup_category",
        "payergroupnumber",
        (F.col("compscore") * config.published_scale).alias("compscore"),
    )


class ScoringPlan:
    """Every stage of one scoring run over `sources`, built lazily.

    weights_table: rows of the weights table to score with (default: the
    weights of config, loaded today).  cost_ntiles: a replacement cost
    snapshot, e.g. filtered to an as-of time.
    """

    def __init__(
        self,
        sources: Sources,
        config: ScoringConfig = DEFAULT_CONFIG,
        weights_table: DataFrame | None = None,
        cost_ntiles: DataFrame | None = None,
    ) -> None:
        self.src = sources
        self.config = config
        self._weights_table = weights_table
        self._cost_ntiles = cost_ntiles
        self.spark = sources.physicians.sparkSession

    # Roster and payer groups.
    @cached_property
    def roster(self) -> DataFrame:
        return roster.roster_filtered(self.src, self.config)

    @cached_property
    def pillar_tables(self) -> pillars.PillarTables:
        return pillars.pillar_tables(self.src, self.config, self._cost_ntiles)

    @cached_property
    def roster_payers(self) -> DataFrame:
        return pillars.attach_payer_groups(self.roster, self.pillar_tables.cost)

    @property
    def roster_payer_groups_view(self) -> DataFrame:
        return self.roster_payers.drop("cost_scores").withColumnRenamed("payergroup", "payergroupnumber")

    # Pillars.
    @property
    def pillar_lookup_view(self) -> DataFrame:
        src = self.src if self._cost_ntiles is None else self.src.replace(cost_ntiles=self._cost_ntiles)
        return pillars.pillar_lookup(self.roster_payers, src, self.config)

    @cached_property
    def category_pillars(self) -> DataFrame:
        return pillars.category_pillars(self.roster, self.pillar_tables, self.config)

    @cached_property
    def collapsed(self) -> DataFrame:
        return pillars.collapse_pillars(self.category_pillars)

    @property
    def pillar_collapse_view(self) -> DataFrame:
        return pillars.as_text_pillars(self.collapsed)

    @property
    def payerless_view(self) -> DataFrame:
        return pillars.as_text_pillars(payers.payerless_rows(self.collapsed))

    @property
    def payer_group_fill_view(self) -> DataFrame:
        return payers.payer_group_fill(self.payerless_view, self.config)

    @cached_property
    def complete(self) -> DataFrame:
        return payers.complete_payer_groups(self.collapsed, self.config)

    @property
    def payer_complete_view(self) -> DataFrame:
        return pillars.as_text_pillars(self.complete)

    # Scoring.
    @cached_property
    def imputed(self) -> DataFrame:
        return scoring.impute_pillars(self.complete, self.config)

    @cached_property
    def flagged(self) -> DataFrame:
        return scoring.flag_eligibility(self.imputed, self.config)

    @cached_property
    def weights_table(self) -> DataFrame:
        if self._weights_table is not None:
            return self._weights_table
        return scoring.weights_frame(self.spark, self.config)

    @cached_property
    def weights(self) -> DataFrame:
        return scoring.active_weights(self.weights_table)

    @cached_property
    def denominators(self) -> DataFrame:
        different = payers.scored_payer_groups(self.category_pillars, self.config)
        flagged = scoring.flag_eligibility(scoring.impute_pillars(different, self.config), self.config)
        return scoring.missing_weight_denominator(flagged, self.weights)

    @cached_property
    def category_scores(self) -> DataFrame:
        return scoring.composite_score(self.denominators, self.weights)

    @property
    def category_scores_view(self) -> DataFrame:
        return scoring.as_double_pillars(self.category_scores)

    # Office visits.
    @cached_property
    def cohort_flags(self) -> DataFrame:
        return ov.provider_cohort_flags(self.src, self.config)

    @cached_property
    def candidates(self) -> DataFrame:
        return ov.office_visit_candidates(scoring.as_double_pillars(self.category_scores), self.cohort_flags)

    @cached_property
    def cohort_averages(self) -> DataFrame:
        return ov.cohort_averages(self.candidates, self.config)

    @cached_property
    def office_visit_scores(self) -> DataFrame:
        return ov.office_visit_scores(self.cohort_averages)

    @cached_property
    def office_visit_rows(self) -> DataFrame:
        return ov.office_visit_rows(self.office_visit_scores, self.config)

    # Outputs.
    @cached_property
    def detail(self) -> DataFrame:
        return final_score_detail(self.category_scores, self.office_visit_rows, self.config)

    @cached_property
    def published(self) -> DataFrame:
        return published_scores(self.detail, self.config)

    @cached_property
    def published_without_office_visits(self) -> DataFrame:
        categories = scoring.as_double_pillars(
            self.category_scores.where(F.col("rollup_category") != self.config.office_visit_category)
        )
        return published_scores(categories, self.config)
