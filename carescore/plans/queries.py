"""Named queries over a folder of source snapshots.

Each function takes a SparkSession and the folder holding the sources as
`<name>.parquet`, and returns a DataFrame.  Queries that write (the scoring
runs) keep their tables under the session's shared folder
(`spark.checkpoint.dir`).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import functools
from collections.abc import Callable, Iterable, Mapping, Sequence
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carescore.config import DEFAULT_CONFIG, LevelWeights
from carescore.operators import (
    audits, freshness, office_visit_intervals, office_visits, pillars, quality_domains, reliability, roster, score_feed,
     scoring, spot_check, unused_pillars, weight_fit, weight_loads,
)
from carescore.operators.task_sizes import tasks_for
from carescore.plans.current_scores import CurrentScores
from carescore.plans.history import ScoreHistory
from carescore.plans.scoring_plan import ScoringPlan
from carescore.plans.network_cover import network_panels, provider_offers
from carescore.plans.run import RunStopped, ScoringRun, provider_copartitioning
from carescore.plans.workspace import work_path, written
from carescore.sources import load_sources
from carescore.sources.intake import source_intake_profile as profile_sources

ROSTER_SOURCES = ("physicians", "provider_specialties", "specialties", "specialty_rollups", "care_levels")
COHORT_SOURCES = ("office_visit_roster", "provider_specialties", "specialty_rollups")

# Updated weights used by rescore_with_updated_weights: experience weighs more at levels 1 and 2,
# quality a little less at level 3, cost more at level 4.
UPDATED_WEIGHTS: tuple[LevelWeights, ...] = (
    LevelWeights(1, D("0.25"), D("0.30"), D("0.15"), D("0.10"), D("0.20")),
    LevelWeights(2, D("0.40"), D("0.25"), D("0.05"), D("0.10"), D("0.20")),
    LevelWeights(3, D("0.50"), D("0.40"), D("0.00"), D("0.10"), D("0.00")),
    LevelWeights(4, D("0.55"), D("0.00"), D("0.25"), D("0.00"), D("0.20")),
)
# The cost snapshot period ends here; later loads are late arrivals.
AS_OF_CUTOFF = dt.datetime(2024, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
# The snapshot period ends before this time; a row loaded at it is not late.
SNAPSHOT_END = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
# As-of times of the runs kept in the score history.
HISTORY_CUTOFFS = tuple(dt.datetime(2024, month, 1, tzinfo=dt.timezone.utc) for month in (2, 4, 6))
# The date of the dated roster: the middle of the year before the snapshot period.
ROSTER_DATE = dt.date(2023, 7, 1)
# Provider shown by the drill-down query: the large group practice.
DRILLDOWN_PROVIDER = 1000007
# Fewest buckets of the look-up table, and the rows of a bucket once that makes for more.
LOOKUP_BUCKETS = 64
ROWS_PER_BUCKET = 1_000_000
# Rows shown by the spot check of all stages.
SPOT_CHECK = {"rollup_category": "OFFICE VISIT"}


def _plan(spark: SparkSession, source_dir: str, **kwargs) -> ScoringPlan:
    return ScoringPlan(load_sources(spark, source_dir), **kwargs)


def _run_folder(spark: SparkSession, source_dir: str) -> str:
    """The run folder of source_dir in this Spark application."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_path(spark, "runs", spark.sparkContext.applicationId, digest)


def _finished(spark: SparkSession, source_dir: str) -> ScoringPlan:
    """The plan of a finished run over source_dir: its written stages are read, missing ones computed.

    Audits check a run's stored tables, as a data team checks a finished run;
    the first audit of an application finishes the run, later ones reuse it.
    """
    run = ScoringRun(load_sources(spark, source_dir), _run_folder(spark, source_dir))
    run.run()
    return run.plan


# Roster and pillars.
def care_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    return roster.care_roster(load_sources(spark, source_dir, ROSTER_SOURCES))


def roster_care_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    return roster.roster_care_levels(load_sources(spark, source_dir, ROSTER_SOURCES))


def roster_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    return roster.roster_filtered(load_sources(spark, source_dir, ROSTER_SOURCES))


def roster_as_of_date(spark: SparkSession, source_dir: str, date: dt.date = ROSTER_DATE) -> DataFrame:
    """The roster with the specialties and care levels in force on the date."""
    return roster.roster_as_of(load_sources(spark, source_dir, ROSTER_SOURCES), date)


def roster_payer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).roster_payer_groups_view


def pillar_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).pillar_lookup_view


def pillar_collapse(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).pillar_collapse_view


def payerless_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).payerless_view


def payer_group_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).payer_group_fill_view


def payer_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).payer_complete_view


def pillar_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.as_double_pillars(_plan(spark, source_dir).imputed)


def score_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.as_double_pillars(_plan(spark, source_dir).flagged)


def missing_weight_denominator(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.as_double_pillars(_plan(spark, source_dir).denominators)


def category_composite_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).category_scores_view


# Office visits.
def office_visit_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return office_visits.office_visit_cohorts(load_sources(spark, source_dir, COHORT_SOURCES))


def provider_cohort_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return office_visits.provider_cohort_flags(load_sources(spark, source_dir, COHORT_SOURCES))


def office_visit_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).candidates


def fm_best4_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return office_visits.cohort_average(_plan(spark, source_dir).cohort_averages, "fm_flag", "avgtop4fm")


def bh_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return office_visits.cohort_average(_plan(spark, source_dir).cohort_averages, "bh_flag", "avgbhcompscore")


def peds_best4_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return office_visits.cohort_average(_plan(spark, source_dir).cohort_averages, "peds_flag", "avgtop4ped")


def uncat_best5_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return office_visits.cohort_average(_plan(spark, source_dir).cohort_averages, "uncat_flag", "avgtop5uncat")


def office_visit_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).office_visit_scores


def office_visit_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).office_visit_rows


# Runs and published tables.
def _run(spark: SparkSession, source_dir: str, *parts: str, unique: bool = False, **kwargs) -> ScoringRun:
    return ScoringRun(load_sources(spark, source_dir), work_path(spark, *parts, unique=unique), **kwargs)


def provider_composite_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fresh scoring run: writes the detail and published tables, replacing the previous run's."""
    return ScoringRun(load_sources(spark, source_dir), _run_folder(spark, source_dir), fresh=True).run()


def composite_score_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """A fresh scoring run, returning the detail table it wrote."""
    run = ScoringRun(load_sources(spark, source_dir), _run_folder(spark, source_dir), fresh=True)
    run.run()
    return run.detail()


def resume_scoring_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """A run stopped after its category scores, then resumed to the end in the same folder."""
    sources = load_sources(spark, source_dir)
    root = work_path(spark, "resumed", unique=True)
    try:
        ScoringRun(sources, root).run(stop_after="category_composite_scores")
    except RunStopped:
        pass
    return ScoringRun(sources, root).run()


def scores_without_office_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir).published_without_office_visits


def composite_scores_numeric_max(spark: SparkSession, source_dir: str) -> DataFrame:
    return _plan(spark, source_dir, config=DEFAULT_CONFIG.with_numeric_max()).published


def reliability_adjusted_scores(
    spark: SparkSession, source_dir: str, half_weight_cases: float = reliability.HALF_WEIGHT_CASES
) -> DataFrame:
    """Published scores in which pillars resting on few cases are pulled towards their means."""
    plan = _plan(spark, source_dir, config=DEFAULT_CONFIG.with_numeric_max())
    plan.pillar_tables = reliability.reliable_pillars(plan.pillar_tables, plan.src, half_weight_cases)
    return plan.published


def rescore_with_updated_weights(
    spark: SparkSession, source_dir: str, weights: tuple[LevelWeights, ...] = UPDATED_WEIGHTS
) -> DataFrame:
    """A run with other weights, which it records in its own weights table.

    Weights don't touch the pillars, so it starts from the finished run's collapse.
    """
    config = DEFAULT_CONFIG.with_weights(weights)
    pillars_written = _finished(spark, source_dir).category_pillars
    return _run(spark, source_dir, "rescored", unique=True, config=config, category_pillars=pillars_written).run()


def _plan_as_of(spark: SparkSession, source_dir: str, cutoff: dt.datetime) -> ScoringPlan:
    sources = load_sources(spark, source_dir)
    return ScoringPlan(sources, cost_ntiles=sources.cost_ntiles.where(F.col("loaded_at") <= F.lit(cutoff)))


def composite_scores_as_of(spark: SparkSession, source_dir: str, cutoff: dt.datetime = AS_OF_CUTOFF) -> DataFrame:
    """Published scores from the cost rows loaded up to the cutoff."""
    return _plan_as_of(spark, source_dir, cutoff).published


def _scores_of_run(spark: SparkSession, source_dir: str, cutoff: dt.datetime) -> DataFrame:
    """composite_scores_as_of with its pillars written first: scores are read from them several times."""
    plan = _plan_as_of(spark, source_dir, cutoff)
    with provider_copartitioning(spark):
        plan.category_pillars = written(plan.category_pillars, work_path(spark, "pillars_as_of", unique=True))
    return plan.published


def refresh_scores_after_late_costs(spark: SparkSession, source_dir: str, cutoff: dt.datetime = SNAPSHOT_END) -> DataFrame:
    """Scores as of the cutoff, then refreshed for the providers with later cost rows."""
    sources = load_sources(spark, source_dir)
    scores = CurrentScores(spark, work_path(spark, "current_scores", unique=True))
    scores.start(sources, cutoff)
    return scores.refresh(sources)


def provider_score_history(
    spark: SparkSession, source_dir: str, cutoffs: tuple[dt.datetime, ...] = HISTORY_CUTOFFS
) -> DataFrame:
    """The published scores of one run per cutoff, kept and read back as a history."""
    history = ScoreHistory(spark, work_path(spark, "history", unique=True))
    for cutoff in cutoffs:
        history.add(cutoff, _scores_of_run(spark, source_dir, cutoff))
    return history.read()


def network_cover(spark: SparkSession, source_dir: str) -> DataFrame:
    """A small panel of providers per state that offers every category and payer group scored there."""
    plan = _finished(spark, source_dir)
    return network_panels(provider_offers(plan.published, plan.src.physicians), work_path(spark, "network_cover", unique=True))


def provider_score_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one record per provider for a provider directory, and return the records as read back."""
    plan = _finished(spark, source_dir)
    path = work_path(spark, "score_feed", unique=True)
    score_feed.provider_score_feed(plan.published, plan.src.physicians).write.parquet(path)
    return spark.read.parquet(path)


def provider_lookup_table(
    spark: SparkSession, source_dir: str, providerid: int = DRILLDOWN_PROVIDER, buckets: int = LOOKUP_BUCKETS
) -> DataFrame:
    """Write the detail table for look-ups by provider, and look one up in it.

    A task writes a bucket, so larger tables have more buckets than the given number.
    """
    detail = _finished(spark, source_dir).detail
    path = work_path(spark, "lookup", unique=True)
    table = f"provider_lookup_{path.rsplit('/', 1)[1]}"
    score_feed.write_lookup_table(detail, table, path, tasks_for(detail, ROWS_PER_BUCKET, least=buckets))
    return audits.provider_drilldown(spark.table(table), providerid)


def publish_score_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the latest finished run under catalog names and summarise both tables as read by name."""
    run = ScoringRun(load_sources(spark, source_dir), _run_folder(spark, source_dir))
    run.run()
    run.publish()
    return audits.table_summary(
        {"detail": spark.table("composite_score_detail"), "published": spark.table("provider_composite_scores")}
    )


def level_weights_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the weights table after all loads, and the refused rows with their reasons beside it."""
    checked = weight_loads.checked_loads(spark.read.parquet(f"{source_dir.rstrip('/')}/level_weight_loads.parquet"))
    folder = work_path(spark, "weights", unique=True)
    written(checked.where("reason is not null"), f"{folder}/refused")
    return written(weight_loads.updated_weights(checked), f"{folder}/level_weights")


def fitted_level_weights(spark: SparkSession, source_dir: str, outcomes: DataFrame | None = None) -> DataFrame:
    """Weights per care level that best predict an outcome (providerid, outcome), by default the providers' performance."""
    if outcomes is None:
        details = load_sources(spark, source_dir, ("quality_domain_details",)).quality_domain_details
        outcomes = weight_fit.performance_outcome(details)
    return weight_fit.fitted_level_weights(_finished(spark, source_dir).category_scores, outcomes)


def office_visit_score_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _finished(spark, source_dir)
    return office_visit_intervals.office_visit_score_intervals(plan.candidates, plan.cohort_averages)


def pillar_source_freshness(spark: SparkSession, source_dir: str, cutoff: dt.datetime = SNAPSHOT_END) -> DataFrame:
    """Load period and late providers per pillar source; the late providers are written as a table of their own."""
    names = ("cost_ntiles", *freshness.LOGGED_SOURCES)
    load_log = spark.read.parquet(f"{source_dir.rstrip('/')}/pillar_loads.parquet")
    folder = work_path(spark, "freshness", unique=True)
    loads = written(freshness.provider_loads(load_sources(spark, source_dir, names), load_log), f"{folder}/provider_loads")
    written(freshness.late_providers(loads, cutoff), f"{folder}/late_providers")
    return freshness.source_freshness(loads, cutoff)


def unused_pillar_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per pillar source of the rows that scoring never uses; the rows are written as a table per source."""
    src = load_sources(spark, source_dir)
    folder = work_path(spark, "unused_pillar_rows", unique=True)
    used_roster = written(roster.roster_filtered(src), f"{folder}/roster")
    counts = []
    for name, rows in unused_pillars.unused_pillar_rows(used_roster, src).items():
        unused = written(rows, f"{folder}/{name}")
        counts.append(unused_pillars.unused_row_counts(name, src.tables[name], unused))
    return functools.reduce(DataFrame.unionByName, counts)


def source_intake_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_sources(spark, source_dir)


def quality_domain_expansion(spark: SparkSession, source_dir: str, lookup: DataFrame | None = None) -> DataFrame:
    """Domain names for codes; lookup has the columns shortformdomain and domain, by default the table quality_domains."""
    details = load_sources(spark, source_dir, ("quality_domain_details",)).quality_domain_details
    if lookup is None:
        lookup = spark.read.parquet(f"{source_dir.rstrip('/')}/quality_domains.parquet")
    return quality_domains.expand_domain_names(details, lookup)


# Audits.
def payer_fill_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _finished(spark, source_dir)
    return audits.payer_fill_reconciliation(plan.collapsed, plan.complete)


def composite_qa_report(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _finished(spark, source_dir)
    return audits.qa_report(plan.published, plan.detail)


def qa_cohort_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.cohort_overlap(provider_cohort_flags(spark, source_dir))


def qa_roster_dropouts(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = load_sources(spark, source_dir, ROSTER_SOURCES)
    return roster.roster_dropouts(sources, roster.roster_filtered(sources))


def qa_zero_denominator_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.zero_denominator_rows(_finished(spark, source_dir).category_scores_view)


def qa_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.row_count(_finished(spark, source_dir).published)


def qa_provider_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.provider_count(_finished(spark, source_dir).published)


def qa_category_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.category_count(_finished(spark, source_dir).published)


def qa_scores_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.scores_by_level(_finished(spark, source_dir).detail)


def qa_office_visit_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.office_visit_published(_finished(spark, source_dir).published)


def qa_score_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.score_bands(_finished(spark, source_dir).published)


def qa_scores_by_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.scores_by_payer(_finished(spark, source_dir).published)


def qa_scores_by_payer_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.scores_by_payer_approx(_finished(spark, source_dir).published)


def qa_provider_count_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.provider_count_approx(_finished(spark, source_dir).published)


def qa_provider_drilldown(
    spark: SparkSession, source_dir: str, providerid: int = DRILLDOWN_PROVIDER, category: str | None = None
) -> DataFrame:
    """Detail rows of one provider, in one care category if given."""
    return audits.provider_drilldown(_finished(spark, source_dir).detail, providerid, category)


def stage_spot_check(
    spark: SparkSession,
    source_dir: str,
    stages: Iterable[str] | None = None,
    conditions: Mapping[str, object] = SPOT_CHECK,
) -> DataFrame:
    """Rows of the named stages (default: all) that meet a condition per column."""
    plan = _finished(spark, source_dir)
    views = {
        "roster_care_levels": lambda: roster.roster_care_levels(plan.src, plan.config),
        "roster_filtered": lambda: plan.roster,
        "roster_payer_groups": lambda: plan.roster_payer_groups_view,
        "pillar_lookup": lambda: plan.pillar_lookup_view,
        "pillar_collapse": lambda: plan.pillar_collapse_view,
        "payer_complete": lambda: plan.payer_complete_view,
        "score_eligibility": lambda: plan.flagged,
        "category_composite_scores": lambda: plan.category_scores,
        "office_visit_scores": lambda: plan.office_visit_scores,
        "office_visit_rows": lambda: plan.office_visit_rows,
        "composite_score_detail": lambda: plan.detail,
        "provider_composite_scores": lambda: plan.published,
    }
    return spot_check.stage_rows({name: views[name]() for name in stages or views}, conditions)


def qa_score_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.score_outliers(_finished(spark, source_dir).category_scores_view)


def qa_provider_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _finished(spark, source_dir)
    scored = plan.category_scores.where(F.col("scoreflag") == "Score")
    return audits.provider_funnel(
        {
            "physicians": plan.src.physicians,
            "roster_filtered": plan.roster,
            "pillar_collapse": plan.collapsed,
            "category_composite_scores": scored,
            "provider_composite_scores": plan.published,
        }
    )


def qa_provider_pillar_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.provider_pillar_profile(_finished(spark, source_dir).detail)


def _coverage(spark: SparkSession, source_dir: str, pillar: str) -> DataFrame:
    conditions = audits.coverage_conditions()
    coverage = audits.pillar_coverage(_finished(spark, source_dir).detail, {pillar: conditions[pillar]})
    return coverage.select("providers", "keys")


def qa_aoc_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return _coverage(spark, source_dir, "aoc")


def qa_relex_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return _coverage(spark, source_dir, "relex")


def qa_pe_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return _coverage(spark, source_dir, "pe")


def qa_cost_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.cost_coverage(_finished(spark, source_dir).detail)


def qa_pillar_coverage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.pillar_coverage(_finished(spark, source_dir).detail, audits.coverage_conditions())


def qa_incomplete_payer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.incomplete_payer_groups(_finished(spark, source_dir).collapsed)


def qa_grain_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _finished(spark, source_dir)
    return audits.grain_check(
        {"pillar_collapse": plan.collapsed, "payer_complete": plan.complete, "composite_score_detail": plan.detail}
    )


def qa_duplicate_score_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_score_keys(_finished(spark, source_dir).detail)


def qa_text_max_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    plan = _plan(spark, source_dir)
    return pillars.text_max_divergence(plan.roster, plan.src)


def score_changes_with_updated_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published scores of a finished run next to those with UPDATED_WEIGHTS, to review a rescoring."""
    current = _finished(spark, source_dir)
    updated = ScoringPlan(current.src, DEFAULT_CONFIG.with_weights(UPDATED_WEIGHTS))
    updated.category_pillars = current.category_pillars  # weights don't touch the pillars
    return audits.score_changes(current.published, updated.published)
