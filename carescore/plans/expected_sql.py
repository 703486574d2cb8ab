"""Expected-result SQL of the named queries, for checking the Spark plans.

Each file in `sql/` holds the SELECT of one stage or query and refers to
earlier stages by name.  expected_sql(name) chains a query with the stages
before it into one statement that runs on DuckDB over the source tables.
Stages without a file are covered by hand-computed cases; queries behind them
read the stage's table, which the caller registers under its name.
"""

from __future__ import annotations

from importlib import resources

# Stages each stage or query reads, besides the source tables.
DEPENDS: dict[str, tuple[str, ...]] = {
    "care_roster": (),
    "roster_care_levels": ("care_roster",),
    "roster_filtered": ("roster_care_levels",),
    "roster_as_of_date": (),
    "cost_source": (),
    "roster_payer_groups": ("roster_filtered", "cost_source"),
    "pillar_lookup": ("roster_payer_groups", "cost_source"),
    "pillar_collapse": ("pillar_lookup",),
    "payerless_rows": ("pillar_collapse",),
    "payer_group_fill": ("payerless_rows",),
    "payer_complete": ("payer_group_fill", "pillar_collapse"),
    "pillar_imputation": ("payer_complete",),
    "score_eligibility": ("pillar_imputation",),
    "level_weights": (),
    "missing_weight_denominator": ("score_eligibility", "level_weights"),
    "category_composite_scores": ("missing_weight_denominator", "level_weights"),
    "office_visit_cohorts": (),
    "provider_cohort_flags": ("office_visit_cohorts",),
    "office_visit_candidates": ("category_composite_scores", "provider_cohort_flags"),
    "fm_best4_average": ("office_visit_candidates",),
    "bh_average": ("office_visit_candidates",),
    "peds_best4_average": ("office_visit_candidates",),
    "uncat_best5_average": ("office_visit_candidates",),
    "office_visit_scores": (
        "office_visit_candidates", "fm_best4_average", "bh_average", "peds_best4_average", "uncat_best5_average",
    ),
    "office_visit_rows": ("office_visit_scores",),
    "composite_score_detail": ("category_composite_scores", "office_visit_rows"),
    "provider_composite_scores": ("composite_score_detail",),
    "scores_without_office_visits": ("category_composite_scores",),
    "qa_row_count": ("provider_composite_scores",),
    "qa_provider_count": ("provider_composite_scores",),
    "qa_category_count": ("provider_composite_scores",),
    "qa_scores_by_level": ("composite_score_detail",),
    "qa_office_visit_scores": ("provider_composite_scores",),
    "qa_score_bands": ("provider_composite_scores",),
    "qa_scores_by_payer": ("provider_composite_scores",),
    "qa_provider_drilldown": ("composite_score_detail",),
    "qa_score_outliers": ("category_composite_scores",),
    "qa_zero_denominator_rows": ("category_composite_scores",),
    "qa_provider_funnel": (
        "roster_filtered", "pillar_collapse", "category_composite_scores", "provider_composite_scores",
    ),
    "qa_provider_pillar_profile": ("composite_score_detail",),
    "qa_aoc_coverage": ("composite_score_detail",),
    "qa_relex_coverage": ("composite_score_detail",),
    "qa_pe_coverage": ("composite_score_detail",),
    "qa_cost_coverage": ("composite_score_detail",),
    "qa_pillar_coverage_summary": ("qa_aoc_coverage", "qa_relex_coverage", "qa_pe_coverage", "composite_score_detail"),
    "qa_incomplete_payer_groups": ("pillar_collapse",),
    "qa_grain_uniqueness": ("pillar_collapse", "payer_complete", "composite_score_detail"),
    "qa_duplicate_score_keys": ("composite_score_detail",),
    "qa_cohort_overlap": ("provider_cohort_flags",),
    "qa_roster_dropouts": ("roster_filtered",),
    "qa_text_max_divergence": ("pillar_lookup",),
    "payer_fill_reconciliation": ("pillar_collapse", "payerless_rows", "payer_complete"),
    "composite_qa_report": ("provider_composite_scores", "composite_score_detail"),
    "quality_domain_expansion": (),
    "source_intake_profile": (),
}

def _file(name: str):
    return resources.files("carescore.plans").joinpath("sql", f"{name}.sql")


def is_complete(name: str) -> bool:
    """Whether `name` and every stage before it have SQL, so that the source tables are enough."""
    return _file(name).is_file() and all(map(is_complete, DEPENDS[name]))


def _text(name: str) -> str:
    lines = [line for line in _file(name).read_text().splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _before(name: str) -> list[str]:
    """The complete stages that `name` reads, directly or not, each after those it reads itself."""
    stages: list[str] = []
    for stage in DEPENDS[name]:
        if is_complete(stage):
            stages += [s for s in (*_before(stage), stage) if s not in stages]
    return stages


def inputs(name: str) -> list[str]:
    """The stages that the SQL of `name` reads as tables, because they have no SQL of their own."""
    return [stage for stage in DEPENDS[name] if not is_complete(stage)]


def expected_sql(name: str) -> str:
    """One DuckDB statement computing query `name` from the source views and the tables in inputs(name)."""
    stages = [f"{stage} AS (\n{_text(stage)}\n)" for stage in _before(name)]
    if not stages:
        return _text(name)
    return "WITH " + ",\n".join(stages) + f"\nSELECT * FROM (\n{_text(name)}\n) AS result"


def checked_queries() -> list[str]:
    """Every query with SQL of its own."""
    return [name for name in DEPENDS if name not in ("cost_source", "level_weights") and _file(name).is_file()]


def expected_queries() -> dict[str, str]:
    """SQL of every query that the source tables alone determine."""
    return {name: expected_sql(name) for name in checked_queries() if is_complete(name)}
