"""Audits of a scoring run: counts, distributions, coverage and grain checks.

Each audit is a DataFrame over a stage of the run.  Where several distinct
counts are needed, they are taken by grouping at the key and then at the
provider, rather than by several COUNT(DISTINCT) in one aggregate, which
Spark would evaluate by copying every row once per distinct count.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carescore.config import DEFAULT_CONFIG, ScoringConfig
from carescore.functions import exact_mean, text_max_int
from carescore.operators.task_sizes import SCORES_PER_TASK, tasks_for

SCORE_KEY = ("providerid", "rollup_category_key", "payergroupnumber")
# Published score bands on the 0-100 scale, right-closed: (name, lower bound exclusive, upper bound inclusive).
SCORE_BANDS = (
    ("le50", None, 50),
    ("50_60", 50, 60),
    ("60_70", 60, 70),
    ("70_80", 70, 80),
    ("80_90", 80, 90),
    ("gt90", 90, None),
)


def _scored(detail: DataFrame) -> DataFrame:
    return detail.where(F.col("scoreflag") == "Score")


def _rows_to_long(one_row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    return one_row.unpivot([], names, name_col, value_col)


def row_count(published: DataFrame) -> DataFrame:
    return published.agg(F.count("*").alias("row_count"))


def provider_count(published: DataFrame) -> DataFrame:
    return published.agg(F.count_distinct("providerid").alias("providers"))


def provider_count_approx(published: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct providers; rsd 0.5% keeps 2% error beyond four deviations."""
    return published.agg(F.approx_count_distinct("providerid", rsd).alias("providers"))


def category_count(published: DataFrame) -> DataFrame:
    return published.agg(F.count_distinct("rollup_category_key").alias("categories"))


def scores_by_level(detail: DataFrame) -> DataFrame:
    """Scored detail rows per level, NULL scores and the blank level included."""
    return _scored(detail).groupBy("level").agg(F.count("*").alias("total_scores"))


def office_visit_published(published: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return published.where((F.col("rollup_category") == config.office_visit_category) & F.col("compscore").isNotNull())


def score_bands(published: DataFrame) -> DataFrame:
    """Published rows per right-closed score band; every band present, zero allowed."""
    counts = []
    for name, low, high in SCORE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("compscore") > low)
        if high is not None:
            cond = cond & (F.col("compscore") <= high)
        counts.append(F.count_if(cond).alias(name))
    return _rows_to_long(published.agg(*counts), [b[0] for b in SCORE_BANDS], "band", "rows")


def scores_by_payer(published: DataFrame) -> DataFrame:
    """Distinct (provider, category) pairs per payer group, compared as pairs."""
    return published.groupBy("payergroupnumber").agg(
        F.count_distinct("providerid", "rollup_category_key").alias("provider_categories")
    )


def scores_by_payer_approx(published: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (provider, category) pairs per payer group."""
    pair = F.struct("providerid", "rollup_category_key")
    return published.groupBy("payergroupnumber").agg(F.approx_count_distinct(pair, rsd).alias("provider_categories"))


def provider_drilldown(detail: DataFrame, providerid: int, rollup_category_key: str | None = None) -> DataFrame:
    cond = F.col("providerid") == F.lit(providerid).cast("bigint")
    if rollup_category_key is not None:
        cond = cond & (F.col("rollup_category_key") == rollup_category_key)
    return detail.where(cond)


def score_outliers(category_scores: DataFrame) -> DataFrame:
    """Scored category rows, once per expectation they break."""
    checks = {
        "level4": F.col("level") == "4",
        "no_cost": (F.col("cost_score") == 0) & ~F.col("level").isin("3", ""),
        "den_lt_90": F.col("den") < 90,
        "score_gt_090": F.coalesce(F.col("compscore") > 0.90, F.lit(False)),
    }
    met = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    return _scored(category_scores).select(
        F.explode(met).alias("check"),
        "providerid", "ismddo", "rollup_category_key", "rollup_category", "level", "payergroupnumber",
        "cost_score", "den", "compscore",
    )


def zero_denominator_rows(category_scores: DataFrame) -> DataFrame:
    return _scored(category_scores).where(F.col("den") == 0).select(
        "providerid", "ismddo", "rollup_category_key", "rollup_category", "level", "payergroupnumber", "num", "compscore"
    )


def provider_funnel(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct providers per named stage, in the given order."""
    frames = [
        df.agg(F.count_distinct("providerid").alias("providers")).select(F.lit(name).alias("stage"), "providers")
        for name, df in stages.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def provider_pillar_profile(detail: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean per provider of each pillar's maximum per category, over scored non-office-visit rows.

    Cost is maximised in text order of its digits, as in the collapse.
    Means are exact decimal sums divided once, so they do not depend on
    the order rows are combined in.
    """
    rows = _scored(detail).where(F.col("rollup_category_key") != config.office_visit_key)
    per_category = rows.groupBy("providerid", "rollup_category_key").agg(
        F.max("aoc_score").alias("aoc"),
        F.max("relex_score").alias("relex"),
        F.max("pe_score").alias("pe"),
        text_max_int(F.col("cost_score").cast("int")).alias("cost"),
        F.max("cqm_final").alias("cqm"),
    )
    return per_category.groupBy("providerid").agg(
        exact_mean(F.col("aoc")).alias("avgaoc"),
        exact_mean(F.col("relex")).alias("avgrelex"),
        exact_mean(F.col("pe")).alias("avgpe"),
        exact_mean(F.col("cost")).alias("avgcost"),
        exact_mean(F.col("cqm")).alias("avgcqm"),
    )


def coverage_conditions(config: ScoringConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Scored rows that carry each pillar: a non-zero value, or for PE a real (non-default) value."""
    return {
        "aoc": F.col("aoc_score") != 0,
        "relex": F.col("relex_score") != 0,
        "pe": (F.col("pe_score") != config.pe_default) & (F.col("rollup_category") != config.office_visit_category),
        "cost": F.col("cost_score") != 0,
    }


def pillar_coverage(detail: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Per condition: distinct providers and distinct (provider, category, payer) keys of scored rows meeting it.

    One pass gathers each provider's different keys per condition, which are
    bounded by the care categories and payer groups; no row is copied per
    condition, and no task holds a map of all keys.
    """
    names = list(conditions)
    key = F.struct(*[c for c in SCORE_KEY if c != "providerid"])
    per_provider = (
        _scored(detail)
        .groupBy("providerid")
        .agg(*[F.size(F.collect_set(F.when(cond, key))).alias(f"{name}_keys") for name, cond in conditions.items()])
    )
    totals = per_provider.agg(
        *[F.count_if(F.col(f"{name}_keys") > 0).alias(f"{name}_providers") for name in names],
        *[F.coalesce(F.sum(f"{name}_keys"), F.lit(0)).cast("bigint").alias(f"{name}_keys") for name in names],
    )
    stacked = ", ".join(f"'{n}', {n}_providers, {n}_keys" for n in names)
    return totals.selectExpr(f"stack({len(names)}, {stacked}) as (pillar, providers, keys)")


def cost_coverage(detail: DataFrame) -> DataFrame:
    """Distinct (provider, payer group) pairs of scored rows with a non-zero cost pillar."""
    rows = _scored(detail).where(F.col("cost_score") != 0)
    return rows.agg(F.count_distinct("providerid", "payergroupnumber").alias("provider_payers"))


def incomplete_payer_groups(collapsed: DataFrame) -> DataFrame:
    """(provider, category) pairs with fewer than six collapsed rows."""
    return (
        collapsed.groupBy("providerid", "rollup_category_key")
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") < 6)
    )


def grain_check(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Rows against distinct (provider, category, payer) keys per stage; excess 0 when the grain holds."""
    frames = [
        df.agg(F.count("*").alias("rows"), F.count_distinct(*SCORE_KEY).alias("keys")).select(
            F.lit(name).alias("stage"), "rows", "keys", (F.col("rows") - F.col("keys")).alias("excess")
        )
        for name, df in stages.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, providers, categories, scored rows and score total of each named table."""
    frames = [
        df.agg(
            F.count("*").alias("row_count"),
            F.count_distinct("providerid").alias("providers"),
            F.count_distinct("rollup_category_key").alias("categories"),
            F.count("compscore").alias("scored_rows"),
            F.sum("compscore").alias("score_total"),
        ).select(F.lit(name).alias("published_table"), "*")
        for name, df in tables.items()
    ]
    return functools.reduce(DataFrame.unionByName, frames)


def duplicate_score_keys(detail: DataFrame) -> DataFrame:
    """Keys of the detail table held by two or more rows, with how their ismddo and scores differ."""
    return (
        detail.groupBy(*SCORE_KEY)
        .agg(
            F.count("*").alias("rows"),
            # ismddo is true, false or NULL: three flags replace a distinct count, which would copy every row.
            sum(F.max(F.col("ismddo").eqNullSafe(F.lit(v)).cast("bigint")) for v in (True, False, None)).alias("ismddo_values"),
            F.count_distinct("compscore").alias("scores"),
        )
        .where(F.col("rows") >= 2)
    )


def cohort_overlap(flags: DataFrame) -> DataFrame:
    return flags.groupBy("bh_flag", "fm_flag", "peds_flag", "uncat_flag").agg(F.count("*").alias("providers"))


def payer_fill_reconciliation(collapsed: DataFrame, complete: DataFrame) -> DataFrame:
    """Rows and keys before and after the payer fill, and the payer-less rows, as one row."""
    before = collapsed.agg(
        F.count("*").alias("rows_before"),
        F.count_distinct(*SCORE_KEY).alias("keys_before"),
        F.count_if(F.col("payergroupnumber") == "").alias("payerless"),
    )
    after = complete.agg(F.count("*").alias("rows_after"), F.count_distinct(*SCORE_KEY).alias("keys_after"))
    both = before.unionByName(after, allowMissingColumns=True)
    cols = ["rows_before", "keys_before", "payerless", "rows_after", "keys_after"]
    return both.agg(*[F.max(c).alias(c) for c in cols])


def qa_report(published: DataFrame, detail: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """The live QA checks of a finished run as (metric, level, value) rows."""
    office_visit = F.col("rollup_category") == config.office_visit_category
    # Categories are grouped first, so that only the provider count needs its rows by a second key.
    per_category = published.groupBy("rollup_category_key").agg(
        F.count("*").alias("rows"), F.count_if(office_visit).alias("office_visits")
    )
    totals = per_category.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("published_rows"),
        F.count("rollup_category_key").alias("published_categories"),
        F.coalesce(F.sum("office_visits"), F.lit(0)).alias("office_visit_scores"),
    )
    names = ["published_rows", "published_categories", "office_visit_scores"]
    providers = provider_count(published).select(F.lit("published_providers").alias("metric"), F.col("providers").alias("value"))
    counts = (
        _rows_to_long(totals, names, "metric", "value")
        .unionByName(providers)
        .select("metric", F.lit("").alias("level"), "value")
    )
    levels = scores_by_level(detail).select(
        F.lit("scores_at_level").alias("metric"), "level", F.col("total_scores").alias("value")
    )
    return counts.unionByName(levels)


def score_changes(current: DataFrame, updated: DataFrame) -> DataFrame:
    """Published scores of two runs side by side, one row per (provider, category, payer group) key.

    A key can hold a few published rows, so each side is first reduced to its
    row count, greatest score and sorted scores; the join of the reduced sides
    is then one-to-one.  status: 'added' (only in updated), 'dropped' (only in
    current), 'changed' or 'unchanged' (all scores equal).  Both sides are dealt
    out by key first, so that a task gathers a bounded share of each.
    """
    key = [*SCORE_KEY, "rollup_category"]
    tasks = tasks_for(current, SCORES_PER_TASK)

    def per_key(published: DataFrame, prefix: str) -> DataFrame:
        return published.repartition(tasks, *key).groupBy(*key).agg(
            F.count("*").alias(f"{prefix}_rows"), F.max("compscore").alias(f"{prefix}_score"),
            F.sort_array(F.collect_list("compscore")).alias(f"{prefix}_all"),
        )

    joined = per_key(current, "current").join(per_key(updated, "updated"), key, "full")
    status = (
        F.when(F.col("current_rows").isNull(), F.lit("added"))
        .when(F.col("updated_rows").isNull(), F.lit("dropped"))
        .when(
            (F.col("current_all") == F.col("updated_all")) & (F.col("current_rows") == F.col("updated_rows")),
            F.lit("unchanged"),
        )
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        "providerid", "rollup_category_key", "rollup_category", "payergroupnumber",
        "current_rows", "updated_rows", "current_score", "updated_score",
        (F.col("updated_score") - F.col("current_score")).alias("change"),
        status.alias("status"),
    )
