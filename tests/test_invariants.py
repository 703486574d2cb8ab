"""Laws the scoring run keeps on the shared test tables, and the shape of its plans."""

import contextlib
import glob
import io
import shutil
from decimal import Decimal

import pytest
from helpers import assert_same_bag
from pyspark.sql import functions as F

from carescore.config import DEFAULT_CONFIG, LevelWeights
from carescore.operators import payers, pillars
from carescore.plans import ScoringPlan, ScoringRun, queries
from carescore.plans.run import RUN_STAGES, RunStopped
from carescore.plans.tables import VersionedTable
from carescore.sources import load_sources


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return load_sources(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def plan(sources):
    return ScoringPlan(sources)


def test_weights_sum_to_one_and_reject_bad_rows():
    for w in DEFAULT_CONFIG.weights:
        assert w.relex + w.cqm + w.pe + w.aoc + w.cost == Decimal("1.00")
    with pytest.raises(ValueError):
        LevelWeights(1, Decimal("0.30"), Decimal("0.35"), Decimal("0.15"), Decimal("0.10"), Decimal("0.20"))
    with pytest.raises(ValueError):
        LevelWeights(1, Decimal("0.205"), Decimal("0.345"), Decimal("0.15"), Decimal("0.10"), Decimal("0.20"))


def test_fill_adds_five_rows_per_payerless_row(plan):
    counts = plan.collapsed.agg(
        F.count("*").alias("rows"), F.count_if(F.col("payergroupnumber") == "").alias("blank")
    ).first()
    assert plan.complete.count() == counts.rows + 5 * counts.blank


def test_fused_fill_equals_split_fill_and_union(plan):
    staged = payers.payer_group_fill(payers.payerless_rows(plan.collapsed)).unionByName(payers.covered_rows(plan.collapsed))
    assert_same_bag(plan.complete.collect(), staged.collect())


def test_denominator_and_scores_stay_in_range(plan):
    bad = plan.category_scores.where(
        (F.col("den") < 0) | (F.col("den") > 100) | (F.col("compscore") < 0) | (F.col("compscore") > 1)
    )
    assert bad.count() == 0
    assert plan.published.where((F.col("compscore") < 0) | (F.col("compscore") > 100)).count() == 0


def test_office_visit_rows_come_in_sixes_with_one_score(plan):
    per_provider = (
        plan.published.where(F.col("rollup_category") == "OFFICE VISIT")
        .groupBy("providerid")
        .agg(F.count("*").alias("rows"), F.count_distinct("compscore").alias("scores"),
             F.count_distinct("payergroupnumber").alias("groups"))
    )
    assert per_provider.where((F.col("rows") % 6 != 0) | (F.col("scores") != 1) | (F.col("groups") != 6)).count() == 0


def test_optimised_collapse_equals_literal_lookup_then_collapse(plan):
    literal = plan.pillar_lookup_view.groupBy(*pillars.GRAIN).agg(
        F.max("aoc_score").alias("aoc_score"),
        *[F.max(c).alias(c) for c in pillars.TEXT_PILLARS],
    )
    assert_same_bag(plan.pillar_collapse_view.collect(), literal.collect())


def test_repartitioning_changes_nothing(spark, sources, plan):
    before = plan.published.collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        shuffled = sources.replace(cost_ntiles=sources.cost_ntiles.repartition(5), physicians=sources.physicians.repartition(2))
        after = ScoringPlan(shuffled).published.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_bag(before, after)


def test_written_run_equals_lazy_plan(sources, plan, scratch):
    published = ScoringRun(sources, f"{scratch}/run").run()
    assert_same_bag(published.collect(), plan.published.collect())


@pytest.mark.parametrize("stop_after", RUN_STAGES[:-1])
def test_resumed_run_equals_uninterrupted(spark, sources, plan, scratch, stop_after):
    root = f"{scratch}/run"
    with pytest.raises(RunStopped):
        ScoringRun(sources, root).run(stop_after=stop_after)
    later = RUN_STAGES[RUN_STAGES.index(stop_after) + 1]
    # A stage cut off while writing: a version with data that was never committed.
    spark.range(3).write.parquet(f"{root}/{later}/99999999999999999999-cut-off")
    resumed = ScoringRun(sources, root)
    published = resumed.run()
    assert_same_bag(published.collect(), plan.published.collect())
    assert_same_bag(resumed.detail().collect(), plan.detail.collect())
    weights = VersionedTable(spark, f"{root}/level_weights").read()
    assert weights.groupBy("level").count().where("count > 1").count() == 0


def test_resume_after_a_stopped_fresh_run_reads_no_stage_of_the_earlier_run(spark, sources, scratch):
    root = f"{scratch}/run"
    ScoringRun(sources, root, fresh=True).run()
    reduced = sources.replace(cost_ntiles=sources.cost_ntiles.where(F.col("loaded_at") < F.lit("2024-02-15").cast("timestamp")))
    with pytest.raises(RunStopped):
        ScoringRun(reduced, root, fresh=True).run(stop_after="pillar_collapse")
    resumed = ScoringRun(reduced, root).run()
    assert_same_bag(resumed.collect(), ScoringPlan(reduced).published.collect())


def test_fresh_run_replaces_the_previous_one_for_readers(spark, sources, scratch):
    root = f"{scratch}/run"
    first = ScoringRun(sources, root, fresh=True)
    first.run()
    reduced = sources.replace(cost_ntiles=sources.cost_ntiles.where(F.col("loaded_at") < F.lit("2024-02-15").cast("timestamp")))
    second = ScoringRun(reduced, root, fresh=True)
    second.run()
    assert_same_bag(ScoringRun(sources, root).published().collect(), ScoringPlan(reduced).published.collect())


UPDATED = DEFAULT_CONFIG.with_weights(
    tuple(LevelWeights(w.level, w.cost, w.cqm, w.pe, w.aoc, w.relex) for w in DEFAULT_CONFIG.weights)
)


def test_new_weights_in_an_existing_folder_retire_the_old_ones(sources, scratch):
    root = f"{scratch}/run"
    ScoringRun(sources, root).run()
    rescored = ScoringRun(sources, root, config=UPDATED)
    assert_same_bag(rescored.run().collect(), ScoringPlan(sources, UPDATED).published.collect())
    rows = rescored.weights_table().collect()
    assert len(rows) == 2 * len(DEFAULT_CONFIG.weights)
    assert {(r.level, r.relexweight) for r in rows if r.activeflag} == {(w.level, w.relex) for w in UPDATED.weights}


def test_changed_input_files_start_a_new_run(spark, data_dir, scratch):
    folder = f"{scratch}/sources"
    shutil.copytree(f"{data_dir}/sf0.001", folder, copy_function=shutil.copyfile)
    first = ScoringRun(load_sources(spark, folder), f"{scratch}/run").run().count()
    half = spark.read.parquet(f"{folder}/physicians.parquet").where("providerid % 2 = 0")
    half.coalesce(1).write.parquet(f"{scratch}/half")
    shutil.copyfile(glob.glob(f"{scratch}/half/part-*.parquet")[0], f"{folder}/physicians.parquet")
    changed = load_sources(spark, folder)
    again = ScoringRun(changed, f"{scratch}/run").run()
    assert again.count() < first
    assert_same_bag(again.collect(), ScoringPlan(changed).published.collect())


def test_readers_get_both_tables_of_one_run(sources, scratch):
    root = f"{scratch}/run"
    ScoringRun(sources, root).run()
    reduced = sources.replace(physicians=sources.physicians.where("providerid % 2 = 0"))
    with pytest.raises(RunStopped):
        ScoringRun(reduced, root, fresh=True).run(stop_after="composite_score_detail")
    reader = ScoringRun(sources, root)
    providers = [table.where("compscore is not null").select("providerid").distinct().count() for table in (reader.detail(), reader.published())]
    assert providers[0] == providers[1]


def _plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_plans_have_no_python_udf_or_cartesian_product(plan):
    for df in (plan.published, plan.detail, plan.pillar_lookup_view):
        text = _plan_text(df)
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in text


def test_best_k_ranking_is_limited_before_the_shuffle(plan):
    text = _plan_text(plan.cohort_averages)
    assert "WindowGroupLimit" in text


def test_written_pillars_are_scored_without_a_shuffle(sources, scratch):
    """Scored rows are the largest of a run; repeats among them are removed within their care category."""
    run = ScoringRun(sources, f"{scratch}/run")
    with pytest.raises(RunStopped):
        run.run(stop_after="pillar_collapse")
    scores = run.plan.category_scores
    assert "hashpartitioning" not in _plan_text(scores)
    assert scores.count() == scores.distinct().count() < run.plan.complete.count()


def test_cost_reduction_is_a_partial_hash_aggregate(sources):
    text = _plan_text(pillars.cost_by_key(sources.cost_ntiles))
    assert "partial_max_by" in text and "SortAggregate" not in text


def test_collapse_scans_the_cost_table_once_and_never_sorts_to_aggregate(sources, plan):
    text = _plan_text(plan.collapsed)
    assert text.count("cost_ntiles.parquet") == 1
    assert "SortAggregate" not in text


def test_divergence_of_maxima_scans_the_cost_table_once(sources, plan):
    """Rows per specialty and payer group would be many times the care categories that the audit needs."""
    text = _plan_text(pillars.text_max_divergence(plan.roster, sources))
    assert text.count("cost_ntiles.parquet") == 1


def test_provider_tables_are_hashed_so_that_wide_rows_are_not_sorted(plan):
    """Each of these joins would otherwise sort rows that hold all pillars and payer groups."""
    assert _plan_text(plan.category_pillars).count("ShuffledHashJoin") == 4
    assert "ShuffledHashJoin" in _plan_text(plan.candidates)


def test_run_planned_with_sort_merge_joins_equals_broadcast_plan(spark, sources, plan, scratch):
    """The plan used at scale (no broadcast of provider tables, co-partitioned run) gives the same rows."""
    expected = plan.published.collect()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        published = ScoringRun(sources, f"{scratch}/run").run().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert_same_bag(published, expected)


def test_scored_and_detail_rows_are_not_shuffled_by_a_few_values(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for query in (queries.category_composite_scores, queries.office_visit_scores, queries.quality_domain_expansion):
        text = _plan_text(query(spark, folder))
        assert "BroadcastHashJoin" in text
        assert "hashpartitioning(level" not in text and "hashpartitioning(domain" not in text
