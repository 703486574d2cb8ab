"""Hand-computed scoring cases on a small made-up population.

Each provider is one case.  Unless a case says otherwise the provider is
an MD/DO in category 99 at level 1 with relex 80, CQM 70, PE 90, AOC 50 and
cost 60 in payer group 001.  Published scores are on the x 100 scale.
"""

import pytest
from helpers import categories, make_sources, merge, provider_rows
from pyspark.sql import functions as F

from carescore.config import DEFAULT_CONFIG
from carescore.operators import office_visits
from carescore.plans import ScoringPlan

SIX = sorted(DEFAULT_CONFIG.payer_groups)
LEVELS = categories((10, 99, "CAT 99", 1), (11, 200, "CAT 200", 2), (12, 163, "CAT 163", 3), (13, 485, "OFFICE VISIT", 3))
POPULATION = merge(
    LEVELS,
    provider_rows(1),
    provider_rows(2, aoc=None),
    provider_rows(3, cqm=None, pe=None),
    provider_rows(4, cost={}),
    provider_rows(5, specialtyid=11, key=200, pe=0),
    provider_rows(6, specialtyid=12, key=163, cost={}),
    provider_rows(7, ismddo=False, pe=50),
    provider_rows(8, cost={"001": [9, 85, 100]}),
    provider_rows(9, specialtyid=13, key=485, category="OFFICE VISIT", relex=0, cqm="0", aoc="0"),
    provider_rows(10),
    provider_rows(11),
    provider_rows(12, cost={"001": [60], None: [40]}),
    provider_rows(13, ismddo=None),
    {"office_visit_roster": [{"providerid": 11, "visitcount": 3}]},
)


def _collect(plan):
    return {
        "detail": [r.asDict() for r in plan.detail.collect()],
        "published": [tuple(r) for r in plan.published.collect()],
        "complete": [r.asDict() for r in plan.complete.collect()],
        "category": [r.asDict() for r in plan.category_scores_view.collect()],
    }


@pytest.fixture(scope="module")
def run(spark):
    return _collect(ScoringPlan(make_sources(spark, POPULATION)))


@pytest.fixture(scope="module")
def numeric_run(spark):
    return _collect(ScoringPlan(make_sources(spark, POPULATION), DEFAULT_CONFIG.with_numeric_max()))


def rows_of(run, table, providerid, key=None):
    return [r for r in run[table] if r["providerid"] == providerid and (key is None or r["rollup_category_key"] == key)]


def published_of(run, providerid):
    return sorted((r for r in run["published"] if r[0] == providerid), key=lambda r: (r[1], r[3]))


def test_level_one_full_pillars(run):
    (row,) = rows_of(run, "detail", 1, "99")
    assert (row["num"], row["den"], row["scoreflag"]) == (pytest.approx(71.0), 100, "Score")
    assert published_of(run, 1)[0][1:] == ("99", "CAT 99", "001", pytest.approx(71.0))


def test_absent_aoc_forfeits_its_weight(run):
    (row,) = rows_of(run, "detail", 2, "99")
    assert (row["num"], row["den"], row["aoc_score_missing"]) == (pytest.approx(66.0), 90, 10)
    assert published_of(run, 2)[0][4] == pytest.approx(66 / 90 * 100)


def test_absent_quality_and_experience_take_defaults(run):
    (row,) = rows_of(run, "detail", 3, "99")
    assert (row["cqm_final"], row["pe_score"], row["den"]) == (pytest.approx(0.61), 61.0, 100)
    assert published_of(run, 3)[0][4] == pytest.approx(42.3635)


def test_absent_cost_is_not_scored(run):
    rows = rows_of(run, "detail", 4, "99")
    assert sorted(r["payergroupnumber"] for r in rows) == SIX
    assert all(r["scoreflag"] == "No Score" and r["den"] == 100 and r["compscore"] is None for r in rows)
    assert [r for r in published_of(run, 4) if r[2] != "OFFICE VISIT"] == []


def test_level_two_zero_experience_score(run):
    (row,) = rows_of(run, "detail", 5, "200")
    assert (row["num"], row["den"], row["pe_score_missing"]) == (pytest.approx(66.0), 95, 5)


def test_level_three_without_cost_rows_fills_six_payer_groups(run):
    rows = [r for r in published_of(run, 6) if r[1] == "163"]
    assert [r[3] for r in rows] == SIX
    assert all(r[4] == pytest.approx(72.5) for r in rows)


def test_non_md_do_moves_to_level_four_and_reads_50_as_61(run):
    (row,) = rows_of(run, "detail", 7, "99")
    assert (row["level"], row["pe_score"]) == ("4", 61.0)
    assert published_of(run, 7)[0][4] == pytest.approx(72.25)


def test_cost_collapses_by_text_order(run, numeric_run):
    assert rows_of(run, "detail", 8, "99")[0]["cost_score"] == 9.0
    assert rows_of(numeric_run, "detail", 8, "99")[0]["cost_score"] == 100.0


def test_office_visit_with_all_weighted_pillars_zero_has_no_score(run):
    rows = rows_of(run, "category", 9, "485")
    assert rows and all(r["scoreflag"] == "Score" and r["den"] == 0 and r["compscore"] is None for r in rows)


def test_scored_provider_without_office_visit_roster_row(run):
    visits = rows_of(run, "detail", 10, "485")
    assert sorted(r["payergroupnumber"] for r in visits) == SIX
    assert all(r["compscore"] is None for r in visits)
    assert all(r[2] != "OFFICE VISIT" for r in published_of(run, 10))


def test_office_visit_rows_for_roster_provider(run):
    visits = [r for r in published_of(run, 11) if r[2] == "OFFICE VISIT"]
    assert [r[3] for r in visits] == SIX
    assert all(r[4] == pytest.approx(71.0) for r in visits)


def test_partial_payer_coverage_stays_partial(run):
    assert [r[3] for r in published_of(run, 1) if r[2] == "CAT 99"] == ["001"]


def test_null_and_real_payer_give_two_rows_for_one_group(run):
    groups = sorted(r["payergroupnumber"] for r in rows_of(run, "complete", 12, "99"))
    assert groups == sorted(["001", *SIX])


def test_null_ismddo_keeps_level_and_is_not_scored(run):
    (row,) = rows_of(run, "detail", 13, "99")
    assert (row["level"], row["scoreflag"]) == ("1", "No Score")
    assert published_of(run, 13) == []


def candidates_frame(spark, scores, flags):
    rows = [(1, True, "99", "CAT 99", "1", f"{i:03d}", s, *flags) for i, s in enumerate(scores)]
    schema = ("providerid long, ismddo boolean, rollup_category_key string, rollup_category string, level string, "
              "payergroupnumber string, compscore double, bh_flag int, fm_flag int, peds_flag int, uncat_flag int")
    return spark.createDataFrame(rows, schema)


def test_office_visit_cohort_means(spark):
    cases = {
        (0, 1, 0, 0): 0.75, (0, 0, 1, 0): 0.75, (1, 0, 0, 0): 0.6, (0, 0, 0, 1): 0.7, (1, 1, 0, 0): 0.75,
    }
    frames = None
    for i, flags in enumerate(cases):
        frame = candidates_frame(spark, [0.9, 0.8, 0.7, 0.6, 0.5, 0.1], flags).withColumn("providerid", F.lit(i).cast("bigint"))
        frames = frame if frames is None else frames.unionByName(frame)
    averages = office_visits.cohort_averages(frames)
    got = {r.providerid: r.officevisitscore for r in office_visits.office_visit_scores(averages).collect()}
    assert got == {i: pytest.approx(v) for i, v in enumerate(cases.values())}


def test_payer_copies_fill_the_best_four(spark):
    candidates = candidates_frame(spark, [0.9] * 6 + [0.5] * 6, (0, 1, 0, 0))
    averages = office_visits.cohort_averages(candidates)
    assert office_visits.office_visit_scores(averages).first().officevisitscore == pytest.approx(0.9)

