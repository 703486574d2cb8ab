"""Hand-computed cases of every audit over a few made-up rows."""

import re

import pytest

from carescore.operators import audits

DETAIL = (
    "providerid bigint, ismddo boolean, rollup_category_key string, rollup_category string, level string, payergroupnumber string, "
    "aoc_score double, relex_score double, pe_score double, cost_score double, cqm_final double, scoreflag string, "
    "den int, num double, compscore double"
)
ROWS = [
    (1, True, "23", "CAT 23", "1", "001", 10.0, 80.0, 61.0, 9.0, 0.5, "Score", 100, 50.0, 0.50),
    (1, True, "23", "CAT 23", "1", "003", 20.0, 80.0, 61.0, 85.0, 0.5, "Score", 100, 60.0, 0.60),
    (1, True, "7", "CAT 7", "2", "001", 0.0, 40.0, 90.0, 0.0, 0.7, "Score", 80, 76.0, 0.95),
    (12, False, "3", "CAT 3", "4", "001", 0.0, 0.0, 70.0, 30.0, 0.0, "Score", 100, 70.1, 0.701),
    (12, None, "3", "CAT 3", "4", "001", 0.0, 0.0, 70.0, 30.0, 0.0, "Score", 100, 70.1, 0.701),
    (12, False, "485", "OFFICE VISIT", "", "001", 0.0, 0.0, 0.0, 0.0, 0.0, "Score", 0, 0.0, 0.70),
    (12, False, "485", "OFFICE VISIT", "", "003", 0.0, 0.0, 0.0, 0.0, 0.0, "Score", 0, 0.0, None),
    (3, True, "23", "CAT 23", "3", "001", 5.0, 5.0, 5.0, 5.0, 5.0, "No Score", 100, None, None),
]


@pytest.fixture(scope="module")
def detail(spark):
    return spark.createDataFrame(ROWS, DETAIL)


@pytest.fixture(scope="module")
def published(spark):
    rows = [(r[0], r[2], r[3], r[5], 100 * r[14]) for r in ROWS if r[11] == "Score" and r[14] is not None]
    return spark.createDataFrame(
        rows, "providerid bigint, rollup_category_key string, rollup_category string, payergroupnumber string, compscore double"
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_counts_of_the_published_table(published):
    assert rows(audits.row_count(published)) == [(6,)]
    assert rows(audits.provider_count(published)) == [(2,)]
    assert rows(audits.category_count(published)) == [(4,)]
    assert rows(audits.office_visit_published(published)) == [(12, "485", "OFFICE VISIT", "001", 70.0)]
    # providers 1 and 12 with categories 23 and 3 are two pairs, although their texts join to the same
    assert rows(audits.scores_by_payer(published)) == [("001", 4), ("003", 1)]


def test_bands_are_closed_on_the_right(published):
    assert dict(rows(audits.score_bands(published))) == {"le50": 1, "50_60": 1, "60_70": 1, "70_80": 2, "80_90": 0, "gt90": 1}


def test_scored_rows_per_level_include_the_blank_one(detail):
    assert rows(audits.scores_by_level(detail)) == [("", 2), ("1", 2), ("2", 1), ("4", 2)]


def test_pillar_profile_averages_the_maxima_per_category(detail):
    # cost is compared as text, so 9 beats 85
    assert rows(audits.provider_pillar_profile(detail)) == [
        (1, 10.0, 60.0, 75.5, 4.5, pytest.approx(0.6)), (12, 0.0, 0.0, 70.0, 30.0, 0.0),
    ]


def test_pillar_coverage_holds_no_map_of_all_keys(detail, capsys):
    audits.pillar_coverage(detail, audits.coverage_conditions()).explain()
    plan = capsys.readouterr().out
    assert "keys=[providerid" in plan and not re.search(r"keys=\[providerid#\d+L?, ", plan)


def test_pillar_coverage(detail):
    assert rows(audits.pillar_coverage(detail, audits.coverage_conditions())) == [
        ("aoc", 1, 2), ("cost", 2, 3), ("pe", 2, 2), ("relex", 1, 3),
    ]
    assert rows(audits.cost_coverage(detail)) == [(3,)]


def test_grain_and_repeated_keys(detail):
    assert (1, "7", 1) in rows(audits.incomplete_payer_groups(detail))
    six = detail.limit(1).select("providerid", "rollup_category_key").crossJoin(detail.sparkSession.range(6))
    assert rows(audits.incomplete_payer_groups(six)) == []
    assert rows(audits.grain_check({"detail": detail})) == [("detail", 8, 7, 1)]
    assert rows(audits.duplicate_score_keys(detail)) == [(12, "3", "001", 2, 2, 1)]


def test_drill_down_and_outliers(detail):
    assert audits.provider_drilldown(detail, 12).count() == 4 and audits.provider_drilldown(detail, 12, "485").count() == 2
    found = [(r.check, r.providerid, r.rollup_category_key) for r in audits.score_outliers(detail).collect()]
    assert sorted(found) == sorted([
        ("level4", 12, "3"), ("level4", 12, "3"), ("no_cost", 1, "7"), ("den_lt_90", 1, "7"), ("score_gt_090", 1, "7"),
        ("den_lt_90", 12, "485"), ("den_lt_90", 12, "485"),
    ])
    assert audits.zero_denominator_rows(detail).count() == 2


def test_audits_of_empty_tables(detail, published):
    nothing, none = detail.limit(0), published.limit(0)
    assert rows(audits.row_count(none)) == rows(audits.provider_count(none)) == [(0,)]
    assert {n for _, n in rows(audits.score_bands(none))} == {0}
    assert {r[1:] for r in rows(audits.pillar_coverage(nothing, audits.coverage_conditions()))} == {(0, 0)}
