"""Reliability, fitted weights, intervals and the dated roster, against plain versions on made-up rows."""

import datetime as dt
import itertools
import math
from decimal import Decimal

import numpy as np
import pytest
from helpers import assert_same_bag, categories, make_sources, merge, provider_rows

from carescore.config import DEFAULT_CONFIG
from carescore.operators import office_visit_intervals, roster, scoring, weight_fit
from carescore.operators.office_visits import cohort_averages
from carescore.operators.reliability import reliable_pillars
from carescore.plans import ScoringPlan

NUMERIC = DEFAULT_CONFIG.with_numeric_max()


def day(text):
    return None if text is None else dt.date.fromisoformat(text)


def test_roster_as_of_any_date(spark):
    dimensions = categories((10, 99, "CAT 99", None), (11, 200, "CAT 200", None), (12, 304, "CAT 304", None))
    levels = [(99, 1, "2023-01-01"), (99, 2, "2023-06-01"), (99, 3, "2023-06-01"), (200, None, "2023-02-01"), (200, 2, None)]
    dimensions["care_levels"] = [{"rollup_category_key": k, "level": n, "effective_date": day(d)} for k, n, d in levels]
    held = [(1, 10, "2023-01-01"), (1, 10, "2023-09-01"), (1, 11, "2023-05-31"), (2, 12, "2023-03-01"), (2, 10, None)]
    src = make_sources(spark, merge(dimensions, {
        "physicians": [{"providerid": 1, "ismddo": True}, {"providerid": 2, "ismddo": False}, {"providerid": 3}],
        "provider_specialties": [{"providerid": p, "specialtyid": s, "effective_date": day(d)} for p, s, d in held],
    }))
    for date in ("2022-12-31", "2023-01-01", "2023-05-30", "2023-05-31", "2023-06-01", "2024-01-01"):
        expected = set()
        for p, s, since in held:
            if since is not None and since <= date:
                key = {10: "99", 11: "200", 12: "304"}[s]
                past = [(d, n or 0) for k, n, d in levels if str(k) == key and d is not None and d <= date]
                level = str(max(past)[1] or "") if past else ""
                expected.add((p, p == 1, str(s), f"S{s}", f"CAT {key}", key, "4" if key == "304" else level))
        got = roster.roster_as_of(src, day(date)).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == expected


RELIABLE = merge(
    categories((10, 99, "CAT 99", 1)), *[provider_rows(i, relex=r, cqm=c, pe=e) for i, r, c, e in
                                         ((1, 90, "0.9", 50), (2, 50, "0.5", 80), (3, 0, "0.1", 20), (4, None, "0.7", None))]
)
for number, row in enumerate(RELIABLE["experience_ranks"]):
    row["case_volume"] = (0, 100_000, 5)[number]
for number, row in enumerate(RELIABLE["quality_scores"]):
    row["measurecount"] = (2, 100_000, 30, 0)[number]


def test_few_cases_pull_a_pillar_to_its_mean(spark):
    src = make_sources(spark, merge(RELIABLE, {"quality_scores": RELIABLE["quality_scores"][:1] * 3}))
    plan = ScoringPlan(src, NUMERIC)
    got = reliable_pillars(plan.pillar_tables, src)
    relex = {r.providerid: r.relex_score for r in got.relex.collect()}
    assert relex[1] == 70 and relex[2] == pytest.approx(50, abs=0.01) and relex[3] == 0  # mean of 90 and 50
    cqm = {r.providerid: r.cqm_final for r in got.cqm.collect()}
    assert cqm == pytest.approx({1: (2 * 0.9 + 30 * 0.55) / 32, 2: 0.5, 3: (0.1 + 0.55) / 2, 4: 0.55}, abs=1e-4)
    pe, mean = {r.providerid: r.pe_score for r in got.pe.collect()}, (61 + 80 + 20) / 3
    assert pe == pytest.approx({1: (610 + 30 * mean) / 40, 2: (800 + 30 * mean) / 40, 3: (200 + 30 * mean) / 40})


def test_without_pull_scores_stay(spark):
    plan, same = (ScoringPlan(make_sources(spark, RELIABLE), NUMERIC) for _ in range(2))
    plan.pillar_tables = reliable_pillars(plan.pillar_tables, plan.src, half_weight_cases=0)
    assert_same_bag(plan.published.collect(), same.published.collect())


def test_performance_is_averaged_over_distinct_rows(spark):
    rows = [(1, "A", "0.5"), (1, "A", "0.5"), (1, "B", "0.7"), (1, "C", None), (2, "A", None)]
    details = [{"providerid": p, "domain": d, "performancemeasurescore": v and Decimal(v)} for p, d, v in rows]
    got = weight_fit.performance_outcome(make_sources(spark, {"quality_domain_details": details}).quality_domain_details)
    assert {r.providerid: r.outcome for r in got.collect()} == {1: pytest.approx(60), 2: None}


def test_planted_weights_come_back(spark):
    made, rows, outcomes = np.random.default_rng(4), [], []
    planted = {"1": (0.2, 0.35, 0.15, 0.1, 0.2), "2": (0, 0, 1, 0, 0), "3": (0.5, 0, 0, 0.5, 0)}
    for provider, (level, weights) in enumerate(list(planted.items()) * 40):
        pillars = made.integers(1, 100, 5).tolist()
        rows.append((provider, level, "CAT", "Score", *map(float, pillars)))
        outcomes.append((provider, float(np.dot(weights, pillars))))
    rows += [(0, "1", "OFFICE VISIT", "Score", *[1.0] * 5), (0, "1", "CAT", "No Score", *[1.0] * 5), (0, "", "CAT", "Score", *[1.0] * 5)]
    columns = ", ".join(f"{p} double" for p in scoring.WEIGHT_COLUMNS)
    scores = spark.createDataFrame(rows, f"providerid bigint, level string, rollup_category string, scoreflag string, {columns}")
    got = weight_fit.fitted_level_weights(scores, spark.createDataFrame(outcomes, "providerid bigint, outcome double")).collect()
    assert {r.level: r[1:6] for r in got} == {level: pytest.approx(w, abs=1e-6) for level, w in planted.items()}
    assert all(r.fitted_rows == 40 and r.mean_squared_error < 1e-9 for r in got)


def test_no_other_weights_are_better():
    made = np.random.default_rng(6)
    for _ in range(30):
        x, y = made.normal(size=(50, 5)) + made.normal(size=5), made.normal(size=50)
        products = (x - y[:, None]).T @ (x - y[:, None])
        best = weight_fit.least_squares_weights(products)
        assert best.min() >= 0 and best.sum() == pytest.approx(1)
        others = made.dirichlet(np.full(5, 0.3), 3000)
        others = np.concatenate([others, 0.99 * best + 0.01 * others])
        assert best @ products @ best <= np.einsum("ni,ij,nj->n", others, products, others).min() + 1e-9


def chances(rows, best):
    """Every possible score of resampled categories with its chance, from all combinations of up to five draws."""
    keys = sorted({k for k, _ in rows})
    poisson = [math.exp(-1) / math.factorial(k) for k in range(6)]
    out = []
    for times in itertools.product(range(6), repeat=len(keys)):
        values = sorted((s for k, s in rows for _ in range(times[keys.index(k)])), reverse=True)[:best]
        if values:
            out.append((sum(values) / len(values), math.prod(poisson[t] for t in times)))
    total = sum(c for _, c in out)
    return [(s, c / total) for s, c in out]


def test_intervals_cut_off_a_twentieth_on_each_side(spark):
    made = np.random.default_rng(9)
    flags = {1: (0, 1, 0, 0), 2: (1, 0, 1, 0), 3: (0, 0, 1, 0), 4: (0, 0, 0, 1), 5: (0, 1, 0, 0), 6: (None,) * 4}
    rows = {p: [(str(k), float(made.integers(20, 90)) / 100) for k in range(4) for _ in range(2)] for p in flags}
    rows[5] = [("7", 0.5)] * 6
    schema = "providerid bigint, ismddo boolean, rollup_category_key string, compscore double, bh_flag int, fm_flag int, peds_flag int, uncat_flag int"
    table = [(p, True, k, s, *flags[p]) for p in rows for k, s in rows[p]] + [(1, True, "9", None, *flags[1])]
    def intervals(order):
        candidates = spark.createDataFrame(order, schema)
        found = office_visit_intervals.office_visit_score_intervals(candidates, cohort_averages(candidates))
        return sorted(map(tuple, found.collect()))

    got = intervals(table)
    assert got == intervals(table[::-1])
    assert [r[0] for r in got] == [1, 2, 3, 4, 5] and got[4][1:] == (0.5, 0.5, 0.5)
    for p, score, lower, upper in got[:4]:
        possible = chances(rows[p], {1: 4, 2: None, 3: 4, 4: 5}[p])
        for bound, percent in ((lower, 5), (upper, 95)):
            assert sum(c for s, c in possible if s < bound - 1e-9) <= (percent + 3) / 100
            assert sum(c for s, c in possible if s <= bound + 1e-9) >= (percent - 3) / 100
        assert lower <= upper
