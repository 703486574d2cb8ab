"""Late cost rows, unused pillar rows and the look-up of stage rows, on made-up sources."""

import datetime as dt

import pytest
from helpers import LOADED, categories, make_sources, provider_rows

from carescore.operators import spot_check, unused_pillars
from carescore.operators.roster import roster_filtered
from carescore.plans.current_scores import CurrentScores

LATER = LOADED + dt.timedelta(days=60)


def merged(*parts):
    tables = {}
    for part in parts:
        for name, rows in part.items():
            tables.setdefault(name, []).extend(rows)
    return tables


def test_refresh_replaces_only_providers_with_later_costs(spark, scratch):
    late = provider_rows(2, cost={"001": [20, 90]})
    late["cost_ntiles"][1]["loaded_at"] = LATER
    src = make_sources(spark, merged(categories((10, 99, "CAT 99", 1)), provider_rows(1), late))
    scores = CurrentScores(spark, f"{scratch}/scores")

    def read(df):
        return {r.providerid: (round(r.compscore, 6), r.refreshed) for r in df.collect()}

    before = read(scores.start(src, LOADED))
    assert {refreshed for _, refreshed in before.values()} == {False}
    after = read(scores.refresh(src))
    # The cost pillar rises from 20 to 90 at a weight of 0.20.
    assert after == {1: before[1], 2: (round(before[2][0] + 14, 6), True)}
    assert read(scores.refresh(src)) == {p: (score, False) for p, (score, _) in after.items()}


def test_refresh_needs_a_start(spark, scratch):
    with pytest.raises(ValueError):
        CurrentScores(spark, f"{scratch}/none").refresh(make_sources(spark, {}))


def test_unused_rows_match_no_roster_row(spark):
    rows = merged(categories((10, 99, "CAT 99", 1)), provider_rows(1))
    rank = {"providerid": 1, "rollup_category_key": 99, "rank_combined": 5}
    rows["experience_ranks"] += [{**rank, "rollup_category": " cat 99 "}, {**rank, "rollup_category": "OTHER"}, rank]
    cost = rows["cost_ntiles"][0]
    rows["cost_ntiles"] += [{**cost, "payergroup": None}, {**cost, "specialtyid": 11}, {**cost, "providerid": 7}]
    rows["aoc_scores"] += [{"providerid": 7, "domain": "D1"}] * 2
    src = make_sources(spark, rows)
    unused = unused_pillars.unused_pillar_rows(roster_filtered(src), src)
    got = {n: tuple(unused_pillars.unused_row_counts(n, src.tables[n], u).first())[1:] for n, u in unused.items()}
    assert got == {
        "aoc_scores": (3, 2, 1, 0), "quality_scores": (1, 0, 0, 0), "patient_experience": (1, 0, 0, 0),
        "experience_ranks": (4, 3, 1, 1), "cost_ntiles": (4, 3, 2, 0),
    }


def test_spot_check_finds_rows_of_every_stage_with_the_columns(spark):
    stages = {
        "text": spark.createDataFrame([(1, "A", "7"), (2, None, "")], "providerid bigint, level string, cost_score string"),
        "number": spark.createDataFrame([(1, 7.0), (1, 7.0)], "providerid bigint, cost_score double"),
    }

    def found(**conditions):
        return sorted((r.stage, r.providerid, r.cost_score) for r in spot_check.stage_rows(stages, conditions).collect())

    assert found(cost_score=7) == [("number", 1, 7.0), ("number", 1, 7.0), ("text", 1, 7.0)]
    assert found(level=None) == [("text", 2, None)]
    assert found(level="a") == []
    assert len(found()) == 4
    with pytest.raises(ValueError):
        found(nothing=1)
