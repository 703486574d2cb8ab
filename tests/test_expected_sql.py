"""Every query with SQL of its own against that SQL on DuckDB, over the shared test tables."""

import os

import pytest
from helpers import assert_same_bag, duck_over

from carescore.plans import queries
from carescore.plans.expected_sql import checked_queries, expected_sql, inputs

# The tables with nulls, repeats and repeated keys, for the stages that handle them.
ODD_QUERIES = (
    "care_roster", "roster_payer_groups", "pillar_collapse", "payer_complete", "missing_weight_denominator",
    "category_composite_scores", "office_visit_cohorts", "office_visit_scores", "composite_score_detail",
    "provider_composite_scores", "qa_text_max_divergence", "qa_duplicate_score_keys", "source_intake_profile",
)


@pytest.fixture(scope="module")
def stage_table(spark):
    """Results of stages, computed once per folder."""
    known = {}

    def table(folder, name):
        if (folder, name) not in known:
            known[folder, name] = getattr(queries, name)(spark, folder).toArrow()
        return known[folder, name]

    return table


def _compare(folder, name, stage_table):
    con = duck_over(folder)
    for stage in inputs(name):
        con.register(stage, stage_table(folder, stage))
    result = con.execute(expected_sql(name))
    columns, wanted = [d[0].lower() for d in result.description], result.fetchall()
    found = stage_table(folder, name)
    assert [c.lower() for c in found.column_names] == columns
    con.register("found", found)
    assert_same_bag(con.execute("SELECT * FROM found").fetchall(), wanted)


@pytest.mark.parametrize("name", sorted(checked_queries()))
def test_matches_expected_sql(data_dir, name, stage_table):
    _compare(f"{data_dir}/sf0.001", name, stage_table)
