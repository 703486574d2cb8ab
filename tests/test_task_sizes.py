"""Larger tables are shared by more tasks instead of larger ones."""

import re

import pytest
from helpers import categories, make_sources, merge, provider_rows

from carescore.operators import audits, pillars, roster
from carescore.operators.task_sizes import tasks_for
from carescore.plans import ScoringPlan, network_cover, queries
from carescore.plans.run import provider_copartitioning

SCORES = "providerid bigint, rollup_category_key string, rollup_category string, payergroupnumber string, compscore double"


@pytest.fixture(scope="module")
def scores(spark):
    return spark.createDataFrame([(n, "9", "CAT", "001", float(n)) for n in range(100)], SCORES)


def test_tasks_grow_with_the_rows(spark):
    assert [tasks_for(spark.range(rows), 10, least=4) for rows in (0, 40, 41, 1000)] == [4, 4, 5, 100]


def test_pillars_are_joined_by_tasks_of_few_providers(spark, monkeypatch):
    for module in (roster, pillars):
        monkeypatch.setattr(module, "PROVIDERS_PER_TASK", 2)
    providers = [provider_rows(n) for n in range(50)]
    plan = ScoringPlan(make_sources(spark, merge(categories((10, 99, "CAT 99", 1)), *providers)))
    with provider_copartitioning(spark):
        assert plan.category_pillars.rdd.getNumPartitions() == 25
    assert plan.category_pillars.count() == 50


def test_offers_are_gathered_by_tasks_of_few_scores(spark, scores, monkeypatch):
    monkeypatch.setattr(network_cover, "SCORES_PER_TASK", 5)
    physicians = spark.createDataFrame([], "providerid bigint, state string, updated_at timestamp")
    plan = network_cover.provider_offers(scores, physicians)._jdf.queryExecution().executedPlan().toString()
    # The first aggregate over the scores, printed last of its branch, reads rows that were dealt out already.
    assert re.search(r"partial_collect_set[^\n]*\n[^\n]*Exchange hashpartitioning\(providerid#\d+L, 20\)", plan)


def test_scores_are_compared_by_tasks_of_few_scores(spark, scores, monkeypatch):
    monkeypatch.setattr(audits, "SCORES_PER_TASK", 5)
    assert audits.score_changes(scores, scores).rdd.getNumPartitions() == 20


def test_a_larger_look_up_table_has_more_buckets(spark, data_dir, monkeypatch):
    monkeypatch.setattr(queries, "ROWS_PER_BUCKET", 1000)
    before = {table.name for table in spark.catalog.listTables()}
    queries.provider_lookup_table(spark, f"{data_dir}/sf0.001", buckets=2)
    (table,) = {table.name for table in spark.catalog.listTables() if table.name.startswith("provider_lookup_")} - before
    described = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    assert int(described["Num Buckets"]) > 2
