"""The score comparison of two runs against a direct Python comparison of their published rows."""

from collections import defaultdict

import pytest

from carescore.config import DEFAULT_CONFIG
from carescore.operators import audits
from carescore.plans import ScoringPlan, queries
from carescore.sources import load_sources


def _per_key(rows):
    out = defaultdict(list)
    for r in rows:
        out[(r.providerid, r.rollup_category_key, r.payergroupnumber, r.rollup_category)].append(r.compscore)
    return out


def test_score_changes_equal_a_direct_comparison(spark, data_dir):
    sources = load_sources(spark, f"{data_dir}/sf0.001")
    current = ScoringPlan(sources).published
    updated = ScoringPlan(sources, DEFAULT_CONFIG.with_weights(queries.UPDATED_WEIGHTS)).published
    got = {(r.providerid, r.rollup_category_key, r.payergroupnumber, r.rollup_category): r
           for r in audits.score_changes(current, updated).collect()}
    before, after = _per_key(current.collect()), _per_key(updated.collect())
    assert set(got) == set(before) | set(after)
    for key, row in got.items():
        b, a = before.get(key), after.get(key)
        if b is None:
            assert row.status == "added" and row.updated_rows == len(a)
        elif a is None:
            assert row.status == "dropped" and row.current_rows == len(b)
        else:
            assert (row.current_score, row.updated_score) == (pytest.approx(max(b)), pytest.approx(max(a)))
            same = sorted(a) == sorted(b)
            assert row.status == ("unchanged" if same else "changed")
            assert row.change == pytest.approx(max(a) - max(b))
    assert {r.status for r in got.values()} >= {"changed"}


def test_a_lesser_score_of_a_key_counts_as_a_change(spark):
    schema = "providerid bigint, rollup_category_key string, rollup_category string, payergroupnumber string, compscore double"
    before, after = ([(1, "9", "CAT", "001", score) for score in scores] for scores in ((80.0, 60.0), (80.0, 10.0)))
    row = audits.score_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).first()
    assert row.status == "changed" and row.change == 0
