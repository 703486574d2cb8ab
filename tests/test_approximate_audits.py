"""Approximate distinct counts stay within their allowed error of the exact counts."""

import pytest

from carescore.plans import queries


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_provider_count_within_two_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = queries.qa_provider_count(spark, folder).first().providers
    approx = queries.qa_provider_count_approx(spark, folder).first().providers
    assert abs(approx - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_pairs_per_payer_within_three_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = {r.payergroupnumber: r.provider_categories for r in queries.qa_scores_by_payer(spark, folder).collect()}
    approx = {r.payergroupnumber: r.provider_categories for r in queries.qa_scores_by_payer_approx(spark, folder).collect()}
    assert set(approx) == set(exact)
    within = [abs(approx[g] - exact[g]) <= 0.03 * exact[g] for g in exact]
    assert sum(within) >= 0.95 * len(within)
