"""Cube, sketches, panels, feed, look-up table and the watch on late costs, against plain results on made-up rows."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from carescore.operators import score_feed
from carescore.plans.network_cover import network_panels, provider_offers

PUBLISHED = "providerid bigint, rollup_category_key string, rollup_category string, payergroupnumber string, compscore double"
PHYSICIANS = "providerid bigint, npi bigint, practicename string, state string, zip string, updated_at timestamp"


def day(month, number=1):
    return dt.datetime(2024, month, number, tzinfo=dt.timezone.utc)


def physicians(spark, states):
    rows = [(p, 100 + p, None, s, "1044-0021", day(2)) for p, s in states.items()]
    rows += [(p, 1, "old", "ZZ", "99999", day(1)) for p in states]  # older rows don't count
    return spark.createDataFrame(rows + rows[:3], PHYSICIANS)


@pytest.fixture(scope="module")
def scores():
    made = np.random.default_rng(1)
    return [(int(made.integers(0, 60)), str(made.integers(0, 9)), "CAT", "ab"[made.integers(0, 2)], float(made.normal(60, 9))) for _ in range(3000)]


def test_panels_are_those_of_the_greedy_choice(spark, scores, scratch, monkeypatch):
    monkeypatch.setattr("carescore.plans.network_cover.ROUNDS_PER_REWRITE", 2)
    rows = [r for r in scores if (r[0] * 7 + int(r[1])) % 11 < 3]
    states = {p: (None, "TX", "OH")[p % 3] for p in range(60)}
    offers = provider_offers(spark.createDataFrame(rows, PUBLISHED), physicians(spark, states))
    got = sorted(map(tuple, network_panels(offers, scratch).collect()), key=str)
    expected = []
    for state in (None, "TX", "OH"):
        of = defaultdict(set)
        for p, k, _, g, _ in rows:
            if states[p] == state:
                of[p].add((k, g))
        left, covered, pick = set().union(*of.values()), 0, 0
        while left:
            best = min(of, key=lambda p: (-len(of[p] & left), p))
            new, pick = len(of[best] & left), pick + 1
            covered += new
            left -= of[best]
            expected.append((state, pick, best, new, covered))
    assert got == sorted(expected, key=str) and len(got) > 9


def test_feed_has_one_record_per_provider(spark):
    rows = [(1, "9", "B", "001", 5.0), (1, "10", "A", "MLP", 7.0), (1, "10", "A", "MLP", 8.0), (2, "9", "B", "001", 1.0)]
    feed = score_feed.provider_score_feed(spark.createDataFrame(rows, PUBLISHED), physicians(spark, {1: "TX", 3: "OH"}))
    got = {r.providerid: (r.npi, r.practicename, r.state, r.zip, [tuple(s) for s in r.scores]) for r in feed.collect()}
    assert got == {
        1: (101, None, "TX", "01044", [("10", "A", "MLP", 8.0), ("9", "B", "001", 5.0)]),
        2: (None, None, None, None, [("9", "B", "001", 1.0)]),
    }


def test_a_look_up_reads_one_bucket(spark, scores, scratch):
    score_feed.write_lookup_table(spark.createDataFrame(scores, PUBLISHED), "lookup_of_made_up_scores", f"{scratch}/lookup", 16)
    found = spark.table("lookup_of_made_up_scores").where("providerid = 7")
    assert Counter(map(tuple, found.collect())) == Counter(r for r in scores if r[0] == 7)
    key = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    spark.conf.set(key, "false")  # only then does the plan name the buckets
    try:
        plan = spark.table("lookup_of_made_up_scores").where("providerid = 7")._jdf.queryExecution().toString()
    finally:
        spark.conf.unset(key)
    assert "SelectedBucketsCount: 1 out of 16" in plan
