"""Hand-computed cases of the reports, the weights update and the published and kept scores (made-up rows)."""

import datetime as dt
from decimal import Decimal as D

import pytest

from carescore.operators import freshness, score_feed, weight_loads
from carescore.operators.scoring import active_weights, weights_frame
from carescore.plans.history import ScoreHistory
from carescore.plans.run import RunStopped, ScoringRun
from carescore.sources import load_sources

from helpers import make_sources

PUBLISHED = "providerid bigint, rollup_category_key string, rollup_category string, payergroupnumber string, compscore double"


def day(month: int, number: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, number, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("report", [score_feed.provider_score_feed])
def test_scores_are_dealt_out_before_they_are_gathered(spark, capsys, report):
    published = spark.createDataFrame([(1, "7", "CAT", "001", 90.0)], PUBLISHED)
    places = "providerid bigint, npi bigint, practicename string, state string, zip string, updated_at timestamp"
    report(published, spark.createDataFrame([(1, 2, "made up", "TX", "1044", day(1))], places)).explain()
    # memory would follow the rows of a file, not its size
    assert "partial_max(compscore" not in capsys.readouterr().out


def test_latest_valid_weights_are_active_and_faulty_ones_refused(spark):
    def load(level, date, *weights):
        return (level, *[None if w is None else D(w) for w in weights], date)

    old, new = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    good = ("0.20", "0.20", "0.20", "0.20", "0.20")
    loads = [
        load(1, old, *good), load(1, new, *good), load(1, new, *good), load(2, old, *good),
        load(2, new, "0.30", *good[1:]), load(3, new, None, *good[1:]), load(5, new, *good),
        load(4, new, "1.20", "-0.80", *good[2:]), load(None, new, *good),
    ]
    columns = "relexweight qmweight peweight aocweight costweight".split()
    schema = f"level int, {', '.join(f'{c} decimal(3,2)' for c in columns)}, date date"
    checked = weight_loads.checked_loads(spark.createDataFrame(loads, schema))
    got = {(r.level, r.date): r.activeflag for r in weight_loads.updated_weights(checked).collect()}
    assert got == {(1, old): False, (1, new): True, (2, old): True}
    assert {r.level: r.reason for r in checked.where("reason is not null").collect()} == {
        2: "the weights do not add up to 1", 3: "a weight is absent", 4: "a weight is outside 0 to 1",
        5: "unknown level", None: "unknown level",
    }


def test_freshness_counts_late_and_undated_providers(spark):
    src = make_sources(
        spark,
        {
            "cost_ntiles": [{"providerid": 1, "loaded_at": day(1)}, {"providerid": 1, "loaded_at": day(5)}, {"providerid": 2, "loaded_at": day(4)}],
            "aoc_scores": [{"providerid": 1}, {"providerid": 1}, {"providerid": 2}, {"providerid": 3}],
            "patient_experience": [{"_c0": 8}],
        },
    )
    log = [(1, "aoc_scores", day(2)), (2, "aoc_scores", None), (9, "aoc_scores", day(6)), (8, "patient_experience", day(5)), (1, "other", day(1))]
    loads = freshness.provider_loads(src, spark.createDataFrame(log, "providerid bigint, source string, loaded_at timestamp"))
    got = {r.source: tuple(r)[3:] for r in freshness.source_freshness(loads, day(4)).collect()}
    assert got == {
        "cost_ntiles": (2, 1, 0), "aoc_scores": (3, 0, 2), "patient_experience": (1, 1, 0),
        "experience_ranks": (0, 0, 0), "quality_scores": (0, 0, 0),
    }
    assert {tuple(r)[:2] for r in freshness.late_providers(loads, day(4)).collect()} == {("cost_ntiles", 1), ("patient_experience", 8)}


def test_a_repeated_run_replaces_its_own_history_only(spark, scratch):
    history = ScoreHistory(spark, f"{scratch}/history")
    for month, score in ((4, 1.0), (2, 2.0), (4, 3.0)):
        history.add(day(month), spark.createDataFrame([(1, "7", "CAT", "001", score)] * 2, PUBLISHED))
    read = history.read()
    assert read.columns[0] == "as_of" and "version" not in read.columns
    assert sorted((r.as_of.month, r.compscore) for r in read.collect()) == [(2, 2.0), (2, 2.0), (4, 3.0), (4, 3.0)]
    # The rows of a run that stopped before it was listed stay unread.
    read.write.parquet(f"{scratch}/history/entry=stopped")
    assert history.read().count() == 4
    as_of, rows = history.latest()
    assert as_of == day(4) and [r.compscore for r in rows.collect()] == [3.0, 3.0]


def test_published_names_show_the_latest_finished_run(spark, data_dir, scratch):
    sources = load_sources(spark, f"{data_dir}/sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS published_scores")
    first = ScoringRun(sources, f"{scratch}/run")
    rows = first.run().count()
    first.publish("published_scores")

    def counts():
        names = ("provider_composite_scores", "composite_score_detail")
        return [spark.table(f"published_scores.{n}").select("providerid").agg({"providerid": "count"}).first()[0] for n in names]

    before = counts()
    assert before == [rows, first.detail().count()]
    fewer = sources.replace(physicians=sources.physicians.where("providerid % 2 = 0"))
    with pytest.raises(RunStopped):
        ScoringRun(fewer, f"{scratch}/run", fresh=True).run(stop_after="composite_score_detail")
    assert counts() == before
    second = ScoringRun(fewer, f"{scratch}/run")
    with pytest.raises(ValueError):
        ScoringRun(fewer, f"{scratch}/unfinished").export(f"{scratch}/nothing")
    assert second.run().count() < rows
    second.export(f"{scratch}/copy")
    for name in ("provider_composite_scores", "composite_score_detail"):
        copied, named = spark.read.parquet(f"{scratch}/copy/{name}"), spark.table(f"published_scores.{name}")
        assert copied.columns == named.columns and copied.exceptAll(named).isEmpty() and named.exceptAll(copied).isEmpty()
    assert counts() == [second.published().count(), second.detail().count()]
