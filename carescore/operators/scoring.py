"""Imputation, eligibility, missing-weight denominators and the composite score.

The weights table drives both the weighted sum and the points a zero pillar
forfeits (100 x its weight), so a new set of weights changes both at once.
It has one row per level of care, a handful, so joins broadcast it: scored rows
are never shuffled by their level.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegerType, StructField, StructType

from carescore.config import DEFAULT_CONFIG, ScoringConfig
from carescore.operators.pillars import GRAIN, PILLARS

WEIGHT_COLUMNS = {
    "relex_score": "relexweight",
    "cqm_final": "qmweight",
    "pe_score": "peweight",
    "aoc_score": "aocweight",
    "cost_score": "costweight",
}
MISSING_COLUMNS = {
    "relex_score": "relex_score_missing",
    "cqm_final": "cqm_score_missing",
    "pe_score": "pe_score_missing",
    "aoc_score": "aoc_score_missing",
    "cost_score": "cost_score_missing",
}
# Column order of the scored rows: the collapse grain, the pillars, flag, forfeited points, den, num, score.
SCORED_COLUMNS = (
    *GRAIN, *PILLARS, "scoreflag",
    "relex_score_missing", "cqm_score_missing", "pe_score_missing", "aoc_score_missing", "cost_score_missing",
    "missingscores", "den", "num", "compscore",
)

WEIGHTS_SCHEMA = StructType(
    [
        StructField("level", IntegerType(), False),
        StructField("relexweight", DecimalType(3, 2), False),
        StructField("qmweight", DecimalType(3, 2), False),
        StructField("peweight", DecimalType(3, 2), False),
        StructField("aocweight", DecimalType(3, 2), False),
        StructField("costweight", DecimalType(3, 2), False),
        StructField("activeflag", BooleanType(), False),
        StructField("date", DateType(), False),
    ]
)


def weights_frame(spark: SparkSession, config: ScoringConfig = DEFAULT_CONFIG, load_date: dt.date | None = None) -> DataFrame:
    """The weights of config as rows of the weights table, active, loaded on load_date (today by default)."""
    day = load_date or dt.date.today()
    rows = [(*w.as_row(), True, day) for w in config.weights]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)


def active_weights(weights_table: DataFrame) -> DataFrame:
    """Active weight rows keyed by level as text; a level with more than one active row is an error."""
    active = weights_table.where(F.col("activeflag"))
    repeated = active.groupBy("level").count().where("count > 1").first()
    if repeated is not None:
        raise ValueError(f"the weights table has more than one active row for level {repeated['level']}")
    return active.select(F.col("level").cast("string").alias("level"), *WEIGHT_COLUMNS.values())


def impute_pillars(complete: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Absent pillars take their defaults; a real zero stays zero."""
    return complete.withColumns(
        {
            "relex_score": F.coalesce(F.col("relex_score"), F.lit(config.relex_default)),
            "pe_score": F.coalesce(F.col("pe_score"), F.lit(config.pe_default)),
            "cost_score": F.coalesce(F.col("cost_score"), F.lit(config.cost_default)),
            "cqm_final": F.coalesce(F.col("cqm_final"), F.lit(config.cqm_default).cast("decimal(18,6)")),
        }
    )


def eligibility(config: ScoringConfig = DEFAULT_CONFIG) -> Column:
    """'Score' when any rule holds: an MD/DO office visit, or a level rule outside office visits."""
    md_do = F.coalesce(F.col("ismddo"), F.lit(False))
    office_visit = F.col("rollup_category") == config.office_visit_category
    rule = md_do & office_visit
    for level, md_do_only, required in config.eligibility_rules:
        holds = ~office_visit & (F.col("level") == level)
        for pillar in required:
            holds = holds & (F.col(pillar) > 0)
        rule = rule | ((md_do & holds) if md_do_only else holds)
    return F.when(rule, F.lit("Score")).otherwise(F.lit("No Score"))


def flag_eligibility(imputed: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    return imputed.withColumn("scoreflag", eligibility(config))


def missing_weight_denominator(flagged: DataFrame, weights: DataFrame) -> DataFrame:
    """Forfeited points per zero pillar on scored rows, their sum and den = 100 - sum.

    Every row of flagged is kept; scored_payer_groups gives each different one
    once.  weights is the output of active_weights.  Rows without weights for their
    level (a blank level) and unscored rows forfeit nothing.
    """
    with_weights = flagged.join(F.broadcast(weights), "level", "left")
    scored = F.col("scoreflag") == "Score"
    # A level without weights (NULL weight) forfeits nothing.
    points = {
        MISSING_COLUMNS[p]: F.coalesce(F.when(scored & (F.col(p) == 0), (F.col(w) * 100).cast("int")), F.lit(0))
        for p, w in WEIGHT_COLUMNS.items()
    }
    total = functools.reduce(operator.add, [F.col(c) for c in MISSING_COLUMNS.values()])
    return (
        with_weights.withColumns(points)
        .withColumn("missingscores", total)
        .withColumn("den", F.lit(100) - F.col("missingscores"))
        .select(*SCORED_COLUMNS[: SCORED_COLUMNS.index("den") + 1])
    )


def composite_score(denominators: DataFrame, weights: DataFrame) -> DataFrame:
    """num = sum of pillar x weight on scored rows (exact decimals), compscore = num / den.

    num is NULL on unscored rows and where the level has no weights;
    compscore is NULL when num is NULL or den is 0.  Not yet scaled by 100.
    """
    total = functools.reduce(operator.add, [F.col(p) * F.col(w) for p, w in WEIGHT_COLUMNS.items()])
    num = F.when(F.col("scoreflag") == "Score", total)
    return (
        denominators.join(F.broadcast(weights), "level", "left")
        .withColumn("num", num.cast("double"))
        .withColumn("compscore", F.try_divide(F.col("num"), F.col("den").cast("double")))
        .select(*SCORED_COLUMNS)
    )


def as_double_pillars(df: DataFrame) -> DataFrame:
    """Pillars as doubles, the numeric spelling shown in scored stages and the detail table."""
    return df.withColumns({p: F.col(p).cast("double") for p in PILLARS if p in df.columns})
