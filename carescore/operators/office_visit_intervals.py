"""How far an office-visit score depends on which care categories happen to be scored.

The score is formed again from many resamples of the provider's categories.
In each resample every category counts as often as a Poisson number with mean 1
says, which is what drawing categories with replacement comes to when there are
many.  The numbers come from a hash of provider, category and resample, so all
resamples are made in one pass over a provider's rows, no random state is kept,
and the result doesn't depend on how rows are split over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from carescore.config import DEFAULT_CONFIG, ScoringConfig

RESAMPLES = 600
LOW_PERCENT, HIGH_PERCENT = 5, 95

#: Chances of at most 0, 1, 2 ... draws at a mean of 1.
_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])


def draws(seeds: np.ndarray, resamples: int = RESAMPLES) -> np.ndarray:
    """Poisson numbers with mean 1, one row per resample and one column per seed."""
    mixed = seeds.astype(np.int64).view(np.uint64) + np.arange(1, resamples + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_AT_MOST, (mixed ^ (mixed >> np.uint64(31))) / 2.0**64, side="right")


def resampled_scores(seeds: np.ndarray, scores: np.ndarray, best: int | None, resamples: int = RESAMPLES) -> np.ndarray:
    """Sorted scores of all resamples with any row: the mean of the `best` highest rows, or of all rows.

    Rows with the same seed belong to one category and are drawn together.
    """
    order = np.lexsort((seeds, -scores))
    categories, category = np.unique(seeds[order], return_inverse=True)
    times = draws(categories, resamples)[:, category]
    if best is not None:
        before = np.cumsum(times, axis=1) - times
        times = np.clip(best - before, 0, times)
    counted = times.sum(axis=1)
    some = counted > 0
    return np.sort(times[some] @ scores[order] / counted[some])


@F.arrow_udf(StructType([StructField("lower", DoubleType()), StructField("upper", DoubleType())]))
def _interval(seeds: pa.Array, scores: pa.Array, best: pa.Array) -> pa.Array:
    out = []
    for of_provider, values, count in zip(seeds, scores, best.to_pylist()):
        found = resampled_scores(of_provider.values.to_numpy(), values.values.to_numpy(), count)
        places = [max(0, math.ceil(len(found) * percent / 100) - 1) for percent in (LOW_PERCENT, HIGH_PERCENT)]
        out.append(dict(zip(("lower", "upper"), found[places].tolist())) if len(found) else None)
    return pa.array(out, pa.struct([("lower", pa.float64()), ("upper", pa.float64())]))


def office_visit_score_intervals(candidates: DataFrame, averages: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """90% interval of every provider's office-visit score: (providerid, officevisitscore, lower, upper).

    candidates and averages are the outputs of office_visit_candidates and
    cohort_averages.  Providers without an office-visit score have no row.  A
    provider's rows are bounded by its care categories and payer groups.
    """
    score = F.coalesce("avgtop4fm", "avgbhcompscore", "avgtop4ped", "avgtop5uncat")
    # The first cohort of the provider decides how many rows count; NULL stands for all.
    best = (
        F.when(F.col("fm_flag") == 1, config.fm_top_k)
        .when(F.col("bh_flag") == 1, F.lit(None))
        .when(F.col("peds_flag") == 1, config.peds_top_k)
        .otherwise(config.uncat_top_k)
    )
    scored = averages.select("providerid", score.alias("officevisitscore"), best.alias("best")).where("officevisitscore is not null")
    rows = (
        candidates.where("compscore is not null")
        .groupBy("providerid")
        .agg(F.collect_list(F.struct(F.xxhash64("providerid", "rollup_category_key").alias("seed"), "compscore")).alias("rows"))
    )
    found = scored.join(rows, "providerid").withColumn("interval", _interval("rows.seed", "rows.compscore", "best"))
    return found.select("providerid", "officevisitscore", "interval.lower", "interval.upper")
