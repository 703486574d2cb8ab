"""Pillar weights per care level that predict an outcome best.

Weights add up to 1, so the difference between the outcome and the weighted
sum of the pillars is the weighted sum of the differences.  Its mean square
therefore depends on the data only through one 5 x 5 matrix per level, the sums
of products of these differences.  Spark adds them up in one aggregate, and the
small problem that remains is solved exactly.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore.config import DEFAULT_CONFIG, ScoringConfig
from carescore.functions import exact_mean
from carescore.operators.scoring import WEIGHT_COLUMNS

FIT_SCHEMA = ", ".join(
    ["level string", *[f"{w} double" for w in WEIGHT_COLUMNS.values()], "fitted_rows bigint", "mean_squared_error double"]
)


def performance_outcome(quality_domain_details: DataFrame) -> DataFrame:
    """Each provider's mean performance score over its distinct quality detail rows, in percent: (providerid, outcome)."""
    mean = exact_mean(F.col("performancemeasurescore")) * 100
    return quality_domain_details.distinct().groupBy("providerid").agg(mean.alias("outcome"))


def difference_products(category_scores: DataFrame, outcomes: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per level the number of scored rows with an outcome and the sums of products of pillar differences.

    Office visits and levels without weights are left out.  outcomes has one
    row per provider; providers without an outcome don't take part.
    """
    rows = category_scores.where(
        (F.col("scoreflag") == "Score")
        & (F.col("rollup_category") != config.office_visit_category)
        & F.col("level").isin([str(w.level) for w in config.weights])
    ).join(outcomes.where("outcome is not null"), "providerid")
    differences = [F.col(p).cast("double") - F.col("outcome") for p in WEIGHT_COLUMNS]
    products = [F.sum(a * b) for a, b in itertools.combinations_with_replacement(differences, 2)]
    return rows.groupBy("level").agg(F.count("*").alias("n"), F.array(*products).alias("products"))


def least_squares_weights(products: np.ndarray) -> np.ndarray:
    """The w >= 0 with sum 1 for which w @ products @ w is least.

    Some of the weights are 0 and the others solve linear equations, so every
    choice of the others is tried.
    """
    size = len(products)
    scaled = products / (np.abs(products).max() or 1)
    best, best_error = None, np.inf
    for count in range(1, size + 1):
        for some in map(list, itertools.combinations(range(size), count)):
            equations = np.ones((count + 1, count + 1))
            equations[:count, :count] = scaled[np.ix_(some, some)]
            equations[count, count] = 0
            solution = np.linalg.lstsq(equations, np.eye(count + 1)[count], rcond=None)[0][:count]
            if solution.min() < -1e-9 or abs(solution.sum() - 1) > 1e-6:
                continue
            weights = np.zeros(size)
            weights[some] = np.maximum(solution, 0)
            weights /= weights.sum()
            error = weights @ scaled @ weights
            if error < best_error - 1e-15:
                best, best_error = weights, error
    return best


def fitted_level_weights(category_scores: DataFrame, outcomes: DataFrame, config: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per level with scored rows: the five best weights, the rows used and the mean squared error.

    Only one small matrix per level reaches the driver.
    """
    size, fitted = len(WEIGHT_COLUMNS), []
    upper = np.triu_indices(size)
    for level, n, sums in difference_products(category_scores, outcomes, config).collect():
        products = np.zeros((size, size))
        products[upper] = products.T[upper] = sums
        weights = least_squares_weights(products)
        fitted.append((level, *weights.tolist(), n, max(0.0, float(weights @ products @ weights) / n)))
    return category_scores.sparkSession.createDataFrame(sorted(fitted), FIT_SCHEMA)
