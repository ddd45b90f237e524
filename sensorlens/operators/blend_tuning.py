"""Tune blend weights and select runs using labelled out-of-fold scores.

Spark reduces the samples to a few aggregates, and each optimization step uses only those.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.metrics import MIN_PROBABILITY
from sensorlens.functions.values import DECIMALS, predicted_label
from sensorlens.operators.blending import Ensemble, run_column_name, weighted_sum
from sensorlens.operators.frames import create_literal_df
from sensorlens.session import materialize

_LOSS_TOLERANCE = 1e-12
_MAX_NEWTON_STEPS = 50
_STEP_SIZES = (1.0, 0.9, 0.5, 0.25, 0.1, 0.01, 0.001)


def search_weights(
    labelled_df: DataFrame,
    percent_columns: Mapping[str, str],
    threshold: float,
    step: int = 5,
) -> DataFrame:
    """Grid-search blend weights in increments of `step` percent, ranked by correct predictions.

    `percent_columns` maps each family to the name of its weight column in the result.
    """
    families = list(percent_columns)
    weight_cols = list(percent_columns.values())
    candidates = product(range(0, 101, step), repeat=len(families))
    weight_grid = np.array(
        [candidate for candidate in candidates if sum(candidate) == 100]
    )
    grid_df = create_literal_df(
        labelled_df.sparkSession,
        [(index, *weighting) for index, weighting in enumerate(weight_grid.tolist())],
        ", ".join(f"{name} int" for name in ("weighting", *weight_cols)),
    )
    weights = [
        F.get(F.lit(fractions), F.col("weighting")) for fractions in weight_grid.T / 100
    ]
    # A blend rounds above the threshold once it exceeds it by half a unit in the last decimal
    # place. Comparing against that bound avoids rounding every sample for every weighting.
    unrounded_threshold = float(
        np.nextafter(round(threshold + 0.5 / 10**DECIMALS, DECIMALS + 1), 0)
    )
    is_correct = predicted_label(
        weighted_sum(families, weights), unrounded_threshold
    ) == F.col("label")
    weighting_ids = F.sequence(F.lit(0), F.lit(len(weight_grid) - 1))
    counts_df = (
        labelled_df.withColumn("weighting", F.explode(weighting_ids))
        .groupBy("weighting")
        .agg(F.count_if(is_correct).alias("correct"), F.count("*").alias("samples"))
    )
    return (
        grid_df.join(counts_df, "weighting", "left")
        .fillna(0)
        .select(
            *weight_cols,
            "correct",
            F.try_divide("correct", "samples").alias("micro_f1"),
            F.rank().over(Window.orderBy(F.desc("correct"))).alias("place"),
        )
    )


def _compute_moments(
    df: DataFrame, terms: Sequence[Column]
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the means of the terms and of their pairwise products, or None if `df` is empty."""
    names = [f"term_{index}" for index in range(len(terms))]
    upper_indices = np.triu_indices(len(terms))
    product_exprs = [f"avg({names[i]} * {names[j]})" for i, j in zip(*upper_indices)]
    terms_df = df.select(*terms).toDF(*names)
    row = terms_df.selectExpr(
        *[f"avg({name})" for name in names], *product_exprs
    ).first()
    if row[0] is None:
        return None
    matrix = np.zeros((len(terms), len(terms)))
    matrix[upper_indices] = matrix.T[upper_indices] = row[len(terms) :]
    return np.array(row[: len(terms)]), matrix


def _minimize_on_simplex(
    start: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Minimize a quadratic approximation around `start` over non-negative weights that sum to 1.

    There are few families, so every subset of non-zero weights is solved by brute force.
    """
    linear_term = gradient - hessian @ start
    candidates = [start, *np.eye(len(start))]
    for support_size in range(2, len(start) + 1):
        for pivot, *others in combinations(range(len(start)), support_size):
            vertex = np.eye(len(start))[pivot]
            edges = np.eye(len(start))[others] - vertex
            reduced_gradient = edges @ (linear_term + hessian @ vertex)
            weights = (
                vertex
                + np.linalg.lstsq(edges @ hessian @ edges.T, -reduced_gradient)[0]
                @ edges
            )
            if (weights >= 0).all():
                candidates.append(weights)
    return min(
        candidates,
        key=lambda weights: linear_term @ weights + weights @ hessian @ weights / 2,
    )


def fit_weights(labelled_df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Fit non-negative family weights that sum to 1 and minimize log loss.

    Uses Newton's method, with two small aggregations per iteration. The result also includes the
    loss at the ensemble's preset weights for comparison.
    """
    families = ensemble.names
    schema = ", ".join(
        ["samples bigint", *[f"{family}_weight double" for family in families]]
        + ["log_loss double", "preset_log_loss double"]
    )
    is_failure = F.col("label") == 1
    # A blend's true-label probability is the weighted sum of these per-family probabilities.
    true_label_probs_df = materialize(
        labelled_df.select(
            *[
                F.when(is_failure, F.col(f)).otherwise(1 - F.col(f)).alias(f)
                for f in families
            ]
        )
    )

    def compute_log_losses(weightings: Sequence[np.ndarray]) -> tuple[int, list[float]]:
        blends = [weighted_sum(families, weights.tolist()) for weights in weightings]
        loss_exprs = [
            F.avg(-F.log(F.greatest(p, F.lit(MIN_PROBABILITY)))) for p in blends
        ]
        count, *losses = true_label_probs_df.agg(F.count("*"), *loss_exprs).first()
        return count, losses

    weights = np.full(len(families), 1 / len(families))
    num_samples, (loss, preset_loss) = compute_log_losses(
        [weights, np.array(ensemble.weights)]
    )
    if num_samples == 0:
        return create_literal_df(
            labelled_df.sparkSession, [(0, *[None] * (len(families) + 2))], schema
        )

    for _ in range(_MAX_NEWTON_STEPS):
        p = weighted_sum(families, weights.tolist())
        ratios = [
            F.when(p > MIN_PROBABILITY, F.col(f) / p).otherwise(0.0) for f in families
        ]
        neg_gradient, hessian = _compute_moments(true_label_probs_df, ratios)
        direction = _minimize_on_simplex(weights, -neg_gradient, hessian) - weights
        if neg_gradient @ direction < _LOSS_TOLERANCE:
            break
        trial_weights = [
            np.maximum(weights + step_size * direction, 0.0)
            for step_size in _STEP_SIZES
        ]
        _, trial_losses = compute_log_losses(trial_weights)
        if min(trial_losses) >= loss:
            break
        weights, loss = trial_weights[np.argmin(trial_losses)], min(trial_losses)
    return create_literal_df(
        labelled_df.sparkSession, [(num_samples, *weights, loss, preset_loss)], schema
    )


def select_runs(
    labelled_df: DataFrame, runs: Sequence[tuple[str, int]], steps: int
) -> DataFrame:
    """Greedily select `steps` runs to minimize the Brier score of their unweighted mean.

    Implements ensemble selection with replacement (Caruana et al., 2004) on the pivoted samples
    that have a score for every run. The Brier score of any mean can be derived from the mean
    pairwise products of the runs' errors, so the samples are scanned once. Ties go to the run
    listed first.
    """
    run_cols = [run_column_name(*run) for run in runs]
    errors = [F.col(column) - F.col("label") for column in run_cols]
    moments = _compute_moments(labelled_df.dropna(subset=run_cols), errors)
    selected_runs = []
    if moments is not None:
        products = moments[1]
        run_counts = np.zeros(len(runs))
        for step in range(1, steps + 1):
            squared_sums = (
                run_counts @ products @ run_counts
                + 2 * products @ run_counts
                + products.diagonal()
            )
            brier_scores = squared_sums / step**2
            best_index = np.flatnonzero(
                brier_scores <= brier_scores.min() + _LOSS_TOLERANCE
            )[0]
            run_counts[best_index] += 1
            selected_runs.append((step, *runs[best_index], brier_scores[best_index]))
    schema = "step int, family string, run int, brier double"
    return create_literal_df(labelled_df.sparkSession, selected_runs, schema)
