"""Compare fitted blend weights and greedy run selection with brute-force search."""

import numpy as np
import pandas as pd
import pytest

from sensorlens.operators.blend_tuning import fit_weights
from sensorlens.queries import blends
from sensorlens.queries.inputs_sql import OOF_SCORES
from sensorlens.recipe import ENSEMBLE
from tests.support import run_sql

WEIGHT_GRID = (
    np.array([(a, b, 100 - a - b) for a in range(101) for b in range(101 - a)]) / 100
)


@pytest.fixture(params=["awkward_tables", "pump_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_scores_and_labels(data_dir):
    """Return out-of-fold scores pivoted to one column per ensemble run, and their labels."""
    scores = run_sql(f"FROM {OOF_SCORES}", data_dir).to_pandas()
    run_scores = scores.pivot(
        index=["sample_id", "label"], columns=["family", "run"], values="score"
    )
    run_scores = run_scores[ENSEMBLE.runs].dropna()
    return run_scores, run_scores.index.get_level_values("label").to_numpy()


def assert_minimal_log_loss(fitted, family_scores, labels):
    def log_loss(weights):
        p = family_scores @ weights
        return -np.log(np.maximum(np.where(labels == 1, p, 1 - p), 1e-15)).mean()

    weights = np.array(fitted[1:4])
    assert fitted.samples == len(labels)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    assert fitted.log_loss == pytest.approx(log_loss(weights), abs=1e-12)
    assert fitted.preset_log_loss == pytest.approx(
        log_loss(ENSEMBLE.weights), abs=1e-12
    )
    perturbed_weights = weights + 1e-4 * (np.eye(3) - weights)
    assert (
        fitted.log_loss
        <= min(map(log_loss, [*WEIGHT_GRID, *perturbed_weights])) + 1e-11
    )


def test_fitted_weights_are_no_worse_than_grid_search(spark, folder):
    run_scores, labels = load_scores_and_labels(folder)
    family_scores = np.column_stack(
        [run_scores[name].mean(axis=1) for name in ENSEMBLE.names]
    )
    assert_minimal_log_loss(
        blends.fit_blend_weights(spark, folder).first(), family_scores, labels
    )


@pytest.mark.parametrize(
    "kinds",
    [("good", "good", "good"), ("good", "noise", "wrong"), ("sure", "noise", "right")],
)
def test_fits_weights_for_duplicate_uninformative_and_overconfident_families(
    spark, kinds
):
    rng = np.random.default_rng(2)
    true_probs = rng.random(200)
    labels = (rng.random(200) < true_probs).astype(int)
    scores = {
        "good": true_probs,
        "sure": true_probs.round(),
        "noise": rng.random(200),
        "right": labels * 1.0,
        "wrong": 1.0 - labels,
    }
    family_scores = pd.DataFrame(
        {name: scores[kind] for name, kind in zip(ENSEMBLE.names, kinds)}
    )
    fitted = fit_weights(
        spark.createDataFrame(family_scores.assign(label=labels)), ENSEMBLE
    ).first()
    assert_minimal_log_loss(fitted, family_scores.to_numpy(), labels)


def test_greedy_selection_matches_brute_force_at_each_step(spark, folder):
    run_scores, labels = load_scores_and_labels(folder)
    steps = sorted(blends.greedy_run_selection(spark, folder).collect())
    selected_runs = []
    assert [row.step for row in steps] == list(range(1, 16))
    for row in steps:
        errors = {
            run: np.mean((run_scores[[*selected_runs, run]].mean(axis=1) - labels) ** 2)
            for run in ENSEMBLE.runs
        }
        selected_runs.append(
            next(run for run in errors if errors[run] <= min(errors.values()) + 1e-12)
        )
        assert (row.family, row.run) == selected_runs[-1]
        assert row.brier == pytest.approx(errors[selected_runs[-1]], abs=1e-12)


def test_empty_input_returns_null_weights_and_selects_no_runs(spark, empty_tables):
    assert blends.fit_blend_weights(spark, empty_tables).collect() == [(0, *[None] * 5)]
    assert blends.greedy_run_selection(spark, empty_tables).collect() == []
