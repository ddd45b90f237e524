"""Tests for model queries with their full settings, evaluated on held-out synthetic samples."""

import numpy as np
import pytest

from sensorlens.queries import deliveries_sql, encodings_sql, models
from sensorlens.recipe import FEATURE_SETS
from tests.model_laws import (
    assert_early_stopping,
    running_best_rounds,
    validate_scores_and_get_auc,
    load_expected_samples,
    run_queries_concurrently,
)
from tests.planted_tables import DELIVERED_PER_SPLIT, TEST_SAMPLES, TRAIN_SAMPLES
from tests.support import pairwise_auc, run_sql

pytestmark = pytest.mark.slow

MIN_AUC = 0.8
BOOSTED_QUERIES = [
    models.train_boosted_family,
    models.train_entity_boosted_family,
    models.cv_boosted_trees,
    models.cv_boosted_trees_depthwise,
    models.files_to_decisions,
    models.learning_curve,
    models.early_stopping_on_loss,
    models.cv_grouped_by_entity,
    models.feature_set_comparison,
    models.boosting_parameter_search,
]


@pytest.fixture(scope="module")
def result(spark, planted):
    yield from run_queries_concurrently(spark, planted.folder, BOOSTED_QUERIES)


@pytest.fixture(scope="module")
def samples(planted):
    return load_expected_samples(planted.folder)


def ground_truth_auc(planted, predictions, score_col="score"):
    return pairwise_auc(
        predictions.sample_id.map(planted.truth), predictions[score_col]
    )


@pytest.mark.parametrize(
    ("query", "runs", "folds"),
    [
        (models.train_boosted_family, [("gbt", run) for run in range(1, 7)], 5),
        (
            models.train_entity_boosted_family,
            [("gbt_entity", run) for run in range(1, 7)],
            5,
        ),
        (models.train_forest_family, [("rf", run) for run in range(1, 4)], 5),
        (models.cv_boosted_trees, [()], 10),
        (models.cv_boosted_trees_depthwise, [()], 10),
        (models.cv_estimator, [("boosting",), ("logistic",)], 10),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_runs_score_every_sample_and_exceed_min_auc(
    result, planted, samples, query, runs, folds
):
    scores = result(query)
    run_keys = scores.iloc[:, :-4].to_numpy()
    assert sorted(set(map(tuple, run_keys))) == runs
    for run in runs:
        run_scores = scores[[tuple(run_key) == run for run_key in run_keys]]
        assert validate_scores_and_get_auc(run_scores, samples, folds) > MIN_AUC
        assert (
            ground_truth_auc(planted, run_scores[run_scores.split == "test"]) > MIN_AUC
        )


def test_files_to_decisions(result, planted):
    decisions = result(models.files_to_decisions)
    assert (
        decisions.sample_id.nunique()
        == len(decisions)
        == TEST_SAMPLES + DELIVERED_PER_SPLIT
    )
    expected_blend = (
        0.45 * decisions.gbt + 0.15 * decisions.gbt_entity + 0.40 * decisions.rf
    )
    assert np.allclose(decisions.blend, expected_blend, rtol=0, atol=1e-9)
    assert (decisions.label == (decisions.blend > 0.4588)).all()
    assert ground_truth_auc(planted, decisions, "blend") > MIN_AUC


def test_learning_curve(result):
    curve = result(models.learning_curve).sort_values("round")
    assert set(curve.fold) == set(range(5)) and curve.notna().all(axis=None)
    assert_early_stopping(curve, ["valid_auc", "valid_micro_f1"], patience=100)
    assert curve[curve.kept].valid_auc.mean() > MIN_AUC
    train_auc = curve.groupby("fold").train_auc
    assert (train_auc.last() > train_auc.first()).all()


def test_early_stopping_on_loss(result):
    curve = result(models.early_stopping_on_loss).sort_values("round")
    assert set(curve.fold) == set(range(10)) and curve.loss.between(-1, 0).all()
    assert_early_stopping(curve.assign(gain=-curve.loss), ["gain"], patience=50)
    for _, fold_curve in curve.groupby("fold"):
        assert (fold_curve.best_round == running_best_rounds(-fold_curve.loss)).all()
    assert curve[curve.kept].loss.mean() < -0.75


def test_grouped_cross_validation(result, planted):
    scores = result(models.cv_grouped_by_entity)
    keys = (
        run_sql(encodings_sql.ENTITY_IDS, planted.folder)
        .to_pandas()
        .query("split == 'train'")
    )
    assert len(scores) == len(keys) == len(scores.merge(keys, validate="one_to_one"))
    assert scores.groupby("entity_key").fold.nunique().max() == 1
    assert np.ptp(scores.groupby("fold").entity_key.nunique().to_numpy()) <= 1
    assert (scores.label == scores.sample_id.map(planted.truth)).all()
    assert ground_truth_auc(planted, scores) > MIN_AUC


def test_feature_set_comparison(result):
    report = result(models.feature_set_comparison)
    expected_sizes = {"base": 33, "onehot": 39, "entity": 34, "extended": 76}
    assert dict(zip(report.feature_set, report.n_features)) == expected_sizes
    assert (report.samples == TRAIN_SAMPLES).all() and report.auc.min() > MIN_AUC


def test_parameter_search(result):
    rows = list(result(models.boosting_parameter_search).itertuples(index=False))
    assert sorted(row[:2] for row in rows) == [(4, 20), (4, 50), (6, 20), (6, 50)]
    assert {row.samples for row in rows} == {TRAIN_SAMPLES}
    best = max(
        rows, key=lambda row: (row.micro_f1, -row.max_depth, row.min_leaf_samples)
    )
    assert [row for row in rows if row.chosen] == [best]
    assert min(row.auc for row in rows) > MIN_AUC


def test_feature_importance(result):
    ranking = result(models.feature_importance).sort_values("place")
    assert sorted(ranking.feature) == sorted(FEATURE_SETS["onehot"])
    assert ranking.place.tolist() == list(range(1, 40))
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    informative_features = {
        "work_time",
        "min_oil_temp",
        "max_oil_temp",
        "mean_oil_temp",
    }
    assert set(ranking.feature[:4]) == informative_features
    assert ranking.set_index("feature").importance["device_type_6"] == 0


def test_score_delivery(result, planted):
    scores = result(models.score_delivery)
    readings = run_sql(deliveries_sql.STACKED_READINGS, planted.folder).to_pandas()
    reading_counts = readings.groupby("sample_id").work_time.count()
    assert sorted(zip(scores.sample_id, scores.num_samples)) == sorted(
        reading_counts.items()
    )
    assert (scores.predicted == (scores.score > 0.46)).all()
    assert ground_truth_auc(planted, scores) > MIN_AUC
