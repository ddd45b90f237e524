"""Test cross-validation for boosted trees and MLlib classifiers."""

import threading
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from sensorlens.functions.metrics import LOG_LOSS, ROC_AUC, negate_metric
from sensorlens.learning.binning import (
    UNSEEN_BIN,
    encode,
    fit_category_bins,
    fit_numeric_bins,
)
from sensorlens.learning.boosting import BoostedTrees
from sensorlens.learning.boosting_passes import FitSpec, TaskLayout, TrainingRows
from sensorlens.learning.classifiers import Classifier
from sensorlens.learning.cross_validation import Run, cross_validate
from sensorlens.learning.trees import MARGIN_UNIT, TreeSettings
from sensorlens.operators.folds import FoldSpec
from sensorlens.recipe import build_mllib_forest
from sensorlens.session import materialize
from tests.support import assert_same_rows, pairwise_auc
from tests.test_trees import brute_force_leaf_values

FEATURES = ("wear", "kind", "noise", "dead")
BOOSTING = BoostedTrees(
    TreeSettings(learning_rate=0.1, max_depth=2, column_share=0.75),
    unordered=("kind",),
    max_rounds=40,
    patience=10,
    report_every=1,
)
RUNS = {
    name: Run(name, 1, FEATURES, learner, FoldSpec(3, 5))
    for name, learner in {
        "boosted": BOOSTING,
        "forest": build_mllib_forest(seed=1, trees=15),
        "logistic": Classifier(LogisticRegression, {"maxIter": 10}),
    }.items()
}


@pytest.fixture(scope="module")
def table():
    """Generate samples whose label depends on `wear` and categorical `kind`. `dead` is all NaN."""
    rng, num_rows = np.random.default_rng(4), 800
    wear = rng.normal(size=num_rows)
    kind = rng.integers(0, 6, num_rows)
    return pd.DataFrame(
        {
            "split": np.where(np.arange(num_rows) < 600, "train", "test"),
            "sample_id": [f"{i}.csv" for i in range(num_rows)],
            "wear": np.where(rng.random(num_rows) < 0.05, np.nan, wear),
            "kind": kind,
            "noise": rng.random(num_rows),
            "dead": np.nan,
            "label": (1.5 * wear + kind % 2 + rng.normal(size=num_rows) > 0.5).astype(
                int
            ),
        }
    )


def fit(spark, table, runs, layout=TaskLayout(), partitions=2):
    samples_df = spark.createDataFrame(table).repartition(partitions)
    samples_df = samples_df.withColumn(
        "label", F.when(F.col("split") == "train", F.col("label"))
    )
    batches = cross_validate(materialize(samples_df), list(runs), layout)
    return {result.run.family: result for batch in batches for result in batch}


def join_scores_with_labels(result, table):
    return result.scores.toPandas().merge(table.drop(columns="split"), on="sample_id")


def auc(scores, split):
    return pairwise_auc(
        *scores.loc[scores.split == split, ["label", "score"]].to_numpy().T
    )


@pytest.fixture(scope="module")
def fitted(spark, table):
    return fit(spark, table, RUNS.values())


@pytest.mark.parametrize("name", RUNS)
def test_learns_synthetic_signal(fitted, table, name):
    scores = join_scores_with_labels(fitted[name], table)
    assert len(scores) == len(table) and scores.score.between(0, 1).all()
    assert min(auc(scores, "val"), auc(scores, "test")) > 0.8


@pytest.mark.parametrize("name", ["boosted", "logistic"])
def test_train_scores_are_out_of_fold_and_test_scores_are_fold_means(
    spark, fitted, table, name
):
    samples_df = spark.createDataFrame(table).withColumn(
        "fold", F.explode(F.lit([0, 1, 2]))
    )
    fold_scores = (
        fitted[name].models.score(samples_df, ["sample_id", "fold"]).toPandas()
    )
    fold_scores = fold_scores.pivot(index="sample_id", columns="fold", values="score")
    for row in fitted[name].scores.collect():
        sample_scores = fold_scores.loc[row.sample_id]
        assert row.score == pytest.approx(
            sample_scores[row.fold] if row.split == "val" else sample_scores.mean()
        )


def test_random_labels_cannot_be_predicted_out_of_fold(spark, table):
    shuffled = table.assign(label=np.random.default_rng(0).permutation(table.label))
    overfit_settings = TreeSettings(
        learning_rate=0.3, min_leaf_samples=1, min_split_gain=0, column_share=1
    )
    runs = [
        replace(RUNS["boosted"], learner=replace(BOOSTING, tree=overfit_settings)),
        RUNS["forest"],
    ]
    for result in fit(spark, shuffled, runs).values():
        assert auc(join_scores_with_labels(result, shuffled), "val") == pytest.approx(
            0.5, abs=0.08
        )


def test_results_are_independent_of_partitioning_and_row_order(spark, fitted, table):
    small_block_layout = TaskLayout(max_block_rows=120, fan_in=3, max_collected=0)
    refitted = fit(
        spark,
        table[::-1],
        [RUNS["boosted"], RUNS["forest"]],
        small_block_layout,
        partitions=5,
    )
    assert refitted["boosted"].models == fitted["boosted"].models
    assert_same_rows(refitted["forest"].scores, fitted["forest"].scores)


def test_learning_curve_matches_staged_predictions(fitted, table):
    models = fitted["boosted"].models
    train = join_scores_with_labels(fitted["boosted"], table).query("split == 'val'")
    for fold, booster in enumerate(models.folds):
        for split, rows in train.groupby(
            np.where(train.fold == fold, "valid", "train")
        ):
            for rounds, metrics in enumerate(booster.curve[: booster.rounds], start=1):
                scores = replace(booster, rounds=rounds).predict(
                    encode(models.binning, rows, fold)
                )
                accuracy = np.mean((scores > 0.5) == rows.label)
                assert metrics[f"{split}_auc"] == pytest.approx(
                    pairwise_auc(rows.label, scores)
                )
                assert metrics[f"{split}_micro_f1"] == pytest.approx(accuracy)


def test_each_round_matches_sequential_reference_booster(spark, table):
    settings = TreeSettings(
        learning_rate=0.03, max_depth=3, column_share=1, row_share=1
    )
    stopping_metrics = LOG_LOSS, negate_metric(ROC_AUC, "auc_loss")
    learner = BoostedTrees(
        settings, ("kind",), 16, max_rounds=14, stop_on=stopping_metrics
    )
    run = Run("boosted", 1, ("wear", "noise", "dead", "kind"), learner, FoldSpec(2))
    result = fit(spark, table, [run])["boosted"]
    rows = join_scores_with_labels(result, table).query("split == 'val'")
    labels = rows.label.to_numpy()

    for fold, booster in enumerate(result.models.folds):
        bins = encode(result.models.binning, rows, fold)
        train_mask = rows.fold.to_numpy() != fold
        margin = np.full(train_mask.sum(), booster.base_margin * MARGIN_UNIT)
        assert booster.rounds == len(set(booster.trees)) == 14
        for rounds, metrics in enumerate(booster.curve, start=1):
            p = 1 / (1 + np.exp(-margin))
            grad, hess = p - labels[train_mask], p * (1 - p)
            margin += 0.03 * brute_force_leaf_values(
                bins[train_mask], grad, hess, range(4), settings
            )
            scores = replace(booster, rounds=rounds).predict(bins)
            assert np.log(scores / (1 - scores))[train_mask] == pytest.approx(
                margin, abs=2e-4
            )
            losses = -np.log(np.where(labels == 1, scores, 1 - scores))
            assert metrics["valid_log_loss"] == pytest.approx(
                losses[~train_mask].mean()
            )
            auc_loss = -pairwise_auc(labels[~train_mask], scores[~train_mask])
            assert metrics["valid_auc_loss"] == pytest.approx(auc_loss)


def test_binned_features_are_stored_once_for_all_fits(spark, table):
    train_df = spark.createDataFrame(table).withColumn("fold", F.col("kind") % 3)
    binning = tuple(fit_numeric_bins(train_df, FEATURES, 255).values())
    for num_fits in (1, 30):
        fit_specs = [
            FitSpec(binning, TreeSettings(), seed, "fold", seed % 3, 0)
            for seed in range(num_fits)
        ]
        rows = TrainingRows(train_df, len(table), fit_specs, TaskLayout())
        rows.close()
        stored_bytes = rows.stored.agg(F.sum(F.length("table"))).first()[0]
        assert stored_bytes == len(table) * (len(FEATURES) + 2)


@pytest.fixture(scope="module")
def fleet():
    """Generate 1,200 machines with 30 train samples each. Odd machine IDs have a high failure rate."""
    rng = np.random.default_rng(5)
    machine_ids = np.concatenate(
        [np.arange(1200).repeat(30), [5000, 5000], np.arange(1200), [6000]]
    )
    return pd.DataFrame(
        {
            "split": np.where(np.arange(len(machine_ids)) < 36_002, "train", "test"),
            "sample_id": [f"{i}.csv" for i in range(len(machine_ids))],
            "machine": machine_ids,
            "noise": rng.integers(0, 9, len(machine_ids)),
            "label": (
                rng.random(len(machine_ids)) < 0.2 + 0.6 * (machine_ids % 2)
            ).astype(int),
        }
    )


def make_fleet_run(name, *features):
    settings = TreeSettings(learning_rate=0.3, max_depth=2, column_share=1)
    return Run(
        name,
        1,
        features,
        BoostedTrees(settings, ("machine",), max_rounds=5),
        FoldSpec(3),
    )


def test_machine_grouping_does_not_leak_held_out_labels(spark, fleet):
    shuffled = fleet.assign(label=np.random.default_rng(0).permutation(fleet.label))
    [result] = fit(spark, shuffled, [make_fleet_run("with", "machine")]).values()
    assert auc(
        join_scores_with_labels(result, shuffled)[:6000], "val"
    ) == pytest.approx(0.5, abs=0.03)


def test_max_samples_limits_forest_tree_size(spark, fleet):
    table = fleet[:12_000].assign(noise=np.random.default_rng(1).random(12_000))
    runs = [
        Run(
            str(max_samples),
            1,
            ("noise", "machine"),
            build_mllib_forest(1, trees=2, max_samples=max_samples),
            FoldSpec(2),
        )
        for max_samples in (1000, None)
    ]
    bounded, unbounded = fit(spark, table, runs).values()
    leaf_counts = [
        result.models.folds[0].stages[-1].totalNumNodes / 4
        for result in (bounded, unbounded)
    ]
    assert leaf_counts[0] < 250 and leaf_counts[1] > 500
    assert bounded.scores.count() == len(table)


@pytest.mark.parametrize(
    "labels", [[0, 1], [0, 0, 0]], ids=["empty folds", "one label"]
)
def test_scores_every_sample_with_degenerate_training_set(spark, table, labels):
    subset = pd.concat([table[: len(labels)].assign(label=labels), table[-2:]])
    for result in fit(spark, subset, RUNS.values()).values():
        scores = join_scores_with_labels(result, subset)
        assert len(scores) == len(subset) and scores.score.between(0, 1).all()


def test_training_without_labelled_samples_raises(spark, table):
    with pytest.raises(ValueError, match="labelled"):
        fit(spark, table[-5:], RUNS.values())


def test_bins_are_equal_frequency_and_separate_rare_values(spark):
    df = spark.range(1000).selectExpr(
        "id * id skewed", "int(id > 0) flag", "id % 7 code"
    )
    numeric_bins = fit_numeric_bins(df, ["skewed", "flag"], max_bins=10)
    bin_sizes = np.bincount(numeric_bins["skewed"].encode(np.arange(1000.0) ** 2))
    assert bin_sizes.tolist() == [0] + [100] * 10
    assert numeric_bins["flag"].encode(np.array([np.nan, 0, 1, 9])).tolist() == [
        0,
        1,
        2,
        2,
    ]
    category_bins = fit_category_bins(df, ["code"], max_bins=7)["code"]
    assert category_bins.encode(np.array([0, 5, 6, 99, np.nan])).tolist() == [
        1,
        6,
        7,
        UNSEEN_BIN,
        0,
    ]
    assert fit_category_bins(df, ["code"], max_bins=6) == {}


def test_fit_groups_train_concurrently_and_produce_same_models(
    spark, fitted, table, monkeypatch
):
    barrier = threading.Barrier(3, timeout=60)
    original_grow_trees = TrainingRows.grow_trees

    def grow_trees_after_barrier(rows, tree_indices):
        if not any(tree_indices.values()):
            barrier.wait()
        return original_grow_trees(rows, tree_indices)

    monkeypatch.setattr(TrainingRows, "grow_trees", grow_trees_after_barrier)
    refitted = fit(spark, table, [RUNS["boosted"]], TaskLayout(min_team_fits=1))
    assert refitted["boosted"].models == fitted["boosted"].models


def test_evaluates_less_often_while_early_stopping_cannot_trigger(
    spark, table, monkeypatch
):
    evaluate_calls = []
    original_evaluate = TrainingRows.evaluate

    def spy_evaluate(rows, new_trees, previous_rounds, *args):
        evaluate_calls.append(set(previous_rounds.values()))
        return original_evaluate(rows, new_trees, previous_rounds, *args)

    monkeypatch.setattr(TrainingRows, "evaluate", spy_evaluate)
    run = replace(
        RUNS["boosted"], features=("dead",), learner=replace(BOOSTING, patience=36)
    )
    boosters = fit(spark, table, [run])["boosted"].models.folds
    assert evaluate_calls == [{0}, {25}]
    assert [(booster.rounds, len(booster.curve)) for booster in boosters] == [
        (1, 37)
    ] * 3


def test_machine_grouping_is_materialized_once_for_all_fold_specs(
    spark, fleet, monkeypatch
):
    runs = [
        replace(make_fleet_run(str(n), "machine"), folds=FoldSpec(n, seed=n))
        for n in (2, 3)
    ]
    standalone = fit(spark, fleet[:9000], runs[1:])["3"]
    materialized_columns = []

    def spy_materialize(df):
        materialized_columns.append(df.columns)
        return materialize(df)

    monkeypatch.setattr("sensorlens.learning.binning.materialize", spy_materialize)
    batched = fit(spark, fleet[:9000], runs)["3"]
    assert list(map(len, materialized_columns)) == [1 + 2 + 3]
    assert batched.models == standalone.models
    assert_same_rows(
        *batched.models.groupings.values(), *standalone.models.groupings.values()
    )
