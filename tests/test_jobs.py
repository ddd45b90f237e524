"""Tests for batch job outputs and resuming after an interruption."""

from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from sensorlens.functions.metrics import micro_f1
from sensorlens.plans import training
from sensorlens.queries.inputs import training_samples
from sensorlens.sources.tables import PumpTables
from tests.planted_tables import QUICK_RUNS
from tests.support import get_data_file_mtimes


def test_train_runs_reloads_saved_models_and_preserves_reports(
    spark, planted, tmp_path
):
    samples = training_samples(PumpTables(spark, planted.folder))
    output_dir = str(tmp_path)
    gbt_run, logistic_run = QUICK_RUNS
    training.train_runs(samples, [gbt_run], output_dir)
    refitted = training.train_runs(samples, [gbt_run], output_dir, keep_models=True)
    mtimes_before = get_data_file_mtimes(tmp_path / "scores")
    loaded = training.train_runs(samples, [gbt_run], output_dir, keep_models=True)
    assert get_data_file_mtimes(tmp_path / "scores") == mtimes_before
    assert (
        loaded.models[gbt_run.key].folds[0].trees
        == refitted.models[gbt_run.key].folds[0].trees
    )

    assert training.train_runs(samples, [logistic_run], output_dir).report.count() == 1
    oof_report = pd.read_parquet(tmp_path / "reports" / "out_of_fold")
    assert sorted(oof_report.family) == ["gbt", "logistic"]


def test_early_stopping_metric_threshold_changes_run_fingerprint(spark, planted):
    samples = training_samples(PumpTables(spark, planted.folder))
    criteria = training.RunCompletionCriteria(samples)
    run = QUICK_RUNS[0]
    learners = [
        replace(run.learner, stop_on=(micro_f1(threshold),))
        for threshold in (0.5, 0.5, 0.2)
    ]
    baseline, same, changed = (
        criteria.origin(replace(run, learner=learner)) for learner in learners
    )
    assert baseline == same != changed
