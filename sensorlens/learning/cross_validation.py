"""Cross-validate runs: out-of-fold scores for train samples, fold-averaged scores for test."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.learning.binning import (
    Binning,
    FeatureBins,
    fit_category_groups,
    fit_category_bins,
    fit_numeric_bins,
    make_grouped_bins,
    with_category_bins,
)
from sensorlens.learning.boosting import (
    BoostedModels,
    BoostedTrees,
    BoostingJob,
    train_boosters,
)
from sensorlens.learning.boosting_passes import FitSpec, TaskLayout
from sensorlens.learning.classifiers import Classifier, ClassifierModels, fit_folds
from sensorlens.learning.forests import ForestModels, RandomForest, fit_forests
from sensorlens.learning.trees import MARGIN_UNIT
from sensorlens.operators.folds import FoldSpec, with_folds
from sensorlens.schema import SAMPLE_KEY, SPLITS, TEST, TRAIN, VAL
from sensorlens.session import iter_concurrently, materialize

FoldModels = BoostedModels | ForestModels | ClassifierModels

# On small datasets MLlib leaves executors idle between its many short jobs, so concurrent runs fill
# the gaps. On larger datasets, the models of a single run already use enough memory.
_MAX_CONCURRENT_CLASSIFIER_RUNS = 3
_SMALL_DATASET_ROWS = 3_000
# Boosting stores a sample's fold in one byte.
_MAX_BOOSTED_FOLDS = 256


@dataclass(frozen=True)
class Run:
    """One cross-validation run: its features, learner and folds, and the key for its scores."""

    family: str
    number: int
    features: tuple[str, ...]
    learner: BoostedTrees | RandomForest | Classifier
    folds: FoldSpec = FoldSpec()

    def __post_init__(self) -> None:
        if (
            isinstance(self.learner, BoostedTrees)
            and self.folds.count > _MAX_BOOSTED_FOLDS
        ):
            raise ValueError(f"A boosted run has at most {_MAX_BOOSTED_FOLDS} folds.")

    @property
    def key(self) -> tuple[str, int]:
        return self.family, self.number


@dataclass(frozen=True)
class FittedRun:
    """A run's fold models and its lazily evaluated rows for the score store."""

    run: Run
    models: FoldModels
    scores: DataFrame


def cross_validate(
    samples_df: DataFrame, runs: Sequence[Run], layout: TaskLayout = TaskLayout()
) -> Iterator[list[FittedRun]]:
    """Fit the runs and yield them as they finish, so that the caller can save them early.

    `samples_df` has one row per labelled train sample and per test sample. Boosted runs are trained
    together. A boosted model scores the fold it used for early stopping, so the score is optimistic.
    """
    if len({run.key for run in runs}) < len(runs):
        raise ValueError("Two runs have the same family and number.")
    if not runs:
        return
    samples_df = samples_df.where(F.col("split").isin(*SPLITS))
    samples_df = materialize(with_folds(samples_df, [run.folds for run in runs]))
    train_df = samples_df.where(F.col("split") == TRAIN)
    num_train, num_labelled = train_df.agg(
        F.count("*"), F.count_if(F.col("label").isin(0, 1))
    ).first()
    if num_train < 2 or num_labelled < num_train:
        raise ValueError(
            "Training needs at least two train samples, all labelled 0 or 1."
        )

    runs_by_settings = defaultdict(list)
    for run in runs:
        if isinstance(learner := run.learner, BoostedTrees):
            runs_by_settings[
                learner.max_bins, learner.stop_on, learner.report_every
            ].append(run)
    for boosted_runs in runs_by_settings.values():
        for finished_runs in _fit_boosted_runs(
            train_df, boosted_runs, num_train, layout
        ):
            yield [
                _build_fitted_run(samples_df, run, models)
                for run, models in finished_runs
            ]

    def fit_classifier_run(run: Run) -> list[FittedRun]:
        fit_models = fit_forests if isinstance(run.learner, RandomForest) else fit_folds
        models = fit_models(train_df, run.features, run.learner, run.folds, num_train)
        return [_build_fitted_run(samples_df, run, models)]

    classifier_runs = [run for run in runs if not isinstance(run.learner, BoostedTrees)]
    parallelism = (
        _MAX_CONCURRENT_CLASSIFIER_RUNS if num_train <= _SMALL_DATASET_ROWS else 1
    )
    yield from iter_concurrently(
        samples_df.sparkSession, fit_classifier_run, classifier_runs, parallelism
    )


def _build_fitted_run(samples_df: DataFrame, run: Run, models: FoldModels) -> FittedRun:
    with_fold_df = samples_df.withColumnRenamed(run.folds.column, "fold")
    predictions_df = models.score(with_fold_df, [*SAMPLE_KEY, "fold"])
    scores_df = predictions_df.select(
        F.lit(run.family).alias("family"),
        F.lit(run.number).alias("run"),
        F.when(F.col("split") == TRAIN, VAL).otherwise(TEST).alias("split"),
        "sample_id",
        "fold",
        "score",
    )
    return FittedRun(run, models, scores_df)


def _fit_binnings(
    train_df: DataFrame, runs: Sequence[Run]
) -> tuple[list[Binning], dict[str, DataFrame]]:
    """Fit bins once per feature. Return each run's binning and any `fit_category_groups` tables."""
    feature_kinds = {
        (name, name in run.learner.unordered) for run in runs for name in run.features
    }
    max_bins = runs[0].learner.max_bins
    numeric_bins = fit_numeric_bins(
        train_df,
        sorted(name for name, is_categorical in feature_kinds if not is_categorical),
        max_bins,
    )
    category_bins = fit_category_bins(
        train_df,
        [name for name, is_categorical in feature_kinds if is_categorical],
        max_bins,
    )
    category_groups = {}

    def get_feature_bins(name: str, run: Run) -> FeatureBins:
        if name not in run.learner.unordered:
            return numeric_bins[name]
        if name in category_bins:
            return category_bins[name]
        if name not in category_groups:
            fold_specs = dict.fromkeys(
                other.folds for other in runs if name in other.learner.unordered
            )
            category_groups[name] = fit_category_groups(
                train_df, name, list(fold_specs), max_bins
            )
        return make_grouped_bins(name, run.folds)

    return [
        tuple(get_feature_bins(name, run) for name in run.features) for run in runs
    ], category_groups


def _compute_base_margins(
    train_df: DataFrame, fold_specs: Sequence[FoldSpec]
) -> dict[tuple[FoldSpec, int], int]:
    """For each fold spec and fold, compute the smoothed log-odds of failure in the other folds."""
    folds = F.posexplode(F.array(*[spec.column for spec in fold_specs])).alias(
        "plan", "fold"
    )
    label_counts = (
        train_df.select("label", folds)
        .groupBy("plan", "fold", "label")
        .count()
        .collect()
    )

    def compute_log_odds(spec_index: int, fold: int) -> float:
        smoothed_counts = [0.5, 0.5]
        for row_spec_index, row_fold, label, count in label_counts:
            if row_spec_index == spec_index and row_fold != fold:
                smoothed_counts[int(label)] += count
        return math.log(smoothed_counts[1] / smoothed_counts[0])

    return {
        (spec, fold): round(compute_log_odds(spec_index, fold) / MARGIN_UNIT)
        for spec_index, spec in enumerate(fold_specs)
        for fold in range(spec.count)
    }


def _fit_boosted_runs(
    train_df: DataFrame, runs: Sequence[Run], num_samples: int, layout: TaskLayout
) -> Iterator[list[tuple[Run, BoostedModels]]]:
    base_margins = _compute_base_margins(
        train_df, list(dict.fromkeys(run.folds for run in runs))
    )
    binnings, category_groups = _fit_binnings(train_df, runs)
    for name, groups_df in category_groups.items():
        train_df = materialize(with_category_bins(train_df, name, groups_df))
    jobs, scheduled_runs = [], []
    for run, binning in zip(runs, binnings):
        learner, folds = run.learner, run.folds
        scheduled_runs.append((run, binning, range(len(jobs), len(jobs) + folds.count)))
        for fold in range(folds.count):
            fit = FitSpec(
                binning,
                learner.tree,
                learner.seed,
                folds.column,
                fold,
                base_margins[folds, fold],
            )
            jobs.append(
                BoostingJob(f"{run.family} {run.number}, fold {fold}", learner, fit)
            )
    boosters = {}

    def build_models(binning: Binning, job_ids: range) -> BoostedModels:
        run_groups = {
            bins: category_groups[bins.name].select(
                bins.name, *map(bins.source, range(len(job_ids)))
            )
            for bins in binning
            if bins.grouped_under
        }
        return BoostedModels(
            binning, tuple(boosters[job_id] for job_id in job_ids), run_groups
        )

    for new_boosters in train_boosters(train_df, num_samples, jobs, layout):
        boosters |= new_boosters
        finished_runs = [
            (run, build_models(binning, job_ids))
            for run, binning, job_ids in scheduled_runs
            if new_boosters.keys() & job_ids and boosters.keys() >= set(job_ids)
        ]
        if finished_runs:
            yield finished_runs
