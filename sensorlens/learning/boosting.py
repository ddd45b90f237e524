"""Gradient-boosted trees with early stopping, trained for many folds and runs at once.

MLlib's `GBTClassifier` cannot stop early on AUC or micro-F1, does not support L2 regularization,
a leaf limit or missing values, and runs several Spark jobs for every tree of every fold. Here,
many fits share each pass over the data. Every fit adds one tree per round and finishes it before
starting the next, so each tree is fitted to gradients that account for all previous trees.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field, replace
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.metrics import ROC_AUC, Metric, micro_f1
from sensorlens.learning.binning import (
    MAX_BINS,
    Binning,
    CategoryBinTables,
    encode,
    with_grouped_bins,
)
from sensorlens.learning.boosting_passes import FitSpec, TaskLayout, TrainingRows
from sensorlens.learning.stopping import EarlyStopping
from sensorlens.learning.trees import TreeSettings, probability, predict_tree_margins
from sensorlens.operators.frames import create_literal_df
from sensorlens.session import interleave_concurrently

logger = logging.getLogger(__name__)

TRAINING_THRESHOLD = 0.5

# Bounds on the rounds between checks, which evaluate each new tree and store the margins. The
# interval is short when a fit could have stopped early by then, and longer while none can.
_MIN_ROUNDS_PER_CHECK = 10
_MAX_ROUNDS_PER_CHECK = 25
_TREES_PER_CALL = 25


@dataclass(frozen=True)
class BoostedTrees:
    """A gradient-boosted tree learner with logistic loss.

    `unordered` lists the categorical features, which may have any cardinality. Training stops when
    one of the `stop_on` metrics has not improved on the validation set for `patience` rounds. The
    same metrics are reported on the training set every `report_every` rounds.
    """

    tree: TreeSettings = TreeSettings()
    unordered: tuple[str, ...] = ()
    max_bins: int = MAX_BINS
    max_rounds: int = 3000
    patience: int = 50
    stop_on: tuple[Metric, ...] = (ROC_AUC, micro_f1(TRAINING_THRESHOLD))
    report_every: int = 50
    seed: int = 0

    def __post_init__(self) -> None:
        if not 2 <= self.max_bins <= MAX_BINS:
            raise ValueError(f"max_bins must be from 2 to {MAX_BINS}.")
        if (
            not self.stop_on
            or min(self.max_rounds, self.patience, self.report_every) < 1
        ):
            raise ValueError(
                "Boosting needs a metric to stop on and positive numbers of rounds."
            )


@dataclass(frozen=True)
class Booster:
    """One fold's model (its first `rounds` trees) and the metrics of every evaluated round."""

    base_margin: int
    trees: tuple[bytes, ...]
    rounds: int
    curve: tuple[dict, ...] = ()

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of bin indices."""
        feature_indices = np.arange(bins.shape[1])
        margin = self.base_margin
        for trees in batched(self.trees[: self.rounds], _TREES_PER_CALL):
            margin = margin + predict_tree_margins(
                b"".join(trees), bins, feature_indices
            ).sum(axis=0)
        return probability(margin)


@dataclass(frozen=True)
class BoostedModels:
    """The per-fold models of one boosting run."""

    binning: Binning
    folds: tuple[Booster, ...]
    groupings: CategoryBinTables = field(default_factory=dict, compare=False)

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(bins.name for bins in self.binning)

    def score(self, samples: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Score each row with the model for its `fold`, returning `keep_columns` and `score`.

        Rows with a null fold get the mean score of all fold models.
        """
        binning = self.binning
        boosters = [replace(booster, curve=()) for booster in self.folds]

        @F.pandas_udf("double")
        def predict(fold: pd.Series, features: pd.DataFrame) -> pd.Series:
            score_sum = np.zeros(len(fold))
            is_unassigned = fold.isna().to_numpy()
            for fold_index, booster in enumerate(boosters):
                mask = is_unassigned | (fold.to_numpy() == fold_index)
                score_sum[mask] += booster.predict(
                    encode(binning, features[mask], fold_index)
                )
            return pd.Series(
                np.where(is_unassigned, score_sum / len(boosters), score_sum)
            )

        input_columns = sorted(
            {bins.source(fold) for bins in binning for fold in range(len(boosters))}
        )
        features = F.struct(
            *[F.col(name).cast("double").alias(name) for name in input_columns]
        )
        joined_df = with_grouped_bins(samples, self.groupings)
        return joined_df.select(*keep_columns, predict("fold", features).alias("score"))

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        """Return the `train_` and `valid_` metrics, `best_round` and `kept` per fold and round."""
        metric_names = [name for name in self.folds[0].curve[0] if name != "best_round"]
        rows = [
            (
                fold,
                round_num,
                *map(point.get, metric_names),
                point["best_round"],
                round_num == booster.rounds,
            )
            for fold, booster in enumerate(self.folds)
            for round_num, point in enumerate(booster.curve, start=1)
        ]
        metric_fields = ", ".join(f"`{name}` double" for name in metric_names)
        schema = f"fold int, round int, {metric_fields}, best_round int, kept boolean"
        return create_literal_df(spark, rows, schema)


@dataclass(frozen=True)
class BoostingJob:
    """A fit specification with its learner settings and a name for logging."""

    name: str
    learner: BoostedTrees
    fit: FitSpec


class _FitState:
    """The training state of one fit: its trees, metric history and early stopping status."""

    def __init__(self, job: BoostingJob) -> None:
        learner = job.learner
        self._job = job
        self._trees: list[bytes] = []
        self._curve: list[dict] = []
        self.stopping = EarlyStopping(
            learner.stop_on, learner.patience, learner.max_rounds
        )

    @property
    def grown(self) -> int:
        """The number of trees built so far."""
        return len(self._trees)

    @property
    def unchecked(self) -> bytes:
        """The serialized trees not yet included in the metrics or the stored margins."""
        return b"".join(self._trees[self.stopping.rounds :])

    @property
    def is_due(self) -> bool:
        """Whether enough trees have been added for the next metrics check."""
        evaluated_rounds = self.stopping.rounds
        next_check = max(
            self.stopping.earliest_stop, evaluated_rounds + _MIN_ROUNDS_PER_CHECK
        )
        next_check = min(next_check, evaluated_rounds + _MAX_ROUNDS_PER_CHECK)
        return len(self._trees) >= min(next_check, self._job.learner.max_rounds)

    def add(self, tree: bytes) -> None:
        """Append the next tree."""
        self._trees.append(tree)

    def check(self, metrics: Mapping[tuple[int, bool], Mapping[str, float]]) -> None:
        """Record the metrics of each new round until none remain or early stopping triggers.

        `metrics` is keyed by (round, is_validation).
        """
        while self.stopping.rounds < len(self._trees) and not self.stopping.stopped:
            round_num = self.stopping.rounds + 1
            train, valid = (
                metrics.get((round_num, is_validation), {})
                for is_validation in (False, True)
            )
            self.stopping.observe(valid)
            point = {
                f"{split}_{metric.name}": values.get(metric.name)
                for split, values in (("train", train), ("valid", valid))
                for metric in self._job.learner.stop_on
            }
            self._curve.append(point | {"best_round": self.stopping.best_round})
            if train:
                logger.info("%s, %d trees: %s", self._job.name, round_num, point)

    def booster(self) -> Booster:
        """Return the model truncated to the best round."""
        rounds = self.stopping.best_round
        trees = tuple(self._trees[:rounds])
        return Booster(self._job.fit.base_margin, trees, rounds, tuple(self._curve))


def train_boosters(
    train_df: DataFrame,
    num_samples: int,
    jobs: Sequence[BoostingJob],
    layout: TaskLayout,
) -> Iterator[dict[int, Booster]]:
    """Train all jobs on `train_df`, yielding boosters keyed by job index as they finish.

    `num_samples` is the row count of `train_df`. All learners must have the same `stop_on` and
    `report_every`.
    """
    fits = [job.fit for job in jobs]
    training_loops = []
    with ExitStack() as stack:
        with closing(TrainingRows(train_df, num_samples, fits, layout)) as rows:
            for fit_ids in layout.teams(len(jobs)):
                group_rows = stack.enter_context(closing(rows.fork(fit_ids)))
                active_fits = {fit_id: _FitState(jobs[fit_id]) for fit_id in fit_ids}
                training_loops.append(
                    _train_with_early_stopping(group_rows, active_fits, jobs[0].learner)
                )
        results = stack.enter_context(
            closing(interleave_concurrently(train_df.sparkSession, training_loops))
        )
        yield from filter(None, results)


def _train_with_early_stopping(
    rows: TrainingRows, active_fits: dict[int, _FitState], learner: BoostedTrees
) -> Iterator[dict[int, Booster]]:
    """Train `active_fits`, yielding the boosters of newly stopped fits after each metrics check."""
    while active_fits:
        while not any(state.is_due for state in active_fits.values()):
            tree_counts = {fit_id: state.grown for fit_id, state in active_fits.items()}
            for fit_id, tree in rows.grow_trees(tree_counts).items():
                active_fits[fit_id].add(tree)

        new_trees = {fit_id: state.unchecked for fit_id, state in active_fits.items()}
        evaluated_rounds = {
            fit_id: state.stopping.rounds for fit_id, state in active_fits.items()
        }
        metrics = rows.evaluate(
            new_trees, evaluated_rounds, learner.stop_on, learner.report_every
        )
        for fit_id, state in active_fits.items():
            state.check(metrics[fit_id])
        stopped_ids = [
            fit_id for fit_id in active_fits if active_fits[fit_id].stopping.stopped
        ]
        yield {fit_id: active_fits.pop(fit_id).booster() for fit_id in stopped_ids}
        if active_fits:
            rows.advance(active_fits)
