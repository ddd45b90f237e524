"""Train a list of runs and save their scores, resuming from any previous attempt."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.metrics import ROC_AUC, micro_f1
from sensorlens.learning.boosting import BoostedModels, BoostedTrees
from sensorlens.learning.cross_validation import (
    FittedRun,
    FoldModels,
    Run,
    cross_validate,
)
from sensorlens.operators.encoding import (
    entity_key,
    with_device_indicators,
    with_entity_ids,
)
from sensorlens.operators.evaluation import evaluate
from sensorlens.operators.frames import union_all
from sensorlens.operators.labels import out_of_fold
from sensorlens.plans.reports import log_report, report_path
from sensorlens.recipe import REPORT_THRESHOLD
from sensorlens.schema import RUN_KEY, TEST, TRAIN, VAL
from sensorlens.sources.model_store import load_models, save_models, saved_origin
from sensorlens.sources.score_store import ScoreStore, of_runs
from sensorlens.sources.storage import read_table, overwrite_partitions

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Training:
    """The result of `train_runs`.

    `scores` and `report` cover all requested runs. `models` covers only the runs fitted by this
    call, or all requested runs if `keep_models` is set.
    """

    scores: DataFrame
    report: DataFrame
    models: dict[tuple[str, int], FoldModels]


def get_score_store(spark: SparkSession, output: str) -> ScoreStore:
    """Return the score store for a training output folder."""
    return ScoreStore(spark, f"{output}/scores")


def models_path(output: str, run: Run) -> str:
    """Return the path of a run's fold models under the output folder."""
    return f"{output}/models/{run.family}-{run.number}"


def prepare_model_inputs(samples: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Add the encoded features that the runs need, encoding train and test together."""
    encoded = with_device_indicators(samples)
    if any("entity_id" in run.features for run in runs):
        return with_entity_ids(encoded)
    return encoded.withColumn("entity_key", entity_key())


def _names() -> Column:
    """Build a count and checksum aggregate for comparing sets of sample IDs without a join."""
    return F.struct(F.count("*"), F.bit_xor(F.xxhash64("sample_id"))).alias("names")


class RunCompletionCriteria:
    """Criteria that stored scores must meet for a run on these samples to count as complete."""

    def __init__(self, samples: DataFrame) -> None:
        data_checksum = F.bit_xor(F.xxhash64(*sorted(samples.columns))).alias("values")
        split_checksums = (
            samples.groupBy("split").agg(_names(), data_checksum).collect()
        )
        self._names = {row.split: tuple(row.names) for row in split_checksums}
        self._values = sorted((row.split, row["values"]) for row in split_checksums)

    def origin(self, run: Run) -> str:
        """Return a fingerprint of the run's configuration, early stopping metrics and input data."""
        metrics = run.learner.stop_on if isinstance(run.learner, BoostedTrees) else ()
        hash_inputs = run, [metric.definition() for metric in metrics], self._values
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:16]

    def unfinished(self, store: ScoreStore, runs: Sequence[Run]) -> list[Run]:
        """Return runs whose stored scores are missing, incomplete or have a stale fingerprint."""
        scores = store.load_with_origin([run.key for run in runs])
        checksum_rows = (
            scores.groupBy(*RUN_KEY, "split", "origin").agg(_names()).collect()
        )
        stored = {row[:-1]: tuple(row.names) for row in checksum_rows}

        def is_finished(run: Run) -> bool:
            val, test = (
                stored.get((*run.key, split, self.origin(run))) for split in (VAL, TEST)
            )
            return bool(val) and (val, test) == (
                self._names.get(TRAIN),
                self._names.get(TEST),
            )

        return [run for run in runs if not is_finished(run)]


def fit_run(samples: DataFrame, run: Run) -> FittedRun:
    """Cross-validate one run on stored or materialized feature rows without saving the results."""
    [[fitted]] = cross_validate(prepare_model_inputs(samples, [run]), [run])
    return fitted


def train_runs(
    samples: DataFrame,
    runs: Sequence[Run],
    output: str,
    resume: bool = True,
    keep_models: bool = False,
) -> Training:
    """Cross-validate the runs on stored or materialized feature rows and save their scores.

    Each run is saved as soon as it finishes and overwrites only its own previous scores. With
    `resume`, a run is skipped if it has complete scores for the same configuration and samples.
    Boosted runs also save their learning curves. With `keep_models`, every run saves its fold
    models to `models_path` and is refitted if they are missing or stale.
    """
    spark = samples.sparkSession
    store = get_score_store(spark, output)
    criteria = RunCompletionCriteria(samples)
    pending = criteria.unfinished(store, runs) if resume else list(runs)
    models = {}
    if keep_models:
        for run in runs:
            path = models_path(output, run)
            if run not in pending and saved_origin(spark, path) == criteria.origin(run):
                models[run.key] = load_models(spark, path)
        pending = [run for run in runs if run.key not in models]
    logger.info("Fitting %d of %d runs", len(pending), len(runs))
    for fitted_runs in cross_validate(prepare_model_inputs(samples, pending), pending):
        # Write scores last, because they mark a run as complete.
        _save_learning_curves(spark, fitted_runs, output)
        for fitted in fitted_runs:
            models[fitted.run.key] = fitted.models
            if keep_models:
                path = models_path(output, fitted.run)
                save_models(spark, fitted.models, path, criteria.origin(fitted.run))
        tagged = (
            f.scores.withColumn("origin", F.lit(criteria.origin(f.run)))
            for f in fitted_runs
        )
        store.save(union_all(tagged))

    run_keys = [run.key for run in runs]
    scores = store.load(run_keys)
    report = evaluate(
        out_of_fold(scores, samples.where(F.col("split") == TRAIN)),
        RUN_KEY,
        [ROC_AUC, micro_f1(REPORT_THRESHOLD)],
        also=[F.count("*").alias("samples")],
    )
    path = report_path(output, "out_of_fold")
    overwrite_partitions(report, path, RUN_KEY)
    report = of_runs(read_table(spark, path, report.schema), run_keys)
    log_report(path, report)
    return Training(scores, report, models)


def _save_learning_curves(
    spark: SparkSession, fitted_runs: Sequence[FittedRun], output: str
) -> None:
    curves = [
        fitted.models.learning_curve(spark).withColumns(
            {"family": F.lit(fitted.run.family), "run": F.lit(fitted.run.number)}
        )
        for fitted in fitted_runs
        if isinstance(fitted.models, BoostedModels)
    ]
    if curves:
        overwrite_partitions(
            union_all(curves), report_path(output, "learning_curves"), RUN_KEY
        )
