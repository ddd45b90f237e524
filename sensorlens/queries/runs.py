"""Score storage and out-of-fold evaluation queries for saved training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.metrics import BRIER, LOG_LOSS, ROC_AUC, micro_f1
from sensorlens.learning.boosting import TRAINING_THRESHOLD
from sensorlens.operators import evaluation
from sensorlens.operators.labels import out_of_fold
from sensorlens.recipe import ENSEMBLE, F1_LOSS, REPORT_THRESHOLD
from sensorlens.schema import RUN_KEY, TEST
from sensorlens.session import new_scratch_path
from sensorlens.sources.score_store import ScoreStore
from sensorlens.sources.tables import PumpTables


def _load_oof_scores(spark: SparkSession, folder: str) -> DataFrame:
    tables = PumpTables(spark, folder)
    return out_of_fold(tables.scores, tables.labels)


def replace_run_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored scores after each rerun overwrites only its own previous scores."""
    tables = PumpTables(spark, folder)
    store = ScoreStore(spark, new_scratch_path(spark, "scores"))
    store.save(tables.scores)
    store.save(tables.rerun_scores)
    return store.load()


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Save all scores to a scratch store and load only the ensemble runs' test scores."""
    store = ScoreStore(spark, new_scratch_path(spark, "scores"))
    store.save(PumpTables(spark, folder).scores)
    return store.load(ENSEMBLE.runs, TEST)


def oof_micro_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Compute micro-F1 per run at the report and training thresholds, the latter also as a loss."""
    metrics = [
        micro_f1(REPORT_THRESHOLD),
        micro_f1(TRAINING_THRESHOLD, "micro_f1_half"),
        F1_LOSS,
    ]
    sample_count = F.count("*").alias("samples")
    return evaluation.evaluate(
        _load_oof_scores(spark, folder), RUN_KEY, metrics, also=[sample_count]
    )


def oof_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC per run."""
    return evaluation.roc_auc(_load_oof_scores(spark, folder), RUN_KEY)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ROC AUC per run from sketches, which is cheap enough for frequent monitoring."""
    return evaluation.approximate_roc_auc(_load_oof_scores(spark, folder), RUN_KEY)


def fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sample counts, class balance and validation metrics per run and fold."""
    metrics = [micro_f1(TRAINING_THRESHOLD), ROC_AUC]
    return evaluation.evaluate_folds(_load_oof_scores(spark, folder), RUN_KEY, metrics)


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute log loss, Brier score and micro-F1 per run, each with a `higher_is_better` flag."""
    metrics = [LOG_LOSS, BRIER, micro_f1(TRAINING_THRESHOLD)]
    return evaluation.compute_metrics(_load_oof_scores(spark, folder), RUN_KEY, metrics)
