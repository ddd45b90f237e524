"""Queries on the blend of the three model families: component scores, tuning and decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.metrics import confusion_counts
from sensorlens.operators import (
    blend_tuning,
    blending,
    entities,
    reconciliation,
    thresholds,
)
from sensorlens.operators.calibration import calibrate
from sensorlens.operators.features import sample_attributes
from sensorlens.operators.labels import out_of_fold
from sensorlens.plans.deciding import decide
from sensorlens.queries.inputs import get_test_decisions, filter_split, sample_entities
from sensorlens.recipe import ENSEMBLE, TARGET_POSITIVE_RATE
from sensorlens.schema import DECISIONS, LABELS, TEST, TRAIN
from sensorlens.session import new_scratch_path
from sensorlens.sources.csv_tables import read_csv, write_csv
from sensorlens.sources.tables import PumpTables

DENSITY_PAIRS = (("gbt", "rf"), ("gbt", "gbt_entity"), ("gbt_entity", "rf"))
DENSITY_BINS = 20
TOP_RISK_ENTITY_COUNT = 100


def _labelled_blends(tables: PumpTables) -> DataFrame:
    return out_of_fold(blending.blend(tables.scores, ENSEMBLE), tables.labels)


def family_mean_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's mean score per model family and its number of missing runs."""
    pivoted_scores = blending.pivot_run_scores(
        PumpTables(spark, folder).scores, ENSEMBLE
    )
    return blending.compute_family_means(pivoted_scores, ENSEMBLE)


def score_corr_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation matrix of the model families' test scores."""
    return blending.correlation_matrix(
        get_test_decisions(PumpTables(spark, folder)), ENSEMBLE.names
    )


def score_pair_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 2D histogram of test scores for each pair of model families."""
    return blending.pair_density(
        get_test_decisions(PumpTables(spark, folder)), DENSITY_PAIRS, DENSITY_BINS
    )


def oof_blend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the blend with each model family on out-of-fold scores."""
    labelled = _labelled_blends(PumpTables(spark, folder))
    return blending.compare_scorers(labelled, [*ENSEMBLE.names, "blend"], ENSEMBLE.cut)


def calibrate_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate blended test scores to failure probabilities using out-of-fold failure rates."""
    tables = PumpTables(spark, folder)
    test_scores = get_test_decisions(tables).select("sample_id", "blend")
    return calibrate(_labelled_blends(tables), test_scores, "blend")


def blend_errors_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the blend's out-of-fold confusion matrix counts per device type."""
    tables = PumpTables(spark, folder)
    devices = sample_attributes(filter_split(tables.readings, TRAIN)).select(
        "sample_id", "device_type"
    )
    counts = confusion_counts(F.col("label"), F.col("blend"), ENSEMBLE.cut)
    return (
        _labelled_blends(tables)
        .join(devices, "sample_id")
        .groupBy("device_type")
        .agg(*counts, F.avg("blend").alias("mean_blend"))
    )


def blend_weight_search(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search family weights in 5% steps, ranked by out-of-fold micro-F1."""
    percent_columns = {"gbt": "gbt_pct", "gbt_entity": "entity_pct", "rf": "rf_pct"}
    labelled = _labelled_blends(PumpTables(spark, folder))
    return blend_tuning.search_weights(labelled, percent_columns, ENSEMBLE.cut)


def fit_blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit family weights to minimize out-of-fold log loss, with the recipe's loss as a baseline."""
    return blend_tuning.fit_weights(
        _labelled_blends(PumpTables(spark, folder)), ENSEMBLE
    )


def greedy_run_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Build an ensemble by greedily adding the run that most reduces the error at each step."""
    tables = PumpTables(spark, folder)
    labelled = out_of_fold(
        blending.pivot_run_scores(tables.scores, ENSEMBLE), tables.labels
    )
    return blend_tuning.select_runs(labelled, ENSEMBLE.runs, steps=len(ENSEMBLE.runs))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute out-of-fold micro-F1 and test positive counts at thresholds in steps of 0.0001."""
    tables = PumpTables(spark, folder)
    return thresholds.sweep_thresholds(
        blending.blend(tables.scores, ENSEMBLE), tables.labels
    )


def threshold_for_count(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact blend threshold that yields the target positive rate on test samples."""
    return thresholds.find_threshold_for_count(
        get_test_decisions(PumpTables(spark, folder)), TARGET_POSITIVE_RATE
    )


def approx_threshold_for_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the threshold for the target positive rate without sorting the scores."""
    return thresholds.approximate_threshold_for_share(
        get_test_decisions(PumpTables(spark, folder)), TARGET_POSITIVE_RATE
    )


def blend_and_decide(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return decisions, comparing them with any previous decisions in the folder."""
    tables = PumpTables(spark, folder)
    previous = tables.earlier_decisions if tables.has("earlier_decisions") else None
    decisions = decide(
        tables.scores, new_scratch_path(spark, "decisions"), earlier=previous
    )
    return decisions.select(*DECISIONS.names)


def write_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Export decisions to CSV and read them back as a downstream consumer would."""
    output = new_scratch_path(spark, "decisions")
    write_csv(
        get_test_decisions(PumpTables(spark, folder)).select(*LABELS.names), output
    )
    return read_csv(spark, output, LABELS, multi_line=True)


def decision_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count decisions per predicted label."""
    return reconciliation.label_counts(get_test_decisions(PumpTables(spark, folder)))


def decision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the samples whose decision differs from the previous one."""
    tables = PumpTables(spark, folder)
    return reconciliation.changed_decisions(
        get_test_decisions(tables), tables.earlier_decisions
    )


def decision_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find sample IDs that are missing or duplicated in the current or previous decisions."""
    tables = PumpTables(spark, folder)
    return reconciliation.unmatched_names(
        get_test_decisions(tables), tables.earlier_decisions
    )


def top_risk_entities(spark: SparkSession, folder: str) -> DataFrame:
    """List the machines at highest risk of piston failure, for inspection."""
    tables = PumpTables(spark, folder)
    machines = filter_split(sample_entities(tables), TEST)
    return entities.riskiest(
        get_test_decisions(tables).join(machines, "sample_id"), TOP_RISK_ENTITY_COUNT
    )
