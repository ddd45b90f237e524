"""Queries for per-sample features, channel statistics and feature screening."""

from pyspark.sql import DataFrame, SparkSession

from sensorlens.functions import series
from sensorlens.functions.values import usable
from sensorlens.operators import features, screening
from sensorlens.operators.labels import attach_labels
from sensorlens.operators.sample_functions import aggregate_column, apply_per_sample
from sensorlens.operators.statistics import per_channel_specs, sample_statistics
from sensorlens.plans.feature_tables import DEBUG_ROWS, make_feature_tables
from sensorlens.queries.inputs import filter_split
from sensorlens.schema import CHANNELS, MEASURES, READINGS, TRAIN
from sensorlens.session import new_scratch_path
from sensorlens.sources.tables import PumpTables

WORK_TIME_BIN_WIDTH = 250


def sample_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return one feature row per sample, including unlabelled samples."""
    return features.sample_features(PumpTables(spark, folder).readings)


def extended_sample_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature rows with all 43 optional statistics added."""
    return features.extended_features(PumpTables(spark, folder).readings)


def build_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the train and test feature tables used by the training job."""
    tables = PumpTables(spark, folder)
    output_path = new_scratch_path(spark, "features")
    return make_feature_tables(tables.readings, tables.labels, output_path)


def head_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature job's debug input: the first `DEBUG_ROWS` readings of each split."""
    readings = PumpTables(spark, folder).readings.select(*READINGS.names)
    cleaned_df = readings.withColumns(
        {measure: usable(measure) for measure in MEASURES}
    )
    return features.limit_readings_per_split(cleaned_df, DEBUG_ROWS)


def debug_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature tables in debug mode, using only the first readings of each split."""
    tables = PumpTables(spark, folder)
    output_path = new_scratch_path(spark, "features")
    return make_feature_tables(tables.readings, tables.labels, output_path, debug=True)


def _compute_channel_statistic(
    spark: SparkSession, folder: str, statistic: str
) -> DataFrame:
    return sample_statistics(
        PumpTables(spark, folder).readings, per_channel_specs([statistic], CHANNELS)
    )


def channel_median(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median per sample and channel."""
    return _compute_channel_statistic(spark, folder, "median")


def approx_channel_median(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate median per sample and channel in a single pass."""
    specs = {f"median_{channel}": ("approx_median", channel) for channel in CHANNELS}
    return sample_statistics(PumpTables(spark, folder).readings, specs)


def channel_std(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sample standard deviation per sample and channel."""
    return _compute_channel_statistic(spark, folder, "std")


def channel_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bias-corrected skewness per sample and channel."""
    return _compute_channel_statistic(spark, folder, "skew")


def channel_kurtosis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the bias-corrected excess kurtosis per sample and channel."""
    return _compute_channel_statistic(spark, folder, "kurtosis")


def channel_normality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the normality test p-value per sample and channel."""
    return _compute_channel_statistic(spark, folder, "normaltest")


def channel_occupied_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Count non-empty bins per sample and channel, using ten equal-width bins over its range."""
    return _compute_channel_statistic(spark, folder, "num_bins")


def channel_pair_corr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between engine speed and oil-pump speed per sample."""
    return features.speed_correlation(PumpTables(spark, folder).readings)


def pressure_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise pumping pressure per sample with a mix of built-in and custom aggregates."""
    aggregates = {
        "mean_pressure": "mean",
        "first_pressure": series.first_value,
        "mean_abs_change": series.mean_absolute_change,
    }
    return aggregate_column(
        PumpTables(spark, folder).readings, "pumping_pressure", aggregates
    )


def channel_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise channel correlations by applying a function to each sample."""
    return apply_per_sample(
        PumpTables(spark, folder).readings,
        CHANNELS,
        series.pair_correlations(CHANNELS),
        series.PAIR_CORRELATION_SCHEMA,
    )


def sample_stroke_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stroke count, maximum length and period per sample with a Python function."""
    return apply_per_sample(
        PumpTables(spark, folder).readings,
        ["pumping_pressure"],
        lambda sample: series.compute_stroke_stats(sample["pumping_pressure"]),
        series.STROKE_STATS_SCHEMA,
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feature's distribution drift between the train and test splits."""
    return screening.feature_drift(
        sample_features(spark, folder), features.NUMERIC_FEATURES
    )


def feature_label_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's univariate AUC against the piston failure label."""
    tables = PumpTables(spark, folder)
    train_df = features.sample_features(filter_split(tables.readings, TRAIN))
    labelled_df = attach_labels(train_df, tables.labels)
    return screening.feature_label_auc(labelled_df, features.NUMERIC_FEATURES)


def failure_rate_by_work_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the failure rate by device type and work time bin to show wear patterns."""
    tables = PumpTables(spark, folder)
    train_df = features.sample_attributes(filter_split(tables.readings, TRAIN))
    return screening.failure_rate_by_work_time(
        attach_labels(train_df, tables.labels), WORK_TIME_BIN_WIDTH
    )
