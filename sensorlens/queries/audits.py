"""Data quality checks for readings, labels and scores."""

from pyspark.sql import DataFrame, SparkSession

from sensorlens.operators import profiling
from sensorlens.operators.labels import label_coverage
from sensorlens.operators.reconciliation import score_coverage
from sensorlens.recipe import ENSEMBLE
from sensorlens.schema import CHANNELS, MEASURES
from sensorlens.sources.tables import PumpTables


def device_type_domain(spark: SparkSession, folder: str) -> DataFrame:
    """List device types per split, showing which have no code or appear in only one split."""
    return profiling.device_type_domain(PumpTables(spark, folder).readings)


def reading_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values, ranges and dead or frozen sensors per split and measure."""
    return profiling.quality_profile(PumpTables(spark, folder).readings, MEASURES)


def sample_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find samples with duplicate or missing readings, or varying device type or switch values."""
    return profiling.inconsistent_samples(PumpTables(spark, folder).readings)


def approx_channel_nunique(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of channel values and samples per split and device type."""
    readings = PumpTables(spark, folder).readings
    return profiling.estimate_distinct(
        readings, ["split", "device_type"], [*CHANNELS, "sample_id"]
    )


def label_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report which sample IDs the label join keeps or drops (unlabelled, conflicting or orphan)."""
    tables = PumpTables(spark, folder)
    return label_coverage(tables.readings, tables.labels)


def score_completeness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the scores of each saved or planned run against its expected samples."""
    tables = PumpTables(spark, folder)
    return score_coverage(tables.scores, tables.readings, ENSEMBLE.runs)
