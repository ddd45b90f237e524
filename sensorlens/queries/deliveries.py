"""Queries for ingesting logger files and exporting tables as CSV."""

from pyspark.sql import DataFrame, SparkSession

from sensorlens.operators import parsing
from sensorlens.operators.features import sample_features
from sensorlens.plans.feature_tables import feature_store, merge_delivery
from sensorlens.plans.stacking import stack_delivery, stacked_delivery
from sensorlens.queries.inputs import delivery_folders, training_samples
from sensorlens.schema import READINGS, SENSOR_HEADERS
from sensorlens.session import new_scratch_path
from sensorlens.sources.csv_tables import read_csv_per_split, write_csv_per_split
from sensorlens.sources.stacked import rejected
from sensorlens.sources.tables import PumpTables


def stack_sample_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the new delivery and return its readings with file name and row position."""
    tables = PumpTables(spark, folder)
    output_path = new_scratch_path(spark, "stacking")
    return stack_delivery(spark, delivery_folders(tables), output_path, tables.labels)


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected lines with the rejection reason, so they can be fixed and resubmitted."""
    output_path = new_scratch_path(spark, "stacking")
    stack_delivery(spark, delivery_folders(PumpTables(spark, folder)), output_path)
    return rejected(stacked_delivery(spark, output_path))


def sample_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each delivered file's header layout and malformed line counts before ingestion."""
    return parsing.audit_files(PumpTables(spark, folder).files)


def infer_file_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types per delivered file to show where schema inference would conflict."""
    return parsing.infer_column_types(PumpTables(spark, folder).files)


def merge_delivery_features(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the new delivery into the feature table and return each row with its merge action."""
    tables = PumpTables(spark, folder)
    output_path = new_scratch_path(spark, "merge")
    store = feature_store(spark, f"{output_path}/features")
    store.replace_all(sample_features(tables.readings))
    return merge_delivery(
        store, stack_delivery(spark, delivery_folders(tables), output_path)
    )


def _through_csv(df: DataFrame) -> DataFrame:
    output_path = new_scratch_path(df.sparkSession, "export")
    write_csv_per_split(df, output_path)
    return read_csv_per_split(df.sparkSession, output_path, df.schema)


def export_readings_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the readings as train and test CSV tables and read them back."""
    readings = PumpTables(spark, folder).readings
    export_df = readings.select("split", *SENSOR_HEADERS, "sample_id", "row_pos")
    return _through_csv(export_df).select(*READINGS.names)


def export_features_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the feature tables as CSV for external modelling tools and read them back."""
    return _through_csv(training_samples(PumpTables(spark, folder)))
