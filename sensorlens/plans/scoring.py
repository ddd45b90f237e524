"""Score new samples with saved fold models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.values import predicted_label
from sensorlens.learning.cross_validation import FoldModels
from sensorlens.operators.encoding import with_device_indicators
from sensorlens.operators.features import (
    OPTIONAL_FEATURES,
    extended_features,
    sample_features,
)
from sensorlens.plans.stacking import stack_delivery
from sensorlens.recipe import REPORT_THRESHOLD
from sensorlens.schema import SAMPLE_KEY
from sensorlens.session import materialize
from sensorlens.sources.model_store import load_models
from sensorlens.sources.sample_files import Folders
from sensorlens.sources.storage import read_table, write_table


def score_readings(readings: DataFrame, models: FoldModels) -> DataFrame:
    """Score each sample independently, returning its size and mean score across fold models."""
    if "entity_id" in models.features:
        raise ValueError(
            "Machine ids are coded per training table and do not carry over."
        )
    uses_optional = any(name in OPTIONAL_FEATURES for name in models.features)
    features = (
        extended_features(readings) if uses_optional else sample_features(readings)
    )
    inputs = materialize(with_device_indicators(features))
    inputs_with_null_fold = inputs.withColumn("fold", F.lit(None).cast("int"))
    return models.score(inputs_with_null_fold, [*SAMPLE_KEY, "num_samples"])


def score_files(
    spark: SparkSession,
    folders: Folders,
    models_path: str,
    output: str,
    threshold: float = REPORT_THRESHOLD,
) -> DataFrame:
    """Ingest sample files, score them with saved models and write `<output>/delivery_scores`."""
    models = load_models(spark, models_path)
    scores = score_readings(stack_delivery(spark, folders, output), models)
    predictions = scores.withColumn(
        "predicted", predicted_label(F.col("score"), threshold)
    )
    write_table(predictions, f"{output}/delivery_scores")
    return read_table(spark, f"{output}/delivery_scores", predictions.schema)
