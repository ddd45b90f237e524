"""Queries for model inputs: categorical encodings, entity ids, feature vectors and folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.learning.binning import MAX_BINS
from sensorlens.operators import encoding, entities, folds
from sensorlens.operators.features import sample_attributes, sample_features
from sensorlens.operators.folds import FoldSpec
from sensorlens.operators.labels import attach_labels
from sensorlens.queries.inputs import filter_split, sample_entities
from sensorlens.recipe import BOOSTED_RUNS, ENTITY_BOOSTED_RUNS, FEATURE_SETS
from sensorlens.schema import SAMPLE_KEY, TEST, TRAIN, VAL
from sensorlens.session import materialize
from sensorlens.sources.score_store import of_runs
from sensorlens.sources.tables import PumpTables

FOLD_SPECS = (FoldSpec(5, 8888), FoldSpec(5, 2333), FoldSpec(10, 8888))


def device_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's device code and its seven one-hot columns."""
    samples = sample_attributes(PumpTables(spark, folder).readings)
    return encoding.with_device_indicators(samples.select(*SAMPLE_KEY, "device_type"))


def _labelled_entities(tables: PumpTables) -> DataFrame:
    return attach_labels(sample_entities(tables), tables.labels)


def entity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entity id (a proxy machine id) of each labelled train sample and test sample."""
    samples = _labelled_entities(PumpTables(spark, folder)).drop("label")
    return encoding.with_label_encoding(samples, "entity_key", "entity_id")


def entity_level_pooling(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the entity as a category for tree models, bucketing rare and unseen levels."""
    samples = _labelled_entities(PumpTables(spark, folder)).drop("label")
    return encoding.bucket_rare_levels(samples, "entity_key", MAX_BINS)


def feature_set_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Build one feature vector per feature set for each labelled train sample and test sample."""
    tables = PumpTables(spark, folder)
    samples = attach_labels(sample_features(tables.readings), tables.labels)
    encoded_df = encoding.with_device_indicators(encoding.with_entity_ids(samples))
    return encoding.feature_vectors(encoded_df, FEATURE_SETS)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign labelled train samples to stratified folds for each spec in `FOLD_SPECS`."""
    tables = PumpTables(spark, folder)
    train_df = filter_split(tables.readings, TRAIN).select(*SAMPLE_KEY).distinct()
    return folds.stratified_folds(attach_labels(train_df, tables.labels), FOLD_SPECS)


def _recorded_folds(tables: PumpTables, run_keys: list[tuple[str, int]]) -> DataFrame:
    oof_scores = of_runs(filter_split(tables.scores, VAL), run_keys).where(
        F.col("fold").isNotNull()
    )
    return oof_scores.select("run", "sample_id", "fold")


def entity_fold_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure entity leakage between training and validation folds in runs using the entity id."""
    tables = PumpTables(spark, folder)
    fold_assignments = _recorded_folds(tables, [run.key for run in ENTITY_BOOSTED_RUNS])
    train_df = filter_split(sample_entities(tables), TRAIN)
    return entities.fold_leakage(fold_assignments.join(train_df, "sample_id"))


def cv_entity_rate_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate a per-entity failure rate baseline on the first boosted run's folds."""
    tables = PumpTables(spark, folder)
    fold_assignments = _recorded_folds(tables, [BOOSTED_RUNS[0].key]).drop("run")
    samples = materialize(
        _labelled_entities(tables).join(fold_assignments, "sample_id", "left")
    )
    train_df = filter_split(samples, TRAIN).where(F.col("fold").isNotNull())
    return entities.cross_validate_rate_baseline(train_df, filter_split(samples, TEST))
