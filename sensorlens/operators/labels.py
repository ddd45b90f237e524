"""Join manually maintained labels, which contain duplicates and conflicts, to samples and scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.schema import TEST, TRAIN, VAL


def _aggregate_labels(labels_df: DataFrame) -> DataFrame:
    valid_label = F.when(F.col("label").isin(0, 1), F.col("label"))
    return labels_df.groupBy("sample_id").agg(
        F.count("*").alias("label_rows"),
        F.min(valid_label).alias("low"),
        F.max(valid_label).alias("high"),
    )


def deduplicate_labels(labels_df: DataFrame) -> DataFrame:
    """Return one row per `sample_id`, dropping IDs with conflicting labels or no valid 0/1 label."""
    consistent_df = _aggregate_labels(labels_df).where(F.col("low") == F.col("high"))
    return consistent_df.select("sample_id", F.col("low").alias("label"))


def attach_labels(samples_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return labelled train samples with their label, and all test samples with a null label."""
    is_train = F.col("split") == TRAIN
    return (
        samples_df.join(deduplicate_labels(labels_df), "sample_id", "left")
        .where((F.col("split") == TEST) | (is_train & F.col("label").isNotNull()))
        .select(*samples_df.columns, F.when(is_train, F.col("label")).alias("label"))
    )


def out_of_fold(scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the out-of-fold scores of labelled samples, joined with their labels."""
    return scores_df.where(F.col("split") == VAL).join(
        deduplicate_labels(labels_df), "sample_id"
    )


def label_coverage(readings_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Report how `attach_labels` treats each `sample_id` in the train split or the label list."""
    train_ids_df = (
        readings_df.where(F.col("split") == TRAIN).select("sample_id").distinct()
    )
    joined_df = train_ids_df.withColumn("has_readings", F.lit(True)).join(
        _aggregate_labels(labels_df), "sample_id", "full"
    )
    status = (
        F.when(F.col("has_readings").isNull(), "orphan")
        .when(F.col("low").isNull(), "unlabelled")
        .when(F.col("low") != F.col("high"), "conflict")
        .otherwise("labelled")
    )
    return joined_df.select(
        "sample_id",
        status.alias("status"),
        F.coalesce("label_rows", F.lit(0)).alias("label_rows"),
        F.when(status == "labelled", F.col("low")).alias("label"),
    )
