"""Univariate feature screening before model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.values import rounded
from sensorlens.operators.evaluation import roc_auc
from sensorlens.operators.frames import create_literal_df
from sensorlens.operators.ranking import with_running_totals
from sensorlens.schema import SPLITS, TEST, TRAIN


def _unpivot_features(
    samples: DataFrame, id_col: str, features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per sample and non-null feature, identified by its `position`."""
    values = F.array(*map(rounded, features)).cast("array<double>")
    unpivoted = samples.select(
        id_col, F.posexplode_outer(values).alias("position", "value")
    )
    return unpivoted.where(F.col("value").isNotNull())


def _join_feature_names(
    results: DataFrame, features: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Replace positions with feature names, adding zero-count rows for features with no values."""
    names = create_literal_df(
        results.sparkSession, enumerate(features), "position int, feature string"
    )
    return (
        names.join(results, "position", "left")
        .drop("position")
        .fillna(0, list(count_cols))
    )


def feature_drift(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's count and mean per split, and its Kolmogorov-Smirnov distance `ks`."""
    counts = (
        _unpivot_features(samples, "split", features)
        .groupBy("position", "value")
        .agg(*[F.count_if(F.col("split") == split).alias(split) for split in SPLITS])
    )

    def weighted_mean(split: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(split)), F.sum(split))

    def empirical_cdf(split: str) -> Column:
        return F.try_divide(
            F.col(f"{split}_before") + F.col(split), F.col(f"{split}_total")
        )

    drift = (
        with_running_totals(counts, ["position"], ["value"], SPLITS)
        .groupBy("position")
        .agg(
            *[F.sum(split).alias(f"{split}_count") for split in SPLITS],
            *[weighted_mean(split).alias(f"{split}_mean") for split in SPLITS],
            F.max(F.abs(empirical_cdf(TRAIN) - empirical_cdf(TEST))).alias("ks"),
        )
    )
    return _join_feature_names(drift, features, [f"{split}_count" for split in SPLITS])


def feature_label_auc(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's ROC AUC against the piston failure label, using it as the score."""
    scored = _unpivot_features(labelled, "label", features).withColumnRenamed(
        "value", "score"
    )
    sample_count = (F.col("positives") + F.col("negatives")).alias("samples")
    auc_df = roc_auc(scored, ["position"]).select(
        "position", sample_count, "positives", "auc"
    )
    return _join_feature_names(auc_df, features, ["samples", "positives"])


def failure_rate_by_work_time(labelled: DataFrame, bin_width: int) -> DataFrame:
    """Compute the piston failure rate per device type and work time bin."""
    bin_start = F.floor(F.col("work_time") / bin_width) * bin_width
    return labelled.groupBy("device_type", bin_start.alias("band_start")).agg(
        F.count("*").alias("samples"),
        F.sum("label").alias("failures"),
        F.avg("label").alias("failure_rate"),
    )
