"""Select the decision threshold for blended scores."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.values import DECIMALS
from sensorlens.operators.labels import deduplicate_labels
from sensorlens.operators.ranking import with_running_totals
from sensorlens.schema import TEST, VAL
from sensorlens.session import materialize


def _target_positive_count(sample_count: Column, target: Fraction | int) -> Column:
    """Compute the target number of positives using integer arithmetic."""
    if isinstance(target, int):
        return F.lit(target).cast("long")
    return F.call_function(
        "div", sample_count * target.numerator, F.lit(target.denominator)
    )


def find_threshold_for_count(blended: DataFrame, target: Fraction | int) -> DataFrame:
    """Find the exact threshold that yields a target fraction or number of positive predictions.

    Ties at the threshold leave `positives` below the target count. The threshold (`cut`) is
    negative infinity if the target covers every sample, and null if there are no samples.
    """
    ranked = with_running_totals(
        blended.groupBy("blend").count(), [], [F.desc("blend")], ["count"]
    )
    is_positive = F.col("count_before") + F.col("count") <= _target_positive_count(
        F.col("count_total"), target
    )
    sample_count = F.coalesce(F.sum("count"), F.lit(0))
    return ranked.agg(
        sample_count.alias("samples"),
        _target_positive_count(sample_count, target).alias("target"),
        F.max(F.when(is_positive, float("-inf")).otherwise(F.col("blend"))).alias(
            "cut"
        ),
        F.coalesce(F.sum(F.when(is_positive, F.col("count"))), F.lit(0)).alias(
            "positives"
        ),
    )


def approximate_threshold_for_share(
    blended: DataFrame, positive_rate: Fraction, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the threshold for a target positive rate with a quantile sketch, avoiding a sort.

    The relative rank error is at most 1/`accuracy`. `positives` is exact for the chosen threshold.
    """
    scores = materialize(blended.select("blend"))
    threshold = scores.agg(
        F.percentile_approx("blend", float(1 - positive_rate), accuracy)
    ).scalar()
    return scores.withColumn("cut", threshold).agg(
        F.count("*").alias("samples"),
        _target_positive_count(F.count("*"), positive_rate).alias("target"),
        F.max("cut").alias("cut"),
        F.count_if(F.col("blend") > F.col("cut")).alias("positives"),
    )


def sweep_thresholds(
    blended: DataFrame, labels: DataFrame, steps: int = 10_000
) -> DataFrame:
    """Compute test positives and out-of-fold micro-F1 per threshold, and flag the best one.

    Thresholds are `step / steps`. Each sample is counted once, at the first step that classifies
    it as negative, so the window functions only process one row per step.
    """
    scaled_score = F.rint(F.col("blend") * 10**DECIMALS)
    first_negative_step = F.ceil(scaled_score * steps / 10**DECIMALS).cast("int")
    is_val = F.col("split") == VAL
    histogram = (
        blended.join(deduplicate_labels(labels), "sample_id", "left")
        .groupBy(first_negative_step.alias("step"))
        .agg(
            F.count_if(F.col("split") == TEST).alias("test"),
            F.count_if(is_val & (F.col("label") == 1)).alias("failed"),
            F.count_if(is_val & (F.col("label") == 0)).alias("sound"),
        )
    )
    grid = blended.sparkSession.range(steps + 1, numPartitions=1)
    counts = grid.select(F.col("id").cast("int").alias("step")).join(
        histogram, "step", "left"
    )

    def running_total(column: str) -> Column:
        return F.sum(column).over(Window.orderBy("step"))

    def total(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy())

    correct_count = running_total("sound") + total("failed") - running_total("failed")
    metrics = counts.fillna(0).select(
        "step",
        (F.col("step") / steps).alias("cut"),
        (total("test") - running_total("test")).alias("test_positives"),
        correct_count.alias("val_correct"),
        F.try_divide(correct_count, total("sound") + total("failed")).alias("micro_f1"),
    )
    rank_window = Window.orderBy(F.desc("val_correct"), "step")
    return metrics.withColumn("is_best", F.row_number().over(rank_window) == 1)
