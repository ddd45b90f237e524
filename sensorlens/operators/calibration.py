"""Calibrate scores to observed failure rates."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.session import materialize


def calibrate(
    labelled_df: DataFrame, scored_df: DataFrame, score_col: str
) -> DataFrame:
    """Fit isotonic regression on `labelled_df` and add a calibrated `probability` to `scored_df`.

    The probability is interpolated linearly between labelled scores, constant outside their range,
    and null if there are none. Tied scores are aggregated first. MLlib then pools each score range
    in its own task, so only the few remaining breakpoints are collected.
    """
    rates_df = labelled_df.groupBy(score_col).agg(
        F.avg("label").alias("label"), F.count("*").alias("n")
    )
    rates_df = materialize(rates_df)
    if rates_df.isEmpty():
        return scored_df.withColumn("probability", F.lit(None).cast("double"))
    regression = IsotonicRegression(
        featuresCol=score_col, weightCol="n", predictionCol="probability"
    )
    return regression.fit(rates_df).transform(scored_df)
