"""Test isotonic calibration against a hand-computed example and the max-min formula."""

import numpy as np
import pytest

from sensorlens.operators.calibration import calibrate
from sensorlens.queries import blends


def test_calibration_matches_hand_computed_example(spark):
    labelled_df = spark.createDataFrame(
        zip([0.1, 0.2, 0.3, 0.4], [0, 1, 0, 1]), ["blend", "label"]
    )
    scored_df = spark.createDataFrame(zip([0.05, 0.25, 0.35, 0.9]), ["blend"])
    probabilities = [
        row.probability for row in calibrate(labelled_df, scored_df, "blend").collect()
    ]
    assert probabilities == pytest.approx([0, 0.5, 0.75, 1])
    uncalibrated_df = calibrate(labelled_df.limit(0), scored_df, "blend")
    assert [row.probability for row in uncalibrated_df.collect()] == [None] * 4


def test_probabilities_match_max_min_formula(spark, many_partitions):
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 40, 500) / 40
    labels = (rng.random(500) < scores).astype(int)
    labelled_df = spark.createDataFrame(
        zip(scores.tolist(), labels.tolist()), ["score", "label"]
    )
    unique_scores = np.unique(scores)
    for score, probability in calibrate(
        labelled_df, labelled_df.select("score").distinct(), "score"
    ).collect():
        expected = max(
            min(
                labels[(low <= scores) & (scores <= high)].mean()
                for high in unique_scores[unique_scores >= score]
            )
            for low in unique_scores[unique_scores <= score]
        )
        assert probability == pytest.approx(expected)


def test_every_prediction_gets_probability_monotonic_in_blend_score(spark, pump_tables):
    calibrated = (
        blends.calibrate_blend(spark, pump_tables).toPandas().sort_values("blend")
    )
    assert len(calibrated) == blends.blend_and_decide(spark, pump_tables).count()
    assert calibrated.probability.is_monotonic_increasing
    assert (
        calibrated.probability.between(0, 1).all()
        and calibrated.probability.nunique() > 5
    )
