"""Tests that approximate queries stay within their documented error bounds."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlens.operators.evaluation import approximate_roc_auc, roc_auc
from sensorlens.operators.thresholds import approximate_threshold_for_share
from sensorlens.queries import audits, blends, blends_sql, features, runs, runs_sql
from sensorlens.schema import CHANNELS
from tests.support import run_sql


@pytest.fixture(params=["awkward_tables", "pump_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_count_is_within_tolerance(spark, folder):
    readings = pd.read_parquet(f"{folder}/pump_readings.parquet").fillna(
        {"device_type": "none"}
    )
    groups = readings.groupby(["split", "device_type"])
    counts = groups.count()
    distinct_counts = groups.nunique()
    estimates = audits.approx_channel_nunique(spark, folder).fillna("none").collect()
    assert len(estimates) == len(counts) * (len(CHANNELS) + 1)
    for split, device, column, value_count, estimate in estimates:
        exact = distinct_counts.loc[(split, device), column]
        assert value_count == counts.loc[(split, device), column]
        assert abs(estimate - exact) <= max(0.05 * exact, 3)
        assert (estimate == 0) == (value_count == 0)


def test_approx_median_is_within_tolerance(spark, folder):
    readings = pd.read_parquet(f"{folder}/pump_readings.parquet")
    key_cols = ["split", "sample_id"]
    medians = features.approx_channel_median(spark, folder).toPandas()
    assert len(medians) == len(readings.drop_duplicates(key_cols))
    joined = readings.merge(medians, on=key_cols).set_index(key_cols)
    for channel in CHANNELS:
        values = joined[channel]
        median = joined[f"median_{channel}"]
        grouped = values.groupby(key_cols)
        for mask in (values < median, values > median):
            assert (mask.groupby(key_cols).sum() <= 0.51 * grouped.count() + 1).all()
        is_in_range = (
            median.groupby(key_cols).first().between(grouped.min(), grouped.max())
        )
        assert (is_in_range == (grouped.count() > 0)).all()


def test_approx_threshold_is_within_tolerance(spark, folder):
    scores = run_sql(blends_sql.DECISIONS, folder)["blend"].to_numpy()
    [(total, target, threshold, positives)] = blends.approx_threshold_for_count(
        spark, folder
    ).collect()
    assert (total, target) == (len(scores), len(scores) * 23_900 // 52_250)
    if total == 0:
        assert (threshold, positives) == (None, 0)
    else:
        tolerance = 0.001 * total + 2
        assert positives == np.sum(scores > threshold) <= target + tolerance
        assert np.sum(scores >= threshold) >= target - tolerance


def test_approx_threshold_when_input_exceeds_sketch_size(spark):
    scores_df = spark.range(300_000, numPartitions=8).select(
        (F.rand(2) ** 4).alias("blend")
    )
    estimate = approximate_threshold_for_share(scores_df, Fraction(1, 3)).first()
    assert estimate.positives == pytest.approx(100_000, abs=300)


def test_approx_auc_is_within_tolerance(spark, folder):
    exact = run_sql(runs_sql.RUN_AUC, folder).to_pylist()
    estimates = {
        row[:4]: row.auc_estimate
        for row in runs.approx_roc_auc(spark, folder).collect()
    }
    expected = {tuple(row.values())[:4]: row["auc"] for row in exact}
    assert estimates == pytest.approx(expected, abs=0.005)


def test_approx_auc_with_imbalanced_labels_and_tightly_clustered_scores(spark):
    label = (F.col("id") % 50 == 0).cast("int")
    scores_df = spark.range(200_000, numPartitions=8).select(
        label.alias("label"), (0.02 + (label + F.randn(3)) * 1e-9).alias("score")
    )
    estimate = approximate_roc_auc(scores_df, []).first().auc_estimate
    assert estimate == pytest.approx(roc_auc(scores_df, []).first().auc, abs=0.0025)
