"""Tests for the statistical moments in the extended feature set."""

import re

import pytest

from sensorlens.operators.features import extended_features
from sensorlens.operators.frames import create_literal_df
from sensorlens.schema import READINGS
from tests.support import get_physical_plan


def test_computes_all_channel_moments_in_single_hash_aggregate(spark):
    rows = [
        {"split": "test", "sample_id": "a", "row_pos": position, "oil_temp": value}
        for position, value in enumerate([1.0, 3.0, float("nan"), 5.0])
    ]
    readings = create_literal_df(
        spark, [list(map(row.get, READINGS.names)) for row in rows], READINGS
    )
    features = extended_features(readings)
    aggregate_nodes = re.findall(
        r"(\w+Aggregate).*partial_kurtosis", get_physical_plan(features)
    )
    assert aggregate_nodes == ["HashAggregate"]
    [sample] = features.collect()
    assert sample.std_oil_temp == pytest.approx(2) and sample.std_flow_gear is None
