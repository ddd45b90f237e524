"""Tests for per-sample statistics: reference cases, pandas parity and the large-sample path."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorlens.functions.statistics import correlation
from sensorlens.operators.features import (
    limit_readings_per_split,
    sample_attributes,
    sample_features,
)
from sensorlens.operators.statistics import per_channel_specs, sample_statistics
from sensorlens.schema import CHANNELS, READINGS, SAMPLE_KEY
from sensorlens.session import session_settings
from sensorlens.sources.tables import PumpTables
from tests.support import assert_same_rows, get_physical_plan, run_sql

STATISTIC_NAMES = (
    "min max mean nuni median std skew kurtosis num_bins normaltest".split()
)
REFERENCE_CASES = [
    (
        [1, 2, 2, 3, 5, 8, 13, 21, 34, 55],
        [1, 55, 14.4, 9, 6.5, 17.715028, 1.647471, 2.248091, 6, 0.020132],
    ),
    ([4] * 8, [4, 4, 4, 1, 4, 0, 0, 0, 1, None]),
    ([1, 2, 4], [1, 4, 2.333333, 3, 2, 1.527525, 0.935220, None, 3, None]),
    ([None, 1, "nan", 3], [1, 3, 2, 2, 2, 1.414214, None, None, 2, None]),
    ([0.0, -0.0], [0, 0, 0, 1, 0, 0, None, None, 1, None]),
    ([7], [7, 7, 7, 1, 7, None, None, None, 1, None]),
    ([None, "nan"], [None, None, None, 0, None, None, None, None, 0, None]),
]


def compute_statistics(spark, all_series, small_rows):
    rows = [
        (key, None if value is None else float(value))
        for key, series in enumerate(all_series)
        for value in series
    ]
    df = spark.createDataFrame(rows, "key int, x double").repartition(3)
    specs = per_channel_specs(STATISTIC_NAMES, ["x"])
    result = sample_statistics(df, specs, keys=["key"], small_rows=small_rows)
    return [dict(zip(STATISTIC_NAMES, row[1:])) for row in sorted(result.collect())]


@pytest.mark.parametrize("small_rows", [100, 0], ids=["short", "long"])
def test_statistics_match_reference_cases(spark, many_partitions, small_rows):
    results = compute_statistics(
        spark, [series for series, _ in REFERENCE_CASES], small_rows
    )
    for result, (_, expected) in zip(results, REFERENCE_CASES, strict=True):
        assert result == pytest.approx(dict(zip(STATISTIC_NAMES, expected)), abs=1e-6)


def test_statistics_match_pandas_for_small_and_large_samples(spark, many_partitions):
    rng = np.random.default_rng(3)
    all_series = [
        rng.integers(0, 31, size) * 0.1 for size in (*range(4, 60), 1000, 1001)
    ]
    for result, values in zip(
        compute_statistics(spark, all_series, 30), all_series, strict=True
    ):
        series = pd.Series(values)
        expected = series.agg(
            ["min", "max", "mean", "median", "std", "skew", "kurtosis"]
        ).to_dict()
        expected["nuni"] = series.nunique()
        expected["num_bins"] = np.count_nonzero(np.histogram(values, 10)[0])
        assert {name: result[name] for name in expected} == pytest.approx(
            expected, abs=1e-9
        )


def test_constant_series_across_partitions_have_no_spurious_moments(spark):
    key = F.col("id") % 1000
    df = spark.range(21_000, numPartitions=7).select(
        key.alias("key"), (key * 0.1).alias("x"), F.rand(1).alias("y")
    )
    specs = per_channel_specs(["std", "skew", "kurtosis", "normaltest"], ["x"])
    result = sample_statistics(
        df, specs, {"r": correlation(F.col("x"), F.col("y"))}, ["key"]
    )
    assert result.drop("key").distinct().collect() == [(0, 0, 0, None, None)]


def test_normality_rejects_about_five_percent_of_normal_samples(spark):
    df = spark.range(200_000, numPartitions=4).select(
        (F.col("id") % 2000).alias("key"),
        F.randn(5).alias("normal"),
        F.rand(5).alias("uniform"),
    )
    specs = per_channel_specs(["normaltest"], ["normal", "uniform"])
    rejection_rates = (
        sample_statistics(df, specs, keys=["key"]).toPandas() < 0.05
    ).mean()
    assert 0.035 < rejection_rates["normaltest_normal"] < 0.075
    assert rejection_rates["normaltest_uniform"] > 0.98


@pytest.mark.parametrize("rows", [1, 77, 10**9])
def test_per_split_limit_is_exact_with_duplicates(
    spark, many_partitions, awkward_tables, rows
):
    readings = PumpTables(spark, awkward_tables).readings.select(*READINGS.names)
    reference_sql = f"""
        SELECT split, sample_id, row_pos FROM (FROM pump_readings UNION ALL FROM pump_readings)
        QUALIFY row_number() OVER (PARTITION BY split ORDER BY sample_id, row_pos) <= {rows}"""
    actual = limit_readings_per_split(readings.union(readings), rows).select(
        *SAMPLE_KEY, "row_pos"
    )
    assert_same_rows(actual, run_sql(reference_sql, awkward_tables))


def test_small_sample_features_use_one_shuffle_and_no_python_udfs(spark, tiny_tables):
    plan = get_physical_plan(sample_features(PumpTables(spark, tiny_tables).readings))
    assert plan.count("Exchange") == 1
    assert not any(token in plan for token in ("Expand", "Join", "Python", "logged_at"))


def test_large_sample_features_use_only_one_full_scan(spark, pump_tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            sample_features(PumpTables(spark, pump_tables).readings)
        )
    pushed_filters = re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan)
    assert sorted("EqualTo(sample_id," in filters for filters in pushed_filters) == [
        False,
        True,
    ]
    assert not any(token in plan for token in ("Expand", "Python", "logged_at"))


def test_sample_attributes_prunes_channel_columns(spark, tiny_tables):
    plan = get_physical_plan(sample_attributes(PumpTables(spark, tiny_tables).readings))
    assert not any(channel in plan for channel in CHANNELS)
