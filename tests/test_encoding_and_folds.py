"""Tests for entity keys, rare-level bucketing and fold assignment."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlens.functions.values import format_decimal
from sensorlens.operators.encoding import one_hot, bucket_rare_levels
from sensorlens.operators.folds import FoldSpec, with_folds
from sensorlens.queries import encodings, features_sql
from tests.support import assert_same_rows, run_sql


def test_format_decimal_returns_shortest_form_without_exponent(spark):
    rng = np.random.default_rng(0)
    numbers = [
        0.0,
        100.0,
        812.5,
        1e7,
        1.25e7,
        16777215.0,
        12345678.9,
        0.001,
        0.00025,
        -1e-30,
        1e21,
    ]
    numbers += [
        float(f"{rng.integers(-99999, 99999)}e{rng.integers(-12, 9)}")
        for _ in range(500)
    ]
    df = spark.createDataFrame(zip([*numbers, -0.0, None]), "x double")
    formatted = [row[0] for row in df.select(format_decimal(F.col("x"))).collect()]
    assert formatted == [
        *(np.format_float_positional(x, trim="-") for x in numbers),
        "0",
        None,
    ]


def test_one_hot_returns_zeros_for_null_and_unknown_levels(spark):
    df = spark.createDataFrame(zip(["b", "z", None]), "kind string")
    assert one_hot(df, "kind", "ab").collect() == [
        ("b", 0, 1),
        ("z", 0, 0),
        (None, 0, 0),
    ]


def test_bucket_rare_levels_ranks_by_train_frequency_only(spark):
    values = [("train", kind) for kind in "ccbbad"] + [
        ("test", kind) for kind in "dddddz"
    ]
    rows = [(str(index), *value) for index, value in enumerate(values)]
    df = spark.createDataFrame(rows, "sample_id string, split string, kind string")
    bucketed_df = bucket_rare_levels(df, "kind", max_levels=4).select(
        "kind", "train_samples", "level"
    )
    expected = {("b", 2, 0), ("c", 2, 1), ("a", 1, 2), ("d", 1, 2), ("z", 0, 3)}
    assert set(bucketed_df.collect()) == expected


@pytest.mark.parametrize("tables", ["awkward_tables", "pump_tables"])
def test_stratified_folds_cover_and_balance_every_label(
    spark, many_partitions, request, tables
):
    data_dir = request.getfixturevalue(tables)
    folds = encodings.stratified_folds(spark, data_dir).toPandas()
    train = (
        run_sql(features_sql.FEATURE_TABLES, data_dir)
        .to_pandas()
        .query("split == 'train'")
    )
    for spec in encodings.FOLD_SPECS:
        assigned = folds[
            (folds.n_folds == spec.count) & (folds.split_seed == spec.seed)
        ]
        assert (
            len(assigned)
            == len(train)
            == len(assigned.merge(train, validate="one_to_one"))
        )
        for _, label_group in assigned.groupby("label"):
            fold_sizes = np.bincount(label_group.fold, minlength=spec.count)
            assert len(fold_sizes) == spec.count and np.ptp(fold_sizes) <= 1


def test_different_seeds_produce_independent_fold_assignments(spark, pump_tables):
    folds = (
        encodings.stratified_folds(spark, pump_tables).where("n_folds = 5").toPandas()
    )
    by_seed = folds.pivot(
        index="sample_id", columns="split_seed", values="fold"
    ).sort_index()
    assert 0.1 < (by_seed[8888] == by_seed[2333]).mean() < 0.3
    assert 0.1 < (by_seed[8888].diff() == 0).mean() < 0.3


@pytest.fixture
def samples(spark):
    """The same sample IDs in both splits, with a third on one machine and some on a null key."""
    machine = F.when(F.col("id") < 40, 0).when(F.col("id") > 45, F.col("id") % 22)
    return spark.range(120).select(
        F.explode(F.lit(["train", "test"])).alias("split"),
        F.col("id").cast("string").alias("sample_id"),
        (F.col("id") % 3 == 0).cast("int").alias("label"),
        machine.alias("machine"),
    )


def test_folds_are_independent_of_partitioning_and_other_specs(
    samples, many_partitions
):
    specs = [FoldSpec(5, 1), FoldSpec(4, 2, grouped_by="machine")]
    expected = with_folds(samples.coalesce(1), specs)
    actual = with_folds(samples.repartition(7), [FoldSpec(3, 9), *specs])
    assert_same_rows(actual.select(expected.columns), expected)


def test_grouped_folds_assign_one_fold_per_machine_and_exclude_test_samples(samples):
    spec = FoldSpec(4, 2, grouped_by="machine")
    folds = (
        with_folds(samples, [spec]).withColumnRenamed(spec.column, "fold").toPandas()
    )
    assert folds.fold.isna().equals(folds.split == "test")
    machine_folds = folds[folds.split == "train"].drop_duplicates(["machine", "fold"])
    assert len(machine_folds) == 23
    assert np.ptp(machine_folds.fold.value_counts().to_numpy()) <= 1
