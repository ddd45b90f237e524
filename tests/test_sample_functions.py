"""Tests for user-defined functions applied to full and chunked samples."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlens.functions import series
from sensorlens.functions.series import Piecewise
from sensorlens.operators.sample_functions import aggregate_column, apply_per_sample
from sensorlens.queries import features_sql
from sensorlens.schema import CHANNELS
from sensorlens.session import session_settings
from sensorlens.sources.tables import PumpTables
from tests.support import assert_same_rows, get_physical_plan, run_sql

SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
reading_value_strategy = st.one_of(st.just(np.nan), st.integers(-5, 5).map(float))


@pytest.fixture
def readings(spark):
    rows = [("train", "a", 5, 4.0), ("train", "a", 2, None), ("train", "a", 3, 1.0)]
    rows.append(("test", "a", 0, 9.0))
    return spark.createDataFrame(
        rows, "split string, sample_id string, row_pos long, x double"
    )


def test_plain_function_receives_full_sample_in_order(readings):
    def skip_first_row(pdf):
        return pd.DataFrame({"place": pdf.index[1:], "x": pdf["x"][1:]})

    rows = apply_per_sample(
        readings, ["x"], skip_first_row, "place long, x double"
    ).collect()
    assert sorted(rows) == [("train", "a", 1, 1.0), ("train", "a", 2, 4.0)]


def test_builtin_plain_and_piecewise_aggregates_can_be_combined(readings):
    aggregates = {
        "last": lambda x: x.iloc[-1],
        "top": "max",
        "first": series.first_value,
    }
    result = aggregate_column(readings, "x", aggregates)
    assert result.columns == ["split", "sample_id", "last", "top", "first"]
    assert sorted(result.collect()) == [
        ("test", "a", 9, 9, 9),
        ("train", "a", 4, 4, None),
    ]


def test_large_sample_is_chunked_only_for_piecewise_functions(spark, many_partitions):
    large_df = spark.range(1_000_001).selectExpr(
        "'a' AS key", "id AS row_pos", "double(id) AS x"
    )
    aggregates = {"whole": len, "largest_piece": Piecewise(len, max, float)}
    [(_, num_rows, max_chunk_rows)] = aggregate_column(
        large_df, "x", aggregates, ["key"]
    ).collect()
    assert num_rows == 1_000_001 and max_chunk_rows < 250_000


def test_plain_function_raises_when_sample_exceeds_explicit_row_limit(readings):
    with pytest.raises(ValueError, match="Piecewise"):
        aggregate_column(readings, "x", {"size": len}, whole_rows=2)


def test_chunked_samples_match_reference_sql(spark, many_partitions, awkward_tables):
    readings = PumpTables(spark, awkward_tables).readings
    aggregates = {
        "mean_pressure": "mean",
        "first_pressure": series.first_value,
        "mean_abs_change": series.mean_absolute_change,
    }
    func = series.pair_correlations(CHANNELS)
    schema = series.PAIR_CORRELATION_SCHEMA
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        assert_same_rows(
            aggregate_column(readings, "pumping_pressure", aggregates, whole_rows=8),
            run_sql(features_sql.PRESSURE_AGGREGATES, awkward_tables),
        )
        assert_same_rows(
            apply_per_sample(readings, CHANNELS, func, schema, whole_rows=8),
            run_sql(features_sql.CHANNEL_CORRELATIONS, awkward_tables),
        )


def test_duplicate_readings_are_split_across_chunks(spark, many_partitions):
    duplicates = spark.range(4000, numPartitions=8).select(
        F.lit("a").alias("key"), F.lit(0).alias("row_pos"), F.lit(1.0).alias("x")
    )
    func = Piecewise(
        lambda chunk: [len(chunk)], lambda a, b: a + b, lambda sizes: {"rows": sizes}
    )
    chunks = apply_per_sample(
        duplicates, ["x"], func, "rows long", ["key"], whole_rows=10
    ).collect()
    assert sum(chunk.rows for chunk in chunks) == 4000
    assert max(chunk.rows for chunk in chunks) <= 1000


@given(
    st.lists(st.tuples(reading_value_strategy, reading_value_strategy), min_size=2),
    st.data(),
)
def test_merging_two_chunks_matches_pandas_on_full_input(rows, data):
    pdf = pd.DataFrame(rows, columns=["x", "y"])
    split_index = data.draw(st.integers(1, len(rows) - 1))

    def apply_in_chunks(func, values):
        partials = map(
            func.summarize, (values.iloc[:split_index], values.iloc[split_index:])
        )
        return func.finish(func.merge(*partials))

    mean_change = apply_in_chunks(series.mean_absolute_change, pdf["x"])
    assert mean_change == pytest.approx(
        pdf["x"].dropna().diff().abs().mean(), nan_ok=True
    )
    [corr] = apply_in_chunks(series.pair_correlations(["x", "y"]), pdf)["correlation"]
    assert corr == pytest.approx(pdf.corr().loc["x", "y"], abs=1e-9, nan_ok=True)


def test_large_sample_uses_distributed_sort_for_plain_function(spark, many_partitions):
    def count_ordered_rows(pdf):
        return {"rows": [len(pdf)], "placed": [(pdf["x"] == pdf.index).sum()]}

    positions_df = spark.range(300_000).selectExpr(
        "'a' AS key", "id * 7 % 300000 AS row_pos"
    )
    large_df = positions_df.withColumn("x", F.col("row_pos").cast("double"))
    result = apply_per_sample(
        large_df, ["x"], count_ordered_rows, "rows long, placed long", ["key"]
    )
    assert "rangepartitioning" in get_physical_plan(result)
    assert result.collect() == [("a", 300_000, 300_000)]
