"""Tests for running totals, large-group detection and salted joins against naive equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorlens.operators.ranking import (
    RANGE_ID_COL,
    with_running_totals,
    top,
    with_row_index,
)
from sensorlens.operators.skew import IS_LARGE_COL, find_large_groups, salted_left_join
from tests.support import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """3,000 skewed rows: 1,000 for hot key 0 and 10 for each of 200 other keys."""
    key = F.when(F.col("id") < 1000, 0).otherwise(1 + F.col("id") % 200)
    return spark.range(3000, numPartitions=5).select("id", key.alias("key"))


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_running_totals_match_window_functions(skewed, groups):
    df = skewed.withColumn("weight", F.col("id") % 7)
    window = Window.partitionBy(*groups)
    expected = df.withColumns(
        {
            "weight_before": F.sum("weight").over(window.orderBy(F.desc("id")))
            - F.col("weight"),
            "weight_total": F.sum("weight").over(window),
        }
    )
    actual = with_running_totals(df, groups, [F.desc("id")], ["weight"])
    assert_same_rows(actual.select(expected.columns), expected)


def test_hot_key_with_tightly_clustered_values_is_split_into_ranges(skewed):
    clustered_df = skewed.withColumn("value", 0.5 + F.col("id") * 1e-13)
    totals_df = with_running_totals(clustered_df, ["key"], ["value"], ["id"])
    assert (
        max(row["count"] for row in totals_df.groupBy(RANGE_ID_COL).count().collect())
        < 600
    )


def test_row_index_follows_byte_order(spark):
    keys = ["10#0#0#1", "100#1#0#1", "9#0#0#1", "Z", "a", "Ｚ", "\U0001f69b"]
    df = spark.createDataFrame(zip(reversed(keys)), "key string")
    assert dict(with_row_index(df, [], ["key"], "code").collect()) == dict(
        zip(keys, range(7))
    )


def test_top_returns_ranked_rows(skewed):
    rows = top(skewed, [F.desc("key"), "id"], 2).collect()
    assert [tuple(row) for row in rows] == [(1199, 200, 1), (1399, 200, 2)]


@pytest.mark.parametrize(
    "limits", [(1, 1), (0, 1), (0, 0)], ids=["named", "broadcast", "shuffled"]
)
def test_flags_only_large_groups(skewed, limits):
    expected = skewed.select("key", "id", (F.col("key") == 0).alias(IS_LARGE_COL))
    large_groups = find_large_groups(skewed, ["key"], 10, *limits)
    assert_same_rows(large_groups.flagged, expected)
    assert_same_rows(large_groups.rows, expected.where(IS_LARGE_COL).drop(IS_LARGE_COL))
    assert find_large_groups(skewed, ["key"], 1000, *limits) is None


def test_skips_broadcast_when_large_group_count_exceeds_limit(skewed):
    large_groups = find_large_groups(
        skewed, ["key"], small_rows=10, max_named=0, max_broadcast=0
    )
    assert "Broadcast" not in get_physical_plan(
        large_groups.flagged
    ) + get_physical_plan(large_groups.rows)


def test_salted_join_matches_left_join_and_distributes_hot_key(spark, skewed):
    lookup = spark.range(150).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("found")
    )
    joined = salted_left_join(
        skewed, lookup.hint("merge"), ["key"], spread_by="id", rows_per_salt=20
    )
    assert_same_rows(joined, skewed.join(lookup, "key", "left").select(joined.columns))
    assert (
        joined.groupBy("key", F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 700
    )
