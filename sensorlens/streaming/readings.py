"""Streaming aggregations over sensor readings.

Uploads can arrive days late and out of order, and none may be dropped. These jobs therefore use no
watermark, and state is retained for the lifetime of the output directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from sensorlens.functions.values import usable
from sensorlens.operators.features import (
    STANDARD_STATISTICS,
    attribute_aggregates,
    device_code,
)
from sensorlens.operators.frames import union_all
from sensorlens.operators.skew import SMALL_GROUP_ROWS
from sensorlens.operators.statistics import STATISTICS, unpivot_series
from sensorlens.plans.feature_tables import feature_store
from sensorlens.schema import CHANNELS, SAMPLE_KEY, build_schema
from sensorlens.session import materialize
from sensorlens.sources.batch_tables import AppendTable, UpsertTable
from sensorlens.streaming.common import LARGE_STATE_SETTINGS, start

_INTAKE_SCHEMA = build_schema(
    day=DateType(),
    device_type=StringType(),
    known=BooleanType(),
    readings=LongType(),
    incomplete_readings=LongType(),
)
_TAIL_VALUES_SCHEMA = build_schema(
    sample=build_schema(**dict.fromkeys(SAMPLE_KEY, StringType())),
    series=IntegerType(),
    value=DoubleType(),
)


def features_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the feature table maintained by `start_features`."""
    return feature_store(spark, f"{output}/features")


def intake_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the daily counts table maintained by `start_intake`."""
    return UpsertTable(
        spark, f"{output}/intake", _INTAKE_SCHEMA, ["day", "device_type"]
    )


def _aggregate_running_features(readings: DataFrame) -> DataFrame:
    """Return running features per sample, unioned with deduplicated tail `value` rows.

    A sample's head is its first `SMALL_GROUP_ROWS` positions and its tail is the rest; most samples
    have no tail. Head values are stored as sets in the sample's single state row, and the distinct
    counts here cover only those. Tail values get their own state rows, distributed across tasks.
    """
    readings = readings.withColumns({channel: usable(channel) for channel in CHANNELS})
    in_head = F.col("row_pos").between(0, SMALL_GROUP_ROWS - 1).eqNullSafe(True)
    head_cols = {channel: F.when(in_head, F.col(channel)) for channel in CHANNELS}
    agg_exprs = attribute_aggregates()
    for feature_name, (statistic, channel) in STANDARD_STATISTICS.items():
        input_col = head_cols[channel] if statistic == "nuni" else F.col(channel)
        agg_exprs[feature_name] = STATISTICS[statistic].aggregate(input_col)
    agg_exprs["head"] = F.when(
        F.bool_or(~in_head), F.array(*map(F.collect_set, head_cols.values()))
    )
    by_sample = readings.groupBy(*SAMPLE_KEY)
    features = by_sample.agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    tail_values = unpivot_series(
        readings.where(~in_head), SAMPLE_KEY, CHANNELS
    ).dropDuplicates()
    return union_all([features, tail_values]).withColumn(
        "sample", F.struct(*SAMPLE_KEY)
    )


def _add_tail_distinct_counts(features: DataFrame, tail_values: DataFrame) -> DataFrame:
    """Increase each sample's distinct counts by the number of values found only in its tail."""
    large_samples = features.where(F.col("head").isNotNull())
    if large_samples.isEmpty():
        return features
    head_values = large_samples.select(
        "sample", F.posexplode("head").alias("series", "values")
    )
    head_values = head_values.select(
        "sample", "series", F.explode("values").alias("value")
    )
    count_exprs = [
        F.count_if(F.col("series") == index) for index in range(len(CHANNELS))
    ]
    tail_only_counts = (
        tail_values.join(large_samples.select("sample"), "sample", "left_semi")
        .join(head_values, _TAIL_VALUES_SCHEMA.names, "left_anti")
        .groupBy("sample")
        .agg(F.array(*count_exprs).alias("further"))
    )
    total_counts = {
        f"nuni_{channel}": F.col(f"nuni_{channel}")
        + F.coalesce(F.col("further")[index], F.lit(0))
        for index, channel in enumerate(CHANNELS)
    }
    return features.join(tail_only_counts, "sample", "left").withColumns(total_counts)


def start_features(
    readings: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts features for the samples updated in each micro-batch."""
    table = features_table(readings.sparkSession, output)
    tail_table = AppendTable(
        readings.sparkSession, f"{output}/tail_values", _TAIL_VALUES_SCHEMA
    )

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        changes = materialize(changes)
        is_tail_value = F.col("value").isNotNull()
        tail_table.write(changes.where(is_tail_value), batch_id)
        table.upsert(
            _add_tail_distinct_counts(changes.where(~is_tail_value), tail_table.read()),
            batch_id,
        )

    return start(
        _aggregate_running_features(readings),
        write_batch,
        output,
        every,
        LARGE_STATE_SETTINGS,
    )


def daily_intake(readings: DataFrame) -> DataFrame:
    """Count all readings and those missing a channel value, per day and device type."""
    has_missing_channel = F.greatest(
        *[usable(channel).isNull() for channel in CHANNELS]
    )
    return (
        readings.where(F.col("logged_at").isNotNull())
        .groupBy(F.to_date("logged_at").alias("day"), "device_type")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(has_missing_channel).alias("incomplete_readings"),
        )
        .withColumn("known", device_code().isNotNull())
    )


def start_intake(
    readings: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily reading counts to detect unknown devices and missing channels early."""
    table = intake_table(readings.sparkSession, output)
    return start(daily_intake(readings), table.upsert, output, every)
