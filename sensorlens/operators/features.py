"""Aggregate sensor readings into one feature row per sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.statistics import correlation, pair_count
from sensorlens.functions.values import encode_category, usable
from sensorlens.operators.ranking import with_running_totals
from sensorlens.operators.statistics import (
    per_channel_specs,
    sample_statistics,
    series_statistics,
)
from sensorlens.schema import CHANNELS, DEVICE_TYPES, FEATURES, SAMPLE_KEY, SWITCHES

STANDARD_STATISTICS = per_channel_specs(("min", "max", "mean", "nuni"), CHANNELS)
_MOMENT_STATISTICS = ("std", "skew", "kurtosis", "normaltest")
OPTIONAL_STATISTICS = per_channel_specs(
    ("median", *_MOMENT_STATISTICS, "num_bins"), CHANNELS
)
NUMERIC_FEATURES = ("work_time", "num_samples", *STANDARD_STATISTICS)
OPTIONAL_FEATURES = (*OPTIONAL_STATISTICS, "speed_corr")

# `limit_readings_per_split` broadcasts the selected sample keys when its row limit guarantees
# there are at most this many per split.
MAX_BROADCAST_SAMPLES = 250_000


def device_code() -> Column:
    """Return the encoded device type of a reading, or null if the type is unknown."""
    return encode_category(F.col("device_type"), DEVICE_TYPES)


def attribute_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions for sample-level attributes.

    The device type and switches come from the sample's first reading, even if null.
    """
    return {
        "work_time": F.min(usable("work_time")),
        "num_samples": F.count(usable("work_time")),
        "device_type": F.min_by(device_code(), "row_pos"),
        **{switch: F.min_by(switch, "row_pos") for switch in SWITCHES},
    }


def sample_attributes(readings: DataFrame) -> DataFrame:
    """Compute each sample's work time, size, device code and switches without reading channels."""
    return sample_statistics(readings, {}, also=attribute_aggregates())


def sample_features(readings: DataFrame) -> DataFrame:
    """Compute each sample's attributes and its per-channel min, max, mean and distinct count."""
    features_df = sample_statistics(
        readings, STANDARD_STATISTICS, also=attribute_aggregates()
    )
    return features_df.select(*FEATURES.names)


def _speed_aggregates() -> dict[str, Column]:
    speed_cols = usable("engine_speed"), usable("oil_pump_speed")
    return {"pairs": pair_count(*speed_cols), "speed_corr": correlation(*speed_cols)}


def speed_correlation(readings: DataFrame) -> DataFrame:
    """Compute the correlation of engine and oil pump speed per sample, with the pair count."""
    return sample_statistics(readings, {}, also=_speed_aggregates())


def extended_features(readings: DataFrame) -> DataFrame:
    """Return the standard features followed by all optional features."""
    base_stats_df = sample_statistics(
        readings,
        {**STANDARD_STATISTICS, **per_channel_specs(("median", "num_bins"), CHANNELS)},
        also=attribute_aggregates() | _speed_aggregates(),
    )
    join_key = F.struct(*SAMPLE_KEY).alias("sample")
    moments_df = series_statistics(readings, _MOMENT_STATISTICS, CHANNELS).select(
        "*", join_key
    )
    features_df = base_stats_df.select("*", join_key).join(
        moments_df.drop(*SAMPLE_KEY), "sample"
    )
    return features_df.select(*FEATURES.names, *OPTIONAL_FEATURES)


def limit_readings_per_split(readings: DataFrame, max_rows: int) -> DataFrame:
    """Return the first `max_rows` readings of each split, ordered by `sample_id` and `row_pos`.

    Per-sample counts determine which samples are needed, so only their readings are sorted.
    """
    sample_counts_df = readings.groupBy(*SAMPLE_KEY).count()
    sample_counts_df = with_running_totals(
        sample_counts_df, ["split"], ["sample_id"], ["count"]
    )
    is_within_limit = F.col("count_before") < max_rows
    sample_keys_df = sample_counts_df.where(is_within_limit).select(*SAMPLE_KEY)
    if max_rows <= MAX_BROADCAST_SAMPLES:
        sample_keys_df = F.broadcast(sample_keys_df)
    candidates_df = readings.join(sample_keys_df, list(SAMPLE_KEY), "left_semi")
    duplicate_counts_df = candidates_df.groupBy(*readings.columns).count()
    repeat_count = F.least("count", max_rows - F.col("count_before"))
    return (
        with_running_totals(
            duplicate_counts_df, ["split"], ["sample_id", "row_pos"], ["count"]
        )
        .where(is_within_limit)
        .select(*readings.columns, F.explode(F.sequence(F.lit(1), repeat_count)))
        .select(*readings.columns)
    )
