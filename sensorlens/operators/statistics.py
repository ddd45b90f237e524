"""Exact per-sample statistics for samples of any size.

Most statistics use partial aggregation, so large samples add no overhead. Distinct counts, medians
and occupied bins need the individual values. For small samples these are collected in memory within
the same aggregation; large samples use a distributed table of value counts.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions import statistics
from sensorlens.functions.values import usable
from sensorlens.operators.frames import union_all
from sensorlens.operators.ranking import with_running_totals
from sensorlens.operators.skew import (
    IS_LARGE_COL,
    SMALL_GROUP_ROWS,
    find_large_groups,
    salted_left_join,
)
from sensorlens.schema import SAMPLE_KEY
from sensorlens.session import materialize


@dataclass(frozen=True)
class Statistic:
    """An aggregate of one column.

    If `aggregate` collects values in memory, `from_counts` computes the equivalent `result` for
    each series from a DataFrame with `value` and `count` columns.
    """

    aggregate: Callable[..., Column]
    from_counts: Callable[[DataFrame, list[str]], DataFrame] | None = None


def _distinct_from_counts(counts: DataFrame, series: list[str]) -> DataFrame:
    return counts.groupBy(*series).agg(F.count("*").alias("result"))


def _median_from_counts(counts: DataFrame, series: list[str]) -> DataFrame:
    count_before = F.col("count_before")
    total = F.col("count_total")
    spans_midpoint = (2 * count_before <= total) & (
        2 * (count_before + F.col("count")) >= total
    )
    ranked = with_running_totals(counts, series, ["value"], ["count"])
    return (
        ranked.where(spans_midpoint)
        .groupBy(*series)
        .agg(F.avg("value").alias("result"))
    )


def _occupied_bins_from_counts(counts: DataFrame, series: list[str]) -> DataFrame:
    values = materialize(counts.drop("count"))
    ranges = values.groupBy(*series).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    edges = statistics.bin_edges(F.col("low"), F.col("high"))
    bin_number = sum((edge <= F.col("value")).cast("int") for edge in edges)
    return (
        salted_left_join(values, ranges, series, spread_by="value")
        .groupBy(*series)
        .agg(F.size(F.collect_set(bin_number)).alias("result"))
    )


STATISTICS = {
    "count": Statistic(F.count),
    "min": Statistic(F.min),
    "max": Statistic(F.max),
    "mean": Statistic(F.avg),
    "nuni": Statistic(statistics.distinct_count, _distinct_from_counts),
    "median": Statistic(statistics.median, _median_from_counts),
    "approx_median": Statistic(statistics.approximate_median),
    "std": Statistic(statistics.standard_deviation),
    "skew": Statistic(statistics.skewness),
    "kurtosis": Statistic(statistics.kurtosis),
    "normaltest": Statistic(statistics.normality_p_value),
    "num_bins": Statistic(statistics.occupied_bins, _occupied_bins_from_counts),
}

# Output column name -> (name in STATISTICS, input column).
StatisticSpecs = Mapping[str, tuple[str, str]]


def per_channel_specs(
    stat_names: Sequence[str], channels: Sequence[str]
) -> StatisticSpecs:
    """Build a spec named `<statistic>_<channel>` for each statistic and channel."""
    return {
        f"{name}_{channel}": (name, channel)
        for channel in channels
        for name in stat_names
    }


def unpivot_series(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-null `value`, with its keys and `series` index into `columns`."""
    values = df.select(*keys, F.posexplode(F.array(*columns)).alias("series", "value"))
    return values.where(F.col("value").isNotNull())


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count occurrences of each value from `unpivot_series`, per key and series."""
    return unpivot_series(df, keys, columns).groupBy(*keys, "series", "value").count()


def series_statistics(
    readings: DataFrame, stat_names: Sequence[str], channels: Sequence[str]
) -> DataFrame:
    """Compute each sample's per-channel statistics, which must not collect values in memory.

    Channels are unpivoted so that they share one narrow aggregation. With over 100 aggregation
    buffer fields, Spark skips whole-stage code generation and runs several times slower.
    """
    values = F.posexplode(F.array(*map(usable, channels))).alias("series", "value")
    series_stats = (
        readings.select(*SAMPLE_KEY, values)
        .groupBy(*SAMPLE_KEY, "series")
        .agg(
            *[
                STATISTICS[name].aggregate(F.col("value")).alias(name)
                for name in stat_names
            ]
        )
    )
    pivot_exprs = [
        F.max(F.when(F.col("series") == channels.index(channel), F.col(name))).alias(
            output
        )
        for output, (name, channel) in per_channel_specs(stat_names, channels).items()
    ]
    return series_stats.groupBy(*SAMPLE_KEY).agg(*pivot_exprs)


def sample_statistics(
    readings: DataFrame,
    specs: StatisticSpecs,
    also: Mapping[str, Column] | None = None,
    keys: Sequence[str] = SAMPLE_KEY,
    small_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Return one row per key with the statistics in `specs`, ignoring nulls and NaNs.

    `also` adds custom aggregate expressions, which must not collect values in memory.
    """
    columns = dict.fromkeys(column for _, column in specs.values())
    readings = readings.withColumns({column: usable(column) for column in columns})
    value_count_specs = {
        output: spec
        for output, spec in specs.items()
        if STATISTICS[spec[0]].from_counts
    }
    large_groups = (
        find_large_groups(readings, keys, small_rows) if value_count_specs else None
    )

    def build_agg(output: str) -> Column:
        name, column = specs[output]
        values = F.col(column)
        if large_groups is not None and output in value_count_specs:
            values = F.when(~F.col(IS_LARGE_COL), values)
        if name in ("nuni", "num_bins") and ("median", column) in specs.values():
            return (
                STATISTICS[name].aggregate(values, statistics.listed_set).alias(output)
            )
        return STATISTICS[name].aggregate(values).alias(output)

    agg_exprs = [
        *map(build_agg, specs),
        *[expr.alias(name) for name, expr in (also or {}).items()],
    ]
    if large_groups is None:
        return readings.groupBy(*keys).agg(*agg_exprs)

    samples = large_groups.flagged.groupBy(*keys).agg(*agg_exprs)
    large_stats = _statistics_from_value_counts(
        large_groups.rows, keys, value_count_specs
    )
    merged_cols = {
        output: F.coalesce(
            F.col("results")[position].cast(samples.schema[output].dataType), output
        )
        for position, output in enumerate(value_count_specs)
    }
    return (
        samples.join(large_stats, list(keys), "left")
        .withColumns(merged_cols)
        .drop("results")
    )


def _statistics_from_value_counts(
    readings: DataFrame, keys: Sequence[str], specs: StatisticSpecs
) -> DataFrame:
    """Return a `results` array per key in `specs` order, with null for a series with no values."""
    columns = list(dict.fromkeys(column for _, column in specs.values()))
    counts = value_counts(readings, keys, columns)
    stat_names = list(dict.fromkeys(name for name, _ in specs.values()))
    if len(stat_names) > 1:
        counts = materialize(counts)
    results = union_all(
        STATISTICS[name]
        .from_counts(counts, [*keys, "series"])
        .withColumn("name", F.lit(name))
        for name in stat_names
    )

    def select_result(name: str, column: str) -> Column:
        matches_spec = (F.col("name") == name) & (
            F.col("series") == columns.index(column)
        )
        return F.max(F.when(matches_spec, F.col("result")))

    result_array = F.array(
        *[select_result(name, column) for name, column in specs.values()]
    )
    return results.groupBy(*keys).agg(result_array.alias("results"))
