"""Discretize feature values into one-byte bin indices, which the boosted trees use as input."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.values import usable
from sensorlens.operators.folds import FoldSpec
from sensorlens.operators.ranking import with_running_totals
from sensorlens.operators.skew import salted_left_join
from sensorlens.operators.statistics import value_counts
from sensorlens.session import materialize

# Bins for non-missing values start at 1.
MISSING_BIN = 0
MAX_BINS = 255
# Reserved for categories with too few training samples for a reliable estimate, or with none.
RARE_BIN, UNSEEN_BIN = MAX_BINS - 1, MAX_BINS
MIN_CATEGORY_SAMPLES = 10


@dataclass(frozen=True)
class FeatureBins:
    """The bin definition for one feature.

    `points` holds the sorted upper bin edges, or the sorted categories if the feature is
    categorical (`unordered`). It is empty for a feature with more categories than bins. In that
    case each fold of the fold spec named by `grouped_under` has its own bins, which are joined to
    the samples from the lookup table built by `fit_category_groups`.
    """

    name: str
    points: tuple[float, ...]
    unordered: bool
    grouped_under: str | None = None

    def source(self, fold: int) -> str:
        """Return the name of the input column to encode for the given fold's model."""
        return (
            f"{self.name}_{self.grouped_under}_{fold}"
            if self.grouped_under
            else self.name
        )

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, mapping NaN to `MISSING_BIN`."""
        if self.grouped_under:
            bins = values
        elif self.unordered:
            is_known = np.isin(values, self.points)
            bins = np.where(
                is_known, 1 + np.searchsorted(self.points, values), UNSEEN_BIN
            )
        else:
            bins = 1 + np.searchsorted(self.points, values.astype(np.float32))
        return np.where(np.isnan(values), MISSING_BIN, bins).astype(np.uint8)


Binning = tuple[FeatureBins, ...]
CategoryBinTables = Mapping[FeatureBins, DataFrame]


def encode(
    binning: Binning, columns: Mapping[str, Sequence[float]], fold: int
) -> np.ndarray:
    """Encode the columns as a (rows, features) matrix of bin indices for one fold's model."""
    return np.column_stack(
        [bins.encode(np.asarray(columns[bins.source(fold)], float)) for bins in binning]
    )


def fit_numeric_bins(
    train_df: DataFrame, features: Sequence[str], max_bins: int
) -> dict[str, FeatureBins]:
    """Fit roughly equal-frequency bins from exact ranks, so they do not depend on partitioning.

    Casting to single precision keeps means that differ only by summation order in the same bin.
    """
    if not features:
        return {}
    values_df = train_df.select(
        *[usable(name).cast("float").alias(name) for name in features]
    )
    ranked_df = with_running_totals(
        value_counts(values_df, [], features), ["series"], ["value"], ["count"]
    )
    percentile_rank = (F.col("count_before") + F.col("count") / 2) / F.col(
        "count_total"
    )
    by_bin = ranked_df.groupBy("series", F.floor(percentile_rank * max_bins))
    upper_edges_df = by_bin.agg(F.max("value").alias("top"))
    edges = defaultdict(list)
    for row in upper_edges_df.collect():
        edges[features[row.series]].append(row.top)
    return {
        name: FeatureBins(name, tuple(sorted(edges[name])[:-1]), False)
        for name in features
    }


def fit_category_bins(
    train_df: DataFrame, features: Collection[str], max_bins: int
) -> dict[str, FeatureBins]:
    """Fit one bin per category code, skipping features with more codes than available bins."""
    bins_by_feature = {}
    max_categories = min(max_bins, RARE_BIN - 1)
    for name in features:
        distinct_df = train_df.select(usable(name).alias("code")).dropna().distinct()
        codes = distinct_df.limit(max_categories + 1).collect()
        if len(codes) <= max_categories:
            bins_by_feature[name] = FeatureBins(
                name, tuple(sorted(code for (code,) in codes)), True
            )
    return bins_by_feature


def make_grouped_bins(feature: str, fold_spec: FoldSpec) -> FeatureBins:
    """Create the bin definition for a feature grouped by `fit_category_groups` on a fold spec."""
    return FeatureBins(feature, (), unordered=True, grouped_under=fold_spec.column)


def fit_category_groups(
    train_df: DataFrame, feature: str, fold_specs: Sequence[FoldSpec], max_bins: int
) -> DataFrame:
    """Build a lookup table of each category's bin for every fold of every fold spec.

    Supports any cardinality: categories with similar failure rates share a bin. Each fold's bins
    are fitted out-of-fold, so its own labels cannot leak into its scores.
    """

    def build_bin_column(fold_spec: FoldSpec, fold: int) -> Column:
        is_train = F.col(fold_spec.column) != fold
        num_samples = F.count_if(is_train)
        num_failed = F.count_if(is_train & (F.col("label") == 1))
        rate_bin = 1 + F.floor(
            (num_failed + 1) / (num_samples + 2) * min(max_bins, RARE_BIN - 1)
        )
        reserved_bin = F.when(num_samples == 0, UNSEEN_BIN).when(
            num_samples < MIN_CATEGORY_SAMPLES, RARE_BIN
        )
        return reserved_bin.otherwise(rate_bin).alias(
            make_grouped_bins(feature, fold_spec).source(fold)
        )

    bin_columns = [
        build_bin_column(spec, fold)
        for spec in fold_specs
        for fold in range(spec.count)
    ]
    return materialize(train_df.groupBy(feature).agg(*bin_columns))


def with_category_bins(
    samples: DataFrame, feature: str, lookup_df: DataFrame
) -> DataFrame:
    """Join one feature's `fit_category_groups` table to stored or materialized samples."""
    has_value = usable(feature).isNotNull()
    return salted_left_join(
        samples, lookup_df, [feature], spread_by="sample_id"
    ).withColumns(
        {
            bin_column: F.when(has_value, F.coalesce(bin_column, F.lit(UNSEEN_BIN)))
            for bin_column in lookup_df.drop(feature).columns
        }
    )


def with_grouped_bins(samples: DataFrame, bin_tables: CategoryBinTables) -> DataFrame:
    """Join the bins of all grouped features to stored or materialized samples."""
    for bins, lookup_df in bin_tables.items():
        samples = with_category_bins(samples, bins.name, lookup_df)
    return samples
