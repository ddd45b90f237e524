"""Aggregate expressions over a series in which missing values are null.

Constant series are detected with `min = max`. Checking the variance is unreliable: merging partial
aggregates introduces floating-point error, which the higher moments amplify into arbitrary values.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NOISE_FLOOR = 1e-9
MIN_P_VALUE = 1e-300
NORMALITY_MIN_ROWS = 8
RANGE_BINS = 10


def _is_constant(values: Column) -> Column:
    return F.min(values) == F.max(values)


def _count_if_at_least(values: Column, min_count: int) -> Column:
    """Return the non-null count as a double, or null if it is below `min_count`."""
    count = F.count(values)
    return F.when(count >= min_count, count.cast("double"))


def _zero_below(value: Column, tolerance: float) -> Column:
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def standard_deviation(values: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return F.when((F.count(values) > 1) & _is_constant(values), 0.0).otherwise(
        F.stddev(values)
    )


def skewness(values: Column) -> Column:
    """Return the bias-corrected skewness: null for fewer than three values, 0 if constant."""
    n = _count_if_at_least(values, 3)
    corrected = F.skewness(values) * F.sqrt(n * (n - 1)) / (n - 2)
    is_constant = n.isNotNull() & _is_constant(values)
    return F.when(is_constant, 0.0).otherwise(_zero_below(corrected, NOISE_FLOOR))


def kurtosis(values: Column) -> Column:
    """Return the bias-corrected excess kurtosis: null for fewer than four values, 0 if constant."""
    n = _count_if_at_least(values, 4)
    corrected = ((n + 1) * F.kurtosis(values) + 6) * (n - 1) / ((n - 2) * (n - 3))
    is_constant = n.isNotNull() & _is_constant(values)
    return F.when(is_constant, 0.0).otherwise(_zero_below(corrected, NOISE_FLOOR))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value` without inlining the value's expression at every reference."""
    return F.transform(F.array(value), func)[0]


def _skewness_z_score(skew: Column, n: Column) -> Column:
    """Return D'Agostino's (1970) z-score for the uncorrected skewness."""
    y = skew * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = F.sqrt(2 * (beta - 1)) - 1
    return F.asinh(y * F.sqrt((w_squared - 1) / 2)) / F.sqrt(F.log(w_squared) / 2)


def _kurtosis_z_score(excess_kurtosis: Column, n: Column) -> Column:
    """Return Anscombe and Glynn's (1983) z-score for the uncorrected kurtosis."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (excess_kurtosis + 6 / (n + 1)) / F.sqrt(variance)
    beta = (6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))) ** 2
    beta *= 6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))

    def z_score(a: Column) -> Column:
        cube_root = F.cbrt(F.try_divide(1 - 2 / a, 1 + x * F.sqrt(2 / (a - 4))))
        return (1 - 2 / (9 * a) - cube_root) / F.sqrt(2 / (9 * a))

    return _let(6 + 8 * (2 + F.sqrt(beta + 4)) / beta, z_score)


def normality_p_value(values: Column) -> Column:
    """Return the p-value of the D'Agostino-Pearson omnibus test.

    The result is null if the series has fewer than eight rows, is constant or contains a null.
    """

    def p_value(moments: Column) -> Column:
        n, skew, excess_kurtosis = (moments[i] for i in range(3))
        return F.exp(
            -(
                _skewness_z_score(skew, n) ** 2
                + _kurtosis_z_score(excess_kurtosis, n) ** 2
            )
            / 2
        )

    is_testable = (F.count(values) == F.count("*")) & ~_is_constant(values)
    n = F.when(is_testable, _count_if_at_least(values, NORMALITY_MIN_ROWS))
    p = _let(F.array(n, F.skewness(values), F.kurtosis(values)), p_value)
    return _let(p, lambda value: _zero_below(value, MIN_P_VALUE))


def pair_count(x: Column, y: Column) -> Column:
    """Count the rows in which both values are non-null."""
    return F.count_if(x.isNotNull() & y.isNotNull())


def correlation(x: Column, y: Column) -> Column:
    """Return Pearson's r over the complete pairs, or null if either column is constant in them."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    r = F.when(F.abs(r) > 1, F.signum(r)).otherwise(_zero_below(r, NOISE_FLOOR))
    return F.when(~_is_constant(x) & ~_is_constant(y), r)


def approximate_median(values: Column) -> Column:
    """Approximate the median to within 0.2% rank error, using a bounded-size sketch."""
    return F.percentile_approx(values, 0.5, 500)


def bin_edges(low: Column, high: Column) -> list[Column]:
    """Return the inner edges of equal-width bins. A value on an edge falls in the upper bin."""
    width = (high - low) / RANGE_BINS
    return [i * width + low for i in range(1, RANGE_BINS)]


def listed_set(values: Column) -> Column:
    """Collect distinct values, reusing `median`'s `collect_list` when both are computed."""
    return F.array_distinct(F.collect_list(values))


def distinct_count(
    values: Column, collect: Callable[[Column], Column] = F.collect_set
) -> Column:
    """Return the exact distinct count. Holds the values in memory, so the series must be short."""
    return F.size(collect(values)).cast("long")


def median(values: Column) -> Column:
    """Return the exact median. Holds the values in memory, so the series must be short."""
    sorted_values = F.sort_array(F.collect_list(values))
    count = F.size(F.collect_list(values))
    lower_index = F.shiftright(count - 1, 1)
    upper_index = F.shiftright(count, 1)
    return (F.get(sorted_values, lower_index) + F.get(sorted_values, upper_index)) / 2


def occupied_bins(
    values: Column, collect: Callable[[Column], Column] = F.collect_set
) -> Column:
    """Count non-empty equal-width bins. Holds the values in memory, so the series must be short."""
    inner_edges = bin_edges(F.min(values), F.max(values))
    upper_edges = F.sort_array(
        F.array(*inner_edges, F.greatest(inner_edges[-1], F.lit(float("inf"))))
    )

    def count_values_below(edges: Column) -> Column:
        def count_per_edge(merged: Column) -> Column:
            position = F.array_position
            return F.transform(
                edges, lambda edge: position(merged, edge) - position(edges, edge)
            )

        return _let(F.sort_array(F.concat(collect(values), edges)), count_per_edge)

    # The cumulative count increases at a bin's upper edge if and only if that bin is non-empty.
    cumulative_counts = F.array_compact(_let(upper_edges, count_values_below))
    return F.size(F.array_distinct(F.array_remove(cumulative_counts, 0)))
