"""Python aggregations over one sample's readings, computed chunk by chunk where possible."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pandas as pd

from sensorlens.functions.statistics import NOISE_FLOOR


@dataclass(frozen=True)
class Piecewise:
    """A mergeable aggregation that does not need all of a sample's readings in memory at once.

    `summarize` reduces a chunk of consecutive readings to a small partial aggregate, `merge`
    combines the partials of an earlier and a later chunk, and `finish` computes the result from
    the fully merged aggregate.
    """

    summarize: Callable[[Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]

    def __call__(self, readings: pd.DataFrame | pd.Series) -> Any:
        return self.finish(self.summarize(readings))


first_value = Piecewise(
    summarize=lambda values: values.iat[0],
    merge=lambda earlier, later: earlier,
    finish=float,
)


class _ChangeSummary(NamedTuple):
    """A chunk's first and last non-missing values, and the count and sum of absolute changes."""

    start: float
    end: float
    steps: int
    distance: float


def _summarize_changes(values: pd.Series) -> _ChangeSummary | None:
    points = values.to_numpy(dtype=float)
    points = points[~np.isnan(points)]
    if not points.size:
        return None
    return _ChangeSummary(
        points[0], points[-1], points.size - 1, np.abs(np.diff(points)).sum()
    )


def _merge_change_summaries(
    earlier: _ChangeSummary | None, later: _ChangeSummary | None
) -> _ChangeSummary | None:
    if earlier is None or later is None:
        return earlier or later
    total_change = earlier.distance + abs(later.start - earlier.end) + later.distance
    return _ChangeSummary(
        earlier.start, later.end, earlier.steps + 1 + later.steps, total_change
    )


mean_absolute_change = Piecewise(
    summarize=_summarize_changes,
    merge=_merge_change_summaries,
    finish=lambda summary: (
        summary.distance / summary.steps if summary and summary.steps else np.nan
    ),
)


class _PairMoments(NamedTuple):
    """Moments over each column pair's complete rows; per-column arrays have shape (2, pairs)."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _compute_pair_moments(pair_values: np.ndarray) -> _PairMoments:
    is_complete = ~np.isnan(pair_values).any(axis=1, keepdims=True)
    count = is_complete.sum(axis=0)[0]
    mean = pair_values.sum(axis=0, where=is_complete) / np.maximum(count, 1)
    centred = np.where(is_complete, pair_values - mean, 0.0)
    return _PairMoments(
        count,
        mean,
        (centred**2).sum(axis=0),
        (centred[:, 0] * centred[:, 1]).sum(axis=0),
        pair_values.min(axis=0, where=is_complete, initial=np.inf),
        pair_values.max(axis=0, where=is_complete, initial=-np.inf),
    )


def _merge_pair_moments(a: _PairMoments, b: _PairMoments) -> _PairMoments:
    """Merge moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    count = a.count + b.count
    weight_b = b.count / np.maximum(count, 1)
    delta = b.mean - a.mean
    return _PairMoments(
        count,
        a.mean + delta * weight_b,
        a.squares + b.squares + delta**2 * a.count * weight_b,
        a.products + b.products + delta[0] * delta[1] * a.count * weight_b,
        np.minimum(a.low, b.low),
        np.maximum(a.high, b.high),
    )


PAIR_CORRELATION_SCHEMA = (
    "channel_a string, channel_b string, pairs bigint, correlation double"
)


def pair_correlations(channels: Sequence[str]) -> Piecewise:
    """Build an aggregation that computes Pearson's r for every pair of channels.

    The readings must contain exactly these columns, in this order.
    """
    pair_indices = np.array(np.triu_indices(len(channels), k=1))
    pair_names = np.array(channels, dtype=object)[pair_indices]

    def summarize(readings: pd.DataFrame) -> _PairMoments:
        return _compute_pair_moments(readings.to_numpy(dtype=float)[:, pair_indices])

    def finish(moments: _PairMoments) -> dict[str, np.ndarray]:
        has_variance = (moments.low < moments.high).all(axis=0)
        r = moments.products / np.where(
            has_variance, np.sqrt(moments.squares).prod(axis=0), np.nan
        )
        r = np.where(np.abs(r) < NOISE_FLOOR, 0.0, r.clip(-1.0, 1.0))
        return {
            "channel_a": pair_names[0],
            "channel_b": pair_names[1],
            "pairs": moments.count,
            "correlation": r,
        }

    return Piecewise(summarize, _merge_pair_moments, finish)


STROKE_STATS_SCHEMA = (
    "level double, strokes long, longest_stroke long, stroke_period double"
)


def compute_stroke_stats(pressure: pd.Series) -> dict[str, list]:
    """Compute pump stroke statistics for a whole sample.

    A stroke is a run of consecutive values strictly above the sample's median. The period is the
    median distance between stroke starts. Missing values are dropped before measuring distances.
    """

    def median(values: np.ndarray) -> float:
        return np.median(values) if len(values) else np.nan

    values = pressure.dropna().to_numpy(dtype=float)
    threshold = median(values)
    edges = np.flatnonzero(np.diff(values > threshold, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    return {
        "level": [threshold + 0.0],
        "strokes": [len(starts)],
        "longest_stroke": [(ends - starts).max(initial=0)],
        "stroke_period": [median(np.diff(starts))],
    }
