"""Sparse integer histograms exchanged between boosting tasks.

Integer sums are exact, so totals do not depend on merge order or partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from sensorlens.learning.short_tasks import collect_and_clean_shuffles

# Identifies a histogram: (model fit, item within that fit).
HistogramKey = tuple[int, int]
PackedHistogram = list[np.ndarray]

# Partial histograms are merged in a dense array, without sorting, if their index range is at most
# this many times their cell count.
_MAX_SPARSITY = 8


class SparseHistogram(NamedTuple):
    """The indices of the non-empty `cells` in ascending order, and a column of `sums` for each."""

    cells: np.ndarray
    sums: np.ndarray


def tally_of(cells: np.ndarray, values: np.ndarray) -> SparseHistogram:
    """Sum the columns of `values` by cell."""
    order = cells.argsort(kind="stable")
    cells = cells[order]
    ends = np.flatnonzero(np.diff(cells, append=cells[-1:] + 1))
    cumulative = values.take(order, axis=1).cumsum(axis=1, dtype=np.int64)
    return SparseHistogram(
        cells[ends], np.diff(cumulative.take(ends, axis=1), prepend=0)
    )


def label_tally(margins: np.ndarray, labels: np.ndarray) -> SparseHistogram:
    """Count the negative and positive samples at each margin.

    The label is packed into the sort key's lowest bit, since sort is much cheaper than argsort.
    """
    keys = _downcast(2 * margins.astype(np.int64, copy=False) + labels)
    keys.sort()
    cells = keys >> 1
    ends = np.flatnonzero(np.append(cells[1:] != cells[:-1], True))
    sums = np.array([ends + 1, (keys & 1).cumsum().take(ends)])
    sums[0] -= sums[1]
    sums[:, 1:] = sums[:, 1:] - sums[:, :-1]
    return SparseHistogram(cells.take(ends).astype(np.int64), sums)


def _downcast(row: np.ndarray) -> np.ndarray:
    return row.astype(np.min_scalar_type(-1 - np.abs(row).max(initial=0)))


def pack(tally: SparseHistogram) -> PackedHistogram:
    """Delta-encode the cell indices and downcast each row to the smallest integer type possible."""
    return [_downcast(row) for row in (np.diff(tally.cells, prepend=0), *tally.sums)]


def _total(partials: Iterable[PackedHistogram]) -> SparseHistogram:
    cell_deltas, *sums = zip(*partials)
    cells = np.concatenate([deltas.cumsum(dtype=np.int64) for deltas in cell_deltas])
    values = [np.concatenate(row, dtype=np.int64) for row in sums]
    if not len(cells) or (span := np.ptp(cells) + 1) > _MAX_SPARSITY * len(cells):
        return tally_of(cells, np.array(values))
    min_cell = cells.min()
    cells -= min_cell
    totals = np.zeros((len(values), span), np.int64)
    is_nonempty = np.zeros(span, bool)
    for total, row in zip(totals, values):
        np.add.at(total, cells, row)
    is_nonempty[cells] = True
    nonempty = np.flatnonzero(is_nonempty)
    return SparseHistogram(min_cell + nonempty, totals.take(nonempty, axis=1))


def reduce_on_driver[R](
    partials: RDD, finish: Callable[[HistogramKey, SparseHistogram], R]
) -> dict[HistogramKey, R]:
    """Merge partial histograms by key on the driver and apply `finish` to each total.

    Each element of `partials` is one task's mapping from key to packed histogram. Only suitable
    for a few small histograms.
    """
    partials_by_key = defaultdict(list)
    for task_output in partials.collect():
        for key, partial in task_output.items():
            partials_by_key[key].append(partial)
    return {
        key: finish(key, _total(histograms))
        for key, histograms in partials_by_key.items()
    }


def reduce_on_executors[R](
    partials: RDD,
    finish: Callable[[HistogramKey, SparseHistogram], R],
    n_tasks: int,
    fan_in: int,
) -> dict[HistogramKey, R]:
    """Merge partial histograms by key in `n_tasks` tasks and apply `finish` to each total.

    With more than `fan_in` input partitions, a tree reduction first merges them in groups.
    """

    def key_partials(
        partition_id: int, task_outputs: Iterable[dict]
    ) -> Iterator[tuple]:
        entries = (
            entry for task_output in task_outputs for entry in task_output.items()
        )
        return (((*key, partition_id // fan_in), partial) for key, partial in entries)

    def merge_group(group: tuple) -> tuple:
        (*key, group_id), histograms = group
        return (*key, group_id // fan_in), pack(_total(histograms))

    def finalize_group(group: tuple) -> tuple[HistogramKey, R]:
        (fit, item, _), histograms = group
        return (fit, item), finish((fit, item), _total(histograms))

    keyed = partials.mapPartitionsWithIndex(key_partials)
    n_groups = partials.getNumPartitions()
    while n_groups > fan_in:
        keyed = keyed.groupByKey(n_groups).map(merge_group)
        n_groups = math.ceil(n_groups / fan_in)
    return dict(
        collect_and_clean_shuffles(keyed.groupByKey(n_tasks, sum).map(finalize_group))
    )
