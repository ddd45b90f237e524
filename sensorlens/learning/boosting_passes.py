"""Spark jobs for gradient boosting. Each job covers all folds of all runs being trained.

Binned samples are stored once, in blocks, with a column of margins for each fit alongside them.
A tree's root, and any level with a large leaf, is split using gradient histograms that each task
builds from its block. At deeper levels the histograms would be larger than the rows, and each level
would cost a pass. As in PLANET (Panda et al., 2009), the rows are therefore shuffled by leaf once,
and each leaf's task grows the entire subtree below it.

Training makes thousands of short passes over the same two co-partitioned datasets. They are RDDs,
which can be zipped without a shuffle and need no query planning for each pass.
"""

import copy
import heapq
import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sensorlens.functions.metrics import Metric
from sensorlens.learning.binning import Binning
from sensorlens.learning.short_tasks import (
    PrePickledFunction,
    collect_and_clean_shuffles,
    freeze_imports,
    enable_memory_reuse,
)
from sensorlens.learning.tallies import (
    HistogramKey,
    SparseHistogram,
    reduce_on_driver,
    reduce_on_executors,
    label_tally,
    pack,
)
from sensorlens.learning.trees import (
    GrowthResult,
    TreeSettings,
    build_gradient_histogram,
    compute_gradients,
    attach_subtrees,
    grow_subtree,
    max_histogram_cells,
    open_leaf_rows,
    probability,
    make_root_tree,
    split_leaves,
    predict_tree_margins,
)
from sensorlens.operators.evaluation import evaluate
from sensorlens.session import materialize

# Fit ID -> concatenated finished trees that are not yet included in its stored margins.
AddedTrees = Mapping[int, bytes]
# A block is a table with one row of bytes per sample, plus the hashes of the sample IDs.
_Block = tuple[np.ndarray, np.ndarray]
_Margins = dict[int, np.ndarray]
# Fit ID -> its partially grown tree, with that tree's sampled features and row sampling multiplier.
_PartialTrees = Mapping[int, tuple[bytes, np.ndarray, int]]
_LABEL_INDEX = 0
# Other storage levels compress a block whenever it is cached and decompress it on every pass.
_UNCOMPRESSED = StorageLevel.MEMORY_AND_DISK_DESER
# Searching a subtree's histograms for splits costs about as much as aggregating this many rows.
_SEARCH_ROWS = 30_000


@dataclass(frozen=True)
class FitSpec:
    """Specification of one model, trained on the samples whose `fold_column` is not `fold`."""

    binning: Binning
    settings: TreeSettings
    seed: int
    fold_column: str
    fold: int
    base_margin: int

    def columns_of(self, tree_index: int) -> np.ndarray:
        """Return the seeded random subset of features that a tree may split on."""
        num_columns = math.ceil(self.settings.column_share * len(self.binning))
        return self._random(0, tree_index).permutation(len(self.binning))[:num_columns]

    def row_lot_of(self, tree_index: int) -> int:
        """Return a seeded odd multiplier. A tree samples rows with a low hash * multiplier."""
        rng = self._random(1, tree_index // self.settings.rounds_per_row_draw)
        return 2 * int(rng.integers(2**63)) + 1

    def _random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, self.fold, *stream_key])


@dataclass(frozen=True)
class TaskLayout:
    """Settings for distributing work across tasks. They do not affect the trained models."""

    # With fewer rows, a task spends more time on startup than on processing.
    min_block_rows: int = 25_000
    max_block_rows: int = 100_000
    # One task merges at most this many partial histograms per tree; more need another shuffle.
    fan_in: int = 64
    # Up to this many cells per feature, partial histograms are small enough to skip the shuffle.
    max_collected: int = 60_000
    # Below the root, a single task grows the subtree of a leaf with at most this many rows.
    max_branch_rows: int = 500_000
    # Target number of rows per subtree task, once every core has a task.
    rows_per_task: int = 2_000_000
    # Groups of fits run their passes concurrently, so that cores do not idle between jobs.
    min_team_fits: int = 3
    max_teams: int = 3

    def teams(self, num_fits: int) -> list[range]:
        """Assign fit IDs round-robin to groups that train concurrently."""
        num_groups = max(1, min(self.max_teams, num_fits // self.min_team_fits))
        return [range(start, num_fits, num_groups) for start in range(num_groups)]

    def blocks(self, num_rows: int, cores: int) -> int:
        """Return a block count that bounds task memory and, given enough rows, uses all cores."""
        min_blocks = max(2, math.ceil(num_rows / self.max_block_rows))
        full_wave_blocks = cores * math.ceil(min_blocks / cores)
        return max(min_blocks, min(full_wave_blocks, num_rows // self.min_block_rows))


def _iter_sampled_rows(
    views: Sequence[tuple], saplings: _PartialTrees, state: tuple[_Block, _Margins]
) -> Iterator:
    """Yield each fit's ID and features, with the rows and margins sampled for its current tree."""
    freeze_imports()
    enable_memory_reuse()
    (table, hashes), margins = state
    for fit_id, (_, _, multiplier) in saplings.items():
        features, fold_position, fold, row_share = views[fit_id]
        is_sampled = (table[:, fold_position] != fold) & (
            hashes * multiplier <= row_share * 2.0**64
        )
        row_indices = np.flatnonzero(is_sampled)
        yield fit_id, features, table.take(row_indices, axis=0), margins[fit_id].take(
            row_indices
        )


def _compute_block_histograms(
    views: Sequence[tuple], saplings: _PartialTrees, state: tuple[_Block, _Margins]
) -> dict:
    """Compute one block's gradient histograms for the open leaves of each fit's partial tree."""
    histograms = {}
    for fit_id, features, rows, margin in _iter_sampled_rows(views, saplings, state):
        nodes, columns, _ = saplings[fit_id]
        derivatives = compute_gradients(rows[:, _LABEL_INDEX], margin)
        histograms[fit_id, 0] = pack(
            build_gradient_histogram(nodes, rows, features, derivatives, columns)
        )
    return histograms


def _split(
    rules: Sequence[tuple],
    saplings: _PartialTrees,
    subject: HistogramKey,
    sums: SparseHistogram,
) -> tuple:
    """Grow a fit's partial tree by one level and return the `GrowthResult` as a tuple."""
    fit_id, _ = subject
    nodes, columns, _ = saplings[fit_id]
    return tuple(split_leaves(nodes, sums, columns, *rules[fit_id]))


def _rows_by_leaf(
    views: Sequence[tuple], saplings: _PartialTrees, state: tuple[_Block, _Margins]
) -> Iterator[tuple]:
    """Yield one block's bins, labels and margins, keyed by (fit ID, open leaf)."""
    for fit_id, features, rows, margin in _iter_sampled_rows(views, saplings, state):
        nodes, columns, _ = saplings[fit_id]
        arrays = rows.take(features[columns], axis=1), rows[:, _LABEL_INDEX], margin
        for leaf, row_indices in open_leaf_rows(nodes, rows, features).items():
            yield (fit_id, leaf), [array.take(row_indices, axis=0) for array in arrays]


def _branch(rules: Sequence[tuple], saplings: _PartialTrees, group: tuple) -> tuple:
    """Grow the subtree below an open leaf and return the fit ID, leaf and `GrowthResult` tuple."""
    freeze_imports()
    enable_memory_reuse()
    (fit_id, leaf), chunks = group
    nodes, columns, _ = saplings[fit_id]
    bins, labels, margin = map(np.concatenate, zip(*chunks))
    growth = grow_subtree(
        nodes, leaf, bins, compute_gradients(labels, margin), columns, *rules[fit_id]
    )
    return fit_id, leaf, tuple(growth)


def _assign_leaf_partitions[K](
    leaf_sizes: Mapping[K, int], num_partitions: int
) -> dict[K, int]:
    """Assign leaves to partitions, using their row counts to balance the load."""
    loads = [(0, partition) for partition in range(num_partitions)]
    assignments = {}
    for key in sorted(leaf_sizes, key=leaf_sizes.get, reverse=True):
        load, assignments[key] = loads[0]
        heapq.heapreplace(
            loads, (load + leaf_sizes[key] + _SEARCH_ROWS, assignments[key])
        )
    return assignments


def _with_trees(
    views: Sequence[tuple], added: AddedTrees, state: tuple[_Block, _Margins]
) -> tuple[_Block, _Margins]:
    """Return the block and the margins of the fits in `added`, updated with their new trees."""
    freeze_imports()
    block, margins = state
    return block, {
        fit_id: margins[fit_id]
        + predict_tree_margins(trees, block[0], views[fit_id][0]).sum(
            axis=0, dtype=np.int32
        )
        for fit_id, trees in added.items()
    }


def _iter_round_margins(
    views: Mapping[int, tuple], report_every: int, state: tuple[_Block, _Margins]
) -> Iterator:
    """Yield labels and margins per added tree, keyed by `(fit_id, 2 * round + is_held_out)`."""
    (table, _), margins = state
    for fit_id, (features, fold_position, fold, added, rounds_before) in views.items():
        for is_held_out in (True, False):
            row_indices = np.flatnonzero(
                (table[:, fold_position] == fold) == is_held_out
            )
            rows = table.take(row_indices, axis=0)
            margin = margins[fit_id].take(row_indices)
            tree_outputs = predict_tree_margins(added, rows, features)
            for round_number, tree_output in enumerate(
                tree_outputs, start=rounds_before + 1
            ):
                margin = margin + tree_output
                if is_held_out or round_number % report_every == 0:
                    yield (fit_id, 2 * round_number + is_held_out), rows[
                        :, _LABEL_INDEX
                    ], margin
            if rounds_before % report_every + len(tree_outputs) < report_every:
                break


class TrainingRows:
    """Stores the samples and margins for a set of fits and runs training passes over them."""

    def __init__(
        self,
        train: DataFrame,
        num_samples: int,
        fits: Sequence[FitSpec],
        layout: TaskLayout,
    ) -> None:
        self._spark = train.sparkSession
        self._samples = num_samples
        self._fits = fits
        self._layout = layout
        cores = self._spark.sparkContext.defaultParallelism
        num_blocks = layout.blocks(num_samples, cores)
        self._cores = cores
        self._width = num_blocks
        self._tasks = min(num_blocks, cores)

        # Each row holds the label, one fold per fold spec, and every distinct binned column.
        unbinned_cols = ["label", *sorted({fit.fold_column for fit in fits})]
        cols_by_fit = [
            [(bins, bins.source(fit.fold)) for bins in fit.binning] for fit in fits
        ]
        binned_cols = list(
            dict.fromkeys(col for fit_cols in cols_by_fit for col in fit_cols)
        )
        positions = {
            col: position
            for position, col in enumerate(binned_cols, start=len(unbinned_cols))
        }
        self._views = [
            (
                np.array([positions[col] for col in fit_cols]),
                unbinned_cols.index(fit.fold_column),
                fit.fold,
            )
            for fit, fit_cols in zip(fits, cols_by_fit)
        ]
        sampling_views = [
            (*view, fit.settings.row_share) for view, fit in zip(self._views, fits)
        ]
        rules = [
            (np.array([bins.unordered for bins in fit.binning]), fit.settings)
            for fit in fits
        ]
        self._tally = PrePickledFunction(
            partial(_compute_block_histograms, sampling_views)
        )
        self._split = PrePickledFunction(partial(_split, rules))
        self._rows_by_leaf = PrePickledFunction(partial(_rows_by_leaf, sampling_views))
        self._branch = PrePickledFunction(partial(_branch, rules))
        self._with_trees = PrePickledFunction(partial(_with_trees, self._views))

        def encode_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                rows = pa.Table.from_batches(batches)
                columns = [
                    rows[name].to_numpy().astype(np.uint8) for name in unbinned_cols
                ]
                columns += [
                    bins.encode(rows[source].to_numpy()) for bins, source in binned_cols
                ]
                block = {
                    "table": np.column_stack(columns),
                    "draws": rows["draw"].to_numpy(),
                }
                yield pa.record_batch(
                    {name: [array.tobytes()] for name, array in block.items()}
                )

        def decode_block(row: Row) -> _Block:
            hashes = np.frombuffer(row.draws, np.uint64)
            return np.frombuffer(row.table, np.uint8).reshape(len(hashes), -1), hashes

        source_cols = [
            F.col(name).cast("double")
            for name in sorted({name for _, name in binned_cols})
        ]
        projected_df = train.select(
            F.xxhash64("sample_id").alias("draw"), *unbinned_cols, *source_cols
        )
        partitioned_df = projected_df.repartition(num_blocks, "draw")
        self.stored = materialize(
            partitioned_df.mapInArrow(encode_block, "table binary, draws binary")
        )
        self._blocks = self.stored.rdd.map(decode_block)
        self._cached = []
        base_margins = dict(enumerate(fit.base_margin for fit in fits))

        def init_margins(block: _Block) -> _Margins:
            return {
                fit_id: np.full(len(block[0]), base, np.int32)
                for fit_id, base in base_margins.items()
            }

        self._store(self._blocks.map(init_margins))

    def _store(self, margins: RDD) -> None:
        """Checkpoint the margins to shared storage and cache them together with the blocks."""
        margins.persist(_UNCOMPRESSED).checkpoint()
        state = self._blocks.zip(margins).persist(_UNCOMPRESSED)
        state.count()
        margins.unpersist()
        self.close()
        self._state, self._latest, self._cached = state, state, [state]

    def fork(self, fit_ids: Collection[int]) -> Self:
        """Return a copy with shared samples and its own margins for `fit_ids`. Close it separately."""
        forked = copy.copy(self)
        forked._cached = []
        forked.advance(fit_ids)
        return forked

    def close(self) -> None:
        """Unpersist the RDDs cached on the executors."""
        while self._cached:
            self._cached.pop().unpersist()

    def _finish[R](
        self,
        histograms: RDD,
        finalize: Callable[[HistogramKey, SparseHistogram], R],
        max_cells: Sequence[int],
    ) -> dict[HistogramKey, R]:
        """Merge and finalize partial histograms, on the driver if they are small enough.

        For each fit, `max_cells` bounds the total cells across the partials of one histogram.
        """
        if sum(max_cells) <= self._layout.max_collected:
            return reduce_on_driver(histograms, finalize)
        return reduce_on_executors(
            histograms, finalize, min(len(max_cells), self._tasks), self._layout.fan_in
        )

    def advance(self, fit_ids: Collection[int]) -> None:
        """Checkpoint the margins including all trees so far, and drop fits not in `fit_ids`."""
        active_ids = list(fit_ids)
        self._store(
            self._latest.map(
                lambda state: {fit_id: state[1][fit_id] for fit_id in active_ids}
            )
        )

    def grow_trees(self, tree_indices: Mapping[int, int]) -> dict[int, bytes]:
        """Grow each fit's tree at the given index, using the gradients after its earlier trees."""
        sampling = {
            fit_id: (
                self._fits[fit_id].columns_of(tree_index),
                self._fits[fit_id].row_lot_of(tree_index),
            )
            for fit_id, tree_index in tree_indices.items()
        }
        trees, small_leaves, pending_ids = (
            dict.fromkeys(tree_indices, make_root_tree()),
            {},
            list(tree_indices),
        )
        while pending_ids:
            partial_trees, pending_ids = {
                fit_id: (trees[fit_id], *sampling[fit_id]) for fit_id in pending_ids
            }, []
            for fit_id, growth in self._grow_one_level(partial_trees).items():
                trees[fit_id] = growth.nodes
                if any(
                    size > self._layout.max_branch_rows
                    for size in growth.open_rows.values()
                ):
                    pending_ids.append(fit_id)
                else:
                    small_leaves |= {
                        (fit_id, leaf): size for leaf, size in growth.open_rows.items()
                    }
        if partial_trees := {
            fit_id: (trees[fit_id], *sampling[fit_id]) for fit_id, _ in small_leaves
        }:
            trees |= self._grow_branches(partial_trees, small_leaves)

        # Keep the checkpointed margins cached for metrics, and the latest ones for the next trees.
        if len(self._cached) > 2:
            self._cached.pop(1).unpersist()
        self._latest = self._latest.map(partial(self._with_trees, trees))
        self._cached.append(self._latest.persist(_UNCOMPRESSED))
        return trees

    def _grow_one_level(self, saplings: _PartialTrees) -> dict[int, GrowthResult]:
        histograms = self._latest.map(partial(self._tally, saplings))
        cells_per_block = (
            max_histogram_cells(nodes) for nodes, _, _ in saplings.values()
        )
        max_cells = [
            min(self._samples, self._width * count) for count in cells_per_block
        ]
        results = self._finish(histograms, partial(self._split, saplings), max_cells)
        return {
            fit_id: GrowthResult(*growth) for (fit_id, _), growth in results.items()
        }

    def _grow_branches(
        self, saplings: _PartialTrees, leaf_sizes: Mapping[HistogramKey, int]
    ) -> dict[int, bytes]:
        required_tasks = math.ceil(
            sum(leaf_sizes.values()) / self._layout.rows_per_task
        )
        num_tasks = min(len(leaf_sizes), max(self._cores, required_tasks))
        rows = self._latest.flatMap(partial(self._rows_by_leaf, saplings))
        rows_by_leaf = rows.groupByKey(
            num_tasks, _assign_leaf_partitions(leaf_sizes, num_tasks).get
        )
        subtrees = {fit_id: {} for fit_id in saplings}
        for fit_id, leaf, growth in collect_and_clean_shuffles(
            rows_by_leaf.map(partial(self._branch, saplings))
        ):
            subtrees[fit_id][leaf] = GrowthResult(*growth)
        return {
            fit_id: attach_subtrees(
                nodes, subtrees[fit_id], self._fits[fit_id].settings.max_leaves
            )
            for fit_id, (nodes, _, _) in saplings.items()
        }

    def evaluate(
        self,
        added: AddedTrees,
        rounds_before: Mapping[int, int],
        metrics: Sequence[Metric],
        report_every: int,
    ) -> dict[int, dict[tuple[int, bool], dict[str, float]]]:
        """Return each fit's metrics keyed by (round, is_held_out), omitting undefined values.

        Held-out samples are scored after each added tree, training samples every `report_every`
        trees. All count-based metrics share one histogram of labels by margin.
        """
        views = {
            fit_id: (*self._views[fit_id], added[fit_id], rounds_before[fit_id])
            for fit_id in added
        }
        count_metrics = {
            metric.name: metric.from_counts for metric in metrics if metric.from_counts
        }

        def build_label_histograms(state: tuple[_Block, _Margins]) -> dict:
            return {
                key: pack(label_tally(margin, labels))
                for key, labels, margin in _iter_round_margins(
                    views, report_every, state
                )
                if len(labels)
            }

        def compute_metrics(
            _: HistogramKey, histogram: SparseHistogram
        ) -> dict[str, float]:
            counts = probability(histogram.cells), *histogram.sums.astype(float)
            return {
                name: from_counts(*counts)
                for name, from_counts in count_metrics.items()
            }

        values = self._finish(
            self._state.map(build_label_histograms),
            compute_metrics,
            [self._samples] * len(added),
        )
        if other_metrics := [metric for metric in metrics if not metric.from_counts]:
            for row in self._evaluate_rules(views, report_every, other_metrics):
                values[row.fit, row.item] |= {
                    metric.name: row[metric.name] for metric in other_metrics
                }
        results = {fit_id: {} for fit_id in added}
        for (fit_id, item), values_by_name in values.items():
            defined_values = {
                name: v
                for name, v in values_by_name.items()
                if v is not None and not math.isnan(v)
            }
            results[fit_id][divmod(item, 2)] = defined_values
        return results

    def _evaluate_rules(
        self, views: dict, report_every: int, metrics: Sequence[Metric]
    ) -> list[Row]:
        def score_block(state: tuple[_Block, _Margins]) -> Iterator[tuple]:
            for key, labels, margin in _iter_round_margins(views, report_every, state):
                yield *key, labels.tolist(), probability(margin).tolist()

        schema = "fit long, item long, label array<int>, score array<double>"
        arrays_df = self._spark.createDataFrame(
            self._state.flatMap(score_block), schema, verifySchema=False
        )
        scores_df = arrays_df.select(
            "fit", "item", F.inline(F.arrays_zip("label", "score"))
        )
        return evaluate(scores_df, ["fit", "item"], metrics).collect()
