"""Task-level boosting routines: build gradient histograms and use them to split tree nodes.

Splits and leaf values follow the second-order objective of Chen and Guestrin (2016). A tree is an
array of nodes with the root first, and multiple trees are stored by concatenating their arrays.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from sensorlens.learning.binning import MAX_BINS, MIN_CATEGORY_SAMPLES, MISSING_BIN
from sensorlens.learning.tallies import SparseHistogram

_NUM_BINS = MAX_BINS + 1

# A row goes to child `left`, or to `left + 1` if the bit for its bin is set in `goes_right`.
# A leaf points to itself, and is `open` while it can still be split.
NODE_DTYPE = np.dtype(
    [
        ("depth", "i2"),
        ("feature", "i2"),
        ("left", "i4"),
        ("open", "?"),
        ("value", "i8"),
        ("goes_right", "u1", _NUM_BINS // 8),
    ]
)

# Fixed-point unit for leaf values and therefore margins. It bounds the number of distinct scores,
# so a score histogram gives the exact AUC regardless of the sample count.
MARGIN_UNIT = 2.0**-16
# Fixed-point unit for gradients, so that they can be summed in integer histograms.
_GRADIENT_UNIT = 2.0**-20
# Within a node, rare categories are grouped with the missing values; the rest are sorted by leaf
# value, smoothed by this weight.
_CATEGORY_SMOOTHING = 10.0
# Rows summed per batch. One double holds a batch's row count and hessian sum exactly: the count
# in its integer part, and the hessians, at most 2**18 units each, in its fractional part.
_SUM_BATCH_ROWS = 2**16
_PACKING_SCALE = 2.0**-35


@dataclass(frozen=True)
class TreeSettings:
    """Per-tree hyperparameters. `min_split_gain` and `min_leaf_weight` are sums over samples."""

    learning_rate: float = 0.01
    max_leaves: int = 31
    max_depth: int | None = None
    min_leaf_samples: int = 20
    min_leaf_weight: float = 1e-3
    min_split_gain: float = 1.0
    l1: float = 0.0
    l2: float = 1.0
    column_share: float = 0.5
    row_share: float = 0.8
    rounds_per_row_draw: int = 2

    def __post_init__(self) -> None:
        if not all(
            0 < x <= 1 for x in (self.learning_rate, self.column_share, self.row_share)
        ):
            raise ValueError(
                "The learning rate and both shares must be above 0 and at most 1."
            )
        if self.max_leaves < 2 or (self.max_depth is not None and self.max_depth < 1):
            raise ValueError("A tree needs room for at least one split.")


def probability(margin: np.ndarray) -> np.ndarray:
    """Convert fixed-point margins to probabilities with an overflow-safe sigmoid."""
    return 0.5 + 0.5 * np.tanh(margin * (MARGIN_UNIT / 2))


def compute_gradients(labels: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """Compute fixed-point gradients and hessians of the logistic loss, with shape (2, rows)."""
    p = probability(margin)
    return np.rint(np.array([p - labels, p * (1 - p)]) / _GRADIENT_UNIT).astype(
        np.int64
    )


def make_root_tree() -> bytes:
    """Create a tree with a single open root node."""
    nodes = np.zeros(1, NODE_DTYPE)
    nodes["open"] = True
    return nodes.tobytes()


def _build_transition_table(nodes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Build the next-node lookup table, with shape (nodes, bins)."""
    return left[:, None] + np.unpackbits(nodes["goes_right"], axis=1)


def _descend_one_level(
    node: np.ndarray,
    bins: np.ndarray,
    row_offsets: np.ndarray,
    column: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Return each row's node at the next tree level."""
    indices = column.take(node)
    indices += row_offsets
    row_bins = bins.take(indices)
    np.multiply(node, _NUM_BINS, out=indices)
    indices += row_bins
    return transitions.take(indices)


def _find_leaves(
    nodes: np.ndarray, bins: np.ndarray, feature_columns: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index in each tree, with shape (trees, rows)."""
    is_root = nodes["depth"] == 0
    roots = np.flatnonzero(is_root)
    left = nodes["left"] + roots[is_root.cumsum() - 1]
    column = feature_columns[nodes["feature"]]
    transitions = _build_transition_table(nodes, left)
    bins, row_offsets = np.ascontiguousarray(bins), np.arange(len(bins)) * bins.shape[1]
    leaves = np.empty((len(roots), len(bins)), np.intp)
    for tree, depth in enumerate(np.maximum.reduceat(nodes["depth"], roots)):
        node = transitions[roots[tree]].take(bins[:, column[roots[tree]]])
        for _ in range(depth - 1):
            node = _descend_one_level(node, bins, row_offsets, column, transitions)
        leaves[tree] = node
    return leaves


def max_histogram_cells(tree: bytes) -> int:
    """Return the maximum cells per feature from `build_gradient_histogram`, for any row count."""
    return _NUM_BINS * int(np.frombuffer(tree, NODE_DTYPE)["open"].sum())


def open_leaf_rows(
    tree: bytes, bins: np.ndarray, feature_columns: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each open leaf to the indices of the rows that reach it."""
    nodes = np.frombuffer(tree, NODE_DTYPE)
    [node] = _find_leaves(nodes, bins, feature_columns)
    return {
        leaf: np.flatnonzero(node == leaf)
        for leaf in np.flatnonzero(nodes["open"]).tolist()
    }


def predict_tree_margins(
    trees: bytes, bins: np.ndarray, feature_columns: np.ndarray
) -> np.ndarray:
    """Return each tree's fixed-point contribution to each row's margin, with shape (trees, rows).

    `feature_columns` maps each feature index in the trees to its column in `bins`.
    """
    nodes = np.frombuffer(trees, NODE_DTYPE)
    return nodes["value"].take(_find_leaves(nodes, bins, feature_columns))


def _pack_gradients(grad_hess: np.ndarray) -> np.ndarray:
    """Pack gradient, hessian and a count of 1 into a complex number, so one addition sums all."""
    weights = np.empty(grad_hess.shape[1], complex)
    weights.real, weights.imag = grad_hess[0], 1 + grad_hess[1] * _PACKING_SCALE
    return weights


def _cumulative_histogram(
    bins: np.ndarray,
    columns: Sequence[int],
    weights: np.ndarray,
    leaf: np.ndarray,
    n_leaves: int,
) -> np.ndarray:
    """Sum gradients, hessians and counts up to each bin, with shape (3, leaves, columns, bins)."""

    def sum_batch(rows: slice) -> np.ndarray:
        packed = np.zeros((len(columns), n_leaves * _NUM_BINS), complex)
        # The low byte of a cell index is its bin.
        cells = (leaf[rows] * _NUM_BINS).astype("<i8", copy=False)
        batch_weights = weights[rows]
        low_bytes = cells.view(np.uint8)[::8]
        for histogram, column in zip(packed, columns):
            low_bytes[:] = bins[rows, column]
            np.add.at(histogram, cells, batch_weights)
        packed = packed.reshape(len(columns), n_leaves, _NUM_BINS)
        packed = packed.cumsum(axis=2, out=packed).swapaxes(0, 1)
        sums = np.empty((3, *packed.shape))
        sums[0], sums[1] = packed.real, packed.imag
        sums[1] -= np.floor(sums[1], out=sums[2])
        sums[1] *= 1 / _PACKING_SCALE
        return sums

    total = sum_batch(slice(_SUM_BATCH_ROWS))
    for start in range(_SUM_BATCH_ROWS, len(bins), _SUM_BATCH_ROWS):
        total += sum_batch(slice(start, start + _SUM_BATCH_ROWS))
    return total


def build_gradient_histogram(
    tree: bytes,
    bins: np.ndarray,
    feature_columns: np.ndarray,
    grad_hess: np.ndarray,
    features: np.ndarray,
) -> SparseHistogram:
    """Sum gradients, hessians and row counts by open leaf, feature in `features` and bin."""
    nodes = np.frombuffer(tree, NODE_DTYPE)
    weights = _pack_gradients(grad_hess)
    leaf = np.zeros(len(bins), np.intp)
    if len(nodes) > 1:
        [node] = _find_leaves(nodes, bins, feature_columns)
        rows = np.flatnonzero(nodes["open"].take(node))
        leaf = (nodes["open"].cumsum() - 1).take(node.take(rows))
        bins = bins.take(rows, axis=0)
        weights = weights.take(rows)
    cumulative = _cumulative_histogram(
        bins, feature_columns[features], weights, leaf, nodes["open"].sum()
    )
    sums = _cumulative_to_bin_sums(cumulative).reshape(3, -1)
    nonempty = np.flatnonzero(sums[2] > 0)
    return SparseHistogram(nonempty, sums.take(nonempty, axis=1).astype(np.int64))


def _cumulative_to_bin_sums(cumulative: np.ndarray) -> np.ndarray:
    sums = cumulative.copy()
    sums[..., 1:] -= cumulative[..., :-1]
    return sums


def _depth_limit(settings: TreeSettings) -> int:
    return settings.max_depth or settings.max_leaves


def _newton_terms(
    sums: np.ndarray, settings: TreeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L1 soft-thresholded gradient and the L2-regularized hessian, in gradient units."""
    gradient = sums[0]
    l1 = settings.l1 / _GRADIENT_UNIT
    if l1:
        gradient = gradient - gradient.clip(-l1, l1)
    return gradient, sums[1] + max(settings.l2 / _GRADIENT_UNIT, 1.0)


def _leaf_values(sums: np.ndarray, settings: TreeSettings) -> np.ndarray:
    gradient, hessian = _newton_terms(sums, settings)
    return np.rint(-settings.learning_rate * gradient / hessian / MARGIN_UNIT)


def _leaf_score(sums: np.ndarray, settings: TreeSettings) -> np.ndarray:
    """Return twice the loss reduction of a leaf with these sums, in gradient units."""
    gradient, hessian = _newton_terms(sums, settings)
    return np.divide(gradient * gradient, hessian, out=hessian)


def _find_best_threshold(
    left: np.ndarray, total: np.ndarray, settings: TreeSettings
) -> tuple[int, float]:
    """Return the index and score of the first split with the highest combined child score.

    The score is -1 if every split violates the minimum leaf size or weight. The best split rarely
    does, so the other splits are only checked in that case.
    """
    min_samples = max(settings.min_leaf_samples, 1)
    min_weight = int(settings.min_leaf_weight / _GRADIENT_UNIT)
    left, (_, total_weight, total_samples) = left.reshape(3, -1), total.tolist()

    def has_undersized_child(sums: Sequence) -> np.ndarray | bool:
        too_few_samples = (sums[2] < min_samples) | (
            sums[2] > total_samples - min_samples
        )
        return (
            too_few_samples
            | (sums[1] < min_weight)
            | (sums[1] > total_weight - min_weight)
        )

    scores = _leaf_score(left, settings)
    scores += _leaf_score(total[:2, None] - left[:2], settings)
    if has_undersized_child(left[:, best := scores.argmax()].tolist()):
        np.copyto(scores, -1.0, where=has_undersized_child(left))
        best = scores.argmax()
    return best, scores.item(best)


def _sort_bins_by_leaf_value(cumulative: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a categorical column's cumulative sums in leaf value order, and each bin's rank.

    Missing values and rare categories are pooled at rank 0.
    """
    sums = _cumulative_to_bin_sums(cumulative)
    is_pooled = sums[2] < MIN_CATEGORY_SAMPLES
    is_pooled[:, MISSING_BIN] = True
    leaf, category = np.nonzero(~is_pooled)
    stats = sums[:, leaf, category]
    order = np.lexsort(
        (stats[0] / (stats[1] + _CATEGORY_SMOOTHING / _GRADIENT_UNIT), leaf)
    )
    rank = 1 + np.arange(len(leaf)) - leaf.searchsorted(leaf)
    sorted_sums = np.zeros_like(sums)
    bin_ranks = np.zeros(is_pooled.shape, np.intp)
    sorted_sums[:, leaf, rank], bin_ranks[leaf, category[order]] = stats[:, order], rank
    sorted_sums[..., MISSING_BIN] = cumulative[..., -1] - sorted_sums.sum(axis=2)
    return sorted_sums.cumsum(axis=2), bin_ranks


class _Splits(NamedTuple):
    """One candidate split per open leaf. The gain is -inf if the leaf has no valid split."""

    column: np.ndarray
    goes_right: np.ndarray
    left_sums: np.ndarray
    gain: np.ndarray


def _find_best_splits(
    cumulative: np.ndarray, is_categorical: np.ndarray, settings: TreeSettings
) -> _Splits:
    """Find each leaf's best split. Ties prefer missing values on the left, then the first split."""
    total = cumulative[:, :, 0, -1]
    leaves = np.arange(cumulative.shape[1])
    bin_ranks = {}
    if is_categorical.any():
        cumulative = cumulative.copy()
        for cat_col in np.flatnonzero(is_categorical):
            cumulative[:, :, cat_col], bin_ranks[cat_col] = _sort_bins_by_leaf_value(
                cumulative[:, :, cat_col]
            )
    best_cell = np.empty(len(leaves), np.intp)
    best_score = np.empty(len(leaves))
    missing_right = np.zeros(len(leaves), bool)
    # Process one leaf at a time so that its histogram fits in the CPU cache.
    for leaf in leaves.tolist():
        left = cumulative[:, leaf]
        leaf_total = total[:, leaf]
        best_cell[leaf], best_score[leaf] = _find_best_threshold(
            left, leaf_total, settings
        )
        [missing_cols] = left[2, :, MISSING_BIN].nonzero()
        if len(missing_cols):
            left = left.take(missing_cols, axis=1)
            left -= left[..., [MISSING_BIN]]
            cell, score = _find_best_threshold(left, leaf_total, settings)
            if score > best_score[leaf]:
                best_cell[leaf] = (
                    missing_cols[cell // _NUM_BINS] * _NUM_BINS + cell % _NUM_BINS
                )
                best_score[leaf], missing_right[leaf] = score, True

    column, last_bin = np.divmod(best_cell, _NUM_BINS)
    missing_sums = cumulative[:, leaves, column, MISSING_BIN]
    left_sums = cumulative[:, leaves, column, last_bin] - missing_sums * missing_right
    # If a split saw no missing values in training, default them to the larger child.
    missing_right |= (missing_sums[2] == 0) & (total[2] > 2 * left_sums[2])
    goes_right = np.arange(_NUM_BINS) > last_bin[:, None]
    goes_right[:, MISSING_BIN] = missing_right
    for cat_col, ranks in bin_ranks.items():
        cat_leaves = np.flatnonzero(column == cat_col)
        goes_right[cat_leaves] = goes_right[cat_leaves[:, None], ranks[cat_leaves]]
    gain = np.where(
        best_score < 0,
        -np.inf,
        (best_score - _leaf_score(total, settings)) * _GRADIENT_UNIT,
    )
    return _Splits(column, np.packbits(goes_right, axis=1), left_sums, gain)


class GrowthResult(NamedTuple):
    """A serialized tree, the gains of its new splits in order, and each open leaf's row count."""

    nodes: bytes
    gains: list[float]
    open_rows: dict[int, int]


def grow_one_level(
    tree: bytes,
    histogram: SparseHistogram,
    features: np.ndarray,
    is_categorical: np.ndarray,
    settings: TreeSettings,
) -> bytes:
    """Return the tree grown by one level."""
    return split_leaves(tree, histogram, features, is_categorical, settings).nodes


def split_leaves(
    tree: bytes,
    histogram: SparseHistogram,
    features: np.ndarray,
    is_categorical: np.ndarray,
    settings: TreeSettings,
) -> GrowthResult:
    """Split the open leaves using the `build_gradient_histogram` output summed over all rows."""
    sums = np.zeros(
        (3, np.frombuffer(tree, NODE_DTYPE)["open"].sum(), len(features), _NUM_BINS)
    )
    sums.reshape(3, -1)[:, histogram.cells] = histogram.sums
    return _split(tree, sums.cumsum(axis=3), features, is_categorical, settings)


def _split(
    tree: bytes,
    cumulative: np.ndarray,
    features: np.ndarray,
    is_categorical: np.ndarray,
    settings: TreeSettings,
) -> GrowthResult:
    """Split the open leaves in descending order of gain, up to the `max_leaves` limit."""
    nodes = np.frombuffer(bytearray(tree), NODE_DTYPE)
    open_leaves = np.flatnonzero(nodes["open"])
    leaf_sums = cumulative[:, :, 0, -1]
    nodes["open"], nodes["value"][open_leaves] = False, _leaf_values(
        leaf_sums, settings
    )

    column, goes_right, left_sums, gain = _find_best_splits(
        cumulative, is_categorical[features], settings
    )
    max_splits = settings.max_leaves - (len(nodes) + 1) // 2
    selected = np.argsort(-gain, kind="stable")[:max_splits]
    selected = selected[gain[selected] > settings.min_split_gain]
    parents = open_leaves[selected]
    nodes["feature"][parents] = features[column[selected]]
    nodes["goes_right"][parents] = goes_right[selected]
    nodes["left"][parents] = len(nodes) + 2 * np.arange(len(parents))

    child_sums = np.stack([left_sums, leaf_sums - left_sums], axis=2)[
        :, selected
    ].reshape(3, -1)
    children = np.zeros(2 * len(parents), NODE_DTYPE)
    children["depth"] = nodes["depth"][parents].repeat(2) + 1
    children["left"] = len(nodes) + np.arange(len(children))
    children["value"] = _leaf_values(child_sums, settings)
    children["open"] = (
        (len(parents) < max_splits)
        & (children["depth"] < _depth_limit(settings))
        & (child_sums[2] >= 2 * settings.min_leaf_samples)
    )
    open_counts = children["left"][children["open"]], child_sums[2, children["open"]]
    open_rows = dict(np.transpose(open_counts).tolist())
    return GrowthResult(
        nodes.tobytes() + children.tobytes(), gain[selected].tolist(), open_rows
    )


def grow_subtree(
    base_tree: bytes,
    leaf: int,
    bins: np.ndarray,
    grad_hess: np.ndarray,
    features: np.ndarray,
    is_categorical: np.ndarray,
    settings: TreeSettings,
) -> GrowthResult:
    """Grow the full subtree under one open leaf. `bins` holds only that leaf's rows and `features`.

    The subtree may use the base tree's entire remaining leaf budget; `attach_subtrees` enforces
    the limit across subtrees.
    """
    nodes = np.frombuffer(base_tree, NODE_DTYPE)
    leaf_budget = settings.max_leaves - len(nodes) // 2
    settings = replace(
        settings, max_leaves=leaf_budget, max_depth=_depth_limit(settings)
    )
    root = nodes[[leaf]]
    root["left"] = 0
    feature_columns = np.zeros(len(is_categorical), np.intp)
    feature_columns[features] = np.arange(len(features))
    row_offsets = np.arange(len(bins)) * len(features)
    node = np.zeros(len(bins), np.intp)
    subtree = root.tobytes()
    gains = []
    open_leaves = np.array([0])
    bins = np.ascontiguousarray(bins)
    weights = _pack_gradients(grad_hess)
    columns = range(len(features))
    sums = _cumulative_histogram(bins, columns, weights, node, 1)
    while True:
        result = _split(subtree, sums, features, is_categorical, settings)
        subtree = result.nodes
        gains = gains + result.gains
        if not result.open_rows:
            return GrowthResult(subtree, gains, {})
        nodes = np.frombuffer(subtree, NODE_DTYPE)
        left = nodes["left"].astype(np.intp)
        node = _descend_one_level(
            node,
            bins,
            row_offsets,
            feature_columns[nodes["feature"]],
            _build_transition_table(nodes, left),
        )

        # Histogram subtraction: sum only the smaller child and derive its sibling from the parent.
        splits, slot = [], np.full(len(nodes), -1)
        for parent, left_child in enumerate(left[open_leaves].tolist()):
            siblings = sorted(
                (left_child, left_child + 1),
                key=lambda child: result.open_rows.get(child, 0),
            )
            if left_child != open_leaves[parent] and siblings[1] in result.open_rows:
                slot[siblings[0]] = len(splits)
                splits.append((parent, *siblings))
        rows = np.flatnonzero((slot >= 0).take(node))
        hist_args = (
            bins.take(rows, axis=0),
            columns,
            weights.take(rows),
            slot.take(node.take(rows)),
        )
        smaller_sums = _cumulative_histogram(*hist_args, len(splits))
        parent_sums = sums
        open_leaves = np.flatnonzero(nodes["open"])
        open_index = nodes["open"].cumsum() - 1
        sums = np.empty((3, len(open_leaves), len(features), _NUM_BINS))
        for i, (parent, smaller, larger) in enumerate(splits):
            np.subtract(
                parent_sums[:, parent],
                smaller_sums[:, i],
                out=sums[:, open_index[larger]],
            )
            if smaller in result.open_rows:
                sums[:, open_index[smaller]] = smaller_sums[:, i]


def attach_subtrees(
    base_tree: bytes, subtrees: Mapping[int, GrowthResult], max_leaves: int
) -> bytes:
    """Replace the base tree's open leaves with their subtrees, pruned to `max_leaves` in total.

    Splits are applied level by level, highest gain first, which gives exactly the same tree as
    repeated calls to `grow_one_level`.
    """
    parts = [np.frombuffer(base_tree, NODE_DTYPE)]
    parts += [
        np.frombuffer(subtrees[leaf].nodes, NODE_DTYPE) for leaf in sorted(subtrees)
    ]
    sizes = list(map(len, parts))
    starts = np.cumsum(sizes) - sizes
    nodes = np.frombuffer(
        bytearray().join(part.tobytes() for part in parts), NODE_DTYPE
    )
    left = nodes["left"] + starts.repeat(sizes)
    # Store each split's gain at the index of its left child.
    gains = np.zeros(len(nodes))
    for leaf, start, size in zip(sorted(subtrees), starts[1:], sizes[1:]):
        gains[start + 1 : start + size : 2] = subtrees[leaf].gains

    node_ids, level = np.arange(sizes[0]), starts[1:]
    positions = np.array(sorted(subtrees))
    new_left = left[node_ids]
    node_ids[positions] = level
    while len(level):
        candidates = np.flatnonzero(left[level] != level)
        max_splits = max_leaves - (len(node_ids) + 1) // 2
        selected = candidates[
            np.argsort(-gains[left[level[candidates]]], kind="stable")[:max_splits]
        ]
        new_left[positions[selected]] = len(node_ids) + 2 * np.arange(len(selected))
        level = (left[level[selected], None] + [0, 1]).ravel()
        positions = len(node_ids) + np.arange(len(level))
        node_ids = np.append(node_ids, level)
        new_left = np.append(new_left, positions)
    tree = nodes[node_ids]
    is_leaf = new_left == np.arange(len(node_ids))
    tree["left"], tree["feature"][is_leaf], tree["goes_right"][is_leaf] = new_left, 0, 0
    return tree.tobytes()


def is_fully_grown(tree: bytes) -> bool:
    """Return whether the tree has no open leaves left to split."""
    return not np.frombuffer(tree, NODE_DTYPE)["open"].any()
