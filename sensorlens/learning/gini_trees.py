"""Task-level random forest routines: grow a tree on a bootstrap sample and score rows."""

import math
from collections.abc import Iterable, Sequence

import numpy as np

# A row goes to child `left`, or to `left + 1` if its feature exceeds the threshold in `value`.
# For a leaf, `left` is 0 and `value` is the fraction of positive labels.
NODE_DTYPE = np.dtype([("feature", "i2"), ("left", "i4"), ("value", "f4")])
# Rows per tree traversal batch, sized to fit in the CPU cache.
_TRAVERSAL_BATCH_ROWS = 16_384
_STEPS_PER_SWEEP = 4
# Bins gathered per batch, sized so that a row is still cached when its next feature is read.
_BIN_GATHER_SIZE = 16_384
# A packed weight holds the sample count in this many low bits and the positive count above them.
_DRAW_COUNT_BITS = 32


def column_medians(values: np.ndarray) -> np.ndarray:
    """Return each column's median, ignoring NaN, or 0 if the column has no values."""
    observed = (column[~np.isnan(column)] for column in values.T)
    medians = [
        np.sort(column)[(len(column) - 1) // 2] if len(column) else 0
        for column in observed
    ]
    return np.array(medians, np.float32)


def impute_medians(values: np.ndarray, medians: np.ndarray) -> np.ndarray:
    """Replace each NaN with its column's median."""
    return np.where(np.isnan(values), medians, values)


def quantile_bin(values: np.ndarray, max_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin NaN-free values by quantile. Return the bin indices and each column's upper edges."""
    bins = np.empty(values.shape[::-1], np.uint8)
    edges = np.full((values.shape[1], max_bins), np.inf, np.float32)
    for feature, column in enumerate(values.T):
        column = np.ascontiguousarray(column)
        distinct, counts = np.unique(column, return_counts=True)
        ends = np.arange(len(distinct) - 1)
        if len(distinct) > max_bins:
            ends = np.flatnonzero(
                np.diff((counts.cumsum() - counts / 2) * max_bins // len(column))
            )
        lower, upper = distinct[ends], distinct[ends + 1]
        midpoints = lower / 2 + upper / 2
        edges[feature, : len(ends)] = np.where(midpoints < upper, midpoints, lower)
        # With so few edges, comparing a value to all of them is faster than a binary search.
        is_above = column > edges[feature, : len(ends), None]
        bins[feature] = is_above.view(np.uint8).sum(axis=0, dtype=np.uint8)
    return np.ascontiguousarray(bins.T), edges


def _unpack_counts(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack weights into sample counts and positive counts."""
    halves = weights.astype("<i8", copy=False).view("<u4")
    return halves[::2].astype(float), halves[1::2].astype(float)


def _smallest_k_indices(keys: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's `k` smallest keys, smallest first, with shape (k, rows).

    Overwrites the selected entries of `keys` with infinity.
    """
    indices = np.empty((k, len(keys)), np.intp)
    row_offsets = np.arange(len(keys)) * keys.shape[1]
    for min_indices in indices:
        keys.put(row_offsets + keys.argmin(axis=1, out=min_indices), np.inf)
    return indices


def _find_best_splits(
    candidate_cells: Iterable[np.ndarray],
    weights: np.ndarray,
    totals: np.ndarray,
    n_bins: int,
) -> tuple[np.ndarray, ...]:
    """Find the best split for each node.

    Returns the candidate index, the last bin and packed weight of the left child, and the impurity
    decrease (0 if no split helps).

    Each array in `candidate_cells` holds every row's flat (node, bin) index for one candidate
    feature. Candidates are summed one at a time because a single histogram fits in the CPU cache,
    while all of them together do not.
    """
    nodes, (sizes, positives) = np.arange(len(totals)), _unpack_counts(totals)
    histogram = np.zeros(len(nodes) * n_bins, np.int64)
    cell_parts = []
    sum_parts = []
    for candidate, row_cells in enumerate(candidate_cells):
        np.add.at(histogram, row_cells, weights)
        [nonempty] = (histogram != 0).nonzero()
        cell_parts.append(nonempty + candidate * len(histogram))
        sum_parts.append(histogram.take(nonempty))
        histogram.fill(0)
    n_candidates = len(cell_parts)
    cells = np.concatenate(cell_parts)
    left = np.concatenate(sum_parts)
    bounds = cells.searchsorted(np.arange(n_candidates * len(nodes) + 1) * n_bins)
    starts = bounds[:-1]
    lengths = np.diff(bounds)
    node = np.tile(nodes, n_candidates)
    # Subtract the previous total at each (candidate, node) segment start, so one cumsum covers all.
    left[starts[1:]] -= totals.take(node[:-1])
    left_size, left_positives = _unpack_counts(left.cumsum(out=left))
    size = sizes.take(node).repeat(lengths)
    deviation = np.multiply(left_positives, size, out=left_positives)
    deviation -= positives.take(node).repeat(lengths) * left_size
    denominator = np.multiply(left_size, size - left_size, out=left_size)
    denominator *= size
    # A segment's last split has an empty right child, so avoid dividing by zero.
    denominator[bounds[1:] - 1] = 1
    half_gains = np.divide(
        np.square(deviation, out=deviation), denominator, out=deviation
    )
    maxima = np.maximum.reduceat(half_gains, starts)
    candidate = maxima.reshape(n_candidates, -1).argmax(axis=0)
    segment, [ties] = (
        candidate * len(nodes) + nodes,
        (half_gains == maxima.repeat(lengths)).nonzero(),
    )
    best = ties.take(ties.searchsorted(starts.take(segment)))
    return (
        candidate,
        cells.take(best) % n_bins,
        left.take(best),
        2 * maxima.take(segment),
    )


def _gather_candidate_bins(
    bins: np.ndarray, row_offsets: np.ndarray, node: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Gather each row's bins for its node's candidate features, with shape (candidates, rows)."""
    candidate_bins = np.empty((len(candidates), len(node)), np.uint8)
    batch_rows = math.ceil(_BIN_GATHER_SIZE / len(candidates))
    for start in range(0, len(node), batch_rows):
        rows = slice(start, start + batch_rows)
        indices = candidates.take(node[rows], axis=1)
        indices += row_offsets[rows]
        candidate_bins[:, rows] = bins.take(indices)
    return candidate_bins


def grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
) -> tuple[bytes, np.ndarray]:
    """Grow a tree on a bootstrap sample.

    Returns the serialized tree and each feature's decrease in weighted Gini impurity.
    """
    (n_rows, n_features), n_bins = bins.shape, edges.shape[1]
    counts = np.bincount(rng.integers(max(n_rows, 1), size=n_rows), minlength=n_rows)
    rows = np.flatnonzero(counts)
    weights = counts.take(rows) * (
        1 + (labels.take(rows).astype(np.int64) << _DRAW_COUNT_BITS)
    )
    offsets = rows * n_features
    node = np.zeros(len(rows), np.intp)
    totals, levels = weights.sum(keepdims=True), []
    importances = np.zeros(n_features)
    n_candidates = math.ceil(math.sqrt(n_features))
    while len(totals):
        sizes, positives = _unpack_counts(totals)
        level = np.zeros(len(totals), NODE_DTYPE)
        level["value"] = positives / np.maximum(sizes, 1)
        levels.append(level)
        impure = np.flatnonzero((positives > 0) & (positives < sizes))
        if len(levels) > max_depth or not len(impure):
            break
        # The two extra slots are for rows whose parent was not split.
        impure_index = np.full(len(totals) + 2, -1)
        impure_index[impure] = np.arange(len(impure))
        node = impure_index.take(node)
        if len(active := np.flatnonzero(node >= 0)) < len(node):
            offsets = offsets.take(active)
            weights = weights.take(active)
            node = node.take(active)
        candidates = _smallest_k_indices(
            rng.random((len(impure), n_features)), n_candidates
        )
        first_cell, candidate_bins = node * n_bins, _gather_candidate_bins(
            bins, offsets, node, candidates
        )
        cells = (first_cell + feature_bins for feature_bins in candidate_bins)
        best, last_bin, left, gain = _find_best_splits(
            cells, weights, totals[impure], n_bins
        )
        feature = candidates[best, np.arange(len(impure))]
        split = np.flatnonzero(gain)
        importances += np.bincount(feature, gain, n_features)
        parents = impure[split]
        child = np.full(len(impure), 2 * len(split))
        child[split] = 2 * np.arange(len(split))
        level["feature"][parents] = feature[split]
        level["value"][parents] = edges[feature, last_bin][split]
        level["left"][parents] = sum(map(len, levels)) + child[split]

        split_bins = candidate_bins.take(
            (best * len(node)).take(node) + np.arange(len(node))
        )
        node = child.take(node) + (split_bins > last_bin.take(node))
        totals = np.column_stack([left, totals[impure] - left])[split].ravel()
    return b"".join(level.tobytes() for level in levels), importances


def sum_leaf_values(trees: Sequence[bytes], values: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values across the trees. `values` must not contain NaN."""
    total = np.zeros(len(values))
    n_features = values.shape[1]
    for nodes in (np.frombuffer(tree, NODE_DTYPE) for tree in trees):
        is_split = nodes["left"] > 0
        feature = nodes["feature"].astype(np.intp)
        # Leaves point to themselves, so a finished row stays put until it is filtered out.
        left = np.where(is_split, nodes["left"], np.arange(len(nodes)))
        threshold = np.where(is_split, nodes["value"], np.inf)
        leaf = np.empty(len(values), np.intp)
        for start in range(0, len(values), _TRAVERSAL_BATCH_ROWS):
            rows = np.arange(start, min(start + _TRAVERSAL_BATCH_ROWS, len(values)))
            node = np.zeros(len(rows), np.intp)
            while len(rows):
                offsets = rows * n_features
                for _ in range(_STEPS_PER_SWEEP):
                    goes_right = values.take(
                        offsets + feature.take(node)
                    ) > threshold.take(node)
                    node = left.take(node) + goes_right
                leaf[rows] = node
                active = np.flatnonzero(is_split.take(node))
                rows, node = rows.take(active), node.take(active)
        total += nodes["value"].take(leaf)
    return total
