"""Test tree growth against exhaustive search, and early stopping on known examples."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from sensorlens.functions.metrics import ROC_AUC, micro_f1, negate_metric
from sensorlens.learning import trees
from sensorlens.learning.stopping import EarlyStopping
from sensorlens.learning.trees import MARGIN_UNIT, NODE_DTYPE, TreeSettings

SETTINGS = TreeSettings(
    learning_rate=1.0, max_depth=3, min_leaf_samples=8, min_split_gain=0.3
)
CATEGORICAL_MASK = np.array([False, False, False, True])
FEATURE_INDICES = np.arange(len(CATEGORICAL_MASK))


def make_training_data(seed, rows=400):
    """Generate binned features and the gradients and Hessians for a noisy label.

    Three features are numeric and one is categorical. Bin 0 represents missing values.
    """
    rng = np.random.default_rng(seed)
    columns = [
        rng.integers(0, 6, rows),
        rng.integers(1, 256, rows),
        rng.integers(0, 30, rows),
    ]
    bins = np.column_stack([*columns, rng.geometric(0.25, rows) - 1]).astype(np.uint8)
    signal = (
        (bins[:, 0] % 5 == 0)
        + bins[:, 1] / 200
        + bins[:, 3] % 2
        + rng.normal(size=rows)
    )
    return bins, trees.compute_gradients(
        signal > 1.4, rng.normal(size=rows) / MARGIN_UNIT
    )


def grow_tree(bins, derivatives, columns, settings):
    tree = trees.make_root_tree()
    while not trees.is_fully_grown(tree):
        histogram = trees.build_gradient_histogram(
            tree, bins, FEATURE_INDICES, derivatives, columns
        )
        tree = trees.grow_one_level(
            tree, histogram, columns, CATEGORICAL_MASK, settings
        )
    return tree


def brute_force_leaf_values(bins, g, h, columns, settings):
    """Compute each row's leaf value by recursive exhaustive split search, without histograms."""

    def soft_threshold_gradient(rows):
        return np.sign(g[rows].sum()) * max(abs(g[rows].sum()) - settings.l1, 0)

    def score_node(rows):
        return soft_threshold_gradient(rows) ** 2 / (h[rows].sum() + settings.l2)

    def iter_left_masks(rows):
        for column in columns:
            values = bins[:, column]
            bin_ids = [bin_id for bin_id in np.unique(values[rows]) if bin_id > 0]
            if CATEGORICAL_MASK[column]:
                bin_masks = {bin_id: rows & (values == bin_id) for bin_id in bin_ids}
                bin_ids = [
                    bin_id for bin_id in bin_ids if bin_masks[bin_id].sum() >= 10
                ]
                bin_ids.sort(
                    key=lambda bin_id: g[bin_masks[bin_id]].sum()
                    / (h[bin_masks[bin_id]].sum() + 10)
                )
            for count in range(len(bin_ids) + 1):
                yield rows & np.isin(values, bin_ids[:count])
                yield rows & ~np.isin(values, bin_ids[count:])

    def compute_leaf_values(rows, depth):
        min_samples = settings.min_leaf_samples
        left_masks = [
            left
            for left in iter_left_masks(rows)
            if min_samples <= left.sum() <= rows.sum() - min_samples
        ]
        gains = [
            score_node(left) + score_node(rows & ~left) - score_node(rows)
            for left in left_masks
        ]
        if (
            depth == settings.max_depth
            or max(gains, default=0) <= settings.min_split_gain
        ):
            return rows * -soft_threshold_gradient(rows) / (h[rows].sum() + settings.l2)
        left = left_masks[np.argmax(gains)]
        return compute_leaf_values(left, depth + 1) + compute_leaf_values(
            rows & ~left, depth + 1
        )

    return compute_leaf_values(np.ones(len(bins), bool), 0)


@pytest.mark.parametrize("seed", range(8))
@pytest.mark.parametrize(
    "settings", [SETTINGS, replace(SETTINGS, l1=1.5, l2=4, min_split_gain=3)]
)
def test_trees_match_exhaustive_search(seed, settings):
    bins, derivatives = make_training_data(seed)
    sample_masks = np.random.default_rng(seed).random((4, len(bins))) < [
        [1],
        [0.8],
        [0.03],
        [0],
    ]
    columns = np.array([[0, 1, 3], [3, 2, 0], [1, 2, 3], [0, 1, 2]])
    fitted_trees = [
        grow_tree(bins[r], derivatives[:, r], cols, settings)
        for r, cols in zip(sample_masks, columns)
    ]
    outputs = trees.predict_tree_margins(b"".join(fitted_trees), bins, FEATURE_INDICES)
    for output, rows, tree_columns in zip(outputs, sample_masks, columns, strict=True):
        g, h = derivatives[:, rows] / 2**20
        expected = brute_force_leaf_values(bins[rows], g, h, tree_columns, settings)
        assert output[rows] * MARGIN_UNIT == pytest.approx(expected, abs=MARGIN_UNIT)


@pytest.mark.parametrize("columns", [[0, 1], [2, 3]])
def test_tree_respects_max_leaves(columns):
    settings = replace(SETTINGS, max_leaves=5, max_depth=None, min_split_gain=0)
    nodes = np.frombuffer(
        grow_tree(*make_training_data(0), np.array(columns), settings), NODE_DTYPE
    )
    assert np.count_nonzero(nodes["left"] == np.arange(len(nodes))) == 5


def test_tree_trained_on_empty_data_predicts_zero_margins():
    bins, derivatives = make_training_data(0)
    tree = grow_tree(bins[:0], derivatives[:, :0], np.array([3]), SETTINGS)
    assert not trees.predict_tree_margins(tree, bins, FEATURE_INDICES).any()


@pytest.mark.parametrize(
    ("auc", "f1", "last", "best"),
    [
        ([0.60, 0.62, 0.63, 0.64, 0.65], [0.55, 0.58, 0.58, 0.57, 0.60], 4, 2),
        ([0.60, 0.60, 0.59, 0.70, 0.80], [0.55, 0.56, 0.57, 0.58, 0.59], 3, 1),
        ([0.60, 0.61, 0.62, 0.63, 0.62], [0.55, 0.56, 0.57, 0.58, 0.59], 5, 4),
        ([None] * 5, [0.55, 0.56, 0.57, 0.58, 0.57], 5, 4),
        ([None] * 5, [None] * 5, 2, 2),
    ],
    ids=["f1 runs out", "auc runs out", "neither runs out", "one label", "empty fold"],
)
def test_early_stopping_with_two_metrics(auc, f1, last, best):
    stopping = EarlyStopping([ROC_AUC, micro_f1(0.5)], patience=2, max_rounds=5)
    while not stopping.stopped:
        stopping.observe({"auc": auc[stopping.rounds], "micro_f1": f1[stopping.rounds]})
    assert (stopping.rounds, stopping.best_round) == (last, best)


def test_early_stopping_treats_lower_loss_as_better():
    stopping = EarlyStopping(
        [negate_metric(micro_f1(0.5), "loss")], patience=2, max_rounds=9
    )
    for loss in (-0.5, -0.7, -0.7, -0.6):
        assert not stopping.stopped
        stopping.observe({"loss": loss})
    assert stopping.stopped and stopping.best_round == 2


@pytest.mark.parametrize("trunk_levels", [1, 2, 3])
@pytest.mark.parametrize(
    ("leaves", "depth"), [(64, 6), (31, None), (11, None), (3, None)]
)
@pytest.mark.parametrize("seed", range(6))
def test_attaching_subtrees_matches_level_wise_growth(
    seed, leaves, depth, trunk_levels
):
    settings = replace(
        SETTINGS, max_leaves=leaves, max_depth=depth, min_leaf_samples=1 + seed
    )
    (bins, derivatives), columns = make_training_data(seed, rows=900), np.array(
        [3, 1, 0]
    )
    if seed % 2:
        # Use equal margins, as in the first boosting round, to produce tied split gains.
        derivatives = trees.compute_gradients(derivatives[0] < 0, np.zeros(len(bins)))
    tree = trees.make_root_tree()
    for _ in range(trunk_levels):
        if not trees.is_fully_grown(tree):
            histogram = trees.build_gradient_histogram(
                tree, bins, FEATURE_INDICES, derivatives, columns
            )
            tree = trees.grow_one_level(
                tree, histogram, columns, CATEGORICAL_MASK, settings
            )
    subtrees = {
        leaf: trees.grow_subtree(
            tree,
            leaf,
            bins[rows][:, columns],
            derivatives[:, rows],
            columns,
            CATEGORICAL_MASK,
            settings,
        )
        for leaf, rows in trees.open_leaf_rows(tree, bins, FEATURE_INDICES).items()
    }
    tree = trees.attach_subtrees(tree, subtrees, leaves) if subtrees else tree
    assert tree == grow_tree(bins, derivatives, columns, settings)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_split_search_memory_is_bounded_relative_to_histogram_size():
    rng = np.random.default_rng(0)
    columns = np.arange(20)
    bins = rng.integers(0, 256, (20_000, len(columns)), np.uint8)
    derivatives = trees.compute_gradients(bins.mean(axis=1) > 128, np.zeros(len(bins)))
    split_args = columns, columns < 0, replace(SETTINGS, max_leaves=32, max_depth=5)
    peak = measure_peak_memory(
        lambda: trees.grow_subtree(
            trees.make_root_tree(), 0, bins, derivatives, *split_args
        )
    )
    last_level_bytes = 16 * len(columns) * 256 * 3 * 8
    assert peak < 4 * last_level_bytes


@pytest.mark.parametrize("margin", [0, 30 / MARGIN_UNIT], ids=["second", "first"])
def test_histogram_sums_many_max_derivatives_in_one_bin_exactly(margin):
    bins = np.full((200_001, len(FEATURE_INDICES)), 255, np.uint8)
    derivatives = trees.compute_gradients(
        np.zeros(len(bins)), np.full(len(bins), margin)
    )
    derivatives[:, ::3] -= derivatives[:, ::3] > 0
    histogram = trees.build_gradient_histogram(
        trees.make_root_tree(), bins, FEATURE_INDICES, derivatives, np.array([1])
    )
    assert histogram.cells.tolist() == [255]
    assert histogram.sums[:, 0].tolist() == [*derivatives.sum(axis=1), len(bins)]


@pytest.mark.parametrize(("least", "cut"), [(1, 0), (2, 1), (5, None)])
def test_best_threshold_respects_min_leaf_samples(least, cut):
    sums = np.array([[9, 1, -1, -1], [1, 3, 2, 2], [1, 3, 2, 2]]) * [
        [2.0**20],
        [2.0**20],
        [1],
    ]
    settings = replace(SETTINGS, min_leaf_samples=least)
    threshold, score = trees._find_best_threshold(
        sums.cumsum(axis=1), sums.sum(axis=1), settings
    )
    assert (threshold if score >= 0 else None) == cut
