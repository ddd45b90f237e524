"""Test Spark job counts for boosting, and that the task layout does not affect the models."""

import numpy as np
import pandas as pd
import pytest

from sensorlens.learning import tallies
from sensorlens.learning.binning import fit_numeric_bins
from sensorlens.learning.boosting_passes import (
    FitSpec,
    TaskLayout,
    TrainingRows,
    _assign_leaf_partitions,
)
from sensorlens.learning.trees import NODE_DTYPE, TreeSettings

ROWS, TREES = 2000, 3


@pytest.fixture(scope="module")
def grow(spark):
    """Return a function that grows deep trees with a given layout and counts the Spark jobs."""
    rng = np.random.default_rng(0)
    table = pd.DataFrame(rng.normal(size=(ROWS, 4)), columns=list("abcd"))
    table["label"] = (table.a + table.b + rng.normal(size=ROWS) > 0).astype(int)
    train_df = spark.createDataFrame(
        table.assign(sample_id=table.index, fold=table.index % 5)
    )
    binning = tuple(fit_numeric_bins(train_df, list("abcd"), 255).values())
    fit_spec = FitSpec(
        binning, TreeSettings(max_leaves=64, max_depth=6), 0, "fold", 0, 0
    )
    sc = spark.sparkContext

    def grow_and_count_jobs(layout, job_group):
        rows = TrainingRows(train_df, ROWS, [fit_spec], layout)
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            trees = [rows.grow_trees({0: tree_index})[0] for tree_index in range(TREES)]
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
            rows.close()
        return trees, len(sc.statusTracker().getJobIdsForGroup(job_group))

    return grow_and_count_jobs


def test_deep_tree_takes_two_jobs(grow):
    trees, num_jobs = grow(TaskLayout(), "counted")
    assert all(np.frombuffer(tree, NODE_DTYPE)["depth"].max() == 6 for tree in trees)
    assert num_jobs == 2 * TREES


def test_distributed_splitting_of_large_leaves_produces_same_trees(grow):
    trees, num_jobs = grow(
        TaskLayout(max_branch_rows=500, max_collected=0), "large leaves"
    )
    assert num_jobs > 2 * TREES
    assert trees == grow(TaskLayout(), "small leaves")[0]


def test_root_with_few_blocks_skips_shuffle_regardless_of_row_count(spark, grow):
    trees, _ = grow(TaskLayout(max_collected=ROWS // 2), "few blocks")
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("few blocks"))
    assert sum(len(job.stageIds) for job in jobs) == 3 * TREES
    assert trees == grow(TaskLayout(max_collected=0), "shuffled roots")[0]


@pytest.mark.parametrize("spread", [1, 64, 2000, 2**31])
def test_counts_labels_by_margin_and_skips_ranking_for_narrow_ranges(
    spread, monkeypatch
):
    rng = np.random.default_rng(spread)
    margins = rng.integers(-spread, spread, (3, 900))
    labels = rng.integers(0, 2, (3, 900), "u1")
    if spread <= 2000:
        monkeypatch.setattr(tallies, "tally_of", None)
    total = tallies._total(map(tallies.pack, map(tallies.label_tally, margins, labels)))
    expected = pd.crosstab(labels.ravel(), margins.ravel())
    assert total.cells.tolist() == expected.columns.tolist()
    assert total.sums.tolist() == expected.to_numpy().tolist()


@pytest.mark.parametrize(
    ("rows", "blocks"), [(20_000, 2), (100_000, 4), (10**6, 16), (10**7, 112)]
)
def test_block_size_is_bounded_but_amortizes_task_overhead(rows, blocks):
    assert TaskLayout().blocks(rows, cores=16) == blocks


def test_small_leaves_are_balanced_across_partitions():
    leaf_sizes = dict(enumerate([60_000, 55_000, 50_000, 1000, 1000, 1000]))
    assert np.bincount(
        list(_assign_leaf_partitions(leaf_sizes, 3).values())
    ).tolist() == [2, 2, 2]


def test_ten_folds_are_assigned_round_robin_to_three_groups():
    assert list(map(list, TaskLayout().teams(10))) == [
        [0, 3, 6, 9],
        [1, 4, 7],
        [2, 5, 8],
    ]
