"""Deep random forests whose trees are trained, stored and applied on the executors.

MLlib shuffles a histogram for every node and assembles all trees on the driver, which is too slow
for the millions of nodes in deep forests. Trees are independent, so this module shuffles the
samples to subforests of a few trees each. The subforests stay in a table, and scoring joins that
table to blocks of samples.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, FloatType, IntegerType

from sensorlens.functions.values import usable
from sensorlens.learning.classifiers import average_scores
from sensorlens.learning.gini_trees import (
    quantile_bin,
    impute_medians,
    grow_tree,
    sum_leaf_values,
    column_medians,
)
from sensorlens.learning.short_tasks import enable_memory_reuse
from sensorlens.operators.folds import FoldSpec
from sensorlens.schema import build_schema
from sensorlens.session import materialize

# `grove` is the subforest ID. `shares` holds each feature's share of the impurity decrease, summed
# over the subforest's trees.
SUBFOREST_SCHEMA = build_schema(
    model=IntegerType(),
    grove=IntegerType(),
    medians=ArrayType(FloatType()),
    trees=ArrayType(BinaryType()),
    shares=ArrayType(DoubleType()),
)
_MIN_SUBFORESTS = 24
# A task keeps its trees in memory until it ends.
_MAX_SUBFORESTS_PER_TASK = 2
_SCORING_BLOCK_SIZE = 250_000
# Each block of samples needs its own copy of the forest, so splitting this few is not worthwhile.
_MAX_UNSPLIT_SAMPLES = 20_000


@dataclass(frozen=True)
class RandomForest:
    """Settings for a forest of bootstrapped trees that try sqrt(feature count) features per split.

    A deep tree grows with its data, so each subforest draws from about `samples_per_tree` samples.
    On larger datasets, the subforests use different subsets that together cover all samples.
    """

    trees: int = 250
    max_depth: int = 30
    max_bins: int = 64
    samples_per_tree: int = 65_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 2 <= self.max_bins <= 256:
            raise ValueError("max_bins must be from 2 to 256.")
        if min(self.trees, self.max_depth, self.samples_per_tree) < 1:
            raise ValueError(
                "A forest needs positive numbers of trees, levels and samples."
            )


@lru_cache
def _values(*features: str) -> Column:
    """Build the feature array as float32, so means differing only by summation order stay equal."""
    return F.array(*[usable(name).cast("float") for name in features]).alias("_values")


def _to_feature_matrix(rows: pa.Table) -> np.ndarray:
    """Convert the `_values` column to a (rows, features) matrix, with NaN for null."""
    values = rows["_values"].combine_chunks().flatten()
    return values.to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


@dataclass(frozen=True)
class ForestModels:
    """The fold models of one forest run, as a materialized table with `SUBFOREST_SCHEMA`."""

    features: tuple[str, ...]
    folds: range
    groves: DataFrame

    def score(self, samples: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return `key_cols` and the score from each row's `fold` model.

        Rows with a null `fold` get the mean score of all models. `key_cols` must uniquely identify
        a row. `samples` is read twice, so pass a materialized DataFrame.
        """
        key_cols, num_models = list(key_cols), len(self.folds)
        model_ids = F.when(F.col("fold").isNull(), F.lit(list(self.folds))).otherwise(
            F.array("fold")
        )
        rows = samples.select(
            *key_cols,
            _values(*self.features),
            F.explode(model_ids.cast("array<int>")).alias("model"),
        ).where(F.col("model").isin(*self.folds))
        rows_per_model = rows.count() / num_models
        min_blocks = 2 if rows_per_model > _MAX_UNSPLIT_SAMPLES else 1
        num_blocks = max(min_blocks, math.ceil(rows_per_model / _SCORING_BLOCK_SIZE))
        first_block = F.col("model") * num_blocks
        rows = rows.withColumn(
            "block", first_block + F.pmod(F.hash(*key_cols), F.lit(num_blocks))
        )
        subforests = self.groves.withColumn(
            "block", F.explode(F.sequence(first_block, first_block + num_blocks - 1))
        )

        def score_block(block: pa.Table, forest: pa.Table) -> pa.Table:
            enable_memory_reuse()
            score_sums = np.zeros(block.num_rows)
            num_trees = 0
            if block.num_rows:
                values = _to_feature_matrix(block)
                for subforest in forest.sort_by("grove").to_pylist():
                    imputed_values = impute_medians(
                        values, np.array(subforest["medians"], np.float32)
                    )
                    score_sums += sum_leaf_values(subforest["trees"], imputed_values)
                    num_trees += len(subforest["trees"])
            return block.select(key_cols).append_column(
                "score", pa.array(score_sums / num_trees)
            )

        schema = samples.select(
            *key_cols, F.lit(None).cast("double").alias("score")
        ).schema
        rows, subforests = (
            df.repartitionById(num_models * num_blocks, "block").groupBy("block")
            for df in (rows, subforests)
        )
        return average_scores(
            rows.cogroup(subforests).applyInArrow(score_block, schema), key_cols
        )

    def feature_importances(self) -> dict[str, float]:
        """Return each feature's mean share of the impurity decrease in trees that split."""
        by_feature = self.groves.select(F.posexplode("shares")).groupBy("pos")
        importances = by_feature.agg(
            F.sum(F.col("col").cast("decimal(28, 18)"))
        ).collect()
        total = sum(importance for _, importance in importances) or 1
        return {
            self.features[position]: float(importance / total)
            for position, importance in sorted(importances)
        }


def _assign_subforests(
    samples: int, num_subforests: int, learner: RandomForest
) -> Column:
    """Return each sample's subforest IDs. Subforests cover evenly spaced ranges of a hash ring."""
    ring_position = F.pmod(F.xxhash64(F.lit(learner.seed), "sample_id"), F.lit(samples))
    range_size = max(learner.samples_per_tree, math.ceil(samples / num_subforests))
    range_starts = F.lit(
        [
            subforest_id * samples // num_subforests
            for subforest_id in range(num_subforests)
        ]
    )

    def find_subforests(position: Column) -> Column:
        subforest_ids = F.sequence(F.lit(0), F.lit(num_subforests - 1))
        return F.filter(
            subforest_ids,
            lambda subforest_id: F.pmod(position - range_starts[subforest_id], samples)
            < range_size,
        )

    # Pass the position as a lambda argument so that it is evaluated once for all subforests.
    return F.transform(F.array(ring_position), find_subforests)[0]


def _choose_subforests_per_task(
    samples: int, num_subforests: int, learner: RandomForest, cores: int
) -> int:
    """Return the number of subforests to train in each task.

    If subforests outnumber the cores, those with overlapping ranges share one copy of their
    samples. A task then holds at most about twice `samples_per_tree` samples.
    """
    per_task = min(math.ceil(num_subforests / cores), _MAX_SUBFORESTS_PER_TASK)
    return (
        per_task
        if (per_task - 1) * samples <= num_subforests * learner.samples_per_tree
        else 1
    )


def fit_forests(
    train: DataFrame,
    features: Sequence[str],
    learner: RandomForest,
    folds: FoldSpec,
    samples: int,
) -> ForestModels:
    """Fit one forest per fold, each on the other folds only. `samples` is `train`'s row count.

    Missing values are imputed with the median of the subforest's training samples.
    """
    num_subforests = min(
        learner.trees,
        max(_MIN_SUBFORESTS, math.ceil(samples / learner.samples_per_tree)),
    )
    cores = train.sparkSession.sparkContext.defaultParallelism
    subforests_per_task = _choose_subforests_per_task(
        samples, num_subforests, learner, cores
    )
    model_ids = range(folds.count)
    schema = to_arrow_schema(SUBFOREST_SCHEMA)

    def fit_subforest(
        rows: pa.Table, columns: np.ndarray, subforest_id: int
    ) -> Iterator[dict]:
        assignments = rows["groves"].combine_chunks()
        row_indices = assignments.value_parent_indices().to_numpy()[
            assignments.flatten().to_numpy() == subforest_id
        ]
        for model_id in model_ids:
            train_indices = row_indices[
                rows["fold"].to_numpy()[row_indices] != model_id
            ]
            values = columns.take(train_indices, axis=1).T
            labels = rows["label"].to_numpy()[train_indices]
            medians = column_medians(values)
            bins, edges = quantile_bin(
                impute_medians(values, medians), learner.max_bins
            )
            trees, importances = [], np.zeros(len(medians))
            for tree_index in range(subforest_id, learner.trees, num_subforests):
                rng = np.random.default_rng(
                    [learner.seed % 2**64, model_id, tree_index]
                )
                tree, impurity_decrease = grow_tree(
                    bins, edges, labels, learner.max_depth, rng
                )
                trees.append(tree)
                importances += impurity_decrease / (impurity_decrease.sum() or 1)
            yield dict(
                zip(schema.names, (model_id, subforest_id, medians, trees, importances))
            )

    def fit_task_subforests(rows: pa.Table) -> pa.Table:
        enable_memory_reuse()
        rows, task_id, subforests = (
            rows.sort_by("sample_id"),
            rows["task"][0].as_py(),
            [],
        )
        columns = np.ascontiguousarray(_to_feature_matrix(rows).T)
        for subforest_id in sorted(
            rows["groves"].combine_chunks().flatten().unique().to_pylist()
        ):
            if subforest_id // subforests_per_task == task_id:
                subforests.extend(fit_subforest(rows, columns, subforest_id))
        return pa.Table.from_pylist(subforests, schema)

    train_cols = (
        F.col("label").cast("int"),
        F.col(folds.column).alias("fold"),
        _values(*features),
    )
    assigned_df = train.select(
        "sample_id",
        *train_cols,
        _assign_subforests(samples, num_subforests, learner).alias("groves"),
    )
    task_ids = F.array_distinct(
        F.transform(
            "groves",
            lambda subforest_id: (subforest_id / subforests_per_task).cast("int"),
        )
    )
    assigned_df = assigned_df.withColumn("task", F.explode(task_ids))
    by_task = assigned_df.repartitionById(
        math.ceil(num_subforests / subforests_per_task), "task"
    ).groupBy("task")
    return ForestModels(
        tuple(features),
        model_ids,
        materialize(by_task.applyInArrow(fit_task_subforests, SUBFOREST_SCHEMA)),
    )
