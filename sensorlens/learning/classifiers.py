"""Train per-fold models with any probabilistic MLlib classifier."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.values import usable
from sensorlens.operators.folds import FoldSpec
from sensorlens.operators.frames import union_all
from sensorlens.operators.ranking import top
from sensorlens.session import iter_concurrently, materialize

# MLlib runs many tasks per partition, so use large partitions beyond the first few.
_SMALL_PARTITION_ROWS = 10_000
_MAX_SMALL_PARTITIONS = 12
_LARGE_PARTITION_ROWS = 200_000
# Limit concurrency because every fit caches its own copy of the samples.
_MAX_FOLDS_AT_ONCE, _CACHED_ROWS = 10, 8_000_000
# Tell MLlib there are two classes, even if a fold's training samples contain only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class _LazyForestModel(RandomForestClassificationModel):
    # PySpark discovers a model's params by reading each attribute that is not a plain property. For
    # the inherited `trees`, that would wrap every tree, costing about 20,000 calls into the JVM.
    @property
    def trees(self) -> list:
        return super().trees


class LazyForestClassifier(RandomForestClassifier):
    """MLlib random forest that creates Python wrappers for its trees only on access."""

    def _create_model(self, java_model: JavaObject) -> RandomForestClassificationModel:
        return _LazyForestModel(java_model)


@dataclass(frozen=True)
class Classifier:
    """An MLlib classifier class and its constructor arguments.

    `max_samples` caps the labelled samples a run trains on, for models that grow with their data.
    Samples are selected by a seeded hash of their IDs. All samples are still scored.
    """

    estimator: type[Estimator]
    settings: Mapping[str, object] = field(default_factory=dict)
    max_samples: int | None = None


def average_scores(scores_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the mean `score` for each key, independent of row order."""
    sorted_scores = F.sort_array(F.collect_list("score"))
    mean = F.aggregate(sorted_scores, F.lit(0.0), lambda acc, x: acc + x) / F.count("*")
    return scores_df.groupBy(*key_cols).agg(mean.alias("score"))


@dataclass(frozen=True)
class ClassifierModels:
    """The fold models of one run. Each imputes missing values, assembles a vector and classifies."""

    features: tuple[str, ...]
    folds: tuple[PipelineModel, ...]

    def score(self, samples: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return `key_cols` and the score from each row's `fold` model.

        Rows with a null `fold` get the mean score of all models. `key_cols` must uniquely identify
        a row. Every model reads `samples`, so pass a materialized DataFrame.
        """
        probability = vector_to_array("probability")[1].alias("score")
        # A deep forest takes hundreds of megabytes in every task that uses it. Shuffling just the
        # scores before the union gives each model its own stage, so a task loads only one.
        scores_df = union_all(
            model.transform(
                samples.where(F.col("fold").isNull() | (F.col("fold") == fold))
            )
            .select(*key_cols, probability)
            .repartition(*key_cols)
            for fold, model in enumerate(self.folds)
        )
        return average_scores(scores_df, key_cols)

    def feature_importances(self) -> dict[str, float]:
        """Return each feature's mean share of impurity decrease in trees that split (forests only)."""
        forests = [model.stages[-1] for model in self.folds]
        split_tree_counts = [
            sum(tree.numNodes > 1 for tree in forest.trees) for forest in forests
        ]
        importances = np.array(
            [forest.featureImportances.toArray() for forest in forests]
        )
        return dict(
            zip(
                self.features,
                (
                    split_tree_counts @ importances / max(sum(split_tree_counts), 1)
                ).tolist(),
            )
        )


def _imputed_column_name(feature: str) -> str:
    return f"{feature}_filled"


def _fit_median_imputer(train_df: DataFrame, features: Sequence[str]) -> SQLTransformer:
    """Fit an imputer that uses the training medians, or 0 for a feature with no values.

    MLlib's `Imputer` rejects such a feature, and a dead sensor should not fail the run.
    """
    values = F.array(*features).cast("array<double>")
    exploded_df = train_df.select(F.posexplode(values).alias("feature", "value"))
    median = F.percentile_approx(usable("value"), 0.5)
    medians = dict(exploded_df.groupBy("feature").agg(median).collect())
    impute_exprs = [
        f"coalesce(nanvl(double(`{name}`), NULL), double('{medians.get(position) or 0.0}'))"
        f" AS `{_imputed_column_name(name)}`"
        for position, name in enumerate(features)
    ]
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"
    )


def _choose_num_partitions(samples: int) -> int:
    num_small_partitions = min(
        math.ceil(samples / _SMALL_PARTITION_ROWS), _MAX_SMALL_PARTITIONS
    )
    return max(2, num_small_partitions, math.ceil(samples / _LARGE_PARTITION_ROWS))


def fit_folds(
    train: DataFrame,
    features: Sequence[str],
    learner: Classifier,
    folds: FoldSpec,
    samples: int,
) -> ClassifierModels:
    """Fit the fold models concurrently, each on the other folds. `samples` is `train`'s row count."""
    if learner.max_samples is not None and samples > learner.max_samples:
        sample_hash = F.xxhash64(F.lit(folds.seed), "sample_id")
        train = top(train, [sample_hash, "sample_id"], learner.max_samples)
        samples = learner.max_samples
    # MLlib's bootstrap depends on partitioning and row order, so derive both from the sample IDs.
    sorted_df = materialize(
        train.repartition(_choose_num_partitions(samples), "sample_id")
        .sortWithinPartitions("sample_id")
        .select(
            *features,
            folds.column,
            F.col("label").alias("label", metadata=_BINARY_LABEL_METADATA),
        )
    )

    def fit_fold(fold: int) -> PipelineModel:
        fold_train_df = sorted_df.where(F.col(folds.column) != fold)
        stages = [
            _fit_median_imputer(fold_train_df, features),
            VectorAssembler(
                inputCols=list(map(_imputed_column_name, features)),
                outputCol="features",
            ),
            learner.estimator(**learner.settings),
        ]
        return Pipeline(stages=stages).fit(fold_train_df)

    parallelism = min(_MAX_FOLDS_AT_ONCE, math.ceil(_CACHED_ROWS / samples))
    models = iter_concurrently(
        train.sparkSession, fit_fold, range(folds.count), parallelism
    )
    return ClassifierModels(tuple(features), tuple(models))
