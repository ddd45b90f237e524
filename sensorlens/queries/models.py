"""Queries for model training, comparison and scoring."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlens import recipe
from sensorlens.learning.boosting import BoostedTrees
from sensorlens.learning.classifiers import Classifier
from sensorlens.learning.cross_validation import Run
from sensorlens.operators.encoding import entity_key
from sensorlens.operators.features import extended_features, sample_features
from sensorlens.operators.frames import create_literal_df
from sensorlens.operators.labels import attach_labels
from sensorlens.operators.ranking import top
from sensorlens.plans.end_to_end import run_all
from sensorlens.plans.scoring import score_files
from sensorlens.plans.training import Training, fit_run, train_runs
from sensorlens.queries.inputs import delivery_folders, filter_split, training_samples
from sensorlens.recipe import FEATURE_SETS
from sensorlens.schema import RUN_KEY, TRAIN
from sensorlens.session import materialize, new_scratch_path
from sensorlens.sources.model_store import save_models
from sensorlens.sources.tables import PumpTables

DEFAULT_RUN = Run(
    "gbt_default", 1, FEATURE_SETS["base"], BoostedTrees(unordered=("device_type",))
)
DEPTHWISE_RUN = Run(
    "gbt_depthwise", 1, FEATURE_SETS["onehot"], recipe.DEPTHWISE_BOOSTING
)
OTHER_CLASSIFIERS = {
    "logistic": Classifier(
        LogisticRegression, {"regParam": 0.01, "maxIter": 50, "tol": 1e-4}
    ),
    "boosting": Classifier(
        GBTClassifier,
        {"maxIter": 20, "maxDepth": 3, "minInstancesPerNode": 20, "seed": 8888},
    ),
}
SEARCHED_DEPTHS = (4, 6)
SEARCHED_LEAF_SIZES = (20, 50)


def _train(samples: DataFrame, runs: Sequence[Run]) -> Training:
    return train_runs(samples, runs, new_scratch_path(samples.sparkSession, "training"))


def _train_and_score(
    spark: SparkSession, folder: str, runs: Sequence[Run]
) -> DataFrame:
    return _train(training_samples(PumpTables(spark, folder)), runs).scores


def _load_labelled_samples(
    spark: SparkSession, folder: str, extended: bool = False
) -> DataFrame:
    """Load the labelled train samples for experiments that do not score the test split."""
    tables = PumpTables(spark, folder)
    feature_fn = extended_features if extended else sample_features
    return materialize(
        attach_labels(feature_fn(filter_split(tables.readings, TRAIN)), tables.labels)
    )


def train_boosted_family(spark: SparkSession, folder: str) -> DataFrame:
    """Train the six boosted runs and return their saved out-of-fold and test scores."""
    return _train_and_score(spark, folder, recipe.BOOSTED_RUNS)


def train_entity_boosted_family(spark: SparkSession, folder: str) -> DataFrame:
    """Train the six boosted runs that add the entity id feature and return their saved scores."""
    return _train_and_score(spark, folder, recipe.ENTITY_BOOSTED_RUNS)


def train_forest_family(spark: SparkSession, folder: str) -> DataFrame:
    """Train the three random forest runs and return their saved scores."""
    return _train_and_score(spark, folder, recipe.FOREST_RUNS)


def files_to_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Train all fifteen runs on historical readings and the new delivery, and return predictions."""
    tables = PumpTables(spark, folder)
    output_path = new_scratch_path(spark, "end-to-end")
    return run_all(
        spark,
        delivery_folders(tables),
        tables.labels,
        output_path,
        history=tables.readings,
    )


def cv_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate boosted trees with default parameters on ten folds and return saved scores."""
    return _train_and_score(spark, folder, [DEFAULT_RUN]).drop(*RUN_KEY)


def cv_boosted_trees_depthwise(spark: SparkSession, folder: str) -> DataFrame:
    """Return the saved scores of a depth-limited run with early stopping on micro-F1 only."""
    return _train_and_score(spark, folder, [DEPTHWISE_RUN]).drop(*RUN_KEY)


def cv_estimator(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate two MLlib classifiers on the same ten folds and return their saved scores."""
    runs = [
        Run(name, 1, FEATURE_SETS["onehot"], learner)
        for name, learner in OTHER_CLASSIFIERS.items()
    ]
    return (
        _train_and_score(spark, folder, runs)
        .drop("run")
        .withColumnRenamed("family", "estimator")
    )


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return training and validation metrics for each round of the first boosted run."""
    run = recipe.BOOSTED_RUNS[0]
    run = replace(run, learner=replace(run.learner, report_every=1))
    fitted_run = fit_run(_load_labelled_samples(spark, folder), run)
    return fitted_run.models.learning_curve(spark).drop("best_round")


def early_stopping_on_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return the depth-limited run's early stopping loss per round and each fold's best round."""
    curve = fit_run(
        _load_labelled_samples(spark, folder), DEPTHWISE_RUN
    ).models.learning_curve(spark)
    loss = F.col(f"valid_{recipe.F1_LOSS.name}").alias("loss")
    return curve.select("fold", "round", loss, "best_round", "kept")


def cv_grouped_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-fold scores from entity-grouped folds to evaluate on unseen machines."""
    run = recipe.BOOSTED_RUNS[0]
    samples = _load_labelled_samples(spark, folder)
    fitted_run = fit_run(
        samples, replace(run, folds=replace(run.folds, grouped_by="entity_key"))
    )
    scores = fitted_run.scores.select("sample_id", "fold", "score")
    return samples.select("sample_id", entity_key(), "label").join(scores, "sample_id")


def feature_set_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare feature sets on the same folds to assess the entity id and optional statistics."""
    feature_sets = {name: FEATURE_SETS[name] for name in ("base", "onehot", "entity")}
    feature_sets["extended"] = recipe.EXTENDED_FEATURES
    run = recipe.BOOSTED_RUNS[3]
    learner = replace(run.learner, unordered=("device_type", "entity_id"))
    runs = [
        Run(name, 1, features, learner, run.folds)
        for name, features in feature_sets.items()
    ]
    report = _train(_load_labelled_samples(spark, folder, extended=True), runs).report
    feature_counts = [(name, len(features)) for name, features in feature_sets.items()]
    return (
        create_literal_df(spark, feature_counts, "family string, n_features int")
        .join(report.drop("run"), "family")
        .withColumnRenamed("family", "feature_set")
    )


def boosting_parameter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Grid search tree depth and leaf size on the same folds, preferring simpler trees on ties."""
    run = recipe.BOOSTED_RUNS[0]
    grid = [
        (n, *params)
        for n, params in enumerate(product(SEARCHED_DEPTHS, SEARCHED_LEAF_SIZES), 1)
    ]
    runs = []
    for run_number, depth, leaf_size in grid:
        tree_params = replace(
            run.learner.tree, max_depth=depth, min_leaf_samples=leaf_size
        )
        runs.append(
            Run(
                "search",
                run_number,
                run.features,
                replace(run.learner, tree=tree_params),
                run.folds,
            )
        )
    rank_window = Window.orderBy(
        F.desc("micro_f1"), "max_depth", F.desc("min_leaf_samples")
    )
    return (
        create_literal_df(spark, grid, "run int, max_depth int, min_leaf_samples int")
        .join(_train(_load_labelled_samples(spark, folder), runs).report, "run")
        .drop(*RUN_KEY)
        .withColumn("chosen", F.row_number().over(rank_window) == 1)
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the features of the first random forest run by descending importance."""
    models = fit_run(
        _load_labelled_samples(spark, folder), recipe.FOREST_RUNS[0]
    ).models
    importances = models.feature_importances()
    importance_df = create_literal_df(
        spark, importances.items(), "feature string, importance double"
    )
    return top(importance_df, [F.desc("importance"), "feature"], len(importances))


def save_first_forest(spark: SparkSession, folder: str) -> str:
    """Fit and save the fold models of the first random forest run and return their path."""
    path = new_scratch_path(spark, "models")
    save_models(
        spark,
        fit_run(_load_labelled_samples(spark, folder), recipe.FOREST_RUNS[0]).models,
        path,
    )
    return path


def score_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Score the new delivery with saved random forests fitted on the historical readings."""
    folders = delivery_folders(PumpTables(spark, folder))
    output_path = new_scratch_path(spark, "scoring")
    return score_files(spark, folders, save_first_forest(spark, folder), output_path)
