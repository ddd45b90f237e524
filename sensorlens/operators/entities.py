"""Per-machine analyses for samples with an `entity_key` column."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorlens.operators.ranking import top
from sensorlens.operators.skew import salted_left_join
from sensorlens.schema import TEST, VAL

# Fallback score for a model with no training samples.
_DEFAULT_FAILURE_RATE = 0.5


def fold_leakage(held_out_df: DataFrame) -> DataFrame:
    """Count samples per `run` and `fold` whose machine also appears in another fold of the run."""
    entity_folds_df = held_out_df.groupBy("run", "fold", "entity_key").count()
    is_leaked = F.count("*").over(Window.partitionBy("run", "entity_key")) > 1
    return (
        entity_folds_df.withColumn(
            "leaked", F.when(is_leaked, F.col("count")).otherwise(0)
        )
        .groupBy("run", "fold")
        .agg(
            F.sum("count").alias("samples"),
            F.count("*").alias("entities"),
            F.sum("leaked").alias("leaked_samples"),
            (F.sum("leaked") / F.sum("count")).alias("leaked_share"),
        )
    )


def _out_of_fold_failure_rate(window: WindowSpec) -> Column:
    failures, samples = (
        F.sum(name).over(window) - F.col(name) for name in ("failures", "samples")
    )
    return F.try_divide(failures, samples)


def cross_validate_rate_baseline(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Cross-validate a baseline that scores each sample by its machine's failure rate.

    `train_df` must have `label` and `fold` columns. Each fold's model is fit on the other folds
    and falls back to their overall rate for unseen machines. Test samples get the mean score of
    all models. Both inputs are read more than once, so pass stored or materialized DataFrames.
    """
    count_exprs = [F.count("*").alias("samples"), F.sum("label").alias("failures")]
    overall_rate = F.coalesce(
        _out_of_fold_failure_rate(Window.partitionBy()), F.lit(_DEFAULT_FAILURE_RATE)
    )
    fold_rates_df = (
        train_df.groupBy("fold")
        .agg(*count_exprs)
        .select("fold", overall_rate.alias("overall"))
    )
    # One entry per fold. A map lookup avoids a join on a low-cardinality key.
    overall_by_fold = fold_rates_df.agg(
        F.map_from_entries(F.collect_list(F.struct("fold", "overall")))
    ).scalar()
    unseen_score = fold_rates_df.agg(
        F.coalesce(F.avg("overall"), F.lit(_DEFAULT_FAILURE_RATE))
    ).scalar()

    entity_folds_df = (
        train_df.groupBy("entity_key", "fold")
        .agg(*count_exprs)
        .withColumn(
            "score", _out_of_fold_failure_rate(Window.partitionBy("entity_key"))
        )
        .withColumn(
            "score", F.coalesce("score", F.element_at(overall_by_fold, F.col("fold")))
        )
    )
    # If a machine is absent from a fold, that fold's model is fit on all of the machine's samples.
    entities_df = entity_folds_df.groupBy("entity_key").agg(
        (F.sum("failures") / F.sum("samples")).alias("rate"),
        F.sum("score").alias("own_scores"),
        F.count("*").alias("own_folds"),
    )
    num_folds = F.size(overall_by_fold)
    mean_score = (
        F.col("own_scores") + (num_folds - F.col("own_folds")) * F.col("rate")
    ) / num_folds

    val_scores_df = salted_left_join(
        train_df,
        entity_folds_df.select("entity_key", "fold", "score"),
        ["entity_key", "fold"],
        "sample_id",
    ).select(F.lit(VAL).alias("split"), "sample_id", "fold", "score")
    test_scores_df = salted_left_join(
        test_df,
        entities_df.select("entity_key", mean_score.alias("score")),
        ["entity_key"],
        "sample_id",
    ).select(
        F.lit(TEST).alias("split"),
        "sample_id",
        F.coalesce("score", unseen_score).alias("score"),
    )
    return val_scores_df.unionByName(test_scores_df, allowMissingColumns=True)


def riskiest(predictions_df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` machines by maximum blended score across their samples."""
    top_sample = F.min(F.struct(-F.col("blend"), "sample_id"))
    entities_df = predictions_df.groupBy("entity_key").agg(
        F.count("*").alias("samples"),
        F.sum("label").alias("flagged"),
        F.max("blend").alias("top_blend"),
        top_sample["sample_id"].alias("top_sample"),
    )
    return top(entities_df, [F.desc("top_blend"), "entity_key"], n).select(
        "entity_key", "place", "samples", "flagged", "top_blend", "top_sample"
    )
