"""Evaluate a `score` column against a 0/1 `label` column, per group.

Group columns must not be null.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.metrics import Metric
from sensorlens.operators.frames import join_all
from sensorlens.operators.ranking import (
    RANGE_ID_COL,
    exclusive_running_sum,
    with_range_partition_id,
)

_CLASS_COUNT_COLUMNS = ("positives", "negatives")


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    ]


def _merge_auc_partials(
    partials_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial AUC counts per group. Positives outrank all negatives in earlier partials."""
    concordant_pairs = F.col("positives").cast("double") * exclusive_running_sum(
        "negatives", group_cols, [order_col]
    )
    return (
        partials_df.withColumn("wins", F.col("wins") + concordant_pairs)
        .groupBy(*group_cols)
        .agg(*[F.sum(name).alias(name) for name in (*_CLASS_COUNT_COLUMNS, "wins")])
    )


def _pairs() -> Column:
    return F.col("positives").cast("double") * F.col("negatives")


def _aggregate_tied_scores(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        scored_df.groupBy(*group_cols, "score")
        .agg(*_class_counts())
        .withColumn("wins", _pairs() / 2)
    )


def roc_auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute class counts and exact `auc` (null if a class is absent), counting ties as half.

    Aggregates tied scores first, then within each range partition, then across partitions, so
    that no task sorts more than its own part of a group.
    """
    partitioned_df = with_range_partition_id(
        _aggregate_tied_scores(scored_df, group_cols), [*group_cols, "score"]
    )
    totals_df = _merge_auc_partials(
        _merge_auc_partials(partitioned_df, [*group_cols, RANGE_ID_COL], "score"),
        group_cols,
        RANGE_ID_COL,
    )
    return totals_df.select(
        *group_cols, *_CLASS_COUNT_COLUMNS, F.try_divide("wins", _pairs()).alias("auc")
    )


def approximate_roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], num_quantiles: int = 500
) -> DataFrame:
    """Compute `auc_estimate` from per-class quantile sketches built in a single aggregation.

    Each class is represented by `num_quantiles` evenly spaced quantiles. For any score
    distribution, the estimate is within about 1.2 / `num_quantiles` of the exact value.
    """
    percentiles = F.lit((np.arange(num_quantiles) + 0.5) / num_quantiles)
    sketches_df = scored_df.groupBy(*group_cols, "label").agg(
        F.count("*").alias("samples"),
        F.percentile_approx("score", percentiles, 10 * num_quantiles).alias(
            "quantiles"
        ),
    )
    class_totals = {
        name: F.sum(
            F.when(F.col("label") == label, F.col("samples")).otherwise(0)
        ).over(Window.partitionBy(*group_cols))
        for name, label in (("all_positives", 1), ("all_negatives", 0))
    }
    quantiles_df = sketches_df.withColumns(class_totals).withColumn(
        "score", F.explode("quantiles")
    )
    key_cols = [*group_cols, *class_totals]
    return _merge_auc_partials(
        _aggregate_tied_scores(quantiles_df, key_cols), key_cols, "score"
    ).select(
        *group_cols,
        F.col("all_positives").alias("positives"),
        F.col("all_negatives").alias("negatives"),
        F.try_divide("wins", _pairs()).alias("auc_estimate"),
    )


def evaluate(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[Metric],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with the named aggregates in `also`, then one column per metric."""
    if not group_cols:
        return evaluate(
            scored_df.withColumn("_all", F.lit(0)), ["_all"], metrics, also
        ).drop("_all")
    label, score = F.col("label"), F.col("score")
    metric_exprs = [
        metric.rule(label, score).alias(metric.name)
        for metric in metrics
        if metric.rule
    ]
    metric_dfs = (
        [scored_df.groupBy(*group_cols).agg(*also, *metric_exprs)]
        if also or metric_exprs
        else []
    )
    auc = F.col("auc")
    auc_exprs = [
        (auc if m.higher_is_better else -auc).alias(m.name)
        for m in metrics
        if not m.rule
    ]
    if auc_exprs:
        metric_dfs.append(
            roc_auc(scored_df, group_cols).select(*group_cols, *auc_exprs)
        )
    joined_df = join_all(metric_dfs, group_cols)
    metric_names = [metric.name for metric in metrics]
    return joined_df.select(
        *[name for name in joined_df.columns if name not in metric_names], *metric_names
    )


def compute_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Return one row per group and metric, with its `value` and `higher_is_better` flag."""
    metric_structs = [
        F.struct(
            F.lit(metric.name).alias("metric"),
            F.col(metric.name).cast("double").alias("value"),
            F.lit(metric.higher_is_better).alias("higher_is_better"),
        )
        for metric in metrics
    ]
    return evaluate(scored_df, group_cols, metrics).select(
        *group_cols, F.inline(F.array(*metric_structs))
    )


def evaluate_folds(
    scored_df: DataFrame, run_key_cols: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Compute train and validation counts and held-out metrics for each run's recorded folds."""
    count_exprs = [
        F.count("*").alias("valid_samples"),
        F.count_if(F.col("label") == 1).alias("valid_positives"),
    ]
    folds_df = evaluate(
        scored_df.where(F.col("fold").isNotNull()),
        [*run_key_cols, "fold"],
        metrics,
        count_exprs,
    )

    def sum_other_folds(count_col: str) -> Column:
        return F.sum(count_col).over(Window.partitionBy(*run_key_cols)) - F.col(
            count_col
        )

    return folds_df.select(
        *run_key_cols,
        "fold",
        sum_other_folds("valid_samples").alias("train_samples"),
        sum_other_folds("valid_positives").alias("train_positives"),
        "valid_samples",
        "valid_positives",
        *[metric.name for metric in metrics],
    )
