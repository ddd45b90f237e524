"""Streaming jobs that compute ensemble decisions and metrics from run scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from sensorlens.functions.metrics import confusion_counts
from sensorlens.operators import blending
from sensorlens.operators.blending import Ensemble
from sensorlens.operators.labels import deduplicate_labels
from sensorlens.recipe import ENSEMBLE, REPORT_THRESHOLD
from sensorlens.schema import DECISIONS, RUN_KEY, TEST, VAL, build_schema
from sensorlens.session import materialize
from sensorlens.sources.batch_tables import AppendTable, UpsertTable
from sensorlens.streaming.common import LARGE_STATE_SETTINGS, start

_RUN_METRICS_SCHEMA = build_schema(
    family=StringType(),
    run=IntegerType(),
    **dict.fromkeys(("tp", "fp", "fn", "tn"), LongType()),
    micro_f1=DoubleType(),
)


def decisions_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the decisions table written by `start_decisions`."""
    return AppendTable(spark, f"{output}/decisions", DECISIONS)


def run_metrics_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the per-run confusion matrix table maintained by `start_run_metrics`."""
    return UpsertTable(spark, f"{output}/run_metrics", _RUN_METRICS_SCHEMA, RUN_KEY)


def start_decisions(
    scores: DataFrame,
    output: str,
    ensemble: Ensemble = ENSEMBLE,
    every: str | None = None,
) -> StreamingQuery:
    """Append each test sample's decision in the micro-batch that completes its scores.

    Incomplete samples never time out, and redelivered scores do not trigger a new decision.
    """
    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable on replay.
    test_scores = scores.where(F.col("split") == TEST).withColumn(
        "arrived", F.current_timestamp()
    )
    first_arrival_times = [
        F.min(F.when(F.col("slot") == run_index, F.col("arrived")))
        for run_index in range(len(ensemble.runs))
    ]
    has_new_score = (
        F.array_max(F.array(*first_arrival_times)) == F.max("arrived")
    ).alias("has_news")
    pivoted = blending.pivot_run_scores(
        test_scores, ensemble, also=[has_new_score]
    ).where("has_news")
    blended = blending.blend_family_means(
        blending.compute_family_means(pivoted, ensemble), ensemble
    )
    table = decisions_table(scores.sparkSession, output)
    decisions = blending.with_predicted_label(blended, ensemble)
    return start(decisions, table.write, output, every, LARGE_STATE_SETTINGS)


def start_run_metrics(
    scores: DataFrame,
    labels: DataFrame,
    output: str,
    threshold: float = REPORT_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each run's out-of-fold confusion matrix. `labels` is read once at query start."""
    metrics = (
        scores.where(F.col("split") == VAL)
        .join(materialize(deduplicate_labels(labels)), "sample_id")
        .groupBy(*RUN_KEY)
        .agg(*confusion_counts(F.col("label"), F.col("score"), threshold))
    )
    return start(
        metrics, run_metrics_table(scores.sparkSession, output).upsert, output, every
    )
