"""Binary classification metrics that compare a score with a 0/1 label."""

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlens.functions.values import predicted_label

# Probabilities are clipped to this lower bound before taking a logarithm.
MIN_PROBABILITY = 1e-15


@dataclass(frozen=True)
class Metric:
    """A named evaluation metric and its optimization direction.

    `rule` builds an aggregate expression from the label and score columns. Only ROC AUC has no
    rule, because it needs sorted scores; it is computed in `operators.evaluation`.

    `from_counts` optionally computes the same value from the distinct scores, in ascending order,
    and the counts of negative (`sound`) and positive (`failed`) samples at each score. This saves
    boosting an extra pass over the data.
    """

    name: str
    rule: Callable[[Column, Column], Column] | None = field(repr=False)
    higher_is_better: bool
    from_counts: Callable[..., float] | None = field(default=None, repr=False)

    def definition(self) -> str:
        """Return the expression as text. Unlike the name, it shows parameters like a threshold."""
        return str(self.rule and self.rule(F.col("label"), F.col("score")))


def micro_f1(threshold: float, name: str = "micro_f1") -> Metric:
    """Build the micro-averaged F1 metric over both classes, which equals accuracy."""

    def rule(label: Column, score: Column) -> Column:
        return F.avg((predicted_label(score, threshold) == label).cast("int"))

    def from_counts(scores: np.ndarray, sound: np.ndarray, failed: np.ndarray) -> float:
        return float(
            np.where(scores > threshold, failed, sound).sum()
            / (sound.sum() + failed.sum())
        )

    return Metric(name, rule, True, from_counts)


def negate_metric(metric: Metric, name: str) -> Metric:
    """Negate the metric and reverse its optimization direction, turning a gain into a loss."""

    def negate(func: Callable | None) -> Callable | None:
        return func and (lambda *args: -func(*args))

    rule = negate(metric.rule)
    from_counts = negate(metric.from_counts)
    return Metric(name, rule, not metric.higher_is_better, from_counts)


def _roc_auc_from_counts(
    scores: np.ndarray, sound: np.ndarray, failed: np.ndarray
) -> float:
    u_statistic = np.sum(failed * (sound.cumsum() - sound / 2))
    return float(u_statistic / (failed.sum() * sound.sum() or math.nan))


def true_label_probability(label: Column, score: Column) -> Column:
    """Return the predicted probability of the true label, at least `MIN_PROBABILITY`."""
    return F.greatest(
        F.when(label == 1, score).otherwise(1 - score), F.lit(MIN_PROBABILITY)
    )


def confusion_counts(label: Column, score: Column, threshold: float) -> list[Column]:
    """Return the `tp`, `fp`, `fn`, `tn` and `micro_f1` aggregates at the given threshold."""
    predicted_positive = score > threshold
    actual_positive = label == 1
    return [
        F.count_if(predicted_positive & actual_positive).alias("tp"),
        F.count_if(predicted_positive & ~actual_positive).alias("fp"),
        F.count_if(~predicted_positive & actual_positive).alias("fn"),
        F.count_if(~predicted_positive & ~actual_positive).alias("tn"),
        micro_f1(threshold).rule(label, score).alias("micro_f1"),
    ]


ROC_AUC = Metric("auc", None, higher_is_better=True, from_counts=_roc_auc_from_counts)
LOG_LOSS = Metric(
    "log_loss",
    lambda label, score: F.avg(-F.log(true_label_probability(label, score))),
    higher_is_better=False,
)
BRIER = Metric(
    "brier", lambda label, score: F.avg((score - label) ** 2), higher_is_better=False
)
