"""Average run scores per family, blend the families and threshold the blend into predictions.

Scores are always matched by sample key, never by row position.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.metrics import ROC_AUC, confusion_counts
from sensorlens.functions.statistics import correlation
from sensorlens.functions.values import predicted_label, rounded
from sensorlens.operators.evaluation import evaluate
from sensorlens.operators.frames import create_literal_df
from sensorlens.schema import SAMPLE_KEY, TEST
from sensorlens.session import materialize


@dataclass(frozen=True)
class Family:
    """A group of runs whose scores are averaged, and the weight of that average in the blend."""

    name: str
    runs: tuple[int, ...]
    weight: float


@dataclass(frozen=True)
class Ensemble:
    """The families to blend, and the threshold (`cut`) above which the blend predicts failure."""

    families: tuple[Family, ...]
    cut: float

    @property
    def names(self) -> list[str]:
        return [family.name for family in self.families]

    @property
    def weights(self) -> list[float]:
        return [family.weight for family in self.families]

    @property
    def runs(self) -> list[tuple[str, int]]:
        return [(family.name, run) for family in self.families for run in family.runs]


def run_column_name(family: str, run: int) -> str:
    """Return the name of a run's score column in the output of `pivot_run_scores`."""
    return f"{family}_run_{run}"


def weighted_sum(columns: Sequence[str], weights: Sequence[Column | float]) -> Column:
    """Return the weighted sum of the columns, always adding them in the same order."""
    terms = (
        F.col(column) * weight for column, weight in zip(columns, weights, strict=True)
    )
    return reduce(operator.add, terms)


def filter_ensemble_scores(scores_df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Filter scores to the ensemble's runs and add `slot`, the run's index in `ensemble.runs`."""
    family_col = F.col("family")
    run_col = F.col("run")
    family_filters = [
        (family_col == f.name) & run_col.isin(*f.runs) for f in ensemble.families
    ]
    slot_exprs = [
        F.when((run_col == run) & (family_col == family), slot)
        for slot, (family, run) in enumerate(ensemble.runs)
    ]
    return scores_df.where(reduce(operator.or_, family_filters)).withColumn(
        "slot", F.coalesce(*slot_exprs)
    )


def pivot_run_scores(
    scores_df: DataFrame, ensemble: Ensemble, also: Sequence[Column] = ()
) -> DataFrame:
    """Pivot to one row per sample and one column per ensemble run. Missing scores are null."""
    score_exprs = [
        F.max(F.when(F.col("slot") == slot, F.col("score"))).alias(
            run_column_name(*run)
        )
        for slot, run in enumerate(ensemble.runs)
    ]
    return (
        filter_ensemble_scores(scores_df, ensemble)
        .groupBy(*SAMPLE_KEY)
        .agg(*score_exprs, *also)
    )


def compute_family_means(pivoted_df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Compute each family's mean score (null if any run is missing) and count `missing_runs`."""
    mean_exprs = [
        (
            sum(F.col(run_column_name(f.name, run)) for run in f.runs) / len(f.runs)
        ).alias(f.name)
        for f in ensemble.families
    ]
    missing_count = sum(
        F.isnull(run_column_name(*run)).cast("int") for run in ensemble.runs
    )
    return pivoted_df.select(
        *SAMPLE_KEY, *mean_exprs, missing_count.alias("missing_runs")
    )


def blend_family_means(means_df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Return the family means and their weighted `blend` for samples with no missing runs."""
    blend_expr = rounded(weighted_sum(ensemble.names, ensemble.weights)).alias("blend")
    return means_df.where(F.col("missing_runs") == 0).select(
        *SAMPLE_KEY, *ensemble.names, blend_expr
    )


def blend(scores_df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Compute the family means and `blend` from saved scores for every fully scored sample."""
    return blend_family_means(
        compute_family_means(pivot_run_scores(scores_df, ensemble), ensemble), ensemble
    )


def with_predicted_label(blended_df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Return the test samples, with `label` 1 where the blend is strictly above the threshold."""
    label = predicted_label(F.col("blend"), ensemble.cut)
    return (
        blended_df.where(F.col("split") == TEST)
        .drop("split")
        .withColumn("label", label)
    )


def compare_scorers(
    labelled_df: DataFrame, score_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Compute confusion counts, micro-F1 and AUC for each score column."""
    labelled_df = materialize(
        labelled_df.select("label", *[rounded(c).alias(c) for c in score_cols])
    )
    unpivoted_df = labelled_df.unpivot("label", list(score_cols), "scorer", "score")
    count_exprs = confusion_counts(F.col("label"), F.col("score"), threshold)
    scorers_df = create_literal_df(
        labelled_df.sparkSession, zip(score_cols), "scorer string"
    )
    report_df = scorers_df.join(
        evaluate(unpivoted_df, ["scorer"], [ROC_AUC], count_exprs), "scorer", "left"
    )
    return report_df.fillna(0, ["tp", "fp", "fn", "tn"])


def correlation_matrix(blended_df: DataFrame, families: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each pair of families. Lower values mean blending can gain more."""
    scores_df = blended_df.select(
        *[rounded(family).alias(family) for family in families]
    )
    pair_structs = [
        F.struct(
            F.lit(a).alias("family_a"),
            F.lit(b).alias("family_b"),
            F.count("*").alias("samples"),
            correlation(F.col(min(a, b)), F.col(max(a, b))).alias("correlation"),
        )
        for a in families
        for b in families
    ]
    return scores_df.agg(F.array(*pair_structs).alias("cells")).select(
        F.inline("cells")
    )


def pair_density(
    blended_df: DataFrame, pairs: Sequence[tuple[str, str]], num_bins: int
) -> DataFrame:
    """Compute a 2D score histogram per family pair, as a compact alternative to a scatter plot."""

    def score_bin(family: str) -> Column:
        return F.least(F.floor(rounded(family) * num_bins), F.lit(num_bins - 1)).cast(
            "int"
        )

    families = dict.fromkeys(family for pair in pairs for family in pair)
    binned_df = blended_df.select(
        *[score_bin(family).alias(family) for family in families]
    )
    pair_structs = [
        F.struct(
            F.lit(x).alias("family_x"),
            F.lit(y).alias("family_y"),
            F.col(x).alias("bin_x"),
            F.col(y).alias("bin_y"),
        )
        for x, y in pairs
    ]
    return (
        binned_df.select(F.inline(F.array(*pair_structs)))
        .groupBy("family_x", "family_y", "bin_x", "bin_y")
        .agg(F.count("*").alias("samples"))
    )
