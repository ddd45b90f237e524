"""Invariant checks for training results that apply to any learner and dataset."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from sensorlens.queries import features_sql
from tests.support import pairwise_auc, run_sql


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, queries: Iterable[Callable]
) -> Iterator:
    """Yield a query result getter for a fixture. Boosting mostly waits, so run three at a time."""

    def run_query(query: Callable) -> pd.DataFrame:
        return query(spark, data_dir).toPandas()

    pool = ThreadPoolExecutor(3)
    futures = {query: pool.submit(run_query, query) for query in queries}
    yield lambda query: (
        futures[query].result() if query in futures else run_query(query)
    )
    pool.shutdown(cancel_futures=True)


def load_expected_samples(data_dir: str) -> pd.DataFrame:
    """Load labelled train samples and test samples, mapping "train" to "val" to match the scores."""
    samples = run_sql(features_sql.FEATURE_TABLES, data_dir).to_pandas()
    return samples[["split", "sample_id", "label"]].replace({"split": {"train": "val"}})


def validate_scores_and_get_auc(
    scores: pd.DataFrame, samples: pd.DataFrame, num_folds: int
) -> float:
    """Check for one valid score per sample and stratified folds, then return the out-of-fold AUC."""
    scored = scores.merge(samples, on=["split", "sample_id"], validate="one_to_one")
    assert len(scored) == len(scores) == len(samples)
    assert scored.score.between(0, 1).all()
    assert scored.fold.isna().equals(scored.split == "test")
    held_out = scored[scored.split == "val"]
    for _, label_rows in held_out.groupby("label"):
        fold_sizes = np.bincount(label_rows.fold.astype(int), minlength=num_folds)
        assert len(fold_sizes) == num_folds and np.ptp(fold_sizes) <= 1
    return pairwise_auc(held_out.label, held_out.score)


def running_best_rounds(values: pd.Series) -> np.ndarray:
    """For each boosting round, return the earliest round with the highest value so far."""
    return np.array(
        [np.argmax(values.to_numpy()[:end]) + 1 for end in range(1, len(values) + 1)]
    )


def assert_early_stopping(
    curve: pd.DataFrame, metrics: list[str], patience: int
) -> None:
    """Assert each fold stops once any metric exhausts `patience`, keeping that metric's best round."""
    for _, fold in curve.sort_values("round").groupby("fold"):
        rounds = fold["round"].to_numpy()
        assert rounds.tolist() == list(range(1, len(fold) + 1))
        rounds_since_best = np.max(
            [rounds - running_best_rounds(fold[metric]) for metric in metrics], axis=0
        )
        assert (
            rounds_since_best[-1] == patience
            and rounds_since_best[:-1].max() < patience
        )
        assert rounds[fold.kept].tolist() == [len(fold) - patience]
