"""Test how training data is partitioned for MLlib classifiers."""

from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer

from sensorlens.learning.classifiers import Classifier, fit_folds
from sensorlens.operators.folds import FoldSpec


def test_classifier_receives_full_training_set_in_few_partitions(spark):
    fit_calls, folds = [], FoldSpec(2)

    class SpyEstimator(Estimator):
        def _fit(self, dataset):
            fit_calls.append((dataset.count(), dataset.rdd.getNumPartitions()))
            return SQLTransformer(statement="SELECT * FROM __THIS__")

    columns = "id AS sample_id", "id % 7 AS x", "int(id % 3 = 0) AS label"
    train_df = spark.range(500_000).selectExpr(*columns, f"id % 2 AS {folds.column}")
    fit_folds(train_df, ["x"], Classifier(SpyEstimator), folds, 500_000)
    assert fit_calls == [(250_000, 12)] * 2
