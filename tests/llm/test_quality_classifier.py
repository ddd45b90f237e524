"""Tests for positive-unlabelled (PU) learning: prior estimation, risk minimisation and held-out accuracy."""

import numpy as np
import pytest

from sensorlens.llm.logistic import sigmoid
from sensorlens.llm.quality_classifier import (
    estimate_prior,
    fit_quality,
    minimise_risk,
    score_quality,
    with_profiles,
)
from tests.llm.texts import create_docs_df, generate_words

# Three feature profiles: high-quality texts only, a mixture, and low-quality texts only.
DESIGN_MATRIX = np.array([[1.0, 0, 0], [1, 1, 0], [1, 1, 1]])
GOOD = np.array([0.8, 0.2, 0])
BAD = np.array([0, 0.5, 0.5])


@pytest.mark.parametrize("prior", [0.2, 0.6, 0.9])
def test_recovers_class_prior_and_optimal_predictions(prior):
    corpus_distribution = prior * GOOD + (1 - prior) * BAD
    trusted_counts = GOOD * 1e5
    corpus_counts = corpus_distribution * 1e6
    assert estimate_prior(
        DESIGN_MATRIX, trusted_counts, corpus_counts
    ) == pytest.approx(prior)
    scores = sigmoid(
        DESIGN_MATRIX
        @ minimise_risk(DESIGN_MATRIX, trusted_counts, corpus_counts, prior)
    )
    assert scores == pytest.approx(
        np.rint(prior * GOOD / corpus_distribution), abs=0.02
    )


def test_risk_stays_non_negative_with_overestimated_prior():
    corpus_distribution = 0.5 * GOOD + 0.5 * BAD
    margins = DESIGN_MATRIX @ minimise_risk(
        DESIGN_MATRIX, GOOD * 1e5, corpus_distribution * 1e6, prior=0.7
    )
    assert (corpus_distribution - 0.7 * GOOD) @ sigmoid(margins) == pytest.approx(
        0, abs=0.01
    )


def make_text(doc_id):
    """Generate a document's text. Three in every ten IDs get low-quality text, each with a different defect."""
    words = generate_words(doc_id, 40 + doc_id % 90)
    corrupted_texts = {
        0: " | ".join(words),
        1: " ".join(words).upper(),
        2: " ".join(words[:8] * 9),
    }
    return corrupted_texts.get(doc_id % 10, " ".join(words))


@pytest.fixture(scope="module")
def docs(spark):
    return create_docs_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(1000)]
    )


@pytest.fixture(scope="module")
def trusted(spark):
    trusted_ids = [doc_id for doc_id in range(300) if doc_id % 10 > 2]
    return spark.createDataFrame(
        [(doc_id,) for doc_id in [*trusted_ids, 3, None, 5000]], "doc_id long"
    )


def test_detects_low_quality_texts_without_negative_labels(docs, trusted):
    assert fit_quality(with_profiles(docs), trusted).prior == pytest.approx(
        0.7, abs=0.03
    )
    for row in score_quality(docs, trusted).where("doc_id >= 300").collect():
        assert (row.score > 0.7) == (row.doc_id % 10 > 2)


def test_scores_are_neutral_without_trusted_texts(odd_docs, trusted):
    scores = [row.score for row in score_quality(odd_docs, trusted.limit(0)).collect()]
    assert scores == [0.5] * odd_docs.count()
