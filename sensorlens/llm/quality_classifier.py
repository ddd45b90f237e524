"""Score text quality with a classifier trained only on trusted (positive) and unlabelled texts.

The model minimises the non-negative positive-unlabelled (PU) risk (Kiryo et al., 2017). The class
prior, the fraction of good texts in the corpus, comes from best-bin estimation (Garg et al., 2021).

Each text is represented by a profile: the bin index of each ratio feature. Spark counts trusted
and total texts per profile. These counts give the exact risk over the whole corpus, and there are
at most 5^8 profiles regardless of corpus size, so no documents are sampled or collected.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.corpus import with_kernel_columns
from sensorlens.llm.logistic import fit_logistic, sigmoid
from sensorlens.llm.measures import LazyMeasures
from sensorlens.session import materialize

# The (numerator, denominator) measures of each ratio.
RATIO_FEATURES = (
    ("n_symbols", "n_words"),
    ("n_punctuation", "n_words"),
    ("n_capitals", "n_letters"),
    ("n_digits", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_lines", "n_words"),
)
# A ratio's bin index is the number of these thresholds that it exceeds.
RATIO_THRESHOLDS = (0.03, 0.1, 0.3, 0.6)

_ADAM_STEPS = 2000
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Linear model whose logit is `bias` plus one of `weights` per feature, selected by bin."""

    prior: float
    bias: float
    weights: list[list[float]]

    def score(self, profile: Column) -> Column:
        """Return the model's confidence, from 0 to 1, that a text with this profile is good."""
        terms = (
            F.lit(bin_weights)[profile[i]] for i, bin_weights in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.bias))))


def _compute_profiles(texts: pa.Array) -> dict[str, list]:
    measures = LazyMeasures(texts)
    ratios = [
        measures[numer] / np.maximum(measures[denom], 1)
        for numer, denom in RATIO_FEATURES
    ]
    return {
        "profile": np.searchsorted(RATIO_THRESHOLDS, np.column_stack(ratios)).tolist()
    }


def with_profiles(docs: DataFrame) -> DataFrame:
    """Add a `profile` column of binned ratios. All ratios are 0 for a null or empty text."""
    return with_kernel_columns(docs, _compute_profiles, "profile array<int>")


def _build_design_matrix(profiles: np.ndarray) -> np.ndarray:
    """Build an intercept column plus indicators for each ratio exceeding each threshold."""
    exceeds = profiles[:, :, None] > np.arange(len(RATIO_THRESHOLDS))
    return np.column_stack([np.ones(len(profiles)), exceeds.reshape(len(profiles), -1)])


def estimate_prior(design: np.ndarray, trusted: np.ndarray, texts: np.ndarray) -> float:
    """Estimate the class prior from the trusted and total text counts per row of `design`.

    In regions with only good texts, the corpus density is `prior` times the trusted density.
    Profiles are ranked by how typical they are of trusted texts, and the ratio is evaluated at the
    cutoff that minimises its upper confidence bound.
    """
    order = np.argsort(-design @ fit_logistic(design, trusted, texts), kind="stable")
    trusted_cdf, corpus_cdf = (
        np.cumsum(counts[order]) / counts.sum() for counts in (trusted, texts)
    )
    trusted_cdf = np.maximum(trusted_cdf, 1e-12)
    # Dvoretzky-Kiefer-Wolfowitz bands for both empirical CDFs, at 90% joint confidence.
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum())) for counts in (trusted, texts)
    )
    best_cutoff = np.argmin((corpus_cdf + error_bound) / trusted_cdf)
    return min(1.0, float(corpus_cdf[best_cutoff] / trusted_cdf[best_cutoff]))


def _minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], n_weights: int
) -> np.ndarray:
    """Run Adam from all-zero weights, with a learning rate that decays linearly to zero."""
    weights, moment1, moment2 = np.zeros((3, n_weights))
    for step in range(1, _ADAM_STEPS + 1):
        gradient = gradient_fn(weights)
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _ADAM_STEPS) * direction
    return weights


def minimise_risk(
    design: np.ndarray, trusted: np.ndarray, texts: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk.

    Uses the sigmoid loss, a smooth surrogate for the 0-1 loss. Because it is bounded, a profile
    that is missing from the trusted texts by chance has limited influence.
    """
    pos_mass = prior * trusted / trusted.sum()
    # The corpus distribution minus the positive class. Sampling noise can push it below zero.
    neg_mass = texts / texts.sum() - pos_mass
    l2_penalty = np.append(0, np.full(design.shape[1] - 1, 0.3 / trusted.sum()))

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        scores = sigmoid(design @ weights)
        # A negative-class risk below zero can only be overfitting, so step to increase it instead.
        logit_grads = (
            (-neg_mass if neg_mass @ scores < 0 else neg_mass - pos_mass)
            * scores
            * (1 - scores)
        )
        return logit_grads @ design + l2_penalty * weights

    return _minimise_with_adam(compute_gradient, design.shape[1])


def fit_quality(
    profiled: DataFrame, trusted: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a model on all rows of `profiled`, using the `doc_id`s in `trusted` as positives.

    The prior is estimated if not given. Null, unknown and duplicate ids in `trusted` are ignored.
    If there are no trusted texts, the returned model scores every text 0.5.
    """
    trusted_ids = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    profile_counts = (
        profiled.select("doc_id", "profile")
        .join(trusted_ids, "doc_id", "left")
        .groupBy("profile")
        .agg(F.count("trusted"), F.count("*"))
        .collect()
    )
    if not any(n_trusted for _, n_trusted, _ in profile_counts):
        return QualityModel(0.5, 0.0, [])
    profiles, n_trusted, n_texts = map(np.array, zip(*sorted(profile_counts)))
    design = _build_design_matrix(profiles)
    if prior is None:
        prior = estimate_prior(design, n_trusted, n_texts)
    weights = minimise_risk(design, n_trusted, n_texts, prior)
    bin_weights = np.pad(
        weights[1:].reshape(len(RATIO_FEATURES), -1), [(0, 0), (1, 0)]
    ).cumsum(axis=1)
    return QualityModel(prior, float(weights[0]), bin_weights.tolist())


def score_quality(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> DataFrame:
    """Fit a model and return `doc_id` and `score` for every row, scanning the texts once.

    A row's score depends only on its text. Duplicate rows all count in training and are all scored.
    """
    profiled = materialize(with_profiles(docs).select("doc_id", "profile"))
    model = fit_quality(profiled, trusted, prior)
    return profiled.select("doc_id", model.score(F.col("profile")).alias("score"))
