"""Detect toxic passages as maximal-scoring segments of token log-odds, and score texts by them.

A token's score is the log ratio of its frequencies in toxic and clean texts, both smoothed by a
Dirichlet prior. Neutral tokens score slightly below zero, so only segments dense in toxic tokens
reach a high total. The Ruzzo-Tompa algorithm finds all such segments in linear time. Word stems
are also scored, to cover inflections that are too rare to estimate individually.

In a clean text of n tokens, about K * n * exp(-lambda * s) segments score above s, so the maximum
follows an extreme value distribution (Karlin-Altschul). This gives each passage a p-value adjusted
for text length. A text's evidence is the sum of the negative log E-values of its significant
passages, which logistic regression converts to a probability.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.corpus import BATCH_BYTES, with_kernel_columns, map_texts
from sensorlens.llm.logistic import fit_logistic
from sensorlens.llm.words import (
    TokenizedTexts,
    row_change_mask,
    hash_slices,
    build_list_array,
    sizes_to_offsets,
    build_struct_array,
)
from sensorlens.session import materialize

# Scores are integer multiples of this unit, so that sums do not depend on how texts are batched.
_FIXED_POINT_UNIT = 1e-6
_FOLDS = (0, 1, 2, 3)
_STEM_BYTES = (4, 6)
_COUNT_COLUMNS = (
    "toxic_uses",
    "clean_uses",
    "toxic_mentions",
    "clean_mentions",
    "toxic_texts",
)
_SEGMENTS_SCHEMA = (
    "n_tokens long, passages array<struct<start: long, end: long, log_odds: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for training the toxicity model.

    Attributes:
        max_labelled: Maximum number of labelled training documents, sampled by id hash.
        prior_uses: Dirichlet prior, as a per-token pseudocount spread evenly over all text.
        min_g: Minimum G statistic for a token seen in multiple toxic texts to count as toxic.
            It is computed over mentions: the distinct words in a text that equal the token or have
            it as their stem. Repeating one word adds no evidence, but variants of a stem do.
        min_log_odds: Minimum log-odds of such a token. All other tokens share one pooled score.
        lexicon_size: Model size, as the maximum number of individually scored tokens.
        significance: Maximum p-value of a reported passage.
    """

    max_labelled: int = 100_000
    prior_uses: float = 2.0
    min_g: float = 15.1
    min_log_odds: float = 2.5
    lexicon_size: int = 100_000
    significance: float = 0.05


def _hash_tokens(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all whole words and their stems, and the word index of each hash."""
    word_indices = [np.arange(len(words.starts))]
    hashes = [words.hashes()]
    for size in _STEM_BYTES:
        word_indices.append(np.flatnonzero(words.ends - words.starts >= size))
        starts = words.starts[word_indices[-1]]
        hashes.append(hash_slices(words.data, starts, starts + size, seed=size))
    return np.concatenate(hashes).view(np.int64), np.concatenate(word_indices)


class _Segment(NamedTuple):
    first: int
    last: int
    low: int
    high: int
    # Index of the nearest preceding segment that starts at a lower cumulative score.
    lower: int


def maximal_segments(
    totals_before: Sequence[int], totals_after: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the first and last positive-token index of each maximal-scoring segment in a text.

    The arguments are the cumulative sums of all scores before and after each positive token.
    """
    segments: list[_Segment] = []
    for last, (low, high) in enumerate(zip(totals_before, totals_after)):
        first, lower = last, len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].low >= low:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].high >= high:
                break
            previous = segments[lower]
            del segments[lower:]
            first = previous.first
            low = previous.low
            lower = previous.lower
        segments.append(_Segment(first, last, low, high, lower))
    return [(segment.first, segment.last) for segment in segments]


@dataclass(frozen=True)
class Lexicon:
    """Token hashes and their log-odds, plus a final log-odds entry for out-of-vocabulary tokens."""

    tokens: np.ndarray
    log_odds: np.ndarray

    def segments(self, texts: pa.Array) -> dict:
        """Return the token count and maximal-scoring segments of each text."""
        words = TokenizedTexts.folded(texts)
        weights = np.rint(self.log_odds / _FIXED_POINT_UNIT).astype(np.int64)
        tokens, word_indices = _hash_tokens(words)
        token_ids = pc.index_in(tokens, pa.array(self.tokens, pa.int64()))
        # Give each word the score of its most toxic token.
        scores = np.full(len(words.starts), weights[-1])
        np.maximum.at(
            scores,
            word_indices[token_ids.is_valid()],
            weights[token_ids.drop_null().to_numpy()],
        )
        prefix_sums = sizes_to_offsets(scores)
        hits = np.flatnonzero(scores > 0)
        text_indices = np.searchsorted(words.offsets, hits, "right") - 1
        totals_before = prefix_sums[hits].tolist()
        totals_after = prefix_sums[hits + 1].tolist()
        spans = [
            (start + first, start + last)
            for start, end in pairwise(
                [*np.flatnonzero(row_change_mask(text_indices)).tolist(), len(hits)]
            )
            for first, last in maximal_segments(
                totals_before[start:end], totals_after[start:end]
            )
        ]
        first, last = np.array(spans, np.int64).reshape(-1, 2).T
        text_indices, first, last = text_indices[first], hits[first], hits[last]
        passages = build_struct_array(
            start=words.code_points_before(words.starts[first], text_indices),
            end=words.code_points_before(words.ends[last], text_indices),
            log_odds=(prefix_sums[last + 1] - prefix_sums[first]) * _FIXED_POINT_UNIT,
        )
        return {
            "n_tokens": words.counts,
            "passages": build_list_array(text_indices, len(texts), passages),
        }


@dataclass(frozen=True)
class NullDistribution:
    """Per-token rate of clean-text segments scoring above `level`, and its exponential decay."""

    rate: float
    level: float
    decay: float

    def weigh(self, segmented: DataFrame, significance: float) -> DataFrame:
        """Compute passage p-values, keep the significant passages and add their total `evidence`."""

        def neg_log_evalue(passage: Column) -> Column:
            excess = passage.log_odds - self.level
            return self.decay * excess - F.log(self.rate * F.col("n_tokens"))

        with_p_values = F.transform(
            "passages",
            lambda passage: passage.withField(
                "p", -F.expm1(-F.exp(-neg_log_evalue(passage)))
            ),
        )
        evidence = F.aggregate(
            "passages", F.lit(0.0), lambda acc, x: acc + neg_log_evalue(x)
        )
        significant = F.filter(with_p_values, lambda passage: passage.p <= significance)
        return segmented.withColumn("passages", significant).withColumn(
            "evidence", F.greatest(evidence, F.lit(0.0))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with its calibration: the log-odds of a text are linear in log(1 + evidence)."""

    lexicon: Lexicon
    law: NullDistribution
    significance: float
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, `evidence`, `n_tokens` and the significant `passages` of each text.

        Each passage has code point offsets `start` and `end` (exclusive), `log_odds` and a
        p-value `p`. A row's score depends only on its own text. Null or empty texts get the same
        score as any other text with zero evidence.
        """
        segmented = with_kernel_columns(docs, self.lexicon.segments, _SEGMENTS_SCHEMA)
        with_evidence = self.law.weigh(segmented, self.significance)
        margin = self.intercept + self.slope * F.log1p("evidence")
        return with_evidence.withColumn("score", 1 / (1 + F.exp(-margin)))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    sampled_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where(F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    return (
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
        # Assign duplicate texts to the same fold to prevent leakage between folds.
        .select(
            "text",
            (F.col("label") == 1).alias("toxic"),
            F.pmod(F.xxhash64("text"), len(_FOLDS)).alias("fold"),
        )
    )


def _tally(texts: pa.Array, toxic: pa.Array, folds: pa.Array) -> dict:
    """Count each token's occurrences, mentions and texts by fold and class.

    The row with a null token holds the totals.
    """
    words = TokenizedTexts.folded(texts)
    hashes, word_indices = _hash_tokens(words)
    encoded = pc.dictionary_encode(hashes)
    vocab_size = len(encoded.dictionary)
    pair_keys = words.owners()[word_indices] * vocab_size + encoded.indices.to_numpy()
    pair_keys, first_indices, inverse_indices, occurrences = np.unique_all(pair_keys)
    # Whole words precede stems in the token array, so a word's index is also its token's index.
    is_first_occurrence = np.bincount(first_indices, minlength=len(word_indices))[
        word_indices
    ]
    mentions = np.bincount(inverse_indices, is_first_occurrence)
    text_indices, tokens = np.divmod(pair_keys, max(vocab_size, 1))
    toxic = np.asarray(toxic)[text_indices]
    folds = np.asarray(folds)[text_indices]
    counts = {}
    for fold in _FOLDS:
        for label, label_mask in (("toxic", toxic), ("clean", ~toxic)):
            rows = np.flatnonzero(label_mask & (folds == fold))
            counts[f"{label}_uses_{fold}"] = np.bincount(
                tokens[rows], occurrences[rows], vocab_size
            )
            counts[f"{label}_mentions_{fold}"] = np.bincount(
                tokens[rows], mentions[rows], vocab_size
            )
            counts[f"{label}_texts_{fold}"] = np.bincount(
                tokens[rows], minlength=vocab_size
            )
    return {
        "token": pa.concat_arrays([encoded.dictionary, pa.nulls(1, pa.int64())]),
        **{
            name: np.append(values, values.sum()).astype(np.int64)
            for name, values in counts.items()
        },
    }


def _aggregate_token_counts(sample: DataFrame) -> DataFrame:
    count_columns = [f"{column}_{fold}" for column in _COUNT_COLUMNS for fold in _FOLDS]
    schema = ", ".join(f"{name} long" for name in ["token", *count_columns])
    n_toxic_texts = sum(F.col(f"toxic_texts_{fold}") for fold in _FOLDS)
    return (
        map_texts(
            sample,
            _tally,
            schema,
            sample.toxic,
            sample.fold,
            batch_bytes=4 * BATCH_BYTES,
        )
        .groupBy("token")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .where(F.col("token").isNull() | (n_toxic_texts > 1))
    )


def _fit_lexicon(
    counts: DataFrame, folds: Collection[int], settings: ToxicitySettings
) -> Lexicon:
    pooled = [
        sum(F.col(f"{column}_{fold}") for fold in folds).alias(column)
        for column in _COUNT_COLUMNS
    ]
    counts = counts.select("token", *pooled)
    total = counts.where(F.col("token").isNull()).first()
    if total is None or not (total.toxic_uses and total.clean_uses):
        return Lexicon(np.empty(0, np.int64), np.zeros(1))
    prior_rate = settings.prior_uses / (total.toxic_uses + total.clean_uses)

    def smoothed_odds[T: (Column, np.ndarray)](toxic: T, clean: T) -> T:
        return (toxic / total.toxic_uses + prior_rate) / (
            clean / total.clean_uses + prior_rate
        )

    def deviance(column: str) -> Column:
        class_fraction = total[column] / (total.toxic_mentions + total.clean_mentions)
        expected = class_fraction * (counts.toxic_mentions + counts.clean_mentions)
        return F.coalesce(
            2 * counts[column] * F.log(F.try_divide(column, expected)), F.lit(0.0)
        )

    g_statistic = deviance("toxic_mentions") + deviance("clean_mentions")
    meets_min_odds = (
        F.log(smoothed_odds(counts.toxic_uses, counts.clean_uses))
        >= settings.min_log_odds
    )
    selected = (
        counts.where(counts.token.isNotNull() & (counts.toxic_texts > 1))
        .where(meets_min_odds & (g_statistic >= settings.min_g))
        .orderBy(g_statistic.desc(), "token")
        .limit(settings.lexicon_size)
        .toArrow()
    )
    toxic, clean = (
        np.append(selected[column], total[column] - selected[column].to_numpy().sum())
        for column in ("toxic_uses", "clean_uses")
    )
    return Lexicon(selected["token"].to_numpy(), np.log(smoothed_odds(toxic, clean)))


def _find_out_of_fold_segments(
    lexicons: Sequence[Lexicon], texts: pa.Array, folds: pa.Array
) -> dict:
    fold_rows = [np.flatnonzero(np.asarray(folds) == fold) for fold in _FOLDS]
    tables = [
        pa.table(lexicon.segments(texts.take(rows)))
        for lexicon, rows in zip(lexicons, fold_rows)
    ]
    segments = pa.concat_tables(tables).take(np.argsort(np.concatenate(fold_rows)))
    return {name: segments[name].combine_chunks() for name in segments.column_names}


def _fit_null_distribution(clean_docs: DataFrame) -> NullDistribution:
    """Fit an exponential tail to the segment scores above the median.

    Clean texts may have very few segments. Two pseudo-observations at 0 stabilise the median, and
    one at the median plus 1 stabilises the tail.
    """
    n_tokens = clean_docs.agg(F.sum("n_tokens")).first()[0] or 0
    segments = clean_docs.select(F.explode("passages.log_odds").alias("log_odds"))
    histogram = segments.groupBy(F.round("log_odds", 1)).count().collect()
    scores, counts = np.array([(0, 2), *sorted(histogram)], float).T
    median = scores[np.searchsorted(counts.cumsum(), counts.sum() / 2)]
    tail_count = counts[scores > median].sum() + 1
    decay = tail_count / (counts @ np.maximum(scores - median, 0) + 1)
    return NullDistribution(
        float(tail_count / (n_tokens + 1)), float(median), float(decay)
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the documents with an unambiguous 0 or 1 label in `labels` (`doc_id`, `label`).

    Calibration uses out-of-fold scores to reflect how the model behaves on unseen texts. If a
    class is missing, all texts get the same score, which is 0.5 when there are no labels at all.
    """
    sample = _sample_labelled_docs(docs, labels, settings.max_labelled)
    counts = materialize(_aggregate_token_counts(sample))
    fold_lexicons = [
        _fit_lexicon(counts, set(_FOLDS) - {fold}, settings) for fold in _FOLDS
    ]
    segmented = with_kernel_columns(
        sample,
        partial(_find_out_of_fold_segments, fold_lexicons),
        _SEGMENTS_SCHEMA,
        sample.fold,
    )
    segmented = materialize(segmented.select("toxic", "n_tokens", "passages"))
    null_distribution = _fit_null_distribution(segmented.where(~F.col("toxic")))
    histogram = (
        null_distribution.weigh(segmented, settings.significance)
        .groupBy(F.round(F.log1p("evidence"), 2))
        .agg(F.count_if("toxic"), F.count_if(~F.col("toxic")))
        .collect()
    )
    log_evidence, n_toxic, n_clean = np.array(sorted(histogram), float).reshape(-1, 3).T
    coefficients = fit_logistic(
        np.column_stack([np.ones_like(log_evidence), log_evidence]),
        n_toxic,
        n_clean,
        ridge=0.1,
    )
    lexicon = _fit_lexicon(counts, _FOLDS, settings)
    return ToxicityModel(
        lexicon, null_distribution, settings.significance, *coefficients.tolist()
    )
