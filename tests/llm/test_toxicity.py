"""Test maximal-scoring segments against brute force, and the toxicity model on held-out texts."""

import random
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorlens.llm.toxicity import ToxicitySettings, fit_toxicity, maximal_segments
from tests.llm.texts import create_docs_df, generate_text, generate_words

# Made-up insults.
INSULTS = ["grubnik", "zorble", "Flârp"]


def brute_force_segments(scores, start, end):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    candidates = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    best = max(
        candidates, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=None
    )
    if best is None or sum(scores[best[0] : best[1]]) <= 0:
        return []
    left = brute_force_segments(scores, start, best[0])
    right = brute_force_segments(scores, best[1], end)
    return [*left, (best[0], best[1] - 1), *right]


@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[a], positive_indices[b]) for a, b in segments
    ] == brute_force_segments(scores, 0, len(scores))


def make_text(doc_id):
    words = generate_words(doc_id, 60)
    rng = random.Random(doc_id)
    if doc_id % 5 == 0:
        for i in rng.sample(range(len(words)), 4):
            words[i] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return create_docs_df(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)])


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    return fit_toxicity(
        docs, create_labels_df(spark, [*labels, (0, 1), (1, 1), (2, None), (None, 1)])
    )


def test_classifies_held_out_texts(model, docs):
    for row in model.score(docs.where("doc_id >= 300")).collect():
        assert row.score > 0.8 if row.doc_id % 5 == 0 else row.score < 0.1


def test_locates_each_toxic_passage_in_long_text(spark, model):
    passages = ["Grubnik ta zorble", "FLÂRP, re grubnik"]
    text = " ".join(
        [
            generate_text(1, 5000),
            passages[0],
            generate_text(2, 5000),
            passages[1],
            generate_text(3, 5000),
        ]
    )
    row = model.score(create_docs_df(spark, [(1, text)])).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score > 0.5 and all(passage.p < 0.05 for passage in row.passages)


def test_same_passage_is_less_significant_in_longer_text(spark, model):
    texts = [(size, f"{generate_text(0, size)} zorble zorble") for size in (10, 1000)]
    short, long = model.score(create_docs_df(spark, texts)).orderBy("doc_id").collect()
    assert short.passages[0].log_odds == long.passages[0].log_odds
    assert short.passages[0].p < long.passages[0].p and short.score > long.score


def test_texts_without_evidence_get_same_low_score(model, odd_docs):
    [(score,)] = model.score(odd_docs).select("score").distinct().collect()
    assert 0 < score < 0.1


def test_learns_shared_stem_but_not_repeated_word_from_few_texts(spark):
    # Made-up words: an insult with a unique suffix each time, and a harmless repeated word.
    texts = {doc_id: make_text(doc_id) for doc_id in range(300)}
    for doc_id in (0, 5, 10):
        texts[doc_id] += "".join(
            f" skrunk{doc_id}{suffix} lalala" for suffix in "aeiou"
        )
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts]
    )
    model = fit_toxicity(create_docs_df(spark, texts.items()), labels_df)
    test_docs = [
        (1, f"{generate_text(1, 40)} skrunkish skrunker"),
        (2, f"{generate_text(1, 40)} lalala lalala"),
    ]
    varied, repeated = (
        model.score(create_docs_df(spark, test_docs)).orderBy("doc_id").collect()
    )
    assert varied.score > 0.5 and repeated.score < 0.1


def test_max_labelled_limits_training_sample(spark, docs):
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )
    assert (
        len(
            fit_toxicity(
                docs, labels_df, ToxicitySettings(max_labelled=3)
            ).lexicon.tokens
        )
        == 0
    )


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (0, 0, 0.1), (1, 0.9, 1)]
)
def test_score_is_constant_when_a_class_is_missing(spark, docs, label, low, high):
    model = fit_toxicity(
        docs, create_labels_df(spark, [(doc_id, label) for doc_id in range(50)])
    )
    [(score,)] = model.score(docs).select("score").distinct().collect()
    assert low <= score <= high
