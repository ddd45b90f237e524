"""Tests for substring deduplication against a brute-force index of all word windows."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from sensorlens.llm import substring_dedup
from sensorlens.llm.substring_dedup import WindowSettings, remove_repeated_passages
from sensorlens.llm.words import TokenizedTexts
from tests.llm.texts import EDGE_CASE_DOCS, create_docs_df, generate_text, split_words


def assert_equals_brute_force(spark, docs, settings):
    def extract_windows(text):
        words = split_words(text)
        return [
            tuple(words[i : i + settings.width])
            for i in range(len(words) - settings.width + 1)
        ]

    def get_rank(doc_id):
        return math.inf if doc_id is None else doc_id

    min_rank_by_window = {}
    for doc_id, text in sorted(docs, key=lambda doc: -get_rank(doc[0])):
        min_rank_by_window |= dict.fromkeys(extract_windows(text), get_rank(doc_id))
    rows = remove_repeated_passages(create_docs_df(spark, docs), settings).collect()
    assert len(rows) == len(docs)
    for row in rows:
        doc_windows = enumerate(extract_windows(row.text))
        starts = [
            start
            for start, window in doc_windows
            if min_rank_by_window[window] < get_rank(row.doc_id)
        ]
        removed = {
            start + offset for start in starts for offset in range(settings.width)
        }
        words = split_words(row.text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_words(row.kept_text) == [
            w for i, w in enumerate(words) if i not in removed
        ]
        assert removed or row.kept_text == (row.text or "")
    return rows


@pytest.mark.parametrize(
    "windows",
    [
        WindowSettings(7, 2),
        WindowSettings(6, 6),
        WindowSettings(1, 1),
        WindowSettings(9, 1, bucket_bytes=50),
    ],
)
def test_matches_brute_force_on_small_vocabulary_texts(spark, windows):
    rng = random.Random(1)

    def make_random_text():
        words = rng.choices(["a", "A", "é"], k=rng.randrange(40))
        text = "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        return text[: rng.choice([-1, None])]

    docs = [(rng.randrange(500), make_random_text()) for _ in range(150)]
    assert_equals_brute_force(spark, docs, windows)


def test_deduplicates_edge_case_rows(spark):
    rows = assert_equals_brute_force(spark, EDGE_CASE_DOCS, WindowSettings())
    assert {(row.doc_id, row.n_removed) for row in rows if row.n_removed} == {
        (9, 80),
        (None, 70),
    }


def test_common_passage_is_retained_only_in_first_document(spark):
    passages = {n: generate_text(0, 50 if n % 4 else 49) for n in range(1, 1500)}
    docs = [
        (n, f"w{n} {passage} z{n} {generate_text(n, 30)}")
        for n, passage in passages.items()
    ]
    rows = assert_equals_brute_force(spark, docs[::-1], WindowSettings())
    assert all(
        row.n_removed == (50 if row.doc_id % 4 and row.doc_id > 1 else 0)
        for row in rows
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs = create_docs_df(spark, [(1, "b c d"), (2, " a\n\nb  c\td\ne\r\nf b c d")])
    kept_text = (
        remove_repeated_passages(docs, WindowSettings(3, 1))
        .where("doc_id = 2")
        .first()
        .kept_text
    )
    assert kept_text == " a\n\ne\r\nf "


def test_frequent_ngrams_do_not_skew_buckets_and_shuffle_volume_is_bounded(spark):
    texts = [
        f"{generate_text(n, 150)} {generate_text(0, 14)} {generate_text(-n - 9000, 150)}"
        for n in range(1, 1500)
    ]
    frequent_ngrams = substring_dedup.find_frequent_ngrams(
        create_docs_df(spark, enumerate(texts)), WindowSettings()
    )
    words = TokenizedTexts.split(pa.array(texts))

    def get_max_bucket_size(frequent_slots):
        _, _, sizes, minimisers = substring_dedup.super_kmers(
            words, WindowSettings(), frequent_slots
        )
        assert sizes.sum() < 3.2 * len(words.starts)
        return np.unique(minimisers, return_counts=True)[1].max()

    assert (
        get_max_bucket_size(frequent_ngrams)
        < 100
        < get_max_bucket_size(np.zeros_like(frequent_ngrams))
    )


def test_hash_collisions_are_not_treated_as_duplicates(monkeypatch):
    words = TokenizedTexts.split(pa.array(["a b c", "a b d"]))
    ranks = np.array([1, 2])
    assert substring_dedup.find_repeated_runs(words, ranks, 2, seed=0).tolist() == [
        [3],
        [5],
    ]
    monkeypatch.setattr(
        TokenizedTexts,
        "hashes",
        lambda self, seed: np.zeros(len(self.starts), np.uint64),
    )
    assert substring_dedup.find_repeated_runs(words, ranks, 2, seed=0) is None
