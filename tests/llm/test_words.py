"""Compare the vectorized tokenization and text metric kernels with pure Python references."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlens.llm.corpus import iter_batch_slices
from sensorlens.llm.measures import LazyMeasures
from sensorlens.llm.words import RollingHash, TokenizedTexts
from tests.llm.texts import split_words

TEXT_FRAGMENTS = [*"aBé😀\x00  \n\r #", "7.", "long" * 3, "x" * 33]
TEXT_LISTS = st.lists(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "a b c d e "]), max_size=40).map(
        "".join
    ),
    min_size=1,
)


@given(TEXT_LISTS)
@settings(deadline=None)
def test_words_are_tokenized_and_hashed_by_content(texts):
    words = TokenizedTexts.split(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.spellings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(expected)) == len(set(hashes)) == len(set(zip(expected, hashes)))
    starts = [
        match.start() for text in texts for match in re.finditer(r"[^ \t-\r]+", text)
    ]
    assert words.code_points_before(words.starts, words.owners()).tolist() == starts


@given(st.lists(st.sampled_from("ab"), min_size=6, max_size=60), st.integers(1, 6))
@settings(deadline=None)
def test_rolling_hashes_match_iff_ngrams_are_equal(letters, width):
    starts = np.arange(len(letters) - width + 1)
    hashes = RollingHash(
        TokenizedTexts.split(pa.array([" ".join(letters)])).hashes()
    ).of(starts, width)
    ngrams = [tuple(letters[start : start + width]) for start in starts]
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def reference_text_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": text.count("#"),
        "n_punctuation": text.count("."),
        "n_digits": text.count("7"),
        "n_capitals": text.count("B"),
        "n_letters": sum(char.isalpha() or not char.isascii() for char in text),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_echo_words": sum(a == b for a, b in pairwise(words)),
    }


@given(TEXT_LISTS)
@settings(deadline=None)
def test_text_metrics_match_reference(texts):
    metrics = LazyMeasures(pa.array(texts))
    for i, text in enumerate(texts):
        expected = reference_text_metrics(text)
        assert {name: metrics[name][i] for name in expected} == expected


def test_batch_slices_cover_all_texts_and_split_after_oversized_text():
    texts = pa.array(["aaaa", "", "bbbb", "c" * 53, "dd", ""])
    assert list(iter_batch_slices(texts, 10)) == [slice(0, 4), slice(4, 6)]
    assert list(iter_batch_slices(texts[:0], 10)) == []
