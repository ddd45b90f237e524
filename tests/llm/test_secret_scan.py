"""Tests for secret patterns against Python regexes, and randomness statistics against their formulas.

All passwords, tokens and keys in this module are fake.
"""

import random
import re
from collections import Counter
from itertools import pairwise
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from sensorlens.llm import randomness
from sensorlens.llm.randomness import ENCODINGS
from sensorlens.llm.secret_scan import (
    RANDOM_KIND,
    find_secrets,
    benjamini_hochberg_cutoff,
    redact_secrets,
)
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_text,
    generate_words,
)
from tests.support import get_physical_plan

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def littered(spark):
    rng = random.Random(4)
    fragments = "token=|Api_Key\":|'|secret|:|=|ſecret=|😀|é|AKIA|0123456789|abcdef|XYZ| |\n".split(
        "|"
    )
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += ["token=token = aaaabbbbccccdddd", "é 0123456789abcdef" * 3000]
    return create_docs_df(spark, [*EDGE_CASE_DOCS, *enumerate(texts)])


def test_pattern_spans_match_reference_regexes(littered):
    kind_counts = Counter()
    for row in find_secrets(littered).collect():
        assert [
            span for span in row.secrets if span.kind != RANDOM_KIND
        ] == reference_spans(row.text)
        kind_counts.update(span.kind for span in row.secrets)
    assert min(kind_counts[kind] for kind, *_ in REFERENCE_PATTERNS) > 5


def test_redaction_replaces_exactly_the_detected_spans(littered):
    spans = {row.text: row.secrets for row in find_secrets(littered).collect()}
    for row in redact_secrets(
        littered.withColumn("original", F.col("text")), "#"
    ).collect():
        expected, cursor = "", 0
        for _, start, end in spans[row.original]:
            expected += row.original[cursor:start] + "#" if start >= cursor else ""
            cursor = max(cursor, end)
        assert row.text == (row.original and expected + row.original[cursor:])


def test_distinguishes_random_keys_from_long_words_and_identifiers(spark):
    rng = random.Random(5)
    keys = [
        "".join(rng.choices(ENCODINGS[encoding], k=length))
        for encoding, length in [
            ("base62", 32),
            ("base64", 40),
            ("base32", 52),
            ("upper_hex", 64),
        ]
        for _ in range(50)
    ]
    ascii_word_lists = [
        [word for word in generate_words(seed, 14) if word.isascii()]
        for seed in range(400)
    ]
    non_secrets = [
        separator.join(words)
        for words in ascii_word_lists
        for separator in ("", "_", "/")
    ]
    non_secrets += ["".join(map(str.title, words)) + "2" for words in ascii_word_lists]
    non_secrets += [ENCODINGS["base62"], "ab12" * 10, "-" * 40, "x" * 40]
    docs = create_docs_df(
        spark,
        enumerate(
            f"{generate_text(1, 5)} {candidate}." for candidate in keys + non_secrets
        ),
    )
    rows = find_secrets(docs).collect()
    flagged = {
        row.doc_id
        for row in rows
        if any(span.kind == RANDOM_KIND for span in row.secrets)
    }
    true_positives = len(flagged & set(range(len(keys))))
    assert true_positives > 0.85 * len(keys) and len(
        flagged
    ) - true_positives <= 0.02 * len(flagged)


def test_statistics_match_formulas_and_are_standardised_for_random_strings(spark):
    rng, alphabet_size, n = random.Random(6), 16, 64
    strings = spark.createDataFrame(
        [(rng.choices(range(alphabet_size), k=n),) for _ in range(1000)], ["s"]
    )
    stat_funcs = randomness.uniformity, randomness.runs, randomness.serial_correlation
    rows = strings.select(
        *[stat_func(strings.s, F.lit(alphabet_size)) for stat_func in stat_funcs], "s"
    ).collect()
    for z_scores in list(zip(*rows))[: len(stat_funcs)]:
        assert (fmean(z_scores), pstdev(z_scores)) == pytest.approx((0, 1), abs=0.12)

    uniformity, runs, serial, symbols = rows[0]
    chi_squared = sum(
        (symbols.count(x) - n / alphabet_size) ** 2 / (n / alphabet_size)
        for x in range(alphabet_size)
    )
    pairs = (chi_squared + n - alphabet_size) * n / (2 * alphabet_size)
    expected_pairs = n * (n - 1) / (2 * alphabet_size)
    assert uniformity == pytest.approx(
        2 * ((pairs + 0.375) ** 0.5 - (expected_pairs + 0.375) ** 0.5)
    )
    transitions = sum((a < 8) != (b < 8) for a, b in pairwise(symbols))
    assert runs == pytest.approx((transitions - (n - 1) / 2) / ((n - 1) / 4) ** 0.5)
    lag_product_sum = sum((a - 7.5) * (b - 7.5) for a, b in pairwise(symbols))
    assert serial == pytest.approx(
        lag_product_sum / pstdev(range(alphabet_size)) ** 2 / (n - 1) ** 0.5
    )


def test_infers_encoding_of_each_alphabet(spark):
    alphabets = spark.createDataFrame(
        list(ENCODINGS.items()), "name string, alphabet string"
    )
    inferred = alphabets.select(
        "name", randomness.infer_encoding(alphabets.alphabet)["name"]
    )
    assert all(expected == actual for expected, actual in inferred.collect())


def test_fdr_cutoff_tightens_with_more_non_secret_strings():
    score_counts = {-100: 1, -70: 2, -50: 5}
    assert benjamini_hochberg_cutoff(score_counts, 0.01) == -50
    assert benjamini_hochberg_cutoff(score_counts | {20: 100}, 0.01) == -70
    assert benjamini_hochberg_cutoff(score_counts | {20: 10**4}, 0.01) == -100
    assert benjamini_hochberg_cutoff(score_counts | {20: 10**6}, 0.01) is None


def test_scan_plan_has_no_python_udfs_or_shuffles(odd_docs):
    for scan in (find_secrets, redact_secrets):
        assert not re.search(
            "Python|Arrow|Pandas|Exchange", get_physical_plan(scan(odd_docs))
        )
