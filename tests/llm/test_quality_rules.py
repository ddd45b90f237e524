"""Tests for the quality rule cascade: rejection reasons, rule ordering and short-circuiting."""

import time

import numpy as np

from sensorlens.llm.quality_rules import (
    RULES,
    TOO_SHORT,
    QualityRule,
    apply_rules,
    order_rules_by_efficiency,
    filter_by_quality_rules,
    plan_cascade,
)
from tests.llm.texts import create_docs_df, generate_text, generate_words

# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repetitive": f"{generate_text(2, 30)} {generate_text(3, 10)} {generate_text(3, 10)}",
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(word * 9 for word in generate_words(4, 20)),
    "symbols": " # ".join(generate_words(5, 30)),
    "few_letters": " ".join(str(number) for number in range(100, 140)),
    "shouting": generate_text(6, 30).upper(),
    "duplicate_lines": "".join(
        f"home\nmenu\n{generate_text(seed, 8)}\n" for seed in range(7, 12)
    ),
    "stuttering": " ".join(f"{word} {word}" for word in generate_words(12, 20)),
}


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    docs = create_docs_df(
        spark,
        enumerate(
            [*LOW_QUALITY_TEXTS.values(), generate_text(0, 10), generate_text(0, 3000)]
        ),
    )
    for cascade in (RULES, RULES[::-1], plan_cascade(docs)):
        rows = apply_rules(docs, cascade).orderBy("doc_id").collect()
        assert [row.rejected_by for row in rows] == [*LOW_QUALITY_TEXTS, None, None]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcomes = {
        frozenset({0, 1}): 50,
        frozenset({2}): 20,
        frozenset({0}): 1,
        frozenset(): 900,
    }
    assert order_rules_by_efficiency([2, 1, 1, 0.5, 0.1], outcomes) == [1, 2, 0, 4, 3]
    assert order_rules_by_efficiency([0, 0], {}) == [0, 1]


def test_plan_cascade_measures_cost_and_selectivity(spark):
    def slow_predicate(metrics):
        deadline = time.thread_time() + 0.5
        while time.thread_time() < deadline:
            pass
        return metrics["n_words"] < 12

    rules = [
        QualityRule("idle", lambda m: m["n_words"] < 0),
        QualityRule("slow", slow_predicate),
        TOO_SHORT,
    ]
    docs = create_docs_df(
        spark, [(size, generate_text(size, size)) for size in range(40)]
    )
    assert [rule.name for rule in plan_cascade(docs, rules)] == [
        "too_short",
        "slow",
        "idle",
    ]


def test_rejected_texts_skip_later_rules(spark, odd_docs):
    def batch_has_short_text(metrics):
        return np.full(len(metrics.texts), (metrics["n_words"] < 10).any())

    result = apply_rules(
        odd_docs, [TOO_SHORT, QualityRule("reached", batch_has_short_text)]
    )
    assert {row.rejected_by for row in result.collect()} == {"too_short", None}


def test_valid_rows_are_retained_regardless_of_id(odd_docs):
    retained_ids = [
        row.doc_id
        for row in filter_by_quality_rules(odd_docs).orderBy("doc_id").collect()
    ]
    assert retained_ids == [None, None, 6, 8, 8, 9, 10, 10]
