"""Filter low-quality texts with a rule cascade that short-circuits at the first failed rule.

Rule order affects the cost, but not which texts are rejected. The rules are profiled on a sample
to measure their cost and the texts they reject, then ordered by rejections per unit cost.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.corpus import with_kernel_columns, map_texts, unique_column_name
from sensorlens.llm.measures import LazyMeasures


@dataclass(frozen=True)
class QualityRule:
    """A named rejection rule. `breaks` returns a boolean mask of the failing texts in a batch."""

    name: str
    breaks: Callable[[LazyMeasures], np.ndarray]


TOO_SHORT = QualityRule("too_short", lambda m: m["n_words"] < 10)
REPETITIVE = QualityRule(
    "repetitive", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    QualityRule("long_words", lambda m: m["word_chars"] > 15 * m["n_words"]),
    QualityRule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    QualityRule("few_letters", lambda m: 100 * m["n_letters"] < 40 * m["word_chars"]),
    QualityRule("shouting", lambda m: 100 * m["n_capitals"] > 50 * m["n_letters"]),
    QualityRule(
        "duplicate_lines", lambda m: 100 * m["n_dup_lines"] > 40 * m["n_lines"]
    ),
    QualityRule("stuttering", lambda m: 100 * m["n_echo_words"] > 30 * m["n_words"]),
)


def _profile_rules(rules: Sequence[QualityRule], texts: pa.Array) -> dict[str, list]:
    """Run all rules, returning each text's failed rule indices and mean CPU time for each rule."""
    failure_masks, seconds = [], []
    for rule in rules:
        start_time = time.thread_time()
        failure_masks.append(rule.breaks(LazyMeasures(texts)))
        seconds.append((time.thread_time() - start_time) / len(texts))
    failures_by_text = np.reshape(failure_masks, (len(rules), len(texts))).T
    return {
        "broken": [np.flatnonzero(row).tolist() for row in failures_by_text],
        "seconds": [seconds] * len(texts),
    }


def order_rules_by_efficiency(
    costs: Sequence[float], outcomes: Mapping[frozenset[int], int]
) -> list[int]:
    """Greedily order rule indices by additional rejections per unit cost.

    `outcomes` maps each set of failed rules to its text count, so a rule that only repeats an
    earlier rule's rejections ranks lower. Rules with no additional rejections are ordered by cost.
    """
    order = []
    remaining = sorted(range(len(costs)), key=costs.__getitem__)

    def rejections_per_cost(rule: int) -> float:
        counts = (
            n
            for failed, n in outcomes.items()
            if rule in failed and failed.isdisjoint(order)
        )
        return sum(counts) / max(costs[rule], 1e-12)

    while remaining:
        order.append(max(remaining, key=rejections_per_cost))
        remaining.remove(order[-1])
    return order


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = 2000,
    seed: int = 0,
) -> list[QualityRule]:
    """Order the rules by efficiency, profiling them on about `sample_size` sampled documents."""
    sample = docs.sample(
        fraction=min(1.0, sample_size / max(docs.count(), 1)), seed=seed
    )
    schema = "broken array<int>, seconds array<double>"
    rule_indices = range(len(rules))
    total_seconds = F.array(*[F.sum(F.col("seconds")[i]) for i in rule_indices])
    outcomes = (
        map_texts(sample, partial(_profile_rules, rules), schema)
        .groupBy("broken")
        .agg(F.count("*").alias("texts"), total_seconds.alias("seconds"))
        .collect()
    )
    costs = [sum(row.seconds[i] for row in outcomes) for i in rule_indices]
    order = order_rules_by_efficiency(
        costs, {frozenset(row.broken): row.texts for row in outcomes}
    )
    return [rules[i] for i in order]


def _run_cascade(
    cascade: Sequence[QualityRule], report: Sequence[str], verdict: str, texts: pa.Array
) -> dict:
    measures = LazyMeasures(texts)
    report_columns = {name: measures[name] for name in report}
    remaining = np.arange(len(texts))
    rejected_by = np.full(len(texts), None)
    for rule in cascade:
        failed = rule.breaks(measures)
        rejected_by[remaining[failed]] = rule.name
        if failed.all():
            break
        if failed.any():
            remaining, measures = remaining[~failed], measures.where(~failed)
    return {**report_columns, verdict: rejected_by}


def apply_rules(
    docs: DataFrame,
    cascade: Sequence[QualityRule],
    report: Sequence[str] = (),
    verdict: str = "rejected_by",
) -> DataFrame:
    """Add the `verdict` column: the first rule in `cascade` that a text fails, or null if none.

    The measures named in `report` are added for every text; all others are computed lazily, only
    for texts that reach a rule that needs them. Rows are evaluated independently, regardless of id.
    Every measure is 0 for a null or empty text, so the default rules reject it as too short.
    """
    schema = ", ".join([*(f"{name} long" for name in report), f"{verdict} string"])
    return with_kernel_columns(
        docs, partial(_run_cascade, cascade, report, verdict), schema
    )


def filter_by_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows whose text passes every rule, unchanged."""
    verdict_col = unique_column_name()
    evaluated = apply_rules(docs, plan_cascade(docs, rules), verdict=verdict_col)
    return evaluated.where(F.isnull(verdict_col)).drop(verdict_col)
