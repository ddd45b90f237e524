"""Find and redact secrets using only built-in Spark functions.

Regular expressions match the well-known formats. In addition, every long run of key characters is
a candidate for the tests in `randomness`, and is reported if it is too random to be ordinary text.
A corpus contains many long words, so cutoffs are set by the Benjamini-Hochberg procedure over all
candidates, stratified by encoding and length bucket. Only a small histogram is shuffled.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.corpus import text_or_empty
from sensorlens.llm.randomness import run_randomness_tests
from sensorlens.llm.spans import let, find_match_spans, replace_spans


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. Its `group` must capture at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
RANDOM_KIND = "random"
SECRET_KINDS = [*(pattern.kind for pattern in SECRET_PATTERNS), RANDOM_KIND]
FALSE_DISCOVERY_RATE = 0.01

_KEY_CHARACTER = r"[\w+/-]"
_CANDIDATE_PATTERN = f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{20,}}"
# A grade is `z_ordinary` divided by this step, rounded up and clipped to +/- `_NUM_GRADES`.
_GRADE_STEP = 0.05
_NUM_GRADES = 200


def _grade_candidate(string: Column) -> Column:
    """Return a candidate's `stratum` (encoding and length bucket) and `grade` (binned z-score)."""
    length_bucket = F.floor(2 * F.log2(F.length(string)))

    def assign_grade(test_result: Column) -> Column:
        raw_grade = F.ceil(test_result.z_ordinary / _GRADE_STEP)
        return F.struct(
            F.concat_ws(" ", test_result.encoding, length_bucket).alias("stratum"),
            F.greatest(
                F.least(raw_grade, F.lit(_NUM_GRADES)), F.lit(-_NUM_GRADES)
            ).alias("grade"),
        )

    return let(run_randomness_tests(string), assign_grade)


def benjamini_hochberg_cutoff(counts: Mapping[int, int], rate: float) -> int | None:
    """Return the highest significant grade given candidate counts by grade, or None if none is."""
    grades = sorted(counts)
    total = sum(counts.values())
    ranks = accumulate(counts[grade] for grade in grades)
    p_values = (NormalDist().cdf(grade * _GRADE_STEP) for grade in grades)
    significant = (
        grade
        for grade, rank, p in zip(grades, ranks, p_values)
        if p * total <= rate * rank
    )
    return max(significant, default=None)


def fit_cutoffs(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[str, int]:
    """Return the highest grade classified as random per stratum, omitting strata without one."""
    candidates = F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0)
    graded = docs.select(F.inline_outer(F.transform(candidates, _grade_candidate)))
    histogram = defaultdict(dict)
    for stratum, grade, count in (
        graded.groupBy("stratum", "grade").count().dropna().collect()
    ):
        histogram[stratum][grade] = count
    cutoffs = {
        stratum: benjamini_hochberg_cutoff(counts, rate)
        for stratum, counts in histogram.items()
    }
    return {
        stratum: grade
        for stratum, grade in sorted(cutoffs.items())
        if grade is not None
    }


def find_secret_spans(text: Column, cutoffs: Mapping[str, int]) -> Column:
    """Return (`kind`, `start`, `end`) structs, sorted by start and then in `SECRET_KINDS` order."""
    cutoff_map = F.map_from_arrays(
        F.lit(list(cutoffs)).cast("array<string>"),
        F.lit(list(cutoffs.values())).cast("array<int>"),
    )

    def match_pattern(secret_pattern: SecretPattern) -> Column:
        def meets_min_length(match: Column) -> Column:
            value = F.regexp_extract(
                match.text, secret_pattern.pattern, secret_pattern.group
            )
            return F.length(value) >= secret_pattern.min_length

        return F.filter(
            find_match_spans(text, secret_pattern.pattern), meets_min_length
        )

    def is_random(match: Column) -> Column:
        return let(
            _grade_candidate(match.text),
            lambda graded: graded.grade <= cutoff_map[graded.stratum],
        )

    def with_kind_index(kind_index: int, matches: Column) -> Column:
        kind = F.lit(kind_index).alias("kind")
        return F.transform(
            matches,
            lambda match: F.struct(
                match.start.alias("start"), kind, match.end.alias("end")
            ),
        )

    def with_kind_name(span: Column) -> Column:
        kind = F.lit(SECRET_KINDS)[span.kind].alias("kind")
        return F.struct(kind, span.start.alias("start"), span.end.alias("end"))

    by_kind = [
        *map(match_pattern, SECRET_PATTERNS),
        F.filter(find_match_spans(text, _CANDIDATE_PATTERN), is_random),
    ]
    return F.transform(
        F.sort_array(
            F.concat(*map(with_kind_index, range(len(SECRET_KINDS)), by_kind))
        ),
        with_kind_name,
    )


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Add a `secrets` column of spans. Each covers a full match, in code points, end exclusive.

    Spans of the same kind never overlap, but spans of different kinds may. `rate` is the target
    false discovery rate for `random` spans; duplicate rows all count towards it. A null or empty
    text has no spans, and document ids are ignored.
    """
    return docs.withColumn(
        "secrets", find_secret_spans(text_or_empty(), fit_cutoffs(docs, rate))
    )


def redact_secrets(
    docs: DataFrame, mark: str = "[SECRET]", rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace each secret with `mark`. Texts without secrets, including nulls, are unchanged."""
    spans = find_secret_spans(text_or_empty(), fit_cutoffs(docs, rate))
    return docs.withColumn("text", replace_spans(F.col("text"), spans, mark))
