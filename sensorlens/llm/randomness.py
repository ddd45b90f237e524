"""Statistical randomness tests for strings, implemented as column expressions.

A string's encoding is the smallest alphabet that contains all its characters. Three tests compare
it with independent, uniform draws from that alphabet, using statistics that are approximately
standard normal for a random key:

- Pearson's chi-squared test of uniformity, both per symbol and with the common letters pooled
  against the rest;
- the Wald-Wolfowitz runs test on the lower and upper halves of the alphabet;
- the serial correlation of adjacent symbols.

Words and identifiers favour a few letters, so the norm of their vector of statistics grows with
their length. `z_ordinary` is a string's norm minus the norm expected for ordinary text of the same
length and encoding. A strongly negative value is therefore evidence of randomness, and short
strings can only provide weak evidence.
"""

import re
from math import asin, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlens.llm.spans import let

# The alphabets of common encodings, smallest first.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "letters": ascii_uppercase + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
    "mixed": "+/-_" + digits + ascii_uppercase + ascii_lowercase,
}
_COMMON_LETTERS = "etaoinsrhldu"
# Lower bounds for ordinary strings: (index of coincidence, fraction of common letters). Both are
# lower for mixed-case text.
_SINGLE_CASE_BASELINE = 0.06, 0.65
_MIXED_CASE_BASELINE = 0.04, 0.5
# Ratio of the symbol repeat rate in ordinary strings to that in random ones, for small alphabets.
_BASELINE_EXCESS = 1.5


def _describe_alphabet(alphabet: str) -> dict[str, str | float]:
    """Return an alphabet's `common` letters and the chi-squared effect sizes for ordinary text."""
    size = len(alphabet)
    has_lower = "z" in alphabet
    has_upper = "Z" in alphabet
    is_mixed_case = has_lower and has_upper
    coincidence, common_ratio = (
        _MIXED_CASE_BASELINE if is_mixed_case else _SINGLE_CASE_BASELINE
    )
    common = (
        _COMMON_LETTERS if has_lower else _COMMON_LETTERS.upper() if has_upper else ""
    )
    return {
        "alphabet": alphabet,
        "common": common,
        "symbol_shift": sqrt(2 * max(coincidence, _BASELINE_EXCESS / size))
        - sqrt(2 / size),
        "pooled_shift": (
            2 * (asin(sqrt(common_ratio)) - asin(sqrt(len(common) / size)))
            if common
            else 0.0
        ),
    }


def infer_encoding(string: Column) -> Column:
    """Return the first matching encoding as a struct that includes its `name` and `alphabet`."""

    def match_encoding(name: str, alphabet: str) -> Column:
        fields = {"name": name, **_describe_alphabet(alphabet)}
        encoding = F.struct(
            *[F.lit(value).alias(field) for field, value in fields.items()]
        )
        return F.when(~string.rlike(f"[^{re.escape(alphabet)}]"), encoding)

    return F.coalesce(
        *[match_encoding(name, alphabet) for name, alphabet in ENCODINGS.items()]
    )


def _array_sum(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def _serial_correlation_score(values: Column) -> Column:
    """Compute the lag-1 autocorrelation z-score, assuming values with mean 0 and variance 1."""
    products = F.transform(
        F.slice(values, 2, F.size(values)), lambda value, i: value * values[i]
    )
    return _array_sum(products) / F.sqrt(F.size(values) - 1)


def uniformity(symbols: Column, size: Column) -> Column:
    """Score the per-symbol chi-squared test, which is linear in the number of equal symbol pairs.

    A square-root transform stabilises the variance at about 1 for any kind of string.
    """

    def count_equal_pairs(symbol: Column) -> Column:
        occurrences = F.size(symbols) - F.size(F.array_remove(symbols, symbol))
        return let(occurrences.cast("double"), lambda n: n * (n - 1) / 2)

    n = F.size(symbols).cast("double")
    n_pairs = _array_sum(F.transform(F.array_distinct(symbols), count_equal_pairs))
    return 2 * (F.sqrt(n_pairs + 0.375) - F.sqrt(n * (n - 1) / 2 / size + 0.375))


def pooled_uniformity_score(string: Column, common: Column, size: Column) -> Column:
    """Score the chi-squared test of the `common` symbols against the rest, on the arcsine scale."""

    def asin_sqrt(proportion: Column) -> Column:
        return F.asin(F.sqrt(proportion))

    n = F.length(string)
    uncommon = F.call_function("translate", string, common, F.lit(""))
    return (
        2
        * F.sqrt(n)
        * (asin_sqrt(1 - F.length(uncommon) / n) - asin_sqrt(F.length(common) / size))
    )


def runs(symbols: Column, size: Column) -> Column:
    """Score the runs test. Negative if runs in one half of the alphabet are unexpectedly long."""
    signs = F.transform(symbols, lambda symbol: F.signum(symbol - (size - 1) / 2))
    return -let(signs, _serial_correlation_score)


def serial_correlation(symbols: Column, size: Column) -> Column:
    """Score the serial correlation test. Positive if adjacent symbols are close in the alphabet."""
    scaled = F.transform(
        symbols, lambda x: (x - (size - 1) / 2) / F.sqrt((size * size - 1) / 12)
    )
    return let(scaled, _serial_correlation_score)


def run_randomness_tests(string: Column) -> Column:
    """Return a struct of the string's `encoding` and `z_ordinary` score.

    The string must have at least two characters and match one of `ENCODINGS`.
    """

    def score_string(encoding: Column) -> Column:
        n = F.length(string)
        size = F.length(encoding.alphabet)

        def compute_norm(symbols: Column) -> Column:
            statistics = [
                test(symbols, size) for test in (uniformity, runs, serial_correlation)
            ]
            statistics.append(pooled_uniformity_score(string, encoding.common, size))
            return F.sqrt(sum(F.pow(statistic, 2) for statistic in statistics))

        symbols = F.transform(
            F.split(string, ""), lambda c: F.instr(encoding.alphabet, c) - 1
        )
        shift = F.hypot(
            encoding.symbol_shift * (n - 1), encoding.pooled_shift * F.sqrt(n)
        )
        # Noise in the three dimensions orthogonal to the shift increases the expected norm.
        z_ordinary = let(symbols, compute_norm) - F.sqrt(F.pow(shift, 2) + 3)
        return F.struct(
            encoding["name"].alias("encoding"), z_ordinary.alias("z_ordinary")
        )

    return let(infer_encoding(string), score_string)
