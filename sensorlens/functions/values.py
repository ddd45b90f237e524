"""Row-level expressions for missing values, category encoding, keys and thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores and features are compared at this precision so that floating-point error cannot break ties.
DECIMALS = 9


def usable(measure: Column | str) -> Column:
    """Normalize NaN to null and -0.0 to 0.0, as the statistics functions expect."""
    return F.nanvl(measure, F.lit(None)) + 0.0


def rounded(value: Column | str) -> Column:
    """Round the value to the precision used for comparisons."""
    return F.round(value, DECIMALS)


def encode_category(category: Column, levels: Sequence[str]) -> Column:
    """Return the index of the category in `levels`, or null if it is not listed."""
    code = F.when(category == levels[0], 0)
    for index, level in enumerate(levels[1:], start=1):
        code = code.when(category == level, index)
    return code


def predicted_label(score: Column, threshold: float) -> Column:
    """Return 1 if the score is strictly above the threshold, otherwise 0."""
    return (score > threshold).cast("int")


def format_decimal(number: Column) -> Column:
    """Format a number with no exponent or trailing fractional zeros, e.g. 812.5 or 16777215."""
    text = F.abs(number.cast("double")).cast("string")
    digits = F.regexp_replace(text, r"\.|0*E.*", "")
    decimal_pos = F.substring_index(text, "E", -1).cast("int") + 1
    zero = F.lit("0")
    magnitude = (
        F.when(~text.contains("E"), F.regexp_replace(text, r"\.?0*$", ""))
        .when(
            decimal_pos <= 0,
            F.concat(F.lit("0."), F.repeat(zero, -decimal_pos), digits),
        )
        .when(decimal_pos >= F.length(digits), F.rpad(digits, decimal_pos, zero))
        .otherwise(F.overlay(digits, F.lit("."), decimal_pos + 1, 0))
    )
    return F.concat(F.when(number < 0, "-").otherwise(""), magnitude)


def composite_key(*parts: Column) -> Column:
    """Concatenate the parts with '#', using 'nan' as the placeholder for nulls."""
    return F.concat_ws(
        "#", *[F.coalesce(part.cast("string"), F.lit("nan")) for part in parts]
    )
