"""Utilities for handling data skew, so that a large group does not overload a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.operators.frames import create_literal_df
from sensorlens.session import materialize

# Groups up to this size can be held entirely in memory.
SMALL_GROUP_ROWS = 5_000
# Limits on how many large-group keys are inlined in a filter and how many are broadcast.
MAX_INLINED_GROUPS = 1_000
MAX_BROADCAST_GROUPS = 100_000
# Any key outside the 1,000 most frequent has under 0.1% of the rows, so it needs no salting.
MAX_SALTED_KEYS = 1_000
ROWS_PER_SALT = 100_000

IS_LARGE_COL = "_is_large"


@dataclass(frozen=True)
class LargeGroups:
    """Two views of a table: all rows `flagged` with `IS_LARGE_COL`, and large-group `rows` only."""

    flagged: DataFrame
    rows: DataFrame


def find_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    small_rows: int = SMALL_GROUP_ROWS,
    max_named: int = MAX_INLINED_GROUPS,
    max_broadcast: int = MAX_BROADCAST_GROUPS,
) -> LargeGroups | None:
    """Find groups with more than `small_rows` rows, or return None if there are none.

    Counting reads only the key columns, which must not be null. Up to `max_named` keys are inlined
    in a filter so that predicate pushdown can skip unrelated data. Larger key sets rely on a join
    alone: a broadcast join for up to `max_broadcast` keys, and a sort-merge join beyond that.
    """
    keys = list(keys)
    large_keys = (
        df.groupBy(*keys).count().where(F.col("count") > small_rows).select(*keys)
    )
    collected_keys = large_keys.limit(max_named + 1).collect()
    candidates = df
    if not collected_keys:
        return None
    if len(collected_keys) <= max_named:
        large_keys = F.broadcast(
            create_literal_df(df.sparkSession, collected_keys, large_keys.schema)
        )
        for key, values in zip(keys, zip(*collected_keys)):
            candidates = candidates.where(F.col(key).isin(*set(values)))
    else:
        large_keys = materialize(large_keys)
        large_keys = (
            F.broadcast(large_keys)
            if large_keys.count() <= max_broadcast
            else large_keys.hint("merge")
        )
    joined = df.join(large_keys.withColumn(IS_LARGE_COL, F.lit(True)), keys, "left")
    flagged = joined.withColumn(IS_LARGE_COL, F.col(IS_LARGE_COL).isNotNull())
    return LargeGroups(flagged, candidates.join(large_keys, keys, "left_semi"))


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join two DataFrames, salting hot join keys. `right` must have one row per key.

    Hot keys in `left` are salted with a hash of `spread_by`, and the matching `right` row is
    replicated for each salt. `left` is read twice, so pass a stored or materialized DataFrame.
    """
    keys = list(keys)
    hot_keys = F.broadcast(
        left.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .where(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_left = left.join(hot_keys, keys, "left").select(
        *left.columns, F.pmod(F.xxhash64(spread_by), num_salts).alias("_salt")
    )
    salted_right = right.join(hot_keys, keys, "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    right_cols = [name for name in right.columns if name not in keys]
    return salted_left.join(salted_right, [*keys, "_salt"], "left").select(
        *left.columns, *right_cols
    )
