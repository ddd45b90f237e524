"""Encode categorical features consistently across the train and test splits."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.functions.values import composite_key, format_decimal
from sensorlens.operators.ranking import top, with_row_index
from sensorlens.operators.skew import salted_left_join
from sensorlens.schema import DEVICE_TYPES, SAMPLE_KEY, TRAIN
from sensorlens.session import materialize

DEVICE_INDICATORS = tuple(f"device_type_{code}" for code in range(len(DEVICE_TYPES)))


def one_hot(df: DataFrame, column: str, levels: Sequence) -> DataFrame:
    """Add a 0/1 column `<column>_<level>` per level. Any other value, or null, gives all zeros."""
    return df.withColumns(
        {
            f"{column}_{level}": F.col(column).eqNullSafe(level).cast("int")
            for level in levels
        }
    )


def with_device_indicators(samples_df: DataFrame) -> DataFrame:
    """Add an indicator column for every known device type, even if absent from the data."""
    return one_hot(samples_df, "device_type", range(len(DEVICE_TYPES)))


def entity_key() -> Column:
    """Build a composite machine key from sample attributes, since the logs have no machine ID."""
    return composite_key(
        format_decimal(F.col("work_time")),
        F.col("device_type"),
        F.col("low_pressure"),
        F.col("forward_pump"),
    ).alias("entity_key")


def with_label_encoding(
    samples_df: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the index of each value among the sorted distinct values of `input_col`."""
    samples_df = materialize(samples_df)
    codes_df = with_row_index(
        samples_df.select(input_col).dropna().distinct(), [], [input_col], output_col
    )
    return salted_left_join(samples_df, codes_df, [input_col], spread_by="sample_id")


def with_entity_ids(samples_df: DataFrame) -> DataFrame:
    """Add `entity_key` and its dense index `entity_id`, encoded across all input samples."""
    keyed_df = samples_df.withColumn("entity_key", entity_key())
    return with_label_encoding(keyed_df, "entity_key", "entity_id")


def top_frequent_levels(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the `n` most frequent values with a zero-based `level`. Ties go to the lower value."""
    counts_df = df.where(F.col(column).isNotNull()).groupBy(column).count()
    ranked_df = top(counts_df, [F.desc("count"), column], n)
    return ranked_df.select(column, (F.col("place") - 1).alias("level"))


def bucket_rare_levels(
    samples_df: DataFrame, column: str, max_levels: int
) -> DataFrame:
    """Add `train_samples`, the value's frequency in train, and a `level` below `max_levels`.

    The last level is reserved for values unseen in train, the second to last for rare values.
    """
    samples_df = materialize(samples_df)
    train_df = samples_df.where(F.col("split") == TRAIN)
    rare_level = max_levels - 2
    unseen_level = max_levels - 1
    levels_df = (
        train_df.groupBy(column)
        .agg(F.count("*").alias("train_samples"))
        .join(
            F.broadcast(top_frequent_levels(train_df, column, rare_level)),
            column,
            "left",
        )
        .fillna({"level": rare_level})
    )
    return salted_left_join(
        samples_df, levels_df, [column], spread_by="sample_id"
    ).fillna({"train_samples": 0, "level": unseen_level})


def feature_array(feature_cols: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles, preserving nulls."""
    return F.array(*feature_cols).cast("array<double>")


def feature_vectors(
    samples_df: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per sample and feature set, with the set's values as an ordered array."""
    vector_structs = [
        F.struct(
            F.lit(name).alias("feature_set"),
            feature_array(feature_cols).alias("features"),
        )
        for name, feature_cols in feature_sets.items()
    ]
    vectors_df = samples_df.select(*SAMPLE_KEY, F.inline(F.array(*vector_structs)))
    return vectors_df.select("feature_set", *SAMPLE_KEY, "features")
