"""Exact ranks and running sums over groups too large for one window partition.

Rows are range-partitioned by the sort order, with each range about the size of a shuffle
partition. Running sums are computed within each range, then offset by the preceding ranges using
a small table of per-range totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.session import materialize

RANGE_ID_COL = "_range"


def with_range_partition_id(
    df: DataFrame, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by `order_cols` and add the partition ID, which increases in sort order.

    Spark resamples the range boundaries each time the result is evaluated. Materialize it before
    reading it more than once.
    """
    return df.repartitionByRange(*order_cols).withColumn(
        RANGE_ID_COL, F.spark_partition_id()
    )


def exclusive_running_sum(
    weight_col: str, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> Column:
    """Return the running sum of `weight_col` within each group, excluding the current row."""
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight_col).over(window) - F.col(weight_col)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add `<weight>_before` (exclusive running sum) and `<weight>_total` per weight and group.

    Group columns must not be null. Rows that tie on `order_cols` land in the same partition, so
    aggregate ties into one weighted row first.
    """
    partitioned_df = materialize(
        with_range_partition_id(df, [*group_cols, *order_cols])
    )
    partition_cols = [*group_cols, RANGE_ID_COL]
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(*[F.sum(weight).alias(weight) for weight in weight_cols])
        .select(
            *partition_cols,
            *[
                exclusive_running_sum(weight, group_cols, [RANGE_ID_COL]).alias(
                    f"{weight}_before"
                )
                for weight in weight_cols
            ],
            *[
                F.sum(weight)
                .over(Window.partitionBy(*group_cols))
                .alias(f"{weight}_total")
                for weight in weight_cols
            ],
        )
    )
    return partitioned_df.join(offsets_df, partition_cols).withColumns(
        {
            f"{weight}_before": F.col(f"{weight}_before")
            + exclusive_running_sum(weight, partition_cols, order_cols)
            for weight in weight_cols
        }
    )


def with_row_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row index per group, ordered by `order_cols`, which must have no ties."""
    totals_df = with_running_totals(
        df.withColumn("_rows", F.lit(1)), group_cols, order_cols, ["_rows"]
    )
    return totals_df.select(*df.columns, F.col("_rows_before").alias(output_col))


def top(df: DataFrame, order_cols: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows by `order_cols`, with a one-based row number in `place`."""
    row_number = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(n).withColumn("place", row_number)
