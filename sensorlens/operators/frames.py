"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_all(
    dfs: Iterable[DataFrame], join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join DataFrames on `join_keys`. Each must have at most one row per key."""
    return reduce(lambda left, right: left.join(right, list(join_keys), how), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so reads need no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
