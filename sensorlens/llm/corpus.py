"""Send text to Python workers in size-bounded batches and join the results back to documents."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlens.llm.words import row_change_mask, sizes_to_offsets
from sensorlens.session import materialize

DOC_KEY = "doc_key"
DOC_KEY_FIELD = f"{DOC_KEY} struct<rank: long, text_hash: long>"
BATCH_BYTES = 2**20
# Each running task holds several off-heap copies of a batch, so Spark's 64 MB default is too large.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 8 * 2**20
# About 50 MB as a hash table.
MAX_BROADCAST_KEYS = 500_000

# Takes a batch of texts plus any extra columns and returns the result columns by name.
Kernel = Callable[..., Mapping[str, np.ndarray | pa.Array | list]]


def doc_key() -> Column:
    """Build a key that distinguishes documents even if their ids are duplicated or null.

    The key sorts by id, with nulls last.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return F.struct(rank.alias("rank"), F.xxhash64("text").alias("text_hash"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def unique_column_name() -> str:
    """Generate a column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size, unless the user has configured it."""
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)


def _kernel_input_columns(columns: tuple[Column, ...]) -> list[Column]:
    return [
        column.alias(f"_{index}")
        for index, column in enumerate([text_or_empty(), *columns])
    ]


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split texts into contiguous slices that exceed `batch_bytes` by at most one text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    batch_starts = np.flatnonzero(row_change_mask(offsets // batch_bytes)).tolist()
    return map(slice, batch_starts, [*batch_starts[1:], len(texts)])


def _apply_kernel(
    kernel: Kernel, inputs: list[pa.Array], schema: pa.Schema, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for rows in iter_batch_slices(inputs[0], batch_bytes):
        outputs = kernel(*[column[rows] for column in inputs])
        yield pa.record_batch([outputs[name] for name in schema.names], schema=schema)
    # Workers are reused across tasks, so release Arrow's pooled memory for other operators.
    pa.default_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    kernel: Kernel,
    schema: str,
    *columns: Column,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `kernel` to batches of texts and `columns`. It may return any number of rows."""
    _limit_arrow_batch_size(docs.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_kernel(kernel, batch.columns, arrow_schema, batch_bytes)

    return docs.select(*_kernel_input_columns(columns)).mapInArrow(run, schema)


def with_kernel_columns(
    docs: DataFrame,
    kernel: Kernel,
    schema: str,
    *columns: Column,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns that `kernel` computes for each row. Other columns stay in the JVM."""
    _limit_arrow_batch_size(docs.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in _apply_kernel(
                kernel, batch.flatten(), arrow_schema, batch_bytes
            ):
                yield result.to_struct_array()

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    kernel_udf = F.arrow_udf(run, fields).asNondeterministic()
    temp_col = unique_column_name()
    annotated = docs.withColumn(
        temp_col, kernel_udf(F.struct(*_kernel_input_columns(columns)))
    )
    return annotated.withColumns(
        {field: F.col(temp_col)[field] for field in fields.names}
    ).drop(temp_col)


def join_on_doc_key(docs: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join the documents to a lookup table with at most one row per `doc_key`."""
    join_key = unique_column_name()
    left = docs.drop(*[column for column in lookup.columns if column != DOC_KEY])
    return left.join(
        lookup.withColumnRenamed(DOC_KEY, join_key), doc_key() == F.col(join_key), how
    ).drop(join_key)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize a narrow table and broadcast it if it is small, to avoid shuffling the texts."""
    materialized = materialize(keys)
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_KEYS
        else materialized
    )


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose `doc_key` is not in `keys`, using a left anti join."""
    return join_on_doc_key(docs, broadcast_if_small(keys.select(DOC_KEY)), "left_anti")
