"""Apply user-defined Python functions to each sample.

A plain function receives each sample in full, so its input columns must fit in one task's memory.
A `Piecewise` function avoids this limit: large samples are aggregated in chunks across the cluster.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched, groupby, pairwise
from operator import iadd, itemgetter
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from sensorlens.functions.series import Piecewise
from sensorlens.operators.frames import join_all
from sensorlens.operators.ranking import RANGE_ID_COL
from sensorlens.operators.skew import IS_LARGE_COL, SMALL_GROUP_ROWS, find_large_groups
from sensorlens.operators.statistics import sample_statistics
from sensorlens.schema import SAMPLE_KEY

_SAMPLES_PER_BATCH = 500
# Larger samples are sorted across multiple tasks and reach a plain function as serialized chunks.
_MAX_SINGLE_TASK_SORT_ROWS = 200_000

# A pandas DataFrame, or a mapping from column name to values of equal length.
Rows = pd.DataFrame | Mapping[str, Sequence]


def apply_per_sample(
    readings: DataFrame,
    columns: Sequence[str],
    func: Callable[[pd.DataFrame], Rows],
    output: str,
    keys: Sequence[str] = SAMPLE_KEY,
    order_col: str = "row_pos",
    whole_rows: int | None = None,
) -> DataFrame:
    """Apply `func` to each sample's `columns`, sorted by `order_col`, with missing numbers as NaN.

    `func` must return rows matching the DDL schema `output`; key columns are added to the result.
    A `Piecewise` function processes samples with more than `whole_rows` rows in chunks. A plain
    function has no size limit unless `whole_rows` is set; larger samples then raise ValueError.
    """
    is_piecewise = isinstance(func, Piecewise)
    if is_piecewise and whole_rows is None:
        whole_rows = SMALL_GROUP_ROWS
    keys = list(keys)
    large_groups = (
        None if whole_rows is None else find_large_groups(readings, keys, whole_rows)
    )
    if large_groups is not None and not is_piecewise:
        raise ValueError(
            f"A sample has more than {whole_rows:,} readings; pass the function as a Piecewise."
        )
    if whole_rows is None:
        large_groups = find_large_groups(readings, keys, _MAX_SINGLE_TASK_SORT_ROWS)
    piecewise = func if is_piecewise else _to_piecewise(func)
    key_fields = [readings.schema[key] for key in keys]
    schema = StructType([*key_fields, *StructType.fromDDL(output)])

    def apply_func(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = (
            (key, func(_concat_chunks(chunks)))
            for key, chunks in _samples(batches, keys)
        )
        return _batch_results(results, keys, schema.names)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, chunks in _samples(batches, keys):
            summary = reduce(piecewise.merge, map(piecewise.summarize, chunks))
            yield pd.DataFrame(
                [(*key, cloudpickle.dumps(summary))], columns=[*keys, "summary"]
            )

    def merge(chunks: Iterable[pd.DataFrame]) -> Any:
        summaries = (
            cloudpickle.loads(blob) for chunk in chunks for blob in chunk["summary"]
        )
        return reduce(piecewise.merge, summaries)

    def finalize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = (
            (key, piecewise.finish(merge(chunks)))
            for key, chunks in _samples(batches, keys)
        )
        return _batch_results(results, keys, schema.names)

    small_df = (
        readings
        if large_groups is None
        else large_groups.flagged.where(~F.col(IS_LARGE_COL))
    )
    small_results = (
        small_df.repartition(*keys)
        .sortWithinPartitions(*keys, order_col)
        .select(*keys, *columns)
        .mapInPandas(apply_func, schema)
    )
    if large_groups is None:
        return small_results
    # Duplicate readings tie on `order_col`; the source partition ID lets them span partitions too.
    large_results = (
        large_groups.rows.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*keys, order_col, "_source")
        .sortWithinPartitions(*keys, order_col)
        .select(*keys, *columns)
        .mapInPandas(
            summarize, StructType([*key_fields, StructField("summary", BinaryType())])
        )
        .withColumn(RANGE_ID_COL, F.spark_partition_id())
        .repartition(*keys)
        .sortWithinPartitions(*keys, RANGE_ID_COL)
        .mapInPandas(finalize, schema)
    )
    return small_results.unionByName(large_results)


def aggregate_column(
    readings: DataFrame,
    column: str,
    aggregates: Mapping[str, str | Callable[[pd.Series], float]],
    keys: Sequence[str] = SAMPLE_KEY,
    order_col: str = "row_pos",
    whole_rows: int | None = None,
) -> DataFrame:
    """Compute named aggregates of one column for each sample.

    Each aggregate is either the name of a built-in statistic, which runs in the JVM, or a function
    that reduces the sample's values, sorted by `order_col`, to a scalar. Plain functions share one
    pass over the data, and `Piecewise` functions share another.
    """
    builtin = {
        name: (agg, column) for name, agg in aggregates.items() if isinstance(agg, str)
    }
    result_dfs = [sample_statistics(readings, builtin, keys=keys)] if builtin else []
    piecewise = {
        name: agg for name, agg in aggregates.items() if isinstance(agg, Piecewise)
    }
    plain = {
        name: agg for name, agg in aggregates.items() if name not in builtin | piecewise
    }
    for custom_aggs in filter(None, (plain, piecewise)):
        schema = ", ".join(f"`{name}` double" for name in custom_aggs)
        func = _combine_aggregators(column, custom_aggs)
        result_df = apply_per_sample(
            readings, [column], func, schema, keys, order_col, whole_rows
        )
        result_dfs.append(result_df)
    return join_all(result_dfs, keys).select(*keys, *aggregates)


def _to_piecewise(func: Callable[[pd.DataFrame], Rows]) -> Piecewise:
    """Wrap a plain function in a `Piecewise` that concatenates all chunks before calling it."""
    return Piecewise(
        lambda chunk: [chunk], iadd, lambda chunks: func(_concat_chunks(chunks))
    )


def _combine_aggregators(
    column: str, aggregators: Mapping[str, Callable]
) -> Callable[[pd.DataFrame], Rows]:
    """Combine several aggregators of one column into a function that returns a single row."""
    names = list(aggregators)
    funcs = list(aggregators.values())

    def to_row(results: Iterable[float]) -> Rows:
        return {
            name: np.array([result], dtype=float)
            for name, result in zip(names, results)
        }

    if not all(isinstance(func, Piecewise) for func in funcs):
        return lambda readings: to_row(func(readings[column]) for func in funcs)
    return Piecewise(
        summarize=lambda readings: [func.summarize(readings[column]) for func in funcs],
        merge=lambda left, right: [
            f.merge(a, b) for f, a, b in zip(funcs, left, right)
        ],
        finish=lambda summaries: to_row(f.finish(s) for f, s in zip(funcs, summaries)),
    )


def _samples(
    batches: Iterable[pd.DataFrame], keys: list[str]
) -> Iterator[tuple[tuple, Iterator[pd.DataFrame]]]:
    """Yield `(key, chunks)` for each key in a sorted partition, one chunk per batch it spans."""

    def iter_chunks() -> Iterator[tuple[tuple, pd.DataFrame]]:
        for batch in batches:
            if batch.empty:
                continue
            row_keys = batch[keys].to_numpy(dtype=object)
            values = batch.drop(columns=keys)
            boundaries = np.flatnonzero((row_keys[1:] != row_keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                chunk = values.iloc[start:end].copy()
                chunk.index = pd.RangeIndex(end - start)
                yield tuple(row_keys[start]), chunk

    for key, group in groupby(iter_chunks(), key=itemgetter(0)):
        yield key, map(itemgetter(1), group)


def _concat_chunks(chunks: Iterable[pd.DataFrame]) -> pd.DataFrame:
    chunks = list(chunks)
    return chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)


def _batch_results(
    results: Iterable[tuple[tuple, Rows]], keys: list[str], columns: list[str]
) -> Iterator[pd.DataFrame]:
    """Batch results, since building a DataFrame per sample costs more than most user functions."""
    output_cols = columns[len(keys) :]
    non_empty = ((key, rows) for key, rows in results if len(rows[output_cols[0]]))
    for batch in batched(non_empty, _SAMPLES_PER_BATCH):
        row_counts = [len(rows[output_cols[0]]) for _, rows in batch]
        keys_pdf = pd.DataFrame([key for key, _ in batch], columns=keys)
        yield keys_pdf.loc[keys_pdf.index.repeat(row_counts)].assign(
            **{
                name: np.concatenate([rows[name] for _, rows in batch])
                for name in output_cols
            }
        )
