"""Helpers for building and comparing tables in tests."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact, [round(value, 6) for value in row if isinstance(value, float)]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values()), key=_sort_key)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=2e-9)
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return a == b


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC by comparing every positive sample with every negative sample."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(data_dir: Path) -> dict[Path, int]:
    """Return the modification time of each part file under a directory."""
    return {path: path.stat().st_mtime_ns for path in data_dir.rglob("part-*")}


def read_exported_csv(export_dir: Path) -> pd.DataFrame:
    """Read exported CSV part files with pandas, as an external consumer would."""
    return pd.concat(map(pd.read_csv, export_dir.glob("part-*")))
