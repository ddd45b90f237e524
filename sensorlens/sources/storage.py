"""Parquet I/O and directory listing on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator, Sequence
from itertools import islice

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark writes this file last, so it distinguishes a committed table from a partial write.
_COMMIT_MARKER = "_SUCCESS"
COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Matches the entries Spark writes to a table directory: markers, data files and partitions.
_TABLE_ENTRY_PATTERN = re.compile(r"[_.]|part-|\w+=")
_MAX_INSPECTED_ENTRIES = 20


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_matching_files(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[tuple[str, int, int]]:
    """Yield the name, size and modification time of each file in `folder` matching a glob."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    for status in file_system.listStatus(
        path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    ):
        if status.isFile():
            yield status.getPath().getName(), status.getLen(), status.getModificationTime()


def glob(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return an iterator over the paths matching a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    return any(glob(spark, path))


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` contains non-table data, such as logger files."""
    entries = list(islice(glob(spark, f"{path}/*"), _MAX_INSPECTED_ENTRIES))
    unexpected_entries = [
        entry
        for entry in entries
        if not _TABLE_ENTRY_PATTERN.match(entry.rpartition("/")[2])
    ]
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if unexpected_entries or file_system.isFile(hadoop_path):
        raise FileExistsError(
            f"{path} is not an earlier table and will not be replaced."
        )


def list_committed_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Return the table paths that match a glob pattern and have a commit marker."""
    markers = glob(spark, f"{pattern}/{_COMMIT_MARKER}")
    return [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table, fully overwriting any existing table."""
    check_safe_to_overwrite(df.sparkSession, path)
    writer = df.write.options(partitionOverwriteMode="static", **COMMIT_OPTIONS)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the Parquet table partitions that are present in `df`."""
    # Rebalancing gives a small partition one file and still splits a large one over many tasks.
    rebalanced = df.hint("rebalance", *partition_by)
    writer = rebalanced.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema, returning columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
