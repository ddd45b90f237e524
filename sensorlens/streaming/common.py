"""Shared helpers for streaming jobs.

Each job stores its table and checkpoint in one output directory and resumes from that checkpoint
on restart. Input files must arrive atomically, for example by a move into the input directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from sensorlens.session import session_settings

# Larger backlogs are split across multiple micro-batches.
FILES_PER_BATCH = 50_000

# Use RocksDB to keep state that grows with the number of samples off the executor heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def file_stream_reader(
    spark: SparkSession, max_files: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader that lifts Spark's default one-week limit on file age."""
    return spark.readStream.options(maxFileAge="36500d", maxFilesPerTrigger=max_files)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory with an explicit schema."""
    return file_stream_reader(spark, max_files).schema(schema).parquet(folder)


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger_interval: str | None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch to `write_batch`.

    `write_batch` must be idempotent. With a trigger interval such as '1 minute', the query keeps
    running. Without one, it processes the available data and stops.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    with session_settings(stream.sparkSession, settings or {}):
        return writer.start(checkpointLocation=f"{output}/progress")
