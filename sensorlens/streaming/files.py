"""Streaming jobs that ingest and score incoming logger files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from sensorlens.plans.reports import write_reports
from sensorlens.plans.scoring import score_readings
from sensorlens.recipe import REPORT_THRESHOLD
from sensorlens.schema import DELIVERY_SCORES
from sensorlens.session import SMALL_FILE_SETTINGS, meanwhile
from sensorlens.sources.batch_tables import AppendTable
from sensorlens.sources.model_store import load_models
from sensorlens.sources.sample_files import (
    Folders,
    read_listed_lines,
    skipped_files,
    watch_listing,
)
from sensorlens.sources.stacked import PARTITIONING, STACKED, accepted, stack
from sensorlens.streaming.common import FILES_PER_BATCH, start, file_stream_reader

_WARNINGS_SCHEMA = StructType([*DELIVERY_SCORES, StructField("warning", BooleanType())])


def stacked_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of accepted and rejected lines written by either streaming job."""
    return AppendTable(spark, f"{output}/stacked", STACKED, PARTITIONING)


def warnings_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of scores and warning flags written by `start_scoring`."""
    return AppendTable(spark, f"{output}/warnings", _WARNINGS_SCHEMA)


def _start_file_stream(
    spark: SparkSession,
    folders: Folders,
    store: Callable[[DataFrame, int], None],
    output: str,
    every: str | None,
    max_files: int,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's file listing to `store`.

    Skipped files are reported at startup and with each batch. The report lists the input
    directories in full but needs no executors, so it runs in a background thread.
    """

    def report_skipped_files() -> None:
        write_reports(
            output, {"skipped_files": skipped_files(spark, folders, watched=True)}
        )

    def process_batch(listing: DataFrame, batch_id: int) -> None:
        with meanwhile(spark, report_skipped_files):
            store(listing, batch_id)

    with meanwhile(spark, report_skipped_files):
        file_stream = watch_listing(file_stream_reader(spark, max_files), folders)
    return start(file_stream, process_batch, output, every, SMALL_FILE_SETTINGS)


def _stack_batch(
    listing: DataFrame, batch_id: int, folders: Folders, output: str
) -> None:
    spark = listing.sparkSession
    stacked_table(spark, output).write(
        stack(read_listed_lines(listing, folders)), batch_id
    )


def start_stacking(
    spark: SparkSession,
    folders: Folders,
    output: str,
    every: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest each new file into the stacked table exactly once, quarantining invalid lines.

    Hidden files are treated as incomplete and reported as skipped until they are renamed.
    """

    def write_batch(listing: DataFrame, batch_id: int) -> None:
        _stack_batch(listing, batch_id, folders, output)

    return _start_file_stream(spark, folders, write_batch, output, every, max_files)


def start_scoring(
    spark: SparkSession,
    folders: Folders,
    models_path: str,
    output: str,
    cut: float = REPORT_THRESHOLD,
    every: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Ingest and score new files with saved models, flagging scores above the `cut` threshold."""
    models = load_models(spark, models_path)
    stacked = stacked_table(spark, output)
    warnings = warnings_table(spark, output)

    def write_batch(listing: DataFrame, batch_id: int) -> None:
        _stack_batch(listing, batch_id, folders, output)
        scores = score_readings(accepted(stacked.read([batch_id])), models)
        warnings.write(scores.withColumn("warning", F.col("score") > cut), batch_id)

    return _start_file_stream(spark, folders, write_batch, output, every, max_files)
