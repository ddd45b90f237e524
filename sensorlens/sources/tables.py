"""Readers for the pump tables, each a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlens import schema
from sensorlens.sources.storage import path_exists, read_table


@dataclass(frozen=True)
class PumpTables:
    """Reads the tables in a directory with explicit schemas."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, table_schema: StructType) -> DataFrame:
        return read_table(self.spark, self._path(name), table_schema)

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return path_exists(self.spark, self._path(name))

    @property
    def readings(self) -> DataFrame:
        """Readings ingested from previous deliveries."""
        return self._read("pump_readings", schema.LOGGED_READINGS)

    @property
    def files(self) -> DataFrame:
        """Raw files awaiting ingestion, one row per file, with the file name as `sample_id`."""
        files = self._read("sample_files", schema.SAMPLE_FILES)
        return files.withColumnRenamed("file_name", "sample_id")

    @property
    def labels(self) -> DataFrame:
        """Manually maintained sample labels."""
        return self._read("sample_labels", schema.LABELS)

    @property
    def scores(self) -> DataFrame:
        """Scores from previous training runs."""
        return self._read("run_scores", schema.SCORES)

    @property
    def rerun_scores(self) -> DataFrame:
        """Newer scores, some of them for runs already in `scores`."""
        return self._read("rerun_scores", schema.SCORES)

    @property
    def earlier_decisions(self) -> DataFrame:
        """Decisions from a previous, manually edited file."""
        return self._read("earlier_decisions", schema.LABELS)
