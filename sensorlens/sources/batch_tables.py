"""Parquet tables written incrementally in numbered batches.

Each batch has its own directory, and readers see only committed batches. An interrupted write
therefore leaves the existing data readable, and rewriting a batch, as a restarted stream does, is
idempotent. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sensorlens.operators.frames import create_literal_df
from sensorlens.sources.storage import list_committed_tables, write_table


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per batch."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        batch_dirs = list_committed_tables(self.spark, f"{self.path}/batch=*")
        return sorted(int(batch_dir.rpartition("=")[2]) for batch_dir in batch_dirs)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as the given batch."""
        write_table(
            df.select(*self.schema.names), self._folder(batch_id), self.partition_by
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop("batch")

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not batch_ids:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).select(*schema.names)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    Each batch stores only its changes. Every `snapshot_every` batches, a full snapshot is written
    to keep reads cheap. Directories older than the latest snapshot are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ) -> None:
        self._changes = AppendTable(spark, f"{path}/changes", schema)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def replace_all(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`."""
        self._snapshots.write(df, self._next_batch())

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `df`, which must have unique keys. `batch_id` defaults to the next batch ID."""
        batch_id = self._next_batch() if batch_id is None else batch_id
        self._changes.write(df, batch_id)
        if len(self._current_batches()[1]) >= self._snapshot_every:
            self._snapshots.write(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Read the current table state. Later batches do not affect the returned DataFrame."""
        snapshot_ids, change_ids = self._current_batches()
        latest_first = Window.partitionBy(*self._keys).orderBy(F.desc("batch"))
        latest_changes = (
            self._changes.read_numbered(change_ids)
            .withColumn("age", F.row_number().over(latest_first))
            .where(F.col("age") == 1)
            .drop("age", "batch")
        )
        snapshot = self._snapshots.read(snapshot_ids)
        changes = self._changes.read(change_ids)
        join_condition = [snapshot[key].eqNullSafe(changes[key]) for key in self._keys]
        return snapshot.join(changes, join_condition, "left_anti").unionByName(
            latest_changes
        )

    def _current_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = self._snapshots.batches()[-1:]
        last_snapshot_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batches()
            if batch_id > last_snapshot_id
        ]

    def _next_batch(self) -> int:
        snapshot_ids, change_ids = self._current_batches()
        return max([*snapshot_ids, *change_ids], default=-1) + 1
