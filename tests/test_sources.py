"""Tests for data logger files, CSV import/export and table storage."""

import csv
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sensorlens.queries.inputs import delivery_folders
from sensorlens.schema import LABELS, SCORES
from sensorlens.sources.batch_tables import AppendTable, UpsertTable
from sensorlens.sources.storage import write_table
from sensorlens.sources.tables import PumpTables
from tests.awkward_tables import FILES

JOB_FAILURE_ERRORS = (Py4JJavaError, PySparkException)


def test_unpacked_files_are_unchanged(spark, awkward_tables):
    for folder in delivery_folders(PumpTables(spark, awkward_tables)).values():
        assert {
            path.name: path.read_bytes().decode() for path in Path(folder).iterdir()
        } == FILES


def test_append_table_writes_are_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema)
    for batch_id in (0, 1, 1):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(table.read().collect()) == [(0,), (1,)]


@pytest.fixture
def upserts(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    return UpsertTable(spark, str(tmp_path), schema, ["key"], snapshot_every=3)


def test_upsert_keeps_latest_value_per_key_across_snapshots(spark, upserts, tmp_path):
    expected = {}
    for updates in (
        {"a": 1, None: 2},
        {"a": None, "b": 3},
        {},
        {None: 4},
        {"b": 5, None: 6},
    ):
        upserts.upsert(spark.createDataFrame(updates.items(), "key string, value int"))
        expected |= updates
        assert sorted(upserts.read().collect(), key=str) == sorted(
            expected.items(), key=str
        )
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["batch=2"]


def test_failed_upsert_leaves_table_unchanged(spark, upserts):
    upserts.replace_all(spark.createDataFrame([("0", 7)], "key string, value int"))
    df = spark.range(4, numPartitions=4).selectExpr(
        "string(id) key", "int(6 / (3 - id)) value"
    )
    with pytest.raises(JOB_FAILURE_ERRORS):
        upserts.upsert(df)
    assert upserts.read().collect() == [("0", 7)]
    upserts.upsert(df.where(F.col("key") < "2"))
    assert sorted(upserts.read().collect()) == [("0", 2), ("1", 3)]
