"""Tests that streaming output matches batch output regardless of micro-batching or restarts."""

import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from sensorlens.plans.scoring import score_files
from sensorlens.queries import blends_sql, features_sql
from sensorlens.schema import LOGGED_READINGS, SCORES
from sensorlens.sources.batch_tables import AppendTable
from sensorlens.sources.tables import PumpTables
from sensorlens.streaming import files, monitors_sql, readings, scores
from sensorlens.streaming.common import read_parquet_stream
from tests.support import assert_same_rows, run_sql

SECONDS_PER_YEAR = 365 * 24 * 3600


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Run a streaming query, fail it between writing and committing a batch, then restart it."""
    original_write = AppendTable.write

    def write_then_fail(table, rows, batch):
        original_write(table, rows, batch)
        raise RuntimeError("stopped on purpose")

    def run(start_query):
        expect_failure = pytest.raises(StreamingQueryException, match="on purpose")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(AppendTable, "write", write_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def feed(spark, awkward_tables, tmp_path, run_with_a_crash):
    """Stream a table in three interleaved micro-batches: one before a restart and two after."""

    def run(table_name, schema, start_query):
        table = pq.read_table(f"{awkward_tables}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def write_part(part):
            pq.write_table(table[part::3], input_dir / f"{part}.parquet")

        def restart():
            return start_query(
                read_parquet_stream(spark, str(input_dir), schema, max_files=1)
            )

        write_part(2)
        restart().awaitTermination()
        write_part(0)
        write_part(1)
        run_with_a_crash(restart)
        return input_dir, restart

    return run


def test_features_match_batch_for_small_and_large_samples(
    spark, awkward_tables, feed, output
):
    start_query = partial(readings.start_features, output=output)
    feed("pump_readings", LOGGED_READINGS, start_query)
    expected = run_sql(features_sql.SAMPLE_FEATURES, awkward_tables)
    assert_same_rows(readings.features_table(spark, output).read(), expected)


def test_daily_intake_matches_batch(spark, awkward_tables, feed, output):
    feed(
        "pump_readings",
        LOGGED_READINGS,
        lambda stream: readings.start_intake(stream, output),
    )
    expected = run_sql(monitors_sql.DAILY_INTAKE, awkward_tables)
    assert_same_rows(readings.intake_table(spark, output).read(), expected)


def test_run_metrics_match_batch(spark, awkward_tables, feed, output):
    labels = PumpTables(spark, awkward_tables).labels
    feed(
        "run_scores",
        SCORES,
        lambda stream: scores.start_run_metrics(stream, labels, output),
    )
    expected = run_sql(monitors_sql.RUN_CONFUSION_MATRIX, awkward_tables)
    assert_same_rows(scores.run_metrics_table(spark, output).read(), expected)


def test_decisions_are_emitted_once_when_last_score_arrives(
    spark, awkward_tables, feed, output
):
    input_dir, restart = feed(
        "run_scores", SCORES, partial(scores.start_decisions, output=output)
    )
    (input_dir / "sent-again.parquet").write_bytes(
        (input_dir / "0.parquet").read_bytes()
    )
    restart().awaitTermination()
    table = scores.decisions_table(spark, output)
    expected = run_sql(blends_sql.DECISIONS, awkward_tables)
    assert table.batches() == [0, 1, 2, 3]
    assert_same_rows(table.read([2]), expected)
    assert_same_rows(table.read(), expected)


def test_per_value_state_is_stored_only_for_tail_of_large_sample(
    spark, tmp_path, output
):
    input_dir = str(tmp_path / "inbox")

    def process_batch(*batch):
        rows = [
            dict(zip(("sample_id", "row_pos", "oil_temp"), row), split="test")
            for row in batch
        ]
        spark.createDataFrame(rows, LOGGED_READINGS).write.parquet(
            input_dir, mode="append"
        )
        query = readings.start_features(
            read_parquet_stream(spark, input_dir, LOGGED_READINGS), output
        )
        query.awaitTermination()
        counts = (
            readings.features_table(spark, output)
            .read()
            .select("sample_id", "nuni_oil_temp")
        )
        num_state_rows = sum(
            state.numRowsTotal for state in query.lastProgress.stateOperators
        )
        return dict(counts.collect()), num_state_rows

    small_sample = [("short", position, float(position)) for position in range(50)]
    large_sample_tail = ("long", 10**6, 1.0), ("long", 10**6 + 1, -0.0)
    assert process_batch(*small_sample, *large_sample_tail) == (
        {"short": 50, "long": 2},
        4,
    )
    assert process_batch(("long", 0, 0.0), ("long", 1, 2.0)) == (
        {"short": 50, "long": 3},
        4,
    )
    assert process_batch(("long", 10**7, 2.0), ("long", 10**8, 3.0)) == (
        {"short": 50, "long": 4},
        6,
    )
