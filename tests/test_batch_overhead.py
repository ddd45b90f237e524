"""Test the fixed overhead of each streaming micro-batch, regardless of its file count."""

from threading import Semaphore

import pytest
from pyspark.errors import StreamingQueryException

from sensorlens.operators import statistics
from sensorlens.streaming import files
from tests.awkward_tables import make_numbered_csv


@pytest.fixture
def stacked_lines(spark, tmp_path):
    """Return a function that runs ingestion on a three-row file and counts the stored rows."""
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    (input_dir / "1.csv").write_text(make_numbered_csv(3))

    def ingest_and_count():
        files.start_stacking(
            spark, {"test": str(input_dir)}, output_dir
        ).awaitTermination()
        return files.stacked_table(spark, output_dir).read().count()

    return ingest_and_count


def test_channel_is_cleaned_once_for_all_statistics(spark, monkeypatch):
    cleaned_channels = []
    original_usable = statistics.usable
    monkeypatch.setattr(
        statistics,
        "usable",
        lambda name: cleaned_channels.append(name) or original_usable(name),
    )
    readings_df = spark.createDataFrame(
        [(1, 2.0), (1, float("nan"))], "key int, heat double"
    )
    specs = statistics.per_channel_specs(("min", "max", "mean"), ["heat"])
    assert statistics.sample_statistics(readings_df, specs, keys=["key"]).collect() == [
        (1, 2, 2, 2)
    ]
    assert cleaned_channels == ["heat"]


def test_skipped_files_are_listed_concurrently_with_batch_write(
    stacked_lines, monkeypatch
):
    listing_semaphore = Semaphore(0)
    original_skipped_files = files.skipped_files
    original_stack = files.stack

    def signal_and_list_skipped(*args, **kwargs):
        listing_semaphore.release()
        return original_skipped_files(*args, **kwargs)

    def stack_after_two_listings(lines_df):
        assert listing_semaphore.acquire(timeout=20) and listing_semaphore.acquire(
            timeout=20
        )
        return original_stack(lines_df)

    monkeypatch.setattr(files, "skipped_files", signal_and_list_skipped)
    monkeypatch.setattr(files, "stack", stack_after_two_listings)
    assert stacked_lines() == 3


def test_restart_after_report_failure_writes_batch_exactly_once(
    stacked_lines, monkeypatch
):
    reports = []

    def fail_on_second_call(output, report):
        reports.append(report)
        if len(reports) == 2:
            raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(files, "write_reports", fail_on_second_call)
    with pytest.raises(StreamingQueryException, match="on purpose"):
        stacked_lines()
    assert stacked_lines() == 3 and len(reports) == 4
