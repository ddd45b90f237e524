"""Tests for the checkpoint directory, temporary session settings and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from sensorlens.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    materialize,
    new_scratch_path,
    session_settings,
    get_checkpoint_dir,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 10


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (Path(new_scratch_path(spark, "trial")) for _ in range(2))
    assert first != second
    assert first.parent == Path(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_session_settings_are_temporary_and_do_not_override_user_config(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    user_key = "spark.sql.shuffle.partitions"
    with session_settings(spark, {unset_key: "1", user_key: "99"}):
        assert (spark.conf.get(unset_key), spark.conf.get(user_key)) == ("1", "8")
    assert (spark.conf.get(unset_key, None), spark.conf.get(user_key)) == (None, "8")


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0])
