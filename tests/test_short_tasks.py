"""Tests for the helpers that reduce per-task overhead."""

import gc
import pickle
import time
import weakref

from sensorlens.learning.short_tasks import (
    PrePickledFunction,
    collect_and_clean_shuffles,
    freeze_imports,
)


def test_pre_pickled_function_ignores_later_closure_changes():
    offsets = [1]
    add_offsets = PrePickledFunction(lambda x: x + sum(offsets))
    assert add_offsets(1) == 2
    offsets.append(10)
    assert pickle.loads(pickle.dumps(add_offsets))(1) == 2


def test_freeze_imports_allows_garbage_collection_in_later_tasks():
    def run_task():
        def cycle():
            return cycle

        freeze_imports()
        return weakref.ref(cycle)

    try:
        run_task()
        assert len(gc.get_objects()) < gc.get_freeze_count()
        cycle_ref = run_task()
        gc.collect()
        assert cycle_ref() is None
    finally:
        gc.unfreeze()


def test_shuffle_is_cleaned_up_after_collect(spark):
    map_calls = spark.sparkContext.accumulator(0)
    pairs = spark.sparkContext.range(4, numSlices=2).map(
        lambda n: (n % 2, map_calls.add(1))
    )
    group_sizes = pairs.groupByKey(2).mapValues(len)
    assert dict(collect_and_clean_shuffles(group_sizes)) == {0: 2, 1: 2}
    deadline = time.monotonic() + 10
    while map_calls.value == 4 and time.monotonic() < deadline:
        time.sleep(0.5)
        assert dict(group_sizes.collect()) == {0: 2, 1: 2}
    assert map_calls.value > 4
