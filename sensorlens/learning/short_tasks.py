"""Reduce per-task overhead for jobs that run thousands of millisecond-scale Python tasks."""

import gc
import pickle
from collections.abc import Callable

import numpy as np
from pyspark import RDD, cloudpickle

# A task creates far fewer objects than this; importing NumPy, pandas and Arrow creates far more.
_GC_FREEZE_THRESHOLD = 30_000
# Just under the upper limit of glibc's dynamic mmap threshold.
_MMAP_THRESHOLD_BYTES = 31 * 2**20


class PrePickledFunction[R]:
    """A function wrapper that is pickled once and reuses the serialized bytes across jobs."""

    def __init__(self, function: Callable[..., R]) -> None:
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: object) -> R:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def freeze_imports() -> None:
    """Exclude a worker's imported modules from the full garbage collection after each task.

    Scanning them takes about 30 ms, which is longer than many tasks run.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def enable_memory_reuse() -> None:
    """Make a worker reuse memory for NumPy temporaries instead of calling mmap for each one.

    glibc raises its mmap threshold to the size of the largest block freed so far, so this allocates
    and frees a large block. Its pages are never touched.
    """
    np.empty(_MMAP_THRESHOLD_BYTES, np.uint8)


def collect_and_clean_shuffles(rdd: RDD) -> list:
    """Collect the RDD and clean up its shuffle dependencies.

    Spark otherwise keeps shuffle files until a garbage collection, possibly hundreds of jobs later.
    """
    results = rdd.collect()
    rdd.cleanShuffleDependencies()
    return results
