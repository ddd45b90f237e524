"""Spark session setup, checkpointing and helpers for running jobs concurrently."""

import operator
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SMALL_FILE_SETTINGS = {
    # The default open cost of 4 MB per file would limit each task to 32 logger files.
    "spark.sql.files.openCostInBytes": str(64 * 2**10),
    # Cap listing parallelism, or Spark would launch one task per input file path.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

DEFAULT_SETTINGS = {
    **SMALL_FILE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Boosting checkpoints every few passes, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let Python workers reuse memory for NumPy temporaries instead of calling mmap each time.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(256 * 2**20),
    # Recording the Python call site of every column expression slows wide plans down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, Python workers can use Unix domain sockets to avoid TCP latency on short tasks.
_LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": str(os.name == "posix")}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("sensorlens")
    if master is not None:
        builder = builder.master(master).config(
            map=_LOCAL_SETTINGS if "local[" in master else {}
        )
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which all executors must share.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sensorlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings without overriding any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def iter_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T], at_once: int
) -> Iterator[R]:
    """Run independent Spark jobs on up to `at_once` threads, yielding results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        # Each job gets its own copy of the caller's job group and other local properties.
        calls = [partial(inheritable_thread_target(spark)(job), item) for item in items]
        yield from pool.map(operator.call, calls)


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run a few independent Spark jobs concurrently and wait for all results."""
    return list(iter_concurrently(spark, job, items, at_once=10))


@contextmanager
def meanwhile(spark: SparkSession, job: Callable[[], object]) -> Iterator[None]:
    """Run an independent Spark job in a background thread and wait for it on context exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(job))
        yield
        future.result()


def interleave_concurrently[R](
    spark: SparkSession, iterators: Sequence[Iterator[R]]
) -> Iterator[R]:
    """Concurrently consume iterators that run Spark jobs, yielding items as they complete.

    Each iterator prefetches at most one item, so an error or early exit stops them all promptly.
    """
    sentinel = object()
    # Each iterator gets its own copy of the caller's job group and other local properties.
    fetchers = [
        partial(inheritable_thread_target(spark)(next), it, sentinel)
        for it in iterators
    ]
    with ThreadPoolExecutor(len(fetchers)) as pool:
        pending = {pool.submit(fetch_next): fetch_next for fetch_next in fetchers}
        while pending:
            for future in wait(pending, return_when=FIRST_COMPLETED).done:
                fetch_next = pending.pop(future)
                if (item := future.result()) is not sentinel:
                    pending[pool.submit(fetch_next)] = fetch_next
                    yield item
