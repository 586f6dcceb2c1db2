"""Helpers for scratch storage, materialization, repartitioning and concurrent Spark actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickframe.paths import UniqueFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
ARROW_BATCH_BYTES = 2 << 20

Materializer = Callable[[DataFrame], DataFrame]

_PARTITIONS_PER_CORE = 4
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors (``spark.checkpoint.dir``).

    The setting is optional only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tickframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, truncating lineage and surviving executor loss."""
    return _materialize_to_parquet(frame, new_scratch_path(frame.sparkSession, label))


@contextmanager
def temp_table(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``frame`` to a temporary table that is deleted when the context exits."""
    spark = frame.sparkSession
    temp_dir = UniqueFolder(spark, get_checkpoint_dir(spark), label)
    try:
        yield _materialize_to_parquet(frame, temp_dir.path)
    finally:
        temp_dir.remove()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results to tables deleted on exit.

    A materialized step no longer needs its shuffle files, so eager shuffle cleanup is enabled
    inside the context. Disk usage is then bounded by the largest step, not the sum of all steps.
    """
    scratch_dir = UniqueFolder(spark, get_checkpoint_dir(spark), "steps")
    cleanup_was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda frame: _materialize_to_parquet(
            frame, f"{scratch_dir.path}/{uuid.uuid4().hex}"
        )
    finally:
        if not cleanup_was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
        scratch_dir.remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` and unpersist it when the context exits.

    Prefer ``temp_table`` after a shuffle, since caching prevents coalescing of small partitions.
    """
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan that is expensive to parse so it has at least one partition per core.

    Payloads compress so well that all the parsing can end up in a few input splits. A scan that
    already has enough partitions is returned unchanged, which avoids shuffling large inputs.
    """
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df
        if scan_df.rdd.getNumPartitions() >= num_cores
        else scan_df.repartition(num_cores)
    )


def repartition_by_keys(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a CPU-intensive step.

    AQE coalesces partitions by byte size, which leaves cores idle when narrow rows are expensive
    to process. Coalescing is therefore allowed only when partitions far outnumber cores.
    """
    spark = frame.sparkSession
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    if num_partitions > _PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism:
        return frame.repartition(*keys)
    return frame.repartition(num_partitions, *keys)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the session's maximum Arrow batch size to suit large strings and arrays.

    Executors retain off-heap buffers sized for their largest batch. Results are unaffected.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all, then raise the first error if any."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
