"""Helpers to read file streams, run streaming queries and replay historical data through them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickframe import paths
from tickframe.runtime import run_concurrently, new_scratch_path
from tickframe.sources.lake import Lake
from tickframe.sources.tables import Table

REPLAY_DELIVERIES = 3


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files that arrive in ``path`` as a stream."""
    return spark.readStream.schema(schema).parquet(path)


def build_foreach_batch_writer(
    stream: DataFrame,
    lake: Lake,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each micro-batch and checkpoints to the lake.

    The last batch is retried after a failure, so ``process_batch`` must be idempotent.
    """
    checkpoint = f"{lake.root}/checkpoints/{name}"
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def get_batch_log_table(lake: Lake, name: str, ddl: str) -> Table:
    """Return a table partitioned by ``batch_id``; write to it with ``append_batch``."""
    return lake.table(name, f"{ddl}, batch_id BIGINT", {"batch_id": "batch_id"})


def append_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a batch's rows. A retried batch overwrites its own partition, avoiding duplicates."""
    table.overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)))


@dataclass(frozen=True)
class ReplayFeed:
    """Historical rows to replay, and a non-null integer column that increases in arrival order."""

    history: DataFrame
    arrival: Column

    def slices(self, num_slices: int) -> list[DataFrame]:
        """Split the rows by arrival order into ``num_slices`` slices of roughly equal size."""
        percentiles = [i / num_slices for i in range(1, num_slices)]
        split_points = self.history.agg(
            F.percentile_approx(self.arrival, percentiles, 100)
        ).first()[0]
        start_conditions = [
            self.arrival >= point for point in split_points or [0] * len(percentiles)
        ]
        bounds = pairwise([F.lit(True), *start_conditions, F.lit(False)])
        return [
            self.history.filter(reached_start & ~reached_end)
            for reached_start, reached_end in bounds
        ]


def replay(
    build_writer: Callable[..., DataStreamWriter],
    lake: Lake,
    *feeds: ReplayFeed,
    num_batches: int = REPLAY_DELIVERIES,
) -> None:
    """Replay historical data through a streaming job as two or more batches of files.

    The job is stopped after each batch and resumes from its checkpoint for the next.
    """
    spark = lake.spark
    feed_dirs = [new_scratch_path(spark, "replay") for _ in feeds]
    write_tasks = [
        partial(slice_df.write.parquet, f"{feed_dir}/held-{batch_index}")
        for feed, feed_dir in zip(feeds, feed_dirs)
        for batch_index, slice_df in enumerate(feed.slices(num_batches))
    ]
    run_concurrently(spark, *write_tasks)
    for batch_index in range(num_batches):
        streams = []
        for feed, feed_dir in zip(feeds, feed_dirs):
            paths.rename(
                spark,
                f"{feed_dir}/held-{batch_index}",
                f"{feed_dir}/arrived-{batch_index}",
            )
            streams.append(
                read_parquet_stream(spark, f"{feed_dir}/arrived-*", feed.history.schema)
            )
        run_available_now(build_writer(*streams, lake))
