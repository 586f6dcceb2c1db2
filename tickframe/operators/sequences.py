"""Order-dependent operations on groups of any size, such as all fetches of one rate.

A plain window would sort an entire group in one task. Instead, each group is split into contiguous
chunks that are processed in parallel, and only one or two rows per chunk go to a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickframe.runtime import materialize, temp_table

# A chunk size near the square root of the longest expected sequence keeps both the rows per chunk
# and the number of chunks small.
ARRIVAL_CHUNK_BITS = 18


@dataclass(frozen=True)
class ChunkedOrder:
    """An ordering of rows, grouped by non-null ``keys``, sorted by ``order`` and split into chunks.

    ``chunk`` must be non-decreasing in the sort order. If it is omitted, the rows are
    range-partitioned into chunks of roughly equal size.
    """

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column | None = None

    def chunked(self, df: DataFrame) -> DataFrame:
        """Add ``_chunk``. Range bounds are sampled, so ranges are materialized to keep them stable."""
        if self.chunk is not None:
            return df.withColumn("_chunk", self.chunk)
        with temp_table(df, "unordered") as staged:
            partitioned = staged.repartitionByRange(*self.keys, *self.order)
            return materialize(
                partitioned.withColumn("_chunk", F.spark_partition_id()), "chunks"
            )

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous``, a struct of the preceding row's ``columns``; null on a group's first row."""
        row = F.struct(*columns)
        chunk_window = self._in_chunk()
        is_interior_row = F.lag(F.lit(True)).over(chunk_window) & F.lead(
            F.lit(True)
        ).over(chunk_window)
        # Interior rows stay partitioned by chunk. Boundary rows share the group's null ``_lane``
        # partition, where each chunk's first row follows the previous chunk's last row.
        boundary_window = Window.partitionBy(*self.keys, "_lane").orderBy(*self.order)
        return (
            self.chunked(df)
            .select(
                "*",
                F.lag(row).over(chunk_window).alias("previous"),
                F.when(is_interior_row, F.col("_chunk")).alias("_lane"),
            )
            .withColumn(
                "previous", F.coalesce("previous", F.lag(row).over(boundary_window))
            )
            .drop("_chunk", "_lane")
        )

    def with_running_sum(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running sum of ``value``, which must be non-null. Scans ``df`` twice."""
        return self._with_running(
            df,
            output_col,
            F.sum,
            value,
            lambda prefix, chunk_sum: F.coalesce(prefix + chunk_sum, chunk_sum),
        )

    def with_running_max(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the running maximum of ``value``, including the current row. Scans ``df`` twice."""
        return self._with_running(df, output_col, F.max, value, F.greatest)

    def _in_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_chunk").orderBy(*self.order)

    def _with_running(
        self,
        df: DataFrame,
        output_col: str,
        aggregate: Callable[[Column], Column],
        value: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        chunked = self.chunked(df)
        group_window = Window.partitionBy(*self.keys).orderBy("_chunk")
        preceding_chunks = group_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggregates = (
            chunked.groupBy(*self.keys, "_chunk")
            .agg(aggregate(value).alias("_before"))
            .withColumn("_before", aggregate(F.col("_before")).over(preceding_chunks))
        )
        running_window = self._in_chunk().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            chunked.join(prefix_aggregates, [*self.keys, "_chunk"])
            .withColumn(
                output_col,
                combine(F.col("_before"), aggregate(value).over(running_window)),
            )
            .drop("_chunk", "_before")
        )


def chunked_arrival_order(*keys: str) -> ChunkedOrder:
    """Order deliveries by ``ingest_seq``. Drop exact duplicates first to bound the chunk size."""
    return ChunkedOrder(
        keys, ["ingest_seq"], F.shiftright("ingest_seq", ARRIVAL_CHUNK_BITS)
    )


def chunked_fetch_order(*keys: str, then: str = "fetch_id") -> ChunkedOrder:
    """Order fetches by ``fetched_at``, breaking ties by the column ``then``."""
    return ChunkedOrder(keys, ["fetched_at", then])
