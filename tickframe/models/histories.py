"""Collect each series' history into array columns and convert those arrays to NumPy.

A series has at most one bar per day, so array length is bounded by the number of calendar days.
Spark partitions the data by series, and each task processes one Arrow batch at a time.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators.series import with_returns

VECTOR_MIN_RETURNS = 60
PARTIAL_SUMS_SCHEMA = "row_no INT, sums ARRAY<DOUBLE>"

_SERIES_PER_BLOCK = 1024


def collect_series_arrays(bars: DataFrame, *columns: str) -> DataFrame:
    """Return one row per series with date-ordered arrays of epoch ``days`` and each column."""
    bar = F.struct(F.unix_date("trade_date").alias("days"), *columns)
    collected = bars.groupBy("series_id").agg(
        F.sort_array(F.collect_list(bar)).alias("bars")
    )
    return collected.select(
        "series_id", *(f"bars.{name}" for name in ("days", *columns))
    )


def build_return_histories(bars: DataFrame, min_returns: int) -> DataFrame:
    """Build the ``days`` and ``returns`` arrays for each series.

    Series with fewer than ``min_returns`` returns, or with only zero returns, are dropped.
    """
    returns = with_returns(bars).withColumnRenamed("log_return", "returns")
    has_nonzero_return = (F.array_max("returns") > 0) | (F.array_min("returns") < 0)
    return (
        collect_series_arrays(returns.filter(F.col("returns").isNotNull()), "returns")
        .withColumn("return_count", F.array_size("returns").cast("bigint"))
        .filter((F.col("return_count") >= min_returns) & has_nonzero_return)
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches so that a dense matrix of each slice's histories fits in memory."""
    for batch in batches:
        for offset in range(0, len(batch), _SERIES_PER_BLOCK):
            yield batch.slice(offset, _SERIES_PER_BLOCK)


def to_numpy_arrays(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow list column to NumPy arrays, mapping null elements to NaN."""
    return [entry.values.to_numpy(zero_copy_only=False) for entry in column]


def to_unit_vectors(
    histories: pa.RecordBatch | pa.Table, days: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Convert return histories to a matrix of L2-normalised rows, with zero for missing returns.

    The columns correspond to the sorted ``days``, which default to all days in ``histories``.
    Returns the matrix and those days.
    """
    series_days = to_numpy_arrays(histories["days"])
    returns = to_numpy_arrays(histories["returns"])
    if days is None:
        days = np.unique(np.concatenate(series_days))
    vectors = np.zeros((len(returns), len(days)))
    for vector, dates, values in zip(vectors, series_days, returns):
        vector[np.searchsorted(days, dates)] = values / np.linalg.norm(values)
    return vectors, days


def compute_partial_sums(matrices: Iterable[np.ndarray]) -> list[pa.RecordBatch]:
    """Sum one task's matrices into ``PARTIAL_SUMS_SCHEMA`` batches for ``total`` to aggregate."""
    matrix_sum = sum(matrices)
    if np.isscalar(matrix_sum):
        return []
    row_numbers = np.arange(len(matrix_sum), dtype=np.int32)
    return [pa.record_batch({"row_no": row_numbers, "sums": list(matrix_sum)})]


def total(partial_sums: DataFrame) -> np.ndarray:
    """Sum the per-task matrices on the executors and collect only the result to the driver."""
    vector_sum = Summarizer.sum(array_to_vector(F.col("sums"))).alias("sums")
    rows = partial_sums.groupBy("row_no").agg(vector_sum).collect()
    return np.array(
        [row.sums.toArray() for row in sorted(rows, key=lambda row: row.row_no)]
    )
