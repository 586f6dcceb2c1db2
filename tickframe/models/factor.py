"""Estimate the market factor as the first uncentered principal component of daily returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.models.histories import (
    PARTIAL_SUMS_SCHEMA,
    split_batches,
    compute_partial_sums,
    total,
    to_unit_vectors,
)

# Size limit for the matrix that is broadcast and aggregated: 8 MB, regardless of the series count.
MAX_BASIS_CELLS = 1_000_000
MIN_BASIS_WIDTH = 8
MAX_PASSES = 500
RESIDUAL_TOLERANCE = 1e-10


def compute_factor_loadings(
    histories: DataFrame, max_cells: int = MAX_BASIS_CELLS
) -> DataFrame:
    """Compute each series' loading, from −1 to 1, on the top component of the unit return vectors.

    ``histories`` is scanned several times. The sign is chosen so the loadings' sum is non-negative.
    """
    norm = F.sqrt(F.aggregate("returns", F.lit(0.0), lambda acc, x: acc + x * x))
    daily_sums = (
        histories.withColumn("length", norm)
        .select("length", F.inline(F.arrays_zip("days", "returns")))
        .groupBy("days")
        .agg(F.sum(F.col("returns") / F.col("length")))
        .collect()
    )
    if not daily_sums:
        return histories.select(
            "series_id", "return_count", F.lit(0.0).alias("loading")
        )
    days, vector_sum = map(np.array, zip(*sorted(daily_sums)))
    factor = _leading_eigenvector(histories, days, max_cells)
    if vector_sum @ factor < 0:
        factor = -factor

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            loadings = np.clip(to_unit_vectors(batch, days)[0] @ factor, -1, 1)
            yield batch.select(["series_id", "return_count"]).append_column(
                "loading", loadings
            )

    return histories.mapInArrow(
        project, "series_id STRING, return_count BIGINT, loading DOUBLE"
    )


def _leading_eigenvector(
    histories: DataFrame, days: np.ndarray, max_cells: int
) -> np.ndarray:
    """Find the leading eigenvector of the Gram matrix by subspace iteration.

    For up to about four years of data, the basis spans all days and a single pass is exact.
    """
    width = min(len(days), max(MIN_BASIS_WIDTH, max_cells // len(days)))
    if width == len(days):
        basis = np.eye(width)
    else:
        basis = np.linalg.qr(
            np.random.default_rng(0).standard_normal((len(days), width))
        )[0]
    for _ in range(MAX_PASSES):
        product = _multiply_by_gram_matrix(histories, days, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        leading_vector = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            product @ eigenvectors[:, -1] - eigenvalues[-1] * leading_vector
        )
        if residual <= RESIDUAL_TOLERANCE * eigenvalues[-1]:
            return leading_vector
        basis = np.linalg.qr(product)[0]
    raise ArithmeticError(f"No leading factor stood out after {MAX_PASSES} passes")


def _multiply_by_gram_matrix(
    histories: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    broadcast_basis = histories.sparkSession.sparkContext.broadcast(basis)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (to_unit_vectors(batch, days)[0] for batch in split_batches(batches))
        yield from compute_partial_sums(
            block.T @ (block @ broadcast_basis.value) for block in blocks
        )

    try:
        return total(histories.mapInArrow(multiply, PARTIAL_SUMS_SCHEMA))
    finally:
        broadcast_basis.unpersist()
