"""Fit GARCH(1,1) per series to estimate shock persistence and forecast next-day volatility."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.numbers import annualise
from tickframe.models.histories import to_numpy_arrays, build_return_histories

GARCH_MIN_RETURNS = 250
MAX_PERSISTENCE = 0.999
COARSE_STEP, FINE_STEP = 0.02, 0.004

_FIT_COLUMNS = ("alpha", "beta", "log_likelihood", "next_variance")


def fit_garch(bars: DataFrame, min_returns: int = GARCH_MIN_RETURNS) -> DataFrame:
    """Fit ``h' = (1 − alpha − beta) × V + alpha × r² + beta × h`` by maximum likelihood.

    V is the series' mean squared return. Price errors make the likelihood multimodal, so a coarse
    grid search covers the whole feasible region before a fine search around the best point.
    """
    schema = "series_id STRING, return_count BIGINT, " + ", ".join(
        f"{c} DOUBLE" for c in _FIT_COLUMNS
    )
    fitted = (
        build_return_histories(bars, min_returns)
        .drop("days")
        .mapInArrow(_fit_batches, schema)
    )
    next_volatility = annualise(F.sqrt("next_variance"))
    return fitted.withColumn("next_volatility", next_volatility).drop("next_variance")


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fits = np.array(
            [_fit_series(returns) for returns in to_numpy_arrays(batch["returns"])]
        )
        passthrough_columns = {
            name: batch[name] for name in ("series_id", "return_count")
        }
        yield pa.record_batch(
            {**passthrough_columns, **dict(zip(_FIT_COLUMNS, fits.T))}
        )


def _fit_series(returns: np.ndarray) -> tuple[float, float, float, float]:
    mean_square = np.mean(returns**2)
    scaled_squares = returns**2 / mean_square
    coarse_grid = np.arange(0, 1, COARSE_STEP)
    _, alpha, beta, _ = _grid_search(scaled_squares, coarse_grid, coarse_grid)
    steps = round(COARSE_STEP / FINE_STEP)
    fine_offsets = np.arange(1 - steps, steps) * FINE_STEP
    loss, alpha, beta, variance = _grid_search(
        scaled_squares, alpha + fine_offsets, beta + fine_offsets
    )
    log_likelihood = -(loss + len(returns) * np.log(mean_square)) / 2
    return alpha, beta, log_likelihood, variance * mean_square


def _grid_search(
    scaled_squares: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, float, float, float]:
    """Return the minimum loss over the feasible pairs, with its alpha, beta and next variance.

    In units of V the variance is ``1 + alpha × shocks``, where the decaying sum of past shocks
    depends only on beta. The recursion therefore runs once per beta, not once per pair.
    """
    alphas = alphas[alphas >= 0]
    betas = betas[betas >= 0]
    shocks = np.zeros((len(betas), len(scaled_squares) + 1))
    shocks[:, 1:] = scaled_squares - 1
    lag = 1
    while lag < len(scaled_squares):
        shocks[:, lag:] += betas[:, None] ** lag * shocks[:, :-lag]
        lag *= 2

    candidates = []
    for alpha in alphas:
        num_feasible = np.count_nonzero(alpha + betas <= MAX_PERSISTENCE)
        if num_feasible:
            variances = 1 + alpha * shocks[:num_feasible]
            losses = (
                np.log(variances[:, :-1]) + scaled_squares / variances[:, :-1]
            ).sum(axis=1)
            best = losses.argmin()
            candidates.append((losses[best], alpha, betas[best], variances[best, -1]))
    return min(candidates)
