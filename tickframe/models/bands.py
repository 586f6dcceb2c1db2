"""Fit three volatility bands per exchange from history instead of fixed 15% and 25% thresholds."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.operators.frames import join_null_safe
from tickframe.operators.instruments import with_listing
from tickframe.operators.series import with_volatility
from tickframe.runtime import materialize, scratch_tables

# Volatilities outside this range come from stale or erroneous prices.
PLAUSIBLE_VOLATILITY_RANGE = (0.01, 1.0)
BAND_MIN_VALUES = 100
# Relative tolerance by which the bands' squared error may exceed the optimum.
MAX_EXCESS = 0.05

_INITIAL_BINS_PER_UNIT = 1024.0
_REFINEMENT_FACTOR = 16
_SPLITS_PER_PASS = 32
_BIN_KEYS = ["exchange_id", "bins_per_unit", "bin"]


def fit_volatility_bands(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Cluster each exchange's plausible volatilities into three bands, minimizing squared error."""
    with_exchange = with_listing(with_volatility(bars), instruments, "exchange_id")
    values = with_exchange.select(
        "exchange_id", F.col("volatility_14d_ann").alias("value")
    )
    return split_into_three_bands(
        values.where(F.col("value").between(*PLAUSIBLE_VOLATILITY_RANGE))
    )


def split_into_three_bands(values: DataFrame) -> DataFrame:
    """Split each exchange's ``value`` column, which must lie between 0 and 1, into three bands."""
    member_count = F.sum("members")
    return (
        build_banded_histogram(values)
        .groupBy("exchange_id", "band_no")
        .agg(
            member_count.alias("member_count"),
            F.min("lowest").alias("lowest_volatility"),
            F.max("highest").alias("highest_volatility"),
            (F.sum(F.col("members") * F.col("centre")) / member_count).alias("centre"),
        )
    )


def build_banded_histogram(values: DataFrame) -> DataFrame:
    """Build an adaptive histogram of each exchange's values and assign each bin to a band.

    The optimal split points between bins are found exactly. If values are so concentrated that
    splitting inside a bin could noticeably reduce the error, only the bins with the largest squared
    error are refined. Each exchange has about a thousand bins, plus a few hundred per pass.
    """
    with scratch_tables(values.sparkSession) as materializer:
        values, scales = materializer(values), [_INITIAL_BINS_PER_UNIT]
        bins = _build_histogram(_assign_bins(values, F.lit(scales[0])))
        schema = f"{bins.schema.toDDL()}, band_no INT, is_coarse BOOLEAN"
        while True:
            banded_bins = materializer(
                bins.groupBy("exchange_id").applyInPandas(_assign_bands, schema)
            )
            coarse_bins = banded_bins.where("is_coarse").select(*_BIN_KEYS)
            if coarse_bins.isEmpty():
                return materialize(banded_bins, "bands")
            multiscale_values = _assign_bins(values, F.explode(F.lit(scales)))
            values_to_rebin = join_null_safe(
                multiscale_values, coarse_bins, _BIN_KEYS, "left_semi"
            )
            refined_bins = _build_histogram(
                _assign_bins(
                    values_to_rebin, F.col("bins_per_unit") * _REFINEMENT_FACTOR
                )
            )
            bins = (
                banded_bins.where("NOT is_coarse")
                .select(*refined_bins.columns)
                .union(refined_bins)
            )
            scales.append(scales[-1] * _REFINEMENT_FACTOR)


def _assign_bins(values: DataFrame, bins_per_unit: Column) -> DataFrame:
    scaled = F.col("value") * F.col("bins_per_unit")
    return values.withColumn("bins_per_unit", bins_per_unit).withColumn(
        "bin", scaled - scaled % 1
    )


def _build_histogram(binned: DataFrame) -> DataFrame:
    return binned.groupBy(*_BIN_KEYS).agg(
        F.count("*").alias("members"),
        F.avg("value").alias("centre"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def _assign_bands(bins: pd.DataFrame) -> pd.DataFrame:
    bins = bins.sort_values("lowest")
    counts = bins["members"].to_numpy(float)
    means = bins["centre"].to_numpy()
    band = _find_optimal_bands(counts, means) - 1
    band_means = np.bincount(band, counts * means) / np.bincount(band, counts)

    # Two split points divide at most two bins. Replacing those bins' values with their means changes
    # the root of the sum of squared errors (SSE) by at most the root of their within-bin SSE, which
    # gives a lower bound on the optimum.
    bin_sse = (
        counts * bins["variance"].where(bins["lowest"] < bins["highest"], 0).to_numpy()
    )
    total_sse = bin_sse.sum() + counts @ (means - band_means[band]) ** 2
    top_bins = np.argsort(bin_sse)[-_SPLITS_PER_PASS:]
    top_two_sse = bin_sse[top_bins[-2:]].sum()
    sse_lower_bound = (
        max(np.sqrt(max(total_sse - top_two_sse, 0)) - np.sqrt(top_two_sse), 0) ** 2
    )
    converged = top_two_sse == 0 or (
        len(bins) >= 3 and total_sse <= (1 + MAX_EXCESS) * sse_lower_bound
    )

    is_coarse = (
        np.isin(np.arange(len(bins)), top_bins) & (bin_sse > 0) & (not converged)
    )
    bins = bins.assign(band_no=band + 1, is_coarse=is_coarse)
    has_no_bands = counts.sum() < BAND_MIN_VALUES or (converged and len(bins) < 3)
    return bins.iloc[:0] if has_no_bands else bins


def _find_optimal_bands(counts: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Return each sorted bin's 1-based band, using the two splits that minimize squared error."""
    num_bins = len(counts)
    if num_bins < 3:
        return np.arange(1, num_bins + 1)
    cum_counts = np.concatenate([[0], np.cumsum(counts)])
    deviations = means - np.average(means, weights=counts)
    cum_sums = np.concatenate([[0], np.cumsum(counts * deviations)])

    def explained_sum_of_squares(start, end):
        return (cum_sums[end] - cum_sums[start]) ** 2 / (
            cum_counts[end] - cum_counts[start]
        )

    def find_second_split(first: int) -> tuple[float, int, int]:
        candidates = np.arange(first + 1, num_bins)
        gains = (
            explained_sum_of_squares(0, first)
            + explained_sum_of_squares(first, candidates)
            + explained_sum_of_squares(candidates, num_bins)
        )
        return gains.max(), first, candidates[gains.argmax()]

    _, *split_points = max(map(find_second_split, range(1, num_bins - 1)))
    return np.searchsorted(split_points, np.arange(num_bins), side="right") + 1
