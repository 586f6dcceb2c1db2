"""One-day historical value at risk (VaR) and expected shortfall per series, for sizing margin."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.signals import TOLERANCE
from tickframe.models.histories import (
    to_numpy_arrays,
    collect_series_arrays,
    split_batches,
)
from tickframe.operators.series import with_returns

HISTORY_RETURNS, MIN_HISTORY_RETURNS = 250, 100
# At 99% confidence, the tail is the worst 1 in 100 returns.
TAIL_SIZE_DIVISOR = 100

_TAIL_RISK_SCHEMA = """series_id STRING, day INT, log_return DOUBLE, history_count INT, value_at_risk DOUBLE,
    expected_shortfall DOUBLE"""


def compute_historical_var(bars: DataFrame) -> DataFrame:
    """Compute each bar's 99% VaR and expected shortfall, and flag losses that exceed the VaR.

    Both use the last ``HISTORY_RETURNS`` non-null returns before the bar, regardless of their age.
    """
    tail_risk = collect_series_arrays(with_returns(bars), "log_return").mapInArrow(
        _tail_risk_batches, _TAIL_RISK_SCHEMA
    )
    return tail_risk.select(
        "series_id",
        F.date_from_unix_date("day").alias("trade_date"),
        "history_count",
        "value_at_risk",
        "expected_shortfall",
        "log_return",
        (-F.col("log_return") - F.col("value_at_risk") > TOLERANCE).alias("is_breach"),
    )


def _tail_risk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches):
        counts, value_at_risk, shortfall = np.hstack(
            [*map(_compute_tail_risk, to_numpy_arrays(block["log_return"]))]
        )
        columns = {
            "series_id": block["series_id"].take(block["days"].value_parent_indices()),
            "day": block["days"].flatten(),
            "log_return": block["log_return"].flatten(),
            "history_count": counts.astype(np.int32),
            "value_at_risk": value_at_risk,
            "expected_shortfall": shortfall,
        }
        yield pa.record_batch(columns).filter(counts >= MIN_HISTORY_RETURNS)


def _compute_tail_risk(returns: np.ndarray) -> np.ndarray:
    """Return each bar's lookback size, VaR (smallest tail loss) and shortfall (mean tail loss)."""
    is_valid = ~np.isnan(returns)
    preceding_counts = np.cumsum(is_valid) - is_valid
    padded = np.append(np.full(HISTORY_RETURNS, np.inf), returns[is_valid])
    losses = -np.sort(sliding_window_view(padded, HISTORY_RETURNS)[preceding_counts])
    counts = np.minimum(preceding_counts, HISTORY_RETURNS)
    bar_idx = np.arange(len(returns))
    var_idx = np.maximum(counts - 1, 0) // TAIL_SIZE_DIVISOR
    tail_sums = losses[:, : var_idx.max() + 1].cumsum(axis=1)
    return np.array(
        [counts, losses[bar_idx, var_idx], tail_sums[bar_idx, var_idx] / (var_idx + 1)]
    )
