"""Detect return outliers by iterative sigma clipping, so large errors cannot mask smaller ones."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.models.histories import to_numpy_arrays, build_return_histories

OUTLIER_DEVIATIONS = 4.0

_CLIPPED_SCHEMA = "array<struct<position: int, round_no: int, z_score: double>>"
_CLIPPED_ARROW_TYPE = pa.list_(
    pa.struct({"position": pa.int32(), "round_no": pa.int32(), "z_score": pa.float64()})
)


def find_return_outliers(
    bars: DataFrame, z_threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Find returns whose absolute z-score among the remaining returns exceeds ``z_threshold``.

    Each series is clipped until no outliers remain, within one task and a single Spark pass.
    """

    def sigma_clip_batch(returns: pa.Array) -> pa.Array:
        clipped = [
            list(_sigma_clip(values, z_threshold))
            for values in to_numpy_arrays(returns)
        ]
        return pa.array(clipped, _CLIPPED_ARROW_TYPE)

    outliers = F.arrow_udf(sigma_clip_batch, _CLIPPED_SCHEMA)("returns")
    return (
        build_return_histories(bars, min_returns=2)
        .select("series_id", "days", "returns", F.inline(outliers))
        .select(
            "series_id",
            F.date_from_unix_date(F.get("days", "position")).alias("trade_date"),
            F.get("returns", "position").alias("log_return"),
            "round_no",
            "z_score",
        )
    )


def _sigma_clip(
    returns: np.ndarray, z_threshold: float
) -> Iterator[tuple[int, int, float]]:
    positions = np.arange(len(returns))
    for round_no in count(1):
        remaining = returns[positions]
        if len(remaining) < 2 or remaining.min() == remaining.max():
            return
        z_scores = (remaining - remaining.mean()) / remaining.std(ddof=1)
        is_outlier = np.abs(z_scores) > z_threshold
        if not is_outlier.any():
            return
        for position, z_score in zip(positions[is_outlier], z_scores[is_outlier]):
            yield position, round_no, z_score
        positions = positions[~is_outlier]
