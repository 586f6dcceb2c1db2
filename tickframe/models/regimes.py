"""Detect calm, elevated and stressed regimes with one hidden Markov model fitted to all series.

Each day has three signals: the return scaled by the series' median nonzero absolute return, the
log volume relative to the series' median, and whether the policy rate changed. Missing signals are
omitted from the day's likelihood. Each Baum-Welch iteration is one Spark job: tasks run the
forward-backward algorithm on their series and return sufficient statistics per regime.

Labels use the full history, so they have look-ahead bias and must not be used as a trading signal.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.models.histories import (
    PARTIAL_SUMS_SCHEMA,
    to_numpy_arrays,
    collect_series_arrays,
    split_batches,
    compute_partial_sums,
    total,
)
from tickframe.operators.rates import with_rate_change
from tickframe.operators.series import full_series_window, with_returns
from tickframe.runtime import materialize

REGIMES = ("CALM", "ELEVATED", "STRESSED")
MAX_EM_ITERATIONS = 1000
# Stop fitting once an iteration improves the mean log-likelihood per day by less than this.
CONVERGENCE_TOLERANCE = 1e-3
# Clip observations to these bounds so that a bad price cannot be fitted as a separate regime.
LARGEST_MOVE, LARGEST_ACTIVITY = 12.0, 3.0

_SIGNALS = ("move", "activity", "rate_moved")
_MIN_VARIANCE = 0.01
_LABELS_SCHEMA = "series_id STRING, day INT, regime_no INT, regime_probability DOUBLE"


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters, with one entry or row per regime. ``move`` has zero mean in every regime."""

    start: np.ndarray
    transitions: np.ndarray
    move_variance: np.ndarray
    activity_mean: np.ndarray
    activity_variance: np.ndarray
    rate_move_chance: np.ndarray

    def likelihoods(self, signals: np.ndarray) -> np.ndarray:
        """Return each day's emission likelihood under each regime, up to a constant factor."""
        move, activity, rate_moved = signals[..., None]
        squared_error = (activity - self.activity_mean) ** 2
        log_terms = (
            -(np.log(self.move_variance) + move**2 / self.move_variance) / 2,
            -(np.log(self.activity_variance) + squared_error / self.activity_variance)
            / 2,
            rate_moved * np.log(self.rate_move_chance),
            (1 - rate_moved) * np.log1p(-self.rate_move_chance),
        )
        return (
            np.exp(sum(np.where(np.isnan(term), 0, term) for term in log_terms))
            + 1e-300
        )


INITIAL_MODEL = RegimeModel(
    start=np.array([0.6, 0.3, 0.1]),
    transitions=np.full((3, 3), 0.02) + 0.94 * np.eye(3),
    move_variance=np.array([1.5, 4.0, 16.0]),
    activity_mean=np.array([-0.1, 0.0, 0.3]),
    activity_variance=np.full(3, 0.3),
    rate_move_chance=np.full(3, 0.02),
)


def detect_market_regimes(bars: DataFrame) -> DataFrame:
    """Fit the model and label each bar with a regime. Requires a ``cash_rate_target`` column."""
    histories = materialize(build_signal_histories(bars), "regime-signals")
    return predict_regimes(histories, fit_regimes(histories))


def build_signal_histories(bars: DataFrame) -> DataFrame:
    """Return one row per series with arrays of the three daily signals, normalised per series."""
    log_return = F.col("log_return")
    volume = F.col("volume")
    abs_return = F.when(log_return != 0, F.abs(log_return))
    log_volume = F.log(volume)
    signals = with_rate_change(with_returns(bars)).withColumns(
        {
            "move": log_return
            / F.percentile(abs_return, 0.5).over(full_series_window()),
            "activity": log_volume
            - F.percentile(log_volume, 0.5).over(full_series_window()),
            "rate_moved": (F.col("step_bps") != 0).cast("double"),
        }
    )
    return collect_series_arrays(signals, *_SIGNALS)


def fit_regimes(
    histories: DataFrame, max_steps: int = MAX_EM_ITERATIONS
) -> RegimeModel:
    """Run expectation-maximisation over all series from ``INITIAL_MODEL`` until convergence."""
    model = INITIAL_MODEL
    prev_log_likelihood = -np.inf
    for _ in range(max_steps):
        stats = total(
            histories.mapInArrow(partial(_expectation_step, model), PARTIAL_SUMS_SCHEMA)
        )
        if not len(stats):
            return model
        model, log_likelihood = _maximisation_step(stats)
        if log_likelihood - prev_log_likelihood < CONVERGENCE_TOLERANCE:
            return model
        prev_log_likelihood = log_likelihood
    raise ArithmeticError(f"The regime model did not converge in {max_steps} steps")


def predict_regimes(histories: DataFrame, model: RegimeModel) -> DataFrame:
    """Return each day's most probable regime and its posterior probability.

    Hidden states are mapped to ``REGIMES`` in order of increasing ``move_variance``.
    """
    variance_ranks = model.move_variance.argsort().argsort().astype(np.int32)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, signals, valid_mask in _iter_padded_blocks(batches):
            posteriors = _forward_backward(model, signals, valid_mask)[0].swapaxes(
                0, 1
            )[valid_mask.T]
            columns = {
                "series_id": block["series_id"].take(np.nonzero(valid_mask.T)[0]),
                "day": block["days"].flatten(),
                "regime_no": variance_ranks[posteriors.argmax(axis=1)],
                "regime_probability": posteriors.max(axis=1).clip(max=1),
            }
            yield pa.record_batch(columns)

    return histories.mapInArrow(predict_batches, _LABELS_SCHEMA).select(
        "series_id",
        F.date_from_unix_date("day").alias("trade_date"),
        F.get(F.lit(list(REGIMES)), "regime_no").alias("regime"),
        "regime_probability",
    )


def _iter_padded_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each block, its NaN-padded (signal, day, series) array, and a mask of valid days."""
    for block in split_batches(batches):
        lengths = block["days"].value_lengths().to_numpy()
        valid_mask = np.arange(lengths.max())[:, None] < lengths
        signals = np.full((len(_SIGNALS), *valid_mask.shape), np.nan)
        for padded, name in zip(signals, _SIGNALS):
            padded.T[valid_mask.T] = np.concatenate(to_numpy_arrays(block[name]))
        signals[0] = signals[0].clip(-LARGEST_MOVE, LARGEST_MOVE)
        signals[1] = signals[1].clip(-LARGEST_ACTIVITY, LARGEST_ACTIVITY)
        yield block, signals, valid_mask


def _forward_backward(
    model: RegimeModel, signals: np.ndarray, valid_mask: np.ndarray
) -> tuple:
    """Return daily regime posteriors, expected transition counts and daily log-likelihoods."""
    likelihoods = model.likelihoods(signals)
    forward = np.empty_like(likelihoods)
    scales = np.empty((*valid_mask.shape, 1))
    prior = model.start
    for day, likelihood in enumerate(likelihoods):
        joint = prior * likelihood
        scales[day] = joint.sum(axis=1, keepdims=True)
        forward[day] = joint / scales[day]
        prior = forward[day] @ model.transitions

    likelihoods /= scales
    backward = np.ones_like(forward)
    for day in range(len(likelihoods) - 1, 0, -1):
        backward[day - 1] = (likelihoods[day] * backward[day]) @ model.transitions.T
    weighted_backward = (likelihoods * backward)[1:][valid_mask[1:]]
    transitions = model.transitions * (
        forward[:-1][valid_mask[1:]].T @ weighted_backward
    )
    return forward * backward, transitions, np.log(scales[valid_mask][:, 0])


def _expectation_step(
    model: RegimeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one task's expected sufficient statistics, with one column per regime.

    The rows hold the initial state counts, the transition counts from each regime, and then the
    count, sum and sum of squares of each signal and of the log-likelihood.
    """

    def compute_block_stats(signals: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
        posteriors, transitions, log_likelihoods = _forward_backward(
            model, signals, valid_mask
        )
        values = np.array([*signals[:, valid_mask], log_likelihoods])
        moments = np.nan_to_num(
            np.stack([~np.isnan(values), values, values**2], axis=1)
        )
        weighted_moments = moments.reshape(-1, values.shape[1]) @ posteriors[valid_mask]
        return np.vstack([posteriors[0].sum(axis=0), transitions, weighted_moments])

    yield from compute_partial_sums(
        compute_block_stats(signals, valid_mask)
        for _, signals, valid_mask in _iter_padded_blocks(batches)
    )


def _maximisation_step(stats: np.ndarray) -> tuple[RegimeModel, float]:
    """Return the re-estimated model and the previous model's mean log-likelihood per day.

    Add-one smoothing keeps the parameters defined for a regime with no observations.
    """
    start_counts, transitions, moments = np.split(stats, [1, 1 + len(REGIMES)])
    moves, activity, rate_moves, log_likelihood = moments.reshape(-1, 3, len(REGIMES))
    activity_mean = activity[1] / (activity[0] + 1)
    model = RegimeModel(
        start=(start_counts[0] + 1) / (start_counts[0] + 1).sum(),
        transitions=(transitions + 1) / (transitions + 1).sum(axis=1, keepdims=True),
        move_variance=((moves[2] + INITIAL_MODEL.move_variance) / (moves[0] + 1)).clip(
            _MIN_VARIANCE
        ),
        activity_mean=activity_mean,
        activity_variance=(activity[2] / (activity[0] + 1) - activity_mean**2).clip(
            _MIN_VARIANCE
        ),
        rate_move_chance=(rate_moves[1] + 1) / (rate_moves[0] + 2),
    )
    return model, log_likelihood[1].sum() / log_likelihood[0].sum()
