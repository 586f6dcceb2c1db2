"""Classification rules for volatility status, trend, rate stance and material rate moves."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickframe.functions.numbers import round_float_error

# Annualised volatility thresholds for monitoring (amber) and escalating (red) a series.
AMBER_THRESHOLD = 0.15
RED_THRESHOLD = 0.25
MATERIAL_MOVE_BPS = 25
# Tolerance for floating-point equality comparisons.
TOLERANCE = 1e-9

GREEN = "GREEN"
AMBER = "AMBER"
RED = "RED"
NO_DATA = "NO_DATA"


def volatility_status(
    volatility: Column,
    amber_from: float = AMBER_THRESHOLD,
    red_from: float = RED_THRESHOLD,
) -> Column:
    """Classify annualised volatility as GREEN, AMBER or RED; NO_DATA if it is null or NaN."""
    return (
        F.when(volatility.isNull() | F.isnan(volatility), NO_DATA)
        .when(volatility >= red_from, RED)
        .when(volatility >= amber_from, AMBER)
        .otherwise(GREEN)
    )


def is_escalation(previous_status: Column, status: Column) -> Column:
    """Return whether the status worsened. Transitions to or from NO_DATA are not escalations."""
    green_to_elevated = (previous_status == GREEN) & status.isin(AMBER, RED)
    amber_to_red = (previous_status == AMBER) & (status == RED)
    return F.coalesce(green_to_elevated | amber_to_red, F.lit(False))


def classify_trend(close: Column, mean: Column) -> Column:
    """Classify a close as UP, DOWN or FLAT relative to its rolling mean; null if either is null."""
    return (
        F.when(F.abs(close - mean) <= F.abs(mean) * TOLERANCE, "FLAT")
        .when(close > mean, "UP")
        .when(close < mean, "DOWN")
    )


def stance(change_bps: Column) -> Column:
    """Classify a rate change as TIGHTENING, EASING or ON_HOLD; null if the change is null."""
    return (
        F.when(change_bps > 0, "TIGHTENING")
        .when(change_bps < 0, "EASING")
        .when(change_bps == 0, "ON_HOLD")
    )


def is_material_move(
    change_bps: Column, threshold_bps: float = MATERIAL_MOVE_BPS
) -> Column:
    """Return whether the absolute rate change is at least ``threshold_bps``."""
    return F.abs(round_float_error(change_bps)) >= threshold_bps


def classify_rate_move(change_bps: Column) -> Column:
    """Return ``Cut`` for a negative rate change, otherwise ``Hike``."""
    return F.when(change_bps < 0, "Cut").otherwise("Hike")
