"""Policy rate analytics: monthly stance, rate cycles and reconciliation of the two rate sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.numbers import round_float_error
from tickframe.functions.signals import stance
from tickframe.operators.asof import asof_join
from tickframe.operators.rates import (
    rate_window,
    compute_monthly_changes,
    get_rate_moves,
)
from tickframe.operators.runs import with_run_number

# Published averages are rounded to two decimals, so allow half a unit in the last place.
PUBLISHED_PRECISION = 0.005


def classify_monthly_stance(rates: DataFrame) -> DataFrame:
    """Classify each month as tightening, easing or on hold; months without a decision are on hold."""
    change = round_float_error(F.col("change_bps"))
    return compute_monthly_changes(rates, carry=True).select(
        "rate_id",
        "month_end",
        F.col("month_end_rate").alias("carried_rate"),
        change.alias("change_bps"),
        stance(change).alias("stance"),
    )


def find_rate_cycles(rates: DataFrame) -> DataFrame:
    """Group consecutive rate moves in the same direction into cycles, with their length and size.

    A cycle ends only when the direction changes, regardless of the time between moves.
    """
    return (
        get_rate_moves(rates)
        .withColumn("stance", stance(F.col("move_bps")))
        .transform(with_run_number, "stance", rate_window())
        .groupBy("rate_id", F.col("run_no").cast("int").alias("cycle_no"), "stance")
        .agg(
            F.min("effective_date").alias("start_date"),
            F.max("effective_date").alias("end_date"),
            F.count("*").alias("move_count"),
            F.min_by("rate_before", "effective_date").alias("rate_before"),
            F.max_by("cash_rate_target", "effective_date").alias("rate_after"),
            F.sum("move_bps").alias("total_bps"),
        )
    )


def reconcile_monthly_rates(file_rates: DataFrame, rates: DataFrame) -> DataFrame:
    """Check that each published monthly average is within the range of rates in force that month.

    A mismatch indicates a missing or incorrectly recorded rate decision.
    """
    rate = F.col("cash_rate_target")
    month_end = F.last_day("effective_date").alias("month_end")
    published = (
        file_rates.groupBy("rate_id", month_end)
        .agg(F.max_by(rate, "line_no").alias("file_rate"))
        .withColumn("effective_date", F.trunc("month_end", "month"))
    )
    opening_rates = rates.select("rate_id", "effective_date", rate.alias("opening"))
    decision_stats = rates.groupBy("rate_id", month_end).agg(
        F.min(rate).alias("lowest"),
        F.max(rate).alias("highest"),
        F.bool_or(rate.isNull()).alias("has_hole"),
    )
    is_covered = F.col("opening").isNotNull() & ~F.col("has_hole").eqNullSafe(True)
    ranges = (
        asof_join(published, [opening_rates], "rate_id", "effective_date")
        .join(decision_stats, ["rate_id", "month_end"], "left")
        .select(
            "rate_id",
            "month_end",
            "file_rate",
            F.when(is_covered, F.least("opening", "lowest")).alias("lowest_rate"),
            F.when(is_covered, F.greatest("opening", "highest")).alias("highest_rate"),
        )
    )
    average = F.col("file_rate")
    excess = round_float_error(
        F.greatest(F.col("lowest_rate") - average, average - F.col("highest_rate"))
    )
    verdict = (
        F.when(excess.isNull(), "UNKNOWN")
        .when(excess > PUBLISHED_PRECISION, "MISMATCH")
        .otherwise("CONSISTENT")
    )
    return ranges.withColumn("verdict", verdict)
