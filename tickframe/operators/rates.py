"""Policy rates as step functions: month-end values, changes, and as-of joins to daily bars.

The input has one row per ``rate_id`` and ``effective_date``, so the size of each window partition
is bounded by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickframe.functions.dates import month_index
from tickframe.functions.numbers import change_in_bps, round_float_error
from tickframe.operators.asof import asof_join
from tickframe.operators.series import last_non_null, previous


def rate_window(date_col: str = "effective_date") -> WindowSpec:
    """Return a window partitioned by ``rate_id`` and ordered by ``date_col``."""
    return Window.partitionBy("rate_id").orderBy(date_col)


def get_month_end_rates(rates: DataFrame) -> DataFrame:
    """Return the last non-null rate of every month between a rate's first and last rows.

    Months without a rate decision are included, with a null ``month_end_rate``.
    """
    month_end = F.col("month_end")
    observed_months = (
        rates.repartition("rate_id")
        .groupBy("rate_id", F.last_day("effective_date").alias("month_end"))
        .agg(last_non_null("cash_rate_target", "effective_date").alias("level"))
    )
    next_month_end = F.lead(month_end).over(rate_window("month_end"))
    gap_months = F.coalesce(
        month_index(next_month_end) - month_index(month_end) - 1, F.lit(0)
    )
    return (
        observed_months.withColumn("empty_months", gap_months)
        .withColumn("step", F.explode(F.sequence(F.lit(0), "empty_months")))
        .select(
            "rate_id",
            F.last_day(F.add_months(month_end, "step")).alias("month_end"),
            F.when(F.col("step") == 0, F.col("level")).alias("month_end_rate"),
        )
    )


def compute_monthly_changes(rates: DataFrame, carry: bool = False) -> DataFrame:
    """Return month-end rates with ``change_bps``, the month-over-month change.

    The change is null for a month without a rate and for the month after it. With ``carry``, the
    last known rate is forward-filled instead, so the missing month has a change of zero.
    """
    monthly_rates = get_month_end_rates(rates)
    window = rate_window("month_end")
    rate = F.col("month_end_rate")
    if carry:
        monthly_rates = monthly_rates.withColumn(
            "month_end_rate", F.last(rate, ignorenulls=True).over(window)
        )
    return monthly_rates.withColumn(
        "change_bps", change_in_bps(rate, F.lag(rate).over(window))
    )


def get_rate_moves(rates: DataFrame) -> DataFrame:
    """Return the decisions that changed a rate, with ``rate_before`` and ``move_bps``."""
    rate = F.col("cash_rate_target")
    return (
        rates.filter(rate.isNotNull())
        .withColumn("rate_before", F.lag(rate).over(rate_window()))
        .withColumn(
            "move_bps", round_float_error(change_in_bps(rate, F.col("rate_before")))
        )
        .filter(F.col("move_bps") != 0)
    )


def with_policy_rate(
    bars: DataFrame,
    rates: DataFrame,
    days: DataFrame | None = None,
    carry: bool = False,
    via: str | None = None,
) -> DataFrame:
    """Add ``cash_rate_target`` and ``rate_mom_change_bps`` as of each bar's trade date.

    A month's change takes effect on its last calendar day, which avoids look-ahead bias. See
    ``asof_join`` for ``days`` and ``via``, and ``compute_monthly_changes`` for ``carry``.
    """
    changes = compute_monthly_changes(rates, carry).select(
        "rate_id",
        F.col("month_end").alias("trade_date"),
        F.col("change_bps").alias("rate_mom_change_bps"),
    )
    return asof_join(
        bars, [_to_rate_timeline(rates), changes], "rate_id", "trade_date", days, via
    )


def with_effective_rate(
    bars: DataFrame, rates: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Add only ``cash_rate_target``, the rate in effect on each bar's trade date."""
    return asof_join(bars, [_to_rate_timeline(rates)], "rate_id", "trade_date", days)


def with_rate_change(bars: DataFrame) -> DataFrame:
    """Add ``step_bps``, the rate change since the previous bar; null where ``rate_id`` changes."""
    change = round_float_error(
        change_in_bps(F.col("cash_rate_target"), previous("cash_rate_target"))
    )
    return bars.withColumn(
        "step_bps", F.when(F.col("rate_id") == previous("rate_id"), change)
    )


def _to_rate_timeline(rates: DataFrame) -> DataFrame:
    return rates.select(
        "rate_id", F.col("effective_date").alias("trade_date"), "cash_rate_target"
    )
