"""Coverage checks against the trading calendar: freshness, gaps, provisional bars and latency."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.dates import month_index
from tickframe.operators.asof import asof_join
from tickframe.operators.frames import join_null_safe, union_all
from tickframe.operators.instruments import with_listing
from tickframe.operators.series import (
    LOOKBACK_DAYS,
    series_window,
    series_lead,
    is_latest_bar,
    previous,
)
from tickframe.runtime import repartition_by_keys
from tickframe.schemas import BAR_KEY

DUE_MINUTES_AFTER_CLOSE = 60


def freshness(
    instruments: DataFrame,
    deliveries: DataFrame,
    calendar: DataFrame,
    as_of: datetime.date,
) -> DataFrame:
    """Return each instrument's freshness status and lag in sessions, using dates before ``as_of``."""
    is_past = F.col("trade_date") < F.lit(as_of)
    last_bar_date = F.max("trade_date").alias("last_bar_date")
    last_bars = deliveries.filter(is_past).groupBy("series_id").agg(last_bar_date)
    instrument_dates = (
        instruments.select("series_id", "exchange_id")
        .join(last_bars, "series_id", "left")
        .withColumn("trade_date", F.coalesce("last_bar_date", F.lit(as_of)))
    )
    has_bars = F.col("last_bar_date").isNotNull()
    status = (
        F.when(~has_bars, "NO_BARS")
        .when(F.col("last_session").isNull(), "NO_CALENDAR")
        .when(F.col("later_sessions") > 0, "STALE")
        .otherwise("FRESH")
    )
    sessions = _build_remaining_sessions_timeline(calendar.filter(is_past))
    return asof_join(instrument_dates, [sessions], "exchange_id", "trade_date").select(
        "series_id",
        "exchange_id",
        "last_bar_date",
        F.col("last_session").alias("expected_date"),
        F.when(has_bars, F.col("later_sessions")).alias("sessions_behind"),
        status.alias("freshness"),
    )


def missing_sessions(
    deliveries: DataFrame, instruments: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Find ranges of consecutive sessions with no bar between each series' first and last bar.

    Deliveries are aggregated into a bitmask of days per series and month before the shuffle, and
    only the missing sessions are sorted.
    """
    day, month = F.col("trade_date"), F.col("month")
    day_bit = F.expr("shiftleft(1L, day(trade_date))")
    month_window = Window.partitionBy("series_id").orderBy(month)
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    monthly_bitmasks = (
        deliveries.groupBy("series_id", month_index(day).alias("month"))
        .agg(
            F.bit_or(day_bit).alias("days"),
            F.min(day).alias("first"),
            F.max(day).alias("last"),
        )
        .transform(with_listing, instruments, "exchange_id")
        .withColumns(
            {
                "first": F.min("first").over(full_window),
                "last": F.max("last").over(full_window),
                "silent_through": F.coalesce(
                    F.lead(month).over(month_window) - 1, month
                ),
            }
        )
        .withColumn("session_month", F.explode(F.sequence(month, "silent_through")))
    )
    sessions = _number_sessions(calendar).withColumn("session_month", month_index(day))
    has_bar = (F.col("session_month") == month) & (
        F.col("days").bitwiseAND(day_bit) != 0
    )
    return (
        monthly_bitmasks.join(sessions, ["exchange_id", "session_month"])
        .filter(~has_bar & day.between(F.col("first"), F.col("last")))
        .withColumn(
            "gap_no", F.col("session_no") - F.row_number().over(series_window())
        )
        .groupBy("series_id", "exchange_id", "gap_no")
        .agg(
            F.min(day).alias("gap_start"),
            F.max(day).alias("gap_end"),
            F.count("*").alias("missing_sessions"),
        )
        .drop("gap_no")
    )


def with_session_hours(
    bars: DataFrame, instruments: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add the session's ``opens_at`` and ``closes_at``, dropping bars with no matching session.

    Deduplicate first: duplicate rows compress too well for adaptive query execution to detect
    the skew they cause.
    """
    bars_with_exchange = with_listing(bars, instruments, "exchange_id")
    return join_null_safe(bars_with_exchange, calendar, ["exchange_id", "trade_date"])


def find_provisional_bars(
    bars: DataFrame, instruments: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return bars whose latest version was fetched before the session closed."""
    return (
        bars.withColumn("is_latest_bar", is_latest_bar())
        .transform(with_session_hours, instruments, calendar)
        .filter(F.col("fetched_at") < F.col("closes_at"))
        .select(*BAR_KEY, "close_price", "fetched_at", "closes_at", "is_latest_bar")
    )


def compute_delivery_latency(
    deliveries: DataFrame,
    instruments: DataFrame,
    calendar: DataFrame,
    as_of: datetime.date,
    sla_minutes: int = DUE_MINUTES_AFTER_CLOSE,
) -> DataFrame:
    """Count on-time, late, snapshot-only and missing bars for each session before ``as_of``.

    Latency is measured from the session close to the first version fetched at or after it. Every
    listed series is expected to deliver a bar per session from its first bar onwards, for as long
    as it stays listed, so an outage shows up as missing bars.
    """
    fetched_at = F.col("fetched_at")
    closes_at = F.col("closes_at")
    latency = F.col("wait")
    minutes_after_close = (F.unix_micros(fetched_at) - F.unix_micros(closes_at)) / 60e6
    bar_latencies = (
        deliveries.select(*BAR_KEY, "fetched_at")
        .distinct()
        .transform(with_session_hours, instruments, calendar)
        .groupBy("exchange_id", *BAR_KEY)
        .agg(F.min(F.when(fetched_at >= closes_at, minutes_after_close)).alias("wait"))
    )
    first_bars = deliveries.groupBy("series_id").agg(
        F.min("trade_date").alias("trade_date")
    )
    facts = {
        "landed": bar_latencies,
        "started": with_listing(first_bars, instruments, "exchange_id"),
        "sessions": calendar.select("exchange_id", "trade_date"),
    }
    expected_bars = F.sum("started").over(
        Window.partitionBy("exchange_id").orderBy("trade_date")
    )
    return (
        union_all(df.withColumn("fact", F.lit(name)) for name, df in facts.items())
        .filter(F.col("trade_date") < F.lit(as_of))
        .groupBy("exchange_id", "trade_date")
        .agg(
            F.count_if(latency <= sla_minutes).alias("on_time_bars"),
            F.count_if(latency > sla_minutes).alias("late_bars"),
            F.count_if((F.col("fact") == "landed") & latency.isNull()).alias(
                "snapshot_only_bars"
            ),
            F.max(latency).alias("wait"),
            *(F.count_if(F.col("fact") == name).alias(name) for name in facts),
        )
        .withColumns(
            {
                "missing_bars": expected_bars - F.col("landed"),
                "longest_wait_minutes": latency,
            }
        )
        .filter("sessions > 0")
        .drop("wait", *facts)
    )


def active_series(
    deliveries: DataFrame, instruments: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Count rows and distinct series per exchange and day over a rolling ``lookback_days`` window.

    A series contributes +1 when it enters the window and -1 when its latest bar expires from it.
    The running sum of these deltas is exact, and cheaper than merging a daily sketch into every
    window that contains that day.
    """
    day = F.col("trade_date")
    row_count = F.col("count")
    expiry_date = F.date_add(day, lookback_days + 1)
    already_active = F.datediff(day, previous("trade_date")) <= lookback_days
    stays_active = series_lead("trade_date") < expiry_date
    bar_counts = repartition_by_keys(deliveries.groupBy(*BAR_KEY).count(), "series_id")
    deltas = with_listing(bar_counts, instruments, "exchange_id").select(
        "exchange_id",
        "trade_date",
        row_count,
        F.when(already_active, 0).otherwise(1).alias("entering"),
        F.when(stays_active, 0).otherwise(-1).alias("leaving"),
    )
    daily_deltas = deltas.groupBy("exchange_id", "trade_date").agg(
        *(F.sum(name).alias(name) for name in ("count", "entering", "leaving"))
    )
    entry_delta = F.struct(
        day.alias("day"), row_count.alias("rows"), F.col("entering").alias("series")
    )
    exit_delta = F.struct(
        expiry_date.alias("day"),
        (-row_count).alias("rows"),
        F.col("leaving").alias("series"),
    )
    cumulative_window = Window.partitionBy("exchange_id").orderBy("day")
    totals = daily_deltas.select(
        "exchange_id", F.inline(F.array(entry_delta, exit_delta))
    ).select(
        "exchange_id",
        F.col("day").alias("trade_date"),
        F.sum("rows").over(cumulative_window).alias("raw_rows"),
        F.sum("series").over(cumulative_window).alias("active_series"),
        "rows",
    )
    return totals.filter(F.col("rows") > 0).drop("rows")


def _number_sessions(calendar: DataFrame) -> DataFrame:
    session_no = F.row_number().over(
        Window.partitionBy("exchange_id").orderBy("trade_date")
    )
    return calendar.select("exchange_id", "trade_date", session_no.alias("session_no"))


def _build_remaining_sessions_timeline(calendar: DataFrame) -> DataFrame:
    """Build an as-of timeline of ``later_sessions`` and ``last_session`` per exchange.

    A sentinel row covers dates before the exchange's first session.
    """
    sentinel_date = F.lit("0001-01-01").cast("date")
    sessions = calendar.select("exchange_id", "trade_date")
    newest_first = Window.partitionBy("exchange_id").orderBy(F.desc("trade_date"))
    return sessions.union(
        calendar.select("exchange_id", sentinel_date).distinct()
    ).withColumns(
        {
            "later_sessions": F.count("*").over(newest_first) - 1,
            "last_session": F.max("trade_date").over(newest_first),
        }
    )
