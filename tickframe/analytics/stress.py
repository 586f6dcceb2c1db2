"""Red/amber/green status analytics: episodes, transitions, watchlists and threshold backtests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.signals import AMBER, RED
from tickframe.operators.frames import join_null_safe
from tickframe.operators.instruments import with_listing
from tickframe.operators.runs import with_run_number
from tickframe.operators.series import (
    VOLATILITY_BARS,
    series_window,
    series_lead,
    last_bars,
    previous,
    with_status,
    with_volatility,
)

WATCHLIST_SIZE = 10
MAX_STALENESS_DAYS = 7
BACKTEST_THRESHOLDS_PCT = (10, 15, 20, 25, 30, 35, 40)
FALL_HORIZON_BARS = 10
FALL_THRESHOLD_RATIO = 0.95


def find_status_episodes(bars: DataFrame) -> DataFrame:
    """Return the dates, length and peak volatility of each run of bars with the same status."""
    runs = (
        with_status(bars)
        .transform(with_run_number, "status", series_window())
        .groupBy("series_id", "run_no", "status")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.count("*").alias("bar_count"),
            F.max("volatility_14d_ann").alias("peak_volatility"),
        )
    )
    run_window = Window.partitionBy("series_id").orderBy("run_no")
    return runs.select(
        "series_id",
        "start_date",
        "end_date",
        "status",
        "bar_count",
        "peak_volatility",
        F.lag("status").over(run_window).alias("previous_status"),
        F.lead("status").over(run_window).isNull().alias("is_ongoing"),
    )


def transitions(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute bar-to-bar status transition counts and probabilities per instrument kind."""
    status_pairs = with_status(bars).select(
        "series_id",
        previous("status").alias("from_status"),
        F.col("status").alias("to_status"),
    )
    counts = (
        status_pairs.filter(F.col("from_status").isNotNull())
        .groupBy("series_id", "from_status", "to_status")
        .count()
        .transform(with_listing, instruments, "instrument_kind")
        .groupBy("instrument_kind", "from_status", "to_status")
        .agg(F.sum("count").alias("transition_count"))
    )
    from_status_total = F.sum("transition_count").over(
        Window.partitionBy("instrument_kind", "from_status")
    )
    return counts.withColumn(
        "probability", F.col("transition_count") / from_status_total
    )


def build_watchlist(
    bars: DataFrame,
    instruments: DataFrame,
    size: int = WATCHLIST_SIZE,
    max_staleness_days: int = MAX_STALENESS_DAYS,
) -> DataFrame:
    """Return the ``size`` most volatile amber or red series on each exchange.

    A series is excluded as no longer trading if its latest bar is more than ``max_staleness_days``
    older than the latest bar on its exchange.
    """
    latest_bars = (
        last_bars(bars, VOLATILITY_BARS + 1)
        .transform(with_status)
        .transform(last_bars, 1)
        .transform(with_listing, instruments, "exchange_id", "instrument_name")
    )
    exchange_cutoffs = (
        bars.groupBy("series_id")
        .agg(F.max("trade_date").alias("trade_date"))
        .transform(with_listing, instruments, "exchange_id")
        .groupBy("exchange_id")
        .agg(F.date_sub(F.max("trade_date"), max_staleness_days).alias("current_from"))
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a whole exchange.
    rank_window = Window.partitionBy("exchange_id").orderBy(
        F.round("volatility_14d_ann", 9).desc(), "series_id"
    )
    return (
        join_null_safe(latest_bars, exchange_cutoffs, ["exchange_id"])
        .filter(
            F.col("status").isin(AMBER, RED)
            & (F.col("trade_date") >= F.col("current_from"))
        )
        .select(
            "exchange_id",
            F.row_number().over(rank_window).alias("watch_rank"),
            "series_id",
            "instrument_name",
            "trade_date",
            "volatility_14d_ann",
            "status",
        )
        .filter(F.col("watch_rank") <= size)
    )


def backtest_thresholds(
    bars: DataFrame,
    thresholds_pct: Sequence[int] = BACKTEST_THRESHOLDS_PCT,
    horizon: int = FALL_HORIZON_BARS,
    fall_ratio: float = FALL_THRESHOLD_RATIO,
) -> DataFrame:
    """Measure how well each volatility threshold predicts a sharp fall within ``horizon`` bars.

    All thresholds are evaluated in a single pass, without duplicating the bars per threshold.
    """
    close = F.col("close_price")
    volatility = F.col("volatility_14d_ann")
    fell = F.col("fell")
    min_future_close = F.min(F.when(close > 0, close)).over(
        series_window().rowsBetween(1, horizon)
    )
    outcomes = with_volatility(bars).withColumns(
        {
            "fell": F.coalesce(min_future_close < close * fall_ratio, F.lit(False)),
            "has_horizon": series_lead("trade_date", horizon).isNotNull(),
        }
    )
    eligible_bars = outcomes.filter(
        volatility.isNotNull() & (close > 0) & F.col("has_horizon")
    )

    def build_confusion_matrix(threshold_pct: int) -> Column:
        is_flagged = volatility >= threshold_pct / 100
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            F.count_if(is_flagged & fell).alias("hits"),
            F.count_if(is_flagged & ~fell).alias("false_alarms"),
            F.count_if(~is_flagged & fell).alias("misses"),
            F.count_if(~is_flagged & ~fell).alias("quiet_bars"),
        )

    counts = eligible_bars.agg(
        F.array(*map(build_confusion_matrix, thresholds_pct)).alias("tallies")
    )
    hits = F.col("hits")
    return counts.select(F.inline("tallies")).withColumns(
        {
            "warning_precision": F.try_divide(hits, hits + F.col("false_alarms")),
            "fall_recall": F.try_divide(hits, hits + F.col("misses")),
        }
    )
