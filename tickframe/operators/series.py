"""Window functions over the bars of each series.

The input has one row per ``series_id`` and ``trade_date``, so the size of each window partition is
bounded by the number of calendar days. Window frames are measured in bars, not days, and minimum
counts refer to non-null values. All windows here share one shuffle and one sort.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickframe.functions.numbers import annualise, log_return
from tickframe.functions.signals import volatility_status
from tickframe.operators.dedup import deduplicate_bars
from tickframe.runtime import repartition_by_keys

MEAN_BARS, MEAN_MIN_CLOSES = 20, 10
VOLATILITY_BARS, VOLATILITY_MIN_RETURNS = 14, 7
LOOKBACK_DAYS = 90


def get_daily_closes(deliveries: DataFrame) -> DataFrame:
    """Return the last delivered close per series and day, partitioned for the windows below."""
    closes = deduplicate_bars(
        deliveries.select("series_id", "trade_date", "close_price", "ingest_seq")
    )
    return repartition_by_keys(closes.drop("ingest_seq"), "series_id")


def series_window() -> WindowSpec:
    """Return a window partitioned by ``series_id`` and ordered by ``trade_date``."""
    return Window.partitionBy("series_id").orderBy("trade_date")


def trailing_window(bars: int) -> WindowSpec:
    """Return a window over the last ``bars`` bars of the series, including the current one."""
    return series_window().rowsBetween(1 - bars, Window.currentRow)


def expanding_window() -> WindowSpec:
    """Return a window over all bars of the series up to and including the current one."""
    return series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def full_series_window() -> WindowSpec:
    """Return a window over all bars of the series."""
    return series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def previous(column: str, bars: int = 1) -> Column:
    """Return the value ``bars`` bars earlier, regardless of date gaps; nulls are not skipped."""
    return F.lag(column, bars).over(series_window())


def series_lead(column: str, bars: int = 1) -> Column:
    """Return the value ``bars`` bars later."""
    return F.lead(column, bars).over(series_window())


def is_latest_bar() -> Column:
    """Return whether the row is the latest bar of its series."""
    return series_lead("trade_date").isNull()


def first_non_null(column: str, date_col: str = "trade_date") -> Column:
    """Return an aggregate expression for the group's earliest non-null value."""
    return F.min_by(column, F.when(F.col(column).isNotNull(), F.col(date_col)))


def last_non_null(column: str, date_col: str = "trade_date") -> Column:
    """Return an aggregate expression for the group's latest non-null value."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col(date_col)))


def rolling_volatility(
    returns_col: str,
    window: WindowSpec,
    length: int = VOLATILITY_BARS,
    min_returns: int = VOLATILITY_MIN_RETURNS,
) -> Column:
    """Return the annualised sample standard deviation of the last ``length`` returns in ``window``."""
    rolling_window = window.rowsBetween(1 - length, Window.currentRow)
    stddev = F.stddev_samp(returns_col).over(rolling_window)
    return F.when(
        F.count(returns_col).over(rolling_window) >= min_returns, annualise(stddev)
    )


def with_trailing_sums(bars: DataFrame, length: int, **terms: Column) -> DataFrame:
    """Add the rolling sum of each non-null term over the last ``length`` bars, for long windows.

    Spark recomputes a sliding frame for every row. Computing short block sums and then adding a
    few of them takes about the square root of that work, and requires no subtraction.
    """
    num_blocks = max(
        divisor for divisor in range(1, math.isqrt(length) + 1) if length % divisor == 0
    )
    block_size = length // num_blocks
    block_sums = {
        name: F.sum(term).over(trailing_window(block_size))
        for name, term in terms.items()
    }
    offsets = range(block_size, length, block_size)
    window_sums = {
        name: sum(
            (F.lag(name, offset, 0).over(series_window()) for offset in offsets),
            F.col(name),
        )
        for name in terms
    }
    return bars.withColumns(block_sums).withColumns(window_sums)


def with_rolling_mean(
    bars: DataFrame, length: int = MEAN_BARS, min_closes: int = MEAN_MIN_CLOSES
) -> DataFrame:
    """Add the mean close of the last ``length`` bars, by default as ``rolling_avg_20d``."""
    window = trailing_window(length)
    has_min_closes = F.count("close_price").over(window) >= min_closes
    mean = F.when(has_min_closes, F.avg("close_price").over(window))
    return bars.withColumn(f"rolling_avg_{length}d", mean)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``log_return``, which is null for a bar with a missing close and for the next bar."""
    return bars.withColumn(
        "log_return", log_return(F.col("close_price"), previous("close_price"))
    )


def with_volatility(
    bars: DataFrame,
    length: int = VOLATILITY_BARS,
    min_returns: int = VOLATILITY_MIN_RETURNS,
) -> DataFrame:
    """Add ``log_return`` and its rolling volatility, by default as ``volatility_14d_ann``."""
    volatility = rolling_volatility("log_return", series_window(), length, min_returns)
    return with_returns(bars).withColumn(f"volatility_{length}d_ann", volatility)


def with_status(bars: DataFrame) -> DataFrame:
    """Add ``log_return``, ``volatility_14d_ann`` and the ``status`` derived from the volatility."""
    status = volatility_status(F.col("volatility_14d_ann"))
    return with_volatility(bars).withColumn("status", status)


def filter_recent_days(bars: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Keep the bars within ``days`` days of each series' latest bar, regardless of today's date.

    Apply this after computing metrics, so that the earliest retained bars have their warm-up period.
    """
    lookback_start = F.date_sub(F.max("trade_date").over(full_series_window()), days)
    flagged = bars.withColumn("_in_view", F.col("trade_date") >= lookback_start)
    return flagged.filter("_in_view").drop("_in_view")


def last_bars(bars: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` bars per series. Spark prunes older ones before the shuffle."""
    latest_first = Window.partitionBy("series_id").orderBy(F.desc("trade_date"))
    ranked = bars.withColumn("_age", F.row_number().over(latest_first))
    return ranked.filter(F.col("_age") <= count).drop("_age")
