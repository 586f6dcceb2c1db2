"""Price and volume trend analytics. Every function expects one bar per series and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.dates import month_index
from tickframe.functions.numbers import relative_change
from tickframe.functions.signals import AMBER, RED, classify_trend
from tickframe.operators.runs import with_run_number
from tickframe.operators.series import (
    MEAN_BARS,
    LOOKBACK_DAYS,
    series_window,
    first_non_null,
    filter_recent_days,
    last_non_null,
    expanding_window,
    with_returns,
    with_rolling_mean,
    with_status,
)
from tickframe.schemas import BAR_KEY

SURGE_MIN_FACTOR = 3
SURGE_MIN_OBSERVATIONS = 10


def compute_trend_directions(bars: DataFrame) -> DataFrame:
    """Classify each close as above, below or equal to its 20-bar rolling mean."""
    direction = classify_trend(F.col("close_price"), F.col("rolling_avg_20d")).alias(
        "direction"
    )
    return with_rolling_mean(bars).select(
        *BAR_KEY, "close_price", "rolling_avg_20d", direction
    )


def find_crossovers(bars: DataFrame) -> DataFrame:
    """Find days when the close crossed its rolling mean, with the prior trend's start and length.

    Bars with a flat or null direction neither end a trend nor count towards its length.
    """
    trends = (
        compute_trend_directions(bars)
        .filter(F.col("direction").isin("UP", "DOWN"))
        .transform(with_run_number, "direction", series_window())
        .groupBy("series_id", "run_no", "direction")
        .agg(
            F.min("trade_date").alias("trade_date"),
            F.min_by("close_price", "trade_date").alias("close_price"),
            F.min_by("rolling_avg_20d", "trade_date").alias("rolling_avg_20d"),
            F.count("*").alias("bars"),
        )
    )
    return trends.select(
        *BAR_KEY,
        "direction",
        "close_price",
        "rolling_avg_20d",
        F.lag("trade_date").over(series_window()).alias("prior_trend_start"),
        F.lag("bars").over(series_window()).alias("prior_trend_bars"),
    ).filter(F.col("prior_trend_start").isNotNull())


def find_volume_surges(
    bars: DataFrame, min_factor: float = SURGE_MIN_FACTOR
) -> DataFrame:
    """Find days when volume was at least ``min_factor`` times its mean over the previous 20 bars.

    Only positive volumes count, and the baseline requires at least ten of them.
    """
    volume = F.when(F.col("volume") > 0, F.col("volume"))
    baseline = F.col("usual_volume")
    prior_window = series_window().rowsBetween(-MEAN_BARS, -1)
    mean = F.when(
        F.count(volume).over(prior_window) >= SURGE_MIN_OBSERVATIONS,
        F.avg(volume).over(prior_window),
    )
    return (
        with_returns(bars.withColumn("usual_volume", mean))
        .select(
            *BAR_KEY,
            "volume",
            baseline,
            (volume / baseline).alias("factor"),
            "log_return",
        )
        .filter(F.col("factor") >= min_factor)
    )


def resample_monthly(bars: DataFrame) -> DataFrame:
    """Resample bars to calendar months, the grain of the rate series, and add monthly returns."""
    monthly_bars = bars.groupBy(
        "series_id", F.last_day("trade_date").alias("month_end")
    ).agg(
        F.count("*").alias("bar_count"),
        first_non_null("open_price").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        last_non_null("close_price").alias("close_price"),
        F.sum(F.col("volume").cast("decimal(20, 0)"))
        .try_cast("bigint")
        .alias("volume"),
    )
    month_window = Window.partitionBy("series_id").orderBy(
        month_index(F.col("month_end"))
    )
    prev_close = F.max("close_price").over(month_window.rangeBetween(-1, -1))
    return monthly_bars.withColumn(
        "month_return", relative_change(F.col("close_price"), prev_close)
    )


def get_recent_history(bars: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Return each series' last ``days`` days with rolling mean, trend, volatility and status."""
    direction = classify_trend(F.col("close_price"), F.col("rolling_avg_20d")).alias(
        "direction"
    )
    return filter_recent_days(with_status(with_rolling_mean(bars)), days).select(
        *BAR_KEY,
        "close_price",
        "rolling_avg_20d",
        direction,
        "volatility_14d_ann",
        "status",
    )


def summarize_recent_history(bars: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Summarize each series' last ``days`` days: change, range, max drawdown and amber/red days."""
    close, peak = F.col("close_price"), F.col("peak")
    recent_bars = (
        filter_recent_days(with_status(bars), days)
        .withColumn("close_price", F.when(close > 0, close))
        .withColumn("peak", F.max(close).over(expanding_window()))
    )
    change_pct = relative_change(
        last_non_null("close_price"), first_non_null("close_price"), scale=100
    )
    return recent_bars.groupBy("series_id").agg(
        F.count("*").alias("bar_count"),
        F.count_if(F.col("status") == AMBER).alias("amber_days"),
        F.count_if(F.col("status") == RED).alias("red_days"),
        F.min(close).alias("lowest_close"),
        F.max(close).alias("highest_close"),
        change_pct.alias("change_pct"),
        F.max((peak - close) * 100 / peak).alias("max_drawdown_pct"),
        F.max("trade_date").alias("last_date"),
    )
