"""Cross-sectional analytics: market breadth, sectors, composite indices, percentiles and beta."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.analytics.trends import summarize_recent_history
from tickframe.functions.signals import AMBER, GREEN, NO_DATA, RED, volatility_status
from tickframe.operators.frames import join_null_safe
from tickframe.operators.instruments import with_listing
from tickframe.operators.quantiles import exact_median
from tickframe.operators.series import (
    LOOKBACK_DAYS,
    series_window,
    get_daily_closes,
    previous,
    rolling_volatility,
    expanding_window,
    full_series_window,
    with_returns,
    with_status,
    with_trailing_sums,
    with_volatility,
)
from tickframe.runtime import materialize
from tickframe.schemas import BAR_KEY

INDEX_BASE_LEVEL = 100
BETA_PAIRS, BETA_MIN_PAIRS = 60, 30
PERCENTILES = (5, 25, 50, 75, 95, 99)
PERCENTILE_ACCURACY = 2_000

_EXCHANGE_DAY_KEYS = ("exchange_id", "trade_date")


def compute_market_breadth(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute status counts, advance/decline counts and median volatility per exchange and day."""
    enriched = with_listing(with_status(bars), instruments, "exchange_id")
    move = F.signum("log_return").alias("move")
    daily_metrics = materialize(
        enriched.select(*_EXCHANGE_DAY_KEYS, "status", move, "volatility_14d_ann"),
        "days",
    )
    counts = daily_metrics.groupBy(*_EXCHANGE_DAY_KEYS).agg(
        F.count("*").alias("series_count"),
        *(
            F.count_if(F.col("status") == status).alias(f"{status.lower()}_count")
            for status in (GREEN, AMBER, RED, NO_DATA)
        ),
        F.count_if(F.col("move") > 0).alias("advancing"),
        F.count_if(F.col("move") < 0).alias("declining"),
    )
    medians = exact_median(
        daily_metrics, _EXCHANGE_DAY_KEYS, "volatility_14d_ann", "median_volatility"
    )
    return join_null_safe(counts, medians, _EXCHANGE_DAY_KEYS, "left")


def summarize_sectors(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Aggregate 90-day series summaries by exchange and sector to show where stress is concentrated.

    A series with no bars in the 90 days up to the dataset's latest trade date contributes only to
    ``stopped_count``.
    """
    summaries = materialize(summarize_recent_history(bars), "summaries")
    lookback_start = F.date_sub(
        summaries.agg(F.max("last_date")).scalar(), LOOKBACK_DAYS
    )
    is_current = F.col("is_current")

    def when_current(column: str) -> Column:
        return F.when(is_current, F.col(column))

    total_bars = F.sum(when_current("bar_count"))
    return (
        with_listing(summaries, instruments, "exchange_id", "sector")
        .withColumn("is_current", F.col("last_date") >= lookback_start)
        .groupBy("exchange_id", "sector")
        .agg(
            F.count_if(is_current).alias("series_count"),
            F.count_if(~is_current).alias("stopped_count"),
            F.count_if(when_current("change_pct") > 0).alias("rising_count"),
            F.count_if(when_current("change_pct") < 0).alias("falling_count"),
            (F.sum(when_current("amber_days")) / total_bars).alias("amber_share"),
            (F.sum(when_current("red_days")) / total_bars).alias("red_share"),
        )
    )


def compute_composite_index(
    bars: DataFrame, instruments: DataFrame, kind: str = "share"
) -> DataFrame:
    """Compute an equal-weighted index and its status per exchange for instruments of one ``kind``."""
    is_constituent = (F.col("instrument_kind") == kind) & F.col(
        "exchange_id"
    ).isNotNull()
    constituents = instruments.filter(is_constituent).select("series_id", "exchange_id")
    daily_returns = (
        with_returns(bars.join(constituents, "series_id"))
        .filter(F.col("log_return").isNotNull())
        .groupBy(*_EXCHANGE_DAY_KEYS)
        .agg(
            F.count("*").alias("member_count"),
            F.avg("log_return").alias("index_return"),
        )
    )
    exchange_window = Window.partitionBy("exchange_id").orderBy("trade_date")
    return daily_returns.select(
        *_EXCHANGE_DAY_KEYS,
        "member_count",
        (F.exp(F.sum("index_return").over(exchange_window)) * INDEX_BASE_LEVEL).alias(
            "index_level"
        ),
        rolling_volatility("index_return", exchange_window).alias("volatility_14d_ann"),
    ).withColumn("status", volatility_status(F.col("volatility_14d_ann")))


def compute_volatility_percentiles(
    bars: DataFrame,
    instruments: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Estimate volatility percentiles per exchange and year, with a rank error of ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = (
        with_listing(with_volatility(bars), instruments, "exchange_id")
        .filter(F.col("volatility_14d_ann").isNotNull())
        .groupBy("exchange_id", F.year("trade_date").alias("data_year"))
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("volatility_14d_ann", fractions, accuracy).alias(
                "values"
            ),
        )
    )
    return aggregated.select(
        "*", F.posexplode("values").alias("at", "volatility")
    ).select(
        "exchange_id",
        "data_year",
        F.get(F.lit(list(percentiles)), "at").alias("percentile_no"),
        "value_count",
        "volatility",
    )


def compute_rolling_beta(
    raw_bars: DataFrame,
    index_id: str,
    pairs: int = BETA_PAIRS,
    min_pairs: int = BETA_MIN_PAIRS,
) -> DataFrame:
    """Compute beta and correlation to an index over the last ``pairs`` days where both have a return."""

    def get_returns(df: DataFrame, output_col: str) -> DataFrame:
        valid_returns = with_returns(get_daily_closes(df)).dropna(subset="log_return")
        return valid_returns.select(*BAR_KEY, F.col("log_return").alias(output_col))

    is_index = F.col("series_id") == index_id
    index_returns = get_returns(raw_bars.filter(is_index), "x").drop("series_id")
    # Safe to broadcast at any scale: one deduplicated series has at most one row per calendar day.
    paired_returns = get_returns(raw_bars.filter(~is_index), "y").join(
        F.broadcast(index_returns), "trade_date"
    )
    return (
        _compute_rolling_comoments(paired_returns, pairs)
        .filter(F.col("pair_count") >= min_pairs)
        .select(
            *BAR_KEY,
            "pair_count",
            F.try_divide("xy", "xx").alias("beta"),
            F.try_divide("xy", F.sqrt(F.col("xx") * F.col("yy"))).alias("correlation"),
        )
    )


def _compute_rolling_comoments(
    paired_returns: DataFrame, window_size: int
) -> DataFrame:
    """Compute the co-moments of ``x`` and ``y`` over the last ``window_size`` rows.

    Co-moments are sums of products of deviations from the mean. ``xx`` and ``yy`` are null when the
    corresponding column is constant within the window. This is checked on the values themselves,
    because floating-point error means a difference of sums is rarely exactly zero.
    """
    x = F.col("x")
    y = F.col("y")
    row_no = F.col("row_no")
    count = F.col("pair_count")
    centred = paired_returns.select(
        *BAR_KEY,
        F.row_number().over(series_window()).alias("row_no"),
        *(
            (F.col(column) - F.avg(column).over(full_series_window())).alias(column)
            for column in "xy"
        ),
        *(
            (F.col(column) != previous(column)).alias(f"{column}_changed")
            for column in "xy"
        ),
    )
    sums = with_trailing_sums(
        centred, window_size, x=x, y=y, xx=x * x, yy=y * y, xy=x * y
    )

    def has_variance(column: str) -> Column:
        last_change = F.max(F.when(F.col(f"{column}_changed"), row_no)).over(
            expanding_window()
        )
        return last_change > row_no - count + 1

    return sums.withColumn(
        "pair_count", F.least(row_no, F.lit(window_size))
    ).withColumns(
        {
            "xy": F.col("xy") - x * y / count,
            "xx": F.when(has_variance("x"), F.abs(F.col("xx") - x * x / count)),
            "yy": F.when(has_variance("y"), F.abs(F.col("yy") - y * y / count)),
        }
    )
