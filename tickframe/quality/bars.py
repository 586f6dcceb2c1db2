"""Bar-level checks: revisions, frozen prices, price spikes and invalid OHLCV values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.numbers import relative_change
from tickframe.operators.dedup import nullify_non_finite
from tickframe.operators.runs import with_run_number
from tickframe.operators.sequences import chunked_arrival_order
from tickframe.operators.series import (
    series_window,
    series_lead,
    is_latest_bar,
    previous,
)
from tickframe.schemas import BAR_KEY, PRICE_COLUMNS

MIN_FROZEN_RUN_BARS = 5
MIN_SPIKE_FACTOR = 5


def summarize_revisions(deliveries: DataFrame) -> DataFrame:
    """Return the number of close changes and the net revision for each multi-version bar."""
    close = F.col("close_price")
    previous_close = F.col("previous.close_price")
    versions = nullify_non_finite(
        deliveries.select(*BAR_KEY, "ingest_seq", "close_price")
    ).distinct()
    revisions = (
        chunked_arrival_order(*BAR_KEY)
        .with_previous(versions, "close_price")
        .filter(F.col("previous").isNotNull())
    )
    summary = revisions.groupBy(*BAR_KEY).agg(
        (F.count("*") + 1).alias("version_count"),
        F.min_by(previous_close, "ingest_seq").alias("first_close"),
        F.max_by(close, "ingest_seq").alias("final_close"),
        F.count_if(~close.eqNullSafe(previous_close)).alias("close_changes"),
    )
    revision_bps = relative_change(
        F.col("final_close"), F.col("first_close"), scale=10_000
    )
    return summary.withColumn("revision_bps", revision_bps)


def find_frozen_runs(bars: DataFrame, min_bars: int = MIN_FROZEN_RUN_BARS) -> DataFrame:
    """Find runs of at least ``min_bars`` bars with the same close, which understate volatility.

    Most runs are a single bar, so short runs are filtered out before aggregating. A bar is kept
    if the bar ``min_bars - 1`` rows before or after it is in the same run, which always holds
    for the first and last bar of a qualifying run.
    """
    run_no = F.col("run_no")
    offset = max(min_bars - 1, 0)
    is_long = (series_lead("run_no", offset) == run_no) | (
        previous("run_no", offset) == run_no
    )
    bar_no = F.row_number().over(series_window()).cast("bigint")
    return (
        bars.withColumns({"is_newest": is_latest_bar(), "bar_no": bar_no})
        .transform(with_run_number, "close_price", series_window())
        .withColumn("is_long", is_long)
        .filter(F.col("is_long") & F.col("close_price").isNotNull())
        .groupBy("series_id", "run_no")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            (F.max("bar_no") - F.min("bar_no") + 1).alias("bar_count"),
            F.min_by("close_price", "trade_date").alias("close_price"),
            F.bool_or("is_newest").alias("is_ongoing"),
        )
        .drop("run_no")
    )


def find_price_spikes(
    bars: DataFrame, min_factor: float = MIN_SPIKE_FACTOR
) -> DataFrame:
    """Find closes at least ``min_factor`` times above or below both adjacent positive closes.

    A real shock or a split persists, whereas a unit error reverts the next day but still leaves
    the series' volatility status red for three weeks. ``factor`` is the ratio of the close to the
    geometric mean of the adjacent closes.
    """
    close = F.col("close_price")
    adjacent_closes = ("previous_close", "next_close")
    too_high = close >= F.greatest(*adjacent_closes) * min_factor
    too_low = close * min_factor <= F.least(*adjacent_closes)
    return (
        bars.filter(close > 0)
        .select(
            *BAR_KEY,
            close,
            previous("close_price").alias("previous_close"),
            series_lead("close_price").alias("next_close"),
        )
        .withColumn("factor", close / F.sqrt("previous_close") / F.sqrt("next_close"))
        .filter(F.col("factor").isNotNull() & (too_high | too_low))
    )


def find_implausible_bars(bars: DataFrame) -> DataFrame:
    """Return bars that violate a price or volume validation rule, with one flag per rule."""
    high = F.col("high_price")
    low = F.col("low_price")
    open_and_close = ("open_price", "close_price")
    rules = {
        "nonpositive_price": F.least(*PRICE_COLUMNS) <= 0,
        "high_below_low": high < low,
        "outside_range": (F.greatest(*open_and_close) > high)
        | (F.least(*open_and_close) < low),
        "negative_volume": F.col("volume") < 0,
    }
    flags = [
        F.coalesce(violation, F.lit(False)).alias(name)
        for name, violation in rules.items()
    ]
    return bars.select(*BAR_KEY, "ingest_seq", *flags).filter(F.greatest(*rules))
