"""Transform delivered bars and rates into one curated row per series and trading day."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.events import to_log_events
from tickframe.operators.dedup import ARRIVAL_ORDER, deduplicate_bars, deduplicate_rates
from tickframe.operators.rates import with_policy_rate
from tickframe.operators.series import (
    MEAN_BARS,
    VOLATILITY_BARS,
    series_lead,
    with_rolling_mean,
    with_volatility,
)
from tickframe.quality import audits
from tickframe.runtime import repartition_by_keys, run_concurrently
from tickframe.schemas import CURATED_COLUMNS
from tickframe.sources.lake import Lake

# Maximum number of preceding bars that a bar's metrics can depend on.
WARMUP_BARS = max(MEAN_BARS - 1, VOLATILITY_BARS)


def curate(
    bar_deliveries: DataFrame,
    rate_deliveries: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    forward_fill: bool = False,
) -> DataFrame:
    """Keep each day's last delivery by ``order_by``; add rolling mean, volatility and policy rate.

    With ``forward_fill``, a month without a rate decision has a change of zero instead of null.
    """
    return (
        repartition_by_keys(deduplicate_bars(bar_deliveries, order_by), "series_id")
        .transform(with_rolling_mean)
        .transform(with_volatility)
        .transform(
            with_policy_rate,
            deduplicate_rates(rate_deliveries, order_by),
            bar_deliveries,
            forward_fill,
        )
        .select(*CURATED_COLUMNS)
    )


def curate_since(
    bars: DataFrame, rates: DataFrame, since: Column, days: DataFrame
) -> DataFrame:
    """Return the bars on or after ``since`` with the curated columns. Inputs must be deduplicated.

    Metrics are computed only for those rows and their warm-up period, which is measured in bars
    and so spans date gaps of any length. ``days`` must cover the output rows' rate IDs and dates.
    """
    is_needed = F.coalesce(series_lead("trade_date", WARMUP_BARS) >= since, F.lit(True))
    return (
        bars.withColumn("is_needed", is_needed)
        .filter("is_needed")
        .transform(with_rolling_mean)
        .transform(with_volatility)
        .filter(F.col("trade_date") >= since)
        .transform(with_policy_rate, rates, days)
        .drop("is_needed", "log_return")
    )


def run_transform(
    bar_deliveries: DataFrame,
    rate_deliveries: DataFrame,
    lake: Lake,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> None:
    """Overwrite the curated table, and log every series and rate that had duplicate dates."""
    duplicate_events = to_log_events(
        audits.duplicate_dates(bar_deliveries, rate_deliveries)
    )
    run_concurrently(
        lake.spark,
        lambda: lake.curated.overwrite(
            curate(bar_deliveries, rate_deliveries, order_by)
        ),
        lambda: lake.quality_log.append(duplicate_events),
    )


def backfill_year(
    bar_deliveries: DataFrame, rate_deliveries: DataFrame, lake: Lake, year: int
) -> None:
    """Rebuild one year of the curated table from all deliveries; other partitions are untouched."""
    year_start = F.lit(datetime.date(year, 1, 1))
    year_end = F.lit(datetime.date(year, 12, 31))
    history = bar_deliveries.filter(F.col("trade_date") <= year_end)
    bars = repartition_by_keys(deduplicate_bars(history), "series_id")
    days = history.filter(F.col("trade_date") >= year_start)
    rebuilt = curate_since(bars, deduplicate_rates(rate_deliveries), year_start, days)
    lake.curated.overwrite_partitions(rebuilt, whole="year")
