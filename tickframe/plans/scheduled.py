"""Scheduled pipeline: reload the lookback window, curate it and publish the dashboard."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.events import to_log_events
from tickframe.functions.dates import LOOKBACK_DAYS, is_in_lookback
from tickframe.functions.signals import volatility_status
from tickframe.operators.frames import union_all
from tickframe.plans import dashboard
from tickframe.plans.curate import curate
from tickframe.quality import audits
from tickframe.quality.coverage import freshness
from tickframe.runtime import materialize, run_concurrently
from tickframe.sources.lake import Lake
from tickframe.sources.landing import Landing


def run_scheduled(
    landing: Landing,
    lake: Lake,
    run_time: datetime.datetime | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Rebuild the raw, curated and dashboard tables, and return a per-instrument run report.

    Reads data fetched before ``run_time`` (default: now) and covers the lookback window before
    that UTC date. Each run is an independent full refresh; only the quality log is appended to.
    """
    run_time = (run_time or datetime.datetime.now(datetime.UTC)).astimezone(
        datetime.UTC
    )
    fetched_before_run = F.col("fetched_at") < F.lit(run_time)
    in_window = is_in_lookback(
        F.col("trade_date"), F.lit(run_time.date()), lookback_days
    )
    listed_bars = landing.bars_raw().join(
        landing.instruments(), "series_id", "left_semi"
    )
    run_concurrently(
        lake.spark,
        lambda: lake.bar_deliveries.overwrite(
            listed_bars.filter(fetched_before_run & in_window)
        ),
        lambda: lake.rate_deliveries.overwrite(
            landing.rates_raw().filter(fetched_before_run)
        ),
    )

    bars = lake.bar_deliveries.read()
    rates = lake.rate_deliveries.read()
    findings = union_all(
        [audits.null_values(bars, rates), audits.duplicate_dates(bars, rates)]
    )
    run_concurrently(
        lake.spark,
        lambda: lake.curated.overwrite(curate(bars, rates)),
        lambda: lake.quality_log.append(to_log_events(findings, at=F.lit(run_time))),
    )
    report, _ = run_concurrently(
        lake.spark,
        lambda: materialize(
            _build_run_report(landing, lake.curated.read(), run_time.date()),
            "run-report",
        ),
        lambda: dashboard.publish(lake),
    )
    return report


def _build_run_report(
    landing: Landing, curated: DataFrame, as_of: datetime.date
) -> DataFrame:
    metric_columns = ("close_price", "volatility_14d_ann", "cash_rate_target")
    series_summary = curated.groupBy("series_id").agg(
        F.count("*").alias("bar_count"),
        F.min("trade_date").alias("first_bar_date"),
        *(F.max_by(name, "trade_date").alias(name) for name in metric_columns),
    )
    freshness_df = freshness(
        landing.instruments(), curated, landing.trading_calendar(), as_of
    )
    return freshness_df.join(series_summary, "series_id", "left").select(
        F.lit(as_of).alias("as_of_date"),
        "series_id",
        F.coalesce("bar_count", F.lit(0)).alias("bar_count"),
        "first_bar_date",
        "last_bar_date",
        *metric_columns,
        volatility_status(F.col("volatility_14d_ann")).alias("status"),
        "freshness",
    )
