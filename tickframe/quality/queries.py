"""Predefined data quality reports. Each takes a SparkSession and the landing folder path."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators.dedup import deduplicate_bars
from tickframe.operators.series import get_daily_closes
from tickframe.quality import audits, bars, coverage, fetch_health, log_reports
from tickframe.sources.landing import Landing

# Default to a fixed date rather than the current date so that reruns are deterministic.
DEFAULT_AS_OF = datetime.date(2025, 10, 17)


def classify_fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return a halt event for every failed quote API call, page request and file download."""
    return fetch_health.build_failed_fetch_events(*_read_fetch_tables(spark, folder))


def audit_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return successful fetches with an invalid payload, and whether each halts the run."""
    return fetch_health.find_invalid_payloads(_load_validated_fetches(spark, folder))


def source_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize fetch reliability per ticker, page and file, showing which ones need a rerun."""
    return fetch_health.summarize_availability(_load_validated_fetches(spark, folder))


def source_layout_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return fetches in which the publisher added, removed or reordered columns."""
    landing = Landing(spark, folder)
    return fetch_health.detect_schema_drift(landing.rate_pages(), landing.rate_files())


def audit_null_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count deliveries with a missing close per series, or a missing value per rate."""
    landing = Landing(spark, folder)
    return audits.null_values(landing.bars_raw(), landing.rates_raw())


def audit_duplicate_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Count deliveries superseded by a later one for the same date, per series and rate."""
    landing = Landing(spark, folder)
    return audits.duplicate_dates(landing.bars_raw(), landing.rates_raw())


def audit_dangling_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find series with no listing or bars, rates with no decisions, exchanges with no calendar."""
    landing = Landing(spark, folder)
    return audits.find_dangling_ids(
        landing.bars_raw(),
        landing.rates_raw(),
        landing.instruments(),
        landing.trading_calendar(),
    )


def check_freshness(
    spark: SparkSession, folder: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Check whether each instrument has a bar for its exchange's last session before ``as_of``."""
    landing = Landing(spark, folder)
    return coverage.freshness(
        landing.instruments(), landing.bars_raw(), landing.trading_calendar(), as_of
    )


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the session ranges for which a series has no bars and needs a backfill."""
    landing = Landing(spark, folder)
    return coverage.missing_sessions(
        landing.bars_raw(), landing.instruments(), landing.trading_calendar()
    )


def provisional_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return bars whose close is only an intraday snapshot."""
    landing = Landing(spark, folder)
    deduplicated_bars = deduplicate_bars(landing.bars_raw().drop("rate_id"))
    return coverage.find_provisional_bars(
        deduplicated_bars, landing.instruments(), landing.trading_calendar()
    )


def delivery_latency_daily(
    spark: SparkSession, folder: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Count each session's bars that arrived within an hour of the close, later or not at all."""
    landing = Landing(spark, folder)
    return coverage.compute_delivery_latency(
        landing.bars_raw(), landing.instruments(), landing.trading_calendar(), as_of
    )


def approx_active_series(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct series per exchange and day over a rolling 90-day window."""
    landing = Landing(spark, folder)
    return coverage.active_series(landing.bars_raw(), landing.instruments())


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each revised bar's first close and the final close that deduplication keeps."""
    return bars.summarize_revisions(Landing(spark, folder).bars_raw())


def frozen_price_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive bars with an unchanged close."""
    return bars.find_frozen_runs(get_daily_closes(Landing(spark, folder).bars_raw()))


def price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find one-day spikes that suggest a unit error and trigger a false red volatility status."""
    return bars.find_price_spikes(get_daily_closes(Landing(spark, folder).bars_raw()))


def flag_implausible_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Flag bars with invalid OHLCV values, such as a high below the low."""
    return bars.find_implausible_bars(
        deduplicate_bars(Landing(spark, folder).bars_raw().drop("rate_id"))
    )


def quality_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the quality log by month, source and event type, with subtotals."""
    return log_reports.summarize_by_month(Landing(spark, folder).quality_log())


def approx_noisiest_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Find the series and rates that account for a large share of each event type."""
    return log_reports.find_noisiest_subjects(Landing(spark, folder).quality_log())


def _read_fetch_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    landing = Landing(spark, folder)
    return landing.quote_responses(), landing.rate_pages(), landing.rate_files()


def _load_validated_fetches(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_health.validate_fetches(*_read_fetch_tables(spark, folder))
