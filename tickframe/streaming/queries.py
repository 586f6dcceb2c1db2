"""Entry points that replay a landing directory through a streaming job and return its output.

Each call writes to a new scratch lake in the cluster's shared directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.schemas import BAR_KEY, QUOTE_COLUMNS
from tickframe.sources.lake import Lake
from tickframe.sources.landing import Landing
from tickframe.streaming import (
    bars,
    intraday,
    late_bars,
    log_monitor,
    rate_decisions,
    status_board,
)
from tickframe.streaming.runner import ReplayFeed, replay


def stream_latest_bars(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the latest version of every bar after streaming snapshots, revisions and duplicates."""
    lake = Lake.scratch(spark)
    replay(bars.follow_bars, lake, _build_bar_feed(spark, landing_dir))
    latest_bars = bars.get_bar_table(lake).read()
    return latest_bars.select(
        *BAR_KEY, "rate_id", *QUOTE_COLUMNS, "ingest_seq", "fetched_at"
    )


def stream_curate_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the curated table, built incrementally from streams of bars and rate decisions."""
    lake = Lake.scratch(spark)
    rate_feed = ReplayFeed(Landing(spark, landing_dir).rates_raw(), F.col("ingest_seq"))
    replay(bars.follow_curated, lake, _build_bar_feed(spark, landing_dir), rate_feed)
    return bars.curated_table(lake).read().drop("ingest_seq")


def stream_status_board(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each series' current status and whether it escalated from the previous one."""
    lake = Lake.scratch(spark)
    replay(status_board.follow_status, lake, _build_bar_feed(spark, landing_dir))
    return status_board.board_table(lake).read().drop("recent_bars")


def stream_late_bars(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return records that arrived after a later trade date of their series, with the lag in days."""
    lake = Lake.scratch(spark)
    replay(late_bars.follow_late_bars, lake, _build_bar_feed(spark, landing_dir))
    return late_bars.get_late_bar_table(lake).read()


def stream_intraday_snapshots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the hourly price ranges of snapshots taken during trading hours."""
    landing = Landing(spark, landing_dir)
    lake = Lake.scratch(spark)
    build_writer = partial(
        intraday.follow_hourly_ranges,
        instruments=landing.instruments(),
        calendar=landing.trading_calendar(),
    )
    replay(build_writer, lake, _build_bar_feed(spark, landing_dir))
    return intraday.get_hourly_range_table(lake).read()


def stream_rate_decisions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return every decision listed on any rate page, with the time it was first seen."""
    lake = Lake.scratch(spark)
    feed = ReplayFeed(
        Landing(spark, landing_dir).rate_pages(), F.unix_micros("fetched_at")
    )
    replay(rate_decisions.follow_decisions, lake, feed)
    return rate_decisions.get_decision_table(lake).read().drop("last_seen_at")


def stream_quality_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return quality event and halt counts per source over a one-hour sliding window."""
    lake = Lake.scratch(spark)
    replay(log_monitor.follow_event_counts, lake, _build_log_feed(spark, landing_dir))
    return log_monitor.get_event_count_table(lake).read()


def stream_halt_incidents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return halt events grouped into incidents, so a burst of failed reruns raises one alert."""
    lake = Lake.scratch(spark)
    replay(log_monitor.follow_incidents, lake, _build_log_feed(spark, landing_dir))
    return log_monitor.read_current_incidents(lake)


def _build_bar_feed(spark: SparkSession, landing_dir: str) -> ReplayFeed:
    return ReplayFeed(Landing(spark, landing_dir).bars_raw(), F.col("ingest_seq"))


def _build_log_feed(spark: SparkSession, landing_dir: str) -> ReplayFeed:
    return ReplayFeed(
        Landing(spark, landing_dir).quality_log(), F.unix_micros("timestamp_utc")
    )
