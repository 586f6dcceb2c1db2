"""Predefined analytics queries. Each takes a SparkSession and the path to the landing folder."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.analytics import (
    as_known,
    ewma,
    funding,
    markets,
    policy,
    rate_impact,
    stress,
    trends,
)
from tickframe.operators.dedup import deduplicate_bars, deduplicate_rates
from tickframe.operators.rates import compute_monthly_changes, with_effective_rate
from tickframe.operators.series import get_daily_closes
from tickframe.runtime import materialize, repartition_by_keys
from tickframe.sources import fetches, statistics_files
from tickframe.sources.landing import Landing

HEADLINE_INDEX = "^NORVIA60"


def status_history_90d(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily trend and volatility status for each series' last 90 days."""
    return trends.get_recent_history(_load_daily_closes(spark, folder))


def view_summary_90d(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each series' last 90 days: change, range, maximum drawdown and amber/red days."""
    return trends.summarize_recent_history(_load_daily_closes(spark, folder)).drop(
        "last_date"
    )


def sector_summary_90d(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the last 90 days by exchange and sector: gainers, losers and amber/red day shares."""
    return markets.summarize_sectors(
        _load_daily_closes(spark, folder), Landing(spark, folder).instruments()
    )


def volume_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Find days with at least three times the trailing average volume, which strains settlement."""
    bars = deduplicate_bars(Landing(spark, folder).bars_raw().drop("rate_id"))
    return trends.find_volume_surges(repartition_by_keys(bars, "series_id"))


def trend_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each daily close as above or below its 20-day moving average."""
    return trends.compute_trend_directions(_load_daily_closes(spark, folder))


def trend_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when the close crossed its 20-day moving average, with the prior trend's length."""
    return trends.find_crossovers(_load_daily_closes(spark, folder))


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars to calendar months and compute monthly returns."""
    return trends.resample_monthly(
        deduplicate_bars(Landing(spark, folder).bars_raw().drop("rate_id"))
    )


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's exponentially weighted volatility and the resulting status."""
    return ewma.compute_ewma_volatility(_load_daily_closes(spark, folder))


def status_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive bars with the same status into episodes."""
    return stress.find_status_episodes(_load_daily_closes(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute status transition probabilities between consecutive bars, per instrument kind."""
    return stress.transitions(
        _load_daily_closes(spark, folder), Landing(spark, folder).instruments()
    )


def watchlist_top_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exchange's ten most volatile active series with an amber or red status."""
    return stress.build_watchlist(
        _load_daily_closes(spark, folder), Landing(spark, folder).instruments()
    )


def threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest how well each candidate volatility threshold predicts a 5% price drop."""
    return stress.backtest_thresholds(_load_daily_closes(spark, folder))


def status_as_known_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point-in-time status at each month end and whether later data restated it."""
    return as_known.compute_month_end_statuses(Landing(spark, folder).bars_raw())


def asof_rate_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Return the policy rate known at each bar's fetch time, along with the final revised rate."""
    landing = Landing(spark, folder)
    return as_known.join_rates_as_of_fetch_time(landing.bars_raw(), landing.rates_raw())


def market_breadth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily market breadth per exchange, by volatility status and price direction."""
    return markets.compute_market_breadth(
        _load_daily_closes(spark, folder), Landing(spark, folder).instruments()
    )


def exchange_composite_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an equal-weighted index of each exchange's shares, with its volatility status."""
    return markets.compute_composite_index(
        _load_daily_closes(spark, folder), Landing(spark, folder).instruments()
    )


def approx_volatility_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly volatility percentiles per exchange to assess the fixed status thresholds."""
    instruments = Landing(spark, folder).instruments()
    return markets.compute_volatility_percentiles(
        _load_daily_closes(spark, folder), instruments
    )


def rolling_beta_to_index(
    spark: SparkSession, folder: str, index_id: str = HEADLINE_INDEX
) -> DataFrame:
    """Compute each series' beta and correlation to the headline index over a rolling quarter."""
    return markets.compute_rolling_beta(Landing(spark, folder).bars_raw(), index_id)


def monthly_rate_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end policy rates and their change in basis points; empty months stay null."""
    return compute_monthly_changes(_load_latest_rates(spark, folder))


def rate_stance(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each month of each policy rate as tightening, easing or on hold."""
    return policy.classify_monthly_stance(_load_latest_rates(spark, folder))


def rate_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Split each policy rate's history into alternating tightening and easing cycles."""
    return policy.find_rate_cycles(_load_latest_rates(spark, folder))


def reconcile_rate_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the monthly averages in the statistics files against the rate decision history."""
    validated_files = statistics_files.validate_files(
        Landing(spark, folder).rate_files()
    )
    valid_rows = fetches.filter_valid_rows(
        statistics_files.parse_rates(fetches.get_latest_usable_fetches(validated_files))
    )
    published = valid_rows.select(
        "rate_id", "line_no", "effective_date", "cash_rate_target"
    )
    return policy.reconcile_monthly_rates(
        materialize(published, "published-rates"), _load_latest_rates(spark, folder)
    )


def cut_with_rising_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when volatility was rising despite a material rate cut."""
    raw_bars = Landing(spark, folder).bars_raw()
    bars = repartition_by_keys(deduplicate_bars(raw_bars), "series_id")
    return rate_impact.find_divergences(
        bars, _load_latest_rates(spark, folder), days=raw_bars
    )


def activity_by_rate_stance(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize month-over-month trading volume changes per policy rate, along with its stance."""
    bars = deduplicate_bars(Landing(spark, folder).bars_raw())
    return rate_impact.compute_activity_by_stance(
        bars, _load_latest_rates(spark, folder)
    )


def rate_move_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average returns for the five bars before and after material rate cuts and hikes."""
    instruments = Landing(spark, folder).instruments()
    return rate_impact.run_event_study(
        _load_daily_closes(spark, folder),
        _load_latest_rates(spark, folder),
        instruments,
    )


def rate_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each series' daily return on the change in its policy rate, in basis points."""
    raw_bars = Landing(spark, folder).bars_raw()
    bars = with_effective_rate(
        deduplicate_bars(raw_bars), _load_latest_rates(spark, folder), days=raw_bars
    )
    return rate_impact.compute_rate_sensitivity(repartition_by_keys(bars, "series_id"))


def returns_net_of_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' returns net of funding at its policy rate, compounded daily."""
    bars = repartition_by_keys(
        deduplicate_bars(Landing(spark, folder).bars_raw()), "series_id"
    )
    return funding.compute_net_returns(bars, _load_latest_rates(spark, folder))


def _load_daily_closes(spark: SparkSession, folder: str) -> DataFrame:
    return get_daily_closes(Landing(spark, folder).bars_raw())


def _load_latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicate_rates(Landing(spark, folder).rates_raw())
