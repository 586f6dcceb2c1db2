"""Model query entry points. Each takes a SparkSession and the landing directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tickframe.models import (
    bands,
    factor,
    forecasts,
    garch,
    lookalikes,
    outliers,
    regimes,
)
from tickframe.models.histories import VECTOR_MIN_RETURNS, build_return_histories
from tickframe.models.value_at_risk import compute_historical_var
from tickframe.operators.dedup import deduplicate_bars, deduplicate_rates
from tickframe.operators.rates import with_effective_rate
from tickframe.operators.series import get_daily_closes
from tickframe.runtime import materialize, repartition_by_keys
from tickframe.sources.lake import Lake
from tickframe.sources.landing import Landing

DEFAULT_CUTOFF = datetime.date(2025, 4, 1)


def clipped_return_outliers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find return outliers (bad prices or real shocks) by iterative four-sigma clipping."""
    return outliers.find_return_outliers(_load_closes(spark, landing_dir))


def fit_volatility_persistence(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to each series with a year of returns and forecast next-day volatility."""
    return garch.fit_garch(_load_closes(spark, landing_dir))


def value_at_risk_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute daily historical 99% value at risk and expected shortfall, and flag breaches."""
    return compute_historical_var(_load_closes(spark, landing_dir))


def market_factor_loadings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each series' loading on the common market factor."""
    return factor.compute_factor_loadings(_load_histories(spark, landing_dir))


def approx_lookalike_pairs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find pairs of series with nearly identical returns."""
    return lookalikes.find_lookalike_pairs(_load_histories(spark, landing_dir))


def lookalike_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Group series by shared exposure so that a single shock raises only one alert."""
    return lookalikes.find_lookalike_groups(_load_histories(spark, landing_dir))


def learn_volatility_bands(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fit low, middle and high volatility bands for each exchange."""
    return bands.fit_volatility_bands(
        _load_closes(spark, landing_dir), Landing(spark, landing_dir).instruments()
    )


def forecast_volatility(
    spark: SparkSession, landing_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast volatility over the next 14 bars for each bar on or after ``cutoff``."""
    return forecasts.forecast_volatility(
        _load_closes(spark, landing_dir), Lake.scratch(spark), cutoff
    )


def predict_red_status(
    spark: SparkSession, landing_dir: str, cutoff: datetime.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of RED status within ten bars for each bar on or after ``cutoff``."""
    return forecasts.predict_red(
        _load_closes(spark, landing_dir), Lake.scratch(spark), cutoff
    )


def hidden_market_regimes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Classify each bar as calm, elevated or stressed from returns, volume and rate changes."""
    landing = Landing(spark, landing_dir)
    raw_bars = landing.bars_raw()
    bars = with_effective_rate(
        deduplicate_bars(raw_bars), deduplicate_rates(landing.rates_raw()), raw_bars
    )
    return regimes.detect_market_regimes(repartition_by_keys(bars, "series_id"))


def _load_closes(spark: SparkSession, landing_dir: str) -> DataFrame:
    return get_daily_closes(Landing(spark, landing_dir).bars_raw())


def _load_histories(spark: SparkSession, landing_dir: str) -> DataFrame:
    return materialize(
        build_return_histories(_load_closes(spark, landing_dir), VECTOR_MIN_RETURNS),
        "histories",
    )
