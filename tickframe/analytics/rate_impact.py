"""Impact of policy rate changes on prices, volatility and trading volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.analytics.policy import classify_monthly_stance
from tickframe.functions.dates import month_index
from tickframe.functions.numbers import round_float_error
from tickframe.functions.signals import TOLERANCE, is_material_move, classify_rate_move
from tickframe.operators.quantiles import exact_median
from tickframe.operators.rates import get_rate_moves, with_policy_rate, with_rate_change
from tickframe.operators.series import (
    VOLATILITY_BARS,
    series_lead,
    previous,
    with_returns,
    with_volatility,
)
from tickframe.runtime import materialize
from tickframe.schemas import BAR_KEY

EVENT_WINDOW_BARS = 5
EVENT_MAX_DELAY_DAYS = 7
SENSITIVITY_MIN_OBSERVATIONS = 30
SENSITIVITY_MIN_MOVES = 3

_RATE_MONTH_KEYS = ["rate_id", "month_end"]


def find_divergences(
    bars: DataFrame, rates: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Find days when volatility is rising although the latest monthly change is a material cut.

    Volatility is compared with the preceding non-overlapping window, so no return counts in both.
    """
    change_bps = F.col("rate_mom_change_bps")
    return (
        with_volatility(bars)
        .withColumn(
            "earlier_volatility", previous("volatility_14d_ann", VOLATILITY_BARS)
        )
        .filter(F.col("volatility_14d_ann") - F.col("earlier_volatility") > TOLERANCE)
        .transform(with_policy_rate, rates, days)
        .filter((change_bps < 0) & is_material_move(change_bps))
        .select(
            *BAR_KEY,
            "rate_id",
            round_float_error(change_bps).alias("change_bps"),
            "volatility_14d_ann",
            "earlier_volatility",
        )
    )


def compute_activity_by_stance(bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Summarize month-over-month changes in mean series volume for each rate and month."""
    activity = (
        bars.filter(F.col("rate_id").isNotNull() & (F.col("volume") > 0))
        .groupBy("rate_id", "series_id", F.last_day("trade_date").alias("month_end"))
        .agg(F.avg("volume").alias("activity"))
    )
    month_window = Window.partitionBy("rate_id", "series_id").orderBy(
        month_index(F.col("month_end"))
    )
    prev_activity = F.max("activity").over(month_window.rangeBetween(-1, -1))
    raw_ratios = activity.select(
        *_RATE_MONTH_KEYS, (F.col("activity") / prev_activity).alias("ratio")
    )
    ratios = materialize(raw_ratios.dropna(subset="ratio"), "volume-ratios")
    counts = ratios.groupBy(*_RATE_MONTH_KEYS).agg(
        F.count("*").alias("series_count"),
        F.count_if(F.col("ratio") > 1).alias("expanding_count"),
        F.count_if(F.col("ratio") < 1).alias("compressing_count"),
    )
    medians = exact_median(ratios, _RATE_MONTH_KEYS, "ratio", "median_volume_ratio")
    stances = classify_monthly_stance(rates).select(*_RATE_MONTH_KEYS, "stance")
    return stances.join(
        counts.join(medians, _RATE_MONTH_KEYS), _RATE_MONTH_KEYS, "right"
    )


def run_event_study(
    bars: DataFrame,
    rates: DataFrame,
    instruments: DataFrame,
    window: int = EVENT_WINDOW_BARS,
    max_delay_days: int = EVENT_MAX_DELAY_DAYS,
) -> DataFrame:
    """Compute mean returns for the ``window`` bars before and after material cuts and hikes.

    Offset 0 is a series' first bar on or after the move. Moves are expanded to one row per series
    before the join, so bars keep their window partitioning and only the moves are shuffled.
    """
    cutoff_date = F.date_add("effective_date", max_delay_days)
    series_moves = (
        get_rate_moves(rates)
        .filter(is_material_move(F.col("move_bps")))
        .select(
            "rate_id",
            "effective_date",
            classify_rate_move(F.col("move_bps")).alias("direction"),
        )
        .join(instruments.select("series_id", "rate_id"), "rate_id")
        .drop("rate_id")
    )
    window_returns = F.array(
        *(series_lead("log_return", offset) for offset in range(-window, window + 1))
    )
    windowed_bars = with_returns(bars).select(
        *BAR_KEY,
        previous("trade_date").alias("day_before"),
        window_returns.alias("nearby"),
    )
    is_first_bar = F.col("day_before").isNull() | (
        F.col("day_before") < F.col("effective_date")
    )
    return (
        windowed_bars.join(series_moves, "series_id")
        .filter(
            F.col("trade_date").between(F.col("effective_date"), cutoff_date)
            & is_first_bar
        )
        .select("direction", F.posexplode("nearby").alias("at", "log_return"))
        .filter(F.col("log_return").isNotNull())
        .groupBy("direction", (F.col("at") - window).alias("bar_offset"))
        .agg(
            F.count("*").alias("observation_count"),
            F.avg("log_return").alias("mean_return"),
            F.avg(F.abs("log_return")).alias("mean_abs_return"),
        )
    )


def compute_rate_sensitivity(
    bars: DataFrame,
    min_observations: int = SENSITIVITY_MIN_OBSERVATIONS,
    min_moves: int = SENSITIVITY_MIN_MOVES,
) -> DataFrame:
    """Fit a per-series OLS regression of daily return on the change in ``cash_rate_target``."""
    moments = (
        with_rate_change(with_returns(bars))
        .dropna(subset=["log_return", "step_bps"])
        .groupBy("series_id")
        .agg(
            F.count("*").alias("observation_count"),
            F.count_if(F.col("step_bps") != 0).alias("move_count"),
            F.avg("step_bps").alias("mean_step"),
            F.avg("log_return").alias("mean_return"),
            F.var_pop("step_bps").alias("step_variance"),
            F.var_pop("log_return").alias("return_variance"),
            F.covar_pop("step_bps", "log_return").alias("covariance"),
        )
    )
    slope = F.try_divide("covariance", "step_variance")
    has_enough_data = (F.col("observation_count") >= min_observations) & (
        F.col("move_count") >= min_moves
    )
    return moments.filter(has_enough_data & (F.col("step_variance") > 0)).select(
        "series_id",
        "observation_count",
        "move_count",
        slope.alias("return_per_bp"),
        (F.col("mean_return") - slope * F.col("mean_step")).alias("intercept"),
        F.try_divide(slope * F.col("covariance"), "return_variance").alias("r_squared"),
    )
