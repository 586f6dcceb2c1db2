"""Returns net of the cost of funding each series at its policy rate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.asof import asof_join
from tickframe.operators.rates import rate_window
from tickframe.operators.series import previous, expanding_window
from tickframe.runtime import materialize
from tickframe.schemas import BAR_KEY

DAYS_PER_YEAR = 365
PLAUSIBLE_RATE_RANGE = (-100, 100)
INDEX_BASE_LEVEL = 100


def compute_net_returns(bars: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute price growth, funding growth and their ratio between consecutive positive closes.

    Funding compounds every calendar day at the rate then in force for the later bar's ``rate_id``.
    It is derived by differencing a cumulative sum per rate, which avoids exploding each holding
    period into one row per calendar day.
    """
    close = F.col("close_price")
    periods = bars.filter(close > 0).select(
        *BAR_KEY,
        "rate_id",
        previous("trade_date").alias("previous_date"),
        (close / previous("close_price")).alias("price_growth"),
    )
    periods = materialize(
        periods.filter(F.col("previous_date").isNotNull()), "holding-periods"
    )
    accruals = _compute_accruals(
        rates.filter(F.col("cash_rate_target").between(*PLAUSIBLE_RATE_RANGE))
    )

    def with_accrued(df: DataFrame, date_col: str, output_col: str) -> DataFrame:
        timeline = accruals.withColumn(date_col, F.col("effective_date"))
        accrued = F.col("accrued") + F.col("per_day") * F.datediff(
            date_col, "effective_date"
        )
        joined = asof_join(df, [timeline], "rate_id", date_col, days=periods)
        return joined.select(*df.columns, accrued.alias(output_col))

    cumulative_growth = F.coalesce(
        F.product("net_growth").over(expanding_window()), F.lit(1.0)
    )
    return (
        periods.transform(with_accrued, "previous_date", "at_start")
        .transform(with_accrued, "trade_date", "at_end")
        .select(
            *periods.columns,
            F.exp(F.col("at_end") - F.col("at_start")).alias("funding_growth"),
        )
        .withColumn("net_growth", F.try_divide("price_growth", "funding_growth"))
        .withColumn("net_index", cumulative_growth * INDEX_BASE_LEVEL)
    )


def _compute_accruals(rates: DataFrame) -> DataFrame:
    """Compute each rate decision's log growth ``per_day`` and the total ``accrued`` before it."""
    per_day = F.log1p(F.col("cash_rate_target") / (100 * DAYS_PER_YEAR))
    days_in_force = F.datediff(
        F.lead("effective_date").over(rate_window()), "effective_date"
    )
    preceding_window = rate_window().rowsBetween(Window.unboundedPreceding, -1)
    return rates.withColumn("growth", per_day * days_in_force).select(
        "rate_id",
        "effective_date",
        per_day.alias("per_day"),
        F.coalesce(F.sum("growth").over(preceding_window), F.lit(0.0)).alias("accrued"),
    )
