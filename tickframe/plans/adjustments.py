"""Adjust prices for splits and dividends.

This prevents a split from appearing as a price shock, or a refetch as a revision. A delivered row
already reflects every corporate action with an ex-date on or before its trade date or its UTC
fetch date, so only later actions are applied to it.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.dates import utc_date
from tickframe.operators.asof import asof_join
from tickframe.operators.dedup import (
    ARRIVAL_ORDER,
    deduplicate_keep_last,
    nullify_non_finite,
)
from tickframe.operators.frames import union_all
from tickframe.operators.series import with_volatility
from tickframe.runtime import repartition_by_keys, temp_table
from tickframe.schemas import BAR_KEY, PRICE_COLUMNS, QUOTE_COLUMNS
from tickframe.sources.lake import Lake

_ACTION_KEY = ["series_id", "ex_date"]
_FACTOR_COLUMNS = ["price_factor", "volume_factor"]


def adjust_bars(
    deliveries: DataFrame,
    corporate_actions: DataFrame,
    lake: Lake,
    as_of: datetime.date,
) -> None:
    """Overwrite the adjusted bars, applying actions with an ex-date on or before ``as_of``.

    Each run recomputes from the deliveries, so no bar is adjusted twice. ``first_close`` is the
    first delivered close, adjusted to the same basis; it differs from the close only if the price
    was actually revised.
    """
    adjusted_through = F.greatest("trade_date", utc_date(F.col("fetched_at")))
    versions = nullify_non_finite(deliveries).withColumn("current_to", adjusted_through)
    bars = versions.groupBy(*BAR_KEY).agg(
        *(F.max_by(name, "ingest_seq").alias(name) for name in QUOTE_COLUMNS),
        F.max_by("current_to", "ingest_seq").alias("last_current_to"),
        F.min_by("current_to", "ingest_seq").alias("first_current_to"),
        F.min_by("close_price", "ingest_seq").alias("first_close"),
    )
    actions = deduplicate_keep_last(
        corporate_actions.filter(F.col("ex_date") <= as_of), _ACTION_KEY, ARRIVAL_ORDER
    )
    with temp_table(
        _cumulative_adjustment_factors(nullify_non_finite(actions), versions), "factors"
    ) as factors:
        first_df = _with_factors(bars, factors, "first_current_to", versions)
        first_df = first_df.withColumn(
            "first_close", F.col("first_close") * F.col("price_factor")
        )
        latest_df = _with_factors(
            first_df.drop(*_FACTOR_COLUMNS), factors, "last_current_to", versions
        )
        prices = {name: F.col(name) * F.col("price_factor") for name in PRICE_COLUMNS}
        adjusted = latest_df.withColumns(
            {**prices, "volume": F.col("volume") * F.col("volume_factor")}
        )
        lake.adjusted_bars.overwrite(
            with_volatility(repartition_by_keys(adjusted, "series_id"))
        )


def _cumulative_adjustment_factors(
    actions: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return, per series and ``day``, the product of the factors of all later actions."""
    quote = F.max(F.struct("trade_date", "ingest_seq", "close_price")).alias("quote")
    positive_closes = versions.filter(F.col("close_price") > 0)
    quotes = positive_closes.groupBy(
        "series_id", F.date_add("current_to", 1).alias("day")
    ).agg(quote)
    sentinel_rows = actions.select(
        "series_id", F.lit("0001-01-01").cast("date").alias("ex_date")
    )
    action_timeline = union_all([actions, sentinel_rows.distinct()]).withColumn(
        "day", F.col("ex_date")
    )

    split_ratio = F.when(F.col("split_ratio") > 0, F.col("split_ratio")).otherwise(1.0)
    dividend = F.col("dividend")
    price = F.col("last_close")
    dividend_factor = F.when(
        (dividend > 0) & (dividend < price), 1 - dividend / price
    ).otherwise(1.0)

    def multiply_later_factors(factor: Column) -> Column:
        latest_first = Window.partitionBy("series_id").orderBy(F.desc("day"))
        return F.product(factor).over(
            latest_first.rowsBetween(Window.unboundedPreceding, -1)
        )

    last_quote = F.max("quote").over(Window.partitionBy("series_id").orderBy("day"))
    return (
        union_all([action_timeline, quotes])
        .withColumn("last_close", last_quote["close_price"])
        .filter(F.col("ex_date").isNotNull())
        .select(
            "series_id",
            "day",
            multiply_later_factors(dividend_factor / split_ratio).alias("price_factor"),
            multiply_later_factors(split_ratio).alias("volume_factor"),
        )
    )


def _with_factors(
    bars: DataFrame, factors: DataFrame, date_col: str, versions: DataFrame
) -> DataFrame:
    days = versions.select("series_id", F.col("current_to").alias(date_col))
    joined = asof_join(
        bars, [factors.withColumnRenamed("day", date_col)], "series_id", date_col, days
    )
    return joined.fillna(1.0, _FACTOR_COLUMNS)
