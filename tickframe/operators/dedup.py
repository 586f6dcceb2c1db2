"""Keep-last deduplication of raw records to one row per key and day.

Each task deduplicates its own rows before the shuffle, so even a key with a billion duplicates
shuffles only one row per task. The result has at most one row per calendar day for each series or
rate, which bounds the size of downstream windows partitioned by series or rate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numbers import finite_or_null
from tickframe.schemas import BAR_KEY, RATE_KEY

ARRIVAL_ORDER = ("ingest_seq",)

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, nulls included. Tied rows must be identical.

    Fixed-width columns can use a hash aggregate. Other types require a sort, where a top-1 window
    is faster because Spark applies the limit both before and after the shuffle.
    """
    value_types = {name: dtype for name, dtype in df.dtypes if name not in keys}
    if len(order_by) == 1 and _FIXED_WIDTH_TYPES.issuperset(value_types.values()):
        return df.groupBy(*keys).agg(
            *(F.max_by(name, order_by[0]).alias(name) for name in value_types)
        )
    latest_first = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in order_by)
    )
    ranked = df.withColumn("_rank", F.row_number().over(latest_first))
    return ranked.filter(F.col("_rank") == 1).select(*keys, *value_types)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every DOUBLE column."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: finite_or_null(F.col(name)) for name in double_cols})


def deduplicate_bars(
    raw_bars: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest bar per series and trade date, with non-finite values set to null."""
    return nullify_non_finite(deduplicate_keep_last(raw_bars, BAR_KEY, order_by))


def deduplicate_rates(
    raw_rates: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the latest record per rate and effective date, with non-finite values set to null."""
    return nullify_non_finite(deduplicate_keep_last(raw_rates, RATE_KEY, order_by))
