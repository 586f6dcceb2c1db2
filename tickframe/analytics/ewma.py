"""EWMA volatility, in which a shock decays gradually instead of dropping out of a fixed window."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.numbers import annualise
from tickframe.functions.signals import volatility_status
from tickframe.operators.series import (
    VOLATILITY_MIN_RETURNS,
    expanding_window,
    with_returns,
)
from tickframe.schemas import BAR_KEY

DECAY = 0.94
_MIN_WEIGHT = 1e-150


def compute_ewma_volatility(
    bars: DataFrame, decay: float = DECAY, min_returns: int = VOLATILITY_MIN_RETURNS
) -> DataFrame:
    """Compute each bar's volatility using ``variance = decay * variance + (1 - decay) * return**2``.

    The recursion unrolls into a running sum of squared returns, each divided by its cumulative
    decay factor, which a window function can compute. The scaled terms would overflow on a long
    history, so the factor resets in fixed-length blocks. Blocks are long enough that only the
    current and previous blocks have non-negligible weight.
    """
    block_length = int(math.log(_MIN_WEIGHT) / math.log(decay))
    count = F.col("return_count")
    squared_return = F.col("log_return") * F.col("log_return")
    decay_factor = F.pow(F.lit(decay), count % block_length)
    weight = F.when(count == 1, 1.0).otherwise(1 - decay)
    terms = (
        with_returns(bars)
        .withColumn("return_count", F.count("log_return").over(expanding_window()))
        .withColumns(
            {
                "block": F.floor(count / block_length),
                "term": weight * squared_return / decay_factor,
            }
        )
    )

    block_window = Window.partitionBy("series_id", "block").orderBy("trade_date")
    previous_block_window = (
        Window.partitionBy("series_id").orderBy("block").rangeBetween(-1, -1)
    )
    sums = terms.withColumn("own", F.sum("term").over(block_window)).withColumn(
        "carried", F.sum("term").over(previous_block_window) * decay**block_length
    )
    variance = (F.zeroifnull("own") + F.zeroifnull("carried")) * decay_factor
    volatility = F.when(count >= min_returns, annualise(F.sqrt(variance)))
    return sums.select(
        *BAR_KEY, "log_return", "return_count", volatility.alias("ewma_volatility")
    ).withColumn("status", volatility_status(F.col("ewma_volatility")))
