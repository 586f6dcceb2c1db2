"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.frames import join_null_safe

SKETCH_ACCURACY = 10_000


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    output_col: str,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return the exact median of ``column`` for each group that has a non-null value.

    Spark's built-in ``median`` holds all of a group's values in one task's memory. Instead, a
    quantile sketch with a rank error of at most ``1 / accuracy`` gives lower and upper bounds on
    the median, with a safety margin. Clamping every value to those bounds preserves the median and
    reduces the group to a few distinct values, which are counted and ranked. Scans ``df`` twice.
    """
    value = F.col(column)
    non_null_df = df.select(*keys, column).filter(value.isNotNull())
    margin = 3 / accuracy
    bounds = non_null_df.groupBy(*keys).agg(
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        ),
        F.count("*").alias("total"),
    )
    clamped = F.least(F.greatest(value, F.col("bracket")[0]), F.col("bracket")[1])
    joined = join_null_safe(non_null_df, bounds, keys)
    value_counts = joined.groupBy(*keys, "total", clamped.alias(column)).count()
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(column))
    lower_median = F.min(F.when(F.col("last_rank") * 2 >= F.col("total"), value))
    upper_median = F.min(F.when(F.col("last_rank") * 2 > F.col("total"), value))
    return (
        value_counts.withColumn("last_rank", cumulative_count)
        .groupBy(*keys)
        .agg(((lower_median + upper_median) / 2).alias(output_col))
    )
