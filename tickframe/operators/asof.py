"""As-of (point-in-time) join that looks up the values in effect on a given date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.frames import union_all


def asof_join(
    left: DataFrame,
    timelines: Sequence[DataFrame],
    key: str,
    date: str,
    days: DataFrame | None = None,
    partition_col: str | None = None,
) -> DataFrame:
    """Join each left row to the latest row of each timeline on or before its date.

    Each timeline must be unique on ``key`` and ``date``. The latest row is used even if it contains
    nulls. If there is no such row, or the key is null, the joined columns are null.

    No window is applied to the left side. The timelines are split into validity intervals within
    the required months, and the intervals are joined on key and month. This spreads a skewed key,
    such as one with a third of all rows, across its months, and adaptive query execution (AQE) can
    split it further. ``days`` is an optional cheaper source of the left side's keys and dates; any
    superset works.

    ``partition_col`` optionally names a non-null column that the left side is already partitioned
    by and that ``days`` also contains. The intervals are then replicated for each of its values,
    which avoids shuffling the left side.
    """
    day, month = F.col(date), F.trunc(date, "month")
    days = left if days is None else days
    required_months = days.select(key, month.alias(date)).dropna().distinct()
    intervals = _build_monthly_intervals(required_months, timelines, key, date)
    range_conditions = [
        day >= F.col("_from"),
        F.col("_until").isNull() | (day < F.col("_until")),
    ]
    join_keys = {"_key": F.col(key), "_month": month}
    if partition_col is None:
        key_conditions = [value == F.col(name) for name, value in join_keys.items()]
    else:
        partition_mapping = (
            days.select(partition_col, *join_keys.values())
            .toDF("_via", *join_keys)
            .distinct()
        )
        intervals = intervals.join(partition_mapping, list(join_keys))
        # Use BETWEEN because Spark would treat equalities as join keys and shuffle the left side.
        key_conditions = [
            value.between(F.col(name), F.col(name)) for name, value in join_keys.items()
        ]
        key_conditions.append(F.col(partition_col) == F.col("_via"))
    joined = left.join(intervals, [*range_conditions, *key_conditions], "left")
    return joined.drop("_via", "_key", "_month", "_from", "_until")


def _build_monthly_intervals(
    months: DataFrame, timelines: Sequence[DataFrame], key: str, date: str
) -> DataFrame:
    """Split ``months`` into intervals at each timeline row and forward-fill the timeline values."""
    # Wrap values in a struct so that an all-null row still supersedes the previous row.
    state_cols = [f"_state_{index}" for index in range(len(timelines))]
    updates = [
        timeline.select(
            key, date, F.struct(*timeline.drop(key, date).columns).alias(state_col)
        )
        for timeline, state_col in zip(timelines, state_cols)
    ]
    date_window = Window.partitionBy(key).orderBy(date)
    fill_window = date_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    intervals = union_all([months.withColumn("_month", F.col(date)), *updates]).select(
        F.col(key).alias("_key"),
        F.col(date).alias("_from"),
        F.lead(date).over(date_window).alias("_until"),
        F.max("_month").over(fill_window).alias("_month"),
        *(
            F.last(state_col, ignorenulls=True).over(fill_window).alias(state_col)
            for state_col in state_cols
        ),
    )
    is_required_month = F.col("_month") == F.trunc("_from", "month")
    is_empty = F.col("_until").eqNullSafe(F.col("_from"))
    return intervals.filter(is_required_month & ~is_empty).select(
        "_key",
        "_month",
        "_from",
        "_until",
        *(f"{state_col}.*" for state_col in state_cols),
    )
