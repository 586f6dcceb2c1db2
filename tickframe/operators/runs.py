"""Runs of consecutive equal values (gaps and islands) in calendar-bounded window partitions."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def with_run_number(frame: DataFrame, column: str, order: WindowSpec) -> DataFrame:
    """Add ``run_no``, which starts at 1 and increments whenever ``column`` changes (null-safe).

    Grouping by the window's partition keys and ``run_no`` afterwards needs no further shuffle.
    """
    equals_previous = F.col(column).eqNullSafe(F.lag(column).over(order))
    is_run_start = (F.row_number().over(order) == 1) | ~equals_previous
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = frame.withColumn("_starts_run", is_run_start)
    return flagged.withColumn(
        "run_no", F.count_if("_starts_run").over(running_window)
    ).drop("_starts_run")
