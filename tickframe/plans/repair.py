"""Incrementally recompute a curated table, at a cost proportional to the affected data.

The neighbouring bars needed by rolling windows are read from the table itself. A small index
records the days with bars for each series, month and rate. It determines which months to read,
regardless of gaps between bars. The index is stored in the table's folder and is deleted with it.

Full bar rows are shuffled once, by series, and rates are joined on that partitioning. Stored bars
that are not needed for recomputation are copied to their month's new files without a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.dates import month_index
from tickframe.functions.signals import TOLERANCE
from tickframe.operators.dedup import deduplicate_bars, nullify_non_finite
from tickframe.operators.frames import join_null_safe, union_all, with_hashed_key_bound
from tickframe.operators.rates import rate_window, with_policy_rate
from tickframe.operators.series import with_rolling_mean, with_volatility
from tickframe.plans.curate import WARMUP_BARS
from tickframe.plans.merges import INSERTED, UNCHANGED, UPDATED
from tickframe.runtime import Materializer, temp_table
from tickframe.schemas import (
    BAR_KEY,
    METRIC_COLUMNS,
    PRICE_COLUMNS,
    QUOTE_COLUMNS,
    RATE_KEY,
)
from tickframe.sources.tables import Table, year_partitions

_INDEX = "series_id STRING, rate_id STRING, month_start DATE, days BIGINT"
_SERIES_MONTH = ["series_id", "month_start"]
_BAR_VALUES = ("rate_id", *QUOTE_COLUMNS)
_FEWEST_BARS_PER_TASK = 20_000
_MOST_BARS_PER_TASK = 500_000
_BUSY_FROM_DELIVERIES = 10_000


def get_sidecar_table(curated: Table, name: str, ddl: str, **partitions: str) -> Table:
    """Return a metadata table for ``curated``, hidden from its readers and deleted on rebuild."""
    return Table(curated.spark, f"{curated.path}/_upkeep/{name}", ddl, partitions)


def update_month_index(curated: Table, bars: DataFrame) -> None:
    """Record the trade dates and rate IDs of ``bars`` in the month index. This is idempotent."""

    def merge_day_bitmasks(*dfs: DataFrame) -> DataFrame:
        grouped = union_all(dfs).groupBy(*_SERIES_MONTH, "rate_id")
        return grouped.agg(F.bit_or("days").alias("days"))

    day_bit = F.expr("shiftleft(1L, day(trade_date))").alias("days")
    index_entries = bars.select(
        "series_id", "rate_id", _month_start("trade_date"), day_bit
    )
    _get_month_index_table(curated).merge(index_entries, merge_day_bitmasks)


def apply_incremental_update(
    curated: Table,
    new_bars: DataFrame,
    rates: DataFrame,
    new_rates: DataFrame,
    store: Materializer | None = None,
) -> DataFrame | None:
    """Apply new deliveries. If ``store`` is given, return the rewritten rows with ``merge_action``.

    ``rates`` must be deduplicated and include the new rates. A new bar replaces a stored one unless
    the table stores a higher ``ingest_seq`` for it. Only months with changed rows are rewritten.
    """
    curated.recover()
    if not curated.exists():
        curated.overwrite(curated.read_or_empty())
    update_month_index(curated, new_bars)
    index = _get_month_index_table(curated).read()
    new_bar_months = new_bars.select("series_id", _month_start("trade_date"))
    affected_months = new_bar_months.union(
        _find_months_affected_by_rates(index, rates, new_rates)
    ).distinct()
    with temp_table(_find_months_to_read(index, affected_months), "scope") as scope:
        stored = curated.read_partitions_of(
            scope.select(F.col("month_start").alias("trade_date"))
        )
        num_tasks = _estimate_task_count(stored, new_bars)
        candidate_bars, passthrough_bars = _split_by_scope(stored, scope)
        recompute_months = scope.filter("is_repaired")
        index_entries = index.join(recompute_months, _SERIES_MONTH, "left_semi")
        rate_lookup_dates = index_entries.withColumnRenamed("month_start", "trade_date")
        with_metrics = _recompute_metrics(
            candidate_bars, new_bars, recompute_months, num_tasks
        )
        recomputed = with_policy_rate(
            with_metrics, rates, rate_lookup_dates, via="series_id"
        )
        merged = _merge_recomputed_rows(recomputed, stored.columns)
        if store:
            merged = store(merged)
        is_changed = F.col("merge_action").isNotNull()
        curated.overwrite_changed(
            union_all([merged, passthrough_bars.coalesce(num_tasks)]), is_changed
        )
    return merged.filter(is_changed) if store else None


def _get_month_index_table(curated: Table) -> Table:
    return get_sidecar_table(
        curated, "months", _INDEX, **year_partitions("month_start")
    )


def _month_start(date_col: str) -> Column:
    return F.trunc(date_col, "month").alias("month_start")


def _find_months_affected_by_rates(
    index: DataFrame, rates: DataFrame, new_rates: DataFrame
) -> DataFrame:
    """Return the months of each series that a new rate decision can affect.

    The range starts at the previous decision month, because the months in between become empty
    months. A new decision also affects the rate change of the next decision month, so the range
    extends to the decision month after that.
    """
    new_decisions = new_rates.select(*RATE_KEY, F.lit(True).alias("is_new"))
    all_decisions = union_all([rates.select(*RATE_KEY), new_decisions])
    decision_months = all_decisions.groupBy(
        "rate_id", _month_start("effective_date")
    ).agg(F.max("is_new").alias("is_new"))
    month_window = rate_window("month_start")
    span_start = F.coalesce(
        F.lag("month_start").over(month_window), "month_start"
    ).alias("since")
    span_end = F.lead("month_start", 2).over(month_window).alias("until")
    spans = (
        decision_months.select(
            "rate_id", "is_new", F.struct(span_start, span_end).alias("span")
        )
        .filter("is_new")
        .groupBy("rate_id")
        .agg(F.collect_list("span").alias("spans"))
    )
    month = F.col("month_start")
    is_affected = F.exists(
        "spans", lambda span: month.between(span.since, F.coalesce(span.until, month))
    )
    return (
        join_null_safe(index, spans, ["rate_id"])
        .filter(is_affected)
        .select(*_SERIES_MONTH)
    )


def _find_months_to_read(index: DataFrame, affected_months: DataFrame) -> DataFrame:
    """Return the months to recompute, plus the earlier months needed for rolling window warm-up."""
    index_entries = index.join(
        affected_months.select("series_id"), "series_id", "left_semi"
    )
    months = (
        union_all(
            [index_entries, affected_months.withColumn("is_touched", F.lit(True))]
        )
        .repartition("series_id")
        .groupBy(*_SERIES_MONTH)
        .agg(
            F.bit_count(F.bit_or("days")).alias("bars"),
            F.max("is_touched").alias("is_touched"),
        )
    )

    def is_within_warmup(flag_col: str, order: Column) -> Column:
        """Check if fewer than ``WARMUP_BARS`` bars separate a month from the last flagged one."""
        running_window = Window.partitionBy("series_id").orderBy(order)
        running_count = F.sum("bars").over(running_window)
        count_at_flag = F.max(F.when(F.col(flag_col), running_count)).over(
            running_window
        )
        return F.coalesce(
            running_count - F.col("bars") - count_at_flag < WARMUP_BARS, F.lit(False)
        )

    return (
        months.withColumn(
            "is_repaired", is_within_warmup("is_touched", F.asc("month_start"))
        )
        .withColumn("is_needed", is_within_warmup("is_repaired", F.desc("month_start")))
        .filter("is_needed")
        .select(*_SERIES_MONTH, "is_repaired")
    )


def _estimate_task_count(stored: DataFrame, new_bars: DataFrame) -> int:
    """Return a task count of at least two that lets each task sort in memory.

    Uses one task per core unless that would produce small files.
    """
    num_bars = stored.count() + new_bars.count()
    num_cores = stored.sparkSession.sparkContext.defaultParallelism
    return max(
        num_bars // _MOST_BARS_PER_TASK + 1,
        min(num_bars // _FEWEST_BARS_PER_TASK, num_cores),
        2,
    )


def _split_by_scope(stored: DataFrame, scope: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the stored bars into those possibly in ``scope`` and those definitely outside it."""

    def month_bit(date_col: str) -> Column:
        bit_position = F.pmod(month_index(F.col(date_col)), F.lit(64))
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    month_bitmask = F.bit_or(month_bit("month_start")).alias("months")
    with_bitmask = with_hashed_key_bound(stored, scope, "series_id", month_bitmask)
    is_candidate = (
        F.coalesce(F.col("months").bitwiseAND(month_bit("trade_date")), F.lit(0)) != 0
    )
    return with_bitmask.filter(is_candidate).drop("months"), with_bitmask.filter(
        ~is_candidate
    ).drop("months")


def _deduplicate_large_series(deliveries: DataFrame) -> DataFrame:
    """Deduplicate series with many deliveries up front, so that every series fits in one task."""
    large_series = (
        deliveries.groupBy("series_id")
        .count()
        .filter(F.col("count") >= _BUSY_FROM_DELIVERIES)
    )
    with_counts = with_hashed_key_bound(
        deliveries, large_series, "series_id", F.max("count").alias("load")
    )
    is_large = F.col("load").isNotNull()
    small_series_bars = nullify_non_finite(with_counts.filter(~is_large).drop("load"))
    return small_series_bars.unionByName(
        deduplicate_bars(with_counts.filter(is_large).drop("load"))
    )


def _recompute_metrics(
    stored: DataFrame, new_bars: DataFrame, recompute_months: DataFrame, num_tasks: int
) -> DataFrame:
    """Recompute the rolling metrics of each bar, keeping its stored values in ``old``.

    The metrics are only valid where ``is_repaired`` is true.
    """
    incoming = _deduplicate_large_series(
        new_bars.select(*BAR_KEY, *_BAR_VALUES, "ingest_seq")
    )
    versions = union_all([stored.withColumn("is_stored", F.lit(True)), incoming])
    latest_values = F.max(F.struct("ingest_seq", *_BAR_VALUES)).alias("last")
    old_values = F.max(
        F.when(F.col("is_stored"), F.struct(*stored.drop(*BAR_KEY).columns))
    ).alias("old")
    # Match the month by range so that series_id is the only join key and bars are not reshuffled.
    join_condition = [
        F.col("series_id") == F.col("repaired_id"),
        F.col("trade_date").between(F.col("month_start"), F.col("month_end")),
    ]
    month_ranges = recompute_months.withColumn("month_end", F.last_day("month_start"))
    return (
        versions.repartition(num_tasks, "series_id")
        .groupBy(*BAR_KEY)
        .agg(latest_values, old_values)
        .select(*BAR_KEY, "last.*", "old")
        .transform(with_rolling_mean)
        .transform(with_volatility)
        .join(
            month_ranges.withColumnRenamed("series_id", "repaired_id"),
            join_condition,
            "left",
        )
    )


def _merge_recomputed_rows(recomputed: DataFrame, columns: list[str]) -> DataFrame:
    """Return the changed bars with their ``merge_action``, and the other stored bars unmodified."""
    old_values = F.col("old")
    action = F.col("merge_action")
    value_columns = [name for name in columns if name not in BAR_KEY]
    is_changed = F.col("is_repaired") & ~F.struct(*value_columns).eqNullSafe(old_values)
    merged_values = {
        name: F.when(action.isNull(), old_values[name]).otherwise(F.col(name))
        for name in value_columns
    }
    return (
        recomputed.filter(F.col("is_repaired") | old_values.isNotNull())
        .withColumn("merge_action", F.when(is_changed, _merge_action()))
        .withColumns(merged_values)
        .select(*columns, action)
    )


def _merge_action() -> Column:
    def is_equal(name: str) -> Column:
        return F.col(name).eqNullSafe(F.col("old")[name])

    def is_within_tolerance(name: str) -> Column:
        return F.coalesce(
            F.abs(F.col(name) - F.col("old")[name]) <= TOLERANCE, is_equal(name)
        )

    numeric_columns = (*PRICE_COLUMNS, *METRIC_COLUMNS)
    is_unchanged = F.least(
        is_equal("rate_id"),
        is_equal("volume"),
        *map(is_within_tolerance, numeric_columns),
    )
    action = (
        F.when(F.col("old").isNull(), INSERTED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
    return action.alias("merge_action")
