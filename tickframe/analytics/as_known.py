"""Point-in-time analyses that compare values as originally known with their latest revisions.

These read all raw records, including superseded versions, to verify that the dashboard metrics
are free of look-ahead bias.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.dates import month_index, utc_date
from tickframe.functions.numbers import annualise, finite_or_null, log_return
from tickframe.functions.signals import volatility_status
from tickframe.operators.dedup import deduplicate_bars, nullify_non_finite
from tickframe.operators.frames import join_null_safe, union_all
from tickframe.operators.sequences import chunked_fetch_order
from tickframe.operators.series import (
    VOLATILITY_BARS,
    VOLATILITY_MIN_RETURNS,
    series_window,
    series_lead,
    full_series_window,
    with_volatility,
)
from tickframe.runtime import materialize, repartition_by_keys
from tickframe.schemas import BAR_KEY, RATE_KEY

_STATUS_WINDOW_BARS = VOLATILITY_BARS + 1


def compute_month_end_statuses(raw_bars: DataFrame) -> DataFrame:
    """Compute each series' point-in-time status at each month end, along with its final status."""
    versions = _get_latest_monthly_versions(raw_bars)
    newest_first = Window.partitionBy("series_id", "month").orderBy(
        F.desc("trade_date")
    )
    close = F.col("known_close")
    has_min_returns = F.count("known_return") >= VOLATILITY_MIN_RETURNS
    snapshots = (
        _expand_bars_to_month_ends(versions)
        .withColumns(
            {
                "known_return": log_return(close, F.lead(close).over(newest_first)),
                "age": F.row_number().over(newest_first),
            }
        )
        .filter(F.col("age") <= VOLATILITY_BARS)
        .groupBy("series_id", "month")
        .agg(
            F.max("trade_date").alias("known_date"),
            F.when(has_min_returns, annualise(F.stddev_samp("known_return"))).alias(
                "known_volatility"
            ),
            F.max_by("volatility_14d_ann", "trade_date").alias("final_volatility"),
        )
    )
    traded_months = raw_bars.select(
        "series_id", F.last_day("trade_date").alias("month_end")
    ).distinct()
    traded_months = traded_months.withColumn("month", month_index(F.col("month_end")))
    known_status = volatility_status(F.col("known_volatility"))
    final_status = volatility_status(F.col("final_volatility"))
    return snapshots.join(traded_months, ["series_id", "month"]).select(
        "series_id",
        "month_end",
        "known_date",
        "known_volatility",
        known_status.alias("known_status"),
        final_status.alias("final_status"),
        (known_status != final_status).alias("is_restated"),
    )


def join_rates_as_of_fetch_time(raw_bars: DataFrame, raw_rates: DataFrame) -> DataFrame:
    """Join each bar to the policy rate known at its fetch time and to the final revised rate.

    A single join finds the latest decision announced by the fetch time. Its final version has
    almost always been ingested by then, so only the remaining bars need an as-of lookup against
    that decision's version history.
    """
    rate_versions = nullify_non_finite(raw_rates)
    bars = deduplicate_bars(
        raw_bars.select(*BAR_KEY, "rate_id", "fetched_at", "ingest_seq")
    )
    fetched_at = F.col("fetched_at")
    in_force = F.filter(
        "candidates", lambda x: x["effective_date"] <= F.col("trade_date")
    )
    announced = F.filter("in_force", lambda x: x["announced_at"] <= fetched_at)
    candidates = get_candidate_decisions(raw_bars, rate_versions)
    matched = materialize(
        bars.withColumn("month", F.trunc("trade_date", "month"))
        .transform(join_null_safe, candidates, ["rate_id", "month"], "left")
        .withColumn("in_force", in_force)
        .withColumn("known", F.get(announced, 0))
        .select(
            *BAR_KEY,
            "rate_id",
            "known.effective_date",
            F.col("known.last_rate").alias("known_rate"),
            F.get("in_force", 0)["last_rate"].alias("final_rate"),
            F.when(F.col("known.settled_at") > fetched_at, fetched_at).alias(
                "unsettled_at"
            ),
        ),
        "rates-in-force",
    )
    is_resolved = F.col("unsettled_at").isNull()
    unresolved = matched.filter(~is_resolved).withColumnRenamed(
        "unsettled_at", "fetched_at"
    )
    resolved = _add_known_rate(unresolved.drop("known_rate"), rate_versions)
    return union_all([matched.filter(is_resolved), resolved]).select(
        *BAR_KEY,
        "rate_id",
        F.col("effective_date").alias("known_effective_date"),
        "known_rate",
        "final_rate",
        (~F.col("known_rate").eqNullSafe(F.col("final_rate"))).alias("is_restated"),
    )


def _get_latest_monthly_versions(raw_bars: DataFrame) -> DataFrame:
    """Return each bar's latest version per ``known_in``, the later of its fetch and trade months."""
    known_in = month_index(F.greatest("trade_date", utc_date(F.col("fetched_at"))))
    return raw_bars.groupBy(*BAR_KEY, known_in.alias("known_in")).agg(
        F.max("ingest_seq").alias("ingest_seq"),
        finite_or_null(F.max_by("close_price", "ingest_seq")).alias("close_price"),
    )


def _expand_bars_to_month_ends(versions: DataFrame) -> DataFrame:
    """Explode each bar into one row per ``month`` whose month-end status may depend on it.

    Each row holds the close as known at that month end. A bar leaves the rolling window once enough
    later bars have been ingested, so most bars produce at most one row.
    """
    bars = (
        repartition_by_keys(versions, "series_id")
        .groupBy(*BAR_KEY)
        .agg(
            F.collect_list(F.struct("ingest_seq", "known_in", "close_price")).alias(
                "versions"
            ),
            F.min("known_in").alias("known_in"),
            F.max_by("close_price", "ingest_seq").alias("close_price"),
        )
    )
    successors_known_in = F.max("known_in").over(
        series_window().rowsBetween(1, _STATUS_WINDOW_BARS)
    )
    has_successors = series_lead("trade_date", _STATUS_WINDOW_BARS).isNotNull()
    last_month = month_index(F.max("trade_date").over(full_series_window()))
    needed_through = F.least(
        F.when(has_successors, successors_known_in - 1), last_month
    )
    known_versions = F.filter(
        "versions", lambda version: version["known_in"] <= F.col("month")
    )
    return (
        with_volatility(bars.withColumn("needed_through", needed_through))
        .filter(F.col("known_in") <= F.col("needed_through"))
        .withColumn("month", F.explode(F.sequence("known_in", "needed_through")))
        .withColumn("known_close", F.array_max(known_versions)["close_price"])
    )


def get_candidate_decisions(raw_bars: DataFrame, rate_versions: DataFrame) -> DataFrame:
    """Return the rate decisions that bars can match, per rate and month, latest first.

    Decisions in force during the month come first. An older decision is included only if one of
    the month's bars could have been fetched when it was known and none of the later ones were, so
    backfilled history adds no candidates.
    """
    decision = F.struct(
        "effective_date",
        F.min("fetched_at").alias("announced_at"),
        F.max_by("fetched_at", "ingest_seq").alias("settled_at"),
        F.max_by("cash_rate_target", "ingest_seq").alias("last_rate"),
    )
    histories = (
        rate_versions.groupBy(*RATE_KEY)
        .agg(decision.alias("decision"))
        .groupBy("rate_id")
        .agg(F.sort_array(F.collect_list("decision"), asc=False).alias("history"))
    )
    fetch_ranges = raw_bars.groupBy(
        "rate_id", F.trunc("trade_date", "month").alias("month")
    ).agg(
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    month = F.col("month")

    def append_if_needed(acc: Column, candidate: Column) -> Column:
        fallbacks = F.filter(acc, lambda x: x["effective_date"] <= month)
        covered_from = F.array_min(fallbacks["announced_at"])
        known_from = F.greatest(candidate["announced_at"], "first_fetch")
        fills_gap = (known_from < covered_from) & (known_from <= F.col("last_fetch"))
        is_effective = candidate["effective_date"] <= F.last_day(month)
        is_needed = is_effective & (covered_from.isNull() | fills_gap)
        return F.when(is_needed, F.array_append(acc, candidate)).otherwise(acc)

    candidates = F.aggregate(
        "history", F.slice("history", 1, 0), append_if_needed
    ).alias("candidates")
    return fetch_ranges.join(histories, "rate_id").select(
        "rate_id", "month", candidates
    )


def _add_known_rate(bars: DataFrame, rate_versions: DataFrame) -> DataFrame:
    """Add ``known_rate``, the latest version of the bar's rate decision as of its fetch time."""
    rate_updates = rate_versions.groupBy(*RATE_KEY, "fetched_at").agg(
        F.max(F.struct("ingest_seq", "cash_rate_target")).alias("version")
    )
    has_decision = F.col("effective_date").isNotNull()
    lookup_keys = bars.filter(has_decision).select(*RATE_KEY, "fetched_at").distinct()
    timeline = union_all([rate_updates, lookup_keys]).withColumn(
        "is_asked", F.col("version").isNull()
    )
    known_rates = (
        chunked_fetch_order(*RATE_KEY, then="is_asked")
        .with_running_max(timeline, "known", F.col("version"))
        .filter("is_asked")
        .select(
            *RATE_KEY, "fetched_at", F.col("known.cash_rate_target").alias("known_rate")
        )
    )
    return bars.join(known_rates, [*RATE_KEY, "fetched_at"], "left")
