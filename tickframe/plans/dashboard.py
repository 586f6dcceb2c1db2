"""Management dashboard tables: recent trend, volatility status and rate alerts per series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import display
from tickframe.functions.numbers import round_float_error
from tickframe.functions.signals import (
    AMBER_THRESHOLD,
    RED_THRESHOLD,
    is_material_move,
    classify_rate_move,
    volatility_status,
)
from tickframe.operators.dedup import deduplicate_keep_last
from tickframe.operators.series import LOOKBACK_DAYS, filter_recent_days
from tickframe.runtime import run_concurrently
from tickframe.schemas import BAR_KEY, CURATED
from tickframe.sources.csv_files import read_csv_by_header
from tickframe.sources.lake import Lake


def trend_series(curated: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Return each series' last ``days`` days for charting; volatility and thresholds in percent."""
    return filter_recent_days(curated, days).select(
        *BAR_KEY,
        "close_price",
        "rolling_avg_20d",
        (F.col("volatility_14d_ann") * 100).alias("volatility_pct"),
        "cash_rate_target",
        F.lit(AMBER_THRESHOLD * 100).alias("watch_level"),
        F.lit(RED_THRESHOLD * 100).alias("alert_level"),
    )


def status_snapshot(curated: DataFrame) -> DataFrame:
    """Return each series' status and display text from its latest row, without forward-filling."""
    metrics = curated.select(
        *BAR_KEY, "close_price", "cash_rate_target", "volatility_14d_ann"
    )
    style = display.get_status_style(volatility_status(F.col("volatility_14d_ann")))
    return deduplicate_keep_last(metrics, ["series_id"], ["trade_date"]).withColumns(
        {
            "rag_label": style["label"],
            "rag_colour": style["colour"],
            "date_text": display.date_text(F.col("trade_date")),
            "close_text": display.price_text(F.col("close_price")),
            "rate_text": display.rate_text(F.col("cash_rate_target")),
        }
    )


def rate_alerts(curated: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Return an alert for each series whose latest monthly rate change is material.

    The latest non-null change in the lookback period is selected before the threshold is applied,
    so a later zero suppresses an earlier move while a later null does not.
    """
    change = F.col("rate_mom_change_bps")
    row = F.struct("trade_date", "rate_id", "cash_rate_target", change)
    latest = curated.groupBy("series_id").agg(
        F.date_sub(F.max("trade_date"), days).alias("view_start"),
        F.max_by(row, F.when(change.isNotNull(), F.col("trade_date"))).alias("known"),
    )
    return (
        latest.select("series_id", "view_start", "known.*")
        .filter((F.col("trade_date") >= F.col("view_start")) & is_material_move(change))
        .select(
            *BAR_KEY,
            "rate_id",
            "cash_rate_target",
            round_float_error(change).alias("change_bps"),
            classify_rate_move(change).alias("direction"),
            display.format_rate_move(F.col("rate_id"), round_float_error(change)).alias(
                "alert_text"
            ),
        )
    )


def publish(lake: Lake, days: int = LOOKBACK_DAYS) -> None:
    """Overwrite the three dashboard tables from the stored curated table."""
    _write_dashboard_tables(lake.curated.read(), lake, days)


def publish_from_csv(path: str, lake: Lake, days: int = LOOKBACK_DAYS) -> None:
    """Overwrite the three dashboard tables using only a curated CSV file or directory."""
    _write_dashboard_tables(read_csv_by_header(lake.spark, path, CURATED), lake, days)


def annotated_trend(lake: Lake) -> DataFrame:
    """Return the stored trend table with status and alert text joined on series and trade date."""
    display_cols = ("rag_label", "rag_colour", "date_text", "close_text", "rate_text")
    return (
        lake.trend_series.read()
        .drop("watch_level", "alert_level")
        .join(
            lake.status_snapshot.read().select(*BAR_KEY, *display_cols),
            list(BAR_KEY),
            "left",
        )
        .join(
            lake.rate_alerts.read().select(*BAR_KEY, "alert_text"),
            list(BAR_KEY),
            "left",
        )
    )


def overview(lake: Lake) -> DataFrame:
    """Summarise the lake in one row per series: row counts, latest values, status and alert."""
    metric_cols = (
        "close_price",
        "rolling_avg_20d",
        "volatility_14d_ann",
        "cash_rate_target",
    )
    curated = lake.curated.read()
    trend = lake.trend_series.read()
    latest = curated.groupBy("series_id").agg(
        F.count("*").alias("curated_rows"),
        F.max("trade_date").alias("trade_date"),
        *(F.max_by(name, "trade_date").alias(name) for name in metric_cols),
    )
    status = volatility_status(F.col("volatility_14d_ann")).alias("status")
    return (
        latest.join(
            trend.groupBy("series_id").agg(F.count("*").alias("view_rows")), "series_id"
        )
        .join(
            lake.rate_alerts.read().select("series_id", "alert_text"),
            "series_id",
            "left",
        )
        .select(
            "series_id",
            "curated_rows",
            "view_rows",
            "trade_date",
            *metric_cols,
            status,
            "alert_text",
        )
    )


def _write_dashboard_tables(curated: DataFrame, lake: Lake, days: int) -> None:
    run_concurrently(
        lake.spark,
        lambda: lake.trend_series.overwrite(trend_series(curated, days)),
        lambda: lake.status_snapshot.overwrite(status_snapshot(curated)),
        lambda: lake.rate_alerts.overwrite(rate_alerts(curated, days)),
    )
