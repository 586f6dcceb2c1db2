"""Aggregate intraday snapshots into hourly price ranges, to track prices before a bar is final."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickframe.functions.dates import utc_hour
from tickframe.functions.numbers import finite_or_null
from tickframe.operators.frames import join_null_safe, union_distinct
from tickframe.quality.coverage import with_session_hours
from tickframe.runtime import temp_table
from tickframe.schemas import BAR_KEY
from tickframe.sources.lake import Lake
from tickframe.sources.tables import Table, month_partitions
from tickframe.streaming.runner import build_foreach_batch_writer

_HOUR_KEY = [*BAR_KEY, "hour_start"]
_HOUR_KEY_DDL = "series_id STRING, trade_date DATE, hour_start TIMESTAMP"
_SNAPSHOTS_SCHEMA = f"{_HOUR_KEY_DDL}, ingest_seq BIGINT, close_price DOUBLE"
_RANGES_SCHEMA = f"""{_HOUR_KEY_DDL}, snapshot_count BIGINT, first_price DOUBLE, last_price DOUBLE,
    lowest_price DOUBLE, highest_price DOUBLE"""


def get_hourly_range_table(lake: Lake) -> Table:
    """Return the table with one row per series, trading day and UTC hour that has a snapshot."""
    return lake.table(
        "live/hourly_ranges", _RANGES_SCHEMA, month_partitions("trade_date")
    )


def follow_hourly_ranges(
    bars: DataFrame, lake: Lake, instruments: DataFrame, calendar: DataFrame
) -> DataStreamWriter:
    """Store each batch's snapshots and recompute the affected hours.

    Each hour is recomputed from all its distinct snapshots, so late duplicates are counted once.
    """
    snapshot_table = lake.table(
        "live/snapshots", _SNAPSHOTS_SCHEMA, month_partitions("trade_date")
    )

    def recompute_hours(existing: DataFrame, affected_hours: DataFrame) -> DataFrame:
        snapshots = join_null_safe(
            snapshot_table.read_partitions_of(affected_hours),
            affected_hours,
            _HOUR_KEY,
            "left_semi",
        )
        return join_null_safe(
            existing, affected_hours, _HOUR_KEY, "left_anti"
        ).unionByName(_aggregate_hourly_ranges(snapshots))

    def process_batch(batch: DataFrame, _: int) -> None:
        batch_snapshots = _select_intraday_snapshots(
            batch, instruments, calendar
        ).select(*snapshot_table.schema.names)
        with temp_table(batch_snapshots, "snapshots") as snapshots:
            snapshot_table.merge(snapshots, union_distinct)
            get_hourly_range_table(lake).merge(
                snapshots.select(*_HOUR_KEY).distinct(), recompute_hours
            )

    prices = bars.select(*BAR_KEY, "ingest_seq", "close_price", "fetched_at")
    return build_foreach_batch_writer(prices, lake, "hourly_ranges", process_batch)


def _select_intraday_snapshots(
    raw_bars: DataFrame, instruments: DataFrame, calendar: DataFrame
) -> DataFrame:
    fetched_at = F.col("fetched_at")
    return (
        raw_bars.filter(finite_or_null(F.col("close_price")).isNotNull())
        .distinct()
        .transform(with_session_hours, instruments, calendar)
        .filter((fetched_at >= F.col("opens_at")) & (fetched_at < F.col("closes_at")))
        .withColumn("hour_start", utc_hour(fetched_at))
    )


def _aggregate_hourly_ranges(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(*_HOUR_KEY).agg(
        F.count("*").alias("snapshot_count"),
        F.min_by("close_price", "ingest_seq").alias("first_price"),
        F.max_by("close_price", "ingest_seq").alias("last_price"),
        F.min("close_price").alias("lowest_price"),
        F.max("close_price").alias("highest_price"),
    )
