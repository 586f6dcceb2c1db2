"""Monitor the quality log: count events in sliding windows and sessionize halts into incidents."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickframe.events import is_halt_event
from tickframe.functions.dates import time_bucket
from tickframe.operators.frames import join_null_safe, union_all
from tickframe.runtime import cached, temp_table
from tickframe.sources.lake import Lake
from tickframe.sources.tables import (
    Table,
    month_partitions,
    year_partitions,
    utc_date_sql,
)
from tickframe.streaming.runner import build_foreach_batch_writer

WINDOW_LENGTH = "1 hour"
WINDOW_STEP = "15 minutes"
INCIDENT_GAP = datetime.timedelta(minutes=30)

_SUBJECT_KEY = ["source_name", "subject_id"]
_INCIDENT_KEY = [*_SUBJECT_KEY, "started_at"]
_COUNTS_SCHEMA = """window_start TIMESTAMP, window_end TIMESTAMP, source_name STRING, event_count BIGINT,
    halt_count BIGINT"""
_INCIDENTS_SCHEMA = """source_name STRING, subject_id STRING, started_at TIMESTAMP,
    last_event_at TIMESTAMP, event_count BIGINT, event_types ARRAY<STRING>, is_absorbed BOOLEAN"""


def get_event_count_table(lake: Lake) -> Table:
    """Return the table of event and halt counts per source and window."""
    return lake.table(
        "live/event_counts",
        _COUNTS_SCHEMA,
        year_partitions(utc_date_sql("window_start")),
    )


def follow_event_counts(
    log: DataFrame, lake: Lake, length: str = WINDOW_LENGTH, step: str = WINDOW_STEP
) -> DataStreamWriter:
    """Count events in sliding windows and upsert the counts that changed.

    Spark's state store holds one entry per window and source, regardless of event volume.
    Spark opens one store per shuffle partition, so use few partitions when first starting this job.
    """
    counts = (
        log.groupBy(F.window("timestamp_utc", length, step), "source_name")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_halt_event()).alias("halt_count"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .drop("window")
    )

    def process_batch(updated_counts: DataFrame, _: int) -> None:
        with cached(updated_counts):
            get_event_count_table(lake).upsert(
                updated_counts, ["window_start", "source_name"]
            )

    return build_foreach_batch_writer(
        counts, lake, "event_counts", process_batch
    ).outputMode("update")


def get_incident_table(lake: Lake) -> Table:
    """Return the table of all incidents. ``is_absorbed`` marks those a late event merged into another."""
    return lake.table(
        "live/incidents",
        _INCIDENTS_SCHEMA,
        month_partitions(utc_date_sql("started_at")),
    )


def read_current_incidents(lake: Lake) -> DataFrame:
    """Read the incidents that have not been merged into another, including ongoing ones."""
    current_incidents = get_incident_table(lake).read().filter(~F.col("is_absorbed"))
    type_count = F.array_size("event_types").alias("event_type_count")
    return current_incidents.select(
        *_INCIDENT_KEY, "last_event_at", "event_count", type_count
    )


def follow_incidents(
    log: DataFrame, lake: Lake, gap: datetime.timedelta = INCIDENT_GAP
) -> DataStreamWriter:
    """Group each subject's halts at most ``gap`` apart into an incident, so a burst raises one alert."""
    table = get_incident_table(lake)

    def process_batch(halts: DataFrame, batch_id: int) -> None:
        table.recover()
        incident_changes = _compute_incident_changes(table.read_or_empty(), halts, gap)
        with temp_table(incident_changes, "incidents") as changes:
            table.upsert(changes, _INCIDENT_KEY, batch_id)

    return build_foreach_batch_writer(
        log.filter(is_halt_event()).drop("detail"), lake, "incidents", process_batch
    )


def _compute_incident_changes(
    existing: DataFrame, halts: DataFrame, gap: datetime.timedelta
) -> DataFrame:
    """Return the incidents that ``halts`` create, extend or merge, plus those marked as absorbed."""
    # Halts in the same gap-sized time bucket always belong to one incident. Pre-aggregating by
    # bucket bounds a subject's row count by elapsed time, regardless of its event volume.
    bucket = time_bucket(F.col("timestamp_utc"), int(gap.total_seconds())).alias("slot")
    bucketed_halts = halts.groupBy(*_SUBJECT_KEY, bucket).agg(
        F.min("timestamp_utc").alias("started_at"),
        F.max("timestamp_utc").alias("last_event_at"),
        F.count("*").alias("event_count"),
        F.collect_set("event_type").alias("event_types"),
    )
    gap_micros = gap // datetime.timedelta(microseconds=1)
    start_micros = F.unix_micros("started_at")
    end_micros = F.unix_micros("last_event_at")
    lookback_start = halts.agg(F.min("timestamp_utc") - F.lit(gap)).scalar()
    recent_incidents = existing.filter(
        ~F.col("is_absorbed") & (F.col("last_event_at") >= lookback_start)
    )
    intervals = union_all(
        [
            join_null_safe(recent_incidents, bucketed_halts, _SUBJECT_KEY, "left_semi"),
            bucketed_halts,
        ]
    )

    subject_window = Window.partitionBy(*_SUBJECT_KEY).orderBy(
        "started_at", "last_event_at"
    )
    previous_end_micros = F.max(end_micros).over(
        subject_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_incident = F.coalesce(
        start_micros - previous_end_micros > gap_micros, F.lit(True)
    )
    sessionized = intervals.withColumn("opens", is_new_incident).withColumn(
        "incident_start",
        F.max(F.when(F.col("opens"), F.col("started_at"))).over(subject_window),
    )
    incidents = sessionized.groupBy(
        *_SUBJECT_KEY, F.col("incident_start").alias("started_at")
    ).agg(
        F.max("last_event_at").alias("last_event_at"),
        F.sum("event_count").alias("event_count"),
        F.array_distinct(F.flatten(F.collect_set("event_types"))).alias("event_types"),
        F.lit(False).alias("is_absorbed"),
    )
    is_existing = F.col("slot").isNull()
    absorbed = sessionized.filter(
        is_existing & (F.col("started_at") > F.col("incident_start"))
    )
    return incidents.unionByName(
        absorbed.withColumn("is_absorbed", F.lit(True)).select(*incidents.columns)
    )
