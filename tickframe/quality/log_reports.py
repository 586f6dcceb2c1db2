"""Quality log reports for data owners."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.events import is_halt_event
from tickframe.functions.dates import utc_date

MIN_NOISY_PERCENT = 2


def summarize_by_month(quality_log: DataFrame) -> DataFrame:
    """Roll up event, halt and distinct subject counts by UTC month, source and event type."""
    month_start = F.trunc(utc_date(F.col("timestamp_utc")), "month").alias(
        "month_start"
    )
    # Pre-aggregate by subject, because rollup replicates its input once per grouping level.
    per_subject = quality_log.groupBy(
        month_start, "source_name", "event_type", "subject_id"
    ).agg(
        F.count("*").alias("events"),
        F.count_if(is_halt_event()).alias("halts"),
        F.max("timestamp_utc").alias("last_at"),
    )
    return per_subject.rollup("month_start", "source_name", "event_type").agg(
        F.sum("events").alias("event_count"),
        F.sum("halts").alias("halt_count"),
        F.count_distinct("subject_id").alias("subject_count"),
        F.max("last_at").alias("last_event_at"),
    )


def find_noisiest_subjects(
    quality_log: DataFrame, min_percent: float = MIN_NOISY_PERCENT
) -> DataFrame:
    """Return subjects that account for at least ``min_percent`` percent of the events of a type.

    Partial aggregation before the shuffle makes exact counts cheap enough to use.
    """
    counts = (
        quality_log.filter(F.col("subject_id").isNotNull())
        .groupBy("event_type", "subject_id")
        .agg(F.count("*").alias("estimated_events"))
    )
    totals = counts.groupBy("event_type").agg(
        F.sum("estimated_events").alias("total_events")
    )
    # At most this many subjects per type can reach the threshold, so prune the rest before the join.
    max_candidates = int(100 / min_percent)
    rank_window = Window.partitionBy("event_type").orderBy(
        F.desc("estimated_events"), "subject_id"
    )
    return (
        counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= max_candidates)
        .join(totals, "event_type")
        .filter(F.col("estimated_events") * 100 >= F.col("total_events") * min_percent)
        .drop("place")
    )
