"""Streaming job that merges incoming decision pages into a single table of rate decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickframe import schemas
from tickframe.runtime import cached, run_concurrently, repartition_scan
from tickframe.schemas import RATE_KEY
from tickframe.sources import fetches, pages
from tickframe.sources.lake import Lake
from tickframe.sources.tables import Table, year_partitions
from tickframe.streaming.runner import (
    append_batch,
    get_batch_log_table,
    build_foreach_batch_writer,
)

_DECISIONS_SCHEMA = """rate_id STRING, effective_date DATE, cash_rate_target DOUBLE, page_id BIGINT,
    first_seen_at TIMESTAMP, page_count BIGINT, last_seen_at TIMESTAMP"""


def get_decision_table(lake: Lake) -> Table:
    """Return the table of decisions, each with its latest listed rate and first-seen time."""
    return lake.table(
        "live/rate_decisions", _DECISIONS_SCHEMA, year_partitions("effective_date")
    )


def get_event_table(lake: Lake) -> Table:
    """Return the table of quality events: failed pages, empty pages and rejected row counts."""
    return get_batch_log_table(lake, "live/page_events", schemas.QUALITY_LOG)


def get_quarantine_table(lake: Lake) -> Table:
    """Return the quarantine table for streamed page rows that lack a date or a rate."""
    return get_batch_log_table(lake, "quarantine/streamed_pages", schemas.QUARANTINE)


def follow_decisions(rate_pages: DataFrame, lake: Lake) -> DataStreamWriter:
    """Upsert decisions from incoming pages. Invalid pages are logged and never fail the stream."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            pages.parse_decisions(pages.describe(repartition_scan(batch)))
        ) as parsed:
            validation_events = fetches.build_validation_events(pages.check(batch))
            quality_events = validation_events.unionByName(
                fetches.build_quarantine_events(parsed)
            )
            listings = _deduplicate_page_decisions(fetches.filter_valid_rows(parsed))
            run_concurrently(
                lake.spark,
                lambda: append_batch(get_event_table(lake), quality_events, batch_id),
                lambda: append_batch(
                    get_quarantine_table(lake),
                    fetches.filter_rejected_rows(parsed),
                    batch_id,
                ),
                lambda: get_decision_table(lake).merge(
                    listings, _merge_decisions, batch_id
                ),
            )

    return build_foreach_batch_writer(rate_pages, lake, "rate_decisions", process_batch)


def _deduplicate_page_decisions(decisions: DataFrame) -> DataFrame:
    """Return one row per page and decision, keeping the last row when a page repeats a date."""
    return decisions.groupBy(*RATE_KEY, "page_id").agg(
        F.max_by("cash_rate_target", "row_no").alias("cash_rate_target"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.lit(1).alias("page_count"),
    )


def _merge_decisions(stored: DataFrame, listings: DataFrame) -> DataFrame:
    latest_listing = F.max(
        F.struct("last_seen_at", "page_id", "cash_rate_target")
    ).alias("newest")
    first_seen_at = F.min("first_seen_at").alias("first_seen_at")
    return (
        stored.unionByName(listings)
        .groupBy(*RATE_KEY)
        .agg(latest_listing, first_seen_at, F.sum("page_count").alias("page_count"))
        .select(*RATE_KEY, "newest.*", "first_seen_at", "page_count")
    )
