"""Health checks for the three sources: failed requests, invalid payloads, outages, schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe import events
from tickframe.operators.frames import union_all
from tickframe.operators.sequences import chunked_fetch_order
from tickframe.sources import pages, quotes, statistics_files
from tickframe.sources.fetches import FETCH_COLUMNS, is_usable

_SUBJECT_KEY = ("source_kind", "subject_id")


def build_failed_fetch_events(
    responses: DataFrame, rate_pages: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one halt event per failed request, without reading any payloads."""
    metadata_dfs = [
        quotes.describe(responses),
        pages.describe(rate_pages),
        statistics_files.describe(files),
    ]
    fetches = union_all(df.select(*FETCH_COLUMNS, "failure") for df in metadata_dfs)
    return events.select_findings(fetches, F.col("failure")).select(
        "source_kind",
        "fetch_id",
        F.col("fetched_at").alias("timestamp_utc"),
        *events.EVENT_COLUMNS
    )


def validate_fetches(
    responses: DataFrame, rate_pages: DataFrame, files: DataFrame
) -> DataFrame:
    """Union the fetches of all three sources with ``failure`` and ``defect``, omitting payloads."""
    columns = (*FETCH_COLUMNS, "failure", "defect")
    return union_all(
        [
            quotes.validate_responses(responses).select(*columns, "missing_columns"),
            pages.check(rate_pages).select(*columns),
            statistics_files.validate_files(files).select(*columns),
        ]
    )


def find_invalid_payloads(validated_fetches: DataFrame) -> DataFrame:
    """Return successful fetches whose payload is empty, incomplete or unparseable."""
    return events.select_findings(validated_fetches, F.col("defect")).select(
        "source_kind",
        "fetch_id",
        "subject_id",
        "event_type",
        "missing_columns",
        "disposition",
    )


def summarize_availability(validated_fetches: DataFrame) -> DataFrame:
    """Return halt counts and the current and longest halt streaks per ticker, page and file."""
    is_success = F.col("good")
    outcomes = validated_fetches.select(*FETCH_COLUMNS, is_usable().alias("good"))
    # Gaps and islands: each "stretch" is a usable fetch plus the halted fetches that follow it.
    # Stretch 0 holds any halts before the first usable fetch.
    with_island_ids = chunked_fetch_order(*_SUBJECT_KEY).with_running_sum(
        outcomes, "stretch", is_success.cast("int")
    )
    islands = with_island_ids.groupBy(*_SUBJECT_KEY, "stretch").agg(
        F.count("*").alias("fetches"),
        F.count_if(~is_success).alias("halts"),
        F.max(F.when(is_success, F.col("fetched_at"))).alias("good_at"),
    )
    return islands.groupBy(*_SUBJECT_KEY).agg(
        F.sum("fetches").alias("fetch_count"),
        F.sum("halts").alias("halted_count"),
        F.max("good_at").alias("last_good_at"),
        F.max_by("halts", "stretch").alias("halts_since_good"),
        F.max("halts").alias("longest_halt_streak"),
    )


def detect_schema_drift(rate_pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return fetches whose column names differ from the previous fetch of that source and rate."""
    remaining_titles = F.slice("titles", 2, F.array_size("titles"))
    file_column_names = F.concat(F.slice("headers", 1, 1), remaining_titles)
    headers = _extract_headers(pages.check(rate_pages), F.col("headers")).unionByName(
        _extract_headers(statistics_files.validate_files(files), file_column_names)
    )
    header_pairs = chunked_fetch_order(*_SUBJECT_KEY).with_previous(
        headers, "fetch_id", "names"
    )
    return header_pairs.filter(F.col("names") != F.col("previous.names")).select(
        "source_kind",
        "fetch_id",
        F.col("subject_id").alias("rate_id"),
        "fetched_at",
        F.col("previous.fetch_id").alias("previous_fetch_id"),
        F.array_size(F.array_except("names", "previous.names")).alias("added_count"),
        F.array_size(F.array_except("previous.names", "names")).alias("removed_count"),
    )


def _extract_headers(validated_fetches: DataFrame, column_names: Column) -> DataFrame:
    lowercase_names = F.transform(column_names, lambda name: F.lower(name)).alias(
        "names"
    )
    return validated_fetches.filter(F.col("headers").isNotNull()).select(
        *FETCH_COLUMNS, lowercase_names
    )
