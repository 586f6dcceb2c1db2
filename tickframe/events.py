"""Constants and helpers for building data quality log events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sources
QUOTES_SOURCE = "quotes"
RATES_SOURCE = "rates"

# Event types: the issue detected
API_ERROR = "API_ERROR"
API_TIMEOUT = "API_TIMEOUT"
SCRAPE_ERROR = "SCRAPE_ERROR"
HTTP_ERROR = "HTTP_ERROR"
PARSE_ERROR = "PARSE_ERROR"
EMPTY_RESPONSE = "EMPTY_RESPONSE"
SCHEMA_CHANGE = "SCHEMA_CHANGE"
NULL_VALUES = "NULL_VALUES"
DUPLICATE_INDEX = "DUPLICATE_INDEX"

# Dispositions: the action taken
HALTED = "PIPELINE_HALTED"
FALLBACK_APPLIED = "SCHEMA_FALLBACK_APPLIED"
RETAINED = "RETAINED_FOR_REVIEW"
DEDUPLICATED = "DEDUPLICATED_KEEP_LAST"
QUARANTINED = "QUARANTINED"

EVENT_COLUMNS = ("source_name", "subject_id", "event_type", "detail", "disposition")


def make_finding(
    event_type: str, detail: Column | str, disposition: str = HALTED
) -> Column:
    """Build a struct of ``event_type``, ``detail`` and ``disposition``."""
    return F.struct(
        F.lit(event_type).alias("event_type"),
        F.lit(detail).alias("detail"),
        F.lit(disposition).alias("disposition"),
    )


def select_findings(df: DataFrame, finding: Column) -> DataFrame:
    """Keep rows where ``finding`` is not null and flatten its three fields into columns."""
    flagged = df.withColumn("_found", finding).filter(F.col("_found").isNotNull())
    return flagged.select(*df.columns, "_found.*")


def to_log_events(findings: DataFrame, at: Column | None = None) -> DataFrame:
    """Convert findings to quality log rows, timestamped with ``at`` or the current time."""
    timestamp = F.current_timestamp() if at is None else at
    return findings.select(timestamp.alias("timestamp_utc"), *EVENT_COLUMNS)


def is_halt_event() -> Column:
    """Return whether a logged event halted a run."""
    return F.col("disposition") == HALTED
