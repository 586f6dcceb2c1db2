"""Shared fetch metadata and validation logic for quote responses, rate pages and statistics files.

Each of the three source modules implements the same two steps:

* ``describe`` adds the fetch metadata columns and ``failure``, the finding for a failed request.
  It never reads the response body.
* Validation (``quotes.validate_responses``, ``pages.check``, ``statistics_files.validate_files``)
  also adds ``defect``, the finding for a successful request with an invalid body.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe import events
from tickframe.events import make_finding
from tickframe.operators.dedup import deduplicate_keep_last

REQUEST_TIMEOUT_SECONDS = 30
FETCH_COLUMNS = ("source_kind", "fetch_id", "fetched_at", "source_name", "subject_id")

# Quarantine reason codes
BAD_DATE = "BAD_DATE"
BAD_RATE = "BAD_RATE"


@dataclass(frozen=True)
class SourceKind:
    """Maps a landing table's ID and subject columns to the common fetch columns."""

    name: str
    source_name: str
    id_column: str
    subject_column: str

    def describe(self, landing_df: DataFrame, failure: Column) -> DataFrame:
        """Add ``FETCH_COLUMNS`` and ``failure`` to the rows of a landing table."""
        return landing_df.withColumns(
            {
                "source_kind": F.lit(self.name),
                "fetch_id": F.col(self.id_column),
                "source_name": F.lit(self.source_name),
                "subject_id": F.col(self.subject_column),
                "failure": failure,
            }
        )


def classify_http_failure(event_type: str) -> Column:
    """Return an ``API_TIMEOUT`` finding for timeouts, or an ``event_type`` finding for other errors."""
    error_kind = F.col("error_kind")
    timeout_message = F.format_string(
        f"Request to %s timed out after {REQUEST_TIMEOUT_SECONDS}s", "url"
    )
    has_failed = error_kind.isNotNull() | F.col("http_status").between(400, 599)
    return F.when(
        error_kind == "timeout", make_finding(events.API_TIMEOUT, timeout_message)
    ).when(has_failed, make_finding(event_type, F.col("error_text")))


def when_fetch_succeeded(value: Column) -> Column:
    """Return ``value`` if the request succeeded, otherwise null."""
    return F.when(F.col("failure").isNull(), value)


def verdict() -> Column:
    """Return a validated fetch's ``failure`` or ``defect`` finding, or null if it is valid."""
    return F.coalesce("failure", "defect")


def is_usable() -> Column:
    """Return a predicate for validated fetches that can be ingested (no ``HALTED`` finding)."""
    return ~verdict()["disposition"].eqNullSafe(events.HALTED)


def select_validation_results(validated_df: DataFrame) -> DataFrame:
    """Select fetch metadata and findings, dropping bodies so the result is cheap to store and reuse."""
    return validated_df.select(*FETCH_COLUMNS, "failure", "defect")


def filter_to_fetches(fetches_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the fetches, including bodies, whose ``fetch_id`` appears in ``selected_df``."""
    return fetches_df.join(selected_df.select("fetch_id"), "fetch_id", "left_semi")


def newest(fetches_df: DataFrame) -> DataFrame:
    """Return the latest fetch per subject. Each task shuffles at most one body per subject."""
    return deduplicate_keep_last(fetches_df, ["subject_id"], ["fetched_at", "fetch_id"])


def get_latest_usable_fetches(validated_df: DataFrame) -> DataFrame:
    """Return the latest fetch per subject among those that can be ingested."""
    return newest(validated_df.filter(is_usable()))


def build_validation_events(validated_df: DataFrame) -> DataFrame:
    """Build one quality event per failed or invalid fetch, timestamped with ``fetched_at``."""
    return events.to_log_events(
        events.select_findings(validated_df, verdict()), at=F.col("fetched_at")
    )


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that have no quarantine ``reason``."""
    return parsed_df.filter(F.col("reason").isNull())


def filter_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows that have a quarantine ``reason``."""
    return parsed_df.filter(F.col("reason").isNotNull())


def build_quarantine_events(parsed_df: DataFrame) -> DataFrame:
    """Build one quality event per fetch with rejected rows, including the rejected row count."""
    counts_df = filter_rejected_rows(parsed_df).groupBy(*FETCH_COLUMNS).count()
    detail = F.format_string(
        "%s rows of %s %s quarantined", "count", "source_kind", "fetch_id"
    )
    finding = make_finding(events.PARSE_ERROR, detail, events.QUARANTINED)
    return events.to_log_events(
        events.select_findings(counts_df, finding), at=F.col("fetched_at")
    )
