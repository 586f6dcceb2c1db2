"""Ingest landed fetches into the raw layer.

Each job validates all fetches and appends its findings to the quality log before overwriting any
table. Validation results are materialized so that each response body is validated only once.
Invalid rows are quarantined rather than silently dropped.
"""

import datetime
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.events import to_log_events
from tickframe.functions.dates import (
    LOOKBACK_BUFFER_DAYS,
    LOOKBACK_DAYS,
    is_in_lookback,
)
from tickframe.functions.text import empty_to_null
from tickframe.operators.dedup import nullify_non_finite
from tickframe.operators.frames import union_all
from tickframe.operators.instruments import with_listing
from tickframe.plans.archive import archive_files
from tickframe.quality.audits import BAR_AUDIT, RATE_AUDIT, DeliveryAudit
from tickframe.runtime import (
    Materializer,
    cached,
    materialize,
    run_concurrently,
    scratch_tables,
    repartition_scan,
)
from tickframe.sources import fetches, pages, quotes, statistics_files
from tickframe.sources.lake import Lake
from tickframe.sources.tables import Table


@dataclass(frozen=True)
class IngestBatch:
    """One source's parsed rows, rejects and quality events, pending a write to their tables."""

    rows: DataFrame
    table: Table
    rejects: DataFrame
    quarantine: Table
    events: DataFrame


def bar_intake(
    responses: DataFrame,
    verdicts: DataFrame,
    lake: Lake,
    store: Materializer,
    days: int,
    instruments: DataFrame | None,
) -> IngestBatch:
    """Parse each series' latest usable response, looking up ``rate_id`` in ``instruments``."""
    latest_responses = fetches.filter_to_fetches(
        quotes.describe(repartition_scan(responses)),
        fetches.get_latest_usable_fetches(verdicts),
    )
    parsed = store(quotes.parse_bars(latest_responses, days))
    valid_rows = fetches.filter_valid_rows(parsed)
    if instruments is None:
        valid_rows = valid_rows.withColumn("rate_id", F.lit(None).cast("string"))
    else:
        valid_rows = with_listing(valid_rows, instruments, "rate_id")
    sorted_rows = valid_rows.sortWithinPartitions("series_id", "row_no")
    quarantine = lake.quarantine("bars")
    events = _build_quality_events(verdicts, parsed, BAR_AUDIT)
    return IngestBatch(
        sorted_rows,
        lake.raw_bars,
        fetches.filter_rejected_rows(parsed),
        quarantine,
        events,
    )


def page_intake(
    rate_pages: DataFrame, verdicts: DataFrame, lake: Lake, store: Materializer
) -> IngestBatch:
    """Parse the decisions on each rate's latest usable page into an ingest batch."""
    latest_pages = fetches.filter_to_fetches(
        pages.describe(repartition_scan(rate_pages)),
        fetches.get_latest_usable_fetches(verdicts),
    )
    parsed = store(pages.parse_decisions(latest_pages))
    valid_rows = _sort_by_effective_date(fetches.filter_valid_rows(parsed))
    quarantine = lake.quarantine("rates")
    events = _build_quality_events(verdicts, parsed)
    return IngestBatch(
        valid_rows,
        lake.raw_rates,
        fetches.filter_rejected_rows(parsed),
        quarantine,
        events,
    )


def log_new_events(lake: Lake, events: DataFrame) -> None:
    """Append the events that are not already in the quality log.

    Fetch events are timestamped with the fetch time, so a rerun does not log them again.
    """
    string_columns = [name for name, dtype in events.dtypes if dtype == "string"]
    normalized = events.withColumns(
        {name: empty_to_null(F.col(name)) for name in string_columns}
    )
    log = lake.quality_log
    log.append(normalized.exceptAll(log.read()) if log.exists() else normalized)


def save(lake: Lake, *batches: IngestBatch) -> None:
    """Log the quality events of all ``batches`` before overwriting their tables."""
    log_new_events(lake, union_all(batch.events for batch in batches))
    run_concurrently(
        lake.spark,
        *(partial(batch.table.overwrite, batch.rows) for batch in batches),
        *(partial(batch.quarantine.overwrite, batch.rejects) for batch in batches),
    )


def ingest_quotes(
    responses: DataFrame,
    lake: Lake,
    days: int = LOOKBACK_DAYS,
    instruments: DataFrame | None = None,
) -> None:
    """Overwrite the raw bar table from landed quote responses."""
    with scratch_tables(lake.spark) as store:
        validation_results = store(
            fetches.select_validation_results(quotes.validate_responses(responses))
        )
        save(
            lake,
            bar_intake(responses, validation_results, lake, store, days, instruments),
        )


def ingest_pages(rate_pages: DataFrame, lake: Lake) -> None:
    """Overwrite the raw rate table from landed decision pages."""
    with scratch_tables(lake.spark) as store:
        validation_results = store(
            fetches.select_validation_results(pages.check(rate_pages))
        )
        save(lake, page_intake(rate_pages, validation_results, lake, store))


def ingest_files(files: DataFrame, lake: Lake) -> None:
    """Archive landed statistics files, then overwrite the raw monthly rate table from them."""
    archive_files(files, lake)
    with scratch_tables(lake.spark) as store:
        validated = store(statistics_files.validate_files(files))
        parsed = store(
            statistics_files.parse_rates(fetches.get_latest_usable_fetches(validated))
        )
        save(lake, _build_file_batch(parsed, parsed, validated, lake))


def reprocess_archive(lake: Lake) -> DataFrame:
    """Reparse every archived statistics file and rebuild the raw monthly rate table.

    Returns the valid rows of all usable files. Rows from each rate's latest file, which make up the
    rebuilt table, are flagged ``is_current``. The archive is the only input and is not modified.
    """
    with scratch_tables(lake.spark) as store:
        validated = store(statistics_files.validate_files(lake.payload_archive.read()))
        rate_rows = statistics_files.parse_rates(
            repartition_scan(validated.filter(fetches.is_usable()))
        )
        latest_fetches = fetches.get_latest_usable_fetches(validated).select(
            "fetch_id", F.lit(True).alias("is_current")
        )
        flagged = rate_rows.join(latest_fetches, "fetch_id", "left").fillna(
            False, ["is_current"]
        )
        parsed = materialize(flagged, "reprocessed")
        save(
            lake,
            _build_file_batch(parsed.filter("is_current"), parsed, validated, lake),
        )
    return fetches.filter_valid_rows(parsed)


def quarantine_all_rate_rows(
    rate_pages: DataFrame, files: DataFrame, lake: Lake
) -> Table:
    """Quarantine rejects from every usable page and file, not just the latest, and log counts."""
    usable_files = statistics_files.validate_files(files).filter(fetches.is_usable())
    parsed = [
        pages.parse_decisions(pages.describe(rate_pages)),
        statistics_files.parse_rates(usable_files),
    ]
    table = lake.quarantine("all_rate_fetches")
    with cached(fetches.filter_rejected_rows(union_all(parsed))) as rejects:
        table.overwrite(rejects)
        log_new_events(lake, fetches.build_quarantine_events(rejects))
    return table


def export_lookback(
    deliveries: DataFrame,
    instruments: DataFrame,
    lake: Lake,
    as_of: datetime.date,
    days: int = LOOKBACK_DAYS,
    buffer_days: int = LOOKBACK_BUFFER_DAYS,
) -> None:
    """Overwrite the raw CSV layer with the requested series' deliveries before ``as_of``.

    Duplicates and rows with a missing close are kept, and ``ingest_seq`` preserves arrival order.
    """
    recent = deliveries.filter(
        is_in_lookback(F.col("trade_date"), F.lit(as_of), days, buffer_days)
    )
    lake.raw_bars_csv.overwrite(
        nullify_non_finite(recent.join(instruments, "series_id", "left_semi"))
    )


def _build_file_batch(
    current: DataFrame, parsed: DataFrame, verdicts: DataFrame, lake: Lake
) -> IngestBatch:
    valid_rows = _sort_by_effective_date(fetches.filter_valid_rows(current))
    events = _build_quality_events(verdicts, parsed, RATE_AUDIT)
    quarantine = lake.quarantine("monthly_rates")
    return IngestBatch(
        valid_rows,
        lake.raw_monthly_rates,
        fetches.filter_rejected_rows(parsed),
        quarantine,
        events,
    )


def _build_quality_events(
    verdicts: DataFrame, parsed: DataFrame, audit: DeliveryAudit | None = None
) -> DataFrame:
    event_dfs = [
        fetches.build_validation_events(verdicts),
        fetches.build_quarantine_events(parsed),
    ]
    if audit:
        null_findings = audit.null_values(
            fetches.filter_valid_rows(parsed), "fetch_id", "fetched_at"
        )
        event_dfs.append(to_log_events(null_findings, at=F.col("fetched_at")))
    return union_all(event_dfs)


def _sort_by_effective_date(rates: DataFrame) -> DataFrame:
    return rates.repartition("rate_id").sortWithinPartitions(
        "rate_id", "effective_date", "row_no"
    )
