"""Single-call wrappers that run each batch job on a landing folder and return its output.

Each call writes to a new scratch lake in the cluster's shared folder. To update a persistent lake,
call the underlying jobs directly or use the command line.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.events import to_log_events
from tickframe.functions.dates import LOOKBACK_BUFFER_DAYS, LOOKBACK_DAYS
from tickframe.operators.dedup import deduplicate_bars, deduplicate_rates
from tickframe.operators.frames import union_all
from tickframe.plans import (
    archive,
    csv_layer,
    curate,
    dashboard,
    incremental,
    ingest,
    merges,
)
from tickframe.plans.adjustments import adjust_bars
from tickframe.plans.ingest_run import run_ingest
from tickframe.plans.rate_versions import update_rate_versions
from tickframe.plans.refresh import run_refresh
from tickframe.plans.scheduled import run_scheduled
from tickframe.plans.staged import StagedTransform
from tickframe.quality import audits
from tickframe.quality.queries import DEFAULT_AS_OF
from tickframe.runtime import run_concurrently, new_scratch_path, repartition_scan
from tickframe.sources import csv_files
from tickframe.sources.csv_files import BAR_FILES, RATE_FILES, FileKind
from tickframe.sources.lake import Lake
from tickframe.sources.landing import Landing

# Use fixed defaults instead of the current time so that reruns are deterministic.
DEFAULT_RUN_TIME = datetime.datetime(2025, 10, 25, tzinfo=datetime.UTC)
DEFAULT_UPSERT_BASELINE = datetime.datetime(2025, 10, 1, tzinfo=datetime.UTC)
DEFAULT_BACKFILL_BASELINE = datetime.datetime(2025, 1, 15, tzinfo=datetime.UTC)
DEFAULT_BACKFILL_YEAR = 2024
DEFAULT_SCHEDULE = [
    datetime.datetime(2025, 10, day, 6, tzinfo=datetime.UTC) for day in (1, 12, 17)
]


def ingest_bars(
    spark: SparkSession, folder: str, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Ingest each series' latest usable quote response and return the raw bar table."""
    lake = Lake.scratch(spark)
    ingest.ingest_quotes(Landing(spark, folder).quote_responses(), lake, days)
    return lake.raw_bars.read().drop("rate_id", "fetched_at")


def ingest_rate_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each rate's latest usable decision page and return the raw rate table."""
    lake = Lake.scratch(spark)
    ingest.ingest_pages(Landing(spark, folder).rate_pages(), lake)
    return lake.raw_rates.read().drop("fetched_at")


def ingest_rate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each rate's latest usable statistics file and return the raw monthly rate table."""
    lake = Lake.scratch(spark)
    ingest.ingest_files(Landing(spark, folder).rate_files(), lake)
    return lake.raw_monthly_rates.read().drop("fetched_at")


def ingest_run(
    spark: SparkSession, folder: str, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Run the daily ingest and return each requested instrument's outcome and halt reason."""
    return run_ingest(Landing(spark, folder), Lake.scratch(spark), days)


def archive_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every statistics file and return the size and digest of each archived copy."""
    lake = Lake.scratch(spark)
    archive.archive_files(Landing(spark, folder).rate_files(), lake)
    return archive.describe_archive(lake.payload_archive.read())


def reprocess_rate_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the statistics files and return the rates reparsed from the archive alone."""
    lake = Lake.scratch(spark)
    archive.archive_files(Landing(spark, folder).rate_files(), lake)
    columns = (
        "file_id",
        "line_no",
        "rate_id",
        "fetched_at",
        "effective_date",
        "cash_rate_target",
    )
    return ingest.reprocess_archive(lake).select(*columns, "is_current")


def quarantine_rate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected rate rows of all pages and files, with raw text and rejection reason."""
    landing = Landing(spark, folder)
    table = ingest.quarantine_all_rate_rows(
        repartition_scan(landing.rate_pages()),
        repartition_scan(landing.rate_files()),
        Lake.scratch(spark),
    )
    column_mapping = {"subject_id": "rate_id", "value_text": "rate_text"}
    return table.read().withColumnsRenamed(column_mapping).drop("fetched_at")


def refresh_raw_lookback(
    spark: SparkSession,
    folder: str,
    as_of: datetime.date = DEFAULT_AS_OF,
    days: int = LOOKBACK_DAYS,
    buffer_days: int = LOOKBACK_BUFFER_DAYS,
) -> DataFrame:
    """Export the lookback window, rerun the export, and return the raw CSV layer."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    deliveries = landing.bars_raw()
    instruments = landing.instruments()
    for _ in range(2):
        ingest.export_lookback(deliveries, instruments, lake, as_of, days, buffer_days)
    return lake.raw_bars_csv.read()


def quality_log_append(
    spark: SparkSession, folder: str, run_time: datetime.datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Append a run's audit findings to the existing CSV quality log and return the full log."""
    landing = Landing(spark, folder)
    log = Lake.scratch(spark).quality_log
    log.append(landing.quality_log())
    bars = landing.bars_raw()
    rates = landing.rates_raw()
    findings = union_all(
        [audits.null_values(bars, rates), audits.duplicate_dates(bars, rates)]
    )
    log.append(to_log_events(findings, at=F.lit(run_time)))
    return log.read()


def scan_bar_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load every line of the raw bar CSV files as a typed row, matching columns by name."""
    files = _read_csv_drops(spark, folder, BAR_FILES)
    return csv_layer.load_files(files, BAR_FILES, Lake.scratch(spark))


def scan_rate_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load every line of the raw rate CSV files as a typed row, matching columns by name."""
    files = _read_csv_drops(spark, folder, RATE_FILES)
    return csv_layer.load_files(files, RATE_FILES, Lake.scratch(spark))


def curate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the curated table of bars with rolling mean, volatility and policy rate."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    curate.run_transform(landing.bars_raw(), landing.rates_raw(), lake)
    return lake.curated.read()


def curate_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build the curated CSV from raw CSV files and return its contents."""
    return _lake_with_curated_csv(spark, folder).curated_csv.read()


def dashboard_trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 90 days of each series' close, mean, volatility and rate for charting."""
    return dashboard.trend_series(_read_curated_table(spark, folder))


def dashboard_status_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' latest close, rate and red/amber/green status, with display text."""
    return dashboard.status_snapshot(_read_curated_table(spark, folder))


def dashboard_rate_move_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series whose policy rate last moved by 25 basis points or more in a month."""
    return dashboard.rate_alerts(_read_curated_table(spark, folder))


def dashboard_from_curated_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Build each series' chart data, headline and rate note using only the curated CSV."""
    lake = _lake_with_curated_csv(spark, folder)
    dashboard.publish_from_csv(lake.curated_csv.path, lake)
    return dashboard.annotated_trend(lake)


def adjust_for_corporate_actions(
    spark: SparkSession, folder: str, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the as-quoted feed's bars, adjusted for splits and dividends up to ``as_of``."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    adjust_bars(landing.bars_as_quoted(), landing.corporate_actions(), lake, as_of)
    return lake.adjusted_bars.read()


def scheduled_refresh(
    spark: SparkSession,
    folder: str,
    run_times: Sequence[datetime.datetime] = DEFAULT_SCHEDULE,
) -> DataFrame:
    """Execute the scheduled runs against one lake and return their per-instrument reports."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    return union_all([run_scheduled(landing, lake, run_time) for run_time in run_times])


def full_refresh(
    spark: SparkSession, folder: str, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Run the pipeline from landed fetches to dashboard tables and return one row per series."""
    return run_refresh(Landing(spark, folder), Lake.scratch(spark), days)


def merge_refetched_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest quote responses into the bar history and return the result."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    lake.bar_history.overwrite(deduplicate_bars(landing.bars_raw().drop("rate_id")))
    return merges.merge_quotes(landing.quote_responses(), lake)


def merge_refetched_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest decision pages into the rate history and return the result."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    lake.rate_history.overwrite(deduplicate_rates(landing.rates_raw()))
    return merges.merge_pages(landing.rate_pages(), lake)


def curated_incremental_upsert(
    spark: SparkSession,
    folder: str,
    built_at: datetime.datetime = DEFAULT_UPSERT_BASELINE,
) -> DataFrame:
    """Build the curated table as of ``built_at``, upsert later data and return the changed rows."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    incremental.build_curated(*_read_raw_landed_before(landing, built_at), lake)
    return incremental.update_curated(landing.bars_raw(), landing.rates_raw(), lake)


def backfill_curated_year(
    spark: SparkSession,
    folder: str,
    year: int = DEFAULT_BACKFILL_YEAR,
    built_at: datetime.datetime = DEFAULT_BACKFILL_BASELINE,
) -> DataFrame:
    """Return the curated table as of ``built_at``, with ``year`` backfilled from all deliveries."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    lake.curated.overwrite(curate.curate(*_read_raw_landed_before(landing, built_at)))
    curate.backfill_year(landing.bars_raw(), landing.rates_raw(), lake, year)
    return lake.curated.read()


def restart_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a transform before the curated stage, restart it, and return yearly counts per stage."""
    landing = Landing(spark, folder)
    lake = Lake.scratch(spark)
    StagedTransform(landing, lake, run_id="transform").run(stop_before="curated")
    restarted = StagedTransform(landing, lake, run_id="transform")
    restarted.run()
    return restarted.yearly_counts()


def rate_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each rate decision with its validity interval."""
    lake = Lake.scratch(spark)
    update_rate_versions(Landing(spark, folder).rates_raw(), lake)
    return lake.rate_versions.read().drop("last_ingest_seq")


def _read_csv_drops(spark: SparkSession, folder: str, kind: FileKind) -> DataFrame:
    """Extract the landed CSV drops of one kind to a scratch folder and read the files back."""
    drops = Landing(spark, folder).csv_drops().filter(kind.matches())
    return csv_files.read_drops(
        csv_files.write_drop_files(drops, new_scratch_path(spark, f"{kind.name}-files"))
    )


def _lake_with_curated_csv(spark: SparkSession, folder: str) -> Lake:
    lake = Lake.scratch(spark)
    bar_files, rate_files = run_concurrently(
        spark,
        lambda: _read_csv_drops(spark, folder, BAR_FILES),
        lambda: _read_csv_drops(spark, folder, RATE_FILES),
    )
    csv_layer.curate_files(bar_files, rate_files, lake)
    return lake


def _read_curated_table(spark: SparkSession, folder: str) -> DataFrame:
    landing = Landing(spark, folder)
    table = Lake.scratch(spark).curated
    table.overwrite(curate.curate(landing.bars_raw(), landing.rates_raw()))
    return table.read()


def _read_raw_landed_before(
    landing: Landing, cutoff: datetime.datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("fetched_at") < F.lit(cutoff)
    return landing.bars_raw().filter(is_before_cutoff), landing.rates_raw().filter(
        is_before_cutoff
    )
