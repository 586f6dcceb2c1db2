"""The transform job for teams that store their raw and curated layers as CSV files.

The inputs have one row per file, as returned by the readers in ``tickframe.sources.csv_files``.
"""

from pyspark.sql import DataFrame

from tickframe.events import to_log_events
from tickframe.operators.frames import union_all
from tickframe.plans.curate import curate
from tickframe.quality import audits
from tickframe.runtime import materialize, repartition_by_keys, run_concurrently
from tickframe.schemas import BAR_KEY
from tickframe.sources import csv_files
from tickframe.sources.csv_files import BAR_FILES, RATE_FILES, FileKind
from tickframe.sources.lake import Lake

FILE_ORDER = ("drop_id", "line_no")


def load_files(files: DataFrame, kind: FileKind, lake: Lake) -> DataFrame:
    """Parse the files into typed rows, and log each rejected file with the reason."""
    parsed = _parse_once(files, kind)
    lake.quality_log.append(csv_files.build_rejected_file_events(parsed, kind))
    return csv_files.explode_data_rows(parsed, kind)


def curate_files(bar_files: DataFrame, rate_files: DataFrame, lake: Lake) -> None:
    """Overwrite the curated CSV from bar and rate files, deduplicating by latest file and line."""
    parsed_bars, parsed_rates = run_concurrently(
        lake.spark,
        lambda: _parse_once(bar_files, BAR_FILES),
        lambda: _parse_once(rate_files, RATE_FILES),
    )
    bars = csv_files.explode_data_rows(parsed_bars, BAR_FILES)
    rates = csv_files.explode_data_rows(parsed_rates, RATE_FILES)
    quality_events = [
        csv_files.build_rejected_file_events(parsed_bars, BAR_FILES),
        csv_files.build_rejected_file_events(parsed_rates, RATE_FILES),
        to_log_events(audits.duplicate_dates(bars, rates)),
    ]
    curated = repartition_by_keys(curate(bars, rates, FILE_ORDER), "series_id")
    run_concurrently(
        lake.spark,
        lambda: lake.curated_csv.overwrite(curated.sortWithinPartitions(*BAR_KEY)),
        lambda: lake.quality_log.append(union_all(quality_events)),
    )


def _parse_once(files: DataFrame, kind: FileKind) -> DataFrame:
    """Materialize parsed files so rows and rejections share one costly scan of many small files."""
    return materialize(csv_files.parse_files(files, kind), f"parsed-{kind.name}")
