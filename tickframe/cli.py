"""Run the market data jobs. Paths may be on any file system that Spark can reach."""

import argparse
import datetime
import inspect
import sys
from collections.abc import Sequence

from tickframe import catalog
from tickframe.functions.dates import LOOKBACK_DAYS
from tickframe.plans import csv_layer, curate, dashboard, incremental, ingest, refresh
from tickframe.plans.adjustments import adjust_bars
from tickframe.plans.ingest_run import IngestHaltedError, raise_if_halted, run_ingest
from tickframe.plans.scheduled import run_scheduled
from tickframe.session import build_session
from tickframe.sources import csv_files
from tickframe.sources.lake import Lake
from tickframe.sources.landing import Landing
from tickframe.streaming.jobs import JOBS
from tickframe.streaming.runner import run_available_now


def _run_refresh(landing: Landing, lake: Lake, days: int) -> None:
    """Ingest, transform and publish in one run, replacing every table but the quality log."""
    refresh.run_refresh(landing, lake, days)


def _run_scheduled(
    landing: Landing, lake: Lake, days: int, run_time: datetime.datetime
) -> None:
    """Rebuild all tables for the lookback that ends today, and count fresh and stale series."""
    run_scheduled(landing, lake, run_time, days).groupBy("freshness").count().show()


def _run_ingest(landing: Landing, lake: Lake, days: int) -> None:
    """Ingest bars and rates for the requested instruments; fail if any of them halts."""
    raise_if_halted(run_ingest(landing, lake, days))


def _run_ingest_files(landing: Landing, lake: Lake) -> None:
    """Archive the landed statistics files and ingest their monthly rates."""
    ingest.ingest_files(landing.rate_files(), lake)


def _run_reprocess(lake: Lake) -> None:
    """Rebuild the raw monthly rates from the archived statistics files alone."""
    ingest.reprocess_archive(lake)


def _run_adjust(landing: Landing, lake: Lake, as_of: datetime.date | None) -> None:
    """Restate the second feed's bars for splits and dividends, by default those up to today."""
    as_of = as_of or datetime.datetime.now(datetime.UTC).date()
    adjust_bars(landing.bars_as_quoted(), landing.corporate_actions(), lake, as_of)


def _run_transform(lake: Lake) -> None:
    """Rebuild the curated table from the lake's raw tables."""
    refresh.rebuild_curated_table(lake)


def _run_transform_csv(bars: str, rates: str, lake: Lake, rate_id: str) -> None:
    """Rebuild the curated CSV from raw CSV files that are named after their series and rates."""
    bar_files = csv_files.read_files_by_subject(
        lake.spark, bars, csv_files.BAR_FILES, rate_id
    )
    rate_files = csv_files.read_files_by_subject(
        lake.spark, rates, csv_files.RATE_FILES
    )
    csv_layer.curate_files(bar_files, rate_files, lake)


def _run_update(landing: Landing, lake: Lake) -> None:
    """Apply newly delivered bars and rates to the curated table."""
    incremental.update_curated(landing.bars_raw(), landing.rates_raw(), lake)


def _run_backfill(landing: Landing, lake: Lake, year: int) -> None:
    """Rebuild one year of the curated table from all delivered bars and rates."""
    curate.backfill_year(landing.bars_raw(), landing.rates_raw(), lake, year)


def _run_dashboard(lake: Lake, csv: str | None) -> None:
    """Publish the trend, status and alert tables from the curated table or a curated CSV."""
    if csv:
        dashboard.publish_from_csv(csv, lake)
    else:
        dashboard.publish(lake)


def _run_streaming_job(
    job: str, landing: Landing, lake: Lake, every: str | None
) -> None:
    """Run a streaming job on the files that landed since its last run, once or continuously."""
    writer = JOBS[job](landing, lake)
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        run_available_now(writer)


def _run_query(
    name: str, landing: Landing, output: str | None, as_of: datetime.date | None
) -> None:
    """Run a ready-made query, and preview its result or write it as Parquet."""
    query = catalog.get_all_queries()[name]
    if as_of and "as_of" not in inspect.signature(query).parameters:
        raise SystemExit(f"{name} does not depend on a date")
    result = query(landing.spark, landing.folder, **({"as_of": as_of} if as_of else {}))
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _list_queries() -> None:
    """List the ready-made queries."""
    for name, query in catalog.get_all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


_COMMANDS = {
    "refresh": _run_refresh,
    "scheduled": _run_scheduled,
    "ingest": _run_ingest,
    "ingest-files": _run_ingest_files,
    "reprocess": _run_reprocess,
    "adjust": _run_adjust,
    "transform": _run_transform,
    "transform-csv": _run_transform_csv,
    "update": _run_update,
    "backfill": _run_backfill,
    "dashboard": _run_dashboard,
    "follow": _run_streaming_job,
    "query": _run_query,
    "list": _list_queries,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = _COMMANDS[options.pop("command")]
    if "landing" in options:
        options["landing"] = Landing(build_session(), options["landing"])
    if "lake" in options:
        options["lake"] = Lake(build_session(), options["lake"])
    try:
        command(**options)
    except IngestHaltedError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _parse_timestamp(text: str) -> datetime.datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.datetime.fromisoformat(text)
    return parsed.replace(tzinfo=parsed.tzinfo or datetime.UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, command in _COMMANDS.items():
        help_text = command.__doc__
        add_arg = subparsers.add_parser(
            name, help=help_text, description=help_text
        ).add_argument
        params = inspect.signature(command).parameters
        if "name" in params:
            add_arg(
                "name",
                choices=catalog.get_all_queries(),
                metavar="name",
                help="see the list command",
            )
        if "job" in params:
            add_arg("job", choices=JOBS)
            add_arg(
                "--every",
                help="keep running, with batches this far apart, like '5 minutes'",
            )
        if "landing" in params:
            add_arg("landing", help="folder of the landed tables")
        if "bars" in params:
            add_arg("bars", help="file or folder of bar files")
            add_arg("rates", help="file or folder of rate files")
            add_arg(
                "--rate-id", required=True, help="the rate that applies to the bars"
            )
        if "lake" in params:
            add_arg("lake", help="folder that the jobs write to")
        if "days" in params:
            add_arg(
                "--days",
                type=int,
                default=LOOKBACK_DAYS,
                help="calendar days to look back",
            )
        if "year" in params:
            add_arg("--year", type=int, required=True)
        if "run_time" in params:
            add_arg(
                "--run-time",
                type=_parse_timestamp,
                help="ISO time to run as of, instead of the present",
            )
        if "as_of" in params:
            add_arg(
                "--as-of",
                type=datetime.date.fromisoformat,
                help="the day to report as of",
            )
        if "csv" in params:
            add_arg("--csv", help="file or folder of curated CSV to read instead")
        if "output" in params:
            add_arg("--output", help="new folder for the result")
    return parser
