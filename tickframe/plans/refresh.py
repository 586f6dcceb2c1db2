"""Full refresh: ingest, transform and publish the dashboard tables in one repeatable run."""

from pyspark.sql import DataFrame

from tickframe.functions.dates import LOOKBACK_DAYS
from tickframe.plans import dashboard, ingest
from tickframe.plans.curate import run_transform
from tickframe.runtime import run_concurrently, scratch_tables
from tickframe.sources import fetches, pages, quotes
from tickframe.sources.lake import Lake
from tickframe.sources.landing import Landing

# Each series and rate comes from a single fetch, so row number breaks ties between duplicate dates.
FETCH_ROW_ORDER = ("row_no",)


def rebuild_curated_table(lake: Lake) -> None:
    """Overwrite the curated table using only the stored raw tables."""
    run_transform(lake.raw_bars.read(), lake.raw_rates.read(), lake, FETCH_ROW_ORDER)


def run_refresh(landing: Landing, lake: Lake, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Overwrite every table except the quality log and return the dashboard overview.

    Both sources are parsed before either raw table is overwritten, so a parsing failure cannot
    leave new bars alongside stale rates.
    """
    responses = landing.quote_responses()
    rate_pages = landing.rate_pages()

    def build_bar_batch() -> ingest.IngestBatch:
        validation_results = store(
            fetches.select_validation_results(quotes.validate_responses(responses))
        )
        return ingest.bar_intake(
            responses, validation_results, lake, store, days, landing.instruments()
        )

    def build_rate_batch() -> ingest.IngestBatch:
        validation_results = store(
            fetches.select_validation_results(pages.check(rate_pages))
        )
        return ingest.page_intake(rate_pages, validation_results, lake, store)

    with scratch_tables(lake.spark) as store:
        ingest.save(
            lake, *run_concurrently(lake.spark, build_bar_batch, build_rate_batch)
        )
    rebuild_curated_table(lake)
    dashboard.publish(lake)
    return dashboard.overview(lake)
