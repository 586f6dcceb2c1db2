"""Registry of streaming jobs by name, each wired to its source tables in the landing zone."""

from collections.abc import Callable

from pyspark.sql.streaming import DataStreamWriter

from tickframe.sources.lake import Lake
from tickframe.sources.landing import Landing
from tickframe.streaming.bars import follow_bars, follow_curated
from tickframe.streaming.intraday import follow_hourly_ranges
from tickframe.streaming.late_bars import follow_late_bars
from tickframe.streaming.log_monitor import follow_event_counts, follow_incidents
from tickframe.streaming.rate_decisions import follow_decisions
from tickframe.streaming.status_board import follow_status

JOBS: dict[str, Callable[[Landing, Lake], DataStreamWriter]] = {
    "bars": lambda landing, lake: follow_bars(landing.live.bars_raw(), lake),
    "curated": lambda landing, lake: follow_curated(
        landing.live.bars_raw(), landing.live.rates_raw(), lake
    ),
    "status": lambda landing, lake: follow_status(landing.live.bars_raw(), lake),
    "late-bars": lambda landing, lake: follow_late_bars(landing.live.bars_raw(), lake),
    "hourly-ranges": lambda landing, lake: follow_hourly_ranges(
        landing.live.bars_raw(), lake, landing.instruments(), landing.trading_calendar()
    ),
    "decisions": lambda landing, lake: follow_decisions(
        landing.live.rate_pages(), lake
    ),
    "event-counts": lambda landing, lake: follow_event_counts(
        landing.live.quality_log(), lake
    ),
    "incidents": lambda landing, lake: follow_incidents(
        landing.live.quality_log(), lake
    ),
}
